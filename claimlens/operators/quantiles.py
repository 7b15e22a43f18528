"""Exact quantiles without gathering a group's values into one task.

Spark's ``percentile`` is exact but buffers every value of a group in one
aggregation buffer, which does not survive a group holding a large share of a
very large table.  ``exact_quantiles`` instead narrows in on each needed order
statistic:

1. One aggregate gives every group's count, minimum and maximum.
2. Each pass cuts the current value range of each target rank into ``bins``
   equal-width bins, counts values per bin (a distributed aggregate, combined
   map-side) and keeps the bin that holds the target rank.  Bin membership is a
   monotone function of the value, so the kept bin is exactly the values between
   its own minimum and maximum.
3. When a range holds at most ``max_final`` values (or a single distinct value),
   those values are sorted and the rank is read off.

Only the per-target ranges and per-bin counts reach the driver (at most
targets x bins rows).  Quantiles interpolate linearly between order statistics
at position q * (n - 1), counting from zero.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _null_safe_on(left: DataFrame, right: DataFrame, by: Sequence[str]):
    cond = None
    for c in by:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def exact_quantiles(df: DataFrame, value: str, qs: Sequence[float], by: Sequence[str] = (),
                    bins: int = 1024, max_final: int = 50_000, max_passes: int = 16) -> DataFrame:
    """Per group of ``by``: n and the exact q-quantiles of non-null ``value``.

    Returns columns ``by..., n, q_<i>`` (one per entry of ``qs``, in order) with one
    row per group that has at least one value.
    """
    spark = df.sparkSession
    if not by:
        out = exact_quantiles(df.withColumn("_all", F.lit(0)), value, qs, ["_all"], bins, max_final, max_passes)
        return out.drop("_all")
    by = list(by)
    data = df.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("_x"))
    stats = data.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.min("_x").alias("lo"), F.max("_x").alias("hi"))
    groups = stats.collect()

    # One target per (group, rank) needed by the interpolation.
    targets = {}
    plans = []
    for gi, g in enumerate(groups):
        n = g["n"]
        row_plan = []
        for q in qs:
            pos = q * (n - 1)
            k0 = int(math.floor(pos))
            k1 = min(k0 + 1, n - 1)
            row_plan.append((k0, k1, pos - k0))
            for k in (k0, k1):
                targets.setdefault((gi, k), {"lo": g["lo"], "hi": g["hi"], "below": 0, "cnt": n})
        plans.append(row_plan)

    key_fields = [df.schema[c] for c in by]
    tschema = T.StructType(
        [T.StructField("_tid", T.IntegerType())] + [T.StructField(f.name, f.dataType, True) for f in key_fields]
        + [T.StructField("_lo", T.DoubleType()), T.StructField("_hi", T.DoubleType())])
    tids = list(targets)

    def target_frame(ids):
        rows = [(i, *[groups[tids[i][0]][c] for c in by], targets[tids[i]]["lo"], targets[tids[i]]["hi"]) for i in ids]
        return spark.createDataFrame(rows, tschema)

    def in_range(ids):
        t = F.broadcast(target_frame(ids))
        j = data.join(t, on=_null_safe_on(data, t, by), how="inner")
        return j.where((F.col("_x") >= F.col("_lo")) & (F.col("_x") <= F.col("_hi"))).select("_tid", "_x", "_lo", "_hi")

    for _ in range(max_passes):
        active = [i for i, t in enumerate(tids)
                  if targets[t]["cnt"] > max_final and targets[t]["lo"] < targets[t]["hi"]]
        if not active:
            break
        j = in_range(active)
        b = F.least(F.floor((F.col("_x") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * F.lit(bins)),
                    F.lit(bins - 1)).cast("int")
        hist = j.groupBy("_tid", b.alias("_bin")).agg(
            F.count(F.lit(1)).alias("c"), F.min("_x").alias("mn"), F.max("_x").alias("mx")).collect()
        per = {}
        for r in hist:
            per.setdefault(r["_tid"], []).append(r)
        for i in active:
            t = targets[tids[i]]
            k = tids[i][1]
            acc = t["below"]
            for r in sorted(per.get(i, []), key=lambda r: r["_bin"]):
                if acc + r["c"] > k:
                    t.update(lo=r["mn"], hi=r["mx"], below=acc, cnt=r["c"])
                    break
                acc += r["c"]

    values = {}
    final = [i for i, t in enumerate(tids) if targets[t]["lo"] < targets[t]["hi"]]
    for i, t in enumerate(tids):
        if targets[t]["lo"] >= targets[t]["hi"]:
            values[t] = targets[t]["lo"]
    if final:
        j = in_range(final)
        rows = j.groupBy("_tid").agg(F.sort_array(F.collect_list("_x")).alias("xs")).collect()
        for r in rows:
            t = tids[r["_tid"]]
            values[t] = r["xs"][t[1] - targets[t]["below"]]

    out_rows = []
    for gi, g in enumerate(groups):
        qv = []
        for k0, k1, frac in plans[gi]:
            a, b2 = values[(gi, k0)], values[(gi, k1)]
            qv.append(a + frac * (b2 - a) if frac else a)
        out_rows.append((*[g[c] for c in by], int(g["n"]), *qv))
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in key_fields]
                          + [T.StructField("n", T.LongType())]
                          + [T.StructField(f"q_{i}", T.DoubleType()) for i in range(len(qs))])
    return spark.createDataFrame(out_rows, schema)
