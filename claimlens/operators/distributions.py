"""Tables behind distribution charts: equal-width histograms, box-plot numbers,
Gaussian kernel densities and two-way binned counts.

Inputs are pre-aggregated value counts (``value``, ``n``) per group, so repeated
values (amounts are mostly round figures, durations whole days) are binned or
summed once however many claims carry them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.operators.quantiles import exact_quantiles


def equal_bin(x: Column, lo: Column, hi: Column, bins: Column) -> Column:
    """1-based bin of ``x`` among ``bins`` equal bins over [lo, hi]; the maximum goes to
    the last bin and everything to bin 1 when lo == hi."""
    raw = F.floor(bins * (x - lo) / F.nullif(hi - lo, F.lit(0))) + F.lit(1)
    return F.when(hi == lo, F.lit(1)).otherwise(F.least(raw, bins)).cast("int")


def histogram(counts: DataFrame, by: Sequence[str], bins: int = 30) -> DataFrame:
    """Per group of ``by``: bins between the group's min and max with edges, counts and
    the share of the group.  ``counts`` has columns by..., value, n."""
    edges = counts.groupBy(*by).agg(F.min("value").alias("lo"), F.max("value").alias("hi"), F.lit(bins).alias("bins"))
    return binned(counts, by, edges)


def binned(counts: DataFrame, by: Sequence[str], edges: DataFrame) -> DataFrame:
    """Histogram with ``bins`` equal bins from ``lo`` to ``hi``, given for each group by ``edges``.
    Values outside are left out; empty bins have no row."""
    by = list(by)
    j = counts.join(F.broadcast(edges), on=by, how="inner").where((F.col("value") >= F.col("lo")) & (F.col("value") <= F.col("hi")))
    j = j.withColumn("bin", equal_bin(F.col("value"), F.col("lo"), F.col("hi"), F.col("bins")))
    g = j.groupBy(*by, "bin", "lo", "hi", "bins").agg(F.sum("n").alias("count"))
    width = (F.col("hi") - F.col("lo")) / F.col("bins")
    share = F.col("count") / F.sum("count").over(Window.partitionBy(*by))
    return g.select(*by, "bin", (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_low"), (F.col("lo") + F.col("bin") * width).alias("bin_high"),
                    F.col("count").cast("bigint").alias("count"), share.alias("probability"))


def automatic_edges(values: DataFrame, by: Sequence[str], value: str = "value") -> DataFrame:
    """Edges for ``binned`` from the data: as many bins as spread and count call for, the greater
    of log2(n) + 1 and the range over 2 * IQR / cbrt(n), rounded up."""
    ends = values.groupBy(*by).agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
    q = exact_quantiles(values, value, [0.25, 0.75], by=by)
    iqr = F.col("q_1") - F.col("q_0")
    by_count, by_spread = F.log2("n") + 1, (F.col("hi") - F.col("lo")) * F.cbrt("n") / (2 * iqr)
    bins = F.ceil(F.when(iqr > 0, F.greatest(by_count, by_spread)).otherwise(by_count)).cast("int")
    return q.join(ends, on=list(by)).select(*by, "lo", "hi", bins.alias("bins"))


def width_edges(counts: DataFrame, by: Sequence[str], width: float) -> DataFrame:
    """Edges for ``binned`` with bins of a given width, which start at multiples of it."""
    lo, hi = F.floor(F.min("value") / width) * width, (F.floor(F.max("value") / width) + 1) * width
    return counts.groupBy(*by).agg(lo.alias("lo"), hi.alias("hi"), F.round((hi - lo) / width).cast("int").alias("bins"))


def box_stats(values: DataFrame, by: Sequence[str], value: str = "x") -> DataFrame:
    """Per group: n, exact quartiles, whiskers at the last values within 1.5 IQR of the
    quartiles, and the number of values outside the whiskers."""
    by = list(by)
    q = exact_quantiles(values, value, [0.25, 0.5, 0.75], by=by).select(
        *by, "n", F.col("q_0").alias("q1"), F.col("q_1").alias("median"), F.col("q_2").alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(*by, (F.col("q1") - 1.5 * iqr).alias("f_lo"), (F.col("q3") + 1.5 * iqr).alias("f_hi"))
    j = values.where(F.col(value).isNotNull()).join(F.broadcast(fences), on=by, how="inner")
    x = F.col(value)
    w = j.groupBy(*by).agg(
        F.min(F.when(x >= F.col("f_lo"), x)).alias("whisker_low"),
        F.max(F.when(x <= F.col("f_hi"), x)).alias("whisker_high"),
        F.count_if((x < F.col("f_lo")) | (x > F.col("f_hi"))).cast("bigint").alias("outliers"))
    return q.join(w, on=by, how="inner").select(*by, "n", "q1", "median", "q3", "whisker_low", "whisker_high",
                                                "outliers")


def kernel_density(counts: DataFrame, by: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density per group on a shared grid of ``points`` points.

    Bandwidth per group is Scott's rule, s * n^(-1/5); the grid runs from the
    overall minimum minus three of the largest bandwidths to the maximum plus
    three; each group's curve is weighted by its share of all values, so the
    curves sum to the density of the pooled data.  Groups with fewer than two
    values or no spread are left out.  ``counts`` has columns by, value, n.
    """
    spark = counts.sparkSession
    g = counts.groupBy(by).agg(
        F.sum("n").alias("gn"), F.sum(F.col("n") * F.col("value")).alias("s1"),
        F.sum(F.col("n") * F.col("value") * F.col("value")).alias("s2"),
        F.min("value").alias("mn"), F.max("value").alias("mx")).collect()
    total = sum(r["gn"] for r in g)
    groups = {}
    for r in g:
        n = r["gn"]
        if n < 2:
            continue
        var = (r["s2"] - r["s1"] * r["s1"] / n) / (n - 1)
        if var <= 0:
            continue
        groups[r[by]] = math.sqrt(var) * n ** (-0.2)
    if not groups:
        return spark.createDataFrame([], f"{by} int, point int, x double, density double")
    h_max = max(groups.values())
    lo = min(r["mn"] for r in g) - 3 * h_max
    hi = max(r["mx"] for r in g) + 3 * h_max
    step = (hi - lo) / (points - 1)
    bw = spark.createDataFrame([(k, v) for k, v in groups.items()], f"{by} int, h double")
    # One row per distinct value and group; each expands to the ``points`` grid points
    # it contributes to (a generator, not a join).
    vals = counts.join(F.broadcast(bw), on=by, how="inner")
    j = vals.select(by, "value", "n", "h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    j = j.withColumn("x", F.lit(lo) + F.col("point") * F.lit(step))
    z = (F.col("x") - F.col("value")) / F.col("h")
    phi = F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi))
    dens = j.groupBy(by, "point", "x").agg(F.sum(F.col("n") * phi / F.col("h")).alias("s"))
    return dens.select(by, "point", "x", (F.col("s") / F.lit(float(total))).alias("density"))
