"""Seeded, partition-independent splits and resamplers.

Randomness comes from a hash of (seed, purpose, key), so a provider's draw does
not depend on how the data are partitioned.  Ranks within a class are computed
in hash buckets: a small table of bucket sizes gives each bucket's offset, and
rows are ranked only within their bucket, so no class is ever sorted in a
single task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 4096


def draw(seed: int, purpose: str, *keys: Column) -> Column:
    """A pseudo-random 64-bit integer from seed, purpose and keys."""
    return F.xxhash64(F.lit(seed), F.lit(purpose), *keys)


def uniform(seed: int, purpose: str, *keys: Column) -> Column:
    """A pseudo-random double in [0, 1) from seed, purpose and keys."""
    return (draw(seed, purpose, *keys).cast("double") + F.lit(9.223372036854775808e18)) / F.lit(1.8446744073709551616e19)


def class_ranks(df: DataFrame, key: str, label: str, seed: int, purpose: str) -> DataFrame:
    """Add ``_rank`` (0-based) and ``_class_n``: a uniformly random permutation of the
    rows within each class, computed bucket by bucket."""
    h = draw(seed, purpose, F.col(key))
    d = df.withColumn("_h", h).withColumn("_b", F.pmod(F.col("_h"), F.lit(BUCKETS)))
    sizes = d.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    wcum = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(label, "_b", F.coalesce(F.sum("_bn").over(wcum), F.lit(0)).alias("_off"),
                           F.sum("_bn").over(Window.partitionBy(label)).alias("_class_n"))
    # At most 2 x BUCKETS rows: safe to ship to every task.
    d = d.join(F.broadcast(offsets), on=[label, "_b"], how="inner")
    w = Window.partitionBy(label, "_b").orderBy("_h", key)
    return d.withColumn("_rank", F.col("_off") + F.row_number().over(w) - 1).drop("_h", "_b", "_off")


def stratified_split(df: DataFrame, key: str = "Provider", label: str = "label", test: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Add ``holdout``: true for round-half-up(test * n_c) random rows of each class."""
    r = class_ranks(df, key, label, seed, "split")
    quota = F.floor(F.lit(test) * F.col("_class_n") + F.lit(0.5))
    return r.withColumn("holdout", F.col("_rank") < quota).drop("_rank", "_class_n")


def stratified_folds(df: DataFrame, key: str = "Provider", label: str = "label", k: int = 5,
                     seed: int = 42) -> DataFrame:
    """Add ``fold`` in 0..k-1; within each class fold sizes differ by at most one."""
    r = class_ranks(df, key, label, seed, "folds")
    return r.withColumn("fold", F.pmod(F.col("_rank"), F.lit(k)).cast("int")).drop("_rank", "_class_n")


def class_sizes(df: DataFrame, label: str = "label") -> dict[int, int]:
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def random_oversample(df: DataFrame, key: str = "Provider", label: str = "label", seed: int = 42) -> DataFrame:
    """Every row once with ``copy`` 0, plus (majority - minority) redraws of minority
    rows with replacement, numbered 1, 2, ... per row."""
    spark = df.sparkSession
    sizes = class_sizes(df, label)
    if len(sizes) < 2:
        return df.withColumn("copy", F.lit(0))
    minority = min(sizes, key=lambda c: (sizes[c], c))
    majority = max(sizes, key=lambda c: (sizes[c], -c))
    m, deficit = sizes[minority], sizes[majority] - sizes[minority]
    base = df.withColumn("copy", F.lit(0))
    if deficit == 0:
        return base
    ranked = class_ranks(df.where(F.col(label) == minority), key, label, seed, "minority").drop("_class_n")
    picks = spark.range(deficit).select(F.pmod(draw(seed, "redraw", F.col("id")), F.lit(m)).alias("_rank"),
                                        F.col("id").alias("_draw"))
    extra = picks.join(ranked, on="_rank", how="inner")
    extra = extra.withColumn("copy", F.row_number().over(Window.partitionBy(key).orderBy("_draw")))
    return base.unionByName(extra.drop("_rank", "_draw").select(*base.columns))
