"""Mergeable sketches for very large claim volumes.  Tasks summarise their own rows, so a
group with a large share of all rows never moves whole."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(value: str, log_size: int = 14) -> Column:
    """Aggregate: estimated distinct non-null values, from a HyperLogLog sketch with
    2 ** ``log_size`` registers (relative error about 1%; small counts are exact)."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, log_size)), F.lit(0)).cast("bigint")


def approx_quantiles(df: DataFrame, by: Sequence[str], value: str, qs: Sequence[float],
                     accuracy: int = 10_000) -> DataFrame:
    """Per group: exact n and approximate quantiles of ``value`` from Spark's
    Greenwald-Khanna summary (rank error at most n / accuracy; every returned
    value occurs in the data)."""
    x = F.col(value)
    q = F.percentile_approx(x, list(qs), accuracy)
    out = df.where(x.isNotNull()).groupBy(*by).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(*by, F.col("n").cast("bigint"), *[F.col("_q")[i].alias(f"q_{i}") for i in range(len(qs))])
