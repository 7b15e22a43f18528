"""Table profiles: null counts, numeric summaries and categorical summaries.

Each profile unpivots the columns into (column_name, value) rows and runs one
grouped aggregate, so the work is a single scan however many columns there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.operators.quantiles import exact_quantiles


def null_profile(df: DataFrame) -> DataFrame:
    """Per column with at least one null: nulls and their percentage of all rows,
    ordered by nulls descending, then column name."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    stacked = counts.select(
        "_rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in df.columns]))
        .alias("s"),
    ).select("s.column_name", "s.nulls", "_rows")
    return (stacked.where(F.col("nulls") > 0)
            .select("column_name", F.col("nulls").cast("bigint"),
                    (F.lit(100.0) * F.col("nulls") / F.col("_rows")).alias("null_percent"))
            .orderBy(F.desc("nulls"), "column_name"))


def _long(df: DataFrame, columns: Sequence[str], cast: str) -> DataFrame:
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast(cast).alias("value")) for c in columns
    ])).alias("s")).select("s.column_name", "s.value")


def numeric_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per numeric column: n, mean, sample deviation, min, exact quartiles, max."""
    long = _long(df, columns, "double")
    basic = long.groupBy("column_name").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    qs = exact_quantiles(long, "value", [0.25, 0.5, 0.75], by=["column_name"]).select(
        "column_name", F.col("q_0").alias("p25"), F.col("q_1").alias("p50"), F.col("q_2").alias("p75"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    out = names.join(basic, on="column_name", how="left").join(qs, on="column_name", how="left")
    return out.select("column_name", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "mean",
                      "stddev", "min", "p25", "p50", "p75", "max")


def categorical_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per text column: non-null count, distinct values, the most frequent value
    (ties to the smallest in code-point order) and its frequency."""
    long = _long(df, columns, "string").where(F.col("value").isNotNull())
    freq = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c"))
    # min over (-count, value) picks the highest count, then the smallest value.
    per = freq.groupBy("column_name").agg(
        F.sum("c").alias("n"), F.count(F.lit(1)).alias("distinct_values"),
        F.min(F.struct((-F.col("c")).alias("neg"), F.col("value").alias("v"))).alias("top"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    out = names.join(per, on="column_name", how="left")
    return out.select(
        "column_name", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"),
        F.col("top.v").alias("top"), (-F.col("top.neg")).cast("bigint").alias("freq"))
