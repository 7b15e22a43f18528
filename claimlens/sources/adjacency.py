"""Physician adjacency as a delimited text file.

Each physician's providers are written as one text cell such as
``['PRV1', 'PRV2']`` under a header, so the file opens in any spreadsheet, and
read back into typed lists with a declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ADJACENCY_TEXT_SCHEMA = T.StructType([T.StructField("Physician", T.StringType()),
                                      T.StructField("ConnectedPrvd", T.StringType())])


def list_text(c: str) -> F.Column:
    """Render an array of strings as ``['a', 'b']``."""
    return F.concat(F.lit("['"), F.array_join(F.col(c), "', '"), F.lit("']"))


def write_adjacency(adjacency: DataFrame, path: str) -> None:
    """Write (Physician, ConnectedPrvd) as CSV with a header into a new folder."""
    (adjacency.select("Physician", list_text("ConnectedPrvd").alias("ConnectedPrvd"))
     .write.mode("errorifexists").option("header", True).csv(path))


def parse_list_text(c: str) -> F.Column:
    """Parse ``['a', 'b']`` back into an array: strip the outer brackets and quotes,
    then split on the ``', '`` separator between quoted items."""
    inner = F.expr(f"substring({c}, 3, length({c}) - 4)")
    return F.when(F.col(c) == F.lit("[]"), F.array().cast("array<string>")).otherwise(F.split(inner, "', '"))


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """Read an adjacency file written by ``write_adjacency``."""
    raw = spark.read.schema(ADJACENCY_TEXT_SCHEMA).option("header", True).option("enforceSchema", False).csv(path)
    return raw.select("Physician", parse_list_text("ConnectedPrvd").alias("ConnectedPrvd"))
