"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.session import new_work_dir

SENT_ROWS = 2_000_000  # rows of a few numbers that may be sent to all tasks

# One table lookup lower-cases A-Z; bytes.split() then cuts at ASCII white space.
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a new shared folder and read back: later steps neither
    recompute it nor depend on the executors that made it."""
    path = f"{new_work_dir(df.sparkSession, job)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def light(rows: DataFrame) -> DataFrame:
    """Narrow ``rows`` for a join with texts.  While they are few enough, they go to the texts, so
    that no text is shuffled; beyond that, Spark chooses."""
    return F.broadcast(rows) if rows.count() <= SENT_ROWS else rows


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, max_rows: int, seed: int = 7) -> DataFrame:
    """``docs`` joined with ``labels``, or with a seeded sample of about ``max_rows`` of them.
    The sample is drawn from the labels alone and sent to the texts."""
    n = labels.count()
    if n > max_rows:
        labels = labels.where(F.pmod(F.xxhash64(id_col, F.lit(seed)), F.lit(1 << 30)) < int(max_rows / n * (1 << 30)))
    return docs.join(F.broadcast(labels), id_col)
