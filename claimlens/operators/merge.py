"""Incremental merge of claim versions into a current-claim table.

Claim versions arrive in receipt order.  Each merge takes the versions received
on the days after the last merged day (up to a chosen day), combines them with
the stored current table and writes a new snapshot named after the last day it
includes.  The newest complete snapshot records progress: a restart resumes
after it, and replaying an already merged day adds nothing because rows at or
before that day are filtered out.

Per (PatientType, ClaimID) the snapshot keeps the latest version, the number of
distinct receipt times seen (``versions``) and the first receipt time.
Every attempt writes its snapshot into a new folder, which Spark marks as complete at
the very end.  A job that dies mid-write leaves a folder without that mark; it is
ignored, and the next run merges the same days again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

KEY = ["PatientType", "ClaimID"]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _snapshots(spark: SparkSession, state_dir: str) -> dict[dt.date, str]:
    """The folder of the complete snapshot of each merged day, by ascending day."""
    fs, root = _fs(spark, state_dir)
    if not fs.exists(root):
        return {}
    found = {}
    jvm = spark.sparkContext._jvm
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("day=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            found[dt.date.fromisoformat(name[4:14])] = f"{state_dir.rstrip('/')}/{name}"
    return dict(sorted(found.items()))


def committed_days(spark: SparkSession, state_dir: str) -> list[dt.date]:
    """Days with a complete snapshot under ``state_dir``, ascending."""
    return list(_snapshots(spark, state_dir))


def merge_versions(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Combine a stored current table with a batch of raw versions."""
    b = (batch.dropDuplicates([*KEY, "received_at"])
         .withColumn("versions", F.lit(1)).withColumn("first_received_at", F.col("received_at")))
    rows = b if current is None else current.unionByName(b.select(*current.columns))
    w = Window.partitionBy(*KEY)
    ranked = (rows.withColumn("_n", F.sum("versions").over(w))
              .withColumn("_first", F.min("first_received_at").over(w))
              .withColumn("_rank", F.row_number().over(w.orderBy(F.col("received_at").desc()))))
    out = ranked.where(F.col("_rank") == 1).withColumn("versions", F.col("_n").cast("int")).withColumn(
        "first_received_at", F.col("_first"))
    return out.drop("_n", "_first", "_rank")


def merge_claim_versions(spark: SparkSession, versions: DataFrame, state_dir: str,
                         through: dt.date | None = None) -> dt.date | None:
    """Merge every day after the last merged one, up to ``through`` (default: all
    received data), into a new snapshot.  Returns the last merged day."""
    snapshots = _snapshots(spark, state_dir)
    last = max(snapshots, default=None)
    day = F.to_date("received_at")
    pending = versions if last is None else versions.where(day > F.lit(last))
    if through is not None:
        pending = pending.where(day <= F.lit(through))
    top = pending.agg(F.max(day)).first()[0]
    if top is None:
        return last
    current = spark.read.parquet(snapshots[last]) if last is not None else None
    merged = merge_versions(current, pending)
    merged.write.mode("errorifexists").parquet(
        f"{state_dir.rstrip('/')}/day={top.isoformat()}-{uuid.uuid4().hex}")
    return top


def read_current(spark: SparkSession, state_dir: str) -> DataFrame:
    """The newest complete snapshot."""
    snapshots = _snapshots(spark, state_dir)
    if not snapshots:
        raise FileNotFoundError(f"no merged snapshot under {state_dir}")
    return spark.read.parquet(snapshots[max(snapshots)])
