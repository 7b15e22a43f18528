"""Claim versions and the unified claim table.

The raw tables hold one row per received claim version: resubmissions repeat a
``ClaimID`` with a later ``received_at`` and double loads repeat whole rows.
Almost every analysis works on *current* claims, the latest version of each
claim per source table.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.schemas import CLAIM_SCHEMAS, INPATIENT, OUTPATIENT, UNIFIED_CLAIM_COLUMNS
from claimlens.sources.tables import read_claims

BOTH_KINDS = (INPATIENT, OUTPATIENT)


def latest_versions(raw: DataFrame, key: Sequence[str] = ("ClaimID",), order: str = "received_at") -> DataFrame:
    """Keep the row with the greatest ``order`` per ``key``.

    Rows equal in key and receipt time are identical copies, so any one of them
    may survive.  ``row_number() == 1`` lets Spark place a partial group limit
    before the shuffle, so double loads and old versions are dropped map-side.
    """
    w = Window.partitionBy(*key).orderBy(F.col(order).desc())
    return raw.withColumn("_version_rank", F.row_number().over(w)).where(F.col("_version_rank") == 1).drop(
        "_version_rank"
    )


def align_claim_columns(df: DataFrame, kind: str, columns: Iterable[str]) -> DataFrame:
    """Project a claim frame of one kind onto ``columns``; stay columns an outpatient
    table lacks come back as typed nulls."""
    present = set(df.columns)
    schema = CLAIM_SCHEMAS[INPATIENT]
    out = []
    for c in columns:
        if c in present:
            out.append(F.col(c))
        elif c == "PatientType":
            out.append(F.lit(kind).alias(c))
        else:
            out.append(F.lit(None).cast(schema[c].dataType).alias(c))
    return df.select(*out)


def union_claims(frames: dict[str, DataFrame], columns: Sequence[str]) -> DataFrame:
    """Stack claim frames of several kinds by column name."""
    parts = [align_claim_columns(df, kind, columns) for kind, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def current_claims(
    spark: SparkSession,
    base_dir: str,
    columns: Sequence[str] | None = None,
    kinds: Sequence[str] = BOTH_KINDS,
    split: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Current claims of the given kinds: the latest version per table and ClaimID.

    ``columns`` lists what the caller needs (``PatientType`` may be among them); only
    those are read.  ``split`` filters after de-versioning, since the split is a
    property of the current version.
    """
    wanted = list(columns) if columns is not None else ["PatientType", *UNIFIED_CLAIM_COLUMNS]
    needed = list(dict.fromkeys([c for c in wanted if c != "PatientType"] + ["ClaimID", "received_at"]
                                + (["split"] if split else [])))
    frames = {}
    for kind in kinds:
        raw = read_claims(spark, base_dir, kind, fmt)
        available = [c for c in needed if c in raw.columns]
        cur = latest_versions(raw.select(*available))
        if split is not None:
            cur = cur.where(F.col("split") == F.lit(split))
        frames[kind] = cur
    return union_claims(frames, list(dict.fromkeys(wanted)))


def all_claim_versions(
    spark: SparkSession,
    base_dir: str,
    columns: Sequence[str] | None = None,
    kinds: Sequence[str] = BOTH_KINDS,
    fmt: str = "parquet",
) -> DataFrame:
    """Every received row of the given kinds, tagged with ``PatientType``."""
    wanted = list(columns) if columns is not None else ["PatientType", *UNIFIED_CLAIM_COLUMNS]
    frames = {}
    for kind in kinds:
        raw = read_claims(spark, base_dir, kind, fmt)
        frames[kind] = raw.select(*[c for c in wanted if c in raw.columns])
    return union_claims(frames, wanted)
