"""Inputs shared by the jobs, read from a folder of raw tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from claimlens.operators.claims import BOTH_KINDS, current_claims
from claimlens.operators.patients import clean_patients
from claimlens.schemas import CODE_KEY
from claimlens.sources.tables import read_beneficiaries, read_labels

ID_COLUMNS = ["PatientType", "ClaimID", "BeneID", "Provider"]
DUP_COLUMNS = ID_COLUMNS + CODE_KEY


def claims(spark: SparkSession, source_dir: str, columns: Sequence[str], split: str | None = None,
           kinds: Sequence[str] = BOTH_KINDS) -> DataFrame:
    """Current claims with the named columns (see ``current_claims``)."""
    return current_claims(spark, source_dir, columns=columns, kinds=kinds, split=split)


def patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned, de-duplicated patient rows."""
    return clean_patients(read_beneficiaries(spark, source_dir))


def labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw provider labels."""
    return read_labels(spark, source_dir)
