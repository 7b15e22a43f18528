"""Validation and typing of raw claims and patients on the way in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions.columns import days_between
from claimlens.schemas import CODE_COLUMNS, INPATIENT, UNIFIED_CLAIM_COLUMNS

# A valid code, once trimmed of blanks: at most 7 upper-case letters or digits.
CODE_PATTERN = "^[A-Z0-9]{0,7}$"


def _code_columns(columns: list[str]) -> list[str]:
    return [c for c in CODE_COLUMNS if c in columns]


def invalid_claim(columns: list[str]) -> Column:
    """True when a claim row breaks a rule: missing or negative amount, end before
    start, or a code that is not 1-7 upper-case letters or digits once trimmed.
    A flat boolean expression, so it stays inside generated code."""
    cond = (F.col("InscClaimAmtReimbursed").isNull() | (F.col("InscClaimAmtReimbursed") < 0)
            | (F.col("ClaimEndDt") < F.col("ClaimStartDt")))
    for c in _code_columns(columns):
        cond = cond | (F.col(c).isNotNull() & ~F.trim(F.col(c)).rlike(CODE_PATTERN))
    return F.coalesce(cond, F.lit(False))


def rejection_reason(columns: list[str]) -> Column:
    """Comma-separated reasons a claim row is invalid (evaluate on invalid rows only)."""
    fixed = F.array(
        F.when(F.col("InscClaimAmtReimbursed").isNull(), F.lit("missing_amount")),
        F.when(F.col("InscClaimAmtReimbursed") < 0, F.lit("negative_amount")),
        F.when(F.col("ClaimEndDt") < F.col("ClaimStartDt"), F.lit("end_before_start")),
    )
    codes = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("v")) for c in _code_columns(columns)])
    bad = F.filter(codes, lambda s: s["v"].isNotNull() & ~F.trim(s["v"]).rlike(CODE_PATTERN))
    bad_names = F.transform(bad, lambda s: F.concat(F.lit("bad_code:"), s["name"]))
    return F.array_join(F.concat(F.array_compact(fixed), bad_names), ",")


def validate_claims(raw: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """Split raw claim rows of one kind into (accepted, rejected).

    Accepted rows are typed and cleaned: PatientType, a null deductible as 0,
    codes trimmed (case kept), claim and hospital durations in days and the
    start month.  Rejected rows keep every source column plus ``reason``.
    Extra source columns pass through in both.
    """
    bad = invalid_claim(raw.columns)
    rejected = raw.where(bad).withColumn("reason", rejection_reason(raw.columns)).withColumn(
        "PatientType", F.lit(kind))
    ok = raw.where(~bad)
    schema_cols = set(UNIFIED_CLAIM_COLUMNS)
    extra = [c for c in raw.columns if c not in schema_cols]
    cols = []
    for c in UNIFIED_CLAIM_COLUMNS:
        if c in raw.columns:
            if c in CODE_COLUMNS:
                cols.append(F.trim(F.col(c)).alias(c))
            elif c == "DeductibleAmtPaid":
                cols.append(F.coalesce(F.col(c), F.lit(0.0)).alias(c))
            else:
                cols.append(F.col(c))
        else:
            typ = "date" if c in ("AdmissionDt", "DischargeDt") else "string"
            cols.append(F.lit(None).cast(typ).alias(c))
    accepted = ok.select(*cols, *[F.col(c) for c in extra])
    accepted = accepted.select(
        "ClaimID", "BeneID", "Provider", F.lit(kind).alias("PatientType"),
        *[c for c in UNIFIED_CLAIM_COLUMNS if c not in ("ClaimID", "BeneID", "Provider")],
        days_between("ClaimEndDt", "ClaimStartDt").alias("ClaimDuration"),
        (days_between("DischargeDt", "AdmissionDt") if kind == INPATIENT else F.lit(None).cast("int"))
        .alias("HospitalDuration"),
        F.month("ClaimStartDt").cast("int").alias("ClaimMonth"),
        *extra,
    )
    return accepted, rejected
