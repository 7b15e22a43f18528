"""Duplicate and repeated claims.

Two claims are *duplicates* when they share the patient, optionally the provider,
and the code key: all ten diagnosis slots, six procedure slots and the admit
code, slot by slot as exact text with null equal to null.  Dates and amounts do
not take part, so two code-less claims of one patient are duplicates.

Groups are counted with an aggregation (combined map-side), never with a window
over raw claim rows: a single group of copies may hold a large share of all
claims, and an aggregate keeps it from landing whole in one task.  Per-claim
flags join the claims back to the per-group counts; adaptive execution splits a
hot join key across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.columns import exact_key, rounded_ratio
from claimlens.schemas import CODE_KEY

KEY = "_code_key"


def with_code_key(claims: DataFrame) -> DataFrame:
    """Add the exact, null-safe code key as one string column."""
    return claims.withColumn(KEY, exact_key(CODE_KEY))


def group_sizes(claims: DataFrame, by: list[str]) -> DataFrame:
    """Claims per (``by`` + code key) group, as column ``n``."""
    return with_code_key(claims).groupBy(*by, KEY).agg(F.count(F.lit(1)).alias("n"))


def patient_provider_groups(claims: DataFrame) -> DataFrame:
    """Per (BeneID, Provider, code key): ``n`` claims and ``n_any``, the claims of the
    same (BeneID, code key) over all providers.  The window runs on one row per
    provider of a group, never on raw claims."""
    g = group_sizes(claims, ["BeneID", "Provider"])
    w = Window.partitionBy("BeneID", KEY)
    return g.withColumn("n_any", F.sum("n").over(w))


def flag_duplicates(claims: DataFrame) -> DataFrame:
    """One row per claim with ``dup_with_provider`` (another claim has the same
    patient, provider and codes) and ``dup_any_provider`` (same patient and codes).
    Every member of a group is flagged, the first included."""
    groups = patient_provider_groups(claims)
    keyed = with_code_key(claims)
    out = keyed.join(groups, on=["BeneID", "Provider", KEY], how="inner")
    return out.select(
        *[c for c in claims.columns],
        (F.col("n") > 1).alias("dup_with_provider"),
        (F.col("n_any") > 1).alias("dup_any_provider"),
    )


def flag_repeats(claims: DataFrame) -> DataFrame:
    """Within each PatientType, claims with equal BeneID and codes form a group;
    ``is_repeat`` is false for the smallest ClaimID of the group, true for the rest."""
    keyed = with_code_key(claims)
    first = keyed.groupBy("PatientType", "BeneID", KEY).agg(F.min("ClaimID").alias("_first_id"))
    out = keyed.join(first, on=["PatientType", "BeneID", KEY], how="inner")
    return out.select(*claims.columns, (F.col("ClaimID") != F.col("_first_id")).alias("is_repeat"))


def repeat_rate(claims: DataFrame) -> DataFrame:
    """Per PatientType: repeats (claims minus groups), claims and their percentage."""
    g = group_sizes(claims, ["PatientType", "BeneID"])
    per = g.groupBy("PatientType").agg(F.sum("n").alias("claims"), F.count(F.lit(1)).alias("groups"))
    return per.select(
        "PatientType",
        (F.col("claims") - F.col("groups")).alias("repeats"),
        F.col("claims").cast("bigint").alias("claims"),
        (F.lit(100.0) * (F.col("claims") - F.col("groups")) / F.col("claims")).alias("repeat_percent"),
    )


def duplicate_counts_by_provider(claims: DataFrame) -> DataFrame:
    """Per Provider with claims: ``dup_with_provider`` and ``dup_any_provider`` claim
    counts (0 when none) and ``claims``."""
    g = patient_provider_groups(claims)
    return g.groupBy("Provider").agg(
        F.sum("n").alias("claims"),
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(F.lit(0))).alias("dup_with_provider"),
        F.sum(F.when(F.col("n_any") > 1, F.col("n")).otherwise(F.lit(0))).alias("dup_any_provider"),
    )


def duplicates_by_provider(claims: DataFrame) -> DataFrame:
    """Long form: (mode, Provider, duplicate_claims) for providers with at least one
    duplicate, ordered by mode, count descending, Provider."""
    per = duplicate_counts_by_provider(claims)
    long = per.select(
        "Provider",
        F.explode(F.array(
            F.struct(F.lit("with_provider").alias("mode"), F.col("dup_with_provider").alias("duplicate_claims")),
            F.struct(F.lit("any_provider").alias("mode"), F.col("dup_any_provider").alias("duplicate_claims")),
        )).alias("m"),
    ).select("m.mode", "Provider", F.col("m.duplicate_claims").cast("bigint").alias("duplicate_claims"))
    return long.where(F.col("duplicate_claims") > 0).orderBy("mode", F.desc("duplicate_claims"), "Provider")


def provider_duplicate_features(claims: DataFrame) -> DataFrame:
    """Per Provider: DuplicateClaims (claims sharing patient, provider and codes with
    another claim) and Duplicate_Claims_Percent, their rounded share of its claims."""
    g = group_sizes(claims, ["BeneID", "Provider"])
    per = g.groupBy("Provider").agg(
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("DuplicateClaims"),
        F.sum("n").alias("_claims"),
    )
    return per.select("Provider", "DuplicateClaims",
                      rounded_ratio("DuplicateClaims", "_claims").alias("Duplicate_Claims_Percent"))


def providers_with_duplicates(claims: DataFrame) -> DataFrame:
    """Providers having at least one claim that duplicates another of theirs."""
    g = group_sizes(claims, ["BeneID", "Provider"])
    return g.where(F.col("n") > 1).select("Provider").distinct()
