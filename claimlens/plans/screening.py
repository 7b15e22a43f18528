"""Screening lists that need no model: providers that stand out among their peers,
providers that charge more than their case mix explains, physicians whose
providers are labelled fraudulent; and an audit of claims that cannot be true.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.functions.columns import safe_ratio, total_charge
from claimlens.operators.duplicates import KEY, with_code_key
from claimlens.operators.graph import physician_provider_pairs
from claimlens.operators.joins import join_dimension
from claimlens.operators.labels import labelled_providers
from claimlens.plans.common import DUP_COLUMNS, ID_COLUMNS, claims, labels
from claimlens.schemas import INPATIENT, OUTPATIENT
from claimlens.sources.tables import read_beneficiaries

AMOUNTS = ["InscClaimAmtReimbursed", "DeductibleAmtPaid"]


def claim_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per provider: claims, mean charge and share of duplicate claims, each with its
    z-score among the providers of the same service type."""
    c = with_code_key(claims(spark, source_dir, [*DUP_COLUMNS, *AMOUNTS])).withColumn("charge", total_charge())
    groups = c.groupBy("Provider", "BeneID", KEY).agg(
        F.count("*").alias("n"), F.count_if(F.col("PatientType") == INPATIENT).alias("inpatient"),
        F.sum("charge").alias("charge"), F.count("charge").alias("charged"))
    per = groups.groupBy("Provider").agg(
        F.sum("n").alias("claims"), F.sum("inpatient").alias("inpatient"),
        safe_ratio(F.sum("charge"), F.sum("charged")).alias("avg_cost"),
        (F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)) / F.sum("n")).alias("duplicate_share"))
    kind = (F.when(F.col("inpatient") == F.col("claims"), INPATIENT).when(F.col("inpatient") == 0, OUTPATIENT)
            .otherwise("Both_Service"))
    per = per.withColumn("Service_Type", kind)
    values = {"claims": "claims_z", "avg_cost": "cost_z", "duplicate_share": "duplicate_z"}
    peers = per.groupBy("Service_Type").agg(*[F.struct(
        F.avg(v).alias("mean"), F.stddev_samp(v).alias("deviation"), (F.min(v) < F.max(v)).alias("varies")).alias(z)
        for v, z in values.items()])

    def score(value: str, peer: str) -> Column:
        distance = (F.col(value) - F.col(peer).mean) / F.col(peer).deviation
        return F.when(F.col(peer).varies, F.round(distance, 4)).alias(peer)

    # Three service types at most.
    return per.join(F.broadcast(peers), "Service_Type").select(
        "Provider", "Service_Type", "claims", "avg_cost", "duplicate_share", *[score(v, z) for v, z in values.items()])


def case_mix_cost_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per provider: its inpatient charges, what the same claims cost on average by
    diagnosis group, and the ratio of the two."""
    c = claims(spark, source_dir, ["Provider", "DiagnosisGroupCode", *AMOUNTS], kinds=(INPATIENT,))
    c = c.withColumn("charge", total_charge()).where("DiagnosisGroupCode is not null and charge is not null")
    mix = c.groupBy("Provider", "DiagnosisGroupCode").agg(F.count("*").alias("n"), F.sum("charge").alias("charge"))
    usual = mix.groupBy("DiagnosisGroupCode").agg((F.sum("charge") / F.sum("n")).alias("usual_charge"))
    out = join_dimension(mix, usual, "DiagnosisGroupCode").groupBy("Provider").agg(
        F.sum("n").alias("claims"), F.sum("charge").alias("actual_charge"),
        F.sum(F.col("n") * F.col("usual_charge")).alias("expected_charge"))
    index = F.when(F.col("expected_charge") > 0, safe_ratio("actual_charge", "expected_charge"))
    return out.withColumn("cost_index", index)


def physician_fraud_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attending physicians ranked by the share of their labelled providers that are
    fraudulent, then by the number of those."""
    pairs = physician_provider_pairs(claims(spark, source_dir, ["Provider", "AttendingPhysician"]))
    known = join_dimension(pairs, labelled_providers(labels(spark, source_dir)), "Provider", "left")
    per = known.groupBy("Physician").agg(
        F.count("*").alias("providers"), F.count("PotentialFraud").alias("labelled"),
        F.count_if(F.col("PotentialFraud") == 1).alias("fraudulent"))
    per = per.withColumn("fraud_share", safe_ratio("fraudulent", "labelled"))
    # Ranks are counted over the distinct outcomes, which are few, not over physicians.
    before = Window.orderBy(F.desc_nulls_last("share"), F.desc("hits")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per.groupBy(F.col("fraud_share").alias("share"), F.col("fraudulent").alias("hits")).agg(
        F.count("*").alias("n")).withColumn("exposure_rank", F.coalesce(F.sum("n").over(before), F.lit(0)) + 1)
    same = F.col("fraud_share").eqNullSafe(F.col("share")) & (F.col("fraudulent") == F.col("hits"))
    return per.join(ranks, same).select("Physician", "providers", "labelled", "fraudulent", "fraud_share", "exposure_rank")


def conflicting_stays(periods: DataFrame) -> DataFrame:
    """Per claim of ``periods`` (PatientType, ClaimID, BeneID, Provider, begins, ends) with any:
    the patient's hospital stays at other providers that overlap it by more than a day's edge.

    Overlaps are counted, not listed: of the stays that began before the claim ended, all
    but those that ended by its begin overlap it.  One sorted pass per patient gives both
    numbers.  ``turn`` puts the events of one day into the order that makes the edges right.
    """
    empty = F.col("begins") == F.col("ends")
    stay = F.col("PatientType") == INPATIENT
    event = lambda day, turn, starts=0, stops=0, probe=0: F.struct(
        F.col(day).alias("day"), turn.alias("turn"), F.lit(starts).alias("starts"), F.lit(stops).alias("stops"),
        F.lit(probe).alias("probe"))
    probes = [event("ends", F.lit(0), probe=1), event("begins", F.when(empty, 2).otherwise(4), probe=-1)]
    edges = [event("begins", F.lit(1), starts=1), event("ends", F.when(empty, 3).otherwise(1), stops=1)]
    events = periods.where("begins <= ends and BeneID is not null").select(
        *ID_COLUMNS, F.inline(F.when(stay, F.array(*probes, *edges)).otherwise(F.array(*probes))))

    def elsewhere(count: str) -> Column:
        order = lambda *keys: Window.partitionBy(*keys).orderBy("day", "turn")
        return F.sum(count).over(order("BeneID")) - F.sum(count).over(order("BeneID", "Provider"))

    seen = events.withColumn("started", elsewhere("starts")).withColumn("stopped", elsewhere("stops"))
    overlap = F.sum(F.when(F.col("probe") == 1, F.col("started")).when(F.col("probe") == -1, -F.col("stopped")))
    return seen.groupBy("PatientType", "ClaimID").agg(overlap.alias("conflicting_stays")).where("conflicting_stays > 0")


def impossible_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims for service after the patient's death, or while the patient lay in another
    provider's hospital."""
    c = claims(spark, source_dir, [*ID_COLUMNS, "split", "ClaimStartDt", "ClaimEndDt", "AdmissionDt", "DischargeDt"])
    stay = F.col("PatientType") == INPATIENT
    periods = c.select(*ID_COLUMNS, F.when(stay, F.col("AdmissionDt")).otherwise(F.col("ClaimStartDt")).alias("begins"),
                       F.when(stay, F.col("DischargeDt")).otherwise(F.col("ClaimEndDt")).alias("ends"))
    deaths = read_beneficiaries(spark, source_dir).select("BeneID", "split", F.try_to_date("DOD", "yyyy-MM-dd").alias("died"))
    deaths = deaths.where("died is not null").groupBy("BeneID", "split").agg(F.min("died").alias("died"))
    out = join_dimension(c, deaths, ["BeneID", "split"], "left").join(
        conflicting_stays(periods), ["PatientType", "ClaimID"], "left")
    out = out.select(*ID_COLUMNS, F.coalesce(F.col("ClaimStartDt") > F.col("died"), F.lit(False)).alias("after_death"),
                     F.coalesce("conflicting_stays", F.lit(0)).cast("bigint").alias("conflicting_stays"))
    return out.where("after_death or conflicting_stays > 0")
