"""Provider features as they were known at the end of every month.

A claim version counts from the month in which it was received until a later version
replaces it.  Those are additions and withdrawals per month; running sums over them
give each month's features, so no month reads the claims of the months before again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _changes(versions: DataFrame) -> DataFrame:
    """One row when a version becomes known (n 1) and one when it is replaced (n -1)."""
    month = F.trunc("received_at", "month")
    claim = ["PatientType", "ClaimID"]
    last = Window.partitionBy(*claim, "month").orderBy(F.desc("received_at"))
    monthly = versions.withColumn("month", month).withColumn("_r", F.row_number().over(last)).where("_r = 1").drop("_r")
    until = F.lead("month").over(Window.partitionBy(*claim).orderBy("month"))
    steps = F.explode(F.array(F.struct(F.col("month").alias("at"), F.lit(1).alias("n")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("n"))))
    return monthly.withColumn("until", until).withColumn("s", steps).where("s.at is not null").withColumns(
        {"month": F.col("s.at"), "n": F.col("s.n")}).drop("s", "until")


def _distinct(changes: DataFrame, entity: str, name: str) -> DataFrame:
    """Changes of the number of distinct ``entity`` per provider and month."""
    per = changes.where(F.col(entity).isNotNull()).groupBy("Provider", entity, "month").agg(F.sum("n").alias("n"))
    w = Window.partitionBy("Provider", entity).orderBy("month")
    now = F.sum("n").over(w)
    per = per.withColumn("now", now).withColumn("was", F.col("now") - F.col("n"))
    return per.groupBy("Provider", "month").agg(F.sum((F.col("now") > 0).cast("int") - (F.col("was") > 0).cast("int")).alias(name))


def feature_history(versions: DataFrame) -> DataFrame:
    """(month, Provider, Claim_Count, Patient_Count, Phys_Count, Avg_Cost) for every month in which
    anything was received and every provider with a claim known by its end.

    ``versions`` are all received claim versions with PatientType, ClaimID, received_at, Provider,
    BeneID, AttendingPhysician and the two amounts.  Amounts are summed as decimals, so withdrawn
    ones leave no trace."""
    changes = _changes(versions)
    cost = (F.col("InscClaimAmtReimbursed").cast("decimal(18,6)") + F.coalesce("DeductibleAmtPaid", F.lit(0)).cast("decimal(18,6)"))
    signed = lambda c: F.sum(F.when(F.col("InscClaimAmtReimbursed").isNotNull(), c * F.col("n")))
    per = changes.groupBy("Provider", "month").agg(F.sum("n").alias("claims"), signed(cost).alias("cost"), signed(F.lit(1)).alias("priced"))
    for entity, name in (("BeneID", "patients"), ("AttendingPhysician", "physicians")):
        per = per.join(_distinct(changes, entity, name), ["Provider", "month"], "left")
    months = versions.select(F.trunc("received_at", "month").alias("month")).distinct()
    first = per.groupBy("Provider").agg(F.min("month").alias("first"))
    every = first.join(F.broadcast(months), F.col("month") >= F.col("first")).select("Provider", "month")
    so_far = Window.partitionBy("Provider").orderBy("month")
    total: dict[str, Column] = {c: F.coalesce(F.sum(c).over(so_far), F.lit(0)) for c in ("claims", "cost", "priced", "patients", "physicians")}
    out = every.join(per, ["Provider", "month"], "left").select("month", "Provider", *[v.alias(c) for c, v in total.items()])
    count = lambda c, name: F.col(c).cast("bigint").alias(name)
    return out.where("claims > 0").select("month", "Provider", count("claims", "Claim_Count"), count("patients", "Patient_Count"), count(
        "physicians", "Phys_Count"), F.try_divide(F.col("cost").cast("double"), F.col("priced").cast("double")).alias("Avg_Cost"))
