"""The model frame: provider features, label, holdout flag and design-matrix presets.

Label-derived graph features (fraudulent neighbours) are computed from the
labels of *training* providers only, so the holdout's labels never reach a
feature, a scaler or a fitted model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.ml.sampling import stratified_split
from claimlens.operators import features as fe
from claimlens.operators.graph import network_features
from claimlens.operators.labels import labelled_providers
from claimlens.operators.quantiles import exact_quantiles
from claimlens.plans.common import claims, labels, patients
from claimlens.session import new_work_dir

# Columns divided by the provider's patients in the normalised presets.
NORMALISED = ["Gender1", "Race1", "Race2", "Race3"] + [f"ChronicCond_{c}_2" for c in fe.FEATURE_CONDITIONS]
FLAGS = ["Both_Service", "Inpatient", "Outpatient", "isFraudConnected"]
NUMERIC = [c for c in fe.FEATURE_ORDER if c not in ("Provider", "PotentialFraud", "Service_Type")]

# Design-matrix presets: dropped columns, columns left unscaled, and whether the
# demographic counts are normalised and fraud neighbours divided by degree.
PRESETS = {
    "final": dict(drop=["Inpatient_Count", "Outpatient_Count", "Patient_Count", "DuplicateClaims", "Claim_Count"],
                  unscaled=FLAGS, normalise=True),
    "final_tree": dict(drop=["Both_Service", "Inpatient", "Outpatient", "Inpatient_Count", "Outpatient_Count",
                             "Patient_Count", "DuplicateClaims", "Claim_Count"],
                       unscaled=["Service_Code", "isFraudConnected"], normalise=True, encode=True),
    "tree": dict(drop=["Both_Service", "Inpatient", "Outpatient"], unscaled=["Service_Code", "isFraudConnected"],
                 normalise=True, encode=True),
    "full": dict(drop=[], unscaled=FLAGS, normalise=False),
    "reduced": dict(drop=["Both_Service", "Inpatient", "Outpatient", "Gender2", "Race5", "Inpatient_Count",
                          "Outpatient_Count"], unscaled=["isFraudConnected"], normalise=False),
    "reduced_gain": dict(drop=["Both_Service", "Inpatient", "Gender2", "Race5"], unscaled=["Outpatient", "isFraudConnected"],
                         normalise=False),
}
# A compact profile used by neighbour models: volume, reach, mix, duplicates and cost.
CORE = ["Claim_Count", "Patient_Count", "Phys_Count", "Norm_Inpatient_Count", "Duplicate_Claims_Percent", "Avg_Cost"]


def written(rows: DataFrame, name: str, partitions: int = 0) -> DataFrame:
    """``rows`` written once and read back.  A study plans thousands of short jobs over the
    same rows; read from a table, they don't carry the plan that made them."""
    path = f"{new_work_dir(rows.sparkSession, 'study')}/{name}"
    (rows.repartition(partitions) if partitions else rows).write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def model_frame(spark: SparkSession, source_dir: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    """One row per labelled train provider with claims: Provider, label, holdout and
    every numeric feature (nulls as 0), plus Norm_FraudNeighbors."""
    lab = labelled_providers(labels(spark, source_dir)).withColumnRenamed("PotentialFraud", "label")
    c = claims(spark, source_dir, fe.CLAIM_FEATURE_COLUMNS, split="train")
    base = fe.base_features(c, patients(spark, source_dir), "train").drop("NoPhysicianCount")
    rows = base.join(lab, on="Provider", how="inner")
    rows = stratified_split(rows, "Provider", "label", test, seed)
    # Neighbour labels from training providers only.
    train_labels = (rows.where(~F.col("holdout"))
                    .select("Provider", F.when(F.col("label") == 1, "Yes").otherwise("No").alias("PotentialFraud"),
                            F.lit("train").alias("split")))
    net = network_features(claims(spark, source_dir, ["Provider", "AttendingPhysician"], split="train"), train_labels)
    rows = rows.join(net, on="Provider", how="left")
    rows = rows.withColumn("Service_Code", F.when(F.col("Service_Type") == "Both_Service", 0)
                           .when(F.col("Service_Type") == "Inpatient", 1).otherwise(2))
    rows = rows.withColumn("Norm_FraudNeighbors", F.coalesce(
        F.try_divide(F.col("FraudNeighbor_Count").cast("double"), F.col("NetworkDegree").cast("double")), F.lit(0.0)))
    num = NUMERIC + ["Service_Code", "Norm_FraudNeighbors"]
    return rows.select("Provider", "label", "holdout",
                       *[F.coalesce(F.col(x).cast("double"), F.lit(0.0)).alias(x) for x in num])


def preset_columns(preset: str) -> tuple[list[str], list[str]]:
    """(scaled, unscaled) feature columns of a preset."""
    p = PRESETS[preset]
    cols = [c for c in NUMERIC if c not in p["drop"]]
    if p.get("encode"):
        cols = cols + ["Service_Code"]
    if p["normalise"]:
        cols = cols + ["Norm_FraudNeighbors"]
    unscaled = [c for c in cols if c in p["unscaled"]]
    return [c for c in cols if c not in unscaled], unscaled


def apply_preset(frame: DataFrame, preset: str) -> DataFrame:
    """Select a preset's columns; normalised presets divide the demographic counts by
    the provider's patients (0 when it has none)."""
    scaled, unscaled = preset_columns(preset)
    out = frame
    if PRESETS[preset]["normalise"]:
        for c in NORMALISED:
            if c in scaled:
                out = out.withColumn(c, F.coalesce(F.try_divide(F.col(c), F.col("Patient_Count")), F.lit(0.0)))
    return out.select("Provider", "label", "holdout", *scaled, *unscaled)


def robust_stats(train: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Per column: (median, IQR) from exact quantiles; an IQR of 0 becomes 1."""
    long = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns
    ])).alias("s")).select("s.column_name", "s.value")
    q = exact_quantiles(long, "value", [0.25, 0.5, 0.75], by=["column_name"]).collect()
    out = {}
    for r in q:
        iqr = r["q_2"] - r["q_0"]
        out[r["column_name"]] = (r["q_1"], iqr if iqr != 0 else 1.0)
    return out


def robust_scale(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """(x - median) / IQR for the columns in ``stats``; other columns unchanged."""
    return df.withColumns({c: (F.col(c) - F.lit(m)) / F.lit(i) for c, (m, i) in stats.items()})
