"""Model-study jobs: design matrix, scaling, splits, resampling, diagnostics,
neighbour search, clustering and the fraud classifiers' holdout predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.ml import diagnostics
from claimlens.ml.clustering import best_clusterings
from claimlens.ml.experiment import Prepared, holdout_predictions, partitions_for, smote as smote_rows
from claimlens.ml.neighbors import knn
from claimlens.ml.prepare import robust_scale as scale_with, robust_stats, written
from claimlens.ml.sampling import random_oversample as oversample
from claimlens.ml.sampling import stratified_folds as folds_of
from claimlens.ml.sampling import stratified_split as split_of
from claimlens.operators.features import patient_rollup
from claimlens.operators.labels import labelled_providers
from claimlens.plans.common import claims, labels

PROFILE_COLUMNS = ["PatientType", "ClaimID", "BeneID", "Provider", "InscClaimAmtReimbursed", "DeductibleAmtPaid"]


def _profiles(spark: SparkSession, source_dir: str, split: str | None = "train", labelled: bool = True) -> DataFrame:
    """Per provider: Claim_Count, Patient_Count, Avg_Cost (reimbursed + deductible),
    Avg_Reimbursed and Inpatient_Count, from current claims.  Written once, since scaling, sampling
    and clustering read the profiles many times."""
    c = claims(spark, source_dir, PROFILE_COLUMNS, split=split)
    pp = c.groupBy("Provider", "BeneID").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("PatientType") == "Inpatient").alias("n_in"),
        F.sum(F.col("InscClaimAmtReimbursed") + F.coalesce(F.col("DeductibleAmtPaid"), F.lit(0.0))).alias("cost"),
        F.count("InscClaimAmtReimbursed").alias("cost_n"), F.sum("InscClaimAmtReimbursed").alias("reimb"))
    prov = pp.groupBy("Provider").agg(
        F.sum("n").cast("double").alias("Claim_Count"), F.count(F.lit(1)).cast("double").alias("Patient_Count"),
        F.try_divide(F.sum("cost"), F.sum("cost_n").cast("double")).alias("Avg_Cost"),
        F.try_divide(F.sum("reimb"), F.sum("cost_n").cast("double")).alias("Avg_Reimbursed"),
        F.sum("n_in").cast("double").alias("Inpatient_Count"))
    if labelled:
        prov = prov.join(labelled_providers(labels(spark, source_dir)).withColumnRenamed("PotentialFraud", "label"),
                         on="Provider", how="inner")
    return written(prov, "profiles")


def design_matrix(spark: SparkSession, source_dir: str, preset: str = "final") -> DataFrame:
    """The preset's design matrix: one row per labelled train provider with its label,
    holdout flag and robust-scaled features (scaled on training rows; flags unscaled)."""
    prep = Prepared(spark, source_dir, preset)
    return prep.train.unionByName(prep.test).drop("features")


def robust_scale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims, patients and average cost per labelled train provider, each minus its
    median over the interquartile range (1 when the range is 0)."""
    p = _profiles(spark, source_dir)
    cols = ["Claim_Count", "Patient_Count", "Avg_Cost"]
    return scale_with(p.select("Provider", *cols), robust_stats(p, cols))


def stratified_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seeded 80/20 split of labelled providers, stratified by label."""
    lab = labelled_providers(labels(spark, source_dir)).withColumnRenamed("PotentialFraud", "label")
    return split_of(lab, "Provider", "label", 0.2, 42).select("Provider", "label", "holdout")


def stratified_folds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seeded stratified assignment of labelled providers to five folds."""
    lab = labelled_providers(labels(spark, source_dir)).withColumnRenamed("PotentialFraud", "label")
    return folds_of(lab, "Provider", "label", 5, 42).select("Provider", "label", "fold")


def random_oversample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled providers balanced by redrawing minority providers with replacement."""
    lab = labelled_providers(labels(spark, source_dir)).withColumnRenamed("PotentialFraud", "label")
    return oversample(lab, "Provider", "label", 42).select("Provider", "label", F.col("copy").cast("int"))


def smote_oversample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled train providers (x1 claims, x2 distinct patients) plus synthetic
    minority rows on segments to one of the five nearest minority providers."""
    p = _profiles(spark, source_dir).select("Provider", "label", F.col("Claim_Count").alias("x1"),
                                            F.col("Patient_Count").alias("x2"))
    out = smote_rows(p, ["x1", "x2"], ["x1", "x2"], 5, 42)
    return out.select("Provider", "label", "synthetic", "x1", "x2")


CORRELATION_VARIABLES = ["Claim_Count", "Patient_Count", "Avg_Cost", "Inpatient_Count", "label"]


def correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Absolute Pearson correlation of provider features and the label, long form."""
    p = _profiles(spark, source_dir)
    rows = diagnostics.correlation_long(p, CORRELATION_VARIABLES)
    return spark.createDataFrame(rows, "var_a string, var_b string, abs_corr double")


def variance_inflation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Variance inflation factor of each provider feature, no intercept added."""
    p = _profiles(spark, source_dir)
    rows = diagnostics.variance_inflation(p, CORRELATION_VARIABLES[:-1])
    return spark.createDataFrame(rows, "feature string, vif double")


def approx_nearest_providers(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """For every provider with current claims, its ten nearest providers by robust-scaled
    claims, patients and mean reimbursed amount (exact search; ties by Provider)."""
    p = _profiles(spark, source_dir, split=None, labelled=False)
    cols = ["Claim_Count", "Patient_Count", "Avg_Reimbursed"]
    p = p.select("Provider", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in cols])
    s = scale_with(p, robust_stats(p, cols))
    return knn(s, s, "Provider", cols, k).select("Provider", "rank", "neighbor", "distance")


def logistic_fraud_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """L1/L2 logistic regression (C 0.237), penalty tuned on business gain; holdout predictions."""
    return holdout_predictions(spark, source_dir, "logistic", tuned=True)


def sgd_logistic_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logistic loss with an L2 penalty of alpha 1e-4; holdout predictions."""
    return holdout_predictions(spark, source_dir, "sgd_logistic")


def linear_svm_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class-weighted linear SVM; holdout predictions."""
    return holdout_predictions(spark, source_dir, "linear_svm")


def knn_fraud_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """k-nearest-neighbour vote on the robust-scaled core profile, k from 70 to 79 tuned on gain;
    holdout predictions."""
    return holdout_predictions(spark, source_dir, "knn")


def rbf_svm_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate radial-kernel SVM (random Fourier features, gamma 1/d); holdout predictions."""
    return holdout_predictions(spark, source_dir, "rbf_svm")


def linear_discriminant_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Linear discriminant analysis with pooled covariance; holdout predictions."""
    return holdout_predictions(spark, source_dir, "lda")


def quadratic_discriminant_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quadratic discriminant analysis, one regularised covariance per class; holdout predictions."""
    return holdout_predictions(spark, source_dir, "qda")


def random_forest_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entropy random forest (seed 0), depth and tree count tuned on gain; holdout predictions."""
    return holdout_predictions(spark, source_dir, "forest", tuned=True)


def boosted_trees_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gradient-boosted trees with fraud rows weighted 600, tuned on gain; holdout predictions."""
    return holdout_predictions(spark, source_dir, "boosting", tuned=True)


CLUSTER_COLUMNS = ["Claim_Count", "Patient_Count", "Avg_Reimbursed"]


def _cluster_input(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _profiles(spark, source_dir)
    p = p.select("Provider", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in CLUSTER_COLUMNS])
    s = scale_with(p, robust_stats(p, CLUSTER_COLUMNS))
    return written(s, "cluster-input", partitions_for(p.count()))


def cluster_providers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two clusters of labelled train providers by scaled profile; cluster 0 is the larger."""
    data = _cluster_input(spark, source_dir)
    if data.isEmpty():
        return data.select("Provider", F.lit(0).alias("KM_Class"))
    centres, _ = best_clusterings(data, "Provider", CLUSTER_COLUMNS, [2])[2]
    far = [sum((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(CLUSTER_COLUMNS, centre, strict=True)) for centre in centres]
    pred = data.select("Provider", (far[1] < far[0]).cast("int").alias("c"))
    sizes = pred.groupBy("c").agg(F.count(F.lit(1)).alias("n"), F.min("Provider").alias("first"))
    order = sorted(sizes.collect(), key=lambda r: (-r["n"], r["first"]))
    mapping = F.create_map(*[x for i, r in enumerate(order) for x in (F.lit(r["c"]), F.lit(i))])
    return pred.select("Provider", mapping[F.col("c")].cast("int").alias("KM_Class"))


def elbow_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Within-cluster sum of squares for k = 1..9 (k = 1 exact)."""
    data = _cluster_input(spark, source_dir)
    var = data.agg(F.count(F.lit(1)).alias("n"), *[F.var_pop(c).alias(c) for c in CLUSTER_COLUMNS]).first()
    n = var["n"]
    ks = [k for k in range(2, 10) if k <= n]
    found = best_clusterings(data, "Provider", CLUSTER_COLUMNS, ks) if ks else {}
    rows = [(1, float(n * sum(var[c] or 0.0 for c in CLUSTER_COLUMNS)))]
    rows += [(k, found[k][1] if k in found else 0.0) for k in range(2, 10)]
    return spark.createDataFrame(rows, "k int, inertia double")
