"""Fraud classifiers on the scaled design matrix.

Every model is fitted on Spark: MLlib estimators where one exists, and for the
discriminant models a distributed moment pass (see ``diagnostics.moments``)
followed by a d x d solve on the driver.  Scoring is a built-in expression or a
vectorised pandas UDF over Arrow batches.  Each ``fit_*`` returns a function
that maps a frame with a ``features`` vector to one with ``prediction``.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier, LinearSVC, LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.ml.diagnostics import moments

Scorer = Callable[[DataFrame], DataFrame]


def _mllib(model) -> Scorer:
    def score(df: DataFrame) -> DataFrame:
        return model.transform(df)
    score.model = model
    return score


def fit_logistic(train: DataFrame, C: float = 0.237, penalty: str = "l2", max_iter: int = 100) -> Scorer:
    """Penalised logistic regression; C is the inverse penalty strength on the summed
    loss, so MLlib's mean-loss penalty is 1 / (C * n)."""
    if C <= 0:
        raise ValueError("C must be positive")
    n = train.count()
    mix = {"l2": 0.0, "l1": 1.0, "elasticnet": 0.5}[penalty]
    lr = LogisticRegression(regParam=1.0 / (C * n), elasticNetParam=mix, standardization=False, maxIter=max_iter)
    return _mllib(lr.fit(train))


def fit_sgd_logistic(train: DataFrame, alpha: float = 1e-4, max_iter: int = 100) -> Scorer:
    """Mean logistic loss plus alpha / 2 times the squared weights."""
    lr = LogisticRegression(regParam=alpha, elasticNetParam=0.0, standardization=False, maxIter=max_iter)
    return _mllib(lr.fit(train))


def class_weights(train: DataFrame) -> DataFrame:
    """Add ``w`` = rows / (2 * rows of the class)."""
    sizes = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(sizes.values())
    w = F.when(F.col("label") == 1, F.lit(n / (2.0 * sizes.get(1, 1)))).otherwise(F.lit(n / (2.0 * sizes.get(0, 1))))
    return train.withColumn("w", w)


def fit_linear_svm(train: DataFrame, C: float = 1.0, balanced: bool = True, max_iter: int = 100) -> Scorer:
    """Hinge-loss linear classifier, classes weighted by rows / (2 * class rows)."""
    n = train.count()
    t = class_weights(train) if balanced else train.withColumn("w", F.lit(1.0))
    svc = LinearSVC(regParam=1.0 / (C * n), weightCol="w", standardization=False, maxIter=max_iter)
    return _mllib(svc.fit(t))


def fourier_features(d: int, gamma: float, components: int = 200, seed: int = 42) -> Callable[[DataFrame], DataFrame]:
    """Random Fourier features approximating the kernel exp(-gamma |x - y|^2)
    (Rahimi and Recht): z(x) = sqrt(2 / D) cos(W x + b)."""
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(d, components))
    b = rng.uniform(0.0, 2.0 * math.pi, size=components)
    scale = math.sqrt(2.0 / components)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def rff(xs: pd.Series) -> pd.Series:
        x = np.stack(xs.to_numpy())
        return pd.Series(list(scale * np.cos(x @ w + b)))

    def transform(df: DataFrame) -> DataFrame:
        return df.withColumn("features", array_to_vector(rff(vector_to_array("features"))))
    return transform


def fit_rbf_svm(train: DataFrame, C: float = 0.01, gamma: float | None = None, components: int = 200,
                seed: int = 42) -> Scorer:
    """Approximate radial-kernel machine: random Fourier features, then a linear SVM.
    ``gamma`` defaults to 1 / d.  In a wide profile most providers lie far apart, so a
    large ``C`` learns them by heart; the default keeps the surface smooth."""
    d = len(train.select("features").first()["features"])
    g = gamma if gamma is not None else 1.0 / d
    fmap = fourier_features(d, g, components, seed)
    inner = fit_linear_svm(fmap(train), C=C, balanced=True)

    def score(df: DataFrame) -> DataFrame:
        return inner(fmap(df))
    return score


def _class_moments(train: DataFrame):
    arr = train.select("label", vector_to_array("features").alias("a"))
    d = len(train.select("features").first()["features"])
    wide = arr.select("label", *[F.col("a")[i].alias(f"f{i}") for i in range(d)])
    return moments(wide, [f"f{i}" for i in range(d)], by="label"), d


def _dot_score(w: np.ndarray, b: float) -> Scorer:
    lits = F.array(*[F.lit(float(v)) for v in w])

    def score(df: DataFrame) -> DataFrame:
        prod = F.zip_with(vector_to_array("features"), lits, lambda x, y: x * y)
        s = F.aggregate(prod, F.lit(0.0), lambda acc, x: acc + x) + F.lit(b)
        return df.withColumn("prediction", (s > 0).cast("double"))
    return score


def fit_lda(train: DataFrame) -> Scorer:
    """Linear discriminant: class means, priors and pooled covariance; a
    pseudo-inverse handles the singular covariances that dummy columns cause."""
    m, d = _class_moments(train)
    n0, s0, xx0 = m[0]
    n1, s1, xx1 = m[1]
    mu0, mu1 = s0 / n0, s1 / n1
    sw = (xx0 - n0 * np.outer(mu0, mu0)) + (xx1 - n1 * np.outer(mu1, mu1))
    cov = sw / max(n0 + n1 - 2, 1)
    w = np.linalg.pinv(cov) @ (mu1 - mu0)
    b = -0.5 * (mu0 + mu1) @ w + math.log(n1 / n0)
    return _dot_score(w, b)


def fit_qda(train: DataFrame, reg: float = 0.01, odds_factor: float | None = None) -> Scorer:
    """Quadratic discriminant with one covariance per class, shrunk toward the
    identity by ``reg`` so singular classes stay invertible.  With ``odds_factor``
    it flags at the gain break-even probability instead of the more likely class."""
    m, d = _class_moments(train)
    params = []
    total = sum(v[0] for v in m.values())
    for c in (0, 1):
        n, s, xx = m[c]
        mu = s / n
        cov = (xx - n * np.outer(mu, mu)) / max(n - 1, 1)
        cov = (1 - reg) * cov + reg * np.eye(d)
        sign, logdet = np.linalg.slogdet(cov)
        params.append((mu, np.linalg.pinv(cov), logdet, math.log(n / total)))
    cut = 0.0
    if odds_factor is not None:
        t = gain_threshold(odds_factor)
        cut = math.log(t / (1.0 - t))

    @F.pandas_udf(T.DoubleType())
    def qda(xs: pd.Series) -> pd.Series:
        x = np.stack(xs.to_numpy())
        ll = []
        for mu, inv, logdet, prior in params:
            z = x - mu
            ll.append(-0.5 * np.einsum("ij,jk,ik->i", z, inv, z) - 0.5 * logdet + prior)
        return pd.Series((ll[1] - ll[0] > cut).astype(float))

    def score(df: DataFrame) -> DataFrame:
        return df.withColumn("prediction", qda(vector_to_array("features")))
    return score


def gain_threshold(odds_factor: float = 1.0, value: float = 1876.7, cost: float = 160.0) -> float:
    """Probability above which flagging a provider raises the expected business gain.

    Flagging a fraudulent provider adds 2V to the gain's numerator (one TP more, one
    FN less) and flagging anyone costs c, so the break-even fraud probability is
    c / (2V).  A model fitted on rows whose fraud odds were multiplied by
    ``odds_factor`` (oversampling or class weights) reports odds scaled by the same
    factor, so the threshold moves with it."""
    p = cost / (2.0 * value)
    odds = p / (1.0 - p) * odds_factor
    return odds / (1.0 + odds)


def fit_forest(train: DataFrame, trees: int = 50, depth: int = 4, seed: int = 0,
               odds_factor: float | None = None) -> Scorer:
    """Random forest of entropy-split trees on sqrt(d) random features per split.
    With ``odds_factor`` the forest flags at the gain break-even probability."""
    rf = RandomForestClassifier(numTrees=trees, maxDepth=depth, impurity="entropy", featureSubsetStrategy="sqrt",
                                seed=seed)
    model = rf.fit(train)
    if odds_factor is not None:
        t = gain_threshold(odds_factor)
        model.setThresholds([1.0 - t, t])
    return _mllib(model)


def fit_boosting(train: DataFrame, pos_weight: float = 600.0, rate: float = 0.1, trees: int = 20, depth: int = 3,
                 subsample: float = 0.9, seed: int = 42) -> Scorer:
    """Gradient-boosted trees with fraud rows weighted ``pos_weight``."""
    if not 0 < rate <= 1:
        raise ValueError("the boosting rate must lie in (0, 1]")
    t = train.withColumn("w", F.when(F.col("label") == 1, F.lit(float(pos_weight))).otherwise(F.lit(1.0)))
    gbt = GBTClassifier(weightCol="w", stepSize=rate, maxIter=trees, maxDepth=depth, subsamplingRate=subsample,
                        seed=seed)
    return _mllib(gbt.fit(t))
