"""Fitted classifiers beat flagging nobody on the holdout, and never see it."""

import pytest

from claimlens.ml.experiment import Prepared, holdout_predictions
from claimlens.operators.metrics import business_gain

NOBODY = -1.0932


@pytest.fixture(scope="module")
def prep(spark, sf001):
    return Prepared(spark, sf001)


@pytest.mark.parametrize("model", ["logistic", "sgd_logistic", "linear_svm", "lda", "qda", "rbf_svm", "forest",
                                   "boosting"])
def test_gain_beats_flagging_nobody(spark, sf001, prep, model):
    pred = holdout_predictions(spark, sf001, model, prep=prep)
    assert pred.count() == prep.test.count()
    assert business_gain(pred).first()["gain"] > NOBODY


def test_scaler_uses_training_rows_only(spark, sf001, prep):
    from pyspark.sql import functions as F

    from claimlens.ml.prepare import apply_preset, robust_stats
    train_only = apply_preset(prep.frame, "final").where(~F.col("holdout"))
    assert robust_stats(train_only, prep.scaled_cols) == prep.stats
