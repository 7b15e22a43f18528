"""Classification metrics computed as one aggregate over (label, predicted) rows.

The business gain prices each provider flagged for investigation at 8 hours of
a 20-dollar-an-hour investigator (160 dollars) and each fraudulent provider at
1876.7 dollars of recoverable value.  It is 1 for a perfect rule and
-1.0932 (to 4 places) for flagging nobody.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Gain constants: value recovered per fraudulent provider, investigator hours per
# flagged provider and the hourly rate.
# A metric is a function of ``total``, which sums a column expression over all judged rows.
# Expressions may use label, predicted (0 or 1) and any other column of the rows.
Metric = Callable[[Callable[[Column], Column]], Column]
FRAUD_VALUE = 1876.7
INVESTIGATION_HOURS = 8
HOURLY_RATE = 20


def confusion_counts(pred: DataFrame, label: str = "label", prediction: str = "predicted") -> DataFrame:
    """One row of TP, FP, FN and TN (bigint)."""
    y, p = F.col(label), F.col(prediction)
    return pred.agg(
        F.count_if((y == 1) & (p == 1)).alias("TP"),
        F.count_if((y == 0) & (p == 1)).alias("FP"),
        F.count_if((y == 1) & (p == 0)).alias("FN"),
        F.count_if((y == 0) & (p == 0)).alias("TN"),
    )


def _div0(a: Column, b: Column) -> Column:
    """a / b, 0 when undefined."""
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def gain_expr(tp: Column, fp: Column, fn: Column, value: float = FRAUD_VALUE,
              hours: float = INVESTIGATION_HOURS, rate: float = HOURLY_RATE) -> Column:
    """(V*(TP-FN) - c*(TP+FP)) / ((V-c)*(TP+FN)); null when there are no positives."""
    cost = float(hours * rate)
    num = F.lit(value) * (tp - fn).cast("double") - F.lit(cost) * (tp + fp).cast("double")
    den = F.lit(value - cost) * (tp + fn).cast("double")
    return F.try_divide(num, den)


def binary_metrics(pred: DataFrame, label: str = "label", prediction: str = "predicted") -> DataFrame:
    """recall, precision, f1 and accuracy of class 1; undefined ratios are 0."""
    c = confusion_counts(pred, label, prediction)
    tp, fp, fn, tn = (F.col(x) for x in ("TP", "FP", "FN", "TN"))
    return c.select(
        _div0(tp, tp + fn).alias("recall"),
        _div0(tp, tp + fp).alias("precision"),
        _div0(2 * tp, 2 * tp + fp + fn).alias("f1"),
        _div0(tp + tn, tp + tn + fp + fn).alias("accuracy"),
    )


def classification_report(pred: DataFrame, label: str = "label", prediction: str = "predicted") -> DataFrame:
    """Per-class precision, recall, f1 and support, plus macro and weighted means."""
    c = confusion_counts(pred, label, prediction)
    tp, fp, fn, tn = (F.col(x) for x in ("TP", "FP", "FN", "TN"))

    def cls(hit, pred_n, actual_n):
        p = _div0(hit, pred_n)
        r = _div0(hit, actual_n)
        f = _div0(2 * p * r, p + r)
        return p, r, f

    p1, r1, f1 = cls(tp, tp + fp, tp + fn)
    p0, r0, f0 = cls(tn, tn + fn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    n = s0 + s1
    rows = c.select(
        p0.alias("p0"), r0.alias("r0"), f0.alias("f0"), s0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), f1.alias("f1"), s1.alias("s1"), n.alias("n"),
    )

    def w(a, b):
        return _div0(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))

    def entry(name, p, r, f, support):
        return F.struct(F.lit(name).alias("row_label"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), support.cast("bigint").alias("support"))

    entries = F.array(
        entry("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        entry("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        entry("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
              (F.col("f0") + F.col("f1")) / 2, F.col("n")),
        entry("weighted avg", w("p0", "p1"), w("r0", "r1"), w("f0", "f1"), F.col("n")),
    )
    return rows.select(F.inline(entries)).select(
        "row_label", "precision", "recall", "f1", F.col("support").cast("bigint").alias("support"))


def business_gain(pred: DataFrame, label: str = "label", prediction: str = "predicted") -> DataFrame:
    """One row: TP, FP, FN and the business gain."""
    c = confusion_counts(pred, label, prediction)
    return c.select("TP", "FP", "FN", gain_expr(F.col("TP"), F.col("FP"), F.col("FN")).alias("gain"))


def rule_gains(pred: DataFrame, rules: dict, label: str = "label") -> DataFrame:
    """TP, FP, FN and business gain of several prediction rules over the same rows.

    ``rules`` maps a rule name to a 0/1 prediction column expression; one row per rule.
    """
    spark = pred.sparkSession
    y = F.col(label)
    long = pred.select(y.alias("label"), F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), expr.cast("int").alias("p")) for name, expr in rules.items()
    ])).alias("r")).select("label", "r.rule", F.col("r.p").alias("p"))
    yy, p = F.col("label"), F.col("p")
    c = long.groupBy("rule").agg(
        F.count_if((yy == 1) & (p == 1)).alias("TP"),
        F.count_if((yy == 0) & (p == 1)).alias("FP"),
        F.count_if((yy == 1) & (p == 0)).alias("FN"))
    names = spark.createDataFrame([(n,) for n in rules], "rule string")
    c = names.join(c, on="rule", how="left").na.fill(0, ["TP", "FP", "FN"])
    return c.select("rule", "TP", "FP", "FN", gain_expr(F.col("TP"), F.col("FP"), F.col("FN")).alias("gain"))


def _hits(total: Callable[[Column], Column]) -> tuple[Column, Column, Column]:
    """True positives, false positives and false negatives."""
    y, p = F.col("label"), F.col("predicted")
    return tuple(total(c.cast("int")) for c in ((y == 1) & (p == 1), (y == 0) & (p == 1), (y == 1) & (p == 0)))


def _gain(total):
    return gain_expr(*_hits(total))


def _recall(total):
    tp, _, fn = _hits(total)
    return _div0(tp, tp + fn)


def _f1(total):
    tp, fp, fn = _hits(total)
    return _div0(2 * tp, 2 * tp + fp + fn)


METRICS: dict[str, Metric] = {"gain": _gain, "recall": _recall, "f1": _f1}


def scores_by(pred: DataFrame, keys: list[str], metrics: dict[str, Metric] = METRICS) -> DataFrame:
    """Each group of predictions with its ``metrics`` by name; by default business gain, recall and f1."""
    return pred.groupBy(*keys).agg(*[m(F.sum).alias(name) for name, m in metrics.items()])


def cutoff_scores(rows: DataFrame, value: str, metrics: dict[str, Metric]) -> DataFrame:
    """``metrics`` of flagging all rows whose ``value`` is at least a cutoff, for every distinct
    value as the cutoff: (cutoff, one column per metric).

    What a row adds to a metric's sums depends on whether it is flagged.  Both amounts are
    summed per distinct value first; running sums over those then give every cutoff, so no
    row is judged more than once."""
    sums: list[Column] = []

    def total(part: Column) -> Column:
        sums.append(part)
        return F.col(f"_total{len(sums) - 1}")

    scores = [m(total).alias(name) for name, m in metrics.items()]
    per = None
    for flagged in (0, 1):
        judged = rows.withColumn("predicted", F.lit(flagged)).groupBy(F.col(value).alias("cutoff")).agg(
            *[F.coalesce(F.sum(c), F.lit(0)).alias(f"_{'if' if flagged else 'un'}{i}") for i, c in enumerate(sums)])
        per = judged if per is None else per.join(judged, "cutoff")
    from_here, before = Window.orderBy(F.desc("cutoff")), Window.orderBy("cutoff").rowsBetween(Window.unboundedPreceding, -1)
    totals = [(F.sum(f"_if{i}").over(from_here) + F.coalesce(F.sum(f"_un{i}").over(before), F.lit(0))).alias(f"_total{i}")
              for i in range(len(sums))]
    return per.select("cutoff", *totals).select("cutoff", *scores)
