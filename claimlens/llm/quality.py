"""Text quality as a sparse rule ensemble.

Shallow trees are fitted to statistics of labelled texts.  Each path from a tree's
root is a conjunction of comparisons: a rule.  A lasso logistic regression weighs the
rules, which drops most of them, and the remaining ones are compiled into one Spark
column expression, so scoring is a plain projection that can be read and stored.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.common import labelled_sample, stored

MAX_TRAINING_ROWS = 50_000
Condition = tuple[str, bool, float]  # statistic, whether at most (else above), threshold
NAMES = ("log_chars", "log_words", "word_chars", "distinct_words", "distinct_lines", "line_words",
         "upper", "letters", "digits", "symbols", "stops")


def _share(of: str, pattern: str) -> Column:
    """Share of the characters of ``of`` that ``pattern`` matches."""
    rest = F.length(F.regexp_replace(of, pattern, ""))
    return 1 - rest / F.greatest(F.length(of), F.lit(1))


def _statistics() -> dict[str, Column]:
    """The statistics by name, over the columns _text, _words and _lines."""
    return {
        "log_chars": F.log1p(F.length("_text")),
        "log_words": F.log1p(F.size("_words")),
        "word_chars": F.length("_text") / (F.size("_words") + 1),
        "distinct_words": F.size(F.array_distinct("_words")) / (F.size("_words") + 1),
        "distinct_lines": F.size(F.array_distinct("_lines")) / F.size("_lines"),
        "line_words": F.log1p(F.size("_words") / F.size("_lines")),
        "upper": _share("_text", r"\p{Lu}+"),
        "letters": _share("_text", r"\p{L}+"),
        "digits": _share("_text", r"[0-9]+"),
        "symbols": _share("_text", r"[^\p{L}\p{N}\s.,;:'\"?!()-]+"),
        "stops": _share("_text", r"[.,;:?!]+"),
    }


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with one ``stat_`` column per statistic; null counts as empty text."""
    text = F.coalesce(text_col, F.lit(""))
    cut = docs.withColumn("_text", text).withColumns({
        "_words": F.filter(F.split("_text", r"\s+"), lambda w: w != ""), "_lines": F.split("_text", "\n")})
    return cut.withColumns({f"stat_{k}": F.round(v, 6).cast("double") for k, v in _statistics().items()}).drop(
        "_text", "_words", "_lines")


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules and an intercept; ``score`` compiles them into a column."""

    intercept: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...]

    def score(self) -> Column:
        total = reduce(lambda a, b: a + b, (F.when(holds(rule), F.lit(w)).otherwise(0.0) for rule, w in self.rules),
                       F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def holds(rule: tuple[Condition, ...]) -> Column:
    return reduce(lambda a, b: a & b, (F.col(f"stat_{s}") <= t if low else F.col(f"stat_{s}") > t for s, low, t in rule))


def tree_rules(forest, names: list[str]) -> list[tuple[Condition, ...]]:
    """Every path of every tree, from the root to each node below it, without repeats."""
    found: dict[tuple[Condition, ...], None] = {}

    def walk(node, path: tuple[Condition, ...]) -> None:
        if path:
            found[tuple(sorted(set(path)))] = None
        if node.subtreeDepth() > 0:
            split = node.split()
            for low, child in ((True, node.leftChild()), (False, node.rightChild())):
                walk(child, (*path, (names[split.featureIndex()], low, float(split.threshold()))))

    for tree in forest.trees:
        walk(tree._java_obj.rootNode(), ())
    return list(found)


def fit_rules(labelled: DataFrame, label_col: str = "label", trees: int = 20, depth: int = 3, penalty: float = 0.002,
              max_rows: int = MAX_TRAINING_ROWS, seed: int = 7) -> RuleEnsemble:
    """Fit the ensemble to rows with ``stat_`` columns and a 0/1 label.  Beyond
    ``max_rows`` labelled rows, a seeded sample of about that size is used.  With fewer
    than two classes, the ensemble has no rules and scores every text alike."""
    data = stored(labelled.where(F.col(label_col).isin(0, 1)).select(
        F.col(label_col).cast("double").alias("label"), *[f"stat_{s}" for s in NAMES]), "quality-statistics")
    n, positive = data.agg(F.count("*"), F.sum("label")).first()
    if not positive or positive == n:
        return RuleEnsemble(8.0 if positive else -8.0 if n else 0.0, ())
    if n > max_rows:
        data = data.sample(max_rows / n, seed)
    # Rare classes count as much as frequent ones while rules are sought, not in the score.
    data = data.withColumn("weight", F.when(F.col("label") == 1, n / (2 * positive)).otherwise(n / (2 * (n - positive))))
    names = list(NAMES)
    vectors = VectorAssembler(inputCols=[f"stat_{s}" for s in names], outputCol="stats").transform(data).cache()
    forest = RandomForestClassifier(featuresCol="stats", weightCol="weight", numTrees=trees, maxDepth=depth,
                                    featureSubsetStrategy="all", subsamplingRate=0.5, seed=seed).fit(vectors)
    rules = tree_rules(forest, names)
    fired = vectors.select("label", F.array(*[holds(r).cast("double") for r in rules]).alias("fired"))
    from pyspark.ml.functions import array_to_vector
    lasso = LogisticRegression(featuresCol="rules", elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False)
    model = lasso.fit(fired.select("label", array_to_vector("fired").alias("rules")))
    vectors.unpersist()
    weights = [(r, float(w)) for r, w in zip(rules, model.coefficients, strict=True) if w]
    return RuleEnsemble(float(model.intercept), tuple(weights))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", max_rows: int = MAX_TRAINING_ROWS, **options) -> DataFrame:
    """One row per row of ``docs``: its id, score (0 to 1) and predicted (score >= 0.5).

    ``labels`` (id, label) names the rows to learn from; of more than ``max_rows`` of them, a
    seeded sample is used.  Only the text's statistics are inputs.  Null and empty texts are
    scored like any other.  Rows that repeat an id are scored each by its own text, and all of them
    are learned from where the id has a label.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col), F.col(label_col).alias("_label"))
    learn = with_statistics(labelled_sample(docs.select(id_col, text_col), known, id_col, max_rows), text_col)
    model = fit_rules(learn, "_label", max_rows=max_rows, **options)
    scored = with_statistics(docs.select(id_col, text_col), text_col).withColumn("score", model.score())
    return scored.select(id_col, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
