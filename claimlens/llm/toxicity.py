"""Toxicity categories by a classifier chain.

Categories are predicted one after another, each by a linear model over the words of
the text and the probabilities of the categories before it.  While training, those
probabilities come from models that did not see the row (out-of-fold predictions), so
a later model learns how far it can rely on them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.common import labelled_sample, stored

MAX_TRAINING_ROWS = 50_000
VOCABULARY = 2_000
FOLDS = 3
LEAST_POSITIVES = 12


def words(text_col: str) -> Column:
    """Distinct lower-case words of the whole text."""
    return F.array_distinct(F.split(F.lower(F.coalesce(text_col, F.lit(""))), r"[^\p{L}\p{N}]+"))


def telling_words(labelled: DataFrame, category: str, size: int = VOCABULARY) -> list[str]:
    """The words most over-represented in texts of ``category``, by how surely their share
    among those texts exceeds their share among all."""
    n, positive = labelled.agg(F.count("*"), F.sum(category)).first()
    if not positive:
        return []
    share = positive / n
    counts = labelled.select(category, F.explode(words("text")).alias("word")).where("word <> ''").groupBy("word").agg(
        F.sum(category).alias("hits"), F.count("*").alias("texts"))
    surplus = (F.col("hits") - share * F.col("texts")) / F.sqrt(share * (1 - share) * F.col("texts") + 1e-9)
    top = counts.where("hits >= 2").withColumn("surplus", surplus).where("surplus > 3").orderBy(
        F.desc("surplus"), "word").limit(size)
    return [r.word for r in top.select("word").collect()]


WORDS = regex.compile(r"[\p{L}\p{N}]+")


def told(text: str | None, number: dict[str, int]) -> list[int]:
    """Numbers of the vocabulary's words that stand in ``text``."""
    return sorted({number[w] for w in WORDS.findall((text or "").lower()) if w in number})


def fit_linear(rows: np.ndarray, cols: np.ndarray, more: np.ndarray, y: np.ndarray, size: int, penalty: float = 1e-4,
               steps: int = 400) -> np.ndarray:
    """Logistic regression by accelerated gradient descent.  Text rows[i] has word cols[i];
    ``more`` has further columns (the last is constant).  Returns one weight per column."""
    n, w = len(y), np.zeros(size + more.shape[1])
    widest = np.bincount(rows, minlength=n).max(initial=0) + more.shape[1]
    rate, ahead = 4.0 / widest, w
    for t in range(steps):
        p = 1 / (1 + np.exp(-predict_linear(ahead, rows, cols, more, n)))
        slope = np.concatenate([np.bincount(cols, (p - y)[rows], size), more.T @ (p - y)]) / n + penalty * ahead
        # Words are rare: each weight's step is as long as its column allows.
        if t == 0:
            often = np.concatenate([np.bincount(cols, minlength=size), (more ** 2).sum(axis=0)]) / n
            rate = rate / np.maximum(often, 1e-3)
        new = ahead - rate * slope
        w, ahead = new, new + t / (t + 3) * (new - w)
    return w


def predict_linear(w: np.ndarray, rows: np.ndarray, cols: np.ndarray, more: np.ndarray, n: int) -> np.ndarray:
    size = len(w) - more.shape[1]
    return np.clip(np.bincount(rows, w[cols], n) + more @ w[size:], -40, 40)


@dataclass
class Chain:
    """The categories in their order with one weight vector each: a weight per word of the
    vocabulary, per earlier category, and a constant.  Texts whose last category reaches
    the probability ``cut`` belong to it."""

    vocabulary: list[str]
    categories: list[str]
    weights: list[list[float]]
    cut: float = 0.5

    def probabilities(self, texts: list[list[int]]) -> np.ndarray:
        rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        cols = np.array([c for t in texts for c in t], np.int64)
        out = np.zeros((len(texts), 0))
        for w in self.weights:
            more = np.column_stack([out, np.ones(len(texts))])
            z = predict_linear(np.array(w), rows, cols, more, len(texts))
            out = np.column_stack([out, 1 / (1 + np.exp(-z))])
        return out


def best_cut(p: np.ndarray, y: np.ndarray) -> float:
    """The probability from which on texts count as positive for the highest F1 measure,
    midway to the next lower one."""
    order = np.argsort(-p, kind="stable")
    p, hits = p[order], np.cumsum(y[order])
    f1 = 2 * hits / (np.arange(1, len(y) + 1) + y.sum())
    k = int(np.argmax(np.where(np.append(p[1:] < p[:-1], True), f1, -1.0)))
    return float(p[k] + p[min(k + 1, len(p) - 1)]) / 2


def train_chain(texts: list[list[int]], flags: np.ndarray, fold: np.ndarray, size: int) -> tuple[list[list[float]], float]:
    """Weights of every category, and the cut of the last; each but the first sees
    out-of-fold probabilities of the categories before it."""
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    cols = np.array([c for t in texts for c in t], np.int64)
    before, weights = np.ones((len(texts), 1)), []
    for y in flags.T:
        weights.append(fit_linear(rows, cols, before, y, size).tolist())
        unseen = np.zeros(len(y))
        for f in np.unique(fold):
            learn = fold != f
            place = np.cumsum(learn) - 1
            part = learn[rows]
            w = fit_linear(place[rows[part]], cols[part], before[learn], y[learn], size) if learn.any() else np.zeros(
                size + before.shape[1])
            unseen[~learn] = 1 / (1 + np.exp(-predict_linear(w, rows, cols, before, len(y))[~learn]))
        before = np.column_stack([before[:, :-1], unseen, np.ones(len(y))])
    return weights, best_cut(unseen, flags[:, -1])


def fit_chain(labelled: DataFrame, categories: list[str], folds: int = FOLDS, max_rows: int = MAX_TRAINING_ROWS,
              seed: int = 7) -> Chain:
    """Fit the chain to stored rows with ``text`` and one 0/1 column per category, the
    last of which is the one that matters most.  The vocabulary is counted over all of
    them.  Beyond ``max_rows`` of them, the weights are fitted to a seeded
    sample of about that size, of which one task sees only the vocabulary's words.
    Categories with too few positive texts to learn from are left out, but never the last."""
    n, *positives = labelled.agg(F.count("*"), *[F.sum(c) for c in categories]).first()
    last = categories[-1]
    categories = [c for c, p in zip(categories[:-1], positives, strict=False) if (p or 0) >= LEAST_POSITIVES] + [last]
    vocabulary = telling_words(labelled, last)
    if not vocabulary:
        return Chain([], [last], [])
    number = {w: i for i, w in enumerate(vocabulary)}

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([pa.array([told(t.as_py(), number) for t in b.column(0)], pa.list_(pa.int32())),
                                              *b.columns[1:]], names=["told", "flags", "fold"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, flags, fold = [], [], []
        for b in batches:
            for seen, column in zip((texts, flags, fold), b.columns, strict=True):
                seen += column.to_pylist()
        if texts:
            weights, cut = train_chain(texts, np.array(flags, float), np.array(fold), len(vocabulary))
            yield pa.RecordBatch.from_pydict({"place": list(range(len(weights))), "weights": weights, "cut": [cut] * len(weights)})

    sample = labelled.sample(max_rows / n, seed) if n > max_rows else labelled
    sample = sample.select("text", F.array(*[F.col(c).cast("int") for c in categories]).alias("flags"),
                           F.pmod(F.xxhash64("text"), F.lit(folds)).cast("int").alias("fold"))
    rows = stored(sample.mapInArrow(find, "told array<int>, flags array<int>, fold int"), "telling-words")
    fitted = rows.coalesce(1).mapInArrow(train, "place bigint, weights array<double>, cut double").collect()
    return Chain(vocabulary, categories, [r.weights for r in sorted(fitted, key=lambda r: r.place)], fitted[0].cut)


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                   kind_col: str = "lang", max_rows: int = MAX_TRAINING_ROWS, **options) -> Chain:
    """The chain fitted to the documents that ``labels`` (id, 0/1 label) names; of more than
    ``max_rows`` labels, a seeded sample is used.

    The chain first predicts toxicity of each kind in ``kind_col`` (such as toxic text in one
    language) with enough toxic labelled rows to learn from, then toxicity as such.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col), F.col(label_col).cast("int").alias("any"))
    rows = docs.select(id_col, F.col(kind_col).alias("_kind"), F.col(text_col).alias("text"))
    learn = stored(labelled_sample(rows, known, id_col, max_rows), "labelled-documents")
    kinds = [r[0] for r in learn.where("any = 1 and _kind is not null").groupBy("_kind").count().where(
        F.col("count") >= LEAST_POSITIVES).orderBy(F.desc("count"), "_kind").collect()]
    names = {f"kind{k}": kind for k, kind in enumerate(kinds)} | {"any": "toxic"}
    flags = [F.coalesce(F.col("any") * (F.col("_kind") == kind).cast("int"), F.lit(0)).alias(f"kind{k}") for k, kind in enumerate(kinds)]
    chain = fit_chain(learn.select("text", *flags, "any"), list(names), max_rows=max_rows, **options)
    return replace(chain, categories=[names[c] for c in chain.categories])


def probabilities(chain: Chain) -> Callable:
    """Column function from a text to its probability in each of the chain's categories; null
    and texts without words get zeros."""
    number = {w: i for i, w in enumerate(chain.vocabulary)}

    @F.arrow_udf("array<double>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for b in batches:
            texts = [t.as_py() or "" for t in b]
            p = chain.probabilities([told(t, number) for t in texts]) if chain.weights else np.zeros((len(texts), 1))
            p[[not WORDS.search(t) for t in texts]] = 0.0
            yield pa.array(p.tolist(), pa.list_(pa.float64()))

    return score


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   threshold: float | None = None, **options) -> DataFrame:
    """One row per row of ``docs``: its id, categories (a map from category to probability),
    score (probability that the text is toxic) and toxic (score >= ``threshold``; by default
    the one that best tells toxic from clean among labelled texts scored by models that did
    not see them, since scores are lower where toxic texts are rarer).

    The model comes from ``learn_toxicity``, which takes ``options``.  Only words of the text are
    inputs; null and empty texts have none and are not toxic.  Rows that repeat an id are scored each by
    its own text.
    """
    chain = learn_toxicity(docs, labels, id_col, text_col, **options)
    scored = docs.select(F.col(id_col).cast("bigint").alias(id_col), probabilities(chain)(text_col).alias("_p"))
    score = F.element_at("_p", -1)
    return scored.select(id_col, F.map_from_arrays(F.array(*map(F.lit, chain.categories)), "_p").alias("categories"), score.alias("score"),
                         (score >= (chain.cut if threshold is None else threshold)).alias("toxic"))
