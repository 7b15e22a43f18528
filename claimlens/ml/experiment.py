"""The model study: prepare, split, scale, resample, tune, fit and score.

All fitting uses training providers only: the scaler's quantiles, the resampled
rows, the tuning folds and the fraud-neighbour features never see the holdout.
Resampling happens inside each tuning fold, so copies of a provider cannot sit
on both sides of a fold.
"""

from __future__ import annotations

import functools
import itertools
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from threading import Lock

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.ml import models as M
from claimlens.ml.neighbors import knn
from claimlens.ml.prepare import CORE, apply_preset, model_frame, preset_columns, robust_scale, robust_stats, written
from claimlens.ml.sampling import draw, random_oversample, stratified_folds, uniform
from claimlens.operators.metrics import METRICS, Metric, scores_by

FITTERS: dict[str, Callable[..., M.Scorer]] = {
    "logistic": M.fit_logistic,
    "sgd_logistic": M.fit_sgd_logistic,
    "linear_svm": M.fit_linear_svm,
    "rbf_svm": M.fit_rbf_svm,
    "lda": M.fit_lda,
    "qda": M.fit_qda,
    "forest": M.fit_forest,
    "boosting": M.fit_boosting,
}
# Models trained on rows balanced by oversampling; the SVM and boosting weight classes instead.
BALANCED = {"logistic", "sgd_logistic", "rbf_svm", "lda", "qda", "forest", "knn"}
# A covariance for each class needs many rows per dimension: the compact profile.
CORE_MODELS = {"qda"}
# Models that flag at the business-gain break-even probability.
GAIN_THRESHOLD = {"forest", "qda"}
# Short lists of values for studies that tune many models.
GRIDS = {
    "logistic": {"penalty": ["l1", "l2"], "C": [0.25, 4.5]},
    "sgd_logistic": {"alpha": [1e-4, 5e-3]},
    "linear_svm": {"C": [0.1, 2.0]},
    "rbf_svm": {"C": [0.01, 1.0]},
    "lda": {},
    "qda": {"reg": [0.01, 0.1, 0.5]},
    "forest": {"depth": [4, 8], "trees": [20, 60]},
    "boosting": {"rate": [0.05, 0.2], "trees": [10, 20], "depth": [2, 4]},
    "knn": {"k": list(range(70, 80))},
}


def spaced(low: float, high: float, n: int) -> list[float]:
    """``n`` values from ``low`` to ``high`` with equal ratios."""
    return [float(f"{low * (high / low) ** (i / (n - 1)):.3g}") for i in range(n)]


# The full search range of each family's parameters.
RANGES = {
    "logistic": {"penalty": ["l1", "l2"], "C": spaced(0.08, 5.0, 20)},
    "sgd_logistic": {"alpha": spaced(1e-4, 5e-3, 30)},
    "linear_svm": {"C": spaced(0.01, 2.0, 20)},
    "rbf_svm": {"C": spaced(0.001, 2.0, 20)},
    "lda": {},
    "qda": {"reg": spaced(0.01, 0.9, 12)},
    "forest": {"depth": list(range(1, 31)), "trees": list(range(10, 110, 10))},
    "boosting": {"pos_weight": [400.0, 500.0, *map(float, range(600, 750, 10))], "rate": spaced(0.05, 0.3, 6),
                 "trees": list(range(10, 21)), "depth": list(range(2, 15))},
    "knn": {"k": list(range(70, 80))},
}
FOLDS = 5
# Each iteration of a fit is a short Spark job, so several fits share the cluster.
PARALLEL_FITS = 8


MODELS_AT_ONCE = 4


def side_by_side(work: Callable, tasks: Iterable) -> list:
    """``work`` on every task, a few at a time, since single fits leave most of a cluster idle."""
    with ThreadPoolExecutor(MODELS_AT_ONCE) as pool:
        return list(pool.map(work, tasks))


class Prepared:
    """Scaled training and holdout frames of one preset, written for repeated fits."""

    def __init__(self, spark: SparkSession, source_dir: str, preset: str = "final", seed: int = 42):
        frame = written(model_frame(spark, source_dir, seed=seed), "providers")
        self.frame = frame
        self.scaled_cols, self.flag_cols = preset_columns(preset)
        self.columns = self.scaled_cols + self.flag_cols
        wide = apply_preset(frame, preset)
        train = wide.where(~F.col("holdout"))
        self.stats = robust_stats(train, self.scaled_cols)
        asm = VectorAssembler(inputCols=self.columns, outputCol="features")
        scaled = asm.transform(robust_scale(wide, self.stats))
        self.parts = partitions_for(frame.count())
        self.train = written(scaled.where(~F.col("holdout")), "train", self.parts)
        self.test = written(scaled.where(F.col("holdout")), "test", self.parts)
        # The compact profile for neighbour models, scaled on training rows.
        core = frame.select("Provider", "label", "holdout", *CORE)
        core_stats = robust_stats(core.where(~F.col("holdout")), CORE)
        core = robust_scale(core, core_stats)
        self.core_train = written(core.where(~F.col("holdout")), "core-train", self.parts)
        self.core_test = written(core.where(F.col("holdout")), "core-test", self.parts)
        self.seed = seed
        self._made: dict[tuple, DataFrame] = {}
        self._locks: defaultdict[tuple, Lock] = defaultdict(Lock)

    def folds(self, model: str, k: int = FOLDS) -> DataFrame:
        """The training rows that ``model`` reads, with ``fold``; written once for all models."""
        rows, columns = self.rows(model)

        def make() -> DataFrame:
            parts = stratified_folds(self.train.select("Provider", "label"), "Provider", "label", k, self.seed)
            return written(rows.join(parts.select("Provider", "fold"), on="Provider"), "folds", self.parts)

        return self._once(("folds", tuple(columns), k), make)

    def _once(self, key: tuple, make: Callable[[], DataFrame]) -> DataFrame:
        """The rows made for ``key``, by the first of all threads that ask for them."""
        with self._locks[key]:
            if key not in self._made:
                self._made[key] = make()
            return self._made[key]

    def balanced(self, model: str, sampler: str, fold: int | None = None, k: int = FOLDS) -> DataFrame:
        """Training rows for ``model``, without those of ``fold``, balanced by ``sampler``.  Each set
        is made once and shared by all models that read the same columns."""
        rows, columns = self.rows(model)
        learn = rows if fold is None else self.folds(model, k).where(F.col("fold") != fold)
        return self._once((tuple(columns), sampler, fold, k), lambda: balance(learn, columns, sampler, self.seed).persist())

    def release(self) -> None:
        """Free the memory of balanced rows; they are read from their tables if needed again."""
        for rows in self._made.values():
            rows.unpersist()

    def rows(self, model: str, holdout: bool = False) -> tuple[DataFrame, list[str]]:
        """The training (or holdout) rows that ``model`` reads, and its feature columns."""
        if model != "knn" and model not in CORE_MODELS:
            return (self.test if holdout else self.train), self.columns
        rows = self.core_test if holdout else self.core_train
        return VectorAssembler(inputCols=list(CORE), outputCol="features").transform(rows), list(CORE)


# Provider-level frames are small next to claims; iterative fitters run one Spark
# job per iteration, so these frames get partitions sized to their rows.
ROWS_PER_PARTITION = 50_000


def partitions_for(rows: int) -> int:
    return max(1, -(-rows // ROWS_PER_PARTITION))


def smote(train: DataFrame, columns: Sequence[str], neighbor_columns: Sequence[str], k: int = 5,
          seed: int = 42, key: str = "Provider") -> DataFrame:
    """Add (majority - minority) synthetic minority rows a + u (b - a), b one of the k
    nearest minority rows of a on ``neighbor_columns``.  Returns rows with
    ``synthetic``; synthetic rows keep the id of a."""
    spark = train.sparkSession
    sizes = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) < 2:
        return train.withColumn("synthetic", F.lit(False))
    minority = min(sizes, key=lambda c: (sizes[c], c))
    deficit = max(sizes.values()) - sizes[minority]
    base = train.withColumn("synthetic", F.lit(False))
    if deficit == 0:
        return base
    mino = train.where(F.col("label") == minority)
    nb = knn(mino, mino, key, list(neighbor_columns), k)
    counts = nb.groupBy(key).agg(F.count(F.lit(1)).alias("_k"))
    ranked = mino.select(key).join(counts, on=key, how="inner")
    from claimlens.ml.sampling import class_ranks
    ranked = class_ranks(ranked.withColumn("label", F.lit(minority)), key, "label", seed, "smote-a").drop("_class_n")
    m = ranked.count()
    draws = spark.range(deficit).select(F.col("id").alias("_draw"),
                                        F.pmod(draw(seed, "smote-pick", F.col("id")), F.lit(m)).alias("_rank"))
    picks = draws.join(ranked, on="_rank", how="inner")
    picks = picks.withColumn("rank", (F.pmod(draw(seed, "smote-nb", F.col("_draw")), F.col("_k")) + 1).cast("int"))
    picks = picks.join(nb, on=[key, "rank"], how="inner").withColumn("_u", uniform(seed, "smote-u", F.col("_draw")))
    a = mino.select(key, *[F.col(c).alias(f"_a_{c}") for c in columns])
    b = mino.select(F.col(key).alias("neighbor"), *[F.col(c).alias(f"_b_{c}") for c in columns])
    syn = picks.join(a, on=key, how="inner").join(b, on="neighbor", how="inner")
    syn = syn.select(key, F.lit(minority).alias("label"),
                     *[(F.col(f"_a_{c}") + F.col("_u") * (F.col(f"_b_{c}") - F.col(f"_a_{c}"))).alias(c)
                       for c in columns], F.lit(True).alias("synthetic"))
    return base.select(key, "label", *columns, "synthetic").unionByName(syn)


def balance(train: DataFrame, columns: Sequence[str], sampler: str, seed: int) -> DataFrame:
    """Balance classes by random oversampling or SMOTE, re-assemble ``features`` and write
    the rows once: iterative fitters scan them many times."""
    raw = train.select("Provider", "label", *columns)
    if sampler == "random":
        out = random_oversample(raw, "Provider", "label", seed).drop("copy")
    elif sampler == "smote":
        out = smote(raw, columns, columns, 5, seed).drop("synthetic")
    elif sampler == "none":
        out = raw
    else:
        raise ValueError(sampler)
    out = written(out, "balanced", partitions_for(train.count()))
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(out)


def sampler_for(model: str, sampler: str) -> str:
    """Models that weight classes learn from the rows as they are."""
    return sampler if model in BALANCED else "none"


def fit(model: str, prep: Prepared, sampler: str | None = None, **params) -> M.Scorer:
    """Fit ``model`` on all training rows; without a ``sampler``, they are balanced at random if
    the model expects it."""
    used = sampler or sampler_for(model, "random")
    return FITTERS[model](prep.balanced(model, used), **odds(model, prep.rows(model)[0], used), **params)


def odds(model: str, train: DataFrame, sampler: str) -> dict[str, float]:
    """For models with a gain threshold: the factor by which balancing multiplies the fraud
    odds, majority / minority."""
    if model not in GAIN_THRESHOLD or sampler == "none":
        return {}
    sizes = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {"odds_factor": max(sizes.values()) / min(sizes.values())} if sizes.get(1) and sizes.get(0) else {}


def predictions(scorer: M.Scorer, rows: DataFrame) -> DataFrame:
    """(Provider, label, predicted) for ``rows``."""
    return scorer(rows).select("Provider", "label", F.col("prediction").cast("int").alias("predicted"))


def knn_predict(balanced: DataFrame, rows: DataFrame, ks: Sequence[int]) -> DataFrame:
    """Majority vote of the k nearest ``balanced`` training rows on the core profile, for every
    k in ``ks``: (Provider, label, k, predicted).  Copies and synthetic rows vote like any other;
    distance ties go by Provider, vote ties to 0."""
    cols = list(CORE)
    near = knn(balanced.select("Provider", *cols), rows.select("Provider", *cols), "Provider", cols, max(ks), exclude_self=False)
    voters = balanced.select(F.col("Provider").alias("neighbor"), F.col("label").alias("_nl")).distinct()
    votes = near.join(voters, on="neighbor").select("Provider", "rank", "_nl", F.explode(F.array(*[F.lit(k) for k in ks])).alias("k"))
    pred = votes.where(F.col("rank") <= F.col("k")).groupBy("Provider", "k").agg((F.avg("_nl") > 0.5).cast("int").alias("predicted"))
    return rows.select("Provider", "label").join(pred, on="Provider")


def search(grid: dict[str, list], score: Callable[[list[dict], Sequence[int]], list[list[float]]],
           folds: int = FOLDS) -> tuple[dict, list[tuple[dict, float, int]]]:
    """Find the best combination of ``grid`` by successive halving.

    ``score(candidates, folds)`` returns the scores of each candidate by fold.  The ends and
    middles of all ranges are tried on one fold (of more than two ranges, one at a time is moved).  The best third, and the values around
    the best at half the distance, go on with twice as many folds, until all folds count and the
    best has no better neighbour.  Returns the best parameters, and each candidate with
    its mean score and the number of folds that it was tried on."""
    values, last = list(grid.values()), [len(v) - 1 for v in grid.values()]
    middle = tuple(n // 2 for n in last)
    points = set(itertools.product(*[{0, n // 2, n} for n in last])) if len(last) < 3 else {
        middle, *((*middle[:i], end, *middle[i + 1:]) for i, n in enumerate(last) for end in (0, n))}
    stride = [n // 2 for n in last]
    known: dict[tuple, list[float]] = {}
    used = 1 if len(points) > 3 or any(n > 2 for n in last) else folds
    while True:
        for done in {len(known.get(p, ())) for p in points}:
            new = sorted(p for p in points if len(known.get(p, ())) == done)
            if done < used:
                found = score([dict(zip(grid, [v[i] for v, i in zip(values, p, strict=True)], strict=True)) for p in new], range(done, used))
                for p, s in zip(new, found, strict=True):
                    known[p] = [*known.get(p, ()), *s]
        ranked = sorted(points, key=lambda p: (-sum(known[p]) / len(known[p]), p))
        fine = used == folds and max(stride, default=0) <= 1
        stride, used = [(n + 1) // 2 for n in stride], min(folds, 2 * used)
        around = {(*ranked[0][:i], at, *ranked[0][i + 1:]) for i, n in enumerate(stride) if n
                  for at in (ranked[0][i] - n, ranked[0][i] + n) if 0 <= at <= last[i]}
        if fine and all(len(known.get(p, ())) == folds for p in around):
            break
        points = {*ranked[:max(3, len(ranked) // 3)], *around}
    name = lambda p: dict(zip(grid, [v[i] for v, i in zip(values, p, strict=True)], strict=True))
    return name(ranked[0]), [(name(p), sum(s) / len(s), len(s)) for p, s in known.items()]


def tune(prep: Prepared, model: str, grid: dict[str, list] | None = None, metric: str | Metric = "gain",
         sampler: str | None = None, k: int = FOLDS) -> tuple[dict, float, list[tuple[dict, float, int]]]:
    """Search ``grid`` with stratified k-fold cross-validation on training providers.

    ``metric`` is the name of a known one or any function of totals (see ``operators.metrics``)
    over label, predicted and the columns of ``prep.frame``.  Each fold's training rows
    are balanced once for all candidates and models, and fits run in parallel.  Returns the best
    parameters, their mean fold score and every candidate's score with its number of folds."""
    grid = GRIDS[model] if grid is None else grid
    used = sampler or sampler_for(model, "random")
    data = prep.folds(model, k)

    def scored(pred: DataFrame) -> dict[tuple[int, int], float]:
        if callable(metric):
            pred = pred.join(prep.frame.drop("label", "holdout"), "Provider")
        by = {"score": metric if callable(metric) else METRICS[metric]}
        return {(r["candidate"], r["fold"]): r["score"] or 0.0 for r in scores_by(pred, ["candidate", "fold"], by).collect()}

    def score(candidates: list[dict], folds: Sequence[int]) -> list[list[float]]:
        with ThreadPoolExecutor(PARALLEL_FITS) as pool:
            learn = dict(zip(folds, pool.map(lambda f: prep.balanced(model, used, f, k), folds), strict=True))
            factors = {f: odds(model, data.where(F.col("fold") != f), used) for f in folds}

            def predict(task: tuple[int, int]) -> DataFrame:
                i, f = task
                scorer = FITTERS[model](learn[f], **factors[f], **candidates[i])
                return predictions(scorer, data.where(F.col("fold") == f)).withColumns({"candidate": F.lit(i), "fold": F.lit(f)})

            parts = list(pool.map(predict, itertools.product(range(len(candidates)), folds)))
        found = scored(functools.reduce(DataFrame.unionByName, parts))
        return [[found.get((i, f), 0.0) for f in folds] for i in range(len(candidates))]

    if model == "knn":  # one neighbour search answers every k
        with ThreadPoolExecutor(PARALLEL_FITS) as pool:
            parts = list(pool.map(lambda f: knn_predict(prep.balanced(model, used, f, k), data.where(F.col("fold") == f), grid["k"])
                                  .withColumnRenamed("k", "candidate").withColumn("fold", F.lit(f)), range(k)))
        found = scored(functools.reduce(DataFrame.unionByName, parts))
        scores = [({"k": c}, sum(found.get((c, f), 0.0) for f in range(k)) / k, k) for c in grid["k"]]
        best = max(scores, key=lambda t: t[1])[0]
    else:
        best, scores = search(grid, score, k)
    return best, next(s for c, s, _ in scores if c == best), scores


def holdout_predictions(spark: SparkSession, source_dir: str, model: str, preset: str = "final",
                        sampler: str | None = None, tuned: bool = False, metric: str | Metric = "gain",
                        params: dict | None = None, prep: Prepared | None = None) -> DataFrame:
    """(Provider, label, predicted) for every holdout provider."""
    prep = prep or Prepared(spark, source_dir, preset)
    p = dict(params or {})
    if tuned or (model == "knn" and "k" not in p):
        p.update(tune(prep, model, None, metric, sampler)[0])
    return predict_rows(prep, model, p, prep.rows(model, holdout=True)[0], sampler)


def predict_rows(prep: Prepared, model: str, params: dict, rows: DataFrame, sampler: str | None = None) -> DataFrame:
    """(Provider, label, predicted) for ``rows`` by ``model`` fitted on all training rows."""
    if model == "knn":
        return knn_predict(prep.balanced(model, sampler or "random"), rows, [params["k"]]).drop("k")
    return predictions(fit(model, prep, sampler, **params), rows)
