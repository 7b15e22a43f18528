"""k-means for several cluster counts and restarts at once.

Each pass over the rows moves the centres of every clustering that still changes, so the number of
Spark jobs is that of the slowest run, not the sum over all runs.  Tasks return sums per centre only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of every row to every centre."""
    return sum((x[:, i, None] - centres[None, :, i]) ** 2 for i in range(x.shape[1]))


def _per_task(data: DataFrame, columns: Sequence[str], work: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """``work(rows, hashes)`` on the rows of every partition, its results stacked."""
    def run(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        full = [b for b in blocks if b.num_rows]
        if full:
            rows = pa.Table.from_batches(full)
            x = np.column_stack([rows.column(c).to_numpy() for c in columns])
            yield pa.record_batch({"result": pa.array([work(x, rows.column("_hash").to_numpy()).ravel()], pa.list_(pa.float64()))})

    return np.array([r.result for r in data.select(*columns, "_hash").mapInArrow(run, "result array<double>").collect()])


def _starts(data: DataFrame, columns: Sequence[str], k: int, restarts: int, seed: int) -> np.ndarray:
    """Starting centres (restart, centre, column) by k-means++: each next one is a row drawn with a chance
    in proportion to its squared distance from the centres before it."""
    found = np.empty((restarts, 0, len(columns)))
    for step in range(k):
        def draw(x: np.ndarray, h: np.ndarray, found=found, step=step) -> np.ndarray:
            out = []
            for r in range(restarts):
                # Of exponential waiting times, the shortest falls to each row in proportion to its rate.
                z = h.view(np.uint64) ^ np.uint64((seed + r) * 1_000_003 + step)
                for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
                    z = (z ^ (z >> np.uint64(shift))) * np.uint64(factor)
                u = ((z ^ (z >> np.uint64(31))) >> np.uint64(11)).astype(float) + 0.5
                rate = distances(x, found[r]).min(axis=1) if step else np.ones(len(x))
                wait = np.divide(-np.log(u / 2.0 ** 53), rate, out=np.full(len(x), np.inf), where=rate > 0)
                out.append([wait.min(), *x[wait.argmin()]])
            return np.array(out)

        drawn = _per_task(data, columns, draw).reshape(-1, restarts, 1 + len(columns))
        first = drawn[drawn[:, :, 0].argmin(axis=0), np.arange(restarts), 1:]
        found = np.concatenate([found, first[:, None]], axis=1)
    return found


def best_clusterings(data: DataFrame, key: str, columns: Sequence[str], ks: Sequence[int], restarts: int = 10,
                     seed: int = 42, max_iter: int = 100, tol: float = 1e-9) -> dict[int, tuple[np.ndarray, float]]:
    """For each k, the centres and the within-cluster sum of squares of the best of several seeded runs."""
    data = data.withColumn("_hash", F.xxhash64(F.lit(seed), key))
    starts = _starts(data, columns, max(ks), restarts, seed)
    runs = [(k, starts[r, :k]) for k in ks for r in range(restarts)]
    cost = [np.inf] * len(runs)
    moving = list(range(len(runs)))
    for step in range(max_iter + 1):
        centres = [runs[i][1] for i in moving]

        def sums(x: np.ndarray, _: np.ndarray, centres=centres) -> np.ndarray:
            out = []
            for c in centres:
                d = distances(x, c)
                near = d.argmin(axis=1)
                add = lambda w: np.bincount(near, w, len(c))
                out.append(np.column_stack([add(None), add(d[np.arange(len(x)), near]), *[add(v) for v in x.T]]))
            return np.concatenate(out)

        total = _per_task(data, columns, sums).sum(axis=0).reshape(-1, 2 + len(columns))
        still, at = [], 0
        for i, c in zip(moving, centres, strict=True):
            part = total[at:at + len(c)]
            at += len(c)
            cost[i] = float(part[:, 1].sum())
            new = np.where(part[:, :1] > 0, part[:, 2:] / np.maximum(part[:, :1], 1), c)
            if step < max_iter and ((new - c) ** 2).sum(axis=1).max() > tol ** 2:
                runs[i] = (runs[i][0], new)
                still.append(i)
        moving = still
        if not moving:
            break
    best = {k: min((i for i, r in enumerate(runs) if r[0] == k), key=cost.__getitem__) for k in ks}
    return {k: (runs[i][1], cost[i]) for k, i in best.items()}
