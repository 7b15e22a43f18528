"""Collinearity diagnostics from one distributed pass over the rows.

Each task reduces its rows to a count, a vector of sums and a cross-product
matrix with NumPy; only those d x d partials reach the driver, whatever the
number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def moments(df: DataFrame, columns: Sequence[str], by: str | None = None) -> dict:
    """Per group (or overall): n, sum vector and X^T X over rows with no nulls."""
    cols = list(columns)
    d = len(cols)
    key = by or "_all"
    src = df.select((F.col(by) if by else F.lit(0)).alias(key), *[F.col(c).cast("double") for c in cols]).dropna()

    def partial(batches):
        acc = {}
        for pdf in batches:
            for g, part in pdf.groupby(key):
                x = part[cols].to_numpy(dtype=float)
                n, s, xx = acc.get(g, (0, np.zeros(d), np.zeros((d, d))))
                acc[g] = (n + len(x), s + x.sum(axis=0), xx + x.T @ x)
        for g, (n, s, xx) in acc.items():
            yield pd.DataFrame({"g": [int(g)], "n": [n], "s": [s.tolist()], "xx": [xx.ravel().tolist()]})

    schema = T.StructType([T.StructField("g", T.LongType()), T.StructField("n", T.LongType()),
                           T.StructField("s", T.ArrayType(T.DoubleType())),
                           T.StructField("xx", T.ArrayType(T.DoubleType()))])
    out = {}
    for r in src.mapInPandas(partial, schema).collect():
        n, s, xx = out.get(r["g"], (0, np.zeros(d), np.zeros((d, d))))
        out[r["g"]] = (n + r["n"], s + np.array(r["s"]), xx + np.array(r["xx"]).reshape(d, d))
    return out


def correlation_long(df: DataFrame, columns: Sequence[str]) -> list[tuple[str, str, float | None]]:
    """Absolute Pearson correlation of every ordered pair; None when a column is constant."""
    n, s, xx = moments(df, columns)[0]
    mean = s / n
    cov = xx / n - np.outer(mean, mean)
    sd = np.sqrt(np.maximum(np.diag(cov), 0.0))
    ends = df.select(*columns).dropna().agg(*[f(c) for c in columns for f in (F.min, F.max)]).first()
    constant = [a == b for a, b in zip(ends[::2], ends[1::2])]
    rows = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            if constant[i] or constant[j] or not sd[i] * sd[j]:
                rows.append((a, b, None))
            else:
                rows.append((a, b, float(min(1.0, abs(cov[i, j] / (sd[i] * sd[j]))))))
    return rows


def variance_inflation(df: DataFrame, columns: Sequence[str], digits: int = 3) -> list[tuple[str, float]]:
    """VIF of each column regressed on the others by least squares without an
    intercept; R^2 is uncentred.  Infinity when a column is an exact combination."""
    _, _, xx = moments(df, columns)[0]
    out = []
    for i, c in enumerate(columns):
        others = [j for j in range(len(columns)) if j != i]
        a = xx[np.ix_(others, others)]
        b = xx[others, i]
        beta = np.linalg.pinv(a) @ b
        tss = xx[i, i]
        rss = tss - 2 * beta @ b + beta @ a @ beta
        r2 = 1.0 - rss / tss if tss > 0 else 1.0
        vif = math.inf if r2 >= 1.0 - 1e-12 else 1.0 / (1.0 - r2)
        out.append((c, float(round(vif, digits)) if math.isfinite(vif) else math.inf))
    return out
