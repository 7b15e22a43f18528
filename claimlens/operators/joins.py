"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows below which a dimension is shipped to every task instead of shuffled.
BROADCAST_ROW_LIMIT = 2_000_000


def join_dimension(fact: DataFrame, dim: DataFrame, on: str | Sequence[str], how: str = "inner",
                   row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join a large fact table to a dimension, broadcasting the dimension only after
    counting it below ``row_limit``.  Larger dimensions take a shuffle join, where
    adaptive execution splits a hot key of the fact side across tasks."""
    n = dim.count()
    right = F.broadcast(dim) if n <= row_limit else dim
    return fact.join(right, on=on, how=how)
