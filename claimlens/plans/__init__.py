"""Jobs: each reads the raw tables from a folder and returns its result DataFrame.

Where a job's result can be stated in plain SQL, a ``<job>.sql`` file beside
its module holds that statement (DuckDB dialect, over views named after the
raw tables); the tests compare the job with it.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def reference_sql(name: str) -> str | None:
    """The reference SQL statement for job ``name``, or None when it has none."""
    path = os.path.join(_HERE, f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(path) as f:
        return f.read()


def reference_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
