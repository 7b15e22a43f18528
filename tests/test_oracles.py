"""Each job with a reference SQL statement must return the same rows as DuckDB
running that statement over the same tables, on the regular and the odd data."""

import importlib
import os

import pytest

from claimlens.plans import reference_sql, reference_sql_names
from tests.oracle import assert_same

MODULES = ["duplicates", "features", "graph", "reports", "timeseries", "distributions", "ingest", "ranking", "prep",
           "screening"]


def find_job(name):
    for m in MODULES:
        try:
            mod = importlib.import_module(f"claimlens.plans.{m}")
        except ImportError:
            continue
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


ORDERED = {"duplicates_by_provider", "largest_claims_page"}


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, sf001, name):
    job = find_job(name)
    assert_same(job(spark, sf001), sf001, reference_sql(name), ordered=name in ORDERED)


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    if not os.path.isdir(odd_dir):
        pytest.skip("no odd data")
    job = find_job(name)
    assert_same(job(spark, odd_dir), odd_dir, reference_sql(name), ordered=name in ORDERED)
