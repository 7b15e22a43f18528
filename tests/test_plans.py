"""Plan shape of the heavy jobs: everything stays in JVM operators, no Cartesian
products, no Expand from multiple distinct counts, and scans read only the
columns they need."""

import re

import pytest

from claimlens.plans import duplicates, features, graph, reports


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [features.provider_features, duplicates.flag_duplicate_claims,
                                 graph.provider_edges, reports.entity_cardinality])
def test_no_python_cartesian_or_expand(spark, sf0001, job):
    p = plan(job(spark, sf0001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "Expand"):
        assert bad not in p, bad


def test_graph_scan_reads_two_columns_and_versions(spark, sf0001):
    p = plan(graph.provider_edges(spark, sf0001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", p)
    assert schemas
    for s in schemas:
        cols = {c.split(":")[0] for c in s.split(",")}
        assert cols <= {"ClaimID", "Provider", "AttendingPhysician", "received_at"}
