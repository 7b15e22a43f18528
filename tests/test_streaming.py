"""Streaming jobs equal their batch definitions, and a rerun on the same
checkpoint neither loses nor doubles anything."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from claimlens.streaming import claims as st
from tests.oracle import assert_same

HERE = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "claimlens", "streaming")
JOBS = ["stream_weekly_provider_claims", "stream_provider_edges", "stream_duplicate_alerts"]


def sql(name):
    with open(os.path.join(HERE, f"{name}.sql")) as f:
        return f.read()


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch(spark, sf001, name):
    assert_same(getattr(st, name)(spark, sf001), sf001, sql(name))


@pytest.mark.parametrize("name", JOBS)
def test_rerun_on_same_checkpoint_is_stable(spark, sf0001, name):
    work = tempfile.mkdtemp(prefix="stream-")
    first = sorted(map(tuple, getattr(st, name)(spark, sf0001, work).collect()))
    again = sorted(map(tuple, getattr(st, name)(spark, sf0001, work).collect()))
    assert first == again


@pytest.mark.parametrize("order", ["descending", "ascending"])
@pytest.mark.parametrize("name", JOBS)
def test_several_batches_and_restarts_equal_one_batch(spark, sf0001, tmp_path, name, order):
    tables = {t: pq.read_table(os.path.join(sf0001, f"{t}.parquet")).sort_by([("received_at", order)])
              for t in ("inpatient_claims", "outpatient_claims")}
    for part in range(3):
        for table, rows in tables.items():
            size = -(-rows.num_rows // 3)
            folder = tmp_path / "in" / f"{table}.parquet"
            folder.mkdir(parents=True, exist_ok=True)
            pq.write_table(rows.slice(part * size, size), folder / f"{part}.parquet")
        result = getattr(st, name)(spark, str(tmp_path / "in"), str(tmp_path / "work"))
    assert_same(result, sf0001, sql(name))


def test_each_alert_is_raised_once(spark, sf0001, tmp_path):
    table = pq.read_table(os.path.join(sf0001, "outpatient_claims.parquet"))
    folder = tmp_path / "in" / "outpatient_claims.parquet"
    folder.mkdir(parents=True)
    for part in range(2):
        pq.write_table(table.slice(part * 1200, 1200), folder / f"{part}.parquet")
        groups = st.stream_duplicate_alerts(spark, str(tmp_path / "in"), str(tmp_path / "work")).count()
    raised = spark.read.option("recursiveFileLookup", True).parquet(str(tmp_path / "work" / "changes")).where("alert")
    assert raised.count() == raised.select("BeneID", "Provider", "code_key").distinct().count() == groups > 0


def test_duplicate_groups_are_counted_without_python_workers(spark):
    rows = spark.createDataFrame(
        [("b", "p", "x", c, t) for c, t in [("c1", 5), ("c2", 9), ("c1", 3), ("c2", 7), ("c1", 3), ("c3", 8)]] + [("b", "p", "y", "c4", 1), ("b", "p", "y", "c4", 2)],
        "BeneID string, Provider string, code_key string, ClaimID string, day int")
    rows = rows.selectExpr("* except (day)", "make_timestamp_ntz(2009, 1, day, 0, 0, 0) as received_at").localCheckpoint()
    groups = st.duplicate_groups(rows)
    assert [(r.code_key, r.claims, r.first_alert_at.day, r.alert) for r in groups.collect()] == [("x", 3, 7, True)]
    assert "Python" not in groups._jdf.queryExecution().toString()


def test_claims_are_reduced_to_providers_of_a_physician_before_pairing(spark, sf0001, tmp_path):
    st.stream_provider_edges(spark, sf0001, str(tmp_path))
    named = spark.read.option("recursiveFileLookup", True).parquet(str(tmp_path / "named"))
    assert named.count() == named.select("AttendingPhysician", "Provider").distinct().count() > 0
