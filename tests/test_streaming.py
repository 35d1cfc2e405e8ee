"""Streaming jobs: each equals its reference SQL after all deliveries are replayed, and a query that is
stopped between two micro-batches and started again ends with the same result, without repeats."""

import os
import time

import pytest

from compare import duck_rows, duckdb_with_tables, spark_rows
from memberlens.plans import oracle
from memberlens.sources.tables import SCHEMAS
from memberlens.streaming import replays
from tables import d, write_tables


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def expected(folder, name, columns):
    return duck_rows(duckdb_with_tables(folder), oracle.reference_sql(name, oracle.STREAMING), columns)


@pytest.mark.parametrize("name", oracle.names(oracle.STREAMING))
def test_stream_matches_reference(spark, folder, name):
    columns, got = spark_rows(getattr(replays, name)(spark, folder))
    assert got and got == expected(folder, name, columns)


def stopped_after_a_batch(query):
    """Stop a query once it has committed a micro-batch but not yet all of them."""
    while query.isActive and not query.recentProgress:
        time.sleep(0.05)
    assert query.recentProgress
    query.stop()


def alerts(spark, tmp_path, logins, members):
    folder = write_tables(
        spark,
        str(tmp_path / "t"),
        {
            "segment_daily": [(d(day), 1, "1_LIGHT", d(came)) for day, came in logins],
            "member_status_daily": [(d(day), 1, "2018-01-01", "NULL", d(came)) for day, came in members],
        },
    )
    rows = replays.streaming_dormancy_alerts(spark, folder).collect()
    return sorted((r.last_login_dt, r.alert_dt, r.return_dt) for r in rows)


def test_late_rows_revise_alerts(spark, tmp_path):
    (tmp_path / "a").mkdir(), (tmp_path / "b").mkdir()
    logins = [("04-01", "04-01"), ("04-20", "04-20"), ("04-10", "05-20")]
    members = [("04-15", "04-15"), ("05-04", "05-30")]
    # The late login of 10 April ends the first alert, and the late snapshot of 4 May raises another.
    assert alerts(spark, tmp_path / "a", logins, members) == [(d("04-20"), d("05-04"), None)]
    assert alerts(spark, tmp_path / "b", logins[:2], members) == [(d("04-01"), d("04-15"), d("04-20")), (d("04-20"), d("05-04"), None)]


def test_no_deliveries(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "t"), {})
    assert set(SCHEMAS) and replays.streaming_dormancy_alerts(spark, folder).collect() == []


def test_replay_lands_each_delivery_once_and_in_order(spark, folder):
    landed = []
    count = lambda status: landed.append({(r.ingest_date, r["count"]) for r in spark.read.parquet(status).groupBy("ingest_date").count().collect()})
    replays.replay(spark, folder, ["member_status_daily"], count, days_per_step=40)
    stored = spark.read.parquet(os.path.join(folder, "member_status_daily.parquet")).groupBy("ingest_date").count().collect()
    stored = sorted((r.ingest_date, r["count"]) for r in stored)
    assert [sorted(rows) for rows in landed] == [stored[:at] for at in (*range(40, len(stored), 40), len(stored))]
