"""Ingestion, incremental maintenance and report refresh: reruns change nothing and a stopped
run resumes to the same result as an uninterrupted one."""

import datetime as dt
import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from memberlens.operators import history, membership
from memberlens.plans import pipelines as P
from memberlens.plans import queries, reports, result_tables
from memberlens.session import job_dir, shared_dir
from memberlens.sources import io
from memberlens.sources.tables import SCHEMAS, scan_table
from tables import d


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def snapshot(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_ingest_quarantines_and_reruns_one_day(spark, folder, tmp_path):
    out = str(tmp_path / "status")
    clean_path = P.ingest_deliveries(spark, folder, "member_status_daily", out)
    clean = P.read_clean(spark, clean_path, "member_status_daily")
    source = scan_table(spark, folder, "member_status_daily")
    bad = spark.read.parquet(os.path.join(out, "quarantine"))
    assert clean.count() + bad.count() == source.count()
    assert clean.where(F.col("user_id").isNull() | F.col("register_dt").isNull()).count() == 0
    assert bad.where(F.col("reason").isNull()).count() == 0
    rows_before = snapshot(clean)
    days = sorted(glob.glob(os.path.join(clean_path, "ingest_date=*")))
    before = {p: os.path.getmtime(p) for p in days}
    target = io.delivery_days(source)[3]
    P.ingest_deliveries(spark, folder, "member_status_daily", out, days=[target])
    after = {p: os.path.getmtime(p) for p in sorted(glob.glob(os.path.join(clean_path, "ingest_date=*")))}
    changed = [p for p in days if after[p] != before[p]]
    assert changed == [os.path.join(clean_path, f"ingest_date={target.isoformat()}")]
    assert snapshot(P.read_clean(spark, clean_path, "member_status_daily")) == rows_before


def test_ingest_resume_skips_finished_days(spark, folder, tmp_path):
    out = str(tmp_path / "actions")
    source = scan_table(spark, folder, "action_daily")
    days = io.delivery_days(source)
    P.ingest_deliveries(spark, folder, "action_daily", out, days=days[:5])
    io.record_finished(spark, os.path.join(out, "_progress"), [x.isoformat() for x in days[:5]])
    path = P.ingest_deliveries(spark, folder, "action_daily", out)
    clean = P.read_clean(spark, path, "action_daily")
    expected = source.where(F.col("user_id").isNotNull() & F.col("action_type").isNotNull() & (F.col("action_count") >= 0))
    assert same(clean, expected.select(*clean.columns))


def test_purchase_merge_is_idempotent(spark, folder, tmp_path):
    out = str(tmp_path / "purchases")
    table = P.merge_purchases(spark, folder, out)
    first = spark.read.schema(P.PURCHASE_TABLE_SCHEMA).parquet(table)
    assert first.count() == first.select("purchase_id").distinct().count()
    rows_before = snapshot(first)
    P.merge_purchases(spark, folder, out, days=io.delivery_days(scan_table(spark, folder, "purchase_daily")))
    assert snapshot(spark.read.schema(P.PURCHASE_TABLE_SCHEMA).parquet(table)) == rows_before


def test_member_days_resume_after_stop_and_crash(spark, folder, tmp_path):
    out = str(tmp_path / "member_days")
    P.maintain_member_days(spark, folder, out, days_per_step=3, max_steps=2)
    source = scan_table(spark, folder, "member_status_daily")
    pending = [d for d in io.delivery_days(source) if d.isoformat() not in io.finished_units(spark, os.path.join(out, "_progress"))]
    # A step that appended its rows but stopped before logging them.
    P.update_member_days(spark, source.where(F.col("ingest_date") == pending[0]), os.path.join(out, "member_days"))
    table = P.maintain_member_days(spark, folder, out, days_per_step=5)
    got = spark.read.schema(P.MEMBER_DAY_SCHEMA).parquet(table).select(*P.MEMBER_DAY_COLUMNS)
    assert same(got, membership.member_days(source.drop("ingest_date")))


@pytest.mark.parametrize("sent", [0, 3, 1000])
def test_late_member_rows_are_added_once(spark, tmp_path, monkeypatch, sent):
    """Copies of stored rows add nothing, whether their days take part whole or by the late rows' copies alone."""
    monkeypatch.setattr(P, "LATE_ROWS_SENT", sent)
    table = str(tmp_path / "member_days")
    row = lambda day, user, came, register="2018-01-01", withdraw="NULL": (d(day), user, register, withdraw, d(came))
    deliveries = [
        [row("04-01", 1, "04-01"), row("04-01", None, "04-01"), row("04-02", 1, "04-01"), row("04-02", 4, "04-01", None, "2018-04-02")],
        [row("04-01", 1, "04-03"), row("04-01", None, "04-03"), row("04-01", 2, "04-03"), row("04-02", 4, "04-03", None, "2018-04-02"),
         row("04-03", 1, "04-03"), row("04-03", 1, "04-03")],
        [row("04-02", 3, "04-04"), row("04-03", 1, "04-04")],
    ]
    for rows in deliveries:
        P.update_member_days(spark, spark.createDataFrame(rows, SCHEMAS["member_status_daily"]), table)
    got = spark.read.schema(P.MEMBER_DAY_SCHEMA).parquet(table).select(*P.MEMBER_DAY_COLUMNS)
    everything = spark.createDataFrame(sum(deliveries, []), SCHEMAS["member_status_daily"])
    assert got.count() == 7 and same(got, membership.member_days(everything))


def test_state_merge_is_idempotent_and_order_free(spark, folder, tmp_path):
    status = scan_table(spark, folder, "member_status_daily")
    days = io.delivery_days(status)
    half = len(days) // 2
    a = history.day_state(status.where(F.col("ingest_date").isin(days[:half])))
    b = history.day_state(status.where(F.col("ingest_date").isin(days[half:])))
    ab = history.merge_state(a, b)
    assert same(ab, history.merge_state(b, a))
    assert same(ab, history.merge_state(ab, b))
    assert same(ab, history.day_state(status))


def test_history_merge_twice_changes_nothing(spark, folder):
    status = scan_table(spark, folder, "member_status_daily")
    empty = spark.createDataFrame([], P.HISTORY_SCHEMA)
    once = history.merge_history(empty, status)
    assert same(once, history.merge_history(once, status))


def deliver(spark, folder, rows):
    """A made-up status table; the other tables are empty."""
    for name, schema in SCHEMAS.items():
        data = [(D(dt), user, reg, "NULL", D(day)) for dt, user, reg, day in rows] if name == "member_status_daily" else []
        spark.createDataFrame(data, schema).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def D(text):
    return dt.date.fromisoformat(text)


FIRST = [("2018-04-29", 1, "2018-04-01", "2018-04-29"), ("2018-04-30", 1, "2018-04-01", "2018-04-30")]


def test_refresh_resumes_and_a_new_run_shows_new_rows(spark, tmp_path):
    folder, out = str(tmp_path / "in"), str(tmp_path / "reports")
    deliver(spark, folder, FIRST)
    first = P.refresh_reports(spark, folder, out, "monday", ["members_by_registration_day"])["members_by_registration_day"]
    stamp = os.path.getmtime(first)
    paths = P.refresh_reports(spark, folder, out, "monday")
    assert os.path.getmtime(first) == stamp and set(paths) == set(P.REPORTS)
    deliver(spark, folder, [*FIRST, ("2018-05-01", 1, "2018-04-01", "2018-05-01")])
    second = P.refresh_reports(spark, folder, out, "tuesday", ["members_by_registration_day"])
    assert spark.read.parquet(second["members_by_registration_day"]).count() == 3
    window = {"members_by_registration_day": {"start": "2018-05-01", "end": "2018-06-01"}}
    third = P.refresh_reports(spark, folder, out, "tuesday", ["members_by_registration_day"], window)
    assert spark.read.parquet(third["members_by_registration_day"]).count() == 1


def test_backfill_recomputes_a_day_from_all_its_deliveries(spark, tmp_path):
    folder, out = str(tmp_path / "in"), str(tmp_path / "backfill")
    deliver(spark, folder, FIRST)
    assert P.backfill_reports(spark, folder, out, D("2018-01-01")).where("report = 'members_by_registration_day'").count() == 2
    path = os.path.join(out, "members_by_registration_day")
    untouched = os.path.getmtime(os.path.join(path, "day=2018-04-30"))
    deliver(spark, folder, [*FIRST, ("2018-04-29", 2, "2018-04-01", "2018-05-02")])
    P.backfill_reports(spark, folder, out, D("2018-05-01"))
    got = spark.read.parquet(path).where("dt = '2018-04-29'").collect()
    assert [r.accumulation_gold_uu for r in got] == [2]
    assert os.path.getmtime(os.path.join(path, "day=2018-04-30")) == untouched


@pytest.mark.parametrize("maintain, schema", [(P.maintain_member_state, P.STATE_SCHEMA), (P.maintain_history, P.HISTORY_SCHEMA)])
def test_a_late_delivery_day_survives_the_next_merge(spark, tmp_path, maintain, schema):
    folder, out = str(tmp_path / "in"), str(tmp_path / "state")
    for rows in (FIRST, [*FIRST, ("2018-04-20", 2, "2018-04-01", "2018-04-20")], [*FIRST, ("2018-04-20", 2, "2018-04-01", "2018-04-20"), ("2018-05-01", 3, "2018-04-01", "2018-05-01")]):
        deliver(spark, folder, rows)
        path = maintain(spark, folder, out)
    assert {r.user_id for r in spark.read.schema(schema).parquet(path).collect()} == {1, 2, 3}


def test_a_rerun_day_is_replaced_even_if_nothing_is_left(spark, tmp_path):
    folder, out = str(tmp_path / "in"), str(tmp_path / "clean")
    deliver(spark, folder, [*FIRST, ("2018-04-30", None, "2018-04-01", "2018-04-30")])
    P.ingest_deliveries(spark, folder, "member_status_daily", out)
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() == 1
    deliver(spark, folder, FIRST)
    P.ingest_deliveries(spark, folder, "member_status_daily", out, days=[D("2018-04-30")])
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() == 0
    assert spark.read.parquet(os.path.join(out, "clean")).count() == 2


def test_purchases_delivered_today_are_read(spark, tmp_path):
    today = dt.date.today()
    for name, schema in SCHEMAS.items():
        rows = [(today, 1, i, 5, 100, "2018-04-01", today - dt.timedelta(days=i)) for i in (0, 1)] if name == "purchase_daily" else []
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert reports.purchase_release_detail(spark, str(tmp_path)).count() == 2


def test_result_tables_are_stored(spark, folder):
    table = result_tables.member_days(spark, folder)
    assert same(table, queries.member_days(spark, folder))
    assert all("/dt=2018-" in name for name in table.inputFiles())
    assert same(result_tables.membership_spells(spark, folder), queries.membership_spells(spark, folder))


def test_a_cluster_needs_a_shared_folder():
    class Cluster:
        class sparkContext:
            master = "yarn"
            getCheckpointDir = staticmethod(lambda: None)

        class conf:
            get = staticmethod(lambda key, default: default)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(Cluster)


def test_revenue_changes_survive_a_stop(spark, folder, monkeypatch):
    """A run that stops before it logs a step, and one that takes other steps, leave no change out and none twice."""
    out = job_dir(spark, "changes-restart")
    whole = sorted(map(tuple, P.revenue_change_feed(spark, folder).collect()))
    P.publish_revenue_changes(spark, folder, out, days_per_step=30, max_steps=1)
    with monkeypatch.context() as m:
        m.setattr(io, "record_finished", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            P.publish_revenue_changes(spark, folder, out, days_per_step=20)
    changes, revenue = P.publish_revenue_changes(spark, folder, out, days_per_step=25)
    assert P.publish_revenue_changes(spark, folder, out) == (changes, revenue)
    got = spark.read.parquet(changes).select("ingest_date", "dt", "tier", "revenue_change")
    assert sorted(map(tuple, got.collect())) == whole
    totals = {}
    for _, day, tier, change in whole:
        totals[day, tier] = totals.get((day, tier), 0) + change
    assert {(r.dt, r.tier): r.revenue for r in spark.read.parquet(revenue).collect()} == totals


def changes_by_hand(rows):
    """Set differences between each user's consecutive snapshot days."""
    days = {}
    for dt_, user, registered, _ in rows:
        if user is not None:
            days.setdefault(user, {}).setdefault(D(dt_), set()).add((registered, "NULL"))
    found = []
    for user, snapshots in days.items():
        before = set()
        for day, pairs in sorted(snapshots.items()):
            found += [(user, day, *p, "added") for p in pairs - before] + [(user, day, *p, "removed") for p in before - pairs]
            before = pairs
    return sorted(found, key=str)


def test_change_events_follow_late_snapshots_and_survive_a_stop(spark, tmp_path, monkeypatch):
    folder, out = str(tmp_path / "in"), str(tmp_path / "events")
    rows = [
        ("2018-04-01", 1, "a", "2018-04-01"), ("2018-04-01", 2, "a", "2018-04-01"), ("2018-04-01", None, "a", "2018-04-01"),
        ("2018-04-04", 1, "b", "2018-04-04"), ("2018-04-04", 1, None, "2018-04-04"), ("2018-04-04", 2, "a", "2018-04-04"),
        ("2018-04-02", 1, "b", "2018-04-05"), ("2018-04-02", 1, "b", "2018-04-05"), ("2018-04-02", 2, "c", "2018-04-05"),  # between two known days
        ("2018-04-02", 2, "a", "2018-04-06"), ("2018-03-30", 1, "a", "2018-04-06"), ("2018-04-07", 3, "a", "2018-04-07"),
        ("2018-04-04", 1, "a", "2018-04-08"),  # one more pair on a known day
    ]
    deliver(spark, folder, [r for r in rows if r[3] <= "2018-04-05"])
    P.publish_change_events(spark, folder, out, max_steps=2)
    with monkeypatch.context() as m:
        m.setattr(io, "record_finished", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            P.publish_change_events(spark, folder, out)
    got = P.publish_change_events(spark, folder, out, max_steps=0)
    assert snapshot(got) == changes_by_hand([r for r in rows if r[3] <= "2018-04-04"])
    deliver(spark, folder, rows)
    assert snapshot(P.publish_change_events(spark, folder, out, days_per_step=2)) == changes_by_hand(rows)
    assert snapshot(P.publish_change_events(spark, folder, out)) == changes_by_hand(rows)
    assert snapshot(history.membership_change_events(scan_table(spark, folder, "member_status_daily"))) == changes_by_hand(rows)


def test_a_refresh_reads_the_statuses_once_per_window(spark, folder, monkeypatch):
    scans, build = [], reports._status
    monkeypatch.setattr(reports, "_status", lambda *a: scans.append(a[2:]) or build(*a))
    paths = P.refresh_reports(spark, folder, job_dir(spark, "refresh"), "today")
    assert sorted(scans) == [(reports.WINDOW_START, reports.SHORT_WINDOW_END), (reports.WINDOW_START, reports.WINDOW_END)]
    for name, path in paths.items():
        assert same(spark.read.parquet(path), P.REPORTS[name](spark, folder)), name


def test_stored_member_days_keep_the_days_of_a_month_together(spark, folder):
    days = reports.member_days_to_store(spark, folder)
    assert same(days, reports.window_member_days(spark, folder))
    keys = ["user_id", F.trunc("dt", "month"), "register_dt", "withdraw_dt"]
    parts = days.groupBy(*keys, F.spark_partition_id()).count().count()
    assert 0 < parts == days.select(*keys).distinct().count()


def test_activity_counts_types_outside_the_feed_too(spark, tmp_path):
    day, kinds = D("2018-04-02"), ("view", "zoom", None)
    made_up = {
        "member_status_daily": [(day, 1, reg, "NULL", day) for reg in ("2018-04-01", "2018-04-02")],
        "segment_daily": [(day, 1, label, day) for label in ("4_HEAVY", "4_HEAVY", "odd", None)],
        "action_daily": [(day, user, kind, n, day) for user in (1, 2, None) for kind in kinds for n in (2, None)],
        "spend_daily": [(day, 1, 10, 1, day)],
    }
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(made_up.get(name, []), schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = reports.daily_activity_by_tier(spark, str(tmp_path))
    columns = ("action_type", "user_flag", "user_cluster", "action_uu", "sum_count_action", "spned", "spend_coin")
    want = {(kind, "free", "0_NO-LOGIN_GOLD", 1, 4, None, None) for kind in kinds}
    want |= {(kind, "gold", label, 1, 2, 20 * n, 2 * n) for kind in kinds for label, n in (("4_HEAVY", 2), ("else", 1), ("0_NO-LOGIN_GOLD", 1))}
    assert Counter(tuple(r) for r in got.select(*columns).collect()) == Counter(want)
