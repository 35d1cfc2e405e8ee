"""Physical plans: filters reach the scan, only needed columns are read, no Python UDFs or
Cartesian products anywhere."""

import os
import re

import pytest

from memberlens.plans import queries, reports

JOBS = [getattr(reports, n) for n in (
    "members_by_registration_day", "new_members_by_segment", "cohort_member_days", "cohort_purchase_revenue",
    "daily_revenue_by_tier", "member_purchase_share", "daily_activity_by_tier", "purchase_release_detail",
)] + [queries.top_items_by_revenue, queries.daily_member_flows, queries.retention_curve, queries.item_daily_sales]


def plan_text(df):
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_udf_or_cartesian(spark, data_root, job):
    text = plan_text(job(spark, os.path.join(data_root, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_window_filter_reaches_scan(spark, data_root):
    df = reports.members_by_registration_day(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(ingest_date), GreaterThanOrEqual(ingest_date,2018-03-30), LessThan(ingest_date,2018-05-31)]" in text


def test_scan_reads_only_needed_columns(spark, data_root):
    df = queries.daily_action_totals(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(df)
    assert "ReadSchema: struct<dt:date,user_id:bigint,action_type:string,action_count:bigint>" in text


def test_repeated_snapshot_rows_combine_before_the_shuffle(spark, data_root):
    """Copies of a row collapse in each map task, so a hot group of copies never reaches one reducer whole."""
    from memberlens.operators import membership
    from memberlens.sources.tables import scan_table

    status = scan_table(spark, os.path.join(data_root, "sf0.001"), "member_status_daily")
    lines = membership.member_days(status)._jdf.queryExecution().executedPlan().toString().splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert exchanges
    for i in exchanges:
        assert "HashAggregate" in lines[i + 1], "\n".join(lines)


@pytest.mark.parametrize("job", [queries.latest_registration, queries.lowest_segment_per_registration, reports.new_members_by_segment])
def test_minima_and_maxima_need_no_sort(spark, data_root, job):
    assert "SortAggregate" not in plan_text(job(spark, os.path.join(data_root, "sf0.001")))


@pytest.mark.parametrize("job", [
    queries.weekly_active_users_by_tier,
    queries.member_login_rate,
    queries.spend_by_segment_tier,
    queries.coin_share_by_tier,
    queries.payer_conversion_rate,
], ids=lambda j: j.__name__)
def test_user_days_meet_in_one_aggregate(spark, data_root, job):
    """No join holds sorted copies of whole tables of user-days."""
    assert "Join" not in plan_text(job(spark, os.path.join(data_root, "sf0.001")))


def test_member_flows_need_no_full_join(spark, data_root):
    assert "FullOuter" not in plan_text(queries.daily_member_flows(spark, os.path.join(data_root, "sf0.001")))


def test_lowest_segments_are_shuffled_by_month(spark, data_root):
    from memberlens.operators import engagement, membership
    from memberlens.sources.tables import scan_table

    status, segments = (scan_table(spark, os.path.join(data_root, "sf0.001"), t) for t in ("member_status_daily", "segment_daily"))
    plan = engagement.lowest_segment_per_registration(membership.member_rows(status), segments)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" in plan and not re.search(r"hashpartitioning\([^)]*\bdt#", plan)
