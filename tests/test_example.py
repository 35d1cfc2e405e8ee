"""The hand-worked example: every report on four accounts whose results were worked out by hand."""

import pytest
from pyspark.sql import functions as F

from memberlens.operators import billing, membership
from memberlens.plans import reports
from memberlens.sources.tables import scan_table
from tables import EXAMPLE, d, write_tables


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("example")), EXAMPLE)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_fees_on_billing_days(spark, folder):
    members = membership.member_days(scan_table(spark, folder, "member_status_daily"), with_month=False)
    got = rows(billing.fees_on_billing_days(members), "user_id", "date_pay", "payment")
    assert got == [(1, d("04-01"), 300), (2, d("04-01"), 300), (3, d("04-02"), 300), (3, d("05-01"), 300)]


def test_fees_per_active_month(spark, folder):
    members = membership.member_days(scan_table(spark, folder, "member_status_daily"), with_month=False)
    got = rows(billing.fees_per_active_month(members), "user_id", "date_pay", "payment")
    assert got == [
        (1, d("03-29"), 300), (1, d("04-01"), 300), (2, d("04-01"), 300), (3, d("04-02"), 300), (3, d("05-01"), 300),
    ]


def test_members_by_registration_day(spark, folder):
    got = rows(reports.members_by_registration_day(spark, folder), "dt", "register_dt", "accumulation_gold_uu")
    assert got == [
        (d("03-31"), d("03-29"), 1), (d("04-01"), d("03-29"), 1), (d("04-01"), d("04-01"), 1),
        (d("04-02"), d("03-29"), 1), (d("04-02"), d("04-01"), 1), (d("04-02"), d("04-02"), 1), (d("05-01"), d("04-02"), 1),
    ]


def test_new_members_by_segment(spark, folder):
    got = rows(reports.new_members_by_segment(spark, folder), "register_dt", "user_cluster", "new_gold_uu")
    assert got == [(d("03-29"), "2_MIDDLE", 1), (d("04-01"), "0_NO_LOGIN_GOLD", 1), (d("04-02"), "else", 1)]


def test_cohort_member_days(spark, folder):
    got = rows(reports.cohort_member_days(spark, folder), "month_dt", "month_register_dt", "gold_uu", "lag_gold_uu")
    assert got == [
        (d("03-01"), d("03-01"), 1, 1), (d("04-01"), d("03-01"), 2, 1), (d("04-01"), d("04-01"), 3, 3), (d("05-01"), d("04-01"), 1, 3),
    ]


def test_cohort_purchase_revenue(spark, folder):
    got = rows(reports.cohort_purchase_revenue(spark, folder), "month_pay", "month_register", "payment", "lag_payment")
    assert got == [(d("04-01"), d("03-01"), 500, None), (d("04-01"), d("04-01"), 200, 200)]


def test_daily_revenue_by_tier(spark, folder):
    got = rows(reports.daily_revenue_by_tier(spark, folder), "date_pay", "user_flag", "user_cluster", "sum_payment", "pay_uu")
    def key(r):
        return tuple("" if x is None else str(x) for x in r)

    want = [
        (d("04-01"), "gold", "4_HEAVY", 300, 1), (d("04-01"), "gold", "1_LIGHT", 300, 1),
        (d("04-02"), "free", None, 50, 1), (d("04-02"), "gold", "9_UNKNOWN", 300, 1),
        (d("04-02"), "gold-premier", "2_MIDDLE", 500, 1), (d("04-02"), "gold-premier", "9_UNKNOWN", 200, 1),
        (d("04-03"), "free", None, 100, 1), (d("05-01"), "gold", "9_UNKNOWN", 300, 1),
    ]
    assert sorted(got, key=key) == sorted(want, key=key)


def test_member_purchase_share(spark, folder):
    assert rows(reports.member_purchase_share(spark, folder), "date_pay", "all_pay", "premier_pay") == [(d("04-02"), 700, 700)]


def test_daily_activity_by_tier(spark, folder):
    cols = ("dt", "action_type", "user_flag", "user_cluster", "action_uu", "action_uu_trial", "sum_count_action", "spned", "spend_coin")
    got = rows(reports.daily_activity_by_tier(spark, folder), *cols)
    assert got == sorted([
        (d("04-02"), "view", "gold", "2_MIDDLE", 1, 1, 3, 30, 3),
        (d("04-02"), "click", "gold", "2_MIDDLE", 1, 1, 4, 30, 3),
        (d("04-02"), "view", "free", "0_NO-LOGIN_GOLD", 1, 1, 5, None, None),
    ])


def test_purchase_release_detail(spark, folder):
    cols = ("purchase_id", "diff_release", "release", "gold_user_id", "user_flag", "user_cluster", "relese_period")
    got = rows(reports.purchase_release_detail(spark, folder), *cols)
    assert got == [
        (1, 1, "new_release", 1, "gold-premier", "2_MIDDLE", "in_7days"),
        (2, 7, "after_release", 1, "gold", "2_MIDDLE", "in_30days"),
        (3, 30, "after_release", 3, "gold-premier", "9_UNKNOWN", "in_60days"),
        (4, 60, "after_release", None, "free", None, "over_60days"),
        (5, -3, "new_release", None, "free", None, "else"),
    ]


def test_pay_per_use_rate(spark, folder):
    got = rows(reports.pay_per_use_rate(spark, folder), "date_pay", "all_pay", "premier_pay", "rate")
    assert got == [(d("04-01"), 600, None, 0.0), (d("04-02"), 1000, 700, 0.7), (d("05-01"), 300, None, 0.0)]


def test_duplicate_status_rows_change_nothing(spark, folder, tmp_path):
    doubled = dict(EXAMPLE)
    doubled["member_status_daily"] = EXAMPLE["member_status_daily"] * 2
    other = write_tables(spark, str(tmp_path / "doubled"), doubled)
    for job in (reports.members_by_registration_day, reports.daily_revenue_by_tier, reports.cohort_member_days):
        a = job(spark, folder)
        b = job(spark, other)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_r3_totals_equal_r1_summed_to_months(spark, folder):
    r1 = reports.members_by_registration_day(spark, folder).agg(F.sum("accumulation_gold_uu")).first()[0]
    r3 = reports.cohort_member_days(spark, folder).agg(F.sum("gold_uu")).first()[0]
    assert r1 == r3


def test_activity_distinct_equals_plain_count(spark, folder):
    df = reports.daily_activity_by_tier(spark, folder)
    assert df.where(F.col("action_uu") != F.col("action_uu_trial")).count() == 0
