"""Edge cases of the membership rule, date parsing, fan-out and the release buckets."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from memberlens.functions.dates import parse_withdrawal, parse_ymd
from memberlens.functions.labels import normalize_segment, release_bucket
from memberlens.functions.membership import is_member
from memberlens.operators import billing, cohorts, membership
from memberlens.plans import reports
from tables import EXAMPLE, d, write_tables

RULE_CASES = [
    # (day, register, withdraw, member?) following the rule register > withdraw or day = withdraw
    ("2018-04-10", "2018-04-01", "NULL", True),
    ("2018-04-10", "2018-04-10", "2018-04-10", True),
    ("2018-04-11", "2018-04-10", "2018-04-10", False),
    ("2018-04-10", "2018-04-01", "2018-04-10", True),
    ("2018-04-11", "2018-04-01", "2018-04-10", False),
    ("2018-04-05", "2018-04-01", "2018-04-10", False),
    ("2018-04-05", "2018-04-01", None, False),
    ("2018-04-10", None, "2018-04-10", True),
    ("2018-04-05", None, "2018-04-10", False),
    ("2018-04-05", "2018-04-20", "2018-03-01", True),
    ("2018-04-05", "2018/04/01", "NULL", False),
    ("2018-04-05", "2018-02-30", "NULL", False),
]


@pytest.mark.parametrize("day,register,withdraw,expected", RULE_CASES)
def test_membership_rule(spark, day, register, withdraw, expected):
    df = spark.createDataFrame([(dt.date.fromisoformat(day), register, withdraw)], "dt date, r string, w string")
    got = df.select(is_member("dt", parse_ymd("r"), parse_withdrawal("w")).alias("m")).first().m
    assert got is expected


def test_null_day_is_member_only_when_registered_after_withdrawal(spark):
    df = spark.createDataFrame([(None, "2018-04-20", "2018-03-01"), (None, "2018-03-01", "2018-04-20")], "dt date, r string, w string")
    got = [r.m for r in df.select(is_member("dt", parse_ymd("r"), parse_withdrawal("w")).alias("m")).collect()]
    assert got == [True, False]


@pytest.mark.parametrize(
    "text,expected",
    [("2018-04-01", dt.date(2018, 4, 1)), ("2018-4-01", None), ("2018-04", None), ("2018-04-01 00:00:00", None),
     ("0000-00-00", None), ("", None), ("TBD", None), ("2018/04/01", None), ("2016-02-29", dt.date(2016, 2, 29)),
     ("2017-02-29", None), (None, None)],
)
def test_strict_date_parse(spark, text, expected):
    df = spark.createDataFrame([(text,)], "x string")
    assert df.select(parse_ymd("x").alias("v")).first().v == expected


def test_release_bucket_edges(spark):
    ages = [-1, 0, 6, 7, 29, 30, 59, 60, None]
    df = spark.createDataFrame([(a,) for a in ages], "a long")
    got = [r.b for r in df.select(release_bucket("a").alias("b")).collect()]
    assert got == ["else", "in_7days", "in_7days", "in_30days", "in_30days", "in_60days", "in_60days", "over_60days", "else"]


def test_segment_labels_compare_exactly(spark):
    labels = ["1_LIGHT", "2_middle", "4_HEAVY ", "", None, "9_UNKNOWN", "4_HEAVY"]
    df = spark.createDataFrame([(x,) for x in labels], "c string")
    got = [r.n for r in df.select(normalize_segment("c").alias("n")).collect()]
    assert got == ["1_LIGHT", "else", "else", "else", "0_NO_LOGIN_GOLD", "else", "4_HEAVY"]


def test_window_is_half_open_on_delivery_day(spark, tmp_path):
    rows = {
        "member_status_daily": [
            (d(day), i, "2018-01-01", "NULL", d(ingest))
            for i, (day, ingest) in enumerate([("04-10", "03-29"), ("04-10", "03-30"), ("04-10", "05-30"), ("04-10", "05-31")])
        ]
    }
    folder = write_tables(spark, str(tmp_path / "w"), rows)
    got = reports.members_by_registration_day(spark, folder).first()
    assert got.accumulation_gold_uu == 2


def overlapping(spark, tmp_path, purchase_day="04-02"):
    """Two open registrations on one user-day and one purchase of 100 that day."""
    rows = {
        "member_status_daily": [(d("04-02"), 7, "2018-03-01", "NULL"), (d("04-02"), 7, "2018-03-20", "NULL")],
        "purchase_daily": [(d(purchase_day), 7, 1, 1, 100, "2018-03-01")],
        "segment_daily": [],
    }
    return write_tables(spark, str(tmp_path / "overlap"), rows)


def test_overlapping_registrations_fan_out(spark, tmp_path):
    folder = overlapping(spark, tmp_path)
    r5 = reports.daily_revenue_by_tier(spark, folder).where(F.col("user_flag") == "gold-premier").first()
    assert (r5.sum_payment, r5.pay_uu) == (200, 2)
    r4 = reports.cohort_purchase_revenue(spark, folder).agg(F.sum("payment")).first()[0]
    assert r4 == 400
    assert reports.purchase_release_detail(spark, folder).count() == 2


def test_two_registrations_on_the_first_cost_600_and_300(spark, tmp_path):
    rows = {"member_status_daily": [(d("04-01"), 7, "2018-02-01", "NULL"), (d("04-01"), 7, "2018-03-01", "NULL")]}
    folder = write_tables(spark, str(tmp_path / "first"), rows)
    from memberlens.sources.tables import scan_table

    members = membership.member_days(scan_table(spark, folder, "member_status_daily"), with_month=False)
    assert billing.fees_on_billing_days(members).first().payment == 600
    assert [r.payment for r in billing.fees_per_active_month(members).collect()] == [300]


def test_guest_purchase_is_free_revenue_without_payer(spark, tmp_path):
    rows = dict(EXAMPLE)
    rows["purchase_daily"] = EXAMPLE["purchase_daily"] + [(d("04-02"), None, 9, 19, 70, "2018-04-01")]
    folder = write_tables(spark, str(tmp_path / "guest"), rows)
    free = reports.daily_revenue_by_tier(spark, folder).where(
        (F.col("date_pay") == d("04-02")) & (F.col("user_flag") == "free")
    ).first()
    assert (free.sum_payment, free.pay_uu) == (120, 1)


def test_null_member_gets_null_fee(spark):
    members = spark.createDataFrame([(d("04-05"), None, d("04-01"), d("2000-04-01"))], "dt date, user_id long, register_dt date, withdraw_dt date")
    assert billing.fees_per_active_month(members).first().payment is None


def test_previous_cohort_lag(spark):
    rolled = spark.createDataFrame(
        [(d("04-01"), d("02-01"), 10), (d("04-01"), d("03-01"), 20)], "month_pay date, month_register date, payment long"
    )
    got = rows_of(cohorts.cohort_baseline(rolled, "payment", "month_pay", "month_register", "month_pay", "month_register", "lag"))
    assert got == [(d("04-01"), d("02-01"), 10, None), (d("04-01"), d("03-01"), 20, 10)]


def test_lag_skips_missing_months(spark):
    rolled = spark.createDataFrame(
        [(d("03-01"), d("01-01"), 5), (d("05-01"), d("01-01"), 7)], "month_dt date, month_register_dt date, gold_uu long"
    )
    got = rows_of(
        cohorts.cohort_baseline(rolled, "gold_uu", "month_register_dt", "month_dt", "month_dt", "month_register_dt", "lag")
    )
    assert got == [(d("03-01"), d("01-01"), 5, None), (d("05-01"), d("01-01"), 7, 5)]


def test_open_member_after_status_window_is_free(spark, tmp_path):
    rows = {
        "member_status_daily": [(d("06-01"), 7, "2018-03-01", "NULL")],
        "purchase_daily": [(d("06-01"), 7, 1, 1, 100, "2018-05-01")],
    }
    folder = write_tables(spark, str(tmp_path / "late"), rows)
    assert reports.purchase_release_detail(spark, folder).first().user_flag == "free"


def test_empty_inputs_give_empty_results_with_schema(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "empty"), {})
    df = reports.members_by_registration_day(spark, folder)
    assert df.count() == 0 and df.columns == ["dt", "register_dt", "accumulation_gold_uu"]


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())
