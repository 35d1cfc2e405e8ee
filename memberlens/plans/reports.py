"""The eight reports: each reads its tables over its own delivery windows and composes operators.

Every report keeps the original reports' counting rules, including their fan-outs: a user-day
with several open registrations multiplies joined amounts, and duplicate segment rows multiply
too. Windows are half-open ranges on ``ingest_date``; each input has its own, because the
original reports scan purchases over a shorter range than statuses.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import month_start
from ..functions.labels import NO_LOGIN, NO_LOGIN_ACTIVITY
from ..operators import billing, cohorts, engagement, membership, months, releases, revenue
from ..sources.tables import scan_partition_range, scan_until_now

# Delivery windows of the reports: all scans start on 2018-03-30; most end before 2018-05-31, the
# share and cohort-purchase scans end before 2018-05-09, and the release report reads purchases
# and segments until now.
WINDOW_START = "2018-03-30"
WINDOW_END = "2018-05-31"
SHORT_WINDOW_END = "2018-05-09"

DateLike = str | _dt.date | None


def _status(spark: SparkSession, data_dir: str, start: DateLike, end: DateLike) -> DataFrame:
    return scan_partition_range(spark, data_dir, "member_status_daily", start, end)


def window_member_days(
    spark: SparkSession, data_dir: str, start: DateLike = WINDOW_START, end: DateLike = WINDOW_END, built: DataFrame | None = None
) -> DataFrame:
    """Member days of the statuses delivered in a window.

    The reports take them as ``members`` if they are already ``built`` for the report's own status
    window, so that a refresh builds them once for all reports.
    """
    return membership.member_days(_status(spark, data_dir, start, end), with_month=False) if built is None else built


def member_days_to_store(spark: SparkSession, data_dir: str, start: DateLike = WINDOW_START, end: DateLike = WINDOW_END) -> DataFrame:
    """The same member days, those of a user's month side by side.

    Stored like this they take less room, and reports that start from a user's months combine them before any shuffle.
    """
    rows = months.user_months(membership.member_rows(_status(spark, data_dir, start, end)), "register_dt", "withdraw_dt")
    return rows.select(F.explode(months.dates(F.col("month"), F.col("days"))).alias("dt"), "user_id", "register_dt", "withdraw_dt")


def members_by_registration_day(
    spark: SparkSession, data_dir: str, start: DateLike = WINDOW_START, end: DateLike = WINDOW_END, members: DataFrame | None = None
) -> DataFrame:
    """Member rows per day and registration date: the membership stock, not a running total."""
    members = window_member_days(spark, data_dir, start, end, members)
    return members.groupBy("dt", "register_dt").agg(F.count("user_id").alias("accumulation_gold_uu"))


def new_members_by_segment(
    spark: SparkSession, data_dir: str, start: DateLike = WINDOW_START, end: DateLike = WINDOW_END, members: DataFrame | None = None
) -> DataFrame:
    """Registrations per registration date by the lowest segment seen on their member days."""
    members = window_member_days(spark, data_dir, start, end, members)
    segments = scan_partition_range(spark, data_dir, "segment_daily", start, end)
    lowest = engagement.lowest_segment_per_registration(members, segments, NO_LOGIN)
    return lowest.groupBy("register_dt", "user_cluster").agg(F.count("user_id").alias("new_gold_uu"))


def cohort_member_days(
    spark: SparkSession, data_dir: str, start: DateLike = WINDOW_START, end: DateLike = WINDOW_END, members: DataFrame | None = None
) -> DataFrame:
    """Member-days per activity month and registration month, beside the previous month."""
    return cohorts.cohort_member_days(window_member_days(spark, data_dir, start, end, members).withColumn("month_dt", month_start("dt")))


def cohort_unique_members(
    spark: SparkSession, data_dir: str, start: DateLike = WINDOW_START, end: DateLike = WINDOW_END
) -> DataFrame:
    """Distinct members per activity month and registration month, beside the previous month."""
    return cohorts.cohort_unique_members(membership.member_days(_status(spark, data_dir, start, end)))


def cohort_purchase_revenue(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = WINDOW_START,
    status_end: DateLike = WINDOW_END,
    purchase_end: DateLike = SHORT_WINDOW_END,
    members: DataFrame | None = None,
) -> DataFrame:
    """Member purchase revenue per activity month and cohort, beside the previous cohort."""
    members = window_member_days(spark, data_dir, start, status_end, members)
    purchases = scan_partition_range(spark, data_dir, "purchase_daily", start, purchase_end)
    return cohorts.cohort_purchase_revenue(members, purchases)


def cohort_total_revenue(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = WINDOW_START,
    status_end: DateLike = WINDOW_END,
    purchase_end: DateLike = SHORT_WINDOW_END,
) -> DataFrame:
    """Fees plus member purchases per activity month and cohort, beside the previous month."""
    members = membership.member_rows(_status(spark, data_dir, start, status_end))
    purchases = scan_partition_range(spark, data_dir, "purchase_daily", start, purchase_end)
    return cohorts.cohort_total_revenue(members, purchases)


def revenue_entries(members: DataFrame, purchases: DataFrame) -> DataFrame:
    """Fee and purchase entries per user-day with membership count ``k`` and tier flag.

    ``k`` is null for a null user: such rows match nothing when joined on the user key.

    Member rows are reduced to one row per user-day (``k`` and the day's fee) and purchases to
    one total per user-day, and the two meet in a single full outer join on ``(user_id, dt)``;
    ``inline`` then turns each joined row into its fee entry and its purchase entry.
    """
    charged = F.coalesce(billing.is_billing_day(), F.lit(False))
    per_day = members.groupBy("user_id", "dt").agg(
        F.count(F.lit(1)).alias("k"),
        (F.count(F.when(charged, 1)) * F.lit(billing.MONTHLY_FEE)).cast("long").alias("fee"),
    )
    totals = billing.daily_purchase_totals(purchases).withColumn("bought", F.lit(True))
    joined = per_day.join(totals, ["user_id", "dt"], "full")
    has_user = F.col("user_id").isNotNull()
    fee_flag = F.when(has_user, F.lit("gold")).otherwise(F.lit("free"))
    buy_flag = F.when(has_user & F.col("k").isNotNull(), F.lit("gold-premier")).otherwise(F.lit("free"))
    entries = joined.select(
        "user_id",
        "dt",
        F.when(has_user, F.col("k")).alias("k"),
        F.inline(
            F.array(
                F.struct(fee_flag.alias("user_flag"), F.col("fee").alias("amount"), (F.col("fee") > 0).alias("present")),
                F.struct(buy_flag.alias("user_flag"), F.col("payment").alias("amount"), F.col("bought").alias("present")),
            )
        ),
    )
    return entries.where(F.coalesce("present", F.lit(False))).drop("present")


def daily_revenue_by_tier(
    spark: SparkSession, data_dir: str, start: DateLike = WINDOW_START, end: DateLike = WINDOW_END, members: DataFrame | None = None
) -> DataFrame:
    """Fee and purchase revenue with payer counts per day, tier and raw segment.

    Each entry counts once per member row and once per segment row of its user-day; segment
    rows are counted per raw label before the join and the product is applied as a weight.
    """
    members = window_member_days(spark, data_dir, start, end, members)
    purchases = scan_partition_range(spark, data_dir, "purchase_daily", start, end)
    segments = scan_partition_range(spark, data_dir, "segment_daily", start, end)
    labels = segments.groupBy("user_id", "dt", "user_cluster").agg(F.count(F.lit(1)).alias("s"))
    weighted = (
        revenue_entries(members, purchases)
        .join(labels, ["user_id", "dt"], "left")
        .withColumn("w", F.coalesce("k", F.lit(1)) * F.coalesce("s", F.lit(1)))
    )
    return weighted.groupBy(F.col("dt").alias("date_pay"), "user_flag", "user_cluster").agg(
        F.sum(F.col("amount") * F.col("w")).alias("sum_payment"),
        F.sum(F.when(F.col("user_id").isNotNull(), F.col("w")).otherwise(F.lit(0))).cast("long").alias("pay_uu"),
    )


def member_purchase_share(
    spark: SparkSession, data_dir: str, start: DateLike = WINDOW_START, end: DateLike = SHORT_WINDOW_END, members: DataFrame | None = None
) -> DataFrame:
    """Daily numerator and denominator of the members' pay-per-use share, as originally computed.

    The original report tags fees with one label and tests for another, so fees never count
    and both columns hold the member purchases, each weighted by ``k`` member rows and ``s``
    segment rows of its user-day. ``pay_per_use_rate`` computes the share as documented.
    """
    members = window_member_days(spark, data_dir, start, end, members)
    purchases = scan_partition_range(spark, data_dir, "purchase_daily", start, end)
    segments = scan_partition_range(spark, data_dir, "segment_daily", start, end)
    s = segments.groupBy("user_id", "dt").agg(F.count(F.lit(1)).alias("s"))
    totals = billing.daily_purchase_totals(purchases.where(F.col("user_id").isNotNull()))
    weighted = (
        months.with_member_rows(totals, members)  # k rows
        .join(s, ["user_id", "dt"], "left")
        .withColumn("v", F.col("payment") * F.coalesce("s", F.lit(1)))
    )
    return weighted.groupBy(F.col("dt").alias("date_pay")).agg(
        F.sum("v").alias("all_pay"), F.sum("v").alias("premier_pay")
    )


def pay_per_use_rate(
    spark: SparkSession, data_dir: str, start: DateLike = WINDOW_START, end: DateLike = SHORT_WINDOW_END
) -> DataFrame:
    """Daily member purchases over fees plus member purchases, one member row per user-day."""
    members = membership.member_rows(_status(spark, data_dir, start, end))
    purchases = scan_partition_range(spark, data_dir, "purchase_daily", start, end)
    return billing.pay_per_use_rate(members, purchases)


def daily_activity_by_tier(
    spark: SparkSession, data_dir: str, start: DateLike = WINDOW_START, end: DateLike = WINDOW_END, members: DataFrame | None = None
) -> DataFrame:
    """Active users, action counts and spend per day, action type, tier and normalized segment.

    A user's whole daily spend repeats under each of its action types, weighted by its member
    rows and segment rows, so spend cannot be added across types. Entries are unique per
    ``(dt, action_type, user_id, user_cluster)``, which makes the plain count of users equal to
    the distinct count; both come from one aggregation.
    """
    members = window_member_days(spark, data_dir, start, end, members)
    actions = scan_partition_range(spark, data_dir, "action_daily", start, end)
    segments = scan_partition_range(spark, data_dir, "segment_daily", start, end)
    spend = scan_partition_range(spark, data_dir, "spend_daily", start, end)
    entries = engagement.activity_entries(actions, members, segments, spend, NO_LOGIN_ACTIVITY)
    users = F.count("user_id")
    return entries.groupBy("dt", "action_type", "user_flag", "user_cluster").agg(
        users.alias("action_uu"),
        users.alias("action_uu_trial"),
        F.sum("count_action").alias("sum_count_action"),
        F.sum(F.col("weight") * F.col("spend")).alias("spned"),
        F.sum(F.col("weight") * F.col("spend_coin")).alias("spend_coin"),
    )


def purchase_release_detail(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = WINDOW_START,
    status_end: DateLike = WINDOW_END,
    as_of: DateLike = None,
    members: DataFrame | None = None,
) -> DataFrame:
    """Every purchase row with buyer tier, segment, release age and age bucket.

    A purchase row repeats once per member row and once per segment row of its user-day.
    Purchases and segments are read until now (or ``as_of``), statuses over the usual window,
    so purchases after the last scanned status day are all ``free``.
    """
    members = window_member_days(spark, data_dir, start, status_end, members)
    purchases = scan_until_now(spark, data_dir, "purchase_daily", start, as_of)
    segments = scan_until_now(spark, data_dir, "segment_daily", start, as_of)
    aged = releases.release_age(purchases)
    bought = months.with_member_rows(aged.where(F.col("user_id").isNotNull()), members, "left").withColumnRenamed("member_id", "gold_user_id")
    labels = segments.select("user_id", "dt", "user_cluster")
    # Rows without a user match nothing and stay out of the joins, where they would meet in one task.
    enriched = bought.join(labels, ["user_id", "dt"], "left").unionByName(aged.where(F.col("user_id").isNull()), allowMissingColumns=True)
    matched = F.col("gold_user_id").isNotNull()
    return releases.bucket_release_age(
        enriched.withColumn(
            "user_flag",
            F.when(matched & (F.col("payment_amount") > 0), F.lit("gold-premier"))
            .when(matched, F.lit("gold"))
            .otherwise(F.lit("free")),
        )
    ).select(
        "dt",
        "user_id",
        "purchase_id",
        "item_id",
        "payment_amount",
        "release_date",
        "diff_release",
        "release",
        "gold_user_id",
        "user_flag",
        "user_cluster",
        "relese_period",
    )


def revenue_report_reconciliation(
    spark: SparkSession, data_dir: str, start: DateLike = WINDOW_START, end: DateLike = WINDOW_END
) -> DataFrame:
    """The daily revenue report beside the money charged, and what repeated rows add to it."""
    members = membership.member_rows(_status(spark, data_dir, start, end))
    purchases = scan_partition_range(spark, data_dir, "purchase_daily", start, end)
    segments = scan_partition_range(spark, data_dir, "segment_daily", start, end)
    return revenue.revenue_report_reconciliation(members, purchases, segments)
