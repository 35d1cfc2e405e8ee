"""Registration-month cohort tables.

A cohort is the month of a member row's ``register_dt``; a rejoiner's new registration moves its
later activity to the new cohort. Each table is one aggregation on two month keys followed by a
``lag`` over a frame with one row per (month, cohort), which is tiny at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_start
from ..functions.labels import NO_LOGIN, normalize_segment
from .billing import MONTHLY_FEE, daily_purchase_totals, member_user_days
from .membership import member_days
from .months import has_day, latest_registration_months, with_member_rows
from .revenue import member_month_revenue


def cohort_baseline(
    df: DataFrame, value: str, partition: str, order: str, a: str, b: str, out: str, null_first: bool = False
) -> DataFrame:
    """``out`` = ``value`` where months ``a`` and ``b`` are equal, else the previous row's value.

    The previous row is the preceding ``order`` value within ``partition``; missing months are
    not filled. With ``null_first`` a null ``order`` key is the smallest; otherwise its row is
    kept apart, so that it never acts as the predecessor of a dated row.
    """
    keys = [F.col(partition)] if null_first else [F.col(partition), F.col(order).isNull()]
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc_nulls_first())
    return df.withColumn(out, F.when(F.col(a) == F.col(b), F.col(value)).otherwise(F.lag(value).over(w)))


def cohort_member_days(members: DataFrame) -> DataFrame:
    """Member-days per activity month and cohort, beside the cohort's previous month value."""
    rolled = members.groupBy("month_dt", month_start("register_dt").alias("month_register_dt")).agg(
        F.count("user_id").alias("gold_uu")
    )
    return cohort_baseline(rolled, "gold_uu", "month_register_dt", "month_dt", "month_dt", "month_register_dt", "lag_gold_uu")


def cohort_unique_members(members: DataFrame) -> DataFrame:
    """Distinct members per activity month and cohort, beside the cohort's previous month."""
    rolled = members.groupBy("month_dt", month_start("register_dt").alias("month_register_dt")).agg(
        F.count_distinct("user_id").alias("gold_uu")
    )
    return cohort_baseline(rolled, "gold_uu", "month_register_dt", "month_dt", "month_dt", "month_register_dt", "lag_gold_uu")


def cohort_purchase_revenue(members: DataFrame, purchases: DataFrame) -> DataFrame:
    """Member purchase totals per activity month and cohort, beside the previous cohort.

    A user-day with total ``T`` and ``k`` member rows adds ``k * T`` under each member row's
    cohort (``k * k * T`` in all), as the original report's two joins do. ``k`` is a window
    count over the joined purchases, which are far fewer than the member days.
    """
    totals = daily_purchase_totals(purchases.where(F.col("user_id").isNotNull()))
    joined = with_member_rows(totals, members)
    k = F.count(F.lit(1)).over(Window.partitionBy("user_id", "dt"))
    rolled = (
        joined.withColumn("add", F.col("payment") * k)
        .groupBy(month_start("dt").alias("month_pay"), month_start("register_dt").alias("month_register"))
        .agg(F.sum("add").alias("payment"))
    )
    return cohort_baseline(rolled, "payment", "month_pay", "month_register", "month_pay", "month_register", "lag_payment", null_first=True)


def purchases_with_cohort(members: DataFrame, purchases: DataFrame) -> DataFrame:
    """Member purchase totals tagged with each registration in force on the purchase day."""
    totals = daily_purchase_totals(purchases.where(F.col("user_id").isNotNull()))
    regs = members.where(F.col("user_id").isNotNull()).select("user_id", "dt", "register_dt").distinct()
    return totals.join(regs, ["user_id", "dt"], "inner").select(
        "dt", "user_id", "register_dt", month_start("register_dt").alias("month_register"), "payment"
    )


def cohort_total_revenue(members: DataFrame, purchases: DataFrame, fee: int = MONTHLY_FEE) -> DataFrame:
    """Fees plus member purchases per activity month and cohort, beside the previous month.

    One member row is kept per user-day (newest registration) so that nothing is counted twice;
    a registration pays one fee in every month with such a day. Rows without a user pay no fee.
    """
    kept = latest_registration_months(members.where(F.col("user_id").isNotNull()))
    fees = kept.select("month", "register_dt", F.lit(fee).cast("long").alias("amount"))
    totals = daily_purchase_totals(purchases.where(F.col("user_id").isNotNull())).withColumn("month", month_start("dt"))
    bought = totals.join(kept, ["user_id", "month"]).where(has_day("days", "dt")).select("month", "register_dt", F.col("payment").alias("amount"))
    rolled = (
        fees.unionByName(bought)
        .groupBy(F.col("month").alias("month_pay"), month_start("register_dt").alias("month_register"))
        .agg(F.sum("amount").alias("payment"))
    )
    return cohort_baseline(rolled, "payment", "month_register", "month_pay", "month_pay", "month_register", "lag_payment")


def arpu_by_segment_month(members: DataFrame, purchases: DataFrame, segments: DataFrame, fee: int = MONTHLY_FEE) -> DataFrame:
    """Monthly revenue per member, fees plus purchases, by each member's commonest segment.

    The commonest label is the minimum of ``(-count, label)``: most rows first, ties to the
    smallest label.
    """
    member_rows = members.where(F.col("user_id").isNotNull())
    keys = member_user_days(member_rows)
    label_counts = (
        segments.join(keys, ["user_id", "dt"], "inner")
        .groupBy("user_id", month_start("dt").alias("month"), normalize_segment("user_cluster", NO_LOGIN).alias("label"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    commonest = label_counts.groupBy("user_id", "month").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("label"))).alias("top")
    ).select("user_id", "month", F.col("top.label").alias("segment"))
    per_user = (
        member_month_revenue(member_rows, purchases, fee)
        .join(commonest, ["user_id", "month"], "left")
        .withColumn("segment", F.coalesce("segment", F.lit(NO_LOGIN)))
    )
    return (
        per_user.groupBy("month", "segment")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.sum("fees").alias("fee_revenue"),
            F.coalesce(F.sum("purchases"), F.lit(0)).alias("purchase_revenue"),
        )
        .withColumn("arpu", (F.col("fee_revenue") + F.col("purchase_revenue")) / F.col("members"))
    )


def monthly_member_churn(status: DataFrame) -> DataFrame:
    """Per cohort and month: members of the month before, and how many of them have no member row now."""
    members = member_days(status).where(F.col("user_id").isNotNull())
    cohort_months = members.select("user_id", "month_dt", month_start("register_dt").alias("cohort_month")).distinct()
    before = cohort_months.select("user_id", "cohort_month", F.add_months("month_dt", 1).alias("month"))
    now = cohort_months.select("user_id", F.col("month_dt").alias("month")).distinct().withColumn("stayed", F.lit(True))
    last = status.agg(month_start(F.max("dt"))).scalar()
    return (
        before.where(F.col("month") <= last)
        .join(now, ["user_id", "month"], "left")
        .groupBy("cohort_month", "month")
        .agg(F.count(F.lit(1)).alias("members_before"), F.count(F.when(F.col("stayed").isNull(), 1)).alias("churned"))
        .withColumn("churn_rate", F.col("churned") / F.col("members_before"))
    )
