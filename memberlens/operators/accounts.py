"""Facts about single accounts: a profile over all tables, and how free users become members."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_start
from ..functions.labels import NO_LOGIN_ACTIVITY, segment_name, segment_rank
from .billing import MONTHLY_FEE, distinct_purchases, fees_per_active_month
from .membership import member_days


def account_profile(
    status: DataFrame, purchases: DataFrame, segments: DataFrame, actions: DataFrame, spend: DataFrame, fee: int = MONTHLY_FEE
) -> DataFrame:
    """One row per account of any table: membership, fees, purchases, spend and activity to date.

    All tables are stacked and summed by account once; partial sums absorb accounts with many rows.
    """
    members = member_days(status, with_month=False)
    parts = [
        status.select("user_id"),
        members.groupBy("user_id", "dt")
        .agg(F.max("register_dt").alias("register_dt"))
        .select("user_id", F.col("dt").alias("member_dt"), "register_dt", F.lit(1).alias("member_days")),
        fees_per_active_month(members, fee).select("user_id", F.col("payment").alias("fees")),
        distinct_purchases(purchases).select(
            "user_id", F.lit(1).alias("purchases"), F.col("payment_amount").alias("purchase_revenue"), F.col("dt").alias("active_dt")
        ),
        segments.select("user_id", F.col("dt").alias("active_dt")),
        actions.select("user_id", F.col("action_count").alias("actions"), F.col("dt").alias("active_dt")),
        spend.select("user_id", "spend", F.col("dt").alias("active_dt")),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    last_day = status.agg(F.max("dt")).scalar()
    return (
        stacked.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.max("member_dt").alias("member_dt"),
            F.max("register_dt").alias("register_dt"),
            *map(total, ("member_days", "fees", "purchases", "purchase_revenue", "spend", "actions")),
            F.max("active_dt").alias("last_active_dt"),
        )
        .select(
            "user_id", F.coalesce(F.col("member_dt") == last_day, F.lit(False)).alias("is_member"), "register_dt",
            "member_days", "fees", "purchases", "purchase_revenue", "spend", "actions", "last_active_dt",
        )
    )


def free_to_member_conversion(members: DataFrame, segments: DataFrame) -> DataFrame:
    """Per month and segment: users who logged in before any membership, and how many of them joined next.

    A user counts under the lowest label of its last free login of the month, and joins in the
    month of its last free login of all.
    """
    known = F.col("user_id").isNotNull()
    first = members.where(known).groupBy("user_id").agg(F.min("dt").alias("member_from"))
    last = F.max(F.unix_date("dt") * 8 + 7 - segment_rank("user_cluster"))
    final_month = F.max("month").over(Window.partitionBy("user_id"))
    return (
        segments.where(known)
        .join(first, "user_id", "left")
        .where("member_from IS NULL OR dt < member_from")
        .groupBy("user_id", month_start("dt").alias("month"))
        .agg(last.alias("last"), F.max("member_from").alias("member_from"))
        .withColumn("joins", F.col("member_from").isNotNull() & (F.col("month") == final_month))
        .groupBy("month", segment_name(7 - F.pmod("last", F.lit(8)), NO_LOGIN_ACTIVITY).alias("user_cluster"))
        .agg(F.count(F.lit(1)).alias("free_users"), F.count_if("joins").alias("joined"))
        .withColumn("rate", F.col("joined") / F.col("free_users"))
    )
