"""What accounts do on their way into, through and out of a membership.

Lookups that go back or forward in time work on distinct days of an account, never on its single
purchases or actions. An account has at most one such row per calendar day, so that even one with a
third of all rows stays small where its days are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import diff_days, month_start
from ..functions.labels import segment_name, segment_rank
from ..functions.membership import is_member
from .billing import distinct_purchases, left_join_users, member_user_days
from .membership import member_days, membership_spells, normalize_status


def segment_at_purchase(purchases: DataFrame, segments: DataFrame) -> DataFrame:
    """Each purchase with the buyer's last segment known on that day, and how old it is.

    The days on which an account bought or had a segment are put in one order and the last segment is
    carried forward. Several labels of a day count as the lowest; guests have none.
    """
    labels = segments.where("user_id IS NOT NULL AND user_cluster IS NOT NULL")
    days = labels.groupBy("user_id", "dt").agg(F.min(segment_rank("user_cluster")).alias("rank"))
    sold = distinct_purchases(purchases)
    wanted = sold.where("user_id IS NOT NULL").select("user_id", "dt", F.lit(None).cast("int").alias("rank"), F.lit(True).alias("bought"))
    stacked = days.withColumn("bought", F.lit(False)).unionByName(wanted.distinct())
    each_day = stacked.groupBy("user_id", "dt").agg(F.max("rank").alias("rank"), F.max("bought").alias("bought"))
    so_far = Window.partitionBy("user_id").orderBy("dt")
    known = F.when(F.col("rank").isNotNull(), F.struct("rank", F.col("dt").alias("segment_dt")))
    latest = each_day.withColumn("known", F.last(known, ignorenulls=True).over(so_far)).where("bought").select("user_id", "dt", "known.*")
    return left_join_users(sold, ["user_id", "dt"], latest).select(
        "purchase_id",
        "dt",
        "user_id",
        "item_id",
        "payment_amount",
        F.when(F.col("rank").isNotNull(), segment_name("rank")).alias("user_cluster"),
        "segment_dt",
        diff_days("dt", "segment_dt").alias("segment_age_days"),
    )


def joining_days(status: DataFrame) -> DataFrame:
    """(user_id, joined_dt): the days on which an account became a member, rejoining included.

    Members of the table's first day may have joined before it and are left out.
    """
    first_day = status.agg(F.min("dt")).scalar()
    spells = membership_spells(member_days(status, with_month=False))
    return spells.where(F.col("spell_start") > first_day).select("user_id", F.col("spell_start").alias("joined_dt"))


def items_before_joining(status: DataFrame, purchases: DataFrame, within: int = 7) -> DataFrame:
    """Per item, its buyers without a membership and those of them who joined ``within`` days after.

    Each joining day is laid out over the days that lead to it, which turns the search for an interval
    into a join on equal days.
    """
    members = member_user_days(member_days(status, with_month=False))
    before = F.sequence(F.date_sub("joined_dt", within), F.date_sub("joined_dt", 1))
    leading = joining_days(status).select("user_id", F.explode(before).alias("dt")).distinct().withColumn("joins", F.lit(True))
    free = (
        distinct_purchases(purchases)
        .where("user_id IS NOT NULL AND item_id IS NOT NULL")
        .join(members, ["user_id", "dt"], "left_anti")
        .join(leading, ["user_id", "dt"], "left")
    )
    buyers = free.groupBy("item_id", "user_id").agg(
        F.count("joins").alias("leading"), F.sum(F.when(F.col("joins"), F.coalesce("payment_amount", F.lit(0)))).alias("revenue")
    )
    return (
        buyers.groupBy("item_id")
        .agg(
            F.count(F.lit(1)).alias("free_buyers"),
            F.count(F.when(F.col("leading") > 0, 1)).alias("joined_buyers"),
            F.coalesce(F.sum("revenue"), F.lit(0)).alias("joined_revenue"),
        )
        .withColumn("join_rate", F.col("joined_buyers") / F.col("free_buyers"))
    )


def membership_funnel(status: DataFrame, purchases: DataFrame, segments: DataFrame, within: int = 30) -> DataFrame:
    """Per month of first login: how many accounts went on to buy and to join, each step ``within`` days.

    Accounts enter with their first login unless they were members by then. ``still_open`` are those whose time to
    join isn't over on the last snapshot day.
    """
    last_day = status.agg(F.max("dt")).scalar()
    first = lambda df, name: df.where("user_id IS NOT NULL").groupBy("user_id").agg(F.min("dt").alias(name))
    entered = (
        first(segments, "login_dt")
        .join(first(member_days(status, with_month=False), "joined_dt"), "user_id", "left")
        .where("joined_dt IS NULL OR joined_dt > login_dt")
    )
    paid_days = purchases.where("user_id IS NOT NULL AND payment_amount > 0").select("user_id", "dt").distinct()
    bought = (
        paid_days.join(entered, "user_id")
        .where((F.col("dt") >= F.col("login_dt")) & (F.col("dt") <= F.date_add("login_dt", within)))
        .where("joined_dt IS NULL OR dt < joined_dt")
        .groupBy("user_id")
        .agg(F.min("dt").alias("bought_dt"))
    )
    since = F.coalesce("bought_dt", "login_dt")
    joined = F.col("joined_dt") <= F.date_add(since, within)
    count = lambda condition: F.count(F.when(condition, 1))
    return (
        entered.join(bought, "user_id", "left")
        .groupBy(month_start("login_dt").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("logged_in"),
            F.count("bought_dt").alias("bought"),
            count(F.col("bought_dt").isNotNull() & joined).alias("joined_after_purchase"),
            count(F.col("bought_dt").isNull() & joined).alias("joined_without_purchase"),
            count(F.col("joined_dt").isNull() & (F.date_add(since, within) > last_day)).alias("still_open"),
        )
    )


def membership_survival(status: DataFrame) -> DataFrame:
    """The chance that a membership lasts beyond each number of days since registration.

    A registration is at risk on each member day whose next day has a snapshot of the account, so a membership
    that is open on the last day, or whose snapshots stop, counts as long as it is seen but not as ended.
    """
    rows = normalize_status(status).where("user_id IS NOT NULL").withColumn("member", is_member("dt", "register_dt", "withdraw_dt"))
    days = rows.groupBy("user_id", "dt").agg(F.max("member").alias("member"))
    by_day = Window.partitionBy("user_id").orderBy("dt")
    followed = (
        days.withColumn("next_dt", F.lead("dt").over(by_day))
        .withColumn("next_member", F.lead("member").over(by_day))
        .where(F.col("member") & (F.col("next_dt") == F.date_add("dt", 1)))
    )
    registrations = rows.where(F.col("member") & (F.col("register_dt") <= F.col("dt"))).select("user_id", "dt", "register_dt").distinct()
    rates = (
        registrations.join(followed, ["user_id", "dt"])
        .groupBy(diff_days("dt", "register_dt").alias("tenure_days"))
        .agg(F.count(F.lit(1)).alias("at_risk"), F.count(F.when(~F.col("next_member"), 1)).alias("ended"))
        .withColumn("end_rate", F.col("ended") / F.col("at_risk"))
    )
    return rates.withColumn("survival", F.product(1 - F.col("end_rate")).over(Window.orderBy("tenure_days")))  # a row for each day of tenure
