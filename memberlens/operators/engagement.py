"""Engagement segments, actions and spend, joined to member-days on ``(user_id, dt)``.

Fact tables are aggregated to the user-day grain before any join, so a crawler-like account
with a large share of the action rows arrives at the join as a handful of rows per day, and the
map-side partial aggregation absorbs its volume.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_start, week_start
from ..functions.labels import ACTION_TYPES, FEED_SEGMENTS, KNOWN_SEGMENTS, NO_LOGIN, NO_LOGIN_ACTIVITY, OTHER_LABEL, normalize_segment, segment_name, segment_rank
from .billing import member_user_days, per_user_day
from .months import day_bit, user_months


def attach_segment(df: DataFrame, segments: DataFrame, day_col: str = "dt") -> DataFrame:
    """Add the raw ``user_cluster`` of every segment row of the same user and day (or null)."""
    seg = segments.select("user_id", F.col("dt").alias(day_col), "user_cluster")
    return df.join(seg, ["user_id", day_col], "left")


def lowest_rank_per_user_day(segments: DataFrame) -> DataFrame:
    """Rank of the smallest normalized label per ``(user_id, dt)``; ``min`` ignores repeats, so this is exact."""
    return segments.groupBy("user_id", "dt").agg(F.min(segment_rank("user_cluster")).alias("rank"))


def lowest_label_per_user_day(segments: DataFrame, missing_label: str = NO_LOGIN) -> DataFrame:
    """Smallest normalized label per ``(user_id, dt)``."""
    return lowest_rank_per_user_day(segments).select("user_id", "dt", segment_name("rank", missing_label).alias("user_cluster"))


def lowest_segment_per_registration(members: DataFrame, segments: DataFrame, missing_label: str = NO_LOGIN) -> DataFrame:
    """Per ``(user_id, register_dt)``, the smallest normalized label over its member days.

    A member day without a segment row takes ``missing_label``, which sorts first; ``else``
    sorts last. Null users are kept here so that callers decide how to count them.
    Both tables are shuffled as months: each rank has the days on which the user had its label.
    """
    ranks = range(len(KNOWN_SEGMENTS) + 2)
    by_rank = segments.groupBy("user_id", month_start("dt").alias("month")).agg(
        *[F.bit_or(F.when(segment_rank("user_cluster") == rank, day_bit())).alias(f"days{rank}") for rank in ranks]
    )
    marked = [F.coalesce(f"days{rank}", F.lit(0)) for rank in ranks]
    without = F.col("days").bitwiseAND(F.bitwise_not(reduce(Column.bitwiseOR, marked))) != 0
    lowest = F.when(without, 0)
    for rank in ranks:
        lowest = lowest.when(F.col("days").bitwiseAND(marked[rank]) != 0, rank)
    return (
        user_months(members, "register_dt")
        .join(by_rank, ["user_id", "month"], "left")
        .groupBy("user_id", "register_dt")
        .agg(F.min(lowest).alias("rank"))
        .select("user_id", "register_dt", segment_name("rank", missing_label).alias("user_cluster"))
    )


def segment_label_normalization(segments: DataFrame, missing_label: str = NO_LOGIN) -> DataFrame:
    """Distinct ``(dt, user_id, normalized label)`` with the number of raw rows behind each."""
    return segments.groupBy("dt", "user_id", normalize_segment("user_cluster", missing_label).alias("user_cluster")).agg(
        F.count(F.lit(1)).alias("raw_labels")
    )


def member_day_segments(members: DataFrame, segments: DataFrame) -> DataFrame:
    """Member rows paired with every segment row of the same user-day (raw label, or null)."""
    return attach_segment(members.select("dt", "user_id", "register_dt"), segments).select(
        "dt", "user_id", "register_dt", "user_cluster"
    )


def daily_action_totals(actions: DataFrame) -> DataFrame:
    """Sum of ``action_count`` per ``(dt, action_type, user_id)``; types are kept exactly."""
    return actions.groupBy("dt", "action_type", "user_id").agg(F.sum("action_count").alias("count_action"))


def flag_member_activity(totals: DataFrame, members: DataFrame) -> DataFrame:
    """Label each action total ``gold`` on a member day of its user, otherwise ``free``."""
    return totals.join(member_user_days(members), ["user_id", "dt"], "left").select(
        "dt",
        "action_type",
        "user_id",
        "count_action",
        F.when(F.col("member").isNotNull(), F.lit("gold")).otherwise(F.lit("free")).alias("user_flag"),
    )


def daily_spend_totals(spend: DataFrame) -> DataFrame:
    """Total ``spend`` and ``spend_coin`` per non-null ``(user_id, dt)``."""
    return (
        spend.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "dt")
        .agg(F.sum("spend").alias("spend"), F.sum("spend_coin").alias("spend_coin"))
    )


def attach_daily_spend(totals: DataFrame, spend: DataFrame) -> DataFrame:
    """Add the user-day's total spend to every action total of that user-day (or null)."""
    return totals.join(daily_spend_totals(spend), ["user_id", "dt"], "left")


def member_login_rate(members: DataFrame, segments: DataFrame) -> DataFrame:
    """Per day, members, members with any segment row (a login) and the share."""
    return (
        per_user_day(member=members.select("user_id", "dt"), login=segments.select("user_id", "dt"))
        .where("member")
        .groupBy("dt")
        .agg(F.count(F.lit(1)).alias("members"), F.count("login").alias("logged_in"))
        .withColumn("rate", F.col("logged_in") / F.col("members"))
    )


def segment_transitions(segments: DataFrame) -> DataFrame:
    """Users moving from last month's label to this month's, per month.

    A month's label is the smallest normalized label on the user's last day with rows in that
    month. Consecutive months are matched by an equi-join on the shifted month, not a window.
    """
    norm = normalize_segment("user_cluster", OTHER_LABEL, FEED_SEGMENTS)
    per_day = segments.where(F.col("user_id").isNotNull()).groupBy("user_id", "dt").agg(F.min(norm).alias("label"))
    per_month = per_day.groupBy("user_id", month_start("dt").alias("month")).agg(
        F.max(F.struct("dt", "label")).alias("last")
    ).select("user_id", "month", F.col("last.label").alias("label"))
    previous = per_month.select(
        "user_id", F.add_months("month", 1).alias("month"), F.col("label").alias("from_cluster")
    )
    return (
        per_month.withColumnRenamed("label", "to_cluster")
        .join(previous, ["user_id", "month"], "inner")
        .groupBy("month", "from_cluster", "to_cluster")
        .agg(F.count(F.lit(1)).alias("users"))
    )


def dormant_members(status: DataFrame, members: DataFrame, segments: DataFrame, idle_days: int = 14) -> DataFrame:
    """Members on the latest snapshot day whose last login is ``idle_days`` or more days old."""
    last_day = status.agg(F.max("dt")).scalar()
    current = (
        members.where(F.col("user_id").isNotNull() & (F.col("dt") == last_day))
        .groupBy("user_id")
        .agg(F.max("register_dt").alias("register_dt"))
    )
    logins = (
        segments.where(F.col("user_id").isNotNull() & (F.col("dt") <= last_day))
        .groupBy("user_id")
        .agg(F.max("dt").alias("last_login_dt"))
    )
    return (
        current.join(logins, "user_id", "left")
        .where(F.col("last_login_dt").isNull() | (F.col("last_login_dt") < F.date_sub(last_day, idle_days - 1)))
        .select(
            "user_id",
            "last_login_dt",
            F.datediff(last_day, F.col("last_login_dt")).cast("long").alias("days_since_login"),
            "register_dt",
        )
    )


def weekly_active_users_by_tier(actions: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct active accounts and actions per Monday-started week and tier."""
    active = actions.where(F.col("action_count") > 0).select("user_id", "dt", "action_count")
    return (
        per_user_day(F.sum("action_count").alias("actions"), active=active, member=members.select("user_id", "dt"))
        .where("active")
        .groupBy(
            week_start("dt").alias("week"),
            F.when(F.col("member").isNotNull(), F.lit("gold")).otherwise(F.lit("free")).alias("user_flag"),
        )
        .agg(F.count_distinct("user_id").alias("active_users"), F.sum("actions").alias("actions"))
    )


def spend_by_segment_tier(spend: DataFrame, members: DataFrame, segments: DataFrame) -> DataFrame:
    """Daily spend by tier and the user-day's smallest normalized segment, once per spend row."""
    per_day = per_user_day(
        F.sum("spend").alias("spend"),
        F.sum("spend_coin").alias("spend_coin"),
        F.min("rank").alias("rank"),
        spender=spend.select("user_id", "dt", "spend", "spend_coin"),
        member=members.select("user_id", "dt"),
        login=segments.select("user_id", "dt", segment_rank("user_cluster").alias("rank")),
    )
    return (
        per_day.where("spender")
        .withColumn("user_cluster", segment_name("rank", NO_LOGIN_ACTIVITY))
        .groupBy(
            "dt",
            F.when(F.col("member").isNotNull(), F.lit("gold")).otherwise(F.lit("free")).alias("user_flag"),
            F.coalesce("user_cluster", F.lit(NO_LOGIN_ACTIVITY)).alias("user_cluster"),
        )
        .agg(F.count(F.lit(1)).alias("spenders"), F.sum("spend").alias("spend"), F.sum("spend_coin").alias("spend_coin"))
    )


def coin_share_by_tier(spend: DataFrame, members: DataFrame) -> DataFrame:
    """Monthly share of spend paid in coins, for members and non-members."""
    per_day = per_user_day(
        F.sum("spend").alias("spend"),
        F.sum("spend_coin").alias("spend_coin"),
        spender=spend.select("user_id", "dt", "spend", "spend_coin"),
        member=members.select("user_id", "dt"),
    )
    monthly = (
        per_day.where("spender")
        .groupBy(
            month_start("dt").alias("month"),
            F.when(F.col("member").isNotNull(), F.lit("gold")).otherwise(F.lit("free")).alias("user_flag"),
        )
        .agg(
            F.count_distinct("user_id").alias("spenders"),
            F.coalesce(F.sum("spend"), F.lit(0)).alias("spend"),
            F.coalesce(F.sum("spend_coin"), F.lit(0)).alias("spend_coin"),
        )
    )
    return monthly.withColumn(
        "coin_share", F.when(F.col("spend") != 0, F.col("spend_coin") / F.col("spend"))
    )


def top_accounts_by_actions(actions: DataFrame, k: int = 10) -> DataFrame:
    """Per day the ``k`` accounts with the most action rows, with their share of the day's rows.

    ``row_number() <= k`` lets Spark insert a partial per-partition top-k before the window's
    shuffle, so each day ships at most ``k`` rows per map task.
    """
    per_user = (
        actions.groupBy("dt", "user_id")
        .agg(F.count(F.lit(1)).alias("row_count"), F.coalesce(F.sum("action_count"), F.lit(0)).alias("actions"))
    )
    day_rows = per_user.groupBy("dt").agg(F.sum("row_count").alias("day_rows"))
    w = Window.partitionBy("dt").orderBy(F.col("row_count").desc(), F.col("user_id").asc())
    top = (
        per_user.where(F.col("user_id").isNotNull())
        .withColumn("account_rank", F.row_number().over(w))
        .where(F.col("account_rank") <= k)
    )
    return top.join(day_rows, "dt", "inner").select(
        "dt",
        "account_rank",
        "user_id",
        "row_count",
        "actions",
        (F.col("row_count") / F.col("day_rows")).alias("share"),
    )


def activity_entries(
    actions: DataFrame, members: DataFrame, segments: DataFrame, spend: DataFrame, missing_label: str = NO_LOGIN_ACTIVITY
) -> DataFrame:
    """Action totals expanded to ``(user, label)`` entries with their spend weights.

    Each ``(dt, action_type, user_id)`` total meets ``k`` member rows and ``s_L`` segment rows
    per normalized label ``L``. Both sides are counted per user-day before joining, so the
    fan-out is applied arithmetically (``k * s_L * spend``) instead of by multiplying rows.

    The types of the feed and the labels have columns of their own until the joins are done: a user-day is
    one row, shuffled once. Other types are joined by row.
    """
    k = members.groupBy("user_id", "dt").agg(F.count(F.lit(1)).alias("k"))
    names = (missing_label, *KNOWN_SEGMENTS, OTHER_LABEL)
    counts = segments.groupBy("user_id", "dt").agg(
        *[F.count_if(segment_rank("user_cluster") == rank).alias(f"s{rank}") for rank in range(len(names))]
    )
    money = daily_spend_totals(spend)
    labels = [F.struct(F.lit(name).alias("user_cluster"), F.col(f"s{rank}").alias("s")) for rank, name in enumerate(names)]

    def entries(totals: DataFrame, *columns: str | Column) -> DataFrame:
        for lookup in (k, counts, money):
            totals = totals.join(lookup, ["user_id", "dt"], "left")
        # A user-day without segment rows counts once, under the missing label.
        labelled = totals.withColumn("s0", F.coalesce("s0", F.lit(1))).select("*", F.inline(F.array(*labels))).where("s > 0")
        return labelled.select(
            "dt",
            "user_id",
            F.when(F.col("k").isNotNull(), F.lit("gold")).otherwise(F.lit("free")).alias("user_flag"),
            "user_cluster",
            (F.coalesce("k", F.lit(1)) * F.col("s")).alias("weight"),
            "spend",
            "spend_coin",
            *columns,
        )

    kind = F.col("action_type")
    in_feed = F.coalesce(kind.isin(*ACTION_TYPES), F.lit(False))
    days = actions.where(in_feed).groupBy("user_id", "dt").agg(
        *[F.sum(F.when(kind == name, F.col("action_count"))).alias(f"n_{name}") for name in ACTION_TYPES],
        *[F.max(F.when(kind == name, True)).alias(f"has_{name}") for name in ACTION_TYPES],
    )
    types = F.inline(F.array(*[
        F.struct(F.lit(name).alias("action_type"), F.col(f"n_{name}").alias("count_action"), F.col(f"has_{name}").alias("present"))
        for name in ACTION_TYPES
    ]))
    return entries(days, types).where("present").drop("present").unionByName(
        entries(daily_action_totals(actions.where(~in_feed)), "action_type", "count_action")
    )
