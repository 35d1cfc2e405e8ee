"""Member-days and everything derived from the membership snapshots.

``member_days`` is the table every report starts from: snapshot rows with parsed dates, exact
repeats removed, kept where the membership rule holds. A user-day can carry several member rows
when overlapping registrations are open; reports that join on ``(user_id, dt)`` multiply by that
count on purpose, and ``latest_registration`` removes it when a caller wants one row per user-day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import OPEN_MARKER, OPEN_SENTINEL, diff_days, month_start, parse_withdrawal, parse_ymd
from ..functions.membership import is_member, status_label
from .billing import per_user_day
from .months import has_day, shared_user_days, user_months

STATUS_KEYS = ["dt", "user_id", "register_dt", "withdraw_dt"]
# Days of the years 0 to 9999 counted from 1970, plus DAY_OFFSET, lie between 0 and DAY_RANGE.
DAY_OFFSET, DAY_RANGE = 1_000_000, 1 << 22


def normalize_status(
    status: DataFrame, missing: str = OPEN_MARKER, sentinel: str = OPEN_SENTINEL, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Parse both text dates; the open-membership marker in ``withdraw_dt`` becomes ``sentinel``.

    Columns named in ``keep`` stay beside the parsed ones.
    """
    return status.select(
        "dt",
        "user_id",
        parse_ymd("register_dt").alias("register_dt"),
        parse_withdrawal("withdraw_dt", missing, sentinel).alias("withdraw_dt"),
        *keep,
    )


def classify_membership(status: DataFrame) -> DataFrame:
    """Each distinct parsed snapshot row with its ``status`` for the day (``gold`` or ``free``)."""
    return (
        normalize_status(status)
        .distinct()
        .withColumn("status", status_label("dt", "register_dt", "withdraw_dt"))
    )


def member_rows(status: DataFrame) -> DataFrame:
    """Parsed snapshot rows that count as membership on their day, repeats included."""
    return normalize_status(status).where(is_member("dt", "register_dt", "withdraw_dt"))


def member_days(status: DataFrame, with_month: bool = True) -> DataFrame:
    """Deduplicated snapshot rows that count as membership on their day.

    The membership filter depends only on the grouping columns, so Catalyst evaluates it below
    the de-duplicating aggregate and non-member rows never reach the shuffle.
    """
    members = member_rows(status).distinct()
    if with_month:
        members = members.select("dt", month_start("dt").alias("month_dt"), "user_id", "register_dt", "withdraw_dt")
    return members


def member_day_counts(members: DataFrame) -> DataFrame:
    """One row per member user-day: ``k`` member rows and the fee they charge (see billing)."""
    return members.groupBy("user_id", "dt").agg(F.count(F.lit(1)).alias("k"))


def latest_registration(members: DataFrame) -> DataFrame:
    """One member row per ``(user_id, dt)``: newest registration, then newest withdrawal.

    Both dates are packed into one number, as the maximum of a number is a hash aggregate while
    that of a struct sorts its rows. A null date is 0 and ranks below every date.
    """
    number = lambda c: F.coalesce(F.unix_date(c).cast("long") + DAY_OFFSET, F.lit(0))
    date = lambda n: F.when(n > 0, F.date_from_unix_date((n - DAY_OFFSET).cast("int")))
    return (
        members.groupBy("dt", "user_id")
        .agg(F.max(number("register_dt") * DAY_RANGE + number("withdraw_dt")).alias("best"))
        .select(
            "dt",
            "user_id",
            date(F.shiftright("best", 22)).alias("register_dt"),
            date(F.pmod("best", F.lit(DAY_RANGE))).alias("withdraw_dt"),
        )
    )


def daily_member_flows(status: DataFrame) -> DataFrame:
    """Members, members gained and members lost versus the previous calendar day.

    Gains and losses come from one aggregate over the member user-days and the same set shifted by
    a day, without a join or a per-user window.
    """
    days = status.select("dt").distinct()
    first_day = status.agg(F.min("dt")).scalar()
    today = member_rows(status).select("user_id", "dt")
    flows = (
        per_user_day(now=today, was=today.select("user_id", F.date_add("dt", 1).alias("dt")))
        .groupBy("dt")
        .agg(
            F.count(F.when(F.col("now"), 1)).alias("members"),
            F.count(F.when(F.col("now") & F.col("was").isNull(), 1)).alias("gained"),
            F.count(F.when(F.col("was") & F.col("now").isNull(), 1)).alias("lost"),
        )
    )
    later = F.col("dt") != first_day
    return days.join(flows, "dt", "left").select(
        "dt",
        F.coalesce("members", F.lit(0)).cast("long").alias("members"),
        F.when(later, F.coalesce("gained", F.lit(0))).cast("long").alias("gained"),
        F.when(later, F.coalesce("lost", F.lit(0))).cast("long").alias("lost"),
    )


def multi_registration_days(members: DataFrame) -> DataFrame:
    """Per day, user-days with two or more member rows, the extra rows and the largest count.

    Copies of a member row count once.
    """
    return (
        shared_user_days(user_months(members, "register_dt", "withdraw_dt"))
        .groupBy("dt")
        .agg(
            F.count(F.lit(1)).alias("user_days"),
            F.sum(F.col("k") - 1).alias("extra_rows"),
            F.max("k").alias("max_k"),
        )
    )


def membership_spells(members: DataFrame) -> DataFrame:
    """Maximal runs of consecutive member days per user (gaps-and-islands).

    Days are first reduced to distinct ``(user_id, dt)`` with the day's greatest registration, so
    the window sorts at most one row per user and day.
    """
    days = (
        members.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "dt")
        .agg(F.max("register_dt").alias("register_dt"))
    )
    w = Window.partitionBy("user_id").orderBy("dt")
    islands = days.withColumn("island", F.date_sub("dt", F.row_number().over(w)))
    return islands.groupBy("user_id", "island").agg(
        F.min("dt").alias("spell_start"),
        F.max("dt").alias("spell_end"),
        F.count(F.lit(1)).alias("days"),
        F.max("register_dt").alias("register_dt"),
    ).drop("island")


def rejoin_events(members: DataFrame) -> DataFrame:
    """Registrations after a user's first one, with the previous registration and the gap.

    ``gap_days`` is the first member day of this registration minus the last member day under
    any earlier registration; overlapping registrations give a negative gap.
    """
    regs = (
        members.where(F.col("user_id").isNotNull() & F.col("register_dt").isNotNull())
        .groupBy("user_id", "register_dt")
        .agg(F.min("dt").alias("first_member_dt"), F.max("dt").alias("last_member_dt"))
    )
    w = Window.partitionBy("user_id").orderBy("register_dt")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    return (
        regs.select(
            "user_id",
            "register_dt",
            F.lag("register_dt").over(w).alias("previous_register_dt"),
            "first_member_dt",
            F.max("last_member_dt").over(earlier).alias("last_before"),
        )
        .where(F.col("previous_register_dt").isNotNull())
        .select(
            "user_id",
            "register_dt",
            "previous_register_dt",
            "first_member_dt",
            diff_days("first_member_dt", "last_before").alias("gap_days"),
        )
    )


def scheduled_withdrawals(status: DataFrame) -> DataFrame:
    """Withdrawals booked ahead: rows whose withdrawal date is later than the snapshot day."""
    parsed = status.select(
        "dt", "user_id", parse_ymd("register_dt").alias("register_dt"), parse_ymd("withdraw_dt").alias("withdraw_dt")
    )
    return (
        parsed.where(
            F.col("user_id").isNotNull()
            & (F.col("withdraw_dt") > F.col("dt"))
            & (F.col("register_dt") < F.col("withdraw_dt"))
        )
        .groupBy("user_id", "withdraw_dt")
        .agg(F.min("dt").alias("first_notice_dt"), F.max("register_dt").alias("register_dt"))
        .select(
            "user_id",
            "withdraw_dt",
            "first_notice_dt",
            diff_days("withdraw_dt", "first_notice_dt").alias("notice_days"),
            "register_dt",
        )
    )


def retention_curve(status: DataFrame, max_offset: int = 60) -> DataFrame:
    """Share of each registration-month cohort that is a member ``n`` days after registering.

    A registration counts when it starts on or after the snapshot table's first day and has a member row
    on the registration day itself. It meets its user's member days month by month, each month's in one
    number, and is laid out by day only after that.
    """
    members = member_rows(status).where(F.col("user_id").isNotNull())
    lo = status.agg(F.min("dt")).scalar()
    hi = status.agg(F.max("dt")).scalar()
    regs = (
        members.where((F.col("dt") == F.col("register_dt")) & (F.col("register_dt") >= lo))
        .select("user_id", "register_dt", F.least(F.date_add("register_dt", max_offset), hi).alias("until"))
        .distinct()
    )
    months = F.sequence(month_start("register_dt"), month_start("until"), F.expr("INTERVAL 1 MONTH"))
    days = F.sequence(F.greatest("register_dt", "month"), F.least("until", F.last_day("month")))
    return (
        regs.select("*", F.explode(months).alias("month"))
        .join(user_months(members), ["user_id", "month"], "left")
        .select("register_dt", "days", F.explode(days).alias("day"))
        .groupBy(month_start("register_dt").alias("cohort_month"), F.datediff("day", "register_dt").alias("day_offset"))
        .agg(F.count(F.lit(1)).alias("eligible"), F.count_if(has_day("days", "day")).alias("retained"))
        .withColumn("rate", F.col("retained") / F.col("eligible"))
    )


def completed_status(status: DataFrame) -> DataFrame:
    """One row per account and calendar day from its first snapshot on, with missing days filled from the latest one.

    The rows of that snapshot are judged as if they described the day: an open membership goes on, and a
    withdrawal that was booked ahead takes place on its date. Each snapshot is reduced to the newest open registration and
    the booked withdrawals before it is laid out over the days until the next.
    """
    last_day = status.agg(F.max("dt")).scalar()
    open_since = F.when(F.col("register_dt") > F.col("withdraw_dt"), F.col("register_dt"))
    booked = F.when(F.col("withdraw_dt") >= F.col("dt"), F.struct("withdraw_dt", "register_dt"))
    snapshots = (
        normalize_status(status)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id", "dt")
        .agg(F.max(open_since).alias("open_since"), F.collect_set(booked).alias("booked"))
    )
    following = F.lead("dt").over(Window.partitionBy("user_id").orderBy("dt"))
    until = F.coalesce(F.date_sub(following, 1), last_day)
    days = snapshots.withColumn("until", until).select("*", F.explode(F.sequence("dt", "until")).alias("day"))
    leaving = F.filter("booked", lambda b: b["withdraw_dt"] == F.col("day"))
    return days.withColumn("leaving", leaving).select(
        F.col("day").alias("dt"),
        "user_id",
        (F.col("open_since").isNotNull() | (F.size("leaving") > 0)).alias("is_member"),
        F.greatest("open_since", F.array_max(F.transform("leaving", lambda b: b["register_dt"]))).alias("register_dt"),
        F.col("dt").alias("source_dt"),
        (F.col("dt") < F.col("day")).alias("is_filled"),
    )
