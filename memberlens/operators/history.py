"""Histories derived from the daily snapshots: versions, change events and current state.

All merges here are order-independent and idempotent (interval union, set difference, max),
so a delivery day processed twice or out of order leaves the same result, which is what lets
the incremental jobs resume after a stop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import parse_withdrawal, parse_ymd
from ..functions.membership import is_member

PAIR = ["register_dt", "withdraw_dt"]


def snapshot_pairs(status: DataFrame) -> DataFrame:
    """Distinct ``(user_id, dt, register_dt, withdraw_dt)`` text pairs of non-null users."""
    return status.where(F.col("user_id").isNotNull()).select("user_id", "dt", *PAIR).distinct()


def coalesce_intervals(intervals: DataFrame, keys: list[str]) -> DataFrame:
    """Merge overlapping or adjacent ``[valid_from, valid_to]`` day ranges per key.

    A range starts a new version when it begins more than one day after the latest end seen
    so far within its key; a running ``max`` and a running sum number the versions.
    """
    w = Window.partitionBy(*keys).orderBy("valid_from", "valid_to")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    starts = intervals.withColumn("reach", F.max("valid_to").over(before)).withColumn(
        "new", F.when(F.col("reach").isNull() | (F.col("valid_from") > F.date_add("reach", 1)), 1).otherwise(0)
    )
    numbered = starts.withColumn("version", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "version").agg(
        F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to")
    ).drop("version")


def merge_history(history: DataFrame, status: DataFrame) -> DataFrame:
    """Fold snapshot rows into a version history of ``(register_dt, withdraw_dt)`` per user.

    Null pair values are grouped as ordinary values by the window's partitioning.
    """
    days = snapshot_pairs(status).select("user_id", *PAIR, F.col("dt").alias("valid_from"), F.col("dt").alias("valid_to"))
    return coalesce_intervals(history.select("user_id", *PAIR, "valid_from", "valid_to").unionByName(days), ["user_id", *PAIR])


def with_current_flag(history: DataFrame, last_day: Column) -> DataFrame:
    """Mark versions that reach the latest snapshot day."""
    return history.withColumn("is_current", F.col("valid_to") == last_day)


def change_events(pairs: DataFrame) -> DataFrame:
    """Pairs that a user's snapshot days add to, or drop from, the user's snapshot day before.

    ``pairs`` has the distinct ``snapshot_pairs`` with two flags: ``fresh`` marks rows of a new
    delivery, ``late`` rows of users whose earlier events may have changed. Only days with fresh
    rows, and the days after them, give events: the rest stand as they are. Each such day of a
    late user also gives a row without a change, so that a day left without events is known too.

    A pair is added if it was last seen before the previous day, and removed on the next day if
    it isn't seen there. All windows share one shuffle by user, whose pairs of dates are few.
    """
    day = F.unix_date("dt")
    days, back = (Window.partitionBy("user_id").orderBy(o) for o in (day, -day))
    same_pair = Window.partitionBy("user_id", *PAIR).orderBy("dt")
    state = F.struct("dt", "fresh")
    seen = pairs.select(
        "*",
        F.max("fresh").over(days.rangeBetween(0, 0)).alias("own"),
        F.max(state).over(days.rangeBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.min(F.struct("dt", (~F.col("fresh")).alias("stale"))).over(back.rangeBetween(Window.unboundedPreceding, -1)).alias("after"),
        F.coalesce(F.lag("dt").over(days) != F.col("dt"), F.lit(True)).alias("first"),
        F.lag("dt").over(same_pair).alias("seen_before"),
        F.lead("dt").over(same_pair).alias("seen_after"),
    )
    touched = F.col("own") | F.coalesce("before.fresh", F.lit(False))
    added = touched & ~F.col("seen_before").eqNullSafe(F.col("before.dt")) | (touched & F.col("before").isNull())
    removed = F.col("after").isNotNull() & (F.col("own") | ~F.col("after.stale")) & ~F.col("seen_after").eqNullSafe(F.col("after.dt"))
    event = lambda dt, change, *pair: F.struct(F.col(dt).alias("dt"), *(p.alias(n) for p, n in zip(pair, PAIR)), F.lit(change).cast("string").alias("change"))
    own_pair, no_pair = [F.col(c) for c in PAIR], [F.lit(None).cast("string")] * 2
    found = F.array_compact(F.array(
        F.when(added, event("dt", "added", *own_pair)),
        F.when(removed, event("after.dt", "removed", *own_pair)),
        F.when(touched & F.col("late") & F.col("first"), event("dt", None, *no_pair)),
    ))
    return seen.select("user_id", F.inline(found))


def membership_change_events(status: DataFrame) -> DataFrame:
    """``added`` and ``removed`` pairs between each user's consecutive snapshot days, over all of ``status``."""
    return change_events(snapshot_pairs(status).withColumns({"fresh": F.lit(True), "late": F.lit(False)}))


def known_pairs(latest: DataFrame, arrived: DataFrame, loaded: DataFrame) -> DataFrame:
    """What ``change_events`` needs to know of all users when the snapshots ``arrived`` come in.

    ``latest`` has each user's last snapshot day so far, which is enough for users whose new days
    come after it. Only for the others are the snapshots ``loaded`` so far, new ones included, looked up.
    """
    new = arrived.where(F.col("user_id").isNotNull())  # copies go in the aggregate below
    last = latest.groupBy("user_id").agg(F.max("dt").alias("last"))
    late = new.groupBy("user_id").agg(F.min("dt").alias("dt")).join(last, "user_id").where("dt <= last").select("user_id")
    flagged = lambda df, fresh, is_late: df.select("user_id", "dt", *PAIR, F.lit(fresh).alias("fresh"), F.lit(is_late).alias("late"))
    earlier = loaded.where(F.col("user_id").isNotNull()).join(late, "user_id", "left_semi")
    rows = flagged(latest, False, False).union(flagged(new, True, False)).union(flagged(earlier, False, True))
    return rows.groupBy("user_id", "dt", *PAIR).agg(F.max("fresh").alias("fresh"), F.max("late").alias("late"))


def last_snapshots(pairs: DataFrame) -> DataFrame:
    """The pairs of each user's last snapshot day."""
    last = F.max("dt").over(Window.partitionBy("user_id"))
    return pairs.withColumn("last", last).where("dt = last").select("user_id", "dt", *PAIR)


def standing_events(updates: DataFrame) -> DataFrame:
    """The events that count after all ``updates``: of each user's day, those of its last version."""
    last = F.max("version").over(Window.partitionBy("user_id", "dt"))
    return updates.withColumn("last", last).where("version = last AND change IS NOT NULL").select("user_id", "dt", *PAIR, "change")


def day_state(status: DataFrame) -> DataFrame:
    """Each user's latest snapshot day in ``status`` with its best row and membership.

    The best row has the greatest parsed registration, then withdrawal (text ``NULL`` and bad
    texts as null, nulls lowest); ``is_member`` is true when any row of that day is a
    membership. ``max`` over a struct led by the day picks all of this in one aggregate.
    """
    rows = status.where(F.col("user_id").isNotNull()).select(
        "user_id",
        "dt",
        parse_ymd("register_dt").alias("register_dt"),
        parse_ymd("withdraw_dt").alias("withdraw_dt"),
        is_member("dt", parse_ymd("register_dt"), parse_withdrawal("withdraw_dt")).alias("member"),
    )
    return rows.groupBy("user_id").agg(
        F.max(F.struct("dt", "register_dt", "withdraw_dt")).alias("best"),
        F.max(F.struct("dt", "member")).alias("flag"),
    ).select(
        "user_id",
        F.col("best.dt").alias("last_dt"),
        F.col("best.register_dt").alias("register_dt"),
        F.col("best.withdraw_dt").alias("withdraw_dt"),
        F.col("flag.member").alias("is_member"),
    )


def merge_state(state: DataFrame, update: DataFrame) -> DataFrame:
    """Merge two per-user states: the later day wins; on the same day rows combine.

    Combining keeps the greatest registration (then withdrawal) and ORs the membership, so the
    merge is associative, commutative and idempotent.
    """
    both = state.unionByName(update)
    return both.groupBy("user_id").agg(
        F.max(F.struct("last_dt", "register_dt", "withdraw_dt")).alias("best"),
        F.max(F.struct("last_dt", "is_member")).alias("flag"),
    ).select(
        "user_id",
        F.col("best.last_dt").alias("last_dt"),
        F.col("best.register_dt").alias("register_dt"),
        F.col("best.withdraw_dt").alias("withdraw_dt"),
        F.col("flag.is_member").alias("is_member"),
    )
