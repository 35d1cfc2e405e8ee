"""User-days kept as one number per user and month.

Most accounts stay members for weeks under the same registration. Where a job only asks on which days
something held, a month's days fit into the bits of one number: tasks hold and exchange a row per user and
month instead of one per user and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_start


def has_day(days: str | Column, day: str | Column) -> Column:
    """Whether ``days`` of the month of ``day`` hold that day; false where ``days`` is null."""
    return F.coalesce(F.getbit(days, F.dayofmonth(day)) == 1, F.lit(False))


def day_bit(day: str | Column = "dt") -> Column:
    """The number that holds just this day of its month."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.dayofmonth(day))


def dates(month: Column, days: Column) -> Column:
    """The dates of a month that ``days`` hold, in an array."""
    return F.filter(F.sequence(month, F.last_day(month)), lambda day: has_day(days, day))


def user_months(rows: DataFrame, *by: str) -> DataFrame:
    """(user_id, month, ``by``, days): the days on which ``rows`` have the user and the values of ``by``.

    Copies change nothing and combine before the shuffle.
    """
    return rows.groupBy("user_id", month_start("dt").alias("month"), *by).agg(F.bit_or(day_bit()).alias("days"))


def with_member_rows(df: DataFrame, members: DataFrame, how: str = "inner") -> DataFrame:
    """Rows of ``df`` once per member day of the same user and day, with its ``member_id`` and ``register_dt``.

    Only member months are shuffled. With ``how`` left, rows without a member day stay and get nulls.
    """
    months = user_months(members.where(F.col("user_id").isNotNull()), "register_dt", "withdraw_dt").withColumnRenamed("user_id", "member_id")
    same = (df["user_id"] == months["member_id"]) & (month_start(df["dt"]) == months["month"]) & has_day(months["days"], df["dt"])
    return df.join(months, same, how).drop("month", "withdraw_dt", "days")


def shared_user_days(months: DataFrame) -> DataFrame:
    """(user_id, dt, k): the days that ``k`` rows of a user share, two or more.

    Only months whose rows overlap are laid out by day: there the sum of the numbers is above their union.
    """
    month = Window.partitionBy("user_id", "month")
    overlap = F.sum("days").over(month) > F.bit_or("days").over(month)
    return (
        months.where(F.col("user_id").isNotNull())
        .withColumn("overlap", overlap)
        .where("overlap")
        .select("user_id", F.explode(dates(F.col("month"), F.col("days"))).alias("dt"))
        .groupBy("user_id", "dt")
        .agg(F.count(F.lit(1)).alias("k"))
        .where("k > 1")
    )


def latest_registration_months(members: DataFrame) -> DataFrame:
    """(user_id, month, register_dt, days): the member days on which a registration is the user's newest.

    Each member user-day is in exactly one row. A null registration ranks below every date.
    """
    newer = Window.partitionBy("user_id", "month").orderBy(F.col("register_dt").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    taken = F.coalesce(F.bit_or("days").over(newer), F.lit(0))
    return (
        user_months(members, "register_dt")
        .withColumn("days", F.col("days").bitwiseAND(F.bitwise_not(taken)))
        .where("days <> 0")
    )
