"""Per-account activity features built with grouped aggregations over the fact tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import month_start
from ..functions.labels import ACTION_TYPES
from ..operators.months import day_bit

# Bits 1 to 15: the days of a month's first half.
FIRST_HALF = (1 << 16) - 2


def _type_sums(prefix: str = "n_") -> list[Column]:
    return [
        F.coalesce(F.sum(F.when(F.col("action_type") == t, F.col("action_count"))), F.lit(0)).alias(f"{prefix}{t}")
        for t in ACTION_TYPES
    ]


def monthly_activity(actions: DataFrame, spend: DataFrame) -> DataFrame:
    """Per ``(user_id, month)``: action counts by type, rows, active days, spend and coin spend.

    Shares of active days are taken over the days of the calendar month. Every value comes from
    the account's own rows of that month. Its days are collected as bits of one number, so one
    aggregate per table counts them without a distinct count.
    """
    month, day, days_seen = month_start("dt").alias("month"), F.dayofmonth("dt"), F.bit_or(day_bit())
    place = F.array_position(F.array(*map(F.lit, ACTION_TYPES)), F.col("action_type"))  # 0 for other types
    early = F.col("days").bitwiseAND(F.lit(FIRST_HALF))
    acts = (
        actions.where(F.col("user_id").isNotNull())
        .withColumn("place", F.coalesce(place, F.lit(0)))
        .groupBy("user_id", month)
        .agg(
            *_type_sums(),
            F.count(F.lit(1)).alias("action_rows"),
            F.coalesce(F.sum("action_count"), F.lit(0)).alias("actions"),
            F.bit_count(F.bit_or(F.expr("1L << CAST(place AS INT)"))).alias("action_types"),
            days_seen.alias("days"),
            F.max(day).alias("last_active_day"),
            F.min(day).alias("first_active_day"),
        )
        .withColumns({"active_days": F.bit_count("days"), "early_days": F.bit_count(early)})
        .withColumn("late_days", F.col("active_days") - F.col("early_days"))
        .drop("days")
    )
    money = (
        spend.where(F.col("user_id").isNotNull())
        .groupBy("user_id", month)
        .agg(
            F.coalesce(F.sum("spend"), F.lit(0)).alias("spend"),
            F.coalesce(F.sum("spend_coin"), F.lit(0)).alias("spend_coin"),
            F.bit_count(days_seen).alias("spend_days"),
        )
    )
    days = F.dayofmonth(F.last_day("month"))
    both = acts.join(money, ["user_id", "month"], "full").na.fill(0)
    return both.select(
        "*",
        (F.col("active_days") / days).alias("active_share"),
        (F.col("spend_days") / days).alias("spend_share"),
        (F.col("action_rows") / F.greatest(F.col("active_days"), F.lit(1))).alias("rows_per_day"),
        (F.col("actions") / F.greatest(F.col("active_days"), F.lit(1))).alias("actions_per_day"),
    )


def log_features(df: DataFrame, cols: list[str]) -> DataFrame:
    """``log1p`` of non-negative magnitudes (negative refund totals are clipped to zero)."""
    return df.select("*", *[F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(f"log_{c}") for c in cols])
