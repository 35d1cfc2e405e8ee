"""Approximate aggregates for dashboards over very large tables.

Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``) and quantiles use
Greenwald-Khanna summaries (``percentile_approx``). Both are mergeable partial aggregates: each task
ships one bounded sketch per group instead of the distinct values, so neither repeats nor a hot key
reach a single reducer as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import month_start, parse_withdrawal, parse_ymd
from ..functions.membership import is_member
from .billing import distinct_purchases

# log2 of the register count of the distinct-count sketches. 2^14 registers give a relative
# standard error of about 0.7%, so a 5% error is roughly seven standard errors away. A sketch
# keeps exact hash lists while a group is small and grows to at most 16 KB, so the many small
# groups of a per-item count stay cheap, and the whole sketch is one binary aggregation buffer
# (``approx_count_distinct`` at this accuracy carries thousands of buffer fields, past Spark's
# field limit for generated code, and ran about six times slower).
DISTINCT_LG_K = 14


def approx_distinct(c: str) -> Column:
    """Estimated number of distinct non-null values of ``c`` in a group, as a double."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, DISTINCT_LG_K)).cast("double")
# Accuracy of the quantile summaries: rank error about 1/10000 of a group's size.
QUANTILE_ACCURACY = 10000


def approx_daily_unique_members(status: DataFrame) -> DataFrame:
    """Estimated distinct members per day, straight from the snapshot rows.

    Repeated rows and overlapping registrations do not inflate a sketch, so the exact
    de-duplication shuffle of ``member_days`` is skipped entirely.
    """
    member = is_member("dt", parse_ymd("register_dt"), parse_withdrawal("withdraw_dt"))
    return (
        status.where(member & F.col("user_id").isNotNull())
        .groupBy("dt")
        .agg(approx_distinct("user_id").alias("members_est"))
    )


def approx_monthly_active_users(actions: DataFrame) -> DataFrame:
    """Estimated distinct active accounts per month and exact action type."""
    return (
        actions.where(F.col("user_id").isNotNull())
        .groupBy(month_start("dt").alias("month"), "action_type")
        .agg(approx_distinct("user_id").alias("users_est"))
    )


def approx_distinct_buyers_per_item(purchases: DataFrame) -> DataFrame:
    """Estimated distinct buyers of each item over the whole period."""
    return (
        purchases.where(F.col("item_id").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("item_id")
        .agg(approx_distinct("user_id").alias("buyers_est"))
    )


def approx_spend_quantiles(spend: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Daily median, 90th and 99th percentile of per-account spend."""
    per_user = (
        spend.where(F.col("user_id").isNotNull())
        .groupBy("dt", "user_id")
        .agg(F.sum("spend").alias("s"))
        .where(F.col("s").isNotNull())
    )
    q = F.percentile_approx("s", [0.5, 0.9, 0.99], accuracy)
    return (
        per_user.groupBy("dt")
        .agg(F.count(F.lit(1)).alias("users"), q.alias("q"))
        .select(
            "dt",
            "users",
            F.col("q")[0].cast("long").alias("p50"),
            F.col("q")[1].cast("long").alias("p90"),
            F.col("q")[2].cast("long").alias("p99"),
        )
    )


def approx_top_items(purchases: DataFrame, share: float = 0.01) -> DataFrame:
    """Items holding at least ``share`` of a month's positive revenue, found in one pass.

    Per-item monthly revenue is a map-side partial sum, so each task ships one row per month
    and item it saw rather than one per purchase. The month totals are a one-row-per-month
    frame joined back on the month key.
    """
    per_item = (
        distinct_purchases(purchases)
        .where(F.col("payment_amount") > 0)
        .groupBy(month_start("dt").alias("month"), "item_id")
        .agg(F.sum("payment_amount").alias("revenue_est"))
    )
    totals = per_item.groupBy("month").agg(F.sum("revenue_est").alias("total"))
    return (
        per_item.join(totals, "month", "inner")
        .where(F.col("revenue_est") >= F.col("total") * F.lit(share))
        .select("month", "item_id", "revenue_est")
    )
