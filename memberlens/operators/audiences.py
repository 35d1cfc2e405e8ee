"""How large audiences are and how they overlap, from sketches that can be merged.

Facts are read once into one sketch per month and group. All subtotals and overlaps then come from
the sketches, which are of bounded size however many accounts they stand for.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import month_start
from ..functions.labels import NO_LOGIN, normalize_segment, segment_name, segment_rank
from .billing import MONTHLY_FEE, distinct_purchases, is_billing_day, left_join_users, member_user_days
from .sketches import DISTINCT_LG_K

#: log2 of the number of accounts that a set sketch keeps. An overlap is then off by about
#: 1% of both audiences together.
OVERLAP_LG_K = 14


def charged_entries(members: DataFrame, purchases: DataFrame, segments: DataFrame, fee: int = MONTHLY_FEE) -> DataFrame:
    """(dt, user_id, tier, amount, segment): one row per fee and per purchase.

    A member pays one fee per billing day, whatever the number of its registrations. The segment
    is the lowest that the account showed that day.
    """
    day = ["user_id", "dt"]
    billed = members.where(F.col("user_id").isNotNull() & F.coalesce(is_billing_day(), F.lit(False))).select(*day).distinct()
    fees = billed.select(*day, F.lit("gold").alias("tier"), F.lit(fee).cast("long").alias("amount"))
    tier = F.when(F.col("member"), "gold-premier").otherwise("free")
    sold = left_join_users(distinct_purchases(purchases), day, member_user_days(members))
    entries = fees.unionByName(sold.select(*day, tier.alias("tier"), F.coalesce("payment_amount", F.lit(0)).cast("long").alias("amount")))
    lowest = segments.where("user_id IS NOT NULL").groupBy(*day).agg(F.min(segment_rank("user_cluster")).alias("rank"))
    return left_join_users(entries, day, lowest).select("dt", "user_id", "tier", "amount", segment_name(F.coalesce("rank", F.lit(0))).alias("segment"))


def revenue_cube(members: DataFrame, purchases: DataFrame, segments: DataFrame, fee: int = MONTHLY_FEE) -> DataFrame:
    """Revenue and payers by month, tier and segment, with every subtotal; a column summed over is null.

    Payers can't be added up, as an account pays in several months and tiers. Each finest group has a sketch of
    its payers, and subtotals merge these instead of reading the entries again.
    """
    payer = F.when(F.col("amount") > 0, F.col("user_id"))
    finest = (
        charged_entries(members, purchases, segments, fee)
        .groupBy(month_start("dt").alias("month"), "tier", "segment")
        .agg(F.sum("amount").alias("revenue"), F.hll_sketch_agg(payer, DISTINCT_LG_K).alias("payers"))
    )
    return finest.cube("month", "tier", "segment").agg(
        F.sum("revenue").alias("revenue"), F.hll_sketch_estimate(F.hll_union_agg("payers")).cast("double").alias("payers_est")
    )


def monthly_audiences(members: DataFrame, purchases: DataFrame, segments: DataFrame, actions: DataFrame) -> DataFrame:
    """(month, audience, user_id) for members, buyers, segments and users of each kind of action; rows may repeat."""
    named = lambda df, name: df.where("user_id IS NOT NULL").select(month_start("dt").alias("month"), name.alias("audience"), "user_id")
    return reduce(
        DataFrame.unionByName,
        [
            named(members, F.lit("member")),
            named(purchases.where("payment_amount > 0"), F.lit("buyer")),
            named(segments.where("user_cluster IS NOT NULL"), F.concat(F.lit("segment:"), normalize_segment("user_cluster", NO_LOGIN))),
            named(actions.where("action_count > 0 AND action_type IS NOT NULL"), F.concat(F.lit("action:"), "action_type")),
        ],
    )


def audience_overlap(audiences: DataFrame) -> DataFrame:
    """Per month and two audiences, their sizes and how many accounts are in both, all estimated.

    Only sketches meet in the join, one per month and audience.
    """
    sets = audiences.groupBy("month", "audience").agg(F.theta_sketch_agg("user_id", OVERLAP_LG_K).alias("accounts"))
    side = lambda x: sets.select("month", F.col("audience").alias(f"audience_{x}"), F.col("accounts").alias(x))
    size = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    return side("a").join(side("b"), "month").where("audience_a < audience_b").select(
        "month",
        "audience_a",
        "audience_b",
        size("a").alias("users_a_est"),
        size("b").alias("users_b_est"),
        size(F.theta_intersection("a", "b")).alias("shared_est"),
    )
