"""Joining propensity: score active accounts that were never members by their chance of joining.

The model learns from an earlier cutoff day, 30 days before the scoring one, who joined in between.
Features at a cutoff use only rows up to it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.membership import member_days
from .cutoff import learned_scores, window_counts

HORIZON_DAYS = 30


def first_member_days(status: DataFrame) -> DataFrame:
    """(user_id, member_from): the first day on which each user was a member."""
    members = member_days(status, with_month=False).where(F.col("user_id").isNotNull())
    return members.groupBy("user_id").agg(F.min("dt").alias("member_from"))


def joining_features(
    status: DataFrame, segments: DataFrame, actions: DataFrame, spend: DataFrame, purchases: DataFrame, cutoff: _dt.date
) -> DataFrame:
    """One row per user with an action but no membership up to ``cutoff``.

    Counts and amounts are taken as logarithms, as a few accounts have very large ones.
    """
    until = F.col("dt") <= cutoff
    active = actions.where(until & F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min("dt").alias("active_from"))
    features = active.join(first_member_days(status.where(until)), "user_id", "left_anti")
    left = status.where(until).select("user_id").distinct().withColumn("left", F.lit(1))
    parts = [
        window_counts(segments, cutoff, "login"),
        window_counts(actions, cutoff, "act", "action_count"),
        window_counts(spend, cutoff, "spend", "spend"),
        window_counts(purchases, cutoff, "buy", "payment_amount"),
        left,
    ]
    for part in parts:
        features = features.join(part, "user_id", "left")
    amounts = [c for c in features.columns if "_sum_" in c or "_days_" in c]
    return features.select(
        "user_id",
        F.coalesce("left", F.lit(0)).alias("left"),
        F.log1p(F.datediff(F.lit(cutoff), "active_from")).alias("known_days"),
        *[F.coalesce(F.log1p(F.greatest(F.col(c), F.lit(0))), F.lit(0.0)).alias(c) for c in amounts],
    )


def joining_scores(status: DataFrame, segments: DataFrame, actions: DataFrame, spend: DataFrame, purchases: DataFrame) -> DataFrame:
    """``(user_id, score)`` for each active user without a membership up to the last day minus 30 days."""
    cutoff = status.agg(F.max("dt")).first()[0] - _dt.timedelta(days=HORIZON_DAYS)
    earlier = cutoff - _dt.timedelta(days=HORIZON_DAYS)
    tables = [t.where(F.col("dt") <= cutoff) for t in (status, segments, actions, spend, purchases)]
    train = joining_features(*tables, earlier).join(first_member_days(tables[0]), "user_id", "left")
    labelled = train.withColumn("label", F.col("member_from").isNotNull().cast("double")).drop("member_from")
    return learned_scores(labelled, joining_features(*tables, cutoff))
