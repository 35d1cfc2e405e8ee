"""Churn propensity: score current members by their chance of leaving within 30 days.

Features of a member at a cutoff day X use only rows with ``dt <= X``: logins (segment rows),
actions, spend and purchases over the 7, 14 and 28 days before X, tenure and days since the
last login. A logistic regression is trained at an earlier cutoff, whose outcome (no member
row in the 7 days ending 30 days later) is fully observed before the scoring cutoff, and then
scores the members of the scoring cutoff. All steps are grouped aggregations and one
distributed model fit; no rows pass through the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.membership import member_days
from .cutoff import learned_scores, window_counts

HORIZON_DAYS = 30
OUTCOME_DAYS = 7


def churn_features(
    members: DataFrame, segments: DataFrame, actions: DataFrame, spend: DataFrame, purchases: DataFrame, cutoff: _dt.date
) -> DataFrame:
    """One feature row per non-null member on ``cutoff``, from rows up to ``cutoff`` only."""
    base = (
        members.where(F.col("user_id").isNotNull() & (F.col("dt") == cutoff))
        .groupBy("user_id")
        .agg(F.max("register_dt").alias("register_dt"))
        .withColumn("tenure_days", F.coalesce(F.datediff(F.lit(cutoff), "register_dt"), F.lit(0)).cast("double"))
    )
    member_history = window_counts(members, cutoff, "member")
    logins = window_counts(segments, cutoff, "login")
    acts = window_counts(actions, cutoff, "act", "action_count")
    money = window_counts(spend, cutoff, "spend", "spend")
    buys = window_counts(purchases, cutoff, "buy", "payment_amount")
    feats = base
    for part in (member_history, logins, acts, money, buys):
        feats = feats.join(part, "user_id", "left")
    feats = feats.withColumn(
        "days_since_login", F.coalesce(F.datediff(F.lit(cutoff), "login_last"), F.lit(60)).cast("double")
    ).drop("register_dt", "member_last", "login_last", "act_last", "spend_last", "buy_last")
    return feats.na.fill(0)


def left_within(members: DataFrame, cutoff: _dt.date) -> DataFrame:
    """Label 1 for members with no member row in the 7 days ending ``cutoff + 30``."""
    end = F.date_add(F.lit(cutoff), HORIZON_DAYS)
    stayed = (
        members.where(F.col("user_id").isNotNull() & (F.col("dt") > F.date_sub(end, OUTCOME_DAYS)) & (F.col("dt") <= end))
        .select("user_id")
        .distinct()
        .withColumn("stayed", F.lit(True))
    )
    return stayed


def churn_scores(status: DataFrame, segments: DataFrame, actions: DataFrame, spend: DataFrame, purchases: DataFrame) -> DataFrame:
    """``(user_id, score)`` for each member on the scoring cutoff (last day minus 30 days)."""
    last_day = status.agg(F.max("dt")).first()[0]
    cutoff = last_day - _dt.timedelta(days=HORIZON_DAYS)
    train_cutoff = cutoff - _dt.timedelta(days=HORIZON_DAYS + OUTCOME_DAYS)
    members = member_days(status, with_month=False).where(F.col("dt") <= cutoff)
    inputs = [d.where(F.col("dt") <= cutoff) for d in (segments, actions, spend, purchases)]
    train = churn_features(members, *inputs, train_cutoff)
    train = train.join(left_within(members, train_cutoff), "user_id", "left").withColumn(
        "label", F.when(F.col("stayed").isNull(), 1.0).otherwise(0.0)
    ).drop("stayed")
    return learned_scores(train, churn_features(members, *inputs, cutoff))


def churn_outcome(status: DataFrame) -> DataFrame:
    """Evaluation labels of the scored members: 1 when absent from the last 7 days of the table."""
    last_day = status.agg(F.max("dt")).first()[0]
    members = member_days(status, with_month=False)
    recent = (
        members.where(F.col("user_id").isNotNull() & (F.col("dt") > F.date_sub(F.lit(last_day), OUTCOME_DAYS)))
        .select("user_id")
        .distinct()
        .withColumn("stayed", F.lit(True))
    )
    cutoff = last_day - _dt.timedelta(days=HORIZON_DAYS)
    scored = members.where(F.col("user_id").isNotNull() & (F.col("dt") == cutoff)).select("user_id").distinct()
    return scored.join(recent, "user_id", "left").select(
        "user_id", F.when(F.col("stayed").isNull(), 1.0).otherwise(0.0).alias("label")
    )
