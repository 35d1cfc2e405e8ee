"""Approximate jobs against exact brute-force answers over the whole tables."""

import os

import pytest
from pyspark.sql import functions as F

from memberlens.operators import billing, membership, sketches
from memberlens.sources.tables import scan_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(data_root, request):
    return os.path.join(data_root, request.param)


def within(est, exact, tol):
    return abs(est - exact) <= tol * exact


def test_daily_unique_members(spark, folder):
    status = scan_table(spark, folder, "member_status_daily")
    exact = membership.member_days(status).where(F.col("user_id").isNotNull()).groupBy("dt").agg(F.count_distinct("user_id").alias("n"))
    got = sketches.approx_daily_unique_members(status).join(exact, "dt", "full").collect()
    assert got and all(r.n is not None and r.members_est is not None and within(r.members_est, r.n, 0.05) for r in got)


def test_monthly_active_users(spark, folder):
    actions = scan_table(spark, folder, "action_daily")
    exact = actions.where(F.col("user_id").isNotNull()).groupBy(F.trunc("dt", "month").alias("month"), "action_type").agg(
        F.count_distinct("user_id").alias("n")
    )
    est = sketches.approx_monthly_active_users(actions)
    cond = [est["month"] == exact["month"], est["action_type"].eqNullSafe(exact["action_type"])]
    got = est.join(exact, cond, "full").select("users_est", "n").collect()
    assert got and all(r.n is not None and r.users_est is not None and within(r.users_est, r.n, 0.05) for r in got)


def test_distinct_buyers_per_item(spark, folder):
    p = scan_table(spark, folder, "purchase_daily")
    exact = p.where(F.col("item_id").isNotNull() & F.col("user_id").isNotNull()).groupBy("item_id").agg(
        F.count_distinct("user_id").alias("n")
    )
    got = sketches.approx_distinct_buyers_per_item(p).join(exact, "item_id", "full").collect()
    assert got and all(r.n is not None and within(r.buyers_est, r.n, 0.05) for r in got)


def test_spend_quantiles_by_rank(spark, folder):
    spend = scan_table(spark, folder, "spend_daily")
    per_user = spend.where(F.col("user_id").isNotNull()).groupBy("dt", "user_id").agg(F.sum("spend").alias("s")).where(
        F.col("s").isNotNull()
    )
    values = {}
    for r in per_user.collect():
        values.setdefault(r.dt, []).append(r.s)
    for r in sketches.approx_spend_quantiles(spend).collect():
        xs = sorted(values[r.dt])
        n = len(xs)
        assert r.users == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_top_items_heavy_hitters(spark, folder):
    p = scan_table(spark, folder, "purchase_daily")
    exact = (
        billing.distinct_purchases(p)
        .where(F.col("payment_amount") > 0)
        .groupBy(F.trunc("dt", "month").alias("month"), "item_id")
        .agg(F.sum("payment_amount").alias("r"))
    )
    totals = {r.month: r.t for r in exact.groupBy("month").agg(F.sum("r").alias("t")).collect()}
    truth = {(r.month, r.item_id): r.r for r in exact.collect()}
    got = {(r.month, r.item_id): r.revenue_est for r in sketches.approx_top_items(p).collect()}
    for key, r in truth.items():
        if r >= 0.01 * totals[key[0]]:
            assert key in got
    for key, est in got.items():
        assert truth[key] >= 0.005 * totals[key[0]]
        assert abs(est - truth[key]) <= 0.001 * totals[key[0]]
