"""Recommendations against the purchases that were held back, and against offering everybody the bestsellers."""

import os
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from memberlens.operators.recommendations import recommend_items
from memberlens.sources.tables import PURCHASES, scan_table
from tables import d


@pytest.mark.parametrize("name", ["sf0.01", "odd", "sf0.1"])
def test_hits_against_bestsellers(spark, data_root, name):
    purchases = scan_table(spark, os.path.join(data_root, name), "purchase_daily")
    rows = purchases.where("user_id IS NOT NULL AND item_id IS NOT NULL").select("dt", "user_id", "item_id").distinct().collect()
    cutoff = purchases.selectExpr("max(dt)").first()[0] - timedelta(days=14)
    before, after = defaultdict(set), set()
    for r in rows:
        if r.dt <= cutoff:
            before[r.user_id].add(r.item_id)
        else:
            after.add((r.user_id, r.item_id))
    buyers = Counter(i for own in before.values() for i in own)
    popular = sorted(buyers, key=lambda i: (-buyers[i], i))
    offered = {(u, i) for u, own in before.items() for i in [i for i in popular if i not in own][:10]}
    got = recommend_items(purchases).collect()
    lists = defaultdict(list)
    for r in sorted(got, key=lambda r: (r.user_id, r.item_rank)):
        lists[r.user_id].append(r)
    assert lists.keys() == before.keys()
    for user, own in lists.items():
        assert [r.item_rank for r in own] == list(range(1, min(10, len(buyers) - len(before[user])) + 1))
        assert not before[user] & {r.item_id for r in own} and len({r.item_id for r in own}) == len(own)
        assert [r.score for r in own] == sorted((r.score for r in own), reverse=True)
    hits, least = len(after & {(r.user_id, r.item_id) for r in got}), len(after & offered)
    print(name, "hits", hits, "bestsellers", least)
    assert hits >= 0.9 * least


def test_audiences_decide_between_items_of_equal_rank(spark):
    bought = [(u, i) for u in range(1, 6) for i in (10, 11)] + [(u, i) for u in range(6, 11) for i in (20, 21)] + [(11, 10), (12, 21), (None, 10), (13, None)]
    rows = [(d("04-01"), u, n, i, 100, None, d("04-01")) for n, (u, i) in enumerate(bought)] + [(d("05-01"), 14, 99, 30, 100, None, d("05-01"))]
    first = {r.user_id: r.item_id for r in recommend_items(spark.createDataFrame(rows, PURCHASES)).where("item_rank = 1").collect()}
    assert first[12] == 20 and first.keys() == set(range(1, 13))


def test_offered_items_are_shuffled_once(spark):
    """All that is offered to an account meets in one shuffle, and is added up and ranked there."""
    rows = [(d("04-01"), u, u, i, 100, None, d("04-01")) for u, i in ((1, 10), (2, 10), (2, 11))]
    plan = recommend_items(spark.createDataFrame(rows, PURCHASES), held_back_days=0)._jdf.queryExecution().executedPlan().toString()
    first = next(line for line in plan.splitlines() if "Exchange" in line)
    assert "REPARTITION_BY_NUM" in first
