"""Estimated audiences against exact counts, and item groups against moving the items one by one."""

import os
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from compare import duckdb_with_tables
from memberlens.operators.sales import item_groups
from memberlens.plans import oracle, queries
from memberlens.sources.tables import PURCHASES, scan_table
from tables import d


@pytest.fixture(params=["sf0.01", "odd"])
def folder(data_root, request):
    return os.path.join(data_root, request.param)


def by_key(rows, keys):
    found = {tuple(r[:keys]): r[keys:] for r in rows}
    assert len(found) == len(rows)
    return found


def estimated_and_exact(spark, folder, name, keys):
    got = getattr(queries, name)(spark, folder)
    exact = duckdb_with_tables(folder).sql(oracle.exact_sql(name))
    assert got.columns == exact.columns
    got, exact = by_key([tuple(r) for r in got.collect()], keys), by_key(exact.fetchall(), keys)
    assert got.keys() == exact.keys() and len(got) > 50
    return [(got[k], exact[k]) for k in got]


def test_revenue_cube(spark, folder):
    for (revenue, payers), (exact_revenue, exact_payers) in estimated_and_exact(spark, folder, "revenue_cube", 3):
        assert revenue == exact_revenue and abs(payers - exact_payers) <= 0.05 * exact_payers


def test_audience_overlap(spark, folder):
    for got, (a, b, shared) in estimated_and_exact(spark, folder, "audience_overlap", 3):
        assert abs(got[0] - a) <= 0.05 * a and abs(got[1] - b) <= 0.05 * b
        assert abs(got[2] - shared) <= 0.05 * (a + b - shared)


def moved_one_by_one(bought, rounds=20):
    items = defaultdict(set)
    for user, item in bought:
        items[user].add(item)
    pairs = Counter(p for own in items.values() for p in combinations(sorted(own), 2))
    links = defaultdict(dict)
    for (a, b), n in pairs.items():
        if n >= 2:
            links[a][b] = links[b][a] = n
    group = {i: i for i in links}
    for _ in range(rounds):
        after = {}
        for i, near in links.items():
            pull = Counter({group[i]: max(near.values())})
            for other, n in near.items():
                pull[group[other]] += n
            after[i] = min(pull, key=lambda g: (-pull[g], g))
        if after == group:
            break
        group = after
    size = Counter(group.values())
    buyers = defaultdict(set)
    for user, item in bought:
        if item in group:
            buyers[group[item]].add(user)
    return sorted((i, g, size[g], len(buyers[g])) for i, g in group.items())


def test_item_groups(spark, folder):
    purchases = scan_table(spark, folder, "purchase_daily")
    bought = {(r.user_id, r.item_id) for r in purchases.collect() if None not in (r.user_id, r.item_id)}
    got = sorted(map(tuple, item_groups(purchases).collect()))
    assert got and got == moved_one_by_one(bought)


def test_two_audiences_give_two_groups(spark):
    bought = [(u, i) for u in (1, 2, 3) for i in (10, 11, 12)] + [(u, i) for u in (4, 5, 6) for i in (20, 21)] + [(3, 20), (7, 30), (None, 10), (8, None)]
    rows = [(d("04-01"), u, n, i, 100, None, d("04-01")) for n, (u, i) in enumerate(bought)]
    got = sorted(map(tuple, item_groups(spark.createDataFrame(rows, PURCHASES)).collect()))
    assert got == [(10, 10, 3, 3), (11, 10, 3, 3), (12, 10, 3, 3), (20, 20, 2, 4), (21, 20, 2, 4)]
    assert item_groups(spark.createDataFrame([], PURCHASES)).collect() == []
