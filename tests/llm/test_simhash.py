import random
import re

import numpy as np
import pytest
import xxhash

from memberlens.llm import simhash
from memberlens.llm.components import connected_components
from memberlens.llm.simhash import add_fingerprints, fingerprint_keys, keep_first, near_duplicates, near_links


def slow_fingerprint(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reach(prints, ids):
    root = {}
    for i in sorted(ids):
        if i not in root:
            todo = [i]
            while todo:
                k = todo.pop()
                if k not in root:
                    root[k] = i
                    todo += [x for x in ids if x not in root and (prints[x] ^ prints[k]).bit_count() <= 4]
    return root


def test_fingerprints_equal_the_definition(spark):
    rng = random.Random(3)
    texts = [None, "", "One", "a b", "É  Ümlaut\tx\ny z Z", "w " * 3000] + [" ".join(rng.choices("Alpha beta gamma Öl è".split(), k=30)) for _ in range(40)]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "id int, text string, fingerprint int")
    for r in add_fingerprints(df).collect():
        assert r.fingerprint % (1 << 64) == slow_fingerprint(r.text)


def test_keys_meet_at_every_distance_up_to_four():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 1 << 64, 400, dtype=np.uint64)
    b = np.array([int(x) ^ sum(1 << int(k) for k in rng.choice(64, rng.integers(0, 5), replace=False)) for x in a], dtype=np.uint64)
    keys = []
    for prints in (a, b):
        rows, found = fingerprint_keys(prints)
        keys.append([set(found[rows == i].tolist()) for i in range(len(a))])
    assert all(x & y for x, y in zip(*keys))


@pytest.mark.parametrize("block", [2048, 20])
def test_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = random.Random(block)
    base = [rng.getrandbits(64) for _ in range(12)] + [0]
    prints = {i: base[i % 13] ^ sum(1 << b for b in rng.sample(range(64 if i % 3 else 12), rng.randrange(5))) for i in range(500)}
    values = sorted({p - (1 << 64) * (p >> 63) for p in prints.values()})
    links = near_links(spark.createDataFrame([(v,) for v in values], "print long"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    unsigned = dict(enumerate(v % (1 << 64) for v in values))
    want = {values[k]: values[r] for k, r in reach(unsigned, list(unsigned)).items()}
    assert {v: found.get(v, v) for v in values} == want


def test_near_duplicates_of_odd_rows(spark):
    long = " ".join(f"word{i}" for i in range(400))
    rows = [(5, long, "x"), (9, long + " more", None), (3, "other text of a few words", "x"), (7, None, "x"), (8, " ", "x"), (8, " ", "x"), (None, long, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = {(r.doc_id, r.component_id) for r in near_duplicates(df).collect()}
    assert got == {(5, 5), (9, 5), (3, 3), (7, 7), (8, 7), (None, 5)}
    assert sorted(r.doc_id or 0 for r in keep_first(df).collect()) == [0, 3, 5, 7]
    assert near_duplicates(df.limit(0)).collect() == []


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 99), (5, 5)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {99: 99, 100: 99}
