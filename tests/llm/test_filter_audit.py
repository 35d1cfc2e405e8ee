import re
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from memberlens.llm.filter_audit import audit_filters, positional_popcount

LONG = " ".join(f"word{i}" for i in range(210))
DOCS = [
    (1, "en", LONG, 0), (2, "en", LONG, 0), (3, "de", LONG, 0),  # copies, also across parts
    (4, "en", "few words", 0), (5, "en", "FEW WORDS | HERE", 0), (6, "en", "a " * 300, 0),
    (7, "de", LONG.upper(), 0), (8, "de", LONG + " 5 %", 0), (9, None, None, 0), (10, "", "", 0),
    (11, "de", "x\x85y z " * 100, 0), (12, "en", "x\x1cy " * 99 + "\v\f", 0), (None, "en", LONG, 0), (13, "de", LONG.title(), 0),
]
LABELS = [(1, 1, 0), (2, 1, 1), (4, 1, 0), (5, 0, 1), (7, None, 1), (8, 1, None), (8, 0, 0), (99, 1, 1)]


def failures(docs):
    firsts = {}
    for i, _, text, _ in docs:
        if i is not None:
            firsts[text or ""] = min(i, firsts.get(text or "", i))
    for i, part, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": i is not None and firsts[text] < i,
        }
        yield i, part or "", {f for f, failed in tests.items() if failed}


def brute_force(docs, labels):
    """Runs every order over the documents, one filter after the other."""
    good = {i for i, q, _ in labels if q == 1}
    toxic = {i for i, _, t in labels if t == 1}
    rows = list(failures(docs))
    out = {}
    for part in {p for _, p, _ in rows}:
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = [(i, f) for i, p, f in rows if p == part]
            everything = list(left)
            for step, letter in enumerate(order, 1):
                gone = [(i, f) for i, f in left if letter in f]
                left = [(i, f) for i, f in left if letter not in f]
                failing = [f for _, f in everything if letter in f]
                shapley[letter] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(f == {letter} for f in failing),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone),
                ]
        for (p, order, step), values in out.items():
            if p == part:
                values.append(shapley[order[step - 1]])
    return out


def test_every_order_equals_running_the_filters(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, lang string, text string, fails int")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    got = audit_filters(docs.repartition(3), labels)
    want = brute_force(DOCS, LABELS)
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in got.collect()} == want
    assert len(want) == 3 * 600
    assert audit_filters(docs.limit(0), labels).collect() == []


def test_repeated_rows_each_count(spark):
    docs = spark.createDataFrame(DOCS[:1] * 5, "doc_id long, lang string, text string, fails int")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = audit_filters(docs, labels).filter(F.col("step") == 5).collect()
    assert {r.kept for r in rows} == {5}


def test_positional_popcount():
    words = np.random.default_rng(1).integers(0, 2**32, 12_345, dtype=np.uint32)
    for n in (0, 1, 2, 3, 4, 100, len(words)):
        want = [int((words[:n] >> np.uint32(i) & 1).sum()) for i in range(32)]
        assert positional_popcount(words[:n]).tolist() == want
