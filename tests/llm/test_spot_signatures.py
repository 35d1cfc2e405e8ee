import hashlib
import os
import random

import pytest

from memberlens.llm.spot_signatures import WordHashes, compare_with_edits, likeness, signatures, similar_documents


@pytest.mark.parametrize("n", [1, 2, 300])
def test_edits_take_the_next_document(spark, n):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet")
    docs = spark.read.parquet(path).select("doc_id", "text").filter(f"doc_id < {n}").repartition(7)
    rows = sorted((r.doc_id, r.text or "") for r in docs.collect())
    got = {r.doc_id: r for r in compare_with_edits(docs).collect()}
    assert len(got) == len(rows) > 0
    hashes = WordHashes()
    for (i, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        sets = [signatures(t, hashes) for t in (text, edited, following)]
        assert got[i].near_edited == likeness(sets[0], sets[1]) and got[i].near_next == likeness(sets[0], sets[2])
        assert got[i].fingerprint == sets[0].astype(">u4").tobytes().hex()


def test_similar_documents_equal_brute_force(spark):
    rng = random.Random(2)
    words = [f"word{i}" for i in range(500)] + ["the", "of", "and"] * 60
    docs = {}
    for i in range(120):
        text = rng.choices(words, k=rng.choice([5, 60, 300])) if i % 4 == 0 or not docs else list(docs[i - 1].split())
        for _ in range(rng.randrange(4)):
            text[rng.randrange(len(text))] = "new"
        docs[i] = " ".join(text)
    hashes = WordHashes()
    sets = {i: signatures(t, hashes) for i, t in docs.items()}
    root = {}
    for i in docs:
        todo = [i] if i not in root else []
        while todo:
            k = todo.pop()
            if k not in root:
                root[k] = i
                todo += [x for x in docs if x not in root and likeness(sets[x], sets[k]) >= 0.8]
    rows = [(i, t, 0) for i, t in docs.items()] + [(200, None, 0), (201, "", 0), (201, "", 0), (None, docs[0], 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    got = [(r.doc_id, r.component_id) for r in similar_documents(df).collect()]
    assert len(got) == len(rows) and dict(got) == root | {200: 200, 201: 200, None: None}
    assert compare_with_edits(df.limit(0)).collect() == []


def test_texts_without_anchors():
    hashes = WordHashes()
    for text in ("", "!!", "one", "one two", "zip | zap | zop | zup", "the of and"):
        assert signatures(text, hashes).tolist() == signatures(text, WordHashes()).tolist()
        assert bool(text) == bool(len(signatures(text, hashes)))
