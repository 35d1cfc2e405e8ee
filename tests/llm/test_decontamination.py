import random
import re

from memberlens.llm.decontamination import drop_contaminated, find_items


def shingles(text, size=5):
    words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_items_equal_brute_force(spark):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(300)] + ["é", "the", "of"]
    passage = lambda n: rng.choices(vocabulary, k=n)
    items = {i: passage(rng.choice([1, 2, 3, 4, 5, 6, 12, 20, 40, 90])) for i in range(40)}
    docs = {}
    for i in range(200):
        words = passage(rng.choice([0, 2, 30, 400, 3000]))
        part = list(items[i % 40])
        if i % 4 == 0:
            part[rng.randrange(len(part))] = "changed"
        if i % 3:
            words[len(words) // 2 : len(words) // 2] = part
        docs[i] = ", ".join(w.upper() if rng.random() < 0.1 else w for w in words)
    docs |= {500: " ".join(items[0]), 501: None, 502: ""}
    want = set()
    for d, text in docs.items():
        for i, words in items.items():
            own, have = shingles(" ".join(words)), shingles(text, min(5, len(words)))
            if len(own & have) >= 0.8 * len(own) and (len(words) > 2 or shingles(text) == own):
                want.add((d, i))
    rows = [(i, " ".join(words), 0) for i, words in items.items()] + [(77, None, 1), (78, "!", 1)]
    items_df = spark.createDataFrame(rows, "item_id long, text string, doc_id int")
    df = spark.createDataFrame([(d, t, 1) for d, t in [*docs.items(), *docs.items()]], "doc_id long, text string, item_id int")
    assert len(want) > 60
    found = find_items(df, items_df)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want and found.count() == len(want)
    kept = drop_contaminated(df, items_df)
    assert {r.doc_id for r in kept.collect()} == set(docs) - {d for d, _ in want} and kept.columns == df.columns
    assert find_items(df.limit(0), items_df).collect() == [] == find_items(df, items_df.limit(0)).collect()


def test_short_items_and_scripts_without_spaces(spark):
    items = spark.createDataFrame([(1, "What is the capital?"), (2, "中国的首都是哪个城市"), (3, "Yes."), (4, "เมืองหลวงคือที่ไหน")], "item_id long, text string")
    docs = [
        (1, "He asked: what is the CAPITAL, and left."), (2, "昨天老师问我，中国的首都是哪个城市？我不知道。"), (3, "Yes, he said."), (4, "yes"),
        (5, "What is the old capital"), (6, "首都城市中国"), (7, "เขาถามว่าเมืองหลวงคือที่ไหนครับ"),
    ]
    got = find_items(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(1, 1), (2, 2), (4, 3), (7, 4)]
