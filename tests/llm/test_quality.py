import os

import numpy as np
from pyspark.sql import functions as F

from memberlens.llm.quality import FEATURES, add_scores, features, fit, train


def test_held_out_documents_are_told_apart(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train(docs, labels.filter(~held_out))
    rows = add_scores(docs.join(labels.filter(held_out), "doc_id"), model).select("quality", "score").toPandas()
    right = (rows.score >= 0.5) == (rows.quality == 1)
    bad = rows.quality == 0
    assert len(rows) > 1000 and right[bad].mean() > 0.95 and right[~bad].mean() > 0.98, (right[bad].mean(), right[~bad].mean())


def test_the_commonest_word_is_counted_in_the_whole_text():
    table = "\n".join(" ".join(["same", *(f"field{row}x{i}" for i in range(9))]) for row in range(64))
    found = dict(zip(FEATURES, features(table)))
    assert found["top_word"] == 0.1 and found["distinct"] == (1 + 64 * 9) / 640


def test_pairs_explain_what_single_features_cannot():
    rng = np.random.default_rng(1)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) >= 0.5) == (y[3000:] == 1)).mean() > 0.9


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, None, 9), (1, None, 9), (2, "word", None), (None, "x y", 1)], "doc_id long, text string, score int")
    for labels in ([], [(1, 1)], [(1, 0), (2, 1), (2, 1), (None, 0), (7, None)]):
        model = train(df, spark.createDataFrame(labels, "doc_id long, quality int"))
        scores = [r.score for r in add_scores(df, model).collect()]
        assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)
    assert add_scores(df.limit(0), model).collect() == []
    assert features("") == features(" \n") == [0.0] * len(FEATURES)
