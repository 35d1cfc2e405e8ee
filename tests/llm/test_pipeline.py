import os

from pyspark.sql import functions as F

import corpus_pipeline
from memberlens.llm.decontamination import find_items


def test_stages_keep_their_promises(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == [*docs.columns, "token_ids", "n_tokens"]
    rows = out.cache()
    assert 0.4 * docs.count() < rows.count() < docs.count()
    assert rows.filter(F.col("text").rlike(r"@[a-z0-9]+\.example\.com")).isEmpty()
    assert rows.groupBy("text").count().filter("count > 1").isEmpty()
    assert find_items(rows, spark.read.parquet(f"{folder}/benchmark.parquet")).isEmpty()


def test_stages_take_empty_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).collect() == []
