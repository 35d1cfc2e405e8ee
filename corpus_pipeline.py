"""Turns raw documents into training tokens: drop junk and copies, remove leaks and personal data, encode.

Each stage takes (spark, docs, data_dir) and returns what the next one works on. run() writes every
stage's result to the shared folder and reads it back, so a lost executor never costs an earlier stage.

All stages keep columns that they don't know, whatever their names, and take a null text for an empty one. Rows that
repeat are copies of one document, of which one stays. Empty tables stay empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm import bpe, decontamination, personal_data, quality, simhash
from memberlens.llm.jobs import quality_model, table, tokenizer_path
from memberlens.llm.rows import free_name
from memberlens.llm.tables import written


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model takes for good ones."""
    score = free_name(docs, "_score")
    scored = quality.add_scores(docs, quality_model(spark, data_dir), score_col=score)
    return scored.filter(F.col(score) >= 0.5).select(*docs.columns)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return simhash.keep_first(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.drop_contaminated(docs, table(spark, data_dir, "benchmark", "item_id", "text"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind, and their new lengths."""
    clean = personal_data.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their token ids."""
    encoded = bpe.encode_documents(docs, tokenizer_path())
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_copies),
    ("benchmark leaks", remove_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the documents left, with their token ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), "stage-" + name.replace(" ", "-"))
    return docs
