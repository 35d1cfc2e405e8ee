"""Text jobs over a folder of tables: each takes a session and the folder, and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm import (
    bpe, decontamination, filter_audit, html_text, licences, personal_data, quality, segment_search, simhash, spot_signatures, token_files,
    warc, whitening,
)
from memberlens.session import job_dir

TOKENIZER = "byte_bpe_50k.json"


def tokenizer_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns)


def held_out(id_col: str = "doc_id") -> Column:
    """A third of the ids, which no model learns from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def quality_model(spark: SparkSession, data_dir: str) -> quality.AdditiveModel:
    """The quality model, fitted to labelled documents that aren't held out."""
    labels = table(spark, data_dir, "labels", "doc_id", "quality").filter(~held_out())
    return quality.train(table(spark, data_dir, "documents", "doc_id", "text"), labels)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many tokens it has, and digests of its ids and of the text decoded from them."""
    return bpe.encoding_digests(table(spark, data_dir, "documents", "doc_id", "text"), tokenizer_path()).drop("text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the share of the item's shingles found."""
    return decontamination.find_items(table(spark, data_dir, "documents", "doc_id", "text"), table(spark, data_dir, "benchmark", "item_id", "text"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written as WARC records, repeated payloads as revisits, and what the archives say of them."""
    path = job_dir(spark, "warc")
    warc.archive_pages(table(spark, data_dir, "pages", "page_id", "url", "html"), path, "page_id", "url", "html")
    return warc.read_pages(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: counts and a digest of the fixed patterns' matches, and all spans of personal data."""
    found = personal_data.find_spans(table(spark, data_dir, "documents", "doc_id", "text"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == personal_data.KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    base = F.sha2(personal_data.span_text("base"), 256).alias("base_sha256")
    return found.select("doc_id", *map(count, personal_data.KINDS), base, personal_data.span_text("spans").alias("spans"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the first document of its near-duplicate group."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents", "doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return html_text.extract_text(table(spark, data_dir, "pages", "page_id", "url", "html")).drop("html")


def token_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents encoded into files of equal-length sequences, and where each stands in them."""
    path = job_dir(spark, "sequences")
    token_files.write_sequences(table(spark, data_dir, "documents", "doc_id", "text"), path, tokenizer_path(), end_id=2)
    return token_files.read_documents(spark, path)


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence families that each document's notices name."""
    return licences.scan_licences(table(spark, data_dir, "documents", "doc_id", "text")).drop("text")


def edit_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of documents and of edited copies, and how alike they are."""
    return spot_signatures.compare_with_edits(table(spark, data_dir, "documents", "doc_id", "text"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's chance of good quality, by a model that has seen two thirds of the labels."""
    docs = table(spark, data_dir, "documents", "doc_id", "text")
    scored = quality.add_scores(docs, quality_model(spark, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def filter_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five document filters removes, per language and in every order of the filters."""
    docs = table(spark, data_dir, "documents", "doc_id", "lang", "text")
    return filter_audit.audit_filters(docs, table(spark, data_dir, "labels", "doc_id", "quality", "toxic"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings on their first 16 principal components, each of unit variance."""
    found = whitening.whiten(table(spark, data_dir, "embeddings", "vec_id", "embedding"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))


def closest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings most alike to each one whose id is divisible by 50, by inner product."""
    return segment_search.top_products(table(spark, data_dir, "embeddings", "vec_id", "embedding"), F.col("vec_id") % 50 == 0)
