"""Finding benchmark items inside training documents, by MinHash containment search.

A short item in a long document has a tiny Jaccard similarity but a high containment, so only
the items are sketched: each keeps its smallest shingle hashes, and documents are searched for
those. Items are partitioned by size. A partition fixes how many hashes are kept and how many must
be found; small items keep all. Candidates are verified by looking up every shingle of the item
in the document's words. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlens.llm.tables import written

SHINGLE = 5
SKETCH = 16  # hashes kept of an item that has more shingles
#: Of 16 hashes of an item with 80% of its shingles in a document, fewer than 5 are found there once in a million.
LEAST_FOUND = 5
#: An item of fewer words stands in too many texts to say anything; it counts only where it is the whole text.
LEAST_WORDS = 3
#: Letters of scripts that are written without spaces between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits; in scripts without spaces, every character is a word."""
    unspaced = (F.octet_length(text) > F.length(text)) & text.rlike(UNSPACED)
    spaced = F.when(unspaced, F.regexp_replace(text, UNSPACED, " $0 ")).otherwise(text)
    return F.filter(F.split(F.lower(spaced), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def run_hashes(w: Column, length: int) -> Column:
    """Hashes of all runs of ``length`` words, of which there must be one."""
    return F.transform(F.sequence(F.lit(0), F.size(w) - length), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(length)]))


def shingle_hashes(words_col: str) -> Column:
    """Hashes of all runs of SHINGLE words; of the whole text if it is shorter."""
    w = F.col(words_col)
    n = F.size(w)
    hashes = run_hashes(w, SHINGLE)
    short = F.array(F.xxhash64(*[F.get(w, F.lit(k)) for k in range(SHINGLE)]))
    return F.when(n >= SHINGLE, hashes).when(n > 0, short).otherwise(F.array().cast("array<bigint>"))


def item_table(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Items with their distinct shingles as texts, and the hashes that are searched for."""
    w = F.col("words")
    n = F.size(w)
    shingles = F.when(
        n > SHINGLE, F.transform(F.sequence(F.lit(1), n - SHINGLE + 1), lambda i: F.concat_ws(" ", F.slice(w, i, SHINGLE)))
    ).otherwise(F.array(F.concat_ws(" ", w)))
    return (
        items.select(F.col(id_col).alias("item_id"), words(F.col(text_col)).alias("words"))
        .filter(F.size("words") > 0)
        .distinct()
        .select(
            "item_id", F.xxhash64("item_id", "words").alias("item"), n.alias("n_words"),
            F.array_distinct(shingles).alias("shingles"), F.array_sort(F.array_distinct(shingle_hashes("words"))).alias("hashes"),
        )
        .withColumn("large", F.size("hashes") > SKETCH)
        .withColumn("least", F.when(F.col("large"), LEAST_FOUND).otherwise(F.ceil(0.8 * F.size("hashes")).cast("int")))
        .withColumn("sketch", F.when(F.col("large"), F.slice("hashes", 1, SKETCH)).otherwise(F.col("hashes")))
    )


def find_items(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
    item_text_col: str = "text", containment: float = 0.8,
) -> DataFrame:
    """(doc id, item_id, containment) for each item of which a document has ``containment`` or more of the shingles.

    Case, punctuation and white space don't count. An item of three or four words is one shingle, and one of fewer
    is found only in a document that consists of the same words. Null and empty texts and items give nothing, nor do
    documents without an id; repeated rows give one result per pair of ids.

    Documents are read twice: once for their hashes, and those with candidates again to verify them.
    """
    known = written(item_table(items, item_id_col, item_text_col), "benchmark-items")
    sketches = known.select("item", "least", F.explode("sketch").alias("hash"))
    texts = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    cut = texts.select("_id", words(F.col("_text")).alias("_words"))
    lengths = [r.n_words for r in known.filter(F.col("n_words").between(LEAST_WORDS, SHINGLE - 1)).select("n_words").distinct().collect()]
    short = [F.when(F.size("_words") >= n, run_hashes(F.col("_words"), n)).otherwise(F.array().cast("array<bigint>")) for n in lengths]
    hashes = cut.select("_id", F.explode(F.concat(shingle_hashes("_words"), *short)).alias("hash"))
    candidates = (
        hashes.join(sketches, "hash")
        .groupBy("_id", "item", "least")
        .agg(F.count_distinct("hash").alias("found"))
        .filter("found >= least")
        .select("_id", "item")
    )
    candidates = written(candidates, "benchmark-candidates")
    suspects = texts.join(candidates, "_id", "left_semi").select("_id", words(F.col("_text")).alias("_words"))
    text = F.concat(F.lit(" "), F.concat_ws(" ", "_words"), F.lit(" "))
    wanted = candidates.join(known.select("item", "item_id", "n_words", "shingles"), "item")
    checked = suspects.join(wanted, "_id").select("_id", "item_id", "n_words", "shingles", text.alias("_text"))
    inside = F.filter("shingles", lambda s: F.contains("_text", F.concat(F.lit(" "), s, F.lit(" "))))
    whole = F.col("_text") == F.concat(F.lit(" "), F.get("shingles", F.lit(0)), F.lit(" "))
    share = F.when(F.col("n_words") < LEAST_WORDS, whole.cast("double")).otherwise(F.size(inside) / F.size("shingles"))
    return (
        checked.select("_id", "item_id", share.alias("containment"))
        .filter(F.col("containment") >= containment)
        .groupBy("_id", "item_id")
        .agg(F.max("containment").alias("containment"))
        .withColumnRenamed("_id", id_col)
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that contain no benchmark item; those without an id are kept."""
    found = find_items(docs, items, id_col, text_col).select(id_col).distinct()
    return docs.join(written(found, "contaminated"), id_col, "left_anti")
