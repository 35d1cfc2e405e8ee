"""Document fingerprints from the words behind common ones.

Common words, the anchors, stand everywhere in running prose but rarely in menus and lists. Each
anchor and the chain of the next two content words form a signature; a document's fingerprint is
its set of signatures. Similar sets are found within ranges of set sizes, through their rarest
signatures alone, and are compared by their Jaccard similarity.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from memberlens.llm.components import connected_components
from memberlens.llm.rows import add_columns, bound_batches
from memberlens.llm.tables import written

#: Common words of English, German, French and Spanish.
ANCHORS = frozenset(
    "a an and are as at be by for from has he in is it its of on or that the this to was were will with"
    " als am auf aus bei das dem den der des die ein eine er es für im ist mit nicht sich sie und von zu"
    " au avec ce dans de des du elle en est et il la le les pas par pour que qui sur un une"
    " al con del el ella las los lo no para pero por se su una y".split()
)
WORD = re.compile(r"\w+")
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, odd for anchors; kept for up to ``limit`` words."""

    limit = 400_000

    def __missing__(self, word: str) -> int:
        value = xxhash.xxh64_intdigest(word) & ~1 | (word in ANCHORS)
        if len(self) < self.limit:
            self[word] = value
        return value


def signatures(text: str, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct signatures as 32-bit numbers.

    A text without any anchor that has two content words behind it has the chains of all its words
    instead, and one without words has the hash of its characters; an empty text has none.
    """
    words = WORD.findall(text.lower())
    if not words:
        return np.array([xxhash.xxh32_intdigest(text)] if text else [], dtype=np.uint32)
    codes = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    anchors, content = np.flatnonzero(codes & np.uint64(1)), np.flatnonzero(~codes & np.uint64(1))
    following = np.searchsorted(content, anchors)
    whole = following + 1 < len(content)
    anchors, following = anchors[whole], following[whole]
    if len(anchors):
        chain = codes[anchors], codes[content[following]], codes[content[following + 1]]
    else:
        padded = np.concatenate([codes, np.zeros(2, dtype=np.uint64)])
        last = max(1, len(codes) - 2)
        chain = padded[:last], padded[1 : last + 1], padded[2 : last + 2]
    mixed = ((chain[0] * MIX ^ chain[1]) * MIX ^ chain[2]) * MIX
    return np.unique((mixed >> np.uint64(32)).astype(np.uint32))


def to_text(found: np.ndarray) -> str:
    """A fingerprint as text: eight hexadecimal digits per signature, in ascending order."""
    return found.astype(">u4").tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two signature sets; 1 for two empty ones."""
    if not len(a) and not len(b):
        return 1.0
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both)


def add_fingerprints(df: DataFrame, text_col: str = "text", fingerprint_col: str = "fingerprint") -> DataFrame:
    """``df`` with the fingerprint of each whole text; empty for null and empty texts."""

    def start():
        hashes = WordHashes()
        return lambda texts: [[to_text(signatures(t, hashes)) for t in texts]]

    return add_columns(df, text_col, [T.StructField(fingerprint_col, T.StringType())], start)


def similar_documents(df: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, component_id) per row: the smallest id it reaches over fingerprints at least ``threshold`` alike.

    Equal fingerprints are one set. Two sets can only be alike if their sizes differ by at most
    the threshold's factor and if they share one of their rarest signatures, so sets meet by size range and by
    those signatures, and links are verified on the whole sets. Rows with a null id keep it as their component.
    """
    prints = written(add_fingerprints(df.select(id_col, text_col), text_col).select(id_col, "fingerprint"), "fingerprints")
    sets = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first")).withColumns(
        {"set": F.xxhash64("fingerprint"), "size": (F.length("fingerprint") / 8).cast("int")}
    )
    sets = written(sets, "signature-sets")
    cut = F.transform(F.sequence(F.lit(0), F.col("size") - 1), lambda i: F.substring("fingerprint", i * 8 + 1, F.lit(8)))
    each = sets.filter("size > 0").select("set", "size", F.explode(cut).alias("signature"))
    ranked = each.join(each.groupBy("signature").agg(F.count("*").alias("n")), "signature").groupBy("set", "size").agg(
        F.array_sort(F.collect_list(F.struct("n", "signature"))).alias("rare")  # of one document
    )
    prefix = F.slice("rare", F.lit(1), (F.col("size") - F.ceil(F.lit(threshold) * F.col("size")) + 1).cast("int"))
    width = -math.log(threshold)
    bucket = F.floor(F.log("size") / width)
    keyed = ranked.select("set", "size", F.explode(F.transform(prefix, lambda r: r["signature"])).alias("signature"), bucket.alias("bucket"))
    near = keyed.withColumn("bucket", F.explode(F.array(F.col("bucket"), F.col("bucket") + 1)))
    pairs = (
        keyed.alias("x").join(near.alias("y"), ["signature", "bucket"])
        .filter((F.col("x.set") != F.col("y.set")) & (F.least("x.size", "y.size") >= threshold * F.greatest("x.size", "y.size")))
        .select(F.least("x.set", "y.set").alias("a"), F.greatest("x.set", "y.set").alias("b")).distinct()
    )
    body = sets.select("set", cut.alias("all"))
    checked = pairs.join(body.select(F.col("set").alias("a"), F.col("all").alias("p")), "a").join(body.select(F.col("set").alias("b"), F.col("all").alias("q")), "b")
    both = F.size(F.array_intersect("p", "q"))
    links = checked.filter(both >= threshold * (F.size("p") + F.size("q") - both)).select("a", "b")
    groups = sets.join(connected_components(links), F.col("set") == F.col("node"), "left").withColumn("root", F.coalesce("component", "set"))
    first = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(groups.join(first, "root").select("fingerprint", "component_id"), "fingerprint").select(
        id_col, F.when(F.col(id_col).isNotNull(), F.col("component_id")).alias("component_id")
    )


def with_next(df: DataFrame, ranges: int) -> DataFrame:
    """Rows (part, tail, id, text): every range of ids in order, closed by the first row of the next range.

    ``df`` has id and text. Only the borders of the ranges and their first ids reach the driver.
    """
    number = F.coalesce(F.col("id").cast("double"), F.lit(float("-inf")))
    marks = df.select(number.alias("n")).filter("n > double('-infinity')").approxQuantile("n", [i / ranges for i in range(1, ranges)], 0.1 / ranges)
    borders = [float("-inf"), *sorted(set(marks or [0.0])), float("inf")]
    placed = Bucketizer(splits=borders, inputCol="n", outputCol="part").transform(df.withColumn("n", number))
    firsts = [(int(r.part), r.n) for r in placed.groupBy("part").agg(F.min("n").alias("n")).orderBy("part").collect()]
    closes = [(n, firsts[i - 1][0]) for i, (_, n) in enumerate(firsts)]  # the very first row follows the last
    closing = F.broadcast(df.sparkSession.createDataFrame(closes, "n double, closes int"))  # a row per range
    part = F.col("part").cast("int")
    places = F.array_compact(F.array(F.struct(part.alias("part"), F.lit(False).alias("tail")), F.when(F.col("closes").isNotNull(), F.struct(F.col("closes").alias("part"), F.lit(True).alias("tail")))))
    return placed.join(closing, "n", "left").select(F.explode(places).alias("at"), "id", "text").select("at.*", "id", "text")


def compare_with_edits(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How far fingerprints follow an edit that replaces the second half of a text.

    The last half of each text gives way to the start of the next document's text, by ascending
    id; the first follows the last. Returns n_chars, edited_sha256, both fingerprints, and the
    likeness of the text's fingerprint to that of its edited text and of the next document.

    A null text is an empty one. Null ids come first; rows of the same id follow each other by their
    texts. A document on its own is its own next one. Texts are shuffled once.
    """
    spark = df.sparkSession
    bound_batches(spark)
    docs = df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kind = docs.schema["id"].dataType
    schema = T.StructType([
        T.StructField(id_col, kind), T.StructField("n_chars", T.LongType()), T.StructField("edited_sha256", T.StringType()),
        T.StructField("fingerprint", T.StringType()), T.StructField("edited_fingerprint", T.StringType()),
        T.StructField("near_edited", T.DoubleType()), T.StructField("near_next", T.DoubleType()),
    ])
    out = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        before = None  # the row that waits for its next one: id, text, signatures
        for batch in batches:
            rows = []
            for tail, number, text in zip(*(c.to_pylist() for c in batch.columns[1:])):
                if before is None and tail:
                    continue  # a further row of the id that closed the range
                found = signatures(text, hashes)
                if before is not None:
                    own_id, own, own_found = before
                    half = len(own) // 2
                    edited = own[: len(own) - half] + text[:half]
                    changed = signatures(edited, hashes)
                    digest = hashlib.sha256(edited.encode()).hexdigest()
                    rows.append((own_id, len(own), digest, to_text(own_found), to_text(changed), likeness(own_found, changed), likeness(own_found, found)))
                before = None if tail else (number, text, found)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [()] * len(out), out)], schema=out)

    ordered = with_next(docs, 4 * partitions).repartition(partitions, "part").sortWithinPartitions("part", "tail", "id", "text")
    return ordered.mapInArrow(run, schema)
