"""How document filters overlap: what each one removes, in every order they could run in.

Each document becomes a 32-bit word that has bit S set if the document survives the subset S of
the five filters. Adding the words up position by position counts the survivors of all subsets at
once, and these counts give every order's steps. The additions are carry-save: three words become
one word of sums and one of carries, so that most of the work is done on whole words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import permutations
from string import ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberlens.llm.rows import add_columns
from memberlens.llm.tables import written

#: The filters by letter; bit i of a subset or of a document's failures is that of letter i.
FILTERS = "ABCDE"
EVERY = (1 << len(FILTERS)) - 1
CAPITALS = ascii_uppercase.encode()
SYMBOLS = re.compile(rb"[#$%&*|]")
#: By the bits of the filters that a document fails: its word of surviving subsets.
SURVIVAL = np.array([sum(1 << s for s in range(EVERY + 1) if not s & fails) for fails in range(EVERY + 1)], dtype=np.uint32)
COUNTS = ("survivors", "good", "toxic")
STEPS = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set."""
    counts = np.zeros(32, dtype=np.int64)
    weight = 1
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third : 2 * third], words[2 * third : 3 * third]
            carries.append(a & b | c & (a | b))
            words = np.concatenate([a ^ b ^ c, words[3 * third :]])
        for word in words:
            counts += weight * (word >> np.arange(32, dtype=np.uint32) & 1).astype(np.int64)
        words = np.concatenate(carries) if carries else words[:0]
        weight *= 2
    return counts


def text_failures(text: str) -> int:
    """Bits of the filters that a text fails on its own.

    A: under 200 words. B: under half of the words are different. C: more than 3% of the characters
    are capitals A-Z. D: it holds one of the symbols # $ % & * |. Words are parted by ASCII white space.
    """
    raw = text.encode()
    words = raw.split()
    capitals = len(raw) - len(raw.translate(None, CAPITALS))
    tests = len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 3 * len(text), SYMBOLS.search(raw)
    return sum(1 << i for i, failed in enumerate(tests) if failed)


def document_failures(docs: DataFrame, id_col: str = "doc_id", part_col: str = "lang", text_col: str = "text") -> DataFrame:
    """(id, part, fails) per document; fails has a bit for each filter that it fails.

    Filter E fails a document whose text also belongs to a smaller id, anywhere in the table. The
    first document of each text is joined back by its own id, so that a text with many copies
    never gathers them in one task. A null text counts as empty, a null part as an empty string. A row
    without an id passes E, and rows that repeat an id with its text pass or fail together.
    """
    fields = [T.StructField("fails", T.IntegerType()), T.StructField("digest", T.BinaryType())]
    compute = lambda texts: [[text_failures(t) for t in texts], [sha256(t.encode()).digest() for t in texts]]
    named = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"), F.col(text_col).alias("text"))
    found = written(add_columns(named, "text", fields, lambda: compute).drop("text"), "text-failures")
    firsts = found.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    repeated = F.col("id").isNotNull() & F.col("first").isNull()
    fails = F.col("fails") + F.when(repeated, 1 << FILTERS.index("E")).otherwise(0)
    return found.join(firsts, ["id", "digest"], "left").select("id", "part", fails.alias("fails"))


def subset_survivors(failures: DataFrame) -> DataFrame:
    """Per part, three arrays over all subsets of filters: surviving documents, good ones and toxic ones.

    ``failures`` has part, fails and the booleans good and toxic. Every batch of rows is counted
    on its own, and Spark adds the counts up.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = batch.column(0).dictionary_encode()
            at, fails, good, toxic = (c.to_numpy(zero_copy_only=False) for c in (part.indices, *batch.columns[1:]))
            words = SURVIVAL[fails]
            own = [at == i for i in range(len(part.dictionary))]
            counts = [[positional_popcount(words[rows & label]) for rows in own] for label in (True, good, toxic)]
            yield pa.RecordBatch.from_arrays([part.dictionary, *map(pa.array, counts)], names=["part", *COUNTS])

    counted = failures.select("part", "fails", "good", "toxic").mapInArrow(run, "part string, " + ", ".join(f"{c} array<long>" for c in COUNTS))
    total = lambda c: F.array(*[F.sum(F.col(c)[s]) for s in range(EVERY + 1)]).alias(c)
    return counted.groupBy("part").agg(*map(total, COUNTS))


def order_steps(part: str, survivors: list[int], good: list[int], toxic: list[int]) -> list[tuple]:
    """A row for each step of each order of the filters."""
    rows, removed_in_all = [], dict.fromkeys(FILTERS, 0)
    for order in permutations(FILTERS):
        before = 0
        for step, letter in enumerate(order, 1):
            own = 1 << FILTERS.index(letter)
            after = before | own
            lost = lambda counts: counts[before] - counts[after]
            removed_in_all[letter] += lost(survivors)
            redundant = survivors[0] - survivors[own] - lost(survivors)
            unique = survivors[EVERY ^ own] - survivors[EVERY]
            rows.append((part, "".join(order), step, survivors[after], lost(survivors), redundant, unique, lost(good), lost(toxic)))
            before = after
    return [(*row, removed_in_all[row[1][row[2] - 1]]) for row in rows]


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", part_col: str = "lang", text_col: str = "text") -> DataFrame:
    """A row per part, order of the five filters and step: what the step keeps, removes and loses.

    ``labels`` has the id and quality and toxic, 1 for good and for toxic documents; null or missing
    labels are neither, and of repeated ones the greater counts. Columns: kept after the step;
    removed by it; redundant (fail its filter but are gone already); unique_fails (fail no other
    filter); good_lost and toxic_lost among the removed; shapley, what its filter removes summed
    over all orders. Documents that repeat each count. A part has all its rows, zeros included;
    an empty table has none.
    """
    label = lambda c: F.coalesce(F.max(F.col(c) == 1), F.lit(False))
    known = labels.groupBy(F.col(id_col).alias("id")).agg(label("quality").alias("good"), label("toxic").alias("toxic"))
    failures = document_failures(docs, id_col, part_col, text_col).join(known, "id", "left").fillna(False, ["good", "toxic"])
    names = T.StructType.fromDDL(STEPS).names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                columns = zip(*order_steps(row["part"], *(row[c] for c in COUNTS)))
                kinds = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * 7]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return subset_survivors(failures).mapInArrow(run, STEPS)
