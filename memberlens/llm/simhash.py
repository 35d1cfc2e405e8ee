"""SimHash fingerprints and their near-duplicate groups, found with Golay-code keys.

A fingerprint is cut into segments of up to 23 bits. The binary Golay code splits all 23-bit
words into balls of radius 3 around its 4,096 codewords, and two words that differ in at most two
bits always have a common codeword within distance 4. A word has one or six such codewords.
Fingerprints that differ in at most four bits have two of three segments with at most two
differing bits each, so they share a key made of codewords of two segments. Keys are joined and
every link is verified on the whole fingerprint.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberlens.llm.components import connected_components
from memberlens.llm.rows import add_columns, bound_batches
from memberlens.session import shared_dir

WORDS = re.compile(r"[^ \t-\r]+")
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
SEGMENTS = ((0, 23), (23, 23), (46, 18))  # first bit and width
MAX_DISTANCE = 4
BLOCK = 2048


def fingerprint(text: str, size: int = 4) -> int:
    """Bit i is set if it is set in over half the hashes of the text's word shingles."""
    words = WORDS.findall(text)
    if not words:
        return 0
    joined = " ".join(words).encode().translate(LOWER)
    ends = np.cumsum([len(w.encode()) + 1 for w in words]) if not text.isascii() else np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    k = min(size, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], 42) for s, e in zip(starts[: len(words) - k + 1].tolist(), (ends[k - 1 :] - 1).tolist())], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65536):
        counts += np.unpackbits(hashes[at : at + 65536].view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprints(df: DataFrame, text_col: str = "text", fingerprint_col: str = "fingerprint", size: int = 4) -> DataFrame:
    """``df`` with the signed 64-bit fingerprint of each text; zero for null texts and those without words."""

    def start():
        return lambda texts: [pa.array(np.array([fingerprint(t, size) for t in texts], dtype="<u8").view("<i8"))]

    return add_columns(df, text_col, [T.StructField(fingerprint_col, T.LongType())], start)


def remainder(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words by the Golay code's generator x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1."""
    left = words.astype(np.int32)
    for bit in range(22, 10, -1):
        left ^= (left >> bit & 1) * np.int32(0b110001110101 << (bit - 11))
    return left


@lru_cache(maxsize=1)
def near_errors() -> np.ndarray:
    """For each remainder the errors of up to four bits that have it: one, or six; -1 fills the row."""
    errors = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)], dtype=np.int32)
    table = np.full((1 << 11, 6), -1, dtype=np.int32)
    used = [0] * len(table)
    for error, found in zip(errors.tolist(), remainder(errors).tolist()):
        table[found, used[found]] = error
        used[found] += 1
    return table


def segment_codes(segment: np.ndarray) -> np.ndarray:
    """Numbers (the upper 12 bits) of the codewords within distance 4 of each segment, in six columns; -1 is none."""
    errors = near_errors()[remainder(segment)]
    return np.where(errors >= 0, (segment[:, None] ^ errors) >> 11, -1)


def fingerprint_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys that fingerprints up to MAX_DISTANCE bits apart share, with the row of each."""
    codes = [segment_codes((prints >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int32)) for at, width in SEGMENTS]
    rows, keys = [], []
    for pair, (i, j) in enumerate(combinations(range(len(SEGMENTS)), 2)):
        for x, y in product(range(6), repeat=2):
            a, b = codes[i][:, x], codes[j][:, y]
            has = np.flatnonzero((a >= 0) & (b >= 0))
            rows.append(has)
            keys.append(pair << 24 | a[has].astype(np.int64) << 12 | b[has])
    return np.concatenate(rows), np.concatenate(keys)


def near(a: np.ndarray, b: np.ndarray | np.int64) -> np.ndarray:
    """Whether signed fingerprints are within MAX_DISTANCE bits; numpy counts the bits of absolute values."""
    return np.bitwise_count((a ^ b).view(np.uint64)) <= MAX_DISTANCE


def star(prints: np.ndarray) -> list[tuple[int, int]]:
    """Links from each fingerprint to the first of those it reaches over near ones in the group."""
    links, left = [], prints
    while len(left) > 1:
        root, left = left[0], left[1:]
        todo = [root]
        while todo and len(left):
            reached = near(left, todo.pop())
            todo.extend(left[reached])
            links.extend((int(x), int(root)) for x in left[reached])
            left = left[~reached]
    return links


def link_groups(keys: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Links within the groups of equal keys in a sorted array, as rows of two fingerprints."""
    found = []
    bounds = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1, append=keys[-1:] + 1))
    sizes = np.diff(bounds)
    small = np.repeat(sizes <= 16, sizes)
    for shift in range(1, min(16, len(keys))):
        a, b = prints[:-shift], prints[shift:]
        pair = (keys[:-shift] == keys[shift:]) & small[shift:]
        if not pair.any():
            break
        pair &= near(a, b)
        found.append(np.stack([a[pair], b[pair]], axis=1))
    for i in np.flatnonzero(sizes > 16):
        found.append(np.array(star(prints[bounds[i] : bounds[i + 1]]), dtype=np.int64).reshape(-1, 2))
    return np.concatenate(found) if found else np.empty((0, 2), dtype=np.int64)


def link_sorted(batches: Iterator[pa.RecordBatch], limit: int | None) -> Iterator[pa.RecordBatch]:
    """Links (a, b) of rows sorted by key; the rows of keys with over ``limit`` come back as (a, key)."""

    def rows(a: np.ndarray, b: np.ndarray | None, key: np.ndarray | None) -> pa.RecordBatch:
        empty = pa.nulls(len(a), pa.int64())
        columns = [pa.array(a), empty if b is None else pa.array(b), empty if key is None else pa.array(key)]
        return pa.RecordBatch.from_arrays(columns, names=["a", "b", "key"])

    keys = prints = np.empty(0, dtype=np.int64)
    large = None  # the last key that went over the limit
    for batch in batches:
        more_keys, more = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        if large is not None:
            same = int(np.searchsorted(more_keys, large, "right"))
            if same:
                yield rows(more[:same], None, more_keys[:same])
                more_keys, more = more_keys[same:], more[same:]
        keys, prints = np.concatenate([keys, more_keys]), np.concatenate([prints, more])
        if not len(keys):
            continue
        last = int(np.searchsorted(keys, keys[-1]))  # the last group may go on in the next batch
        if limit is not None:
            number, sizes = np.unique(keys, return_counts=True)
            over = np.isin(keys, number[sizes > limit])
            if over.any():
                yield rows(prints[over], None, keys[over])
                large = keys[-1] if over[-1] else large
                last = int((~over[:last]).sum())
                keys, prints = keys[~over], prints[~over]
        links = link_groups(keys[:last], prints[:last]) if last else np.empty((0, 2), dtype=np.int64)
        yield rows(links[:, 0], links[:, 1], None)
        keys, prints = keys[last:], prints[last:]
    if len(keys):
        links = link_groups(keys, prints)
        yield rows(links[:, 0], links[:, 1], None)


def near_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints within MAX_DISTANCE bits of each other.

    ``prints`` has one column of distinct signed fingerprints. Only links that connect something
    are made, not all pairs. A key with over BLOCK fingerprints is dealt out to blocks, and every
    two of its blocks are compared in a group of their own: no task holds all of a large key, and
    no pair is left out.
    """
    bound_batches(prints.sparkSession)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for at in range(0, len(values), 4096):
                part = values[at : at + 4096]
                rows, keys = fingerprint_keys(part.view("<u8"))
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(part[rows])], names=["key", "print"])

    def linked(keyed: DataFrame, limit: int | None) -> DataFrame:
        dealt = keyed.repartition("key").sortWithinPartitions("key")
        return dealt.mapInArrow(lambda batches: link_sorted(batches, limit), "a long, b long, key long")

    found = linked(prints.mapInArrow(spread, "key long, print long"), BLOCK).checkpoint()
    large = found.filter("key IS NOT NULL").select("key", F.col("a").alias("print"))
    blocks = large.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).alias("n"))
    block = F.pmod(F.xxhash64("print"), F.col("n"))
    pairs = large.join(blocks, "key").withColumn("x", block).withColumn("y", F.explode(F.expr("sequence(0L, n - 1)"))).filter("x <> y")
    grouped = pairs.select(F.xxhash64("key", F.least("x", "y"), F.greatest("x", "y")).alias("key"), "print")
    links = found.filter("key IS NULL").select("a", "b")
    return links if large.isEmpty() else links.union(linked(grouped, None).select("a", "b"))


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 4, splits: int = 16) -> DataFrame:
    """(id, fingerprint, component_id) per row: the smallest id that it reaches over near fingerprints.

    Equal fingerprints link as near ones do, those of texts without words included. Repeated ids
    keep their rows; rows without an id are grouped too, and their component is null only if no
    member has an id.
    """
    shared_dir(df.sparkSession)
    prints = add_fingerprints(df.select(id_col, text_col), text_col, "fingerprint", size).select(id_col, "fingerprint").checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min(id_col).alias("_first"), F.count("*").alias("_n"))
    components = connected_components(near_links(distinct.select("fingerprint")))
    groups = distinct.join(components, distinct["fingerprint"] == components["node"], "left").withColumn(
        "_root", F.coalesce("component", "fingerprint")
    )
    # Only fingerprints with copies or links need a lookup; the copies of one are spread over several keys.
    groups = groups.filter("_n > 1 OR component IS NOT NULL")
    first = groups.groupBy("_root").agg(F.min("_first").alias("component_id"))
    lookup = groups.join(first, "_root").select(
        "fingerprint", "component_id", F.explode(F.expr(f"sequence(0L, {splits - 1}L)")).alias("_split")
    )
    return (
        prints.withColumn("_split", F.pmod(F.xxhash64(id_col), F.lit(splits)))
        .join(lookup, ["fingerprint", "_split"], "left")
        .select(id_col, "fingerprint", F.coalesce("component_id", id_col).alias("component_id"))
    )


def keep_first(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``df`` that are the first, by id, of their near-duplicate group.

    Rows without an id can't be told apart and are kept.
    """
    groups = near_duplicates(df, id_col, text_col).filter(~F.col("component_id").eqNullSafe(F.col(id_col)))
    return df.join(groups.select(id_col), id_col, "left_anti")
