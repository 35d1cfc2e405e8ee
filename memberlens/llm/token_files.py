"""Token ids in Arrow files of equal-length sequences.

Documents are encoded in ascending order of their ids and joined to one stream, each with an end
id behind it. Every task cuts its part of the stream into sequences of a fixed length and writes
them as fixed-size lists, with a mask that marks the ids before the padding of its last one.
Readers map a file into memory and reach any sequence or document without copying or scanning.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from memberlens.llm.files import locate, whole_file
from memberlens.llm.pieces import PieceEncoder
from memberlens.llm.rows import bound_batches

PER_BATCH = 256  # sequences
#: Bytes of frequent pieces that a worker keeps in either generation. With less, those of a varied corpus are encoded again and again.
PIECES_KEPT = 128 << 20


@lru_cache(maxsize=2)
def library_encoder(path: str) -> PieceEncoder:
    """The tokenizers library with the vocabulary at ``path``, loaded once per Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core already
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()

    def one_by_one(pieces: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes() for e in library.encode_batch_fast(pieces, add_special_tokens=False)]

    special = next(((i, t.content) for i, t in library.get_added_tokens_decoder().items() if t.special), None)

    def joined(pieces: list[str]) -> list[bytes]:
        """One call for many pieces, with a special token between them: the library starts anew behind it."""
        number, mark = special
        text = mark.join(pieces)
        ids = np.array(library.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")
        ends = np.flatnonzero(ids == number)
        if len(ends) != len(pieces) - 1:  # a piece has the special token itself
            return one_by_one(pieces)
        raw, bounds = ids.tobytes(), [0, *(4 * ends + 4).tolist(), 4 * len(ids) + 4]
        return [raw[a : b - 4] for a, b in zip(bounds, bounds[1:])]

    def encode(pieces: list[str]) -> list[bytes]:
        if special is None:
            return one_by_one(pieces)
        return [ids for at in range(0, len(pieces), 1000) for ids in joined(pieces[at : at + 1000])]

    return PieceEncoder(encode, [t.content for t in library.get_added_tokens_decoder().values()], PIECES_KEPT)


def sequence_schema(length: int, wide: bool) -> pa.Schema:
    ids = pa.uint32() if wide else pa.uint16()
    return pa.schema([("ids", pa.list_(ids, length)), ("mask", pa.list_(pa.bool_(), length))])


class SequenceWriter:
    """Cuts a stream of ids into sequences and writes them in batches of the same size."""

    def __init__(self, out: pa.NativeFile, length: int, wide: bool):
        self.schema = sequence_schema(length, wide)
        self.kind = np.dtype("<u4" if wide else "<u2")
        self.length, self.size = length, length * PER_BATCH
        self.file = pa.ipc.new_file(out, self.schema)
        self.waiting: list[np.ndarray] = []
        self.held = 0

    def add(self, ids: np.ndarray) -> None:
        if len(ids) and ids.max() > np.iinfo(self.kind).max:
            raise ValueError(f"id {ids.max()} needs wide=True")
        self.waiting.append(ids.astype(self.kind))
        self.held += len(ids)
        if self.held >= self.size:
            ids = np.concatenate(self.waiting)
            whole = len(ids) - len(ids) % self.size
            for at in range(0, whole, self.size):
                self.write(ids[at : at + self.size], self.size)
            self.waiting, self.held = [ids[whole:]], len(ids) - whole

    def write(self, ids: np.ndarray, used: int) -> None:
        mask = pa.array(np.arange(len(ids)) < used)
        lists = [pa.FixedSizeListArray.from_arrays(x, self.length) for x in (pa.array(ids), mask)]
        self.file.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))

    def close(self) -> None:
        if self.held:
            ids = np.concatenate(self.waiting)
            self.write(np.pad(ids, (0, -len(ids) % self.length)), len(ids))
        self.file.close()


def write_sequences(
    df: DataFrame, path: str, tokenizer_path: str, end_id: int, length: int = 2048, id_col: str = "doc_id",
    text_col: str = "text", wide: bool = False,
) -> None:
    """Encode ``df`` into sequence files below ``path`` with an index of its documents.

    ``wide`` stores 32-bit instead of 16-bit ids, for vocabularies of more than 65,536. Each
    task writes one file for its range of ids, and a repeated task replaces it. The index has
    a row per document: its id, file, first position there and number of ids. A null text has
    the end id alone; a null document id sorts first; documents that share an id stand in the order of
    their texts; an empty table leaves an empty index.
    """
    bound_batches(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next(batches, None)
        if batch is None:
            return
        encoder = library_encoder(tokenizer_path)
        name = f"sequences-{TaskContext.get().partitionId():06d}.arrow"
        end = np.array([end_id], dtype="<u4").tobytes()
        with whole_file(f"{path}/{name}") as out:
            writer, first = SequenceWriter(out, length, wide), 0
            while batch is not None:
                encoded = encoder.encode([text or "" for text in batch.column(1).to_pylist()])
                writer.add(np.frombuffer(end.join([*encoded, b""]), "<u4"))
                n = np.array([len(ids) // 4 + 1 for ids in encoded], dtype=np.int64)
                starts = first + np.cumsum(n) - n
                first += int(n.sum())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([name] * len(n)), pa.array(starts), pa.array(n)],
                    names=[id_col, "file", "first", "n_tokens"],
                )
                batch = next(batches, None)
            writer.close()

    docs = df.select(F.col(id_col), F.col(text_col))
    kind = docs.schema[0].dataType.simpleString()
    (
        docs.repartitionByRange(id_col)
        .sortWithinPartitions(id_col, text_col)
        .mapInArrow(run, f"`{id_col}` {kind}, file string, first long, n_tokens long")
        .write.parquet(f"{path}/index")
    )


class SequenceFile:
    """Random access to the ids of one file; only the batches in use are held."""

    def __init__(self, uri: str):
        store, path = locate(uri)
        local = store.type_name == "local"
        self.file = pa.ipc.open_file(pa.memory_map(path) if local else store.open_input_file(path))
        self.length = self.file.schema.field("ids").type.list_size
        self.at, self.batch = -1, None

    def sequence(self, i: int) -> np.ndarray:
        """The ids of sequence i, padding included, as a view on the file's memory."""
        return self.ids_of_batch(i // PER_BATCH)[i % PER_BATCH * self.length :][: self.length]

    def mask(self, i: int) -> np.ndarray:
        """Whether each id of sequence i belongs to a document rather than to the padding."""
        bits = self.file.get_batch(i // PER_BATCH).column("mask").flatten()
        return bits[i % PER_BATCH * self.length :][: self.length].to_numpy(zero_copy_only=False)

    def ids_of_batch(self, at: int) -> np.ndarray:
        if at != self.at:
            self.at, self.batch = at, self.file.get_batch(at).column("ids").flatten().to_numpy()
        return self.batch

    def ids(self, first: int, n: int) -> Iterator[np.ndarray]:
        """The n ids from position ``first``, in one view per batch."""
        size = PER_BATCH * self.length
        while n > 0:
            part = self.ids_of_batch(first // size)[first % size :][:n]
            yield part
            first, n = first + len(part), n - len(part)


def read_documents(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Per document: start (ids of all documents before it), n_tokens, and the CRC-32 of its stored ids.

    The checksum is that of the ids as little-endian unsigned 32-bit integers.
    """
    index = spark.read.parquet(f"{path}/index")
    kind = index.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            checks = []
            for wanted, first, n in zip(*(batch.column(c).to_pylist() for c in ("file", "first", "n_tokens"))):
                if wanted != name:
                    name, file = wanted, SequenceFile(f"{path}/{wanted}")
                crc = 0
                for part in file.ids(first, n):
                    crc = zlib.crc32(part.astype("<u4"), crc)
                checks.append(crc)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(checks, pa.int64())], names=[*batch.schema.names, "ids_crc32"])

    files = index.groupBy("file").agg(F.sum("n_tokens").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))  # a row per file
    offsets = files.select("file", F.coalesce(before, F.lit(0)).alias("_before"))
    found = index.mapInArrow(run, f"`{id_col}` {kind}, file string, first long, n_tokens long, ids_crc32 long")
    return found.join(offsets, "file").select(id_col, (F.col("_before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")
