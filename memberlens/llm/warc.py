"""WARC archives as a Spark data source.

Reading plans one partition per group of files. Headers are parsed first: records that fail the
predicates on type and headers, and all payloads unless they are asked for, are skipped without
being decoded. Writing stores one record per row; equal payloads can be stored once and revisited.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, StringStartsWith,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import to_arrow_schema

from memberlens.llm.files import locate
from memberlens.llm.rows import bound_batches

#: Columns whose values come from these headers.
HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload_bytes long"
BATCH_BYTES = 8 << 20


def digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@dataclass
class Files(InputPartition):
    paths: list[str]


@dataclass
class Written(WriterCommitMessage):
    part: str
    name: str


class WarcSource(DataSource):
    """``format("warc")``; options: ``payload`` (true adds that column), ``partitionBytes``, ``compression`` (gzip or none)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA + ", payload binary" * (self.options.get("payload", "false").lower() == "true")

    def reader(self, schema) -> WarcReader:
        return WarcReader(dict(self.options), to_arrow_schema(schema))

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(dict(self.options))


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str], schema: pa.Schema):
        self.path = options["path"]
        self.size = int(options.get("partitionbytes", options.get("partitionBytes", 64 << 20)))
        self.schema = schema
        self.filters: list[tuple[str, type, object]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Takes equality, membership and prefix tests on header columns; hands back the rest."""
        for f in filters:
            if isinstance(f, (EqualTo, In, StringStartsWith)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                self.filters.append((f.attribute[0], type(f), f.value))
            else:
                yield f

    def wanted(self, row: dict[str, str | None]) -> bool:
        tests = {EqualTo: lambda x, v: x == v, In: lambda x, v: x in v, StringStartsWith: lambda x, v: x.startswith(v)}
        return all(row[name] is not None and tests[kind](row[name], value) for name, kind, value in self.filters)

    def partitions(self) -> list[Files]:
        store, path = locate(self.path)
        info = store.get_file_info(path)
        found = [info] if info.is_file else store.get_file_info(fs.FileSelector(path, recursive=True))
        groups, room = [Files([])], self.size
        for f in sorted((f for f in found if f.path.endswith((".warc", ".warc.gz"))), key=lambda f: f.path):
            if groups[-1].paths and f.size > room:
                groups.append(Files([]))
                room = self.size
            groups[-1].paths.append(f.path)
            room -= f.size
        return groups

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, _ = locate(self.path)
        rows, size = [], 0
        for path in partition.paths:
            with store.open_input_file(path) as raw:
                stream = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw
                for row in self.records(io.BufferedReader(stream, 1 << 20)):
                    rows.append(row)
                    size += 500 + len(row.get("payload") or b"")
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, self.schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def records(self, f: io.BufferedReader) -> Iterator[dict]:
        while line := f.readline():
            if not line.startswith(b"WARC/"):
                continue  # the empty lines after a record
            headers = read_headers(f)[0]
            left = int(headers.get("content-length", 0))
            row = {name: headers.get(header) for name, header in HEADERS.items()}
            for name in ("record_id", "refers_to"):
                row[name] = row[name] and row[name].strip("<>")
            row["payload_digest"] = row["payload_digest"] and row["payload_digest"].rpartition(":")[2]
            if self.wanted(row):
                http: dict[str, str] = {}
                if headers.get("content-type", "").startswith("application/http") and left:
                    f.readline()
                    http, used = read_headers(f)
                    left -= used + len(b"HTTP/1.1 200 OK\r\n")
                revisit = row["record_type"] == "revisit"
                row["payload_bytes"] = int(http.get("content-length", 0)) if revisit else left
                if "payload" in self.schema.names:
                    row["payload"] = None if revisit else f.read(left)
                    left = 0
                yield row
            f.seek(left, io.SEEK_CUR)


def read_headers(f: io.BufferedReader) -> tuple[dict[str, str], int]:
    """Headers with lower-case names up to the empty line, and the bytes they take."""
    headers, used = {}, 0
    while line := f.readline():
        used += len(line)
        if not line.strip():
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    return headers, used


class WarcWriter(DataSourceArrowWriter):
    """Writes rows of record_id, target_uri, refers_to and payload; one archive per task.

    A row that refers to another record becomes a revisit, which has the digest and length of
    its payload but not the payload. Archives get their final names when all tasks have ended.
    """

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.zip = options.get("compression", "gzip") == "gzip"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, folder = locate(self.path)
        store.create_dir(folder, recursive=True)
        name = f"{uuid.uuid4().hex}.warc" + ".gz" * self.zip
        now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        part = f"{folder}/_{name}.part"
        with store.open_output_stream(part) as out:
            for batch in iterator:
                for row in batch.to_pylist():
                    record = warc_record(row, now)
                    out.write(gzip.compress(record, 1) if self.zip else record)
        return Written(part, f"{folder}/{name}")

    def commit(self, messages: list[Written | None]) -> None:
        store, _ = locate(self.path)
        for m in messages:
            if m is not None:
                store.move(m.part, m.name)

    def abort(self, messages: list[Written | None]) -> None:
        store, _ = locate(self.path)
        for m in messages:
            if m is not None:
                store.delete_file(m.part)


def warc_record(row: dict, now: str) -> bytes:
    payload = row["payload"] or b""
    payload = payload.encode() if isinstance(payload, str) else payload
    revisit = row.get("refers_to") is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<{row['record_id'] or uuid.uuid4().urn}>"),
        ("WARC-Date", now),
        ("WARC-Payload-Digest", f"sha1:{digest(payload)}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if row.get("target_uri"):
        headers.append(("WARC-Target-URI", " ".join(row["target_uri"].split())))
    if revisit:
        headers.append(("WARC-Refers-To", f"<{row['refers_to']}>"))
        headers.append(("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers).encode() + b"\r\n" + block + b"\r\n\r\n"


def mark_revisits(df: DataFrame, id_col: str, payload_col: str, min_bytes: int = 0, splits: int = 16) -> DataFrame:
    """``df`` with ``first_id``: the smallest id with the same payload, or null on that row itself.

    Payloads under ``min_bytes`` are never marked; a null payload counts as an empty one. The
    rows of one payload are spread over ``splits`` join keys, so that a payload that a third of
    all rows share doesn't meet in one task.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit("").cast("binary"))
    rows = df.drop("first_id").withColumns(
        {"_digest": F.when(F.length(payload) >= min_bytes, F.sha1(payload)), "_split": F.pmod(F.xxhash64(id_col), F.lit(splits))}
    )
    shared = (
        rows.groupBy("_digest")
        .agg(F.min(id_col).alias("first_id"), F.count("*").alias("_n"))
        .filter("_digest IS NOT NULL AND _n > 1")
        .select("_digest", "first_id", F.explode(F.expr(f"sequence(0L, {splits - 1}L)")).alias("_split"))
    )
    first = F.when(~F.col("first_id").eqNullSafe(F.col(id_col)), F.col("first_id"))
    return rows.join(shared, ["_digest", "_split"], "left").withColumn("first_id", first).drop("_digest", "_split")


def register(spark: SparkSession) -> None:
    """Make ``format("warc")`` known to the session, with filters pushed down to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def archive_pages(df: DataFrame, path: str, id_col: str, url_col: str, html_col: str, min_revisit_bytes: int = 0) -> None:
    """Write one record per page below ``path``; pages with the payload of a smaller id revisit it.

    Record ids are ``urn:page:<id>``. Null pages have an empty payload; an empty table leaves no record.
    """
    spark = df.sparkSession
    register(spark)
    bound_batches(spark)
    pages = df.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    urn = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    mark_revisits(pages, "id", "html", min_revisit_bytes).select(
        urn("id").alias("record_id"), F.col("url").alias("target_uri"), urn("first_id").alias("refers_to"),
        F.col("html").cast("binary").alias("payload"),
    ).write.format("warc").mode("append").save(path)


def read_pages(spark: SparkSession, path: str, payload: bool = False) -> DataFrame:
    """The records below ``path`` with the page ids of themselves and of those they revisit."""
    register(spark)
    records = spark.read.format("warc").option("payload", str(payload).lower()).load(path)
    page = lambda c: F.regexp_extract(c, "^urn:page:(-?[0-9]+)$", 1).try_cast("long")
    return records.withColumns({"page_id": page("record_id"), "refers_to": page("refers_to")})
