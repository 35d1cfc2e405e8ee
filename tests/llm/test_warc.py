import base64
import hashlib
import os

from pyspark.sql.datasource import EqualTo, GreaterThan

from memberlens.llm.warc import WarcSource, archive_pages, mark_revisits, read_pages, register
from memberlens.session import job_dir


def test_pages_come_back_whole(spark):
    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "pages.parquet")).select("page_id", "url", "html")
    odd = spark.createDataFrame([(-1, None, None), (-2, "u\r\nX: y", ""), (-3, "u", "WARC/1.0\r\n\r\n"), (-4, "u", "WARC/1.0\r\n\r\n")], pages.schema)
    rows = pages.union(odd)
    path = job_dir(spark, "warc-test")
    archive_pages(rows, path, "page_id", "url", "html")
    want, first = {r.page_id: (r.html or "").encode() for r in rows.collect()}, {}
    for i in sorted(want):
        first.setdefault(want[i], i)
    got = read_pages(spark, path, payload=True).collect()
    assert len(got) == rows.count()
    for r in got:
        payload = want[r.page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        revisits = first[payload] != r.page_id
        assert (r.record_type, r.refers_to) == (("revisit", first[payload]) if revisits else ("response", None))
        assert r.payload == (None if revisits else payload)


def test_header_predicates_are_pushed_down(spark):
    path = job_dir(spark, "warc-test")
    archive_pages(spark.createDataFrame([(i, f"http://h{i % 2}/", "x") for i in range(6)], "p int, u string, h string"), path, "p", "u", "h")
    register(spark)
    found = spark.read.format("warc").load(path).filter("record_type = 'revisit' AND target_uri LIKE 'http://h1%'")
    reader = WarcSource({"path": path}).reader(found.schema)
    other = GreaterThan(("payload_bytes",), 3)
    assert list(reader.pushFilters([EqualTo(("record_type",), "revisit"), other])) == [other]
    assert sorted(r.record_id for r in found.collect()) == ["urn:page:1", "urn:page:3", "urn:page:5"]


def test_small_payloads_and_empty_tables(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "bcd"), (4, "bcd"), (None, "bcd")], "id int, x string")
    assert {(r.id, r.first_id) for r in mark_revisits(df, "id", "x", 2).collect()} == {(1, None), (2, None), (3, None), (4, 3), (None, 3)}
    path = job_dir(spark, "warc-test")
    archive_pages(df.limit(0), path, "id", "x", "x")
    assert read_pages(spark, path).collect() == []
