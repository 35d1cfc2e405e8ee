import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.ipc as ipc
import pytest
from tokenizers import Tokenizer

from memberlens.llm.token_files import SequenceFile, SequenceWriter, read_documents, write_sequences
from memberlens.session import job_dir

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_documents_come_back_in_order(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")).select("doc_id", "text")
    odd = spark.createDataFrame([(-1, None), (-2, "  <|endoftext|>\n\n\nx"), (10**9, "")], table.schema)
    docs = table.union(odd).repartition(5)
    path = job_dir(spark, "tokens-test")
    write_sequences(docs, path, PATH, end_id=2, length=64)
    got = {r.doc_id: r for r in read_documents(spark, path).collect()}
    library, start, stream = Tokenizer.from_file(PATH), 0, []
    for r in sorted(docs.collect()):
        ids = library.encode(r.text or "", add_special_tokens=False).ids + [2]
        want = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        assert (got[r.doc_id].start, got[r.doc_id].n_tokens, got[r.doc_id].ids_crc32) == want
        start += len(ids)
        stream += ids
    folder = path.removeprefix("file:")
    stored = []
    for name in sorted(f for f in os.listdir(folder) if f.endswith(".arrow")):
        table = ipc.open_file(os.path.join(folder, name)).read_all()
        ids, mask = (table.column(c).combine_chunks().flatten().to_numpy(zero_copy_only=False) for c in ("ids", "mask"))
        file = SequenceFile(os.path.join(folder, name))
        last = len(ids) // 64 - 1
        assert file.sequence(0).tolist() == ids[:64].tolist()
        assert file.mask(last).tolist() == mask[64 * last :].tolist()
        stored += ids[mask].tolist()
    assert stored == stream


def test_empty_table(spark):
    path = job_dir(spark, "tokens-test")
    write_sequences(spark.createDataFrame([], "doc_id long, text string"), path, PATH, end_id=2)
    assert read_documents(spark, path).collect() == []


def test_ids_too_large_for_16_bits_are_an_error():
    with pytest.raises(ValueError):
        SequenceWriter(pa.BufferOutputStream(), 8, wide=False).add(np.array([70_000], "<u4"))
