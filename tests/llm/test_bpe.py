import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from memberlens.llm.bpe import decode_documents, encode_documents, encoder, encoding_digests
from memberlens.llm.pieces import PieceEncoder
from memberlens.llm.token_files import library_encoder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LETTERS = "aaeehinorstt  '\n\t.,!0195-\x1c\x85 éßñ中文🙂́ ֋"
ODD = ["", " ", "  ", "\n\n\n a", "a" * 5000, "don't we'll I'D", "x <|endoftext|> y<|endoftext|>\n z", "   tail   ", "\t \t b", "== == ====", "0" * 999]


def made_up_texts(n=3000):
    rng = random.Random(5)
    return ODD + ["".join(rng.choice(LETTERS) for _ in range(rng.randrange(60))) for _ in range(n)]


def library_ids(texts):
    t = Tokenizer.from_file(PATH)
    return [e.ids for e in t.encode_batch(texts, add_special_tokens=False)]


def test_ids_and_text_equal_the_library():
    texts = made_up_texts()
    bpe, pieces = encoder(PATH)
    library = Tokenizer.from_file(PATH)
    for text, ids, want in zip(texts, pieces.encode(texts), library_ids(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == want, text
        assert bpe.decode(ids) == library.decode(want, skip_special_tokens=False)


def test_special_tokens_between_every_kind_of_white_space():
    gaps = ["", " ", "  ", "\n", "\n\n", "\t ", " \n", "\r\n", "\xa0", "\u2003 ", "\x1c"]
    mark = "<|endoftext|>"
    texts = [f"a{x}{mark}{y}b" for x in gaps for y in gaps] + [f"{x}{mark}{mark}{x}" for x in gaps] + ["<|endoftext", mark[1:] + mark]
    want = library_ids(texts)
    for pieces in (encoder(PATH)[1], library_encoder(PATH)):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in pieces.encode(texts)] == want


def test_frequent_pieces_stay_and_rare_ones_go():
    asked = []
    pieces = PieceEncoder(lambda new: asked.extend(new) or [p.encode() for p in new], limit=5000)
    for i in range(500):
        assert pieces.encode([f"the w{i}", ""]) == [f"the w{i}".encode(), b""]
    assert asked.count("the") == 1 and len(pieces.recent) + len(pieces.earlier) < 60


def test_ids_cut_inside_a_character_decode_as_the_library_does():
    bpe, _ = encoder(PATH)
    library = Tokenizer.from_file(PATH)
    rng = random.Random(1)
    for _ in range(300):
        ids = [rng.randrange(50257) for _ in range(8)]
        assert bpe.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids, skip_special_tokens=False)


def test_every_token_is_proposed_only_if_merging_makes_it():
    bpe, _ = encoder(PATH)
    for word, token in random.Random(2).sample(sorted(bpe.tokens.items()), 3000):
        assert bpe.merge_exactly(word) == bpe.merge_long([bpe.tokens[c] for c in word]) == [token]


def test_frames_keep_odd_rows(spark):
    rows = [(1, "To be", 7), (1, "To be", 7), (2, None, None), (None, "", 3)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_tokens long")
    encoded = encode_documents(df, PATH)
    back = decode_documents(encoded.drop("text"), PATH).collect()
    assert sorted((r.doc_id or 0, r.text) for r in back) == [(0, ""), (1, "To be"), (1, "To be"), (2, "")]
    got = {r.doc_id: r for r in encoding_digests(df, PATH).collect()}
    assert got[1].n_tokens == 2 and got[2].n_tokens == 0
    assert got[2].ids_sha256 == got[None].decoded_sha256 == hashlib.sha256(b"").hexdigest()
    assert encoding_digests(df.limit(0), PATH).collect() == []
