"""Byte-pair encoding and decoding with a ready vocabulary, by speculation and verification.

Greedy longest match proposes tokens for every word. A proposal equals the result of merging if
no merge would ever cross the border of two neighbouring tokens; that is checked for all
neighbours of a batch at once with numpy. Only the words that fail are merged pair by pair.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from array import array
from functools import lru_cache
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from memberlens.llm.pieces import PLAIN_PIECE, PieceEncoder
from memberlens.llm.rows import add_columns

NEVER = np.iinfo(np.int64).max


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairEncoder:
    """Encodes and decodes as the ``tokenizers`` library does with the same byte-level BPE file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab = spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_words = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
        self.special = special
        self.special_at = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None

        letters = byte_letters()
        size = max([*vocab.values(), *special.values()]) + 1
        self.left, self.right = np.full(size, -1), np.full(size, -1)
        self.formed = np.full(size, -1)  # rank of the merge that forms a token; -1 for single bytes
        self.merge: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (a, b) in enumerate(merges):
            pair, token = (vocab[a], vocab[b]), vocab[a + b]
            self.merge[pair] = (rank, token)
            self.left[token], self.right[token], self.formed[token] = *pair, rank
        keys = np.array([a << 32 | b for a, b in self.merge], dtype=np.int64)
        order = np.argsort(keys)
        self.pair_keys = keys[order]
        self.pair_ranks = np.arange(len(keys))[order]

        self.letter_of = {b: letter for letter, b in letters.items()}
        self.tokens = {letter: vocab[letter] for letter in letters}
        self.tokens |= {a + b: vocab[a + b] for a, b in self._stable(vocab, merges)}
        self.longest = max(map(len, self.tokens))
        self.bytes_of = [b""] * size
        for text, token in vocab.items():
            self.bytes_of[token] = bytes(letters[c] for c in text) if all(c in letters for c in text) else text.encode()
        for text, token in special.items():
            self.bytes_of[token] = text.encode()

    def _stable(self, vocab: dict[str, int], merges: list[list[str]]) -> list[list[str]]:
        """The merges whose token is what merging makes of that token's own text."""
        a = np.array([vocab[x] for x, _ in merges], dtype=np.int64)
        b = np.array([vocab[y] for _, y in merges], dtype=np.int64)
        crossed = self.crosses(a, b, np.arange(len(merges)))
        stable = {token: True for token in range(len(self.left)) if self.formed[token] < 0}
        for i, (x, y) in enumerate(merges):
            stable[vocab[x + y]] = bool(stable[a[i]] and stable[b[i]] and not crossed[i])
        return [m for m in merges if stable[vocab[m[0] + m[1]]]]

    def rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair; NEVER if the vocabulary has none."""
        if not len(self.pair_keys):
            return np.full(len(a), NEVER)
        key = a << 32 | b
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], NEVER)

    def crosses(self, a: np.ndarray, b: np.ndarray, used: np.ndarray | None = None) -> np.ndarray:
        """Whether merging the text of tokens a and b would join parts of both before either is whole.

        Goes back in time: of the two parts that touch at the border, the one formed last is taken
        apart again. A pair merges if its rank comes before the merges that used up its two parts;
        of equal ranks, the leftmost goes first. ``used`` is the rank that uses a and b themselves.
        """
        crossed = np.zeros(len(a), dtype=bool)
        rows, x, y = np.arange(len(a)), a.astype(np.int64), b.astype(np.int64)
        x_used = np.full(len(a), NEVER) if used is None else used.astype(np.int64)
        y_used = x_used if used is None else x_used - 1  # the pair's own merge isn't a crossing
        while len(rows):
            rank = self.rank(x, y)
            hit = (rank != NEVER) & (rank < x_used) & (rank <= y_used)
            crossed[rows[hit]] = True
            x_formed, y_formed = self.formed[x], self.formed[y]
            go = ~hit & ((x_formed >= 0) | (y_formed >= 0))
            rows, x, y, x_used, y_used, x_formed, y_formed = (
                v[go] for v in (rows, x, y, x_used, y_used, x_formed, y_formed)
            )
            split_x = x_formed > y_formed
            x, x_used = np.where(split_x, self.right[x], x), np.where(split_x, x_formed, x_used)
            y, y_used = np.where(split_x, y, self.left[y]), np.where(split_x, y_used, y_formed)
        return crossed

    def propose(self, word: str) -> list[int]:
        """Greedy longest match."""
        out, start, end, known = [], 0, len(word), self.tokens.get
        while start < end:
            stop = min(end, start + self.longest)
            while (token := known(word[start:stop])) is None:
                stop -= 1
            out.append(token)
            start = stop
        return out

    def merge_exactly(self, word: str) -> list[int]:
        """Merge pair by pair: lowest rank first, leftmost of equal ranks."""
        ids = [self.tokens[c] for c in word]
        return self.merge_short(ids) if len(ids) <= 100 else self.merge_long(ids)

    def merge_short(self, ids: list[int]) -> list[int]:
        """Looks through all pairs each time, which is quickest for a few."""
        merge, none = self.merge.get, (NEVER, -1)
        found = [merge(pair, none) for pair in zip(ids, ids[1:])]
        while found and (best := min(found))[0] != NEVER:
            i = found.index(best)
            ids[i : i + 2] = [best[1]]
            del found[i]
            if i:
                found[i - 1] = merge((ids[i - 1], ids[i]), none)
            if i < len(found):
                found[i] = merge((ids[i], ids[i + 1]), none)
        return ids

    def merge_long(self, ids: list[int]) -> list[int]:
        """Keeps the pairs in a heap, so that time stays near linear."""
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        queue = [(*self.merge[p], i, *p) for i, p in enumerate(zip(ids, ids[1:])) if p in self.merge]
        queue = [(rank, i, token, a, b) for rank, token, i, a, b in queue]
        heapq.heapify(queue)
        while queue:
            _, i, token, a, b = heapq.heappop(queue)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = token, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < len(ids) and (pair := (ids[k], ids[after[k]])) in self.merge:
                    rank, made = self.merge[pair]
                    heapq.heappush(queue, (rank, k, made, *pair))
        return [token for token in ids if token >= 0]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of words written in byte letters."""
        proposed = [self.propose(word) for word in words]
        lengths = np.fromiter(map(len, proposed), dtype=np.int64, count=len(words))
        flat = np.fromiter(chain.from_iterable(proposed), dtype=np.int64, count=int(lengths.sum()))
        word_of = np.repeat(np.arange(len(words)), lengths)
        inside = np.flatnonzero(word_of[1:] == word_of[:-1])
        for i in set(word_of[inside[self.crosses(flat[inside], flat[inside + 1])]].tolist()):
            proposed[i] = self.merge_exactly(words[i])
        return proposed

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece as little-endian unsigned 32-bit integers."""
        parts: list[list[str | int]] = []
        for piece in pieces:
            if PLAIN_PIECE.fullmatch(piece):  # one word
                parts.append([piece.encode().decode("latin-1").translate(self.letter_of)])
                continue
            own: list[str | int] = []
            for text in self.special_at.split(piece) if self.special_at else [piece]:
                if text in self.special:
                    own.append(self.special[text])
                elif text:
                    own.extend(word for word, _ in self.split_words(text))
            parts.append(own)
        words = list({x for own in parts for x in own if isinstance(x, str)})
        ids = dict(zip(words, self.encode_words(words)))
        return [
            array("I", ids[own[0]] if len(own) == 1 and isinstance(own[0], str) else [
                token for x in own for token in (ids[x] if isinstance(x, str) else (x,))
            ]).tobytes()
            for own in parts
        ]

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that aren't UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder(path: str) -> tuple[BytePairEncoder, PieceEncoder]:
    """The vocabulary at ``path``, loaded once per Python worker, with the pieces it has seen."""
    bpe = BytePairEncoder(path)
    return bpe, PieceEncoder(bpe.encode_pieces, bpe.special)


def encode_documents(df: DataFrame, tokenizer_path: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``df`` with the token ids of each whole text as an array of integers.

    A null or empty text has no ids. Rows are handled one by one: repeated rows get equal ids, an
    empty table stays empty, and a column already called ``ids_col`` is replaced.
    """

    def start():
        pieces = encoder(tokenizer_path)[1]
        return lambda texts: [[np.frombuffer(ids, "<u4").astype(np.int32) for ids in pieces.encode(texts)]]

    return add_columns(df, text_col, [T.StructField(ids_col, T.ArrayType(T.IntegerType()))], start)


def decode_documents(df: DataFrame, tokenizer_path: str, ids_col: str = "token_ids", text_col: str = "text") -> DataFrame:
    """``df`` with the text of each array of token ids; null ids give an empty text."""

    def start():
        bpe = encoder(tokenizer_path)[0]
        return lambda rows: [[bpe.decode(np.array(ids or [], dtype="<u4").tobytes()) for ids in rows]]

    return add_columns(df, ids_col, [T.StructField(text_col, T.StringType())], start)


def encoding_digests(df: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """``df`` with n_tokens, ids_sha256 and decoded_sha256 of each whole text.

    Encodes and decodes in one pass and keeps only digests, to compare encoders or to find
    texts that changed without storing their ids. A null text counts as an empty one.
    """
    fields = [
        T.StructField("n_tokens", T.LongType()),
        T.StructField("ids_sha256", T.StringType()),
        T.StructField("decoded_sha256", T.StringType()),
    ]

    def start():
        bpe, pieces = encoder(tokenizer_path)

        def compute(texts: list[str]) -> list[list]:
            encoded = pieces.encode(texts)
            return [
                [len(ids) // 4 for ids in encoded],
                [hashlib.sha256(ids).hexdigest() for ids in encoded],
                [hashlib.sha256(bpe.decode(ids).encode()).hexdigest() for ids in encoded],
            ]

        return compute

    return add_columns(df, text_col, fields, start)
