"""Encoding texts piece by piece, with the ids of frequent pieces kept.

Byte-level tokenizers of this kind split texts into runs of letters, of digits, of other characters
and of white space, where a space before a run belongs to it, and never merge across runs. A
piece ends only where such a run certainly ends, so the ids of a text are those of its pieces in a row.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

#: The characters with Unicode's White_Space property.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
PLAIN = f" ?(?:[{LETTERS}]++|[0-9]++)"
PIECES = re.compile(
    f"{PLAIN}(?![^\\x00-\\x7f{WHITE}])"  # a word or number, unless a letter of another script may follow
    f"|[{WHITE}]+(?![^{WHITE}])"  # white space but for the last character before a run
    f"|[^\\S ](?=[^{WHITE}])"  # that last character, if it isn't a space
    f"|[{WHITE}]?[^{WHITE}]+"
)
PLAIN_PIECE = re.compile(PLAIN)


#: Bytes that a kept piece takes besides its characters, about.
PIECE_BYTES = 200
PART = 2_000_000


class PieceEncoder:
    """``encode_pieces`` turns a list of pieces into their ids as little-endian unsigned 32-bit integers.

    ``special`` tokens are pieces of their own, and the text before and behind each is cut for itself, as
    the libraries do. Pieces are kept by use, in two generations of up to ``limit`` bytes: one that is seen again
    moves to the younger, and the older is dropped when that is full. So frequent pieces stay and
    rare ones go, however many texts there are.
    """

    def __init__(self, encode_pieces: Callable[[list[str]], list[bytes]], special: Iterable[str] = (), limit: int = 32 << 20):
        self.encode_pieces = encode_pieces
        self.special = set(special)
        self.special_at = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.limit, self.size = limit, 0
        self.recent: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def cut(self, text: str) -> list[str]:
        if not any(token in text for token in self.special):
            return PIECES.findall(text)
        parts = self.special_at.split(text)
        return [piece for part in parts for piece in ([part] if part in self.special else PIECES.findall(part))]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; pieces of about PART characters are in memory at a time, or those of one longer text."""
        encoded, part, size = [], [], 0
        for text in texts:
            part.append(text)
            size += len(text)
            if size >= PART:
                encoded += self.encode_part(part)
                part, size = [], 0
        return encoded + self.encode_part(part)

    def encode_part(self, texts: list[str]) -> list[bytes]:
        cut = [self.cut(text) for text in texts]
        recent, earlier = self.recent, self.earlier
        missing = set().union(*cut).difference(recent)
        again = missing & earlier.keys()
        recent.update((piece, earlier[piece]) for piece in again)
        unseen = list(missing - again)
        recent.update(zip(unseen, self.encode_pieces(unseen)))
        encoded = [b"".join(map(recent.__getitem__, pieces)) for pieces in cut]
        self.size += sum(len(piece) + len(recent[piece]) + PIECE_BYTES for piece in missing)
        if self.size > self.limit:
            self.earlier, self.recent, self.size = recent, {}, 0
        return encoded
