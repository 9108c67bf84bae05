"""Vocabularies of byte-level BPE tokenizers, read by Spark, and the cutting of texts before encoding."""

from __future__ import annotations

import base64
import re

import numpy as np
import tiktoken

#: The split pattern of the rank files: each match is encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A match never reaches over a space that a character other than white space follows.
SAFE_CUT = re.compile(r" (?=\S)")
OTHER_SPACE = re.compile(r" (?!\S)")
#: A run of white space that is too long for the library's pattern search.
LONG_GAP = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file, whose lines hold base64 bytes and an id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def pieces(text: str) -> list[str]:
    """Cut a text into parts that encode independently; all but the first lack their leading space."""
    return SAFE_CUT.split(text) if OTHER_SPACE.search(text) else text.split(" ")


class Encoder(dict):
    """Ids of pieces as little-endian unsigned 32-bit integers, each made once and kept up to a number of pieces."""

    def __init__(self, ranks: dict[bytes, int], most: int = 400_000):
        super().__init__()
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.most = most

    def encode(self, text: str) -> bytes:
        ids, at = [], 0
        for gap in LONG_GAP.finditer(text):
            # The pattern matches a run whole, but leaves its last character to the text that follows.
            end = gap.end() - (gap.end() < len(text))
            ids += self.encoding.encode_ordinary(text[at : gap.start()]) + self.encoding._encode_single_piece(text[gap.start() : end])
            at = end
        return np.asarray(ids + self.encoding.encode_ordinary(text[at:]), "<u4").tobytes()

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        self[piece] = ids = self.encode(" " + piece)
        return ids

    def encode_text(self, text: str) -> bytes:
        first, *rest = pieces(text)
        return self.encode(first) + b"".join(map(self.__getitem__, rest))
