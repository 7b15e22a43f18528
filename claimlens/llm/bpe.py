"""Byte-level BPE encoding and decoding as a tree reduction.

A long text is cut in halves down to pieces of bounded length.  Pieces are encoded
alone, and neighbours are joined: a window around the cut grows until it ends, on
both sides, where a word meets a following space.  No match of the split pattern
spans such a place, and no match before it depends on what follows, so tokens
outside the window are final and only the window is encoded again.  Joining is
associative; any order of joins gives the tokens of the whole text.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 32_768
SAFE_CUT = regex.compile(r"(?<=[A-Za-z0-9]) ")
CACHED_WORDS = 300_000


class Codec:
    """Encodes and decodes with the merge ranks of a ``.tiktoken`` file."""

    def __init__(self, rank_file: bytes, leaf_chars: int = LEAF_CHARS):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines()) if a}
        self.leaf_chars = max(2, leaf_chars)
        self.words = regex.compile(SPLIT_PATTERN).findall

    @cached_property
    def tokens(self) -> pa.Array:
        """Bytes of every token, needed to decode only."""
        tokens = {v: k for k, v in self.ranks.items()}
        return pa.array([tokens.get(i, b"") for i in range(max(tokens) + 1)], pa.binary())

    @cached_property
    def known(self) -> dict[str, list[int]]:
        """Tokens of words, remembered for the words seen lately; needed to encode only."""
        core = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={})

        class Known(dict):
            def __missing__(self, word: str) -> list[int]:
                ids = core._encode_single_piece(word.encode())
                if len(word) < 64:
                    if len(self) >= CACHED_WORDS:
                        self.clear()
                    self[word] = ids
                return ids

        return Known()

    def leaf(self, text: str) -> array:
        return array("i", chain.from_iterable(map(self.known.__getitem__, self.words(text))))

    def encode(self, text: str) -> array:
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, a: int, b: int) -> array:
        if b - a <= self.leaf_chars:
            return self.leaf(text[a:b])
        cut = (a + b) // 2
        return self.join(text, a, cut, b, self._encode(text, a, cut), self._encode(text, cut, b))

    def join(self, text: str, a: int, cut: int, b: int, left: array, right: array) -> array:
        """Tokens of text[a:b] from those of text[a:cut] and text[cut:b]."""
        width, start, end = 32, None, None
        while start is None or end is None:
            if start is None:
                low = max(a, cut - width)
                found = [m.start() for m in SAFE_CUT.finditer(text, low, cut)]
                start = found[-1] if found else a if low == a else None
            if end is None:
                high = min(b, cut + width)
                found = SAFE_CUT.search(text, cut + 1, high)
                end = found.start() if found else b if high == b else None
            width *= 2
        redone = len(self.leaf(text[start:cut])), len(self.leaf(text[cut:end]))
        return left[:len(left) - redone[0]] + self.leaf(text[start:end]) + right[redone[1]:]

    def decode(self, ids: pa.Array) -> bytes:
        if len(ids) == 0:
            return b""
        if len(ids) <= self.leaf_chars:
            return self.tokens.take(ids).buffers()[2].to_pybytes()  # the taken tokens lie one after another
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


def default_rank_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def codec_functions(spark: SparkSession, rank_path: str | None = None) -> tuple[Callable, Callable]:
    """Column functions ``encode(text) -> array<int>`` and ``decode(ids) -> binary``.

    ``rank_path`` defaults to byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR.  A null
    or empty text has no tokens, and no tokens decode to no bytes.
    """
    with open(rank_path or default_rank_path(), "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("array<int>")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(ranks.value)
        for batch in texts:
            sizes, flat = array("i", [0]), array("i")
            for t in batch:
                flat.extend(codec.encode(t.as_py() or ""))
                sizes.append(len(flat))
            yield pa.ListArray.from_arrays(pa.array(memoryview(sizes), pa.int32()), pa.array(memoryview(flat), pa.int32()))

    @F.arrow_udf("binary")
    def decode(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(ranks.value)
        for batch in ids:
            yield pa.array([codec.decode(x.values if x.is_valid else ()) for x in batch], pa.binary())

    return encode, decode
