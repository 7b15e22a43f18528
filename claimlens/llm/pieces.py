"""SentencePiece encoding by a table of last pieces.

BPE with merges by piece gives every prefix of a text one encoding, so each prefix has
one last piece.  An automaton lists the pieces that end at a place; the one that
belongs there is the one that stays apart from the last piece of the text before it when
those two are merged alone.  That test undoes the merges at their border, latest first, and
needs no other part of the text, so one pass fills the table in linear time, and the pieces
are read off backwards from the end.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space within pieces
REMEMBERED = 400_000  # words, and pairs of pieces, remembered at a time


STRANGER = (1 << 20) - 1  # number of any character that has no piece


class Memory(dict):
    """Results of ``work`` for the keys seen lately."""

    def __init__(self, work: Callable):
        self.work = work

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        self[key] = out = self.work(key)
        return out


class PieceCodec:
    """Encodes with a BPE ``.model`` file that has byte pieces and no user-defined symbols, and
    in which every piece ranks behind the two that it is merged from, as training leaves them."""

    def __init__(self, model: bytes):
        self.model = m = sentencepiece.SentencePieceProcessor(model_proto=model)
        normal = [i for i in range(m.vocab_size()) if not (m.is_unknown(i) or m.is_control(i) or m.is_byte(i) or m.is_unused(i))]
        self.number = {m.id_to_piece(i): i for i in normal}
        places = {score: n for n, score in enumerate(sorted({m.get_score(i) for i in normal}, reverse=True))}
        self.rank = {m.id_to_piece(i): places[m.get_score(i)] for i in normal}
        self.byte = [m.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.ends = ahocorasick.Automaton()
        for piece in self.number:
            self.ends.add_word(piece, (len(piece) - 1, self.number[piece]))
        self.ends.make_automaton()
        # No piece goes on behind a place that none of them spans: texts are cut there.
        spanned = any("\n" in p or re.search(f"[^{SPACE}]{SPACE}", p) for p in self.number)
        self.cut = re.compile("(?s).+" if spanned else f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+").findall
        self.piece = {i: p for p, i in self.number.items()} | {STRANGER: "\0"}
        self.apart = Memory(self.stays_apart)
        self.halves = Memory(self.last_merge)
        self.known = Memory(lambda word: self.ids(word).tobytes())  # half the size of an array

    def last_merge(self, piece: str) -> list[str]:
        """The two parts that ``piece`` is merged from at last; one part for a character, more for
        a piece that its own text doesn't merge into."""
        parts, rank, never = list(piece), self.rank.get, float("inf")
        ranks = [rank(a + b, never) for a, b in zip(parts, parts[1:], strict=False)]
        while len(ranks) > 1 and (best := min(ranks)) < never:
            k = ranks.index(best)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
            del ranks[k]
            if k:
                ranks[k - 1] = rank(parts[k - 1] + parts[k], never)
            if k < len(ranks):
                ranks[k] = rank(parts[k] + parts[k + 1], never)
        if len(parts) == 2 and any(len(p) > 1 and rank(p) > rank(piece) for p in parts):
            raise ValueError(f"piece {piece!r} ranks before a part of it")
        return parts

    def stays_apart(self, pair: int) -> bool:
        """Whether two pieces (their numbers in one) merge into themselves when they stand alone.

        Going back in time, the parts at the border must never have had a merge with each other
        that was due before the one that took them in.  Of equal merges the left one is due first."""
        left, right = self.piece[pair >> 20], self.piece[pair & STRANGER]
        rank, halves, never = self.rank, self.halves, float("inf")
        if len(halves[right]) > 2:
            return False
        due = never
        while rank.get(left + right, never) >= due:
            if len(left) > 1 and (len(right) == 1 or rank[left] > rank[right]):
                due, left = rank[left], halves[left][1]
            elif len(right) > 1:
                due, right = rank[right] + 1, halves[right][0]
            else:
                return True
        return False

    def last_pieces(self, text: str) -> list[int]:
        """For every length n, the last piece of the first n characters (the first entry is unused)."""
        last = [STRANGER] * (len(text) + 1)  # characters without a piece stand alone, and so does the start
        done, apart = -1, self.apart
        for end, (back, piece) in self.ends.iter(text):
            if end != done and apart[last[end - back] << 20 | piece]:
                last[end + 1], done = piece, end
        return last

    def ids(self, word: str) -> array:
        last, at, out = self.last_pieces(word), len(word), []
        while at:
            i = last[at]
            if i == STRANGER:
                at -= 1
                out += [self.byte[b] for b in reversed(word[at].encode())]
            else:
                out.append(i)
                at -= len(self.piece[i])
        out.reverse()
        return array("i", out)

    def encode(self, text: str) -> array:
        """Ids of ``text``, without an id for its end."""
        out = array("i")
        for word in self.cut(self.model.normalize(text)):
            if len(word) < 64:
                out.frombytes(self.known[word])
            else:
                out.extend(self.ids(word))
        return out


@lru_cache(1)
def codec_of(model: bytes) -> PieceCodec:
    """One codec for all tasks of a worker, which keeps what it remembers."""
    return PieceCodec(model)


@lru_cache(1)
def decoder_of(model: bytes) -> sentencepiece.SentencePieceProcessor:
    """Decoding needs neither the tables of a codec nor what it remembers."""
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def default_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_functions(spark: SparkSession, model_path: str | None = None) -> tuple[Callable, Callable]:
    """Column functions ``encode(text) -> array<int>``, which ends each text with the
    model's end id, and ``decode(ids) -> string``.

    ``model_path`` defaults to piece_bpe_32k.model in the folder TOKENIZER_DIR.  A null
    or empty text has the end id only, and null ids decode to an empty text.
    """
    with open(model_path or default_model_path(), "rb") as f:
        model = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("array<int>")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = codec_of(model.value)
        end = codec.model.eos_id()
        for batch in texts:
            sizes, flat = array("i", [0]), array("i")
            for t in batch:
                flat.extend(codec.encode(t.as_py() or ""))
                flat.append(end)
                sizes.append(len(flat))
            yield pa.ListArray.from_arrays(pa.array(memoryview(sizes), pa.int32()), pa.array(memoryview(flat), pa.int32()))

    @F.arrow_udf("string")
    def decode(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = decoder_of(model.value)
        for batch in ids:
            yield pa.array([processor.decode(x.values.to_pylist()) if x.is_valid and len(x) else "" for x in batch], pa.string())

    return encode, decode
