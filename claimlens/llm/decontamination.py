"""Benchmark decontamination with a distributed positional inverted index.

The training texts are indexed in segments of bounded size: for every term, the
sorted positions at which it stands.  Positions count through the whole segment with
a gap after each document, so no phrase crosses from one document into the next.  A
phrase is found by taking the positions of its rarest term, shifting them to the
phrase's first word, and intersecting them with the shifted positions of the next
rarest term, until all terms have been seen or nothing is left.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.common import LOWER, stored

WINDOW = 13
SEGMENT_WORDS = 1_000_000
QUERY_BYTES = 2 * 1024 * 1024  # benchmark text sent to the executors at a time; its windows take far more memory
# Everything but digits, letters and non-ASCII characters separates words.
WORD_BYTES = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in LOWER)
SCHEMA = pa.schema([("segment", pa.string()), ("term", pa.binary()), ("steps", pa.list_(pa.int32())),
                    ("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32()))])


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                segment_words: int = SEGMENT_WORDS) -> DataFrame:
    """The stored index of ``docs``.  Each segment has one row per term with the steps
    from one position to the next, and one row without a term that lists its documents
    (ids and numbers of words).  Null texts have no words."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, serial = TaskContext.get().partitionId(), 0
        ids, sizes, terms, at, total = [], [], [], [], 0
        number = defaultdict(count().__next__)

        def segment() -> pa.RecordBatch:
            codes = np.concatenate(terms) if terms else np.empty(0, np.int32)
            place = np.concatenate(at) if at else np.empty(0, np.int32)
            order = np.argsort(codes, kind="stable")
            ends = np.cumsum(np.bincount(codes, minlength=len(number))) if len(number) else np.empty(0, np.int64)
            starts = np.concatenate([[0], ends]).astype(np.int32)
            place = place[order]
            steps = np.diff(place, prepend=np.int32(0)).astype(np.int32)
            steps[starts[:-1]] = place[starts[:-1]]
            n = len(number)
            lists = pa.ListArray.from_arrays(pa.array(np.append(starts, starts[-1])), pa.array(steps))
            none = [None] * n
            return pa.RecordBatch.from_arrays([
                pa.array([f"{part}-{serial}"] * (n + 1)), pa.array([*number, None], pa.binary()), lists,
                pa.array([*none, ids], pa.list_(pa.int64())), pa.array([*none, sizes], pa.list_(pa.int32()))], schema=SCHEMA)

        for b in batches:
            for i, t in zip(b.column(0).to_pylist(), b.column(1), strict=True):
                w = words(t.as_py())
                ids.append(i)
                sizes.append(len(w))
                terms.append(np.fromiter(map(number.__getitem__, w), np.int32, len(w)))
                at.append(np.arange(total, total + len(w), dtype=np.int32))
                total += len(w) + 1
                if total >= segment_words:
                    yield segment()
                    serial += 1
                    ids, sizes, terms, at, total = [], [], [], [], 0
                    number = defaultdict(count().__next__)
        if ids:
            yield segment()

    rows = docs.select(F.col(id_col).cast("bigint"), text_col).mapInArrow(
        index, "segment string, term binary, steps array<int>, ids array<bigint>, sizes array<int>")
    return stored(rows, "positional-index")


def phrase_starts(postings: dict[bytes, np.ndarray], phrase: tuple[bytes, ...]) -> np.ndarray:
    """Positions at which ``phrase`` begins, from its rarest term to its most frequent."""
    lists = [postings.get(w) for w in phrase]
    if any(x is None for x in lists):
        return np.empty(0, np.int32)
    order = sorted(range(len(phrase)), key=lambda i: len(lists[i]))
    starts = lists[order[0]] - order[0]
    for i in order[1:]:
        at = np.searchsorted(lists[i], starts + i)
        starts = starts[lists[i][np.minimum(at, len(lists[i]) - 1)] == starts + i]
        if not len(starts):
            break
    return starts


def near_starts(postings: dict[bytes, np.ndarray], phrase: tuple[bytes, ...], slack: int) -> np.ndarray:
    """Positions of the phrase's rarest term that have every other term of the phrase, in
    any order, at most len(phrase) - 1 + ``slack`` words away."""
    lists = [postings.get(w) for w in set(phrase)]
    if any(x is None for x in lists):
        return np.empty(0, np.int32)
    rarest, *others = sorted(lists, key=len)
    reach = len(phrase) - 1 + slack
    for x in others:
        rarest = rarest[np.searchsorted(x, rarest + reach, "right") > np.searchsorted(x, rarest - reach)]
    return rarest


def find_passages(index: DataFrame, items: DataFrame, item_col: str = "item_id", text_col: str = "text",
                  window: int = WINDOW, slack: int | None = None, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """One row per indexed document: doc_id, n_words, spans (merged word ranges covered by
    an item's window of ``window`` words) and items (ids of the items found there).

    An item of fewer words is one window; an item without words is never found.  With
    ``slack``, terms need only stand close together (``near_starts``), and a span
    is the rarest term alone.  Items are sent to the executors in blocks of bounded size.
    """
    size = items.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = -(-size // query_bytes) or 1
    items = items.select(F.col(item_col).cast("bigint"), text_col)
    results = []
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64(*items.columns), F.lit(blocks)) == k) if blocks > 1 else items
        phrases = defaultdict(set)
        for i, text in part.toLocalIterator():
            w = words(text)
            for a in range(max(1, len(w) - window + 1) if w else 0):
                phrases[tuple(w[a:a + window])].add(i)
        results.append(_search(index, phrases, slack))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    if blocks > 1:
        found = found.groupBy("segment", "row", "doc_id", "n_words").agg(
            F.flatten(F.collect_list("spans")).alias("spans"), F.flatten(F.collect_list("items")).alias("items"))
    return found.select("doc_id", "n_words", F.array_sort("spans").alias("spans"), F.array_distinct("items").alias("items"))


def _search(index: DataFrame, phrases: dict[tuple[bytes, ...], set], slack: int | None) -> DataFrame:
    sent = index.sparkSession.sparkContext.broadcast(dict(phrases))
    terms = sorted({w for p in phrases for w in p})
    vocabulary = index.sparkSession.createDataFrame(pa.table({"term": pa.array(terms, pa.binary())}))
    used = index.where("term is null").unionByName(index.join(F.broadcast(vocabulary), "term", "left_semi"))
    schema = pa.schema([("segment", pa.string()), ("row", pa.int32()), ("doc_id", pa.int64()), ("n_words", pa.int32()),
                        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                        ("items", pa.list_(pa.int64()))])

    def search(segment: pa.Table) -> pa.Table:
        segment = segment.combine_chunks()
        postings, ids, sizes = {}, [], []
        for term, steps, i, n in zip(*(segment.column(c) for c in ("term", "steps", "ids", "sizes")), strict=True):
            if term.is_valid:
                postings[term.as_py()] = np.cumsum(steps.values.to_numpy(), dtype=np.int32)
            else:
                ids, sizes = i.as_py(), n.as_py()
        starts = np.concatenate([[0], np.cumsum(np.array(sizes) + 1)[:-1]])
        edges, items = defaultdict(list), defaultdict(set)
        for phrase, owners in sent.value.items():
            at = phrase_starts(postings, phrase) if slack is None else near_starts(postings, phrase, slack)
            if len(at):
                width = len(phrase) if slack is None else 1
                for p, d in zip(at.tolist(), (np.searchsorted(starts, at, "right") - 1).tolist(), strict=True):
                    edges[d].append((p, p + width))
                    items[d] |= owners
        spans = []
        for d in range(len(ids)):
            merged = []
            for a, b in sorted(edges.get(d, ())):
                if merged and a <= merged[-1]["end"] + starts[d]:
                    merged[-1]["end"] = max(merged[-1]["end"], int(b - starts[d]))
                else:
                    merged.append({"start": int(a - starts[d]), "end": int(b - starts[d])})
            spans.append(merged)
        return pa.table([[segment.column("segment")[0].as_py()] * len(ids), range(len(ids)), ids, sizes, spans,
                         [list(items.get(d, ())) for d in range(len(ids))]], schema=schema)

    return used.groupBy("segment").applyInArrow(
        search, "segment string, row int, doc_id bigint, n_words int, spans array<struct<start:int,end:int>>, "
                "items array<bigint>")


def find_contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       window: int = WINDOW, min_share: float = 0.05, **options) -> DataFrame:
    """Judge every row of ``docs`` against benchmark ``items`` (item_id, text): doc_id,
    n_words, n_hit (words inside an item's window), items, and contaminated: at least one
    word and ``min_share`` of all words are hit.  Null and empty texts are clean."""
    found = find_passages(build_index(docs, id_col, text_col), items, window=window, **options)
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda a, s: F.struct(
        (a.n + F.greatest(F.lit(0), s.end - F.greatest(s.start, a.end))).alias("n"),
        F.greatest(a.end, s.end).alias("end")), lambda a: a.n)
    judged = found.withColumn("n_hit", covered).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(min_share).cast("decimal(9,6)") * F.col("n_words")))
    return judged.select(F.col("doc_id").alias(id_col), "n_words", "n_hit", "items", "contaminated")
