"""Near-duplicate detection with odd sketches.

A document is the set of its distinct word shingles.  Documents with equal sets are
collapsed first.  MinHash values in bands bring similar documents together: two
documents that agree on all values of a band share a bucket, and the bucket's
smallest document is the hub of the others.  The MinHash values are also folded into
an odd sketch, a bitmap that keeps the parity of how often each bit was hit; the
number of bits in which two sketches differ tells a high similarity precisely, so most
chance encounters end there.  What remains is decided on the full shingle sets.

First every document is compared with one of its hubs, then with those it is not joined with
yet.  That alone joins a large group of near copies by as many links as it has members.  Documents that no hub takes
in are then compared, tile by tile, with the others around the same hub, except where
both are joined already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.common import LOWER, light, stored
from claimlens.llm.components import components

BANDS, ROWS = 32, 5  # a pair at the threshold 0.8 misses every band with a chance of 3 in a million
SKETCH_BITS = 1024
SLACK = 0.15  # estimates this far below the threshold are still checked on the full sets
TILE_SHINGLES = 400_000  # shingles of the documents on each side of a tile
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, remembered for the words seen lately."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 200_000:
            self.clear()
        self[word] = h = xxhash.xxh3_64_intdigest(word)
        return h


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, size: int, known: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the ``size``-word shingles; fewer words are one shingle."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    n = max(1, len(h) - size + 1)
    out = np.full(n, min(size, len(h)), np.uint64)
    for k in range(min(size, len(h))):
        out = _mix(out + h[k:k + n])
    return np.unique(out)


def minhashes(s: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    out = np.full(len(seeds), np.iinfo(np.uint64).max, np.uint64)
    for a in range(0, len(s), 2048):
        x = s[a:a + 2048, None] * seeds
        out = np.minimum(out, (x ^ (x >> np.uint64(31))).min(axis=0))
    return out


def odd_sketch(values: np.ndarray) -> np.ndarray:
    """Parity bitmap of the MinHash values, each taken with its place."""
    at = _mix(values + np.arange(len(values), dtype=np.uint64)) % np.uint64(SKETCH_BITS)
    return np.packbits(np.bincount(at.astype(np.int64), minlength=SKETCH_BITS).astype(np.uint8) & 1)


def similarity(differing_bits: np.ndarray, samples: int = BANDS * ROWS) -> np.ndarray:
    """The similarity at which two odd sketches of ``samples`` values would differ in so
    many bits."""
    open_share = np.maximum(1 - 2 * np.asarray(differing_bits) / SKETCH_BITS, 1e-9)
    return 1 + SKETCH_BITS / (4 * samples) * np.log(open_share)


def signatures(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """id, n (shingles), whole (digest of the full set), keys (one per band) and sketch."""
    seeds = np.random.default_rng(7).integers(1, 2 ** 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    schema = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("whole", pa.binary()), ("keys", pa.list_(pa.int64())),
                        ("sketch", pa.binary())])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for b in batches:
            rows = []
            for i, t in zip(b.column(0).to_pylist(), b.column(1), strict=True):
                s = shingles(t.as_py(), shingle_words, known)
                if not len(s):
                    rows.append({"id": i, "n": 0})
                    continue
                m = minhashes(s, seeds)
                keys = [xxhash.xxh3_64_intdigest(band.tobytes(), seed=k) - 2 ** 63 for k, band in enumerate(m.reshape(BANDS, ROWS))]
                rows.append({"id": i, "n": len(s), "whole": xxhash.xxh3_128_digest(s.tobytes()), "keys": keys,
                             "sketch": odd_sketch(m).tobytes()})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return docs.select(F.col(id_col).cast("bigint"), text_col).mapInArrow(
        sign, "id bigint, n bigint, whole binary, keys array<bigint>, sketch binary")


def _full_sets(docs: DataFrame, ids: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """The full shingle sets of the documents in ``ids``."""
    schema = pa.schema([("id", pa.int64()), ("shingles", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for b in batches:
            for a in range(0, b.num_rows, 500):
                part = b.slice(a, 500)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(
                    [shingles(t.as_py(), shingle_words, known).tobytes() for t in part.column(1)], pa.binary())], schema=schema)

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return stored(rows.join(light(stored(ids, "near-ids")), "id", "left_semi").mapInArrow(cut, "id bigint, shingles binary"), "shingle-sets")


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted sets."""
    if len(a) > len(b):
        a, b = b, a
    return int(np.count_nonzero(b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a))


def alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = overlap(a, b)
    return 100 * both >= percent * (len(a) + len(b) - both)


def find_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                     percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: its id, n_shingles, component_id and kept.

    Documents are linked when their shingle sets have a Jaccard similarity of at least
    ``percent`` hundredths.  component_id is the smallest id reachable over links, and
    the document that has it is kept.  Null, empty and blank texts have no shingles
    and are linked with nothing; so are rows with a null id.  Rows that repeat an id are
    linked through it, whatever their texts.
    """
    signed = stored(signatures(docs, id_col, text_col, shingle_words), "signatures")
    has_set = signed.where("n > 0 and id is not null")
    classes = stored(has_set.groupBy("whole").agg(F.min("id").alias("first")), "equal-sets")
    copies = has_set.join(classes, "whole").where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    firsts = stored(has_set.join(classes, "whole").where("id = first").select("id", "n", "keys", "sketch")
                    .dropDuplicates(["id"]), "distinct-sets")

    buckets = stored(firsts.select("id", F.explode("keys").alias("key")), "band-keys")
    hubs = stored(buckets.groupBy("key").agg(F.min("id").alias("hub"), F.count("*").alias("members"))
                  .where("members > 1").select("key", "hub"), "band-hubs")
    around = stored(buckets.join(hubs, "key").where("id <> hub").select("id", "hub").distinct(), "hub-members")
    near = around.select("id").unionByName(around.select(F.col("hub").alias("id"))).distinct()
    sets = _full_sets(docs, near, id_col, text_col, shingle_words)
    narrow = stored(firsts.join(near, "id", "left_semi").select("id", "n", "sketch"), "near-sketches")

    links = _links_with_hubs(around, narrow, sets, percent)
    joined = components(links)
    links = links.unionByName(_compare_around_hubs(around, joined, narrow, sets, percent)).unionByName(copies)
    found = stored(components(links), "near-components")
    out = signed.join(found.withColumnRenamed("component", "_c"), "id", "left")
    out = out.withColumn("component_id", F.coalesce("_c", "id"))
    return out.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id",
                      F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def _links_with_hubs(around: DataFrame, narrow: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b) for documents that are linked with one of their hubs.

    Sketches leave the likely pairs.  Each document is compared with the smallest of its
    likely hubs first; after that, only pairs whose ends are not joined yet are."""
    light_rows = narrow.select("id", "sketch")
    pairs = around.join(light_rows, "id").join(light_rows.select(F.col("id").alias("hub"), F.col("sketch").alias("hub_sketch")), "hub")

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x, y = (np.frombuffer(b"".join(b.column(c).to_pylist()), np.uint64).reshape(b.num_rows, -1) for c in (2, 3))
            likely = pa.array(similarity(np.bitwise_count(x ^ y).sum(axis=1)) >= percent / 100 - SLACK)
            yield pa.RecordBatch.from_arrays([b.column(0).filter(likely), b.column(1).filter(likely)], names=["id", "hub"])

    likely = stored(pairs.select("id", "hub", "sketch", "hub_sketch").mapInArrow(sift, "id bigint, hub bigint"), "likely-pairs")
    links = stored(_checked(likely.groupBy("id").agg(F.min("hub").alias("hub")), sets, percent), "first-links")
    joined = components(links)
    root = lambda c: joined.select(F.col("id").alias(c), F.col("component").alias(f"{c}_root"))
    apart = likely.join(root("id"), "id", "left").join(root("hub"), "hub", "left").where(
        F.coalesce("id_root", "id") != F.coalesce("hub_root", "hub"))
    return stored(links.unionByName(_checked(apart.select("id", "hub"), sets, percent)), "hub-links")


def _checked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (id, hub) whose full sets are alike, as links (a, b)."""
    hubs = sets.select(F.col("id").alias("hub"), F.col("shingles").alias("hub_shingles"))
    full = pairs.join(sets, "id").join(hubs, "hub").select("id", "hub", "shingles", "hub_shingles")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            linked = pa.array([alike(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64), percent)
                               for x, y in zip(b.column(2), b.column(3), strict=True)], pa.bool_())
            yield pa.RecordBatch.from_arrays([b.column(0).filter(linked), b.column(1).filter(linked)], names=["a", "b"])

    return full.mapInArrow(check, "a bigint, b bigint")


def _compare_around_hubs(around: DataFrame, joined: DataFrame, narrow: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links among the documents around one hub, where the hub did not take in all.

    Of each hub's documents, those of the hub's component are one side; the others are
    compared with them and with each other.  Both sides are dealt into tiles by a hash
    of the id, so a large group is spread over many tasks.
    """
    of = joined.withColumnRenamed("component", "c")
    members = around.join(of, "id", "left").select("hub", "id", F.coalesce("c", "id").alias("c"))
    hub_c = of.select(F.col("id").alias("hub"), F.col("c").alias("hub_c"))
    members = members.join(hub_c, "hub", "left").withColumn("outside", F.col("c") != F.coalesce("hub_c", "hub"))
    members = stored(members.join(narrow.select("id", "n"), "id").select("hub", "id", "c", "outside", "n"), "hub-sides")
    size = members.groupBy("hub").agg(F.sum(F.col("outside").cast("bigint")).alias("outsiders"), F.count("*").alias("all"),
                                      F.sum(F.when(F.col("outside"), F.col("n"))).alias("out_n"),
                                      F.sum("n").alias("all_n")).where("outsiders > 0 and all > 1")
    deals = stored(size.select("hub", F.ceil(F.col("out_n") / TILE_SHINGLES).cast("int").alias("p"),
                               F.ceil(F.col("all_n") / TILE_SHINGLES).cast("int").alias("q")), "hub-tiles")
    dealt = members.join(deals, "hub")
    own = dealt.where("outside").select("hub", "id", "c", F.pmod(F.xxhash64("id"), "p").cast("int").alias("i"),
                                        F.explode(F.sequence(F.lit(0), F.col("q") - 1)).alias("j"), F.lit(True).alias("own"))
    rest = dealt.select("hub", "id", "c", F.explode(F.sequence(F.lit(0), F.col("p") - 1)).alias("i"),
                        F.pmod(F.xxhash64("id"), "q").cast("int").alias("j"), F.lit(False).alias("own"))
    tiles = own.unionByName(rest).join(narrow.select("id", "sketch"), "id").join(sets, "id")
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def compare(tile: pa.Table) -> pa.Table:
        """Links that join components of the tile, at most one for each document in it."""
        ids, c = tile.column("id").to_numpy(), tile.column("c").to_numpy()
        own = np.flatnonzero(tile.column("own").to_numpy(zero_copy_only=False))
        rest = np.setdiff1d(np.arange(len(ids)), own)
        bits = np.frombuffer(b"".join(tile.column("sketch").to_pylist()), np.uint64).reshape(len(ids), -1)
        full = [np.frombuffer(x, np.uint64) for x in tile.column("shingles").to_pylist()]
        root = {x: x for x in set(c.tolist())}

        def find(x: int) -> int:
            while root[x] != x:
                root[x] = x = root[root[x]]
            return x

        links = []
        for i in own.tolist():
            guess = similarity(np.bitwise_count(bits[rest] ^ bits[i]).sum(axis=1))
            order = np.argsort(-guess)
            for j in rest[order[guess[order] >= percent / 100 - SLACK]].tolist():
                a, b = find(int(c[i])), find(int(c[j]))
                if a != b and alike(full[i], full[j], percent):
                    root[a] = b
                    links.append((int(ids[i]), int(ids[j])))
        return pa.table([[x[0] for x in links], [x[1] for x in links]], schema=schema)

    return tiles.select("hub", "i", "j", "id", "c", "own", "sketch", "shingles").groupBy("hub", "i", "j").applyInArrow(
        compare, "a bigint, b bigint")
