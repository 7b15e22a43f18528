"""Exact de-duplication by deterministic block naming.

Every normalised text is cut into blocks of a fixed number of bytes.  The distinct
blocks are sorted and numbered, so a block has one integer name and two blocks
share a name only if their bytes are equal.  Then adjacent names are paired, the
distinct pairs are numbered in the same way, and so on, until one name is left for
each document.  Two documents carry the same final name exactly when their
texts are equal; no step relies on a hash being free of collisions.

Blocks travel once, for the sorting, after each task has dropped its own repeats.
Documents find their blocks' names by a 64-bit key.  Should two different blocks
share a key, names are looked up by the blocks' bytes instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.common import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _numbered(distinct: DataFrame, *keys: str) -> DataFrame:
    """Sorted within each partition and numbered; numbers are unique over all rows."""
    return distinct.sortWithinPartitions(*keys).withColumn("name", F.monotonically_increasing_id())


def _prepared(docs: DataFrame, id_col: str, text_col: str, block_bytes: int) -> DataFrame:
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), WHITE_SPACE, " ")
    data = docs.select(F.col(id_col).alias("id"), F.encode(text, "UTF-8").alias("data"))
    last = F.greatest(F.ceil(F.octet_length("data") / block_bytes).cast("int") - 1, F.lit(0))
    return data.withColumn("starts", F.sequence(F.lit(0), last))


def name_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 4096,
                   key: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row per row of ``docs``: id, text_sha256 of the normalised text, and its
    identity as (level, name).  A null text counts as empty."""
    data = _prepared(docs, id_col, text_col, block_bytes)

    def block(i: Column) -> Column:
        return F.substring(F.col("data"), i * block_bytes + 1, F.lit(block_bytes))

    keyed = stored(data.select("id", F.sha2("data", 256).alias("text_sha256"),
                               F.transform("starts", lambda i: key(block(i))).alias("keys")), "block-keys")
    blocks = data.select("id", F.sha2("data", 256).alias("sha"), F.explode(F.transform("starts", lambda i: F.struct(
        i.alias("pos"), key(block(i)).alias("key"), block(i).alias("block")))).alias("b")).select("id", "sha", "b.*")
    names = stored(_numbered(blocks.select("key", "block").distinct(), "key", "block").select("key", "name"),
                   "block-names")
    shared_key = names.groupBy("key").count().where("count > 1")
    spread = keyed.select("id", "text_sha256", F.size("keys").alias("n"), F.posexplode("keys").alias("pos", "key"))
    if shared_key.isEmpty():
        level = spread.join(names, "key")
    else:
        names = _numbered(blocks.select("block").distinct(), "block")
        by_bytes = blocks.join(names, "block").select(F.col("id").alias("_id"), "sha", "pos", "name").distinct()
        level = spread.join(by_bytes, (F.col("text_sha256") == F.col("sha")) & F.col("id").eqNullSafe(F.col("_id"))
                            & (spread.pos == by_bytes.pos)).drop(by_bytes.pos)
    level = stored(level.select("id", "text_sha256", "n", "pos", "name"), "named-blocks")
    single = level.where("n = 1").select("id", "text_sha256", F.lit(0).alias("level"), "name")
    return single.unionByName(_fold_pairs(level.where("n > 1"), keyed.where(F.size("keys") > 1)))


def _fold_pairs(level: DataFrame, rows: DataFrame) -> DataFrame:
    """Name adjacent pairs again and again; ``rows`` gives the documents to return."""
    longest = level.agg(F.max("n")).first()[0] or 0
    done, depth = [], 0
    while longest > 1:
        depth, longest = depth + 1, (longest + 1) // 2
        even = F.col("pos") % 2 == 0
        pairs = stored(level.groupBy("id", "text_sha256",
                                     F.floor((F.col("n") + 1) / 2).cast("int").alias("n"),
                                     F.floor(F.col("pos") / 2).cast("int").alias("pos"))
                       .agg(F.max(F.when(even, F.col("name"))).alias("left"),
                            F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("right")), "block-pairs")
        names = stored(_numbered(pairs.select("left", "right").distinct(), "left", "right"), "pair-names")
        level = stored(pairs.join(names, ["left", "right"]).select("id", "text_sha256", "n", "pos", "name"),
                       "named-pairs")
        done.append(level.where("n = 1").select("id", "text_sha256", F.lit(depth).alias("level"), "name"))
        level = level.where("n > 1")
    out = rows.select("id", "text_sha256")
    if not done:
        return out.select("*", F.lit(0).alias("level"), F.lit(0).cast("bigint").alias("name"))
    named = done[0]
    for more in done[1:]:
        named = named.unionByName(more)
    named = named.select(F.col("id").alias("_id"), F.col("text_sha256").alias("_sha"), "level", "name")
    return out.join(named, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_sha256") == F.col("_sha"))).select(
        "id", "text_sha256", "level", "name")


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 4096,
                key: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row per row of ``docs``: its id, keep_id (smallest id with an equal text),
    group_size (rows with an equal text), kept, and text_sha256.

    Null texts count as empty, and empty texts equal each other.  Rows that repeat the
    smallest id of their group are all marked kept.  A null id never is the smallest
    unless all ids of the group are null; such rows keep a null keep_id and are kept.
    Other columns of ``docs`` are not read.
    """
    named = stored(name_documents(docs, id_col, text_col, block_bytes, key), "document-names")
    groups = stored(named.groupBy("level", "name").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size")),
                    "copy-groups")
    out = named.join(groups, ["level", "name"])
    return out.select(F.col("id").alias(id_col), "keep_id", "group_size",
                      F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
