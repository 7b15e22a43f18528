"""Clean a corpus step by step: drop toxic texts, exact copies, near copies and
benchmark passages, then encode what is left.

Each stage takes (spark, docs, sf_dir) and works on all documents that the stage before
it kept; ``sf_dir`` holds the tables ``documents``, ``labels`` and ``benchmark``.  Every row
is judged on its own, also where ids are null or repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm import bpe, decontamination, exact_dedup, near_dedup, toxicity
from claimlens.llm.common import light, read_table, stored


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number ``_row`` for every row, in the order of doc_id.  That is doc_id itself
    where it is unique and never null; otherwise the rows are sorted, numbered and written once."""
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return docs.withColumn("_row", F.col("doc_id"))
    return stored(docs.orderBy(F.col("doc_id").asc_nulls_last()).withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")


def _without(docs: DataFrame, rejected: Callable[[DataFrame], DataFrame], name: str) -> DataFrame:
    """``docs`` without the rows that ``rejected`` returns of them."""
    rows = _numbered(docs)
    dropped = stored(rejected(rows).select("_row"), name)
    return rows.join(light(dropped), "_row", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    chain = toxicity.learn_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(F.element_at(toxicity.probabilities(chain)("text"), -1) < chain.cut)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _without(docs, lambda rows: exact_dedup.find_copies(rows, "_row").where("not kept"), "exact-copies")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _without(docs, lambda rows: near_dedup.find_near_copies(rows, "_row").where("not kept"), "near-copies")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    items = read_table(spark, sf_dir, "benchmark")
    return _without(docs, lambda rows: decontamination.find_contamination(rows, items, "_row").where("contaminated"),
                    "contaminated-documents")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids per document; ``exact`` says that they decode to the text itself."""
    to_ids, to_bytes = bpe.codec_functions(spark)
    ids = docs.select("doc_id", "text", to_ids("text").alias("ids"))
    same = to_bytes("ids") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return ids.select("doc_id", "ids", same.alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
