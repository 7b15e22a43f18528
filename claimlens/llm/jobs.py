"""Jobs of (spark, source_dir) that apply each text operator to its whole table."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from claimlens.llm import (bpe, centroids, decontamination, exact_dedup, near_dedup, pieces, pii, quality, secret_scan, toxicity, url_filter,
                           warc)
from claimlens.llm.common import read_table, stored

URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/")]


def text_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document's quality.  A third of the documents is held out: their labels
    are not learned from, so the scores can be measured on them."""
    docs, labels = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    out = quality.score_quality(docs, labels.where(~held_out).select("doc_id", "quality"))
    return out.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents repeat another one's text, white space aside."""
    return exact_dedup.find_copies(read_table(spark, source_dir, "documents"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to compressed web archives and list the records read back."""
    found = warc.archive_pages(read_table(spark, source_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


@F.arrow_udf(StringType())
def _ids_digest(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """SHA-256 of token ids as little-endian 32-bit integers."""
    for batch in ids:
        yield pa.array([hashlib.sha256(x.values.to_numpy().astype("<u4").tobytes()).hexdigest() for x in batch])


def token_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document to token ids, decode them, and give digests of both."""
    encode, decode = bpe.codec_functions(spark)
    ids = read_table(spark, source_dir, "documents").select("doc_id", encode("text").alias("ids"))
    out = ids.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), _ids_digest("ids").alias("ids_sha256"),
                     decode("ids").alias("decoded"))
    return out.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    found = decontamination.find_contamination(read_table(spark, source_dir, "documents"),
                                               read_table(spark, source_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", F.col("n_words").cast("bigint").alias("n_words"), F.col("n_hit").cast("bigint").alias("n_hit"),
                        F.size("items").cast("bigint").alias("n_items"), F.sha2(names.cast("binary"), 256).alias("items_sha256"),
                        "contaminated")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge_urls(read_table(spark, source_dir, "pages"), URL_RULES)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def _summary(spans: str, kinds: list[str]) -> list[Column]:
    """Count of each kind, a digest of their spans, and the list of all spans."""
    only = lambda kinds: F.filter(spans, lambda s: s.kind.isin(kinds))
    base = only(kinds)
    counts = [F.size(only([k])).cast("bigint").alias(f"n_{k}") for k in kinds]
    return [*counts, F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(F.col(spans)).alias("spans")]


def leaked_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passwords, access keys and other secrets in every document."""
    found = secret_scan.find_secrets(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", *_summary("secrets", ["assign", "access", "hex"]))


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_dedup.find_near_copies(read_table(spark, source_dir, "documents"), shingle_words=4, percent=80)


def text_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, by category and as a whole."""
    return toxicity.score_toxicity(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document, and words that disclose it."""
    found = stored(pii.find_private(read_table(spark, source_dir, "documents")), "private-spans")
    return found.select("doc_id", *_summary("spans", ["email", "ip", "card", "phone"]))


def vector_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sixteen clusters of embeddings, with every vector's distance from its centroid."""
    return centroids.with_inertia(centroids.cluster_vectors(read_table(spark, source_dir, "embeddings")))


def piece_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document to SentencePiece ids, decode them, and give digests of both."""
    encode, decode = pieces.piece_functions(spark)
    ids = read_table(spark, source_dir, "documents").select("doc_id", encode("text").alias("ids"))
    listed = F.array_join(F.col("ids").cast("array<string>"), " ")
    return ids.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(listed.cast("binary"), 256).alias("ids_sha256"),
                      F.sha2(decode("ids").cast("binary"), 256).alias("decoded_sha256"))
