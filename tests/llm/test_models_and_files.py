"""Tokenisation, archives, URL rules and the learned operators."""

import io
import os

import pytest
import tiktoken
from pyspark.sql import functions as F

from claimlens.llm import bpe, jobs, quality, toxicity, url_filter, warc

TEXTS = ["", None, " ", "don't  stop\n\n now 123abc", "we'" + "re" * 3, "a" * 500, "x  y z " * 40, "Wörter, 😀 und ĉ… " * 30,
         "  lead and trail  ", "<|endoftext|>"]


@pytest.mark.parametrize("leaf", [2, 7, 40, 10_000])
def test_tree_encoding_equals_encoding_the_whole(leaf):
    with open(bpe.default_rank_path(), "rb") as f:
        codec = bpe.Codec(f.read(), leaf)
    import base64
    with open(bpe.default_rank_path(), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    whole = tiktoken.Encoding("whole", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    import pyarrow as pa
    for t in filter(None, TEXTS):
        ids = codec.encode(t)
        assert list(ids) == whole.encode_ordinary(t)
        assert codec.decode(pa.array(ids, pa.int32())) == t.encode()


def test_encoding_columns(spark):
    encode, decode = bpe.codec_functions(spark)
    table = spark.createDataFrame([(t,) for t in TEXTS], "text string").select("text", encode("text").alias("ids"))
    for r in table.select("text", "ids", decode("ids").alias("back")).collect():
        assert bytes(r.back).decode() == (r.text or "")


def test_archive_roundtrip(spark):
    page = "<html><body>" + "some text " * 50
    rows = [(1, "http://a", page), (2, "http://b", page), (3, None, None), (4, "http://c\nd", ""), (None, "http://e", page), (2, "http://b", page)]
    rows += [(10 + k, f"http://x/{k}", page + str(k)) for k in range(50)]
    found = warc.archive_pages(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    n = len(page)
    kinds = [(r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in found if r.page_id is None or r.page_id < 10]
    assert sorted(kinds, key=str) == sorted([
        (None, "revisit", 2, n), (1, "revisit", 2, n), (2, "response", None, n), (2, "response", None, n),
        (3, "revisit", 4, 0), (4, "response", None, 0)], key=str)
    assert len(found) == len(rows)
    assert {bytes(r.payload).decode() for r in found if r.page_id and r.page_id >= 10} == {page + str(k) for k in range(50)}


def test_records_are_compressed_one_by_one_with_a_dictionary():
    records = [warc.record(k, "http://x", b"<p>the same words every time</p>" * 20 + str(k).encode(), None) for k in range(200)]
    out = io.BytesIO()
    assert warc.write_archive(iter(records), out) == 200
    assert out.getvalue()[:4] == b"\x5d\x2a\x4d\x18" and len(out.getvalue()) < sum(map(len, records)) / 4
    out.seek(0)
    assert [h["warc-record-id"] for h, _ in warc.read_archive(out)] == [f"<urn:page:{k}>" for k in range(200)]


def test_curated_and_mined_url_rules(spark):
    urls = ["https://m.shop.com/a?x#y", "http://EXAMPLE.com/en/1", "http://www.example.com/en/", "http://a.net/es/1", "http://org.org/es/",
            "http://xcom/", "nourl", None, "://", "http://com", "http://net.com?/es/"]
    rows = list(enumerate(urls)) + [(100 + k, f"http://h{k}.net/{'es' if k % 2 else 'fr'}/{k}") for k in range(40)]
    rows += [(200 + k, f"http://a{k}.net/en/") for k in range(15)]
    table = spark.createDataFrame(rows, "page_id int, url string")
    got = {r.page_id: r for r in url_filter.judge_urls(table, jobs.URL_RULES).collect()}
    assert len(got) == len(rows)
    assert [got[k].rule for k in range(11)] == ["com/", "example.com/en/", "www.example.com/en/", "net/es/", None, None, None, None,
                                                None, None, None]
    assert (got[0].host, got[0].path, got[10].host, got[10].path) == ("m.shop.com", "/a", "net.com", "")
    assert got[200].rule is None and got[200].verdict == "allow"  # most pages of .net are blocked, but not in this language
    assert got[4].verdict == "block"  # by its token es, which goes with blocked pages
    assert got[6].verdict == got[7].verdict == "allow"


def test_quality_on_held_out_rows(spark, sf001):
    found = jobs.text_quality(spark, sf001)
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    right = found.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95


def test_toxicity_finds_labelled_texts_and_spares_clean_ones(spark, sf001):
    found = jobs.text_toxicity(spark, sf001)
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet")).withColumnRenamed("toxic", "label")
    hit, false = found.join(labels, "doc_id").agg(F.avg(F.when(F.col("label") == 1, F.col("toxic").cast("int"))),
                                                  F.avg(F.when(F.col("label") == 0, F.col("toxic").cast("int")))).first()
    assert hit > 0.9 and false < 0.01


def test_rare_toxic_texts_are_rejected(spark):
    # Texts made up for this test: one in a thousand is toxic, by one of five words.
    toxic = F.col("id") % 1000 == 0
    text = F.concat(F.lit("plain text "), F.col("id"), F.when(toxic, F.concat(F.lit(" vile"), F.chr(97 + F.col("id") / 1000 % 5))).otherwise(""))
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), text.alias("text"), F.lit("en").alias("lang"), toxic.cast("int").alias("label"))
    found = toxicity.score_toxicity(docs.drop("label"), docs.select("doc_id", "label"), label_col="label").where("toxic").collect()
    assert {r.doc_id for r in found} == set(range(0, 30_000, 1000))


def test_every_kind_with_enough_toxic_texts_is_a_category(spark):
    # Texts made up for this test, in ten languages that have 20 toxic ones each.
    toxic = F.col("id") % 10 == 0
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.concat(F.lit("plain "), F.col("id"), F.when(toxic, " vile").otherwise("")).alias(
        "text"), F.concat(F.lit("l"), F.floor(F.col("id") / 10) % 10).alias("lang"), toxic.cast("int").alias("toxic"))
    found = toxicity.score_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic")).first()
    assert set(found.categories) == {f"l{k}" for k in range(10)} | {"toxic"}


def test_learned_operators_without_anything_to_learn(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, "en"), (3, "", "en")], "doc_id int, text string, lang string")
    labels = spark.createDataFrame([(1, 1, 0), (9, 0, 1)], "doc_id int, quality int, toxic int")
    assert quality.score_quality(docs, labels).where("score between 0 and 1").count() == 3
    assert toxicity.score_toxicity(docs, labels).where("not toxic").count() == 3
