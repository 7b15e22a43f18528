"""All stages of the corpus pipeline on a small corpus made up for this test."""

import base64
import os

import pytest
import tiktoken

from claimlens.llm import bpe, jobs
from tests.llm import reference

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_remove_what_they_should(spark, tmp_path):
    prose = [" ".join(f"word{(i * 7 + k * k * (i + 3)) % 997}" for k in range(60)) for i in range(100)]
    rows = [(i, t) for i, t in enumerate(prose)]
    item = prose[50]
    kept = {(i, t) for i, t in rows if i != 50}
    rows += [(200, prose[1].replace(" ", "  ")), (201, prose[2] + " end"), (None, prose[3]), (202, "vile " + prose[4])]
    # One id for a clean and a toxic text, a toxic text without an id, and a text that quotes the benchmark.
    rows += [(203, "one text of its own"), (203, "vile other text"), (None, "vile text without id"), (204, None), (None, "clean without id")]
    kept |= {(203, "one text of its own"), (204, None), (None, "clean without id")}
    toxic = [(300 + k, f"vile {p}") for k, p in enumerate(prose[:60])]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows + toxic],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1, 0) for i in range(100)] + [(i, 1, 1) for i, _ in toxic]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    stage, seen = docs, []
    for _, work in corpus_pipeline.STAGES[:-1]:
        stage = work(spark, stage, str(tmp_path))
        assert stage.columns == docs.columns
        seen.append(stage.count())
    assert seen == [len(kept) + 4, len(kept) + 2, len(kept) + 1, len(kept)]
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id for r in out), key=str) == sorted((i for i, _ in kept), key=str) and all(r.exact for r in out)


def test_digest_columns_of_the_jobs(spark, sf0001):
    docs = {r.doc_id: r.text or "" for r in jobs.read_table(spark, sf0001, "documents").collect()}
    for job, patterns in ((jobs.leaked_secrets, reference.SECRETS), (jobs.personal_data, reference.PERSONAL)):
        for r in job(spark, sf0001).collect():
            spans = reference.spans_of(docs[r.doc_id], patterns)
            assert r.base_sha256 == reference.span_digest(spans)
            assert all(r[f"n_{kind}"] == sum(s[0] == kind for s in spans) for kind, *_ in patterns)
    with open(bpe.default_rank_path(), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    whole = tiktoken.Encoding("whole", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in jobs.token_roundtrip(spark, sf0001).collect():
        ids = whole.encode_ordinary(docs[r.doc_id])
        assert r.n_tokens == len(ids) and r.decoded_sha256 == reference.sha(docs[r.doc_id])
        assert r.ids_sha256 == reference.hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest()
    items = [tuple(r) for r in jobs.read_table(spark, sf0001, "benchmark").select("item_id", "text").collect()]
    want = {i: (n, hit, len(found), reference.sha(",".join(sorted(map(str, found)))), bad)
            for i, n, hit, found, bad in reference.benchmark_passages(docs.items(), items)}
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in jobs.benchmark_passages(spark, sf0001).collect()}
    assert got == want
