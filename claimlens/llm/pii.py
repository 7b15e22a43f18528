"""Removal of personal data, and of the words that give it away.

Addresses, phone numbers, card numbers and the like are found by their form.  Then the
corpus tells which other words disclose them.  For a protected entity e and a word t
that stands in e's sentences, the pointwise mutual information log2(P(e|t) / P(e))
measures how much t says about e, and the information content -log2 P(e) is the most
that can be said.  A word whose quotient of the two reaches a threshold discloses the
entity: near certainty is removed, a lesser one is generalised.

Evidence is counted over distinct sentences, so copies of one document do not turn
all of its words into disclosures.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.common import light, stored


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def is_ip(hit: Column) -> Column:
    part = lambda p: F.regexp_replace(p, "^0+(?=.)", "")
    return F.forall(F.split(hit, r"\."), lambda p: (F.length(part(p)) <= 3) & (part(p).try_cast("int") <= 255))


def passes_luhn(hit: Column) -> Column:
    """Whether the digits of ``hit`` fulfil the check sum of card numbers."""
    turned = F.reverse(F.filter(F.split(_digits(hit), ""), lambda d: d != ""))
    value = lambda d, i: F.when(i % 2 == 0, d.cast("int")).when(d.cast("int") > 4, d.cast("int") * 2 - 9).otherwise(d.cast("int") * 2)
    return F.aggregate(F.transform(turned, value), F.lit(0), lambda a, x: a + x) % 10 == 0


# Kind, pattern, test.  The patterns find the leftmost matches that do not overlap in
# linear time: a match begins where its run of characters does, or where the last
# match ended, and possessive quantifiers never try a shorter run.
KINDS: list[tuple[str, str, Callable[[Column], Column]]] = [
    ("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda h: F.lit(True)),
    ("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", is_ip),
    ("card", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])", passes_luhn),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda h: F.length(_digits(h)).between(9, 15)),
]
TERM_KINDS = ["remove", "generalise"]
SPAN = "struct<start:int,rank:int,end:int,kind:string,hit:string,context:string>"


def _located(text: Column, pattern: Column, kind: Column, rank: int) -> Column:
    """All matches of ``pattern`` with their offsets in code points, and the rest of the
    sentence around each.  Matches and the text between them alternate, so offsets are
    running sums of lengths."""
    hits = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.split(text, pattern, -1)
    pieces = F.arrays_zip(hits.alias("hit"), gaps.alias("gap"), F.slice(gaps, 2, F.size(gaps)).alias("next"))
    whole = F.filter(pieces, lambda p: p.hit.isNotNull())

    def add(seen: Column, p: Column) -> Column:
        start = seen.at + F.length(p.gap)
        end = start + F.length(p.hit)
        around = F.concat_ws(" ", F.regexp_extract(p.gap, r"[^.!?\n]*\z", 0), F.regexp_extract(p.next, r"\A[^.!?\n]*", 0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), kind.alias("kind"),
                        p.hit.alias("hit"), around.alias("context"))
        return F.struct(end.alias("at"), F.concat(seen.spans, F.array(span)).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    return F.when(F.regexp_like(text, pattern), F.aggregate(whole, start, add, lambda seen: seen.spans)).otherwise(
        F.array().cast(f"array<{SPAN}>"))


def _tested(spans: Column, test: Callable[[Column], Column]) -> Column:
    return F.filter(spans, lambda s: test(s.hit))


def _row(text: str) -> Column:
    return F.struct("id", F.xxhash64(text).alias("text"))


def find_entities(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, row (id and a hash of the text, so that rows which share
    an id are told apart) and spans of protected entities, by start and kind."""
    text = F.coalesce(text_col, F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    for k, (kind, pattern, test) in enumerate(KINDS):
        rows = rows.withColumn(f"s{k}", _tested(_located(F.col("text"), F.lit(pattern), F.lit(kind), k), test))
    return rows.select("id", _row("text").alias("row"), F.array_sort(F.concat(*[f"s{k}" for k in range(len(KINDS))])).alias("entities"))


def disclosing_terms(docs: DataFrame, entities: DataFrame, text_col: str = "text", min_sentences: int = 3,
                     generalise_at: float = 0.8, remove_at: float = 0.95, least_chance: float = 0.25) -> DataFrame:
    """(hit, term, disclosure, kind) for words that disclose an entity: they stand in a
    sentence with it, and the mutual information reaches the given shares of the entity's
    information content.  In a very large corpus that is soon reached, so P(e|t) must also be
    at least ``least_chance``.  Words are counted over all documents.

    An entity mentioned once has words that stand only beside it by chance.  So fewer than
    ``min_sentences`` distinct sentences with both count against one more that has the word
    alone: in a small corpus they tell nothing, in a large one a rare word still does."""
    words = lambda c: F.array_distinct(F.filter(F.split(F.lower(c), r"[^\p{L}]+"), lambda w: F.length(w) > 2))
    seen = entities.select("id", F.explode("entities").alias("e")).select("id", "e.hit", "e.context")
    contexts = seen.select("hit", words("context").alias("words")).distinct()
    sentences = contexts.groupBy("hit").agg(F.count("*").alias("sentences"))
    together = contexts.select("hit", F.explode("words").alias("term")).groupBy("hit", "term").agg(F.count("*").alias("n"))
    mentions = seen.select("id", "hit").distinct().groupBy("hit").agg(F.count("*").alias("entity_docs"))
    term_docs = docs.select(F.explode(words(F.coalesce(text_col, F.lit("")))).alias("term")).groupBy("term").agg(
        F.count("*").alias("term_docs"))
    total = docs.count()
    p_entity = F.col("entity_docs") / total
    copies = F.col("entity_docs") / F.col("sentences")
    doubt = F.when(F.col("n") < min_sentences, F.greatest(F.lit(1.0), copies)).otherwise(0.0)
    p_given_term = F.least(F.lit(1.0), F.col("n") * copies / (F.col("term_docs") + doubt))
    share = F.log2(p_given_term / p_entity) / F.greatest(-F.log2(p_entity), F.lit(1e-9))
    told = together.join(sentences.join(mentions, "hit"), "hit").join(term_docs, "term").withColumn("disclosure", share)
    return told.where((F.col("disclosure") >= generalise_at) & (p_given_term >= least_chance)).select("hit", "term", "disclosure", F.when(
        F.col("disclosure") >= remove_at, "remove").otherwise("generalise").alias("kind"))


def find_private(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row per row of ``docs``: its id and spans (start, rank, end, kind, hit, context)
    of entities and of the words that disclose an entity of the same document.

    Offsets count code points, the end is exclusive; spans are ordered by start, then
    by kind.  Null and empty texts have none.  Each row is judged by its own text, also where
    ids are null or repeated.
    """
    entities = stored(find_entities(docs, id_col, text_col), "entities")
    terms = stored(disclosing_terms(docs, entities, text_col, **options), "disclosing-terms")
    told = entities.select("row", F.explode("entities.hit").alias("hit")).distinct().join(terms, "hit").groupBy(
        "row", "term").agg(F.max("kind").alias("kind"))
    told = stored(told.groupBy("row", "kind").agg(F.array_join(F.collect_list("term"), "|").alias("terms")), "disclosed-documents")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).withColumn("row", _row("text"))
    texts = texts.select("row", "text").join(light(told), "row")
    whole_word = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), "terms", F.lit(r")(?![\p{L}\p{N}])"))
    more = texts.select("row", F.explode(_located(F.col("text"), whole_word, F.col("kind"), len(KINDS))).alias("s")).groupBy(
        "row").agg(F.collect_set("s").alias("more"))
    return entities.join(more, "row", "left").select(F.col("id").alias(id_col), F.array_sort(F.concat(
        "entities", F.coalesce("more", F.array().cast(f"array<{SPAN}>")))).alias("spans"))


def sanitised(text: Column, spans: Column) -> Column:
    """``text`` with entities and generalised words replaced by their kind in brackets and
    disclosing words removed.  Of overlapping spans, the first stands for all."""

    def add(done: Column, s: Column) -> Column:
        label = F.when(s.kind == "remove", "").when(s.kind == "generalise", "[WORD]").otherwise(
            F.concat(F.lit("["), F.upper(s.kind), F.lit("]")))
        before = F.substring(text, done.at + 1, s.start - done.at)
        return F.struct(F.greatest(done.at, s.end).alias("at"),
                        F.when(s.start >= done.at, F.concat(done.out, before, label)).otherwise(done.out).alias("out"))

    return F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), add,
                       lambda done: F.concat(done.out, F.substring(text, done.at + 1, F.length(text))))
