"""URL filtering by curated rules and by mined token combinations.

A curated rule names a host and the beginning of a path; it decides the pages of that
host and its subdomains, and the longest fitting rule wins.  For all other pages,
frequent combinations of URL tokens that go with one verdict are mined by FP-growth
from labelled URLs.  Without labels, the curated rules are the teachers, and URLs that they leave
open count against every rule.  Combinations with enough support and confidence become
rules; a page meets only the rules filed under one of its own tokens, and the most
confident rule whose tokens it has decides.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.common import stored

BROADCAST_RULES = 100_000
OPEN = "open"  # label of URLs that no curated rule decides


def url_parts(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    text = F.coalesce(url, F.lit(""))
    rest = F.when(F.instr(text, "://") > 0, F.substring(text, F.instr(text, "://") + 3, F.length(text))).otherwise("")
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    return (F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
            F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1))


def curated_rule(rules: list[tuple[str, str, str]]) -> Column:
    """The longest of ``rules`` (verdict, host, path) that fits columns host and path, as a
    struct (rule, verdict); null when none fits."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, host, path in sorted(rules, key=lambda r: len(r[1]) + len(r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        out = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def url_tokens() -> Column:
    """Distinct tokens of host and path.  A host token is marked with a dot and a path
    token with a slash, since they tell different things."""
    cut = lambda c, mark: F.transform(F.filter(F.split(F.lower(c), r"[^\p{L}\p{N}]+"), lambda t: t != ""),
                                      lambda t: F.concat(F.lit(mark), t))
    return F.array_distinct(F.concat(cut("host", "."), cut("path", "/")))


def mine_rules(labelled: DataFrame, min_support: float = 0.005, min_confidence: float = 0.8, max_tokens: int = 4) -> DataFrame:
    """Rules (tokens, verdict, confidence, support, rule_id) from rows with ``tokens`` and
    ``verdict``.  A combination is dropped when a part of it tells as much."""
    marked = labelled.select(F.concat("tokens", F.array(F.concat(F.lit("="), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(marked)
    rules = model.associationRules.where(
        F.element_at("consequent", 1).startswith("=") & (F.size("antecedent") <= max_tokens))
    rules = rules.select(F.array_sort("antecedent").alias("tokens"), F.substring(F.element_at("consequent", 1), 2, 1000)
                         .alias("verdict"), "confidence", "support").where(~F.exists("tokens", lambda t: t.startswith("=")))
    rules = stored(rules.where(F.col("verdict") != OPEN).withColumn("rule_id", F.xxhash64("tokens", "verdict")), "mined-rules")
    parts = rules.select("rule_id", "verdict", "confidence", "tokens", F.explode("tokens").alias("left_out"))
    parts = parts.select("rule_id", "verdict", "confidence", F.array_remove("tokens", F.col("left_out")).alias("tokens"))
    told = parts.join(rules.select("tokens", "verdict", F.col("confidence").alias("simpler")), ["tokens", "verdict"])
    return rules.join(told.where("simpler >= confidence").select("rule_id").distinct(), "rule_id", "left_anti")


def match_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """(tokens, verdict) by the most confident rule whose tokens the page has.

    Rules are filed under their rarest token, so that common tokens of all URLs lead to
    few rules.  Distinct token sets are judged once.
    """
    common = pages.select(F.explode("tokens").alias("token")).groupBy("token").count()
    filed = rules.select("*", F.explode("tokens").alias("token")).join(common, "token").groupBy("rule_id").agg(
        F.min_by("token", F.struct("count", "token")).alias("token"))
    index = stored(rules.join(filed, "rule_id").select("token", F.col("tokens").alias("needed"), "verdict", "confidence",
                                                       "support"), "rule-index")
    if index.count() <= BROADCAST_RULES:
        index = F.broadcast(index)
    met = pages.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
    met = met.where(F.size(F.array_except("needed", "tokens")) == 0)
    best = F.struct("confidence", "support", F.size("needed").alias("n"), "verdict")
    return met.groupBy("tokens").agg(F.max(best).alias("best")).select("tokens", F.col("best.verdict").alias("mined"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], id_col: str = "page_id", url_col: str = "url",
               labels: DataFrame | None = None, default: str = "allow", **options) -> DataFrame:
    """One row per row of ``pages``: id, host, path, rule (curated, else null) and verdict.

    Token combinations are mined from ``labels`` (id, verdict), or else from all URLs as the
    curated rules judge them: a combination then has a verdict only if most URLs with it have.
    URLs that neither decides get ``default``; so do null URLs and those without a host.  Rows that
    repeat an id are judged each by its own URL.
    """
    host, path = url_parts(url_col)
    parts = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    parts = parts.withColumn("curated", curated_rule(rules)).withColumn("tokens", url_tokens())
    parts = stored(parts, "url-tokens")
    if labels is None:
        learn = parts.select("tokens", F.coalesce("curated.verdict", F.lit(OPEN)).alias("verdict"))
    else:
        learn = parts.join(labels.select(F.col(id_col).alias("id"), "verdict"), "id").select("tokens", "verdict")
    open_sets = parts.where("curated is null and size(tokens) > 0").select("tokens").distinct()
    mined = match_rules(stored(open_sets, "open-urls"), mine_rules(learn, **options))
    out = parts.join(mined, "tokens", "left")
    verdict = F.coalesce("curated.verdict", "mined", F.lit(default))
    return out.select(F.col("id").alias(id_col), "host", "path", F.col("curated.rule").alias("rule"), verdict.alias("verdict"))
