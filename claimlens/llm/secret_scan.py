"""Secret scanning with a trigram inverted index.

From each rule's regular expression a Boolean query over trigrams is derived: every
match must contain, for each clause of the query, all trigrams of at least one
alternative.  Texts are indexed in segments of bounded size: for each trigram that a query
names, the texts that hold it.  Posting lists are united and intersected as the query
says, and only the texts that remain are searched with the expression itself.  A rule
without mandatory trigrams searches all texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.common import LOWER

Query = list[set[frozenset[bytes]]]  # AND over clauses, OR over alternatives, AND over trigrams
MOST_STRINGS = 64
SEGMENT_CHARS = 2_000_000  # text indexed at a time


@dataclass(frozen=True)
class Rule:
    """``group`` (0: the whole match) must have ``min_length`` characters, or the match
    is dropped."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0
    ignore_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.ignore_case else 0))


ASSIGN = Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
              group=2, min_length=6, ignore_case=True)
ACCESS = Rule("access", r"AKIA[A-Z0-9]+", min_length=20)
HEX = Rule("hex", r"[0-9a-f]{24,}")
RULES = (ASSIGN, ACCESS, HEX,
         Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
         Rule("bearer", r"bearer\x20+[A-Za-z0-9._~+/-]{20,}=*", ignore_case=True),
         Rule("url_login", r"(?<![a-z])[a-z]+://[^\s/:@]{1,64}:[^\s/:@]{3,64}@"))


def trigram_query(pattern: str) -> Query:
    """What any match of ``pattern`` must contain, in lower case.  [] when nothing is
    mandatory."""
    clauses: Query = []

    def close(strings: set[str]) -> None:
        """Literal text ends here: keep it as a clause if every alternative has a trigram."""
        raw = [s.lower().encode() for s in strings]
        if raw and all(len(s) >= 3 for s in raw):
            clauses.append({frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in raw})

    def literals(parts) -> set[str] | None:
        """All strings that ``parts`` matches, or None when they are too many."""
        out = {""}
        for kind, value in parts:
            if kind is op.LITERAL:
                step = {chr(value)}
            elif kind is op.SUBPATTERN:
                step = literals(value[3])
            elif kind is op.BRANCH:
                options = [literals(x) for x in value[1]]
                step = None if None in options else set().union(*options)
            elif kind is op.MAX_REPEAT and value[1] <= 2:
                one = literals(value[2])
                step = None if one is None else {"".join(c) for n in range(value[0], value[1] + 1)
                                                 for c in ([()] if n == 0 else [(a,) for a in one] if n == 1
                                                           else [(a, b) for a in one for b in one])}
            else:
                step = None
            if step is None or len(out) * len(step) > MOST_STRINGS:
                return None
            out = {a + b for a in out for b in step}
        return out

    def walk(parts) -> None:
        run = {""}
        for part in parts:
            step = literals([part])
            if step is not None and len(run) * len(step) <= MOST_STRINGS:
                run = {a + b for a in run for b in step}
                continue
            close(run)
            run = {""}
            if step is not None:
                run = step
            elif part[0] is op.SUBPATTERN:
                walk(part[1][3])
            elif part[0] is op.MAX_REPEAT and part[1][0] > 0:
                walk(part[1][2])
        close(run)

    walk(parser.parse(pattern))
    return clauses


def post(texts: list[bytes], trigrams: set[bytes]) -> dict[bytes, np.ndarray]:
    """Posting lists: for each trigram, which of the lower-case ``texts`` hold it."""
    whole = b"\n".join(texts)
    ends = np.cumsum([len(t) + 1 for t in texts])
    data = np.frombuffer(whole, np.uint8)
    # Bytes that no trigram uses share one code, so a trigram's code indexes a small table.
    used = sorted(set(b"".join(trigrams)))
    code = np.zeros(256, np.uint32)
    code[used] = np.arange(1, len(used) + 1)
    base = len(used) + 1
    wanted = np.zeros(base ** 3, bool)
    number = {t: int((code[t[0]] * base + code[t[1]]) * base + code[t[2]]) for t in trigrams}
    wanted[list(number.values())] = True
    c = code[data]
    grams = (c[:-2] * base + c[1:-1]) * base + c[2:]
    at = np.flatnonzero(wanted[grams])
    rows, found = np.searchsorted(ends, at, "right"), grams[at]
    return {t: np.unique(rows[found == n]) for t, n in number.items()}


def candidates(query: Query, postings: dict[bytes, np.ndarray], n: int) -> np.ndarray:
    """The texts that satisfy ``query``; all ``n`` when it is empty."""
    rows = np.arange(n)
    for clause in query:
        either = [np.array([], int)]
        for grams in clause:
            both = None
            for p in sorted((postings[g] for g in grams), key=len):
                both = p if both is None else np.intersect1d(both, p, assume_unique=True)
            either.append(both)
        rows = np.intersect1d(rows, np.concatenate(either))
    return rows


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``secrets``, an array of (kind, start, end,
    rule) ordered by start and then by the rules' order.  Offsets count code points, the
    end is exclusive.  Per rule, matches are the leftmost ones that do not overlap; those
    that fail its length test are dropped.  Null and empty texts have no secrets."""
    queries = [trigram_query(r.pattern) for r in rules]
    trigrams = {g for q in queries for clause in q for grams in clause for g in grams}
    schema = pa.schema([("id", pa.int64()), ("secrets", pa.list_(pa.struct(
        [("start", pa.int32()), ("rule", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])))])

    def search(texts: list[str], patterns: list[re.Pattern]) -> list[list[dict]]:
        data = [t.encode().translate(LOWER) for t in texts]
        postings = post(data, trigrams) if sum(map(len, data)) > 2 else dict.fromkeys(trigrams, np.array([], int))
        found = [[] for _ in texts]
        for k, (rule, pattern, query) in enumerate(zip(rules, patterns, queries, strict=True)):
            for row in candidates(query, postings, len(texts)).tolist():
                for m in pattern.finditer(texts[row]):
                    if m.end(rule.group) - m.start(rule.group) >= rule.min_length:
                        found[row].append({"start": m.start(), "rule": k, "end": m.end(), "kind": rule.kind})
        for x in found:
            x.sort(key=lambda s: (s["start"], s["rule"]))
        return found

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [r.compiled() for r in rules]
        for b in batches:
            found, segment, size = [], [], 0
            for t in b.column(1):
                segment.append(t.as_py() or "")
                size += len(segment[-1])
                if size >= SEGMENT_CHARS:
                    found += search(segment, patterns)
                    segment, size = [], 0
            found += search(segment, patterns)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found, schema.field(1).type)], schema=schema)

    return docs.select(F.col(id_col).cast("bigint"), text_col).mapInArrow(
        scan, f"{id_col} bigint, secrets array<struct<start:int,rule:int,end:int,kind:string>>")
