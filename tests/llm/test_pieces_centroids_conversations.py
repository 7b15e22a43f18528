"""SentencePiece encoding against its library, clusters and repairs against plain versions."""

import hashlib
import random
import sys
from functools import cache

import numpy as np
import pytest
import sentencepiece

from claimlens.llm import centroids, conversations, pieces

TEXTS = ["", None, " ", "a  b ", "\n a\tb", "▁x", "a\x00b", "中国龘 😀", " " * 3000 + "x" + " " * 700, "the" * 3000, "ab" * 4000, "\r\n" * 300,
         "Wörter, und ĉ… " * 30, "</s> <0x41> <unk>"]


def test_pieces_equal_the_library(spark):
    encode, decode = pieces.piece_functions(spark)
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model_path())
    table = spark.createDataFrame([(t,) for t in TEXTS], "text string").select("text", encode("text").alias("ids"))
    for r in table.select("text", "ids", decode("ids").alias("back")).collect():
        assert r.ids == library.encode(r.text or "", add_eos=True)
        assert r.back == library.decode(r.ids)


def test_pieces_of_random_text():
    with open(pieces.default_model_path(), "rb") as f:
        codec = pieces.PieceCodec(f.read())
    dice, known = random.Random(3), list(codec.number)
    for _ in range(3000):
        text = "".join(dice.choice(known) for _ in range(dice.randint(1, 6))).replace(pieces.SPACE, " ")
        assert list(codec.encode(text)) == codec.model.encode(text)


def test_remembered_words_are_small():
    with open(pieces.default_model_path(), "rb") as f:
        codec = pieces.PieceCodec(f.read())
    ids = codec.encode("plain")
    assert len(codec.known) == 1 and all(sys.getsizeof(v) < 40 + 4 * len(ids) for v in codec.known.values())


def plain_clusters(rows, k=16, rounds=3):
    kept = [(i, [int(np.floor(64 * float(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)]
    kept.sort(key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    x = np.array([v for _, v in kept], np.int64).reshape(-1, 64)
    centers = x[:k].copy()
    for n in range(rounds + 1):
        away = ((x[:, None] - centers[None]) ** 2).sum(2)
        who = away.argmin(1)
        for c in range(len(centers)) if n < rounds else ():
            if (who == c).any():
                centers[c] = [int(s) // int((who == c).sum()) for s in x[who == c].sum(0)]
    d = away[np.arange(len(x)), who]
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centers.tolist()]
    return sorted((i, int(w), int(a), int(d[who == w].sum()), int(d.sum()), names[w]) for (i, _), w, a in zip(kept, who, d))


@pytest.mark.parametrize("rows", [0, 5, 900])
def test_clusters_of_odd_vectors(spark, rows):
    dice = np.random.default_rng(5)
    table = [(i, (dice.integers(-3, 4, 64) / 50 * (i % 7)).tolist()) for i in range(rows)]  # with many equal vectors and ties
    odd = [(9000, None), (9001, [1.0]), (9002, [0.1] * 63 + [None]), (9003, [0.1] * 63 + [float("nan")]), (9004, [float("inf")] * 64)]
    frame = spark.createDataFrame([(*r, "x") for r in table + odd], "vec_id long, embedding array<double>, cluster string")
    found = centroids.cluster_vectors(frame)
    if not rows:
        assert found.members.count() == 0 and centroids.with_inertia(found).count() == 0
    else:
        assert sorted(map(tuple, centroids.with_inertia(found).collect())) == plain_clusters(table)


def plain_repair(messages):
    """Cost and edits by a recursion over suffixes that compares (cost, edits) as they are."""
    follow = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}

    @cache
    def best(i, state, inserted=0):
        options = [(0, "")] if i == len(messages) and state in (0, 3) else []
        add = lambda cost, edit, rest: options.append((cost + rest[0], edit + rest[1])) if rest else None
        for r in "ua" if inserted < 2 else "":
            if (state, r) in follow:
                add(3, "I", best(i, follow[state, r], inserted + 1))
        if i < len(messages):
            role, fault = messages[i]
            add(4, "D", best(i + 1, state))
            for r in "sua" if fault not in (1, 2) else "":
                if (state, r) in follow and (r == role or r != "s"):
                    add((r != role) * 3 + (fault == 3) * 3, "K" if r == role else "R", best(i + 1, follow[state, r]))
        return min(options) if options else None

    return best(0, 0)


def test_cheapest_edits():
    dice = random.Random(2)
    for k in range(600):
        rows = [(dice.choice("suua?a" if k % 2 else "ua"), dice.choice([0, 0, 0, 1, 2, 3])) for _ in range(dice.choice([0, 1, 2, 3, 8, 33, 70]))]
        assert conversations.cheapest_edits(rows) == plain_repair(tuple(rows))


def test_repaired_conversations(spark):
    # Chat turns made up for this test.
    rows = [(1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"), (1, 4, "user", "Why"), (1, 4, "user", "Why"), (1, 5, "assistant", " \n"),
            (2, None, "tool", "x."), (None, 1, None, None), (3, 1, "assistant", "Yes. "), (3, 1, "user", "No?")]
    table = spark.createDataFrame([(*r, 0) for r in rows], "conv_id int, turn int, role string, text string, edit int")
    repaired = conversations.repair_conversations(table)
    got = {r.conv: r for r in conversations.repair_digests(repaired).collect()}
    sha = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert tuple(got[1])[1:] == (2, 1, 1, 1, 1, 12, "KKDDD", sha("user:Hello.", "assistant:Hi!"))
    assert tuple(got[2])[1:] == (0, 0, 0, 0, 0, 4, "D", sha(""))
    assert tuple(got[None])[1:] == (0, 1, 0, 0, 0, 4, "D", sha(""))
    assert tuple(got[3])[1:] == (0, 0, 0, 0, 0, 6, "IKKI", sha("user:", "assistant:Yes. ", "user:No?", "assistant:"))
    texts = [(r.edit, r.role, r.text) for r in repaired.where("conv = 3 and summary is null").collect()]
    assert texts == [("I", "user", ""), ("K", "assistant", "Yes. "), ("K", "user", "No?"), ("I", "assistant", "")]
    assert conversations.repair_digests(conversations.repair_conversations(table.limit(0))).count() == 0
