"""Repair of conversations whose messages are damaged or out of order.

A repaired conversation has an optional system message and then pairs of a user's and an
assistant's message.  Messages can be kept, given another role, deleted, or inserted
empty, each at a cost.  The cheapest edits are a shortest path through the places between
messages and the four states of that form.  A path's weight is one integer: its
high digits are the cost, and its low digits spell the edits in the order they are made,
left-aligned in a fixed width and padded with zeros.  The least integer is thus the
cheapest repair, and of equally cheap ones the first in ASCII order.

Weights cover a block of messages at a time.  At its end the digits of each state are
written out and replaced by the state's rank among the others, so weights stay short in
conversations of any length.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
FAULTS = ("", "blank", "duplicate", "truncated")
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
UNMENDED = 3  # for a truncated message that is not deleted
LETTERS = " DIKR"  # by digit, in ASCII order; zero is padding
# The form (system? (user assistant)+)? : the next state by state and role initial.
START, DONE = 0, (0, 3)
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
ROLES = {"u": "user", "a": "assistant"}
BLOCK = 32  # messages whose edits a weight spells
WIDTH = 1 + 2 * BLOCK + 2  # a rank, up to two edits a message, and inserts at the end
DIGIT = 3  # bits

SUMMARY = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
REPAIRED = f"conv bigint, summary struct<{SUMMARY.replace(' bigint', ':bigint').replace(' string', ':string')}>, edit string, role string, text string"


def _step(weight: int, place: int, edit: str, cost: int) -> tuple[int, int]:
    """Weight and next place after one more edit."""
    return weight + (cost << DIGIT * WIDTH) + (LETTERS.index(edit) << DIGIT * (WIDTH - 1 - place)), place + 1


def _moves(state: int, role: str, fault: int) -> Iterator[tuple[int, list[tuple[str, int]]]]:
    """(next state, edits with costs) by which one message can be dealt with."""
    yield state, [(DELETE, COST[DELETE])]
    if FAULTS[fault] in ("blank", "duplicate"):
        return
    late = UNMENDED if FAULTS[fault] == "truncated" else 0
    before = [(state, [])] + [(NEXT[state, r], [(INSERT, COST[INSERT])]) for r in ROLES if (state, r) in NEXT]
    for at, edits in before:
        if (at, role) in NEXT:
            yield NEXT[at, role], [*edits, (KEEP, late)]
        for r in ROLES:
            if r != role and (at, r) in NEXT:
                yield NEXT[at, r], [*edits, (REROLE, COST[REROLE] + late)]


MOVES = {(s, r, f): list(_moves(s, r, f)) for s in range(4) for r in "sua?" for f in range(len(FAULTS))}


def cheapest_edits(messages: Iterable[tuple[str, int]]) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of messages (role initial, number of the fault)."""
    paths = {START: (1 << DIGIT * (WIDTH - 1), 1)}  # weight and next place by state
    blocks: list[dict[int, tuple[int, str]]] = []  # by rank at the block's end: rank at its beginning, and edits

    def spelled(weight: int) -> tuple[int, str]:
        digits = [weight >> DIGIT * k & 7 for k in range(WIDTH - 1, -1, -1)]
        return digits[0], "".join(LETTERS[d] for d in digits[1:] if d)

    def close() -> dict[int, tuple[int, int]]:
        low = (1 << DIGIT * WIDTH) - 1
        order = sorted(paths, key=lambda s: paths[s][0] & low)
        blocks.append({k + 1: spelled(paths[s][0]) for k, s in enumerate(order)})
        return {s: ((paths[s][0] & ~low) + (k + 1 << DIGIT * (WIDTH - 1)), 1) for k, s in enumerate(order)}

    for n, (role, fault) in enumerate(messages):
        if n and n % BLOCK == 0:
            paths = close()
        after: dict[int, tuple[int, int]] = {}
        for state, path in paths.items():
            for to, edits in MOVES[state, role, fault]:
                new = path
                for edit in edits:
                    new = _step(*new, *edit)
                if to not in after or new < after[to]:
                    after[to] = new
        paths = after
    for state, inserts in ((2, 1), (1, 2)):  # what is missing at the end
        if state in paths:
            path = paths.pop(state)
            for _ in range(inserts):
                path = _step(*path, INSERT, COST[INSERT])
            paths[3] = min(path, paths.get(3, path))
    best = min(paths[s][0] for s in DONE if s in paths)
    rank, edits = spelled(best)
    out = [edits]
    for block in reversed(blocks):
        rank, edits = block[rank]
        out.append(edits)
    return best >> DIGIT * WIDTH, "".join(reversed(out))


@dataclass
class Conversation:
    """What is known of a conversation before its texts are read: a few bytes a message."""

    roles: list[str] = field(default_factory=list)
    faults: array = field(default_factory=lambda: array("b"))
    illegal: int = 0
    turns: int = 0
    first: int | None = None
    last: int | None = None

    def see(self, turn: int | None, role: str, fault: int) -> None:
        role = role if role in ("s", "u", "a") else "?"
        if self.roles and self.roles[-1] + role not in ("su", "ua", "au"):
            self.illegal += 1
        self.roles.append(role)
        self.faults.append(fault)
        if turn is not None and turn != self.last:
            self.turns, self.last = self.turns + 1, turn
            self.first = turn if self.first is None else self.first

    def summary(self) -> dict:
        cost, audit = cheapest_edits(zip(self.roles, self.faults, strict=True))
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        counts = {name: self.faults.count(k) for k, name in enumerate(FAULTS) if name}
        return {"gaps": gaps, **counts, "illegal": self.illegal, "cost": cost, "audit": audit}


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """Repaired conversations, one after another: first a row with the conversation's
    ``summary``, then its messages in order with ``edit``, ``role`` and ``text``.

    The messages of a conversation are taken by turn (null first), role and text.  Each
    has at most one fault, the first of: blank, duplicate (role and text seen earlier), truncated (ends
    without ``.``, ``!`` or ``?``).  summary has their numbers, gaps (turns missing
    between the first and the last), illegal (neighbours whose roles may not follow each other), the
    repair's cost and its edits.  Null texts and roles count as one space, and messages with a null
    id are one conversation.

    A conversation is sorted by Spark and read as a stream by one task, which
    remembers a few bytes per message, never the texts.
    """
    role, text = F.coalesce(role_col, F.lit(" ")), F.coalesce(text_col, F.lit(" "))
    rows = turns.select(F.col(id_col).cast("bigint").alias("conv"), F.col(turn_col).cast("bigint").alias("turn"),
                        role.alias("role"), text.alias("text")).repartition("conv")
    rest = F.rtrim("text", F.lit(SPACES))
    same = Window.partitionBy("conv", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    fault = F.when(rest == "", 1).when(F.row_number().over(same) > 1, 2).when(~F.right(rest, F.lit(1)).isin(*".!?"), 3).otherwise(0)
    judged = rows.withColumn("fault", fault.cast("tinyint")).withColumn("place", F.row_number().over(
        Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "role", "text")))
    # Every message goes by twice: first all of them without text, to find the edits, then with it.
    twice = judged.withColumn("again", F.explode(F.array(F.lit(False), F.lit(True))))
    stream = twice.select("conv", "again", "place", "turn", F.when(F.col("again"), F.col("role")).otherwise(F.left("role", F.lit(1)))
                          .alias("role"), F.when(F.col("again"), F.col("text")).alias("text"), "fault")
    return stream.sortWithinPartitions("conv", "again", "place").mapInArrow(_repair, REPAIRED)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv", pa.int64()), ("summary", pa.struct(
        [(n, pa.string() if n == "audit" else pa.int64()) for n in ("gaps", *FAULTS[1:], "illegal", "cost", "audit")])),
        ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
    now, known, edits, at, state = None, None, "", 0, START
    out: list[tuple] = []

    def inserts() -> None:
        """Messages inserted at this place."""
        nonlocal at, state
        while edits[at:at + 1] == INSERT:
            r = "a" if state == 2 else "u"
            out.append((now, None, INSERT, ROLES[r], ""))
            at, state = at + 1, NEXT[state, r]

    for b in batches:
        for conv, again, _, turn, role, text, fault in zip(*(c.to_pylist() for c in b.columns), strict=True):
            if not again:
                if known is None or conv != now:
                    now, known = conv, Conversation()
                known.see(turn, role, fault)
                continue
            if known is not None:  # the first message with its text
                summary, known = known.summary(), None
                out.append((conv, summary, None, None, None))
                edits, at, state = summary["audit"], 0, START
                inserts()
            edit, at = edits[at], at + 1
            if edit != DELETE:
                r = role[:1] if edit == KEEP else "a" if state == 2 else "u"
                out.append((conv, None, edit, role if edit == KEEP else ROLES[r], text))
                state = NEXT[state, r]
            inserts()
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), schema, strict=True)], schema=schema)
            out.clear()


def repair_digests(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``: id, its summary's columns and
    repaired_sha256, the digest of its messages as ``role:text`` lines.  The rows arrive in
    order, so no text is kept."""
    names = ["gaps", *FAULTS[1:], "illegal", "cost", "audit"]
    schema = pa.schema([("conv", pa.int64()), *((n, pa.string() if n == "audit" else pa.int64()) for n in names),
                        ("repaired_sha256", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, total, first = None, hashlib.sha256(), True
        for b in batches:
            done = []
            for conv, summary, role, text in zip(*(b.column(k).to_pylist() for k in (0, 1, 3, 4)), strict=True):
                if summary is not None:
                    if row:
                        done.append(row | {"repaired_sha256": total.hexdigest()})
                    row, total, first = {"conv": conv, **summary}, hashlib.sha256(), True
                    continue
                total.update(f"{'' if first else chr(10)}{role}:{text}".encode())
                first = False
            yield pa.RecordBatch.from_pylist(done, schema=schema)
        if row:
            yield pa.RecordBatch.from_pylist([row | {"repaired_sha256": total.hexdigest()}], schema=schema)

    return repaired.mapInArrow(digest, f"conv bigint, {SUMMARY}, repaired_sha256 string")
