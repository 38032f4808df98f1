"""Conversation repair: the cheapest edits that make turns alternate and leave no blank, repeated or cut-off ones.

A conversation is well formed if an optional system turn is followed by pairs of a user and an assistant turn. Edits
keep, delete, rerole or insert turns at whole costs. They are the arcs of a lattice of (turn, what must come next), and
the auction algorithm finds the shortest path: a path is extended along the arc that is cheapest by the prices of the
nodes behind it, and contracted where that raises a node's own price. In the end an arc lies on a cheapest path only if
it is tight, that is if the prices at its ends differ by its cost; the first letters of the tight arcs are then traced.

Long conversations are solved in blocks from the back, so that a worker holds one byte for each turn, not its text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

#: States: nothing yet, after a system turn, after a user turn, after an assistant turn. Only the first and last may end.
STATES, START, DONE = 4, 0, 3
#: The state after a turn by each state and the initial of its role.
FOLLOWS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
#: The state after a user or assistant turn that an edit is free to choose.
CHOSEN = (2, 2, 3, 2)
DELETE, REROLE, INSERT, CUT_OFF = 4, 3, 3, 3
#: Turns that one auction covers.
BLOCK = 16
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
#: What a turn's place in the lattice depends on: to be deleted, or the initial of its role, as a capital if it is cut off.
GONE, OTHER = "d", "x"
SIGNS = " \t\n\v\f\r"


def _arcs(turns: str) -> list[list[tuple[str, int, int]]]:
    """For every node the edits that leave it, as letter, cost and next node, in the order of their letters.

    Node ``4 i + s`` stands before turn ``i`` in state ``s``. The nodes behind the last turn have no arcs here.
    """
    arcs = []
    for i, turn in enumerate(turns):
        extra = CUT_OFF if turn.isupper() else 0
        for state in range(STATES):
            own = [("D", DELETE, 4 * i + 4 + state), ("I", INSERT, 4 * i + CHOSEN[state])]
            if turn != GONE:
                if (after := FOLLOWS.get((state, turn.lower()))) is not None:
                    own.append(("K", extra, 4 * i + 4 + after))
                own.append(("R", REROLE + extra, 4 * i + 4 + CHOSEN[state]))
            arcs.append(own)
    return arcs


def auction(arcs: list[list[tuple[str, int, int]]], ends: tuple[int, ...]) -> list[int]:
    """The price of every node, from auctions that start at each of the first four nodes.

    ``ends`` has the costs from the nodes behind ``arcs`` to the goal, whose price is 0. A path grows from the start.
    If no arc is worth the price of its last node, the price rises to the cheapest arc's and the path gives that node up;
    otherwise it goes on along the arc. Prices stay when the next start takes its turn.
    """
    price = [0] * len(arcs) + list(ends)
    for start in range(STATES):
        path = [start]
        while path[-1] < len(arcs):
            node = path[-1]
            best, after = min((cost + price[to], to) for _, cost, to in arcs[node])
            if price[node] < best:
                price[node] = best
                if len(path) > 1:
                    path.pop()
            else:
                path.append(after)
    return price


@lru_cache(4_000)
def _solved(turns: str, ends: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[tuple[str, int], ...]]:
    """The costs from the four first nodes, and for every node its first letter on a cheapest path with the next node."""
    arcs = _arcs(turns)
    price = auction(arcs, ends)
    leads = [False] * len(arcs) + [True] * STATES
    steps: list[tuple[str, int]] = [("", -1)] * len(arcs)
    for i in reversed(range(len(turns))):
        # An inserted turn leads to another node before the same turn; no more than two follow each other on a tight path.
        for node in [*range(4 * i, 4 * i + 4)] * 3:
            tight = [(letter, to) for letter, cost, to in arcs[node] if leads[to] and price[node] == cost + price[to]]
            if tight:
                leads[node], steps[node] = True, tight[0]
    return tuple(price[:STATES]), tuple(steps)


def cheapest_edits(turns: str) -> tuple[int, str]:
    """The least cost of making ``turns`` well formed, and the first letters of the edits: Delete, Insert, Keep, Rerole.

    ``turns`` has a letter for each turn: ``d`` if it must be deleted, or else the initial of its role, a capital if its
    text is cut off. Of edits of equal cost the ones with the first letters in ASCII order are taken.
    """
    # Behind the last turn only insertions are left: none, or what completes a pair.
    ends: tuple[int, ...] = (0, 2 * INSERT, INSERT, 0)
    total, blocks = 0, []
    for start in range((len(turns) - 1) // BLOCK * BLOCK, -1, -BLOCK):
        block = turns[start:start + BLOCK]
        costs, steps = _solved(block, ends)
        blocks.append((len(block), steps))
        lowest = min(costs)
        total, ends = total + lowest, tuple(c - lowest for c in costs)
    edits, state = [], START
    for length, steps in reversed(blocks):
        node = state
        while node < 4 * length:
            letter, node = steps[node]
            edits.append(letter)
        state = node - 4 * length
    return total + ends[START], "".join(edits) + "I" * (0, 2, 1, 0)[state]


def _signature(role: str | None, fault: str | None) -> str:
    if fault in (BLANK, DUPLICATE):
        return GONE
    initial = (role or OTHER)[0]
    initial = initial if initial in "sua" else OTHER
    return initial.upper() if fault == TRUNCATED else initial


def _prepared(turns: DataFrame) -> DataFrame:
    """Every turn with its fault, twice: first all of a conversation without their texts, then all with them.

    One shuffle by conversation serves the search for repeated turns and the order.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text")).repartition("conv_id")
    last = F.substring(F.rtrim("text", F.lit(SIGNS)), -1, 1)
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    fault = F.when(last == "", BLANK).when(F.col("seen") > 1, DUPLICATE).when(~last.isin(".", "!", "?"), TRUNCATED)
    return (rows.withColumn("seen", seen).withColumns({"fault": fault, "told": F.explode(F.array(F.lit(False), F.lit(True)))})
            .sortWithinPartitions("conv_id", "told", "turn", "role", "text", "seen")
            .select("conv_id", "told", "turn", "role", "fault", F.when(F.col("told"), F.col("text")).alias("text")))


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """``conv_id, edit, turn, role, text, fault, role before`` of each edit, from the rows of ``_prepared``."""
    letters: list[str] = []
    edits: Iterator[str] = iter("")
    conversation, state, told_before = None, START, False

    def inserted():
        return conversation, "I", None, ("user", "assistant")[state == 2], "", None, None

    for batch in batches:
        for conv_id, told, turn, role, fault, text in zip(*(column.to_pylist() for column in batch.columns)):
            if not told:
                if told_before:
                    for _ in edits:
                        yield inserted()
                        state = CHOSEN[state]
                    letters = []
                letters.append(_signature(role, fault))
            else:
                if not told_before:
                    edits, conversation, state = iter(cheapest_edits("".join(letters))[1]), conv_id, START
                while (edit := next(edits)) == "I":
                    yield inserted()
                    state = CHOSEN[state]
                new = ("user", "assistant")[state == 2] if edit == "R" else role
                yield conv_id, edit, turn, new, text, fault, role
                if edit != "D":
                    state = FOLLOWS[state, new[0]]
            told_before = told
    for _ in edits:
        yield inserted()
        state = CHOSEN[state]


def repair(turns: DataFrame) -> DataFrame:
    """``conv_id, step, edit, turn, role, text, fault`` for every edit of ``turns(conv_id, turn, role, text)``.

    Without the rows whose ``edit`` is ``D`` these are the repaired conversations. Turns are taken by their number, null
    numbers first and equal ones by role and text. Null roles and texts count as one space. Turns are blank, duplicate
    (an earlier turn has their role and text) or truncated (no full stop, question or exclamation mark at the end). Rows
    with a null conv_id are one conversation.
    """
    names = ["conv_id", "step", "edit", "turn", "role", "text", "fault"]

    def run(batches):
        rows, size, step, last = [], 0, 0, object()
        for conv_id, edit, turn, role, text, fault, _ in _edited(batches):
            step, last = (step + 1 if conv_id == last else 0), conv_id
            rows.append((conv_id, step, edit, turn, role, text, fault))
            size += 100 + len(text)
            if size > 1 << 21:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
    rows = _prepared(turns.withColumn("conv_id", F.col("conv_id").cast("long")))
    return rows.mapInArrow(run, "conv_id long, step long, edit string, turn long, role string, text string, fault string")


class _Summary:
    """What ``summarize`` tells of one conversation, gathered edit by edit."""

    def __init__(self):
        self.faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        self.first = self.turn = self.initial = None
        self.numbers = self.illegal = self.cost = 0
        self.audit, self.digest, self.started = bytearray(), sha256(), False

    def add(self, edit: str, turn: int | None, role: str, text: str, fault: str | None, before: str | None) -> None:
        self.audit += edit.encode()
        self.cost += {"D": DELETE, "R": REROLE, "I": INSERT, "K": 0}[edit] + CUT_OFF * (fault == TRUNCATED and edit != "D")
        if edit != "D":
            self.digest.update(("\n" * self.started + f"{role}:{text}").encode())
            self.started = True
        if edit == "I":
            return
        if fault:
            self.faults[fault] += 1
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.turn, self.numbers = turn, self.numbers + 1
        self.illegal += self.initial is not None and self.initial + before[:1] not in ("su", "ua", "au")
        self.initial = before[:1]

    def row(self, conv_id: int | None) -> tuple:
        gaps = self.turn - self.first + 1 - self.numbers if self.numbers else 0
        return conv_id, gaps, *self.faults.values(), self.illegal, self.cost, self.audit.decode(), self.digest.hexdigest()


def summarize(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each of ``conversations(conv_id)``: its faults before the repair, and the repair's cost and result.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` the turns by fault, ``illegal`` the
    neighbours whose roles may not follow each other. ``audit`` has the first letters of the edits, and
    ``repaired_sha256`` is taken of the repaired turns as ``role:text``, one a line. A conversation without turns has
    zeros, an empty ``audit`` and the digest of nothing. See ``repair`` for what counts as a fault.
    """
    fields = ["conv_id", "gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost", "audit", "repaired_sha256"]
    types = [pa.int64()] * 7 + [pa.string()] * 2

    def run(batches):
        done, summary, last = [], None, None
        for conv_id, *edit in _edited(batches):
            if summary is None or conv_id != last:
                if summary:
                    done.append(summary.row(last))
                summary, last = _Summary(), conv_id
                if len(done) == 10_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names=fields)
                    done = []
            summary.add(*edit)
        if summary:
            done.append(summary.row(last))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names=fields)

    rows = _prepared(turns.withColumn("conv_id", F.col("conv_id").cast("long")))
    found = rows.mapInArrow(run, ", ".join(f"{f} {'long' if t == pa.int64() else 'string'}" for f, t in zip(fields, types)))
    every = conversations.select(F.col("conv_id").cast("long").alias("id")).distinct()
    nothing = {**dict.fromkeys(fields[1:7], 0), "audit": "", "repaired_sha256": sha256().hexdigest()}
    return every.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left").drop("conv_id").withColumnRenamed("id", "conv_id").select(
        "conv_id", *(F.coalesce(c, F.lit(v)).alias(c) for c, v in nothing.items()))
