"""Repair of conversations whose turns don't alternate: the cheapest edits, found with block tables.

A sound conversation is an optional system turn followed by pairs of a user and an assistant
turn.  Each turn is kept (cost 0), given the role user or assistant (2) or deleted (3), and
empty user or assistant turns are inserted (2) until the roles fit.  Blank turns and repeated
turns must go; a truncated turn that stays costs 1 more.

The cost of repairing what is left of a conversation depends on one of four states only: at
the start, after the system turn, after a user turn, after an assistant turn.  Less their
minimum, the four costs form one of a few vectors.  So the step over every possible block of
three turns is worked out beforehand from every such vector (the method of the four
Russians), and a conversation is costed from its end by one lookup per block.  Then its
blocks are expanded, each backward from the costs behind it, and the edits are read off from
first to last: of equally cheap repairs, the one whose edits come first in the alphabet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.common import Kept, tool

BLOCK = 3
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
START, SYSTEM, USER, ASSISTANT = range(4)
# A turn's symbol: its role's state if sound, plus 4 if truncated; roles that fit nowhere have
# state 0, and turns that must go are 8.
MUST_GO = 8
SYMBOLS = range(9)
ROLES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
# The state after the next user or assistant turn.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
# Faults of a turn, as letters of ``faults`` strings.
SOUND, BLANK, REPEATED, TRUNCATED = "-", "b", "d", "t"
WHITE = " \t\n\x0b\f\r"
KEPT_PLANS = 100_000

Costs = tuple[int, int, int, int]


def kept_state(state: int, symbol: int) -> int | None:
    """The state after keeping a turn, or None where its role does not fit."""
    role = symbol % 4
    fits = symbol != MUST_GO and role and (role == NEXT[state] or (role == SYSTEM and state == START))
    return role if fits else None


def edits(state: int, symbol: int) -> Iterator[tuple[str, int, int, int]]:
    """Edits possible before or at a turn, in alphabetical order: letter, cost, next state, turns used."""
    yield "D", DELETE_COST, state, 1
    yield "I", INSERT_COST, NEXT[state], 0
    if symbol != MUST_GO:
        extra = TRUNCATED_COST if symbol >= 4 else 0
        after = kept_state(state, symbol)
        if after is not None:
            yield "K", extra, after, 1
        yield "R", REROLE_COST + extra, NEXT[state], 1


def with_inserts(costs: list[int]) -> Costs:
    """Lower costs where it is cheaper to insert turns first."""
    for _ in range(3):      # no repair inserts more than three turns in a row
        costs = [min(c, INSERT_COST + costs[NEXT[s]]) for s, c in enumerate(costs)]
    return tuple(costs)


# At the end, an empty conversation and one that ends with an assistant turn are sound.
AT_END = with_inserts([0, 99, 99, 0])


def before(symbol: int, after: Costs) -> Costs:
    """Costs from a turn on, given those from the next turn on."""
    return with_inserts([min(cost + after[to] for _, cost, to, used in edits(s, symbol) if used) for s in range(4)])


class BlockTables:
    """Steps over all blocks of turns from all cost vectors, and the edits of whole conversations."""

    def __init__(self) -> None:
        self.vectors: list[Costs] = []
        self.number: dict[Costs, int] = {}
        self.end = self._number(AT_END)[0]
        self.turn: list[list[tuple[int, int]]] = []     # by vector and symbol: vector before, cost added
        while len(self.turn) < len(self.vectors):       # until no step leads to a new vector
            after = self.vectors[len(self.turn)]
            self.turn.append([self._number(before(symbol, after)) for symbol in SYMBOLS])
        self.block = [{bytes(block): self._step(v, block) for block in product(SYMBOLS, repeat=BLOCK)}
                      for v in range(len(self.vectors))]
        self.traced = lru_cache(None)(self._trace)      # at most states x vectors x blocks
        self.plans = Kept(self._plan, KEPT_PLANS)

    def _number(self, costs: Costs) -> tuple[int, int]:
        least = min(costs)
        vector = tuple(c - least for c in costs)
        if vector not in self.number:
            self.number[vector] = len(self.vectors)
            self.vectors.append(vector)
        return self.number[vector], least

    def _step(self, vector: int, block: tuple[int, ...]) -> tuple[int, int]:
        total = 0
        for symbol in reversed(block):
            vector, added = self.turn[vector][symbol]
            total += added
        return vector, total

    def _trace(self, state: int, vector: int, block: bytes) -> tuple[str, int]:
        """The edits of a block and the state after it, given the costs behind it."""
        costs = [self.vectors[vector]]
        for symbol in reversed(block):
            costs.append(before(symbol, costs[-1]))
        letters, at = "", len(block)
        while at:
            letter, state, used = next(
                (letter, to, used) for letter, cost, to, used in edits(state, block[-at])
                if costs[at][state] == cost + costs[at - used][to])
            letters, at = letters + letter, at - used
        return letters, state

    def plan(self, symbols: bytes) -> tuple[int, str]:
        """Cost and edits of the cheapest repair; those of short conversations are kept."""
        return self.plans[symbols] if len(symbols) <= 32 else self._plan(symbols)

    def _plan(self, symbols: bytes) -> tuple[int, str]:
        first = len(symbols) % BLOCK
        blocks = [symbols[:first]] if first else []
        blocks += [symbols[at:at + BLOCK] for at in range(first, len(symbols), BLOCK)]
        vector, total, behind = self.end, min(AT_END), []
        for block in reversed(blocks):
            behind.append(vector)
            vector, added = self.block[vector][block] if len(block) == BLOCK else self._step(vector, tuple(block))
            total += added
        total += self.vectors[vector][START]
        state, letters = START, []
        for block, vector in zip(blocks, reversed(behind)):
            part, state = self.traced(state, vector, block)
            letters.append(part)
        while state not in (START, ASSISTANT):
            letters.append("I")
            state = NEXT[state]
        return total, "".join(letters)


# ------------------------------------------------------------------ operators ---

def _text(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(" "))


def ordered_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text") -> DataFrame:
    """``conv_id, place, turn, role, text, fault``: each conversation's turns numbered from 1, with their faults.

    Turns stand in the order of ``turn``, nulls first, then of role and text.  A null role or
    text is read as one space.  The first fault of a turn counts: ``b`` blank, ``d`` role and text
    seen earlier, ``t`` truncated (no ``.``, ``!`` or ``?`` at its end), or ``-`` for none.
    """
    rows = turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
                        _text(role_col).alias("role"), _text(text_col).alias("text")).repartition("conv_id")
    # All windows share the one exchange by conversation.
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    rows = rows.withColumn("place", F.row_number().over(order)).withColumn("_copy", F.row_number().over(copies))
    end = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    fault = (F.when(end == "", BLANK).when(F.col("_copy") > 1, REPEATED)
             .when(~end.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))
    return rows.select("conv_id", "place", "turn", "role", "text", fault.alias("fault"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of each conversation, from ``ordered_turns``.

    ``gaps`` counts the turn numbers missing between the smallest and the largest (null
    numbers don't count), ``illegal`` the neighbouring turns whose roles are not system and user,
    user and assistant, or assistant and user.  ``cost`` and ``audit`` are the cheapest repair: ``K``
    keep, ``R`` change the role, ``D`` delete, ``I`` insert, in order.  One row per conversation, with one
    letter per turn, which is also what a task holds of it.
    """
    order = Window.partitionBy("conv_id").orderBy("place")
    role = F.substring("role", 1, 1)
    pair = F.concat(F.lag(role).over(order), role)
    rows = turns.select("conv_id", "place", "turn", "fault", role.alias("role"),
                        F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
                        (F.col("turn") > F.coalesce(F.lag("turn").over(order), F.col("turn") - 1)).alias("new"))
    letters = F.when(F.col("role").isin(*ROLES), F.col("role")).otherwise("-")
    found = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(name)
          for f, name in ((BLANK, "blank"), (REPEATED, "duplicate"), (TRUNCATED, "truncated"))],
        F.count_if("illegal").alias("illegal"),
        F.array_sort(F.collect_list(F.struct("place", letters.alias("role"), "fault"))).alias("_turns"))
    found = found.withColumn("_roles", F.array_join("_turns.role", "")).withColumn("_faults", F.array_join("_turns.fault", ""))
    kept = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal"]
    types = found.select(*kept).schema.simpleString()[len("struct<"):-1].replace(":", " ").replace(",", ", ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = tool(BlockTables)
        for batch in batches:
            plans = [tables.plan(bytes([MUST_GO if f in (BLANK, REPEATED) else ROLES.get(r, 0) + 4 * (f == TRUNCATED)
                                        for r, f in zip(roles, faults)]))
                     for roles, faults in zip(batch["_roles"].to_pylist(), batch["_faults"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), pa.array([c for c, _ in plans], pa.int64()), pa.array([a for _, a in plans], pa.string())],
                [*kept, "cost", "audit"])

    return found.select(*kept, "_roles", "_faults").mapInArrow(run, f"{types}, cost long, audit string")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each conversation's edits to its turns, which follow it in order."""
    conv, audit, at, state, number = None, "", 0, START, 0
    for batch in batches:
        out: list[tuple] = []

        def add(edit: str, role: str, text: str) -> None:
            nonlocal number
            number += 1
            out.append((conv, number, edit, role, text))

        def insert() -> None:
            nonlocal at, state
            while audit[at:at + 1] == "I":
                state, at = NEXT[state], at + 1
                add("I", "user" if state == USER else "assistant", "")

        for c, plan, role, text in zip(*(batch[n].to_pylist() for n in ("conv_id", "audit", "role", "text"))):
            if plan is not None:
                conv, audit, at, state, number = c, plan, 0, START, 0
            else:
                edit, at = audit[at], at + 1
                if edit == "K":
                    state = ROLES[role[0]]
                    add(edit, role, text)
                elif edit == "R":
                    state = NEXT[state]
                    add(edit, "user" if state == USER else "assistant", text)
            insert()
        if out:
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(zip(*out), (batch["conv_id"].type, pa.int64(), pa.string(), pa.string(), pa.string()))],
                ["conv_id", "number", "edit", "role", "text"])


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id, number, edit, role, text``: the turns of the repaired conversations, numbered from 1.

    ``turns`` come from ``ordered_turns`` and ``plans`` from ``plan_repairs``.  A conversation's rows stand
    together and in order in one partition; they stream past its edits, so that no task holds its texts.
    """
    head = plans.select("conv_id", F.lit(0).alias("place"), "audit", F.lit("").alias("role"), F.lit("").alias("text"))
    rows = head.unionByName(turns.select("conv_id", "place", F.lit(None).cast("string").alias("audit"), "role", "text"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(
        _repaired, f"conv_id {kind}, number long, edit string, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256``: SHA-256 of the lines ``role:text`` of each conversation with turns.

    ``repaired`` comes straight from ``repaired_turns``, whose order this relies on.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest, kind = None, None, None
        for batch in batches:
            kind, done = batch["conv_id"].type, []
            for c, number, role, text in zip(*(batch[n].to_pylist() for n in ("conv_id", "number", "role", "text"))):
                if number == 1:
                    if digest:
                        done.append((conv, digest.hexdigest()))
                    conv, digest = c, hashlib.sha256()
                digest.update(f"{chr(10) if number > 1 else ''}{role}:{text}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], kind), pa.array([d for _, d in done])],
                                                 ["conv_id", "repaired_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([conv], kind), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])

    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(run, f"conv_id {kind}, repaired_sha256 string")


def repair_report(turns: DataFrame, **columns: str) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired text of each conversation in ``turns``.

    A conversation of which nothing is left has the digest of an empty text.  Columns are named
    as for ``ordered_turns``; others are not read, and an empty table gives no rows.
    """
    ordered = ordered_turns(turns, **columns)
    plans = plan_repairs(ordered)
    digests = conversation_digests(repaired_turns(ordered, plans))
    joined = plans.join(digests.withColumnRenamed("conv_id", "_conv"), F.col("conv_id").eqNullSafe(F.col("_conv")), "left")
    return joined.select(*plans.columns, F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
