"""Repair of conversations whose turns are missing, repeated, cut off or out of turn.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. The cheapest edits that make one are found by
dynamic programming over the turns: for each place in the conversation and
each state of the role pattern, the cost of repairing the rest. Those cost
vectors are computed from the end and kept only at checkpoints, about the
square root of the number of turns apart. The walk from the front, which writes
down the edits, recomputes one block of vectors at a time. Among equally cheap
repairs the one whose edit letters come first in ASCII order wins.

Spark sorts the turns of each conversation, and tasks stream over them; for a
conversation of any length a task holds one byte and one edit letter per turn,
never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.scratch import small_batches, text_keys

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
CUT_OFF = 3  # for every turn that ends in the middle of a sentence and stays
WHITE_SPACE = " \t\n\v\f\r"

# what the pattern has seen so far, and the turn that may follow
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
STATES = range(4)
FOLLOWS = {START: "user", AFTER_SYSTEM: "user", AFTER_USER: "assistant", AFTER_ASSISTANT: "user"}
STATE_AFTER = {"system": AFTER_SYSTEM, "user": AFTER_USER, "assistant": AFTER_ASSISTANT}
NEXT = [STATE_AFTER[FOLLOWS[state]] for state in STATES]
FINISHED = (0, COST[INSERT] * 2, COST[INSERT], 0)  # cost of the missing turns at the end

# a turn as one byte: 4 * role + fault
ROLES = ["other", "system", "user", "assistant"]
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
Costs = tuple[int, ...]


def _options(turn: int, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits that deal with a turn in a state, by letter: the edit, its cost and the state after it."""
    role, fault = divmod(turn, 4)
    yield DELETE, COST[DELETE], state
    if fault in (SOUND, TRUNCATED):
        stays = CUT_OFF if fault == TRUNCATED else 0
        if ROLES[role] == FOLLOWS[state] or (ROLES[role], state) == ("system", START):
            yield KEEP, COST[KEEP] + stays, STATE_AFTER[ROLES[role]]
        yield REROLE, COST[REROLE] + stays, NEXT[state]


def _costs_before(turn: int, behind: Costs) -> Costs:
    """Cost of repairing the rest from a turn on, given the costs behind it."""
    costs = [min(cost + behind[after] for _, cost, after in _options(turn, state)) for state in STATES]
    for _ in STATES:  # turns may be inserted in front of it
        costs = [min(costs[state], COST[INSERT] + costs[NEXT[state]]) for state in STATES]
    return tuple(costs)


@lru_cache(maxsize=100_000)
def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """Cost and edit letters of the cheapest repair, the first in ASCII order among equals."""
    width = isqrt(len(turns)) + 1
    checkpoints, costs = [FINISHED], FINISHED
    for at in range(len(turns) - 1, -1, -1):
        costs = _costs_before(turns[at], costs)
        if at % width == 0:
            checkpoints.append(costs)
    edits, state, total = [], START, costs[START]
    for first in range(0, len(turns), width):
        checkpoints.pop()
        block = turns[first:first + width]
        rest = [checkpoints[-1]]
        for turn in reversed(block):
            rest.append(_costs_before(turn, rest[-1]))
        for turn in block:
            costs = rest.pop()
            while True:
                choices = [(edit, after) for edit, cost, after in _options(turn, state) if cost + rest[-1][after] == costs[state]]
                if COST[INSERT] + costs[NEXT[state]] == costs[state]:
                    choices.append((INSERT, NEXT[state]))
                edit, state = min(choices)
                edits.append(edit)
                if edit != INSERT:
                    break
    missing = FINISHED[state] // COST[INSERT]
    return total, "".join(edits) + INSERT * missing


@lru_cache(maxsize=100_000)
def _described(turns: bytes) -> tuple[int, int, int, int, int, str]:
    """Blank, duplicate, truncated and illegally following turns, cost and edits."""
    kinds = np.frombuffer(turns, np.uint8)
    faults = np.bincount(kinds % 4, minlength=4)
    legal = [(ROLES.index(a), ROLES.index(b)) for a, b in (("system", "user"), ("user", "assistant"), ("assistant", "user"))]
    follow = kinds[:-1] // 4 * 4 + kinds[1:] // 4
    illegal = len(follow) - np.isin(follow, [4 * a + b for a, b in legal]).sum()
    return int(faults[BLANK]), int(faults[DUPLICATE]), int(faults[TRUNCATED]), int(illegal), *cheapest_edits(turns)


def _ordered(turns: DataFrame) -> tuple[DataFrame, list[str]]:
    """The turns with null texts and roles as one space, and the columns that order those of a conversation.

    Rows of one turn follow each other by role and text; a hash settles texts
    that begin alike, so that no sort key is long.
    """
    blank = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                         *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
    key_a, key_b = text_keys(F.col("text"))
    return (blank.withColumns({"begins": F.substring("text", 1, 32), "key_a": key_a, "key_b": key_b}),
            ["turn", "role", "begins", "key_a", "key_b"])


def _kind() -> Column:
    """The byte that stands for a turn; ``copy`` tells whether its role and text came before, ``last`` is its last letter."""
    letter, last = F.substring("role", 1, 1), F.col("last")
    role = F.when(letter == "s", 1).when(letter == "u", 2).when(letter == "a", 3).otherwise(0)
    fault = (F.when(last == "", BLANK).when(F.col("copy") > 1, DUPLICATE)
             .when(~last.isin(*".!?"), TRUNCATED).otherwise(SOUND))
    return (role * 4 + fault).cast("byte")


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``turns`` (conv_id, turn, role, text).

    Returns ``conv_id``; ``gaps``, the turn numbers missing between the first
    and the last; the turns that are ``blank``, ``duplicate`` (role and text
    came before) or ``truncated`` (no end of a sentence), each counted for its
    first fault; ``illegal``, the pairs of neighbours whose roles may not
    follow each other; ``cost``; and ``audit``, one letter per edit: Keep,
    Rerole, Delete or Insert. Turns without a number come first. Null roles
    and texts count as blank. An empty table has no conversations; other
    columns are ignored.
    """
    small_batches(turns.sparkSession)
    rows, order = _ordered(turns)
    before = Window.partitionBy("conv_id", "role", "key_a", "key_b").orderBy("turn")
    last = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1).alias("last")  # the texts themselves stay where they are
    sorted_turns = (rows.select("conv_id", *order, last).repartition("conv_id").withColumn("copy", F.row_number().over(before))
                    .select("conv_id", *order, _kind().alias("kind")).sortWithinPartitions("conv_id", *order)
                    .select("conv_id", "turn", "kind"))
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, kinds, first, last, numbers = None, bytearray(), None, None, 0

        def result() -> tuple:
            gaps = 0 if first is None else last - first + 1 - numbers
            return conversation, gaps, *_described(bytes(kinds))

        for batch in batches:
            done = []
            for conv_id, turn, kind in zip(*(column.to_pylist() for column in batch.columns)):
                if conv_id != conversation or not kinds:
                    if kinds:
                        done.append(result())
                    conversation, kinds, first, last, numbers = conv_id, bytearray(), turn, None, 0
                kinds.append(kind)
                if turn is not None and turn != last:
                    first = turn if first is None else first
                    last, numbers = turn, numbers + 1
            yield _batch(done, names)
        if kinds:
            yield _batch([result()], names)

    return sorted_turns.mapInArrow(judge, ", ".join(f"{n} {'string' if n == 'audit' else 'long'}" for n in names))


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    texts = {"audit", "edit", "role", "text", "sha256"}
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.string() if n in texts else pa.int64()) for n, c in zip(names, columns)], names=names)


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of every conversation after the edits of ``repairs``.

    Returns ``conv_id``, ``place`` (from 0), ``edit``, ``role`` and ``text``.
    Inserted turns have an empty text. Each conversation's turns follow each
    other in one partition, in order. Conversations without a turn left have
    no row.
    """
    small_batches(turns.sparkSession)
    rows, order = _ordered(turns)
    audits = repairs.select("conv_id", "audit")  # sorted in front of the conversation's turns
    stream = (rows.withColumn("audit", F.lit(None).cast("string")).unionByName(audits, allowMissingColumns=True)
              .repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *order)
              .select("conv_id", "audit", "role", "text"))
    names = ["conv_id", "place", "edit", "role", "text"]

    def edit_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, state, place = "", 0, START, 0
        for batch in batches:
            done = []

            def put(edit: str, role: str, text: str) -> None:
                nonlocal state, place
                done.append((conv_id, place, edit, role, text))
                state, place = STATE_AFTER[{"s": "system", "u": "user", "a": "assistant"}[role[0]]], place + 1

            for conv_id, edits, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if edits is not None:
                    audit, at, state, place = edits, 0, START, 0
                else:
                    if audit[at] != DELETE:
                        put(audit[at], role if audit[at] == KEEP else FOLLOWS[state], text)
                    at += 1
                while audit[at:at + 1] == INSERT:
                    put(INSERT, FOLLOWS[state], "")
                    at += 1
            yield _batch(done, names)

    return stream.mapInArrow(edit_turns, "conv_id long, place long, edit string, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of each conversation's lines ``role:text``, joined by newlines.

    Takes the result of ``repaired_turns`` as it comes, with each
    conversation's turns in order in one partition, and reads it as a stream.
    """
    names = ["conv_id", "sha256"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state = None, None
        for batch in batches:
            done = []
            for conv_id, place, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if place == 0:
                    if state:
                        done.append((conversation, state.hexdigest()))
                    conversation, state = conv_id, hashlib.sha256()
                state.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield _batch(done, names)
        if state:
            yield _batch([(conversation, state.hexdigest())], names)

    return repaired.select("conv_id", "place", "role", "text").mapInArrow(digest, "conv_id long, sha256 string")
