"""Conversation repair against a search through all edits. All conversations are made up for the test."""

from __future__ import annotations

import heapq
import random
import re
from hashlib import sha256

import pytest

from kestrel.llm.dialogue_repair import cheapest_edits, conversation_digests, conversation_repairs, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, edit string"  # ``edit`` is a column of the result, too


def search(turns: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """Cost, edits and roles of the cheapest repair of turns given as role letter and fault; tries edits in order of cost."""
    queue = [(0, "", 0, "")]
    while True:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, roles
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        for new in "ua":
            heapq.heappush(queue, (cost + 3, edits + "I", at, roles + new))
        if at < len(turns):
            role, fault = turns[at]
            heapq.heappush(queue, (cost + 4, edits + "D", at + 1, roles))
            if fault not in ("blank", "duplicate"):
                more = 3 if fault == "truncated" else 0
                heapq.heappush(queue, (cost + more, edits + "K", at + 1, roles + role))
                for new in "ua":
                    heapq.heappush(queue, (cost + more + 3, edits + "R", at + 1, roles + new))


def test_edits_equal_a_full_search():
    draw = random.Random(3)
    faults = ["sound", "blank", "duplicate", "truncated"]
    for _ in range(1500):
        turns = [(draw.choice("ssuuuaaax"), draw.choices(faults, [6, 1, 1, 2])[0]) for _ in range(draw.randint(0, 7))]
        codes = bytes("xsua".index(role) * 4 + faults.index(fault) for role, fault in turns)
        assert cheapest_edits(codes) == search(turns)[:2], turns


def plain_repair(rows: list) -> tuple:
    """The expected result for one conversation's rows, in order."""
    turns = [(r.role or " ", r.text if r.text is not None else " ") for r in rows]
    kinds = []
    for i, (role, text) in enumerate(turns):
        ends = text.rstrip(" \t\n\v\f\r")[-1:]
        kinds.append("blank" if not ends else "duplicate" if turns[i] in turns[:i] else "truncated" if ends not in ".!?" else "sound")
    cost, audit, roles = search([(role[:1], kind) for (role, _), kind in zip(turns, kinds)])
    numbers = {r.turn for r in rows if r.turn is not None}
    lines, left, roles = [], list(turns), list(roles)
    for edit in audit:
        role, text = ("", "") if edit == "I" else left.pop(0)
        if edit != "D":
            new = roles.pop(0)
            lines.append(f"{role if edit == 'K' else {'u': 'user', 'a': 'assistant'}[new]}:{text}")
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *[kinds.count(k) for k in ("blank", "duplicate", "truncated")],
            sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])),
            cost, audit, sha256("\n".join(lines).encode()).hexdigest() if lines else None)


@pytest.fixture(scope="module")
def turns(spark):
    draw = random.Random(5)
    rows = []
    for conversation in range(60):
        for turn in range(draw.randint(1, 8)):
            role = draw.choice(["system", "user", "user", "assistant", "assistant", "tool", None])
            text = draw.choice(["Fine.", "Is it?", "cut off in", "So it is! \n", "", " \t", None, "è漢."])
            rows += [(conversation, None if draw.random() < 0.05 else turn * draw.choice([1, 1, 2]) + conversation, role, text, "x")] * draw.choice([1, 1, 1, 2])
    rows += [(1000, turn, "user" if turn % 2 == 0 else "assistant", f"Turn {turn}.", "x") for turn in range(3000)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_conversations(turns):
    repairs = conversation_repairs(turns)
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repaired_turns(turns, repairs)).collect()}
    found = {r.conv_id: (*r[1:], digests.get(r.conv_id)) for r in repairs.collect()}
    rows: dict[int, list] = {}
    for row in turns.collect():
        rows.setdefault(row.conv_id, []).append(row)
    long = found.pop(1000)
    assert long[:6] == (0, 0, 0, 0, 0, 0) and long[6] == "K" * 3000
    del rows[1000]
    assert found.keys() == rows.keys()
    for conversation, its_rows in rows.items():
        numbers = [r.turn for r in its_rows]
        its_rows.sort(key=lambda r: (r.turn is not None, r.turn or 0))
        if all(a == b or (a.role, a.text) == (b.role, b.text) for a in its_rows for b in its_rows if a.turn == b.turn):
            assert found[conversation] == plain_repair(its_rows), (conversation, numbers)


def test_repaired_turns_and_empty_table(spark, turns):
    repaired = repaired_turns(turns, conversation_repairs(turns))
    by_conversation: dict[int, list] = {}
    for row in repaired.collect():
        by_conversation.setdefault(row.conv_id, []).append(row)
    for rows in by_conversation.values():
        assert [r.place for r in rows] == list(range(len(rows)))
        assert re.fullmatch("s?(ua)+", "".join(r.role[0] for r in rows))
        assert all(r.text == "" for r in rows if r.edit == "I")
    nothing = spark.createDataFrame([], SCHEMA)
    assert conversation_repairs(nothing).count() == repaired_turns(nothing, conversation_repairs(nothing)).count() == 0
