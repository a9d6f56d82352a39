"""Conversation repair against a search over all edits; the conversations are made up for the test."""

import heapq
import random
import re
from collections import defaultdict

import pytest

from carelake.llm import turns as turns_module
from carelake.llm.conversation_repair import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost int, piece string"
NAMES = {"u": "user", "a": "assistant"}


def faults(rows):
    seen, found = set(), []
    for role, text in rows:
        visible = text.strip(" \t\n\x0b\x0c\r")
        found.append("b" if not visible else "d" if (role, text) in seen else "t" if visible[-1] not in ".!?" else ".")
        seen.add((role, text))
    return found


def cheapest(rows):
    """Cost, initials and outcome of the cheapest edits, by trying them in the order of cost and initials."""
    marks = faults(rows)
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, i, roles, out = heapq.heappop(queue)
        if (i, roles[:1] == "s", roles[-1:]) in done:
            continue
        done.add((i, roles[:1] == "s", roles[-1:]))
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, list(out)
        due = "a" if roles.endswith("u") else "u"
        steps = [(3, "I", i, due, (NAMES[due], ""))]
        if i < len(rows):
            role, text = rows[i]
            extra = 3 if marks[i] == "t" else 0
            steps.append((4, "D", i + 1, "", None))
            if marks[i] in ".t":
                steps.append((3 + extra, "R", i + 1, due, (NAMES[due], text)))
                if role[:1] == due or (role[:1] == "s" and not roles):
                    steps.append((extra, "K", i + 1, role[:1], (role, text)))
        for price, letter, at, more, kept in steps:
            heapq.heappush(queue, (cost + price, audit + letter, at, roles + more, out + ((kept,) if kept else ())))


def expected(rows):
    turns = [t for t, _, _ in rows if t is not None]
    rows = [(role or "", text or "") for _, role, text in rows]
    marks = faults(rows)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, out = cheapest(rows)
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    return (gaps, marks.count("b"), marks.count("d"), marks.count("t"), illegal, cost, audit), out


def conversations():
    rng = random.Random(5)
    roles = ["system", "user", "assistant", "user", "assistant", "tool", None, ""]
    texts = ["Yes.", "No!", "Is it?", "It is", " ", None, "Fine. \n", "42"]
    made = {}
    for i in range(150):
        turn, rows = rng.randint(-3, 3), []
        for _ in range(rng.randint(1, 12)):
            role = rng.choice(roles[: rng.choice([3, 5, 8])])
            text = rng.choice(texts) if rng.random() < 0.6 else f"{rng.random()}."
            rows += [(turn, role, text)] * rng.choice([1, 1, 1, 3])
            turn += rng.choice([1, 1, 1, 2])
        made[i] = rows
    made[None] = [(None, "user", "Hi."), (0, "user", "Hi."), (1, "assistant", "Hello.")]
    made[900] = [(None, "user", "Hi.")] * 2
    made[901] = [(i, "assistant", f"{i}.") for i in range(40)]
    return made


@pytest.mark.parametrize("piece_bits", [8, 1])
def test_repairs_equal_a_search_over_all_edits(spark, monkeypatch, piece_bits):
    monkeypatch.setattr(turns_module, "PIECE_BITS", piece_bits)
    made = conversations()
    rows = [(conv, *row, 1, "x") for conv, turns in made.items() for row in turns]
    random.Random(1).shuffle(rows)
    report, repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4))
    got = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    left = defaultdict(list)
    for row in repaired.orderBy("part").collect():
        left[row.conv_id] += map(tuple, row.turns)
    assert got.keys() == made.keys()
    for conv, turns in made.items():
        assert (got[conv], left[conv]) == expected(turns), turns


def test_no_turns(spark):
    report, repaired = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.count() == repaired.count() == 0
