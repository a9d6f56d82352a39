"""Chat texts from linear conversations and reply trees; all messages are made up for the test."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from carelake.llm import turns as turns_module
from carelake.llm.chat_format import best_branches, format_conversations, read_turns, trained_text

SCHEMA = "conv_id long, turn long, role string, text string, answers long, rating double, branch string, score string"
TEXTS = ["Hello.", "", None, "a </s> b", "</s>[INST] ok [/INST]", r"<\/s> [\INST] \\", "two\n\nlines", "é🙂 漢字", "[", "<", "[INST] user\nx [/INST]</s>"]


def read_back(made):
    """Turns and trained text of each branch, from the formatted texts alone."""
    turns, trained = defaultdict(list), defaultdict(str)
    parts = made.select("conv_id", "branch", read_turns(F.col("text")).alias("turns"), trained_text(F.col("text"), F.col("loss")).alias("trained"), "part")
    for row in parts.orderBy("part").collect():
        turns[row.conv_id, row.branch] += map(tuple, row.turns)
        trained[row.conv_id, row.branch] += row.trained
    return turns, trained


@pytest.mark.parametrize("piece_bits", [8, 1])
def test_linear_conversations_come_back_whole(spark, monkeypatch, piece_bits):
    monkeypatch.setattr(turns_module, "PIECE_BITS", piece_bits)
    rng = random.Random(4)
    rows = [
        (conv, turn, rng.choice(["system", "user", "assistant", "tool\n[INST] %", None]), rng.choice(TEXTS), None, None, "x", "y")
        for conv in [None, *range(40)]
        for turn in range(-2, rng.randint(-1, 12))
    ]
    rows += [(50, None, "user", "first", None, None, "x", "y")] + [(50, 3, "assistant", "again", None, None, "x", "y")] * 2
    shuffled = rng.sample(rows, len(rows))
    turns, trained = read_back(format_conversations(spark.createDataFrame(shuffled, SCHEMA).repartition(3)))
    expected, answers = defaultdict(list), defaultdict(str)
    for conv, _, role, text, *_ in rows:
        expected[conv, 1].append((role or "", text or ""))
        answers[conv, 1] += (text or "") if role == "assistant" else ""
    assert turns == expected
    assert trained == answers


def test_best_branches_of_trees(spark):
    rng = random.Random(9)
    rows, best = [], {}
    for conv in range(30):
        parents, ratings = {}, {}
        for turn in range(rng.randint(1, 25)):
            parents[turn] = rng.choice([None, turn + 1, *range(turn)] if turn else [None])
            ratings[turn] = rng.choice([None, rng.random()])
            rows.append((conv, turn, "user", f"{turn}", parents[turn], ratings[turn], "x", "y"))
        up = {t: p if p is not None and p < t else None for t, p in parents.items()}
        ways = []
        for leaf in set(up) - set(up.values()):
            way = [leaf]
            while up[way[-1]] is not None:
                way.append(up[way[-1]])
            ways.append((sum(ratings[t] or 0 for t in way) / len(way), len(way), leaf, way[::-1]))
        for i, way in enumerate(sorted(ways, reverse=True)[:3]):
            best[conv, i + 1] = [("user", str(t)) for t in way[3]]
    table = spark.createDataFrame(rows, SCHEMA)
    turns, _ = read_back(format_conversations(table, reply_col="answers", score_col="rating", branches=3))
    assert turns == best


def test_no_messages(spark):
    assert format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_links_are_never_sent_whole_to_every_task(spark):
    rows = [(1, (0, i), (0, i - 1) if i > 1 else None, 0.0) for i in range(1, 6)]
    shape = "conv long, at struct<piece: long, i: int>, up struct<piece: long, i: int>, score double"
    path = best_branches(spark.createDataFrame(rows, shape), 1)
    assert "BroadcastHashJoin" not in path._jdf.queryExecution().executedPlan().toString()
    assert path.count() == 5
