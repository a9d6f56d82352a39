"""Repair of conversations whose turns don't alternate, at the least cost.

A repaired conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn. Turns can be kept, given another role or deleted, and empty turns can be
inserted; each edit has a price, and the cheapest edits are looked for.

For the search a turn is a symbol: the first letter of its role and its fault. The search knows four
states (nothing yet; after a system, user or assistant turn), so a symbol is a 4 x 4 table of costs from
state to state. Tables combine by min-plus products: costs add up along a way, and the least of all ways
counts. A run of equal symbols takes a few products of cached powers of two, whatever its length.

Products can be grouped at will, so a long conversation is cut into pieces that are worked on apart: first the
costs of each piece, then the prospects behind each, then its edits.
"""

from __future__ import annotations

import functools
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.line_dedup import WHITE_SPACE
from carelake.sources.tables import stored
from carelake.llm.turns import ORDER, identified, said_in_pieces

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3

_START, _SYSTEM, _USER, _ASSISTANT = range(4)
# The state after the next user or assistant turn: a user turn comes next except after a user turn.
_DUE = (_USER, _USER, _ASSISTANT, _USER)
_NAMES = {_USER: "user", _ASSISTANT: "assistant"}
# Where a kept turn leads from the states that allow it.
_KEPT = {
    "s": {_START: _SYSTEM},
    "u": {_START: _USER, _SYSTEM: _USER, _ASSISTANT: _USER},
    "a": {_USER: _ASSISTANT},
}
_LEGAL = ("su", "ua", "au")
_NEVER = 2**60


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least costs over the table ``a`` and then ``b``, which is a table or one column of it."""
    return np.minimum((a[:, :, None] + b.reshape(1, 4, -1)).min(axis=1), _NEVER).reshape(b.shape)


def _insertions() -> np.ndarray:
    one = np.full((4, 4), _NEVER)
    one[range(4), _DUE] = INSERT
    np.fill_diagonal(one, 0)
    return _product(one, _product(one, one))


_INSERTED = _insertions()


@functools.cache
def _edits(symbol: str) -> dict[str, tuple[int, dict[int, int]]]:
    """What can be done with a turn: initial of the edit, its cost, and the state after each state."""
    role, fault = symbol
    edits = {"D": (DELETE, {state: state for state in range(4)})}
    if fault not in "bd":
        extra = TRUNCATED if fault == "t" else 0
        edits["K"] = KEEP + extra, _KEPT.get(role, {})
        edits["R"] = REROLE + extra, dict(enumerate(_DUE))
    return edits


@functools.cache
def _power(symbol: str, exponent: int) -> np.ndarray:
    """Costs over 2 ** ``exponent`` turns of one symbol, with insertions before each."""
    if exponent:
        half = _power(symbol, exponent - 1)
        return _product(half, half)
    costs = np.full((4, 4), _NEVER)
    for cost, moves in _edits(symbol).values():
        for state, following in moves.items():
            costs[state, following] = min(cost, costs[state, following])
    return _product(_INSERTED, costs)


def _over_run(symbol: str, size: int, after: np.ndarray) -> np.ndarray:
    """Costs before a run of equal turns, given those after it."""
    for exponent in range(size.bit_length()):
        if size >> exponent & 1:
            after = _product(_power(symbol, exponent), after)
    return after


def _rows(shape: str) -> list[tuple[str, int]]:
    """Symbol and number of equal copies of each row of a piece, from text such as ``u.1 at2``."""
    return [(row[:2], int(row[2:])) for row in shape.split()]


def _runs(shape: str) -> list[tuple[str, int]]:
    """The symbols of all turns of a piece, equal neighbours collapsed. Further copies of a row are duplicates."""
    turns = []
    for symbol, copies in _rows(shape):
        turns += [(symbol, 1), (symbol if symbol[1] == "b" else symbol[0] + "d", copies - 1)]
    return [(symbol, sum(n for _, n in same)) for symbol, same in groupby((t for t in turns if t[1]), key=lambda t: t[0])]


@functools.lru_cache(maxsize=4096)
def piece_costs(shape: str) -> list[int]:
    """The least cost over a piece from each state to each, row by row."""
    costs = np.where(np.eye(4, dtype=bool), 0, _NEVER)
    for symbol, size in reversed(_runs(shape)):
        costs = _over_run(symbol, size, costs)
    return costs.ravel().tolist()


def prospects(chain: list[dict]) -> list[dict]:
    """For each piece of a conversation, the cost of all that follows it from each state."""
    after = _INSERTED[:, [_START, _ASSISTANT]].min(axis=1)
    found = []
    for link in reversed(chain):
        found.append({"piece": link["piece"], "after": after.tolist(), "entries": 4})
        after = _product(np.array(link["costs"]).reshape(4, 4), after)
    found[-1]["entries"] = 1  # the first piece can only start from nothing
    return found


def _unrolled(symbol: str, size: int, state: int, end: np.ndarray) -> tuple[str, int]:
    """The cheapest edits of a run from a state, and the state after them; ties go to the first in the alphabet."""
    if symbol[1] in "bd":
        return "D" * size, state  # nothing else is allowed, and insertions can wait
    edits, letters = _edits(symbol), []
    costs = [end]
    for _ in range(size):
        costs.append(_product(_power(symbol, 0), costs[-1]))
    while size:
        for letter in "DIKR":
            cost, moves, rest = (INSERT, dict(enumerate(_DUE)), size) if letter == "I" else (*edits[letter], size - 1)
            if state in moves and cost + costs[rest][moves[state]] == costs[size][state]:
                break
        letters.append(letter)
        state, size = moves[state], rest
    return "".join(letters), state


def piece_edits(shape: str, after: list[int], entries: int) -> list[dict]:
    """The cheapest edits of a piece from each of the first ``entries`` states, the state each ends in and the cost up to the end."""
    runs = _runs(shape)
    behind = [np.array(after)]
    for symbol, size in reversed(runs):
        behind.append(_over_run(symbol, size, behind[-1]))
    ways = []
    for state in range(entries):
        audit = ""
        for (symbol, size), end in zip(runs, behind[-2::-1]):
            letters, state = _unrolled(symbol, size, state, end)
            audit += letters
        ways.append({"audit": audit, "exit": state, "cost": int(behind[-1][len(ways)])})
    return ways


def chosen_edits(chain: list[dict]) -> dict:
    """The edits of a conversation from those of its pieces, with the pairs of turns whose order isn't legal."""
    state, entries, illegal, last = _START, [], 0, None
    for link in chain:
        way = link["ways"][state]
        entries.append({"piece": link["piece"], "entry": state, "audit": way["audit"]})
        state = way["exit"]
        roles = [(symbol[0], size) for symbol, size in _runs(link["shape"])]
        illegal += sum(size - 1 for _, size in roles)
        illegal += sum(a + b not in _LEGAL for (a, _), (b, _) in zip(roles, roles[1:]))
        illegal += last is not None and last + roles[0][0] not in _LEGAL
        last = roles[-1][0]
    entries[-1]["audit"] += {_SYSTEM: "II", _USER: "I"}.get(state, "")
    cost = chain[0]["ways"][_START]["cost"]
    return {"audit": "".join(e["audit"] for e in entries), "illegal": illegal, "cost": cost, "entries": entries}


def outcome(shape: str, audit: str, state: int) -> list[dict]:
    """What edits leave of a piece: each turn's row (null: inserted) and its new role (null: as it was)."""
    left, at = [], 0

    def insert() -> None:
        nonlocal at, state
        while audit[at : at + 1] == "I":
            state, at = _DUE[state], at + 1
            left.append({"row": None, "role": _NAMES[state]})

    for row, (symbol, copies) in enumerate(_rows(shape)):
        insert()
        letter = audit[at]
        if letter != "D":
            state = _KEPT[symbol[0]][state] if letter == "K" else _DUE[state]
            left.append({"row": row, "role": None if letter == "K" else _NAMES[state]})
        at += copies
    insert()
    return left


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find the faults of conversations and the cheapest edits that make them alternate.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``; others are ignored. A conversation's rows
    are taken by ``turn``, nulls first; those of one turn by role and a hash of the text. Null roles and texts
    count as empty, and null is a conversation id like any other. A row has one fault at most: ``blank`` (white space alone),
    ``duplicate`` (role and text came before) or ``truncated`` (no end mark at the end). Blank rows and duplicates must go.

    Returns two tables. The first has a row for each conversation: ``conv_id``, ``gaps`` in the turn numbers, the rows
    with each fault, ``illegal`` (neighbours whose roles can't follow each other), ``cost`` and ``audit`` (the initials of
    all edits in order: Keep, Rerole, Delete, Insert). The second has the repaired ``turns`` (role and text) of each
    ``conv_id``: in one row for most, and in the order of ``part`` where there are several ``parts``.
    """
    rows = identified(turns)
    seen_text = F.btrim("text", F.lit(WHITE_SPACE))
    fault = F.when(seen_text == "", "b").when(F.right(seen_text, F.lit(1)).isin(".", "!", "?"), ".").otherwise("t")
    # Equal rows of one turn become one row with a count before anything is shuffled.
    counted = rows.groupBy("conv", "piece", *ORDER, fault.alias("fault")).agg(F.count(F.lit(1)).alias("n"))
    first = counted.groupBy("conv", "role", "version").agg(F.min(F.struct("turn")).alias("first"))
    again = (F.col("fault") != "b") & (F.struct("turn") > F.col("first"))
    initial = F.substring("role", 1, 1)
    marked = counted.join(first, ["conv", "role", "version"]).select(
        "conv",
        "piece",
        *ORDER,
        F.concat(
            F.when(initial.isin("s", "u", "a"), initial).otherwise("x"), F.when(again, "d").otherwise(F.col("fault"))
        ).alias("symbol"),
        "n",
    )
    own = F.substring("symbol", 2, 1)
    pieces = stored(
        marked.groupBy("conv", "piece")
        .agg(
            F.sort_array(F.collect_list(F.struct(*ORDER, "symbol", "n"))).alias("rows"),
            F.sum(F.when(own == "b", F.col("n")).otherwise(0)).alias("blank"),
            F.sum(F.when(own == "b", 0).when(own == "d", F.col("n")).otherwise(F.col("n") - 1)).alias("duplicate"),
            F.count_if(own == "t").alias("truncated"),
        )
        .withColumn("shape", F.array_join(F.transform("rows", lambda r: F.concat(r["symbol"], r["n"].cast("string"))), " "))
    )
    costs = F.udf(piece_costs, "array<long>", useArrow=True)
    ahead = F.udf(prospects, "array<struct<piece: long, after: array<long>, entries: int>>", useArrow=True)
    edits = F.udf(piece_edits, "array<struct<audit: string, exit: int, cost: long>>", useArrow=True)
    choose = F.udf(
        chosen_edits,
        "struct<audit: string, illegal: long, cost: long, entries: array<struct<piece: long, entry: int, audit: string>>>",
        useArrow=True,
    )
    left = F.udf(outcome, "array<struct<row: int, role: string>>", useArrow=True)

    links = pieces.select("conv", F.struct("piece", costs("shape").alias("costs")).alias("link"))
    behind = links.groupBy("conv").agg(F.sort_array(F.collect_list("link")).alias("chain")).select("conv", F.inline(ahead("chain")))
    numbers = F.array_distinct(F.array_compact("rows.turn"))
    solved = stored(
        pieces.join(behind, ["conv", "piece"])
        .withColumns({"numbers": numbers, "link": F.struct("piece", "shape", edits("shape", "after", "entries").alias("ways"))})
        .groupBy("conv")
        .agg(
            (F.max(F.array_max("numbers")) - F.min(F.array_min("numbers")) + 1 - F.sum(F.size("numbers"))).alias("gaps"),
            *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")],
            F.sort_array(F.collect_list("link")).alias("chain"),
        )
        .withColumn("chosen", choose("chain"))
        .drop("chain")
    )
    gaps = F.coalesce("gaps", F.lit(0)).alias("gaps")
    report = solved.select("conv.conv_id", gaps, "blank", "duplicate", "truncated", "chosen.illegal", "chosen.cost", "chosen.audit")


    def turn_left(t: Column) -> Column:
        said = F.get("said", t["row"])
        return F.struct(F.coalesce(t["role"], said["role"]).alias("role"), F.coalesce(said["text"], F.lit("")).alias("text"))

    repaired = (
        solved.select("conv", F.size("chosen.entries").alias("parts"), F.posexplode("chosen.entries").alias("part", "entry"))
        .withColumn("piece", F.col("entry.piece"))
        .join(pieces.select("conv", "piece", "shape"), ["conv", "piece"])
        .withColumn("left", left("shape", "entry.audit", "entry.entry"))
        .join(said_in_pieces(rows, distinct=True), ["conv", "piece"])
        .select("conv.conv_id", "part", "parts", F.transform("left", turn_left).alias("turns"))
    )
    return report, repaired
