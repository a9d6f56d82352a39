"""Tables of conversation turns, laid out in pieces of bounded length.

A piece holds the rows of one conversation whose turn numbers agree but for their last bits, so even a
conversation with a large part of all rows is spread over many tasks. Within a piece, rows are sorted
by turn (null first), role and a hash of the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE_BITS = 8
ORDER = ("turn", "role", "version")


def identified(turns: DataFrame, *others: str) -> DataFrame:
    """The rows with ``conv`` (the id, comparable when null), ``piece``, ``turn``, ``role``, ``text`` and ``version``.

    Null roles and texts count as empty. Rows without a turn number form the first piece.
    """
    turn = F.col("turn").cast("long")
    text = F.coalesce("text", F.lit(""))
    return turns.select(
        F.struct("conv_id").alias("conv"),
        F.coalesce(F.shiftright(turn, PIECE_BITS), F.lit(-(2**63))).alias("piece"),
        turn.alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        text.alias("text"),
        F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit("turn"), text).alias("b")).alias("version"),
        *others,
    )


def said_in_pieces(rows: DataFrame, distinct: bool = False) -> DataFrame:
    """What was said in each piece, in order: ``conv``, ``piece`` and ``said`` (role and text); equal rows once if ``distinct``."""
    gather = F.collect_set if distinct else F.collect_list
    in_order = F.sort_array(gather(F.struct(*ORDER, "text")))
    said = F.transform(in_order, lambda row: F.struct(row["role"].alias("role"), row["text"].alias("text")))
    return rows.groupBy("conv", "piece").agg(said.alias("said"))
