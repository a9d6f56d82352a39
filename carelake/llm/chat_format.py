"""Training texts from reply trees: the best branches of each conversation, written in a chat template.

Every message answers an earlier one, or starts a tree. Self-joins double the reach of each message's link
upwards until all roots are reached, so a branch of n messages takes about log2(n) joins. The same links
then add up the scores of each branch and list the messages on the chosen ones.

The template is ``[INST] role``, a line end, the text and `` [/INST]`` for what the model is given, and the text and
``</s>`` for what it answers. Where a text holds one of these control strings itself, a backslash is put into it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.sources.tables import stored
from carelake.llm.turns import ORDER, identified, said_in_pieces

ASSISTANT = "assistant"
_CONTROL = r"/?(?:s>|INST\])"
_TURN = r"(?s)\[INST\] [^\n]*\n.*? \[/INST\]|.*?</s>"


def escaped(text: Column) -> Column:
    """The text with a backslash more in all control strings, and in those that hold backslashes already."""
    return F.regexp_replace(text, rf"([<\[])(\\*{_CONTROL})", r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*{_CONTROL})", "$1$2")


def formatted_turn(role: Column, text: Column) -> Column:
    """One turn in the template. Roles other than the assistant's are written as in URLs."""
    given = F.concat(F.lit("[INST] "), F.url_encode(role), F.lit("\n"), escaped(text), F.lit(" [/INST]"))
    return F.when(role == ASSISTANT, F.concat(escaped(text), F.lit("</s>"))).otherwise(given)


def read_turns(text: Column) -> Column:
    """The turns that a formatted text was made from: array<struct<role, text>>."""

    def turn(part: Column) -> Column:
        given = part.startswith("[INST] ")
        role = F.when(given, F.url_decode(F.substring_index(F.substr(part, F.lit(8)), "\n", 1))).otherwise(ASSISTANT)
        start = F.when(given, F.instr(part, "\n") + 1).otherwise(1)
        end = F.when(given, F.length(part) - 8).otherwise(F.length(part) - 4)
        return F.struct(role.alias("role"), unescaped(F.substring(part, start, end - start + 1)).alias("text"))

    return F.transform(F.regexp_extract_all(text, F.lit(_TURN), F.lit(0)), turn)


def trained_text(text: Column, loss: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(loss, lambda span: unescaped(F.substring(text, span["start"] + 1, span["length"]))), "")


def _links(rows: DataFrame, linear: bool) -> DataFrame:
    """Where each message stands (``at``), the message that it answers (``up``), and its score."""
    in_piece = Window.partitionBy("conv", "piece").orderBy(*ORDER)
    numbered = rows.withColumn("i", F.row_number().over(in_piece))
    placed = stored(numbered.select("conv", F.struct("piece", "i").alias("at"), "turn", "reply_to", "score"))
    if linear:
        ends = placed.groupBy("conv", "at.piece").agg(F.max("at").alias("end"))
        earlier = ends.select("conv", "piece", F.lag("end").over(Window.partitionBy("conv").orderBy("piece")).alias("answered"))
        group, keys = "at.piece", ["conv", "piece"]
        placed = placed.withColumn("piece", F.col("at.piece"))
    else:
        turns = placed.where("turn is not null").groupBy("conv", F.col("turn").alias("reply_to"))
        earlier = turns.agg(F.max("at").alias("answered"))
        group, keys = "turn", ["conv", "reply_to"]
        placed = placed.withColumn("reply_to", F.when(F.col("reply_to") < F.col("turn"), F.col("reply_to")))
    before = F.lag("at").over(Window.partitionBy("conv", "at.piece", group).orderBy("at"))
    linked = placed.withColumn("before", before).join(earlier, keys, "left")
    return linked.select("conv", "at", F.coalesce("before", "answered").alias("up"), "score")


def best_branches(links: DataFrame, branches: int) -> DataFrame:
    """The messages on the ``branches`` best ways from a root to a leaf of each conversation: (conv, branch, at).

    A branch is rated by the mean score of its messages; of equal ones, the longer, then the later comes first.
    """
    # Compressed files are far smaller than their rows in memory, so Spark must not send such tables to every task by their size.
    links = stored(links).hint("merge")
    one = F.lit(1).cast("long")
    # Each table leads from a message to the one 1, 2, 4, ... answers above it, with the scores on the way.
    jumps = [links.where("up is not null").select("conv", F.col("at").alias("here"), "up", F.col("score").alias("more"), one.alias("n"))]
    while not jumps[0].isEmpty():
        above = jumps[0].toDF("conv", "up", "top", "further", "m")
        both = jumps[0].join(above, ["conv", "up"])
        jumps.insert(0, stored(both.selectExpr("conv", "here", "top as up", "more + further as more", "n + m as n")).hint("merge"))
    jumps = jumps[1:]

    leaves = links.join(links.select("conv", F.col("up").alias("at")), ["conv", "at"], "left_anti")
    rated = leaves.selectExpr("conv", "at as leaf", "at as here", "0D as total", "1L as size")
    for jump in jumps:
        rated = rated.join(jump, ["conv", "here"], "left").selectExpr(
            "conv", "leaf", "coalesce(up, here) as here", "total + coalesce(more, 0D) as total", "size + coalesce(n, 0L) as size"
        )
    roots = links.select("conv", F.col("at").alias("here"), "score")
    rated = rated.join(roots, ["conv", "here"]).withColumn("mean", (F.col("total") + F.col("score")) / F.col("size"))
    best_first = Window.partitionBy("conv").orderBy(F.desc("mean"), F.desc("size"), F.desc("leaf"))
    chosen = rated.withColumn("branch", F.row_number().over(best_first)).where(F.col("branch") <= branches)

    found = chosen.select("conv", "branch", F.col("leaf").alias("here"))
    for jump in jumps:
        both = F.explode(F.array_compact(F.array("here", "up")))
        found = found.join(jump, ["conv", "here"], "left").select("conv", "branch", both.alias("here"))
    return found.withColumnRenamed("here", "at")


def format_conversations(
    messages: DataFrame, reply_col: str | None = None, score_col: str | None = None, branches: int = 1
) -> DataFrame:
    """Write the best branches of each conversation as training texts.

    ``messages`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``. ``reply_col`` names the column with the turn that a
    message answers; if that is null or not an earlier turn, the message starts a tree. Without the column, each message answers the
    one before it. ``score_col`` names the messages' scores; null counts as 0. Rows of one turn follow each other in the order of
    role and text hash, and those without a turn come first. Null roles and texts count as empty, and null is a conversation id
    like any other.

    Returns ``conv_id``, ``branch`` (1 is the best), ``text`` and ``loss``: where the assistant's texts stand in it, as
    array<struct<start, length>> in characters. Most branches have one row; very long ones go on in further ``parts``, in the
    order of ``part``.
    """
    reply_to = F.col(reply_col).cast("long") if reply_col else F.lit(None).cast("long")
    score = F.coalesce(F.col(score_col).cast("double"), F.lit(0.0)) if score_col else F.lit(0.0)
    rows = identified(messages, reply_to.alias("reply_to"), score.alias("score"))
    path = best_branches(_links(rows, linear=reply_col is None), branches)
    pieces = path.groupBy("conv", "branch", "at.piece").agg(F.sort_array(F.collect_list("at.i")).alias("places"))
    whole = Window.partitionBy("conv", "branch")
    pieces = pieces.withColumns({"part": F.row_number().over(whole.orderBy("piece")), "parts": F.count(F.lit(1)).over(whole)})

    def written(place: Column) -> Column:
        said = F.get("said", place - 1)
        return F.struct(formatted_turn(said["role"], said["text"]).alias("text"), (said["role"] == ASSISTANT).alias("trained"))

    def add(so_far: Column, turn: Column) -> Column:
        span = F.struct(so_far["end"].alias("start"), (F.length(turn["text"]) - len("</s>")).alias("length"))
        spans = F.when(turn["trained"], F.array_append(so_far["spans"], span)).otherwise(so_far["spans"])
        return F.struct((so_far["end"] + F.length(turn["text"])).alias("end"), spans.alias("spans"))

    nothing = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start: int, length: int>>").alias("spans"))
    return (
        pieces.join(said_in_pieces(rows), ["conv", "piece"])
        .withColumn("turns", F.transform("places", written))
        .select(
            "conv.conv_id",
            "branch",
            "part",
            "parts",
            F.array_join("turns.text", "").alias("text"),
            F.aggregate("turns", nothing, add, lambda all_turns: all_turns["spans"]).alias("loss"),
        )
    )
