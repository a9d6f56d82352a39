"""Dropping lines that many documents share, such as menus, licences and footers."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """What makes two lines the same: no white space at the ends, ASCII letters in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def drop_shared_lines(
    docs: DataFrame, min_docs: int = 10, min_length: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every line whose key occurs in at least ``min_docs`` documents.

    Keys shorter than ``min_length`` characters always stay. Returns one row per input row: ``document``
    (the row's other columns as a struct, so their names can't clash), ``doc_id``, ``text`` (the lines
    left, null for a null text), ``n_lines`` and ``n_dropped``. A null or empty text is one empty
    line. Rows that agree in id and text count as one document; null is an id like any other.

    Keys are compared by two 64-bit hashes. Only hashes are shuffled for counting; a line that a
    large part of the corpus shares is counted on the map side and its join is left to adaptive
    skew splitting.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (id_col, text_col)]
    rows = docs.select(
        F.struct(*others, F.lit(None).cast("string").alias(" ")).alias("document"),
        F.col(id_col).alias("doc_id"),
        F.col(text_col).alias("text"),
        F.xxhash64(text_col).alias("version"),
    )
    key = line_key(F.col("line"))
    lines = (
        rows.select("doc_id", "version", F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n", -1)).alias("place", "line"))
        .select("doc_id", "version", "place", F.when(F.length(key) >= min_length, key).alias("key"))
        .select(
            "doc_id",
            "version",
            "place",
            F.when(F.col("key").isNotNull(), F.xxhash64("key")).alias("h1"),
            F.when(F.col("key").isNotNull(), F.xxhash64(F.lit("line"), "key")).alias("h2"),
        )
    )
    shared = (
        lines.where("h1 is not null")
        .select("h1", "h2", "doc_id")
        .distinct()
        .groupBy("h1", "h2")
        .agg(F.count(F.lit(1)).alias("docs"))
        .where(F.col("docs") >= min_docs)
        .select("h1", "h2", F.lit(True).alias("shared"))
    )
    # One flag per line, in order; documents without a shared line need none.
    flags = (
        lines.join(shared, ["h1", "h2"], "left")
        .groupBy(F.col("doc_id").alias("flag_id"), F.col("version").alias("flag_version"))
        .agg(
            F.array_sort(F.collect_set(F.struct("place", F.coalesce("shared", F.lit(False)).alias("shared")))).shared.alias("drop"),
            F.max("shared").alias("any"),
        )
        .where("any")
        .drop("any")
    )
    same = F.col("doc_id").eqNullSafe(F.col("flag_id")) & (F.col("version") == F.col("flag_version"))
    cut = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    kept = F.filter(cut, lambda line, i: ~F.col("drop")[i])
    return (
        rows.join(flags, same, "left")
        .withColumn("kept", F.when(F.col("drop").isNotNull(), kept))
        .select(
            "document",
            "doc_id",
            F.when(F.col("drop").isNull(), F.col("text")).otherwise(F.array_join("kept", "\n")).alias("text"),
            F.size(cut).cast("long").alias("n_lines"),
            F.when(F.col("drop").isNull(), 0).otherwise(F.size("drop") - F.size("kept")).cast("long").alias("n_dropped"),
        )
    )
