"""Patient records that describe one person, found despite typing errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.operators.components import connected_components
from carelake.sources.tables import stored


def matching_name() -> Column:
    """Family and given names in lower case, letters only; NULL when either is NULL or no letter is left."""
    letters = F.regexp_replace(F.lower(F.concat("family_name", "given_names")), r"\P{L}+", "")
    return F.when(letters != "", letters)


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of nodes with one date of birth whose names differ in at most a fifth of the longer one's letters.

    ``names`` holds ``node``, ``date_of_birth`` and ``name``, each name once for a date. A typing error breaks at most two of
    a name's pairs of neighbouring letters. So of two names with at most k errors, the 2k + 1 rarest pairs of one hold a pair
    that is among the other's. Only names that meet there are compared.
    """
    size = F.char_length("name")
    pairs = F.transform(F.sequence(F.lit(1), size - 1), lambda i: F.substring(F.col("name"), i, F.lit(2)))
    # A name of fewer than four letters allows no error, and equal names are one node.
    placed = names.where(size >= 4).select("*", F.posexplode(pairs).alias("place", "letters"))
    counts = placed.groupBy("date_of_birth", "letters").agg(F.count(F.lit(1)).alias("n"))
    rarest = Window.partitionBy("node").orderBy("n", "letters", "place")
    keys = (
        placed.join(counts, ["date_of_birth", "letters"])
        .withColumn("rank", F.row_number().over(rarest))
        .where(F.col("rank") <= 2 * F.floor(size / 4) + 1)
        .select("date_of_birth", "letters", "place", "node", "name", size.alias("size"))
    )
    keys = stored(keys)
    a, b = keys.alias("a"), keys.alias("b")
    errors = F.floor(F.col("b.size") / 5).cast("int")
    meet = (
        (F.col("a.date_of_birth") == F.col("b.date_of_birth"))
        & (F.col("a.letters") == F.col("b.letters"))
        & (F.struct("a.size", "a.node") < F.struct("b.size", "b.node"))
        & (F.col("b.size") - F.col("a.size") <= errors)
        & (F.abs(F.col("a.place") - F.col("b.place")) <= errors)
    )
    close = F.levenshtein("a.name", "b.name") <= errors
    return a.join(b, meet).where(close).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def person_index(records: DataFrame) -> DataFrame:
    """Each record with the least record id of its person and the number of that person's records.

    ``records`` holds ``record_id``, ``date_of_birth``, ``family_name`` and ``given_names``. Two records match when they have
    one date of birth and similar names (see `similar_names`); records linked through others are one person. A record without
    a date of birth or a name matches none.
    """
    named = stored(records.select("record_id", "date_of_birth", matching_name().alias("name")))
    known = named.where("date_of_birth is not null and name is not null")
    names = stored(known.groupBy("date_of_birth", "name").agg(F.min("record_id").alias("node")))
    people = names.join(connected_components(similar_names(names)), "node", "left").select(
        "date_of_birth", "name", F.coalesce("component", "node").alias("person_id")
    )
    placed = named.join(people, ["date_of_birth", "name"], "left").select("record_id", F.coalesce("person_id", "record_id").alias("person_id"))
    sizes = placed.groupBy("person_id").agg(F.count(F.lit(1)).alias("person_records"))
    return placed.join(sizes, "person_id").select("record_id", "person_id", "person_records")
