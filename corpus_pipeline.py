"""From raw documents to a training corpus: the corpus operators as stages, each stored before the next.

Every stage takes (spark, docs, folder), where ``folder`` holds the side tables (labels, benchmark). All
but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.automaton import encode_and_decode
from carelake.llm.decontamination import find_leaks
from carelake.llm.jobs import QUALITY_THRESHOLD
from carelake.llm.line_dedup import drop_shared_lines
from carelake.llm.quality import quality_score, train_quality
from carelake.llm.simhash import near_duplicate_groups
from carelake.llm.vocabulary import read_vocabulary
from carelake.sources.tables import read_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = train_quality(docs, read_table(spark, folder, "labels"))
    return docs.where(quality_score(F.col("text"), model) >= QUALITY_THRESHOLD)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the lines that 10 documents or more share; ``n_chars`` follows the text."""
    cut = drop_shared_lines(docs, min_docs=10)
    changed = {"doc_id": F.col("doc_id"), "text": F.col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        changed["n_chars"] = F.when(F.col("n_dropped") > 0, length).otherwise(F.col("document.n_chars"))
    return cut.select(*[changed.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates; rows without an id stay."""
    groups = near_duplicate_groups(docs, shingle=4, radius=4)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold benchmark items; rows without an id are told apart by their text."""
    row = F.struct("doc_id", F.xxhash64("text").alias("text"))
    leaks = find_leaks(docs.select(row.alias("doc_id"), "text"), read_table(spark, folder, "benchmark"))
    packed = docs.select(row.alias("row"), F.struct(*docs.columns).alias("document"))  # a column may have any name
    return packed.join(leaks.select(F.col("doc_id").alias("row")).distinct(), "row", "left_anti").select("document.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document, with the text they decode to."""
    coded = encode_and_decode(F.col("text"), read_vocabulary("word_bpe_49k.json"))
    return docs.select("doc_id", coded.alias("coded")).select("doc_id", "coded.ids", "coded.decoded")


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_boilerplate),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
