"""The corpus operators applied to a folder of tables: each job takes (spark, folder).

Where an operator returns texts, spans or ids, its job keeps counts and digests of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.automaton import encode_and_decode
from carelake.llm.decontamination import find_leaks
from carelake.llm.embedding_dedup import near_duplicate_vectors
from carelake.llm.fill_in_middle import fill_in_middle, restored_text
from carelake.llm.line_dedup import drop_shared_lines
from carelake.llm.quality import quality_score, train_quality
from carelake.llm.simhash import near_duplicate_groups
from carelake.llm.suffix_dedup import drop_repeated_strings
from carelake.llm.token_counts import token_count
from carelake.llm.token_files import read_tokens, write_tokens
from carelake.llm.vocabulary import read_vocabulary
from carelake.llm.window_dedup import drop_repeated_windows
from carelake.sources.tables import read_table, scratch_location

TOKEN_LIMIT = 1024
QUALITY_THRESHOLD = 0.3


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and whether it exceeds the context length it is meant for."""
    counted = read_table(spark, folder, "documents").select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), read_vocabulary("byte_bpe_50k.json")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def window_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat earlier passages of 20 words or more, and a digest of the rest."""
    cut = drop_repeated_windows(read_table(spark, folder, "documents"), window=20)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["last"] - span["first"] + 1)
    return cut.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))


def suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of each document lie in strings of 400 bytes or more that repeat, and a digest of the rest."""
    cut = drop_repeated_strings(read_table(spark, folder, "documents"), length=400)
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the group of near-duplicates it belongs to."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"), shingle=4, radius=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text decoded from them."""
    coded = encode_and_decode(F.col("text"), read_vocabulary("word_bpe_49k.json"))
    coded = read_table(spark, folder, "documents").select("doc_id", coded.alias("coded")).select("doc_id", "coded.*")
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of each document are shared by 10 documents or more, and a digest of the rest."""
    cut = drop_shared_lines(read_table(spark, folder, "documents"), min_docs=10, min_length=1)
    text = F.coalesce("text", F.lit(""))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as compressed token files, read them back, and give each document's place and checksum."""
    files = scratch_location(spark, "tokens")
    write_tokens(read_table(spark, folder, "documents"), files, read_vocabulary("byte_bpe_50k.json"), end=0)
    size = (F.octet_length("ids") / 4).cast("long")
    return read_tokens(spark, files).select("doc_id", "start", size.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality; a fifth of the ids is held out from learning, to measure the classifier on."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_quality(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def embedding_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate vectors of one label, and the one vector of each group to keep."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"), threshold=0.98)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items, word for word or reworded."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document laid out for fill-in-the-middle training, with digests of the output and of the text rebuilt from it."""
    made = fill_in_middle(read_table(spark, folder, "documents"))
    restored = restored_text(F.col("output"), F.col("form"))
    return made.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )
