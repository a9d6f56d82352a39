"""Token counts, encoding and decoding against the tokenizers library, on odd made-up texts."""

import random

import pytest
from pyspark.sql import functions as F

from carelake.llm.automaton import encode_and_decode
from carelake.llm.token_counts import token_count
from carelake.llm.vocabulary import Vocabulary, read_vocabulary

# Made up for the test.
ODD = [
    None, "", " ", "  a  b", "a\n b\n\n c \t d", "<|endoftext|>x<|endoftext|> <|startoftext|> y", "'s it's I'LL don't",
    "\x1c a\x1cb \x85 x", "a" * 5000, "日本語のテキスト 漢字かな交じり文", "é ́x ΑΣ Σ İI ﬁ", "🙂🙂👨‍👩‍👧 a", "1234 56 7.8", "</w> a</w> <|endoftext",
    "ÀÉ's ÷×ß ÿx²ª µm º1½ Øre\xa0x naïve,",
]


def texts():
    rng = random.Random(3)
    return ODD + ["".join(rng.choice("ab éÉ÷\n\t'sS1.<>|日́ hetin") for _ in range(60)) for _ in range(400)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(texts())), "doc_id long, text string").withColumn("n", F.lit(1))


def test_counts_equal_the_library(docs):
    vocabulary = read_vocabulary("byte_bpe_50k.json")
    got = dict(docs.select("doc_id", token_count(F.col("text"), vocabulary)).collect())
    library = Vocabulary(vocabulary).library
    assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts())}


def test_codes_equal_the_library(docs):
    vocabulary = read_vocabulary("word_bpe_49k.json")
    rows = docs.select("doc_id", encode_and_decode(F.col("text"), vocabulary).alias("x")).select("doc_id", "x.*").collect()
    library = Vocabulary(vocabulary).library
    for row in rows:
        ids = library.encode(texts()[row.doc_id] or "", add_special_tokens=False).ids
        assert (row.ids, row.decoded) == (ids, library.decode(ids, skip_special_tokens=False))


def test_empty_table(docs):
    none = docs.where("false")
    assert none.select(token_count(F.col("text"), read_vocabulary("byte_bpe_50k.json"))).count() == 0
    assert none.select(encode_and_decode(F.col("text"), read_vocabulary("word_bpe_49k.json"))).count() == 0
