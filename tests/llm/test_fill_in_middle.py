"""Fill-in-the-middle texts against a plain version; the texts are made up for the test."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from carelake.llm.fill_in_middle import WaveletMatrix, fill_in_middle, restored_text

UNIT = re.compile("[\x20\x09-\x0d]*[^\x20\x09-\x0d]+|[\x20\x09-\x0d]+")


def texts():
    rng = random.Random(8)
    odd = [None, "", " ", "\n\t ", "a", " a", "a ", "  a  b\n", "x <S> y", "<P", "é🙂 \xa0 漢字 ", "a" * 3000, "w " * 70_000, "<<S", "\x1c \x85"]
    return odd + ["".join(rng.choice("ab é\n\t🙂<") for _ in range(rng.randint(0, 80))) for _ in range(300)]


def plain_version(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_equal_a_plain_version_and_restore_the_text(spark):
    rows = [(i * 7, t) for i, t in enumerate(texts())] + [(None, "some words without an id"), (7, "a repeated id")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, form string, cut int").repartition(3)
    made = fill_in_middle(docs).withColumn("text", restored_text(F.col("output"), F.col("form")))
    got = [tuple(r) for r in made.select("doc_id", "text", "n_units", "form", "prefix_chars", "middle_chars", "output").collect()]
    assert sorted(got, key=repr) == sorted([(i, t or "", *plain_version(i, t)) for i, t in rows], key=repr)
    assert {r[3] for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.where("false")).count() == 0


def test_ranks_in_a_wavelet_matrix():
    symbols = np.random.default_rng(2).integers(0, 8, 1000).astype(np.uint8)
    matrix = WaveletMatrix(symbols, digits=3)
    places = np.arange(1001)
    for symbol in range(8):
        assert (matrix.rank(symbol, places) == np.r_[0, np.cumsum(symbols == symbol)]).all()
