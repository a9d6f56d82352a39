"""Vectors, token files and the quality classifier against plain versions and on held-out rows."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.llm.embedding_dedup import near_duplicate_vectors
from carelake.llm.quality import quality_score, train_quality
from carelake.llm.token_files import RangeCoder, read_tokens, write_tokens
from carelake.llm.vocabulary import Vocabulary, read_vocabulary

VECTORS = "vec_id long, embedding array<float>, label int, cell string"


def test_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 10))
    x = [centres[i % 12] + rng.normal(size=10) * 0.08 * (i % 4) for i in range(300)]
    rows = [(i, [float(np.float32(v)) for v in x[i]], i % 3 if i % 17 else None, "x") for i in range(300)]
    rows += [(400 + i, rows[7][1], 1, "x") for i in range(5)] + [(410, [2 * v for v in rows[7][1]], 1, "x")]
    rows += [(500, None, 1, "x"), (501, [0.0] * 10, 1, "x"), (502, [float("nan")] * 10, 1, "x"), (503, [1.0, None], 1, "x")]
    rows += [(504, [], 1, "x"), (505, [1.0, 0.0], 1, "x"), (506, [1.0, 0.01], 1, "x"), (507, [float("inf")] * 10, 1, "x")]
    usable = {i: (np.array(v, dtype=float), k) for i, v, k, _ in rows if v and None not in v and k is not None}
    usable = {i: (v, k) for i, (v, k) in usable.items() if np.isfinite(v).all() and v.any()}
    links = {i: set() for i, *_ in rows}
    for i, (v, k) in usable.items():
        for j, (w, m) in usable.items():
            if i != j and k == m and len(v) == len(w) and v @ w / np.sqrt((v @ v) * (w @ w)) >= 0.98:
                links[i].add(j)
    group = {i: i for i in links}
    for _ in links:
        for i in links:
            group[i] = min([group[i], *(group[j] for j in links[i])])
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(spark.createDataFrame(rows, VECTORS)).collect()}
    assert got == {i: (len(links[i]), group[i], group[i] == i) for i in links}
    assert sum(map(len, links.values())) > 500


def test_no_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], VECTORS)).count() == 0


@pytest.mark.parametrize("size", [1, 31, 8192, 8193, 50_000])
def test_range_coder_round_trip(size):
    ids = (np.random.default_rng(size).pareto(0.7, size) * 3).astype(np.uint32) % 5000
    coder = RangeCoder(np.bincount(ids, minlength=5000).astype(float))
    words, states, starts = coder.encode(ids)
    assert np.array_equal(coder.decode(words, states, starts, size), ids)
    assert size < 50_000 or len(words) < size * 2
    later = coder.decode(words, states[-256:], starts[-1:], size - 8192 * (len(starts) - 1))
    assert np.array_equal(later, ids[8192 * (len(starts) - 1) :])


def test_token_files(spark, tmp_path):
    rng = random.Random(2)
    texts = {i: "".join(rng.choice("ab é\n the") for _ in range(rng.randint(0, 900))) for i in range(200)}
    texts |= {5: None, 6: "", 7: "<|endoftext|> x", 8: "word " * 60_000}
    vocabulary = read_vocabulary("byte_bpe_50k.json")
    docs = spark.createDataFrame([(i * 2, t, 1) for i, t in texts.items()], "doc_id long, text string, start int").repartition(6)
    library, start, expected = Vocabulary(vocabulary).library, 0, []
    for i in sorted(texts):
        ids = [*library.encode(texts[i] or "", add_special_tokens=False).ids, 0]
        expected.append((i * 2, start, zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
        start += len(ids)
    folder = str(tmp_path / "tokens")
    write_tokens(docs, folder, vocabulary)
    got = [(r.doc_id, r.start, zlib.crc32(r.ids)) for r in read_tokens(spark.newSession(), folder).orderBy("doc_id").collect()]
    assert got == expected
    write_tokens(docs.where("false"), str(tmp_path / "none"), vocabulary)
    assert read_tokens(spark, str(tmp_path / "none")).count() == 0


def test_quality_on_held_out_rows(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    model = train_quality(docs, labels.where("doc_id % 4 <> 0"))
    scored = docs.join(labels.where("doc_id % 4 = 0"), "doc_id").select("quality", quality_score(F.col("text"), model).alias("p")).collect()
    right = sum((r.p >= 0.5) == (r.quality == 1) for r in scored)
    assert right > 0.95 * len(scored)
    odd = spark.createDataFrame([(None,), ("",), ("a" * 100_000,)], "text string")
    assert all(0 <= r.p <= 1 for r in odd.select(quality_score(F.col("text"), model).alias("p")).collect())


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    model = train_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.p for r in docs.select(quality_score(F.col("text"), model).alias("p")).collect()] == pytest.approx([0.5, 0.5])
