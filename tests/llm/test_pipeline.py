"""Decontamination on planted passages, and the whole pipeline on a small corpus."""

import random

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from carelake.llm.decontamination import _CHUNK, _spread, common_subsequence, find_leaks, plain_words, word_numbers


def plain_common_subsequence(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(new[j], row[j + 1]))
        row = new
    return row[-1]


def test_common_subsequence():
    rng = random.Random(1)
    for _ in range(300):
        a, b = ([rng.choice("abcde") for _ in range(rng.randint(0, 30))] for _ in range(2))
        assert common_subsequence(a, b) == plain_common_subsequence(a, b)


def test_spread_equals_the_product_of_whole_matrices():
    rng = np.random.default_rng(2)
    texts = [[f"w{n}" for n in rng.integers(0, 30, size)] for size in (0, 1, 16, 17, 32, 75, 0, 160)]
    known = [f"w{n}" for n in range(20)]  # the other ten words are unknown
    weighted = np.r_[rng.normal(size=(20, 5)), np.zeros((1, 5))]
    expected = np.zeros((21, 5))
    for words in texts:
        counts = np.zeros((len(words) // _CHUNK + 2, 21))
        for i, word in enumerate(words):
            counts[i // _CHUNK, int(word[1:]) if word in known else 20] += 1
        counts[:, 20] = 0
        expected += counts[:-1].T @ (counts[:-1] + counts[1:]) @ weighted
    lines = [" ".join(words) for words in texts]
    assert np.allclose(_spread([pa.array([*lines[:3], None]), pa.array(lines[3:])], pa.array(known), weighted), expected)


def test_word_numbers_follow_plain_words():
    texts = ["The mill, the OLD mill!", None, "", " ... ", "¿Qué río?\tEl viejo", "他问：谁建了桥 the mill", "สะพาน old\n", "\x85a\xa0b\x1cc"]
    known = sorted({word for text in texts[::2] for word in plain_words(text)})
    for rows in (texts, texts[:5], texts[1:3], [None], []):
        numbers, bounds = word_numbers(pa.array(["cut off", *rows], pa.string())[1:], pa.array(known, pa.string()))
        expected = [[known.index(w) if w in known else len(known) for w in plain_words(text)] for text in rows]
        assert [numbers[a:b].tolist() for a, b in zip(bounds, bounds[1:], strict=False)] == expected


def test_planted_passages_are_found_and_clean_documents_are_not(spark):
    rng = random.Random(4)
    rare = ["".join(rng.choice("bcdfgaeiou") for _ in range(8)) for _ in range(4000)]

    def words(n):
        return [rng.choice(["the", "of", "and", "in"]) if rng.random() < 0.4 else rng.choice(rare) for _ in range(n)]

    items = [words(rng.randint(25, 45)) for _ in range(60)]
    docs, expected = [], set()
    for i in range(400):
        text = words(rng.randint(0, 300))
        if i % 8 == 0:
            item = i // 8 % 60
            leak = [w for w in items[item] if rng.random() > 0.1 * (i % 3)]
            at = rng.randint(0, len(text))
            text = text[:at] + leak + text[at:]
            expected.add((i, item))
        docs.append((i, " ".join(text).capitalize() + "."))
    expected |= {(i, 72) for i, text in docs if " the of " in f" {text.lower().rstrip('.')} "}
    docs += [(900, None), (901, ""), (None, " ".join(items[3]))]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    benchmark = [(i, " ".join(item)) for i, item in enumerate(items)] + [(70, None), (71, ""), (72, "the of")]
    asked = spark.createDataFrame(benchmark, "item_id long, text string")
    for block in (2000, 40):
        found = {(r.doc_id, r.item_id) for r in find_leaks(table, asked, block=block).collect()}
        assert found == expected | {(None, 3)}
    assert find_leaks(table, asked.where("false")).count() == 0
    assert find_leaks(table.where("false"), asked).count() == 0


ITEM = "Which river flows past the old mill before it reaches the northern harbour of the town?"


def leaks(spark, texts, items, answers=None):
    """Pairs of document and item, both by their place in the lists."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    asked = [(i, text, answers and answers[i]) for i, text in enumerate(items)]
    benchmark = spark.createDataFrame(asked, "item_id long, text string, answer string")
    return {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark if answers else benchmark.drop("answer")).collect()}


@pytest.mark.parametrize("holders", [{7}, set(range(0, 90, 3))])
def test_items_are_found_in_few_rows_and_in_many(spark, holders):
    reworded = ITEM.replace("flows past", "runs by")
    for copy in (ITEM, reworded):
        texts = [copy if i in holders else f"Line {i} is about the weather in a town of the north." for i in range(90)]
        assert leaks(spark, texts, [ITEM]) == {(i, 0) for i in holders}


def test_copies_of_long_items_and_questions_without_answers_are_found(spark):
    rng = random.Random(6)
    passage = ["".join(rng.choice("bcdfgaeiou") for _ in range(7)) for _ in range(900)]
    nearly = [w for i, w in enumerate(passage) if i % 20]
    other = "Nothing of all this is in here, only some plain words about the weather."
    texts = [" ".join(passage), other + " " + " ".join(nearly), other, f"{other} {ITEM} {other}", other + ITEM.replace("flows ", "")]
    assert leaks(spark, texts, [" ".join(passage), ITEM], ["harvest festival", "Silverbrook"]) == {(0, 0), (1, 0), (3, 1), (4, 1)}


def test_short_items_and_scripts_without_spaces(spark):
    items = ["Who built the old mill?", "长江流经哪些城市，最后在哪里流入大海？", "谁建了桥？", "ใครเป็นผู้สร้างสะพานไม้เก่าแห่งนี้"]
    texts = ["He asked: who built the old mill", f"今天天气很好。{items[1]}我们去公园散步。", "他问：谁建了桥", f"วันนี้อากาศดี{items[3]}เราไปเดินเล่นกัน"]
    texts += ["Who built the new mill?", "今天天气很好，我们和朋友一起去公园散步，然后回家吃晚饭。", "วันนี้อากาศดีมากเราจึงไปเดินเล่นที่สวนสาธารณะกับเพื่อน", "", None]
    texts.append(items[1].replace("最后", "最终"))
    assert leaks(spark, texts, items) == {(0, 0), (1, 1), (2, 2), (3, 3), (9, 1)}
    assert leaks(spark, texts, items[:1]) == {(0, 0)}


def test_leaking_rows_without_an_id_are_dropped(spark, tmp_path):
    spark.createDataFrame([(0, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, ITEM), (None, "Plain words about the weather."), (1, "More of them."), (2, ITEM), (None, None)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, leak_id int, row string")
    kept = corpus_pipeline.drop_leaks(spark, docs, str(tmp_path))
    assert {tuple(r)[:2] for r in kept.collect()} == {rows[1], rows[2], rows[4]}


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_stages_pass_on_their_columns(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, source)
        assert after.columns == docs.columns
        assert 0.5 * before < after.count() <= before
    assert corpus_pipeline.run(spark, source).where("size(ids) > 0 and decoded <> ''").count() > before / 3
