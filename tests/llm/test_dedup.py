"""The deduplicating operators against plain versions over small corpora that include odd rows."""

import random
import re
from collections import defaultdict

import pytest
import xxhash

from carelake.llm.line_dedup import drop_shared_lines
from carelake.llm.simhash import near_duplicate_groups
from carelake.llm.suffix_dedup import drop_repeated_strings
from carelake.llm.window_dedup import drop_repeated_windows

WORD = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, start int, hash string"


def corpus():
    """Made-up texts with shared passages, near copies, periodic texts, ties, nulls and empty rows."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 5))) for _ in range(60)]

    def words(n):
        return [rng.choice(vocabulary) for _ in range(n)]

    shared = [words(12), words(9), words(30)]
    texts = []
    for i in range(60):
        parts = words(rng.randint(0, 40)) + rng.choice(shared) + words(rng.randint(0, 20))
        if i % 7 == 0:
            parts = ["ab", "c"] * rng.randint(3, 30)
        if i % 5 == 0 and texts:
            parts = rng.choice(texts).split()
            parts[rng.randrange(len(parts))] = "edited"
        texts.append("".join(w + rng.choice("   \n\t") for w in parts))
    texts += [texts[3], texts[3], "", None, " \n ", "MENU \n x", "menu\n", "one"]
    rows = [(i * 3, t) for i, t in enumerate(texts)]
    return rows + [rows[5], rows[5]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in corpus()], SCHEMA).repartition(5)


def test_repeated_windows(docs):
    got = sorted((r.doc_id, r.n_words, r.text) for r in drop_repeated_windows(docs, window=6).collect())
    first, words = {}, {i: WORD.findall(t or "") for i, t in corpus()}
    for i in sorted(words):
        for s in range(len(words[i]) - 5):
            first.setdefault(tuple(words[i][s : s + 6]), (i, s))
    expected = []
    for i, _ in corpus():
        gone = set()
        for s in range(len(words[i]) - 5):
            if first[tuple(words[i][s : s + 6])] != (i, s):
                gone.update(range(s, s + 6))
        expected.append((i, len(words[i]), " ".join(w for k, w in enumerate(words[i]) if k not in gone)))
    assert got == sorted(expected)
    assert len({len(text) for _, _, text in expected}) > 20


@pytest.mark.parametrize("length", [9, 16])
def test_repeated_strings(docs, length):
    got = sorted((r.doc_id, r.n_bytes, bytes(r.kept)) for r in drop_repeated_strings(docs, length=length).collect())
    places, texts = defaultdict(set), {i: (t or "").encode() for i, t in corpus()}
    for i, t in texts.items():
        for s in range(len(t) - length + 1):
            places[t[s : s + length]].add((i, s))
    expected = []
    for i, _ in corpus():
        t, gone = texts[i], set()
        for s in range(len(t) - length + 1):
            if len(places[t[s : s + length]]) > 1:
                gone.update(range(s, s + length))
        expected.append((i, len(t), bytes(b for k, b in enumerate(t) if k not in gone)))
    assert got == sorted(expected)


def test_near_duplicate_groups(docs):
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in near_duplicate_groups(docs, radius=9).collect()}
    prints = {}
    for i, t in corpus():
        words = WORD.findall((t or "").translate({c: c + 32 for c in range(65, 91)}))
        shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 9 and group[a] > group[b]:
                    group[a], changed = group[b], True
    assert got == {i: (prints[i], group[i]) for i in prints}
    assert len(set(group.values())) < len(group) - 5


def test_shared_lines(docs):
    def key(line):
        return line.strip(" \t\n\x0b\f\r").translate({c: c + 32 for c in range(65, 91)})

    seen = defaultdict(set)
    for i, t in corpus():
        for line in (t or "").split("\n"):
            seen[key(line)].add(i)
    expected = []
    for i, t in corpus():
        lines = (t or "").split("\n")
        kept = [x for x in lines if not key(x) or len(seen[key(x)]) < 2]
        expected.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    rows = drop_shared_lines(docs, min_docs=2).collect()
    assert sorted((r.doc_id, r.n_lines, r.n_dropped, r.text or "") for r in rows) == sorted(expected)
    assert {(r.document.start, r.document.hash) for r in rows} == {(1, "x")}


OPERATORS = [drop_repeated_windows, drop_repeated_strings, near_duplicate_groups, drop_shared_lines]


@pytest.mark.parametrize("operator", OPERATORS)
def test_empty_table_and_null_ids(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a b c"), (None, None), (1, "a b c"), (1, "other text")]
    assert operator(spark.createDataFrame(rows, "doc_id long, text string")).count() == 4
