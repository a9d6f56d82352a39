"""Fill-in-the-middle training texts: whole documents cut in two places and laid out anew.

Cuts fall between units, which are words with the white space before them. The
characters of a text are a sequence over four classes, two of which end a unit. A
wavelet matrix over that sequence says how many characters of a class stand before any
place; both ending classes together give the number of units, and bisection on that
number finds the place where a wanted unit ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.vocabulary import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# Classes of characters: white space and word characters, each inside a unit or at its end.
_SPACE, _LAST_SPACE, _LETTER, _LAST_LETTER = range(4)


class Bitmap:
    """Bits that know how many ones stand before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.zeros(len(bits) // 64 + 1, dtype=np.uint64)
        self._words.view(np.uint8)[: len(packed)] = packed
        self._before = np.zeros(len(self._words), dtype=np.int64)
        np.cumsum(np.bitwise_count(self._words[:-1]), out=self._before[1:])

    def ones(self, places: np.ndarray) -> np.ndarray:
        word, bit = places >> 6, (places & 63).astype(np.uint64)
        below = (np.uint64(1) << bit) - np.uint64(1)
        return self._before[word] + np.bitwise_count(self._words[word] & below)


class WaveletMatrix:
    """A sequence of small numbers that knows how many of each stand before any place.

    One bitmap per binary digit, highest first. After each, the numbers with a zero there move, in
    order, before those with a one.
    """

    def __init__(self, symbols: np.ndarray, digits: int):
        self._levels: list[tuple[int, Bitmap, int]] = []
        for digit in reversed(range(digits)):
            ones = (symbols >> digit & 1).astype(bool)
            self._levels.append((digit, Bitmap(ones), len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, places: np.ndarray) -> np.ndarray:
        """How many of ``symbol`` stand before each place."""
        first, last = np.zeros_like(places), places
        for digit, bitmap, zeros in self._levels:
            if symbol >> digit & 1:
                first, last = zeros + bitmap.ones(first), zeros + bitmap.ones(last)
            else:
                first, last = first - bitmap.ones(first), last - bitmap.ones(last)
        return last - first


def cut_places(texts: list[str], draws: np.ndarray) -> pd.DataFrame:
    """The number of units of each text, and the characters before its two cuts.

    A draw, taken modulo one more than the number of units, is the number of units before a cut.
    """
    sizes = np.array([len(text) for text in texts], dtype=np.int64)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    chars = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    white = (chars == 32) | ((chars >= 9) & (chars <= 13))
    final = np.zeros(len(chars), dtype=bool)
    final[ends[sizes > 0] - 1] = True
    before_white = np.zeros(len(chars), dtype=bool)
    before_white[:-1] = white[1:]
    classes = np.where(white, _SPACE + final, _LETTER + (final | before_white)).astype(np.uint8)
    matrix = WaveletMatrix(classes, digits=2)

    def units(places: np.ndarray) -> np.ndarray:
        return matrix.rank(_LAST_SPACE, places) + matrix.rank(_LAST_LETTER, places)

    skipped = units(starts)
    counts = units(ends) - skipped
    wanted = draws % (counts[:, None] + 1)
    cuts = []
    for target in (skipped + wanted.min(axis=1), skipped + wanted.max(axis=1)):
        low, high = starts.copy(), ends.copy()
        while (low < high).any():
            half = (low + high) >> 1
            reached = units(half) >= target
            low, high = np.where(reached, low, np.minimum(half + 1, high)), np.where(reached, half, high)
        cuts.append(low - starts)
    return pd.DataFrame({"n_units": counts, "first": cuts[0], "last": cuts[1]})


def _cuts(text: Column, a: Column, b: Column) -> Column:
    """The result of ``cut_places`` for each row with its two draws."""

    @F.pandas_udf("n_units long, first long, last long")
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done, parts = 0, [pd.DataFrame({"n_units": [], "first": [], "last": []}, dtype="int64")]
            for texts in slices(batch["text"]):
                parts.append(cut_places(texts, batch[["a", "b"]].to_numpy()[done : done + len(texts)]))
                done += len(texts)
            yield pd.concat(parts)

    return cut(F.struct(text.alias("text"), a.alias("a"), b.alias("b")))


def fill_in_middle(
    docs: DataFrame, rate: int = 50, suffix_first: int = 80, seed: int = 42, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Lay out ``rate`` percent of the documents as prefix, suffix and middle; the others stay as they are.

    Of the documents laid out, ``suffix_first`` percent start with the suffix (form ``spm``), the others
    with the prefix (``psm``). All choices come from a hash of ``seed`` and the id, so they are the same in
    every run. Texts that are null, empty or hold one of the three marks stay ``plain``; a null text counts
    as empty, a null id as an empty one. Returns one row per input row: ``doc_id``, ``n_units``, ``form``,
    ``prefix_chars`` and ``middle_chars`` (null for plain texts) and ``output``.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring("digest", 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), digest.alias("digest"))
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    plain = (F.col("text") == "") | marked | (draw[2] % 100 >= rate)
    form = F.when(plain, "plain").when(draw[3] % 100 < suffix_first, "spm").otherwise("psm")
    cut = rows.select(
        "doc_id", "text", form.alias("form"), _cuts(F.col("text"), draw[0], draw[1]).alias("cut")
    )
    first, last = F.col("cut.first").cast("int"), F.col("cut.last").cast("int")
    prefix, suffix = F.substring("text", F.lit(1), first), F.substr("text", last + 1)
    middle = F.substring("text", first + 1, last - first)
    laid_out = F.when(
        F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)
    ).when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    return cut.select(
        "doc_id",
        F.col("cut.n_units").alias("n_units"),
        "form",
        F.when(F.col("form") != "plain", F.col("cut.first")).alias("prefix_chars"),
        F.when(F.col("form") != "plain", F.col("cut.last") - F.col("cut.first")).alias("middle_chars"),
        F.coalesce(laid_out, F.col("text")).alias("output"),
    )


def restored_text(output: Column, form: Column) -> Column:
    """The text that an output was made from, as a column."""
    parts = F.split(output, "<[PSM]>", -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
