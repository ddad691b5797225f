"""Column expressions for words and lines that several jobs share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"


def words(text: Column) -> Column:
    """The maximal runs of characters other than space and tab to carriage return; none for NULL."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(trimmed != "", F.split(trimmed, r"[ \t-\r]+")).otherwise(F.array().cast("array<string>"))


def grams(words: Column, k: int) -> Column:
    """A 64-bit hash for every ``k`` consecutive words, in order; none in shorter texts."""
    return F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - (k - 1), F.lit(0))),
        lambda first, i: F.xxhash64(first, *[F.get(words, i + j) for j in range(1, k)]),
    )
