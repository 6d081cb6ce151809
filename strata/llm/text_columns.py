"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space between words: the space and the control characters tab to
# carriage return. Every other character, no-break spaces included, belongs to a word.
SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often
    ``use`` refers to it, inside lambdas too."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words of a text in order; a NULL text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


def shingle_hashes(word_list: Column, width: int) -> Column:
    """64-bit hashes of all runs of ``width`` words, in order and with
    repeats. A shorter text counts as one run; no words give none."""

    def hashed(w: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(w) - width), lambda i: F.xxhash64(*[w[i + k] for k in range(width)]))
        none = F.array().cast("array<bigint>")
        return F.when(F.size(w) >= width, runs).when(F.size(w) > 0, F.array(F.xxhash64(w))).otherwise(none)

    return bind(word_list, hashed)
