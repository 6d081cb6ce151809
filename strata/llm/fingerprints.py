"""Document fingerprints: bottom-k sketches of word shingles.

A text's sketch holds the ``size`` smallest 64-bit hashes of its distinct
shingles, ascending. The sketch of several parts is the bottom of their
merged sketches, so parts can be fingerprinted apart and merged. Sketches
estimate resemblance (the Jaccard index of the shingle sets), containment
and the number of distinct shingles; all three are exact while the sets are
smaller than the sketch. With 256 hashes the standard error of a
resemblance is at most 0.03.

A NULL text counts as empty. A text shorter than a shingle is one shingle;
an empty one has none, and an empty sketch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.text_columns import bind, shingle_hashes, words

SHINGLE_WORDS = 5
SKETCH_SIZE = 256


def bottom(hashes: Column, size: int = SKETCH_SIZE) -> Column:
    """The ``size`` smallest distinct hashes, ascending."""
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def sketch(text: Column, shingle_words: int = SHINGLE_WORDS, size: int = SKETCH_SIZE) -> Column:
    return bottom(shingle_hashes(words(text), shingle_words), size)


def merge(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """The sketch of two parts taken together."""
    return bottom(F.concat(a, b), size)


def resemblance(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated Jaccard index, 0 to 1; two empty sketches resemble fully."""
    return bind(
        merge(a, b, size),
        lambda m: F.when(F.size(m) == 0, 1.0).otherwise(
            F.size(F.array_intersect(F.array_intersect(m, a), b)) / F.size(m)
        ),
    )


def distinct_shingles(a: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles."""
    filled = a[size - 1].cast("double") / 2.0**64 + 0.5
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / filled)


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has too,
    0 to 1; an empty first text is contained in any."""
    union = distinct_shingles(merge(a, b, size), size)
    share = resemblance(a, b, size) * union / distinct_shingles(a, size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), share))


def merge_groups(sketches: DataFrame, keys: list[str], column: str, size: int = SKETCH_SIZE) -> DataFrame:
    """One sketch per group of rows, such as the parts of a document or the
    documents of a source. Each task keeps at most ``size`` hashes of a group
    before the shuffle, so a group may hold any share of the rows. NULL keys
    form a group; groups without any hash do not appear."""
    hashes = sketches.select(*keys, F.explode(column).alias("__h")).distinct()
    smallest = Window.partitionBy(*keys).orderBy("__h")
    kept = hashes.withColumn("__n", F.row_number().over(smallest)).where(F.col("__n") <= size)
    return kept.groupBy(*keys).agg(F.sort_array(F.collect_list("__h")).alias(column))


def as_text(a: Column) -> Column:
    """A sketch as one string of numbers, for storage and comparison."""
    return F.array_join(a.cast("array<string>"), " ")
