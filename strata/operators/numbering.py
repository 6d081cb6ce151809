"""Row numbering that scales: global surrogate keys and per-group ranks.

``row_number()`` over a window without a partition, or over a group that
holds a large share of the rows, runs in a single task. ``number_rows``
gives the same numbers with the work spread over range buckets:

1. Rows are range-partitioned by (group, order); the partition a row falls in
   is its bucket, and rows are numbered inside (group, bucket). The result is
   written once to the shared folder, so every later step, and a recomputed
   task, sees the same buckets.
2. A group that spans several buckets needs an offset for its later ones.
   Each boundary between buckets is straddled by at most one group, so the
   offset table has fewer rows than there are buckets, whatever the number of
   rows: a bound that makes its broadcast safe.

The number of buckets follows the session's shuffle partitions and adaptive
coalescing, with no upper limit. Rows equal in every sort column may be
numbered in any order among themselves, and are spread over buckets too.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.sinks import stage_table

OrderSpec = str | tuple[str, bool]


def sort_columns(order: Sequence[OrderSpec]) -> list[Column]:
    """Ascending specs sort NULL first, descending ones NULL last."""
    cols = []
    for spec in order:
        name, desc = (spec, False) if isinstance(spec, str) else spec
        cols.append(F.col(name).desc_nulls_last() if desc else F.col(name).asc_nulls_first())
    return cols


def number_rows(
    df: DataFrame,
    order: Sequence[OrderSpec],
    partition_by: Sequence[str] = (),
    out: str = "row_number",
    buckets: int | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Add ``out`` (bigint): 1..n within each ``partition_by`` group (NULL
    forming a group of its own), following ``order``; without groups, 1..N
    over the whole frame. With ``weight``, ``out`` is instead the running
    sum of that column up to and including the row, computed the same way.
    ``buckets`` fixes the number of range buckets; by default Spark sizes them."""
    groups = list(partition_by)
    keys = [*sort_columns(groups), *sort_columns(order), F.col("__tie")]
    tied = df.withColumn("__tie", F.rand(17))
    ranged = tied.repartitionByRange(buckets, *keys) if buckets else tied.repartitionByRange(*keys)
    local = Window.partitionBy(*groups, "__bucket").orderBy(*sort_columns(order))
    if weight is None:
        running = F.row_number().over(local)
    else:
        running = F.sum(F.col(weight).cast("long")).over(local.rowsBetween(Window.unboundedPreceding, 0))
    placed = stage_table(
        ranged.drop("__tie").withColumn("__bucket", F.spark_partition_id()).withColumn(out, running.cast("long")),
        "numbered-rows",
    )

    size = F.count(F.lit(1)) if weight is None else F.sum(F.col(weight).cast("long"))
    names = [f"__g{i}" for i in range(len(groups))]
    before = Window.partitionBy(*names).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy(*[F.col(g).alias(n) for g, n in zip(groups, names, strict=True)], F.col("__bucket").alias("__b"))
        .agg(size.alias("__n"))
        .withColumn("__offset", F.sum("__n").over(before))
        .where(F.col("__offset") != 0)
        .drop("__n")
    )
    same = [F.col(g).eqNullSafe(F.col(n)) for g, n in zip(groups, names, strict=True)]
    joined = placed.join(F.broadcast(offsets), [*same, F.col("__bucket") == F.col("__b")], "left")
    return joined.withColumn(out, F.col(out) + F.coalesce("__offset", F.lit(0))).select(
        *[c for c in df.columns if c != out], out
    )


def estimated_bytes(df: DataFrame) -> float:
    """The optimizer's size estimate of ``df`` in bytes, from file sizes and
    plan statistics, without running a job; infinite when unknown."""
    try:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    except Exception:
        return math.inf
    return float(size if isinstance(size, int) else size.toString())


def broadcast_if_small(df: DataFrame, max_bytes: int = 64 * 1024 * 1024) -> DataFrame:
    """Broadcast ``df`` only when its estimated size is at most ``max_bytes``;
    a larger (or unknown) frame is returned unchanged and joins by shuffle."""
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df


def hash_if_shuffled(df: DataFrame) -> DataFrame:
    """Mark ``df``, the far smaller side of an equi-join with few rows a key,
    as the hash table of a shuffled join: the large side is then streamed past
    it instead of being sorted, so a task holds only its part of ``df``. A
    frame that Spark would broadcast is returned unchanged."""
    threshold = df.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return df if estimated_bytes(df) <= threshold else df.hint("shuffle_hash")


def assign_surrogate_keys(df: DataFrame, order: Sequence[OrderSpec], out: str, **kw) -> DataFrame:
    """Surrogate keys 1..N in ``order`` over the whole frame (see ``number_rows``)."""
    return number_rows(df, order, out=out, **kw)
