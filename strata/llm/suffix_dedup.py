"""Exact substring dedup over bytes.

A byte goes if some string of ``MATCH_BYTES`` bytes that covers it also starts in a
document with a smaller id. Suffixes are never compared as text: prefix sums
of a polynomial hash give the hash of any stretch at once, and suffixes are
sorted by such hashes.

1. In every stretch of ``MATCH_BYTES`` bytes, the smallest hash of
   ``GRAM_BYTES`` bytes marks an anchor. Equal stretches have their anchor at
   the same place, so suffixes need sorting only at anchors, about one
   position in 18.
2. Anchors are sorted by their hash and that of their surroundings (all
   stretches they mark). Surroundings that an earlier document has too are
   repeated as a whole.
3. Where several documents have an anchor with differing surroundings, a repeat
   begins or ends. Equal stretches have equal anchors, so the surroundings are
   dealt by their anchor, each in one piece, and only then cut into stretches,
   which are compared one by one as bytes.

The sorts are Spark's own and spill to disk, however often a string occurs.
Matches never cross documents. A NULL text is empty; texts shorter than a
stretch stay whole; rows without an id are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.sources.sinks import stage_table
from strata.sources.tables import scan_table

MATCH_BYTES = 50
GRAM_BYTES = 16
# An odd multiplier for hashes modulo 2**64, its inverse, and an odd mixing factor.
BASE = 6364136223846793005
INVERSE = pow(BASE, -1, 1 << 64)
MIX = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(64)
def _powers(base: int, bits: int) -> np.ndarray:
    steps = np.full(1 << bits, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


class Hashes:
    """Hashes of any stretch of some bytes, from prefix sums."""

    def __init__(self, data: bytes):
        n, bits = len(data), max(12, len(data).bit_length())
        weighed = (np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)) * _powers(BASE, bits)[:n]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(weighed, dtype=np.uint64)])
        self.back = _powers(INVERSE, bits)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        h = (self.sums[end] - self.sums[start]) * self.back[start]
        return (h ^ (h >> np.uint64(31))) * MIX


def anchors(data: bytes) -> tuple[np.ndarray, ...]:
    """Per anchor: its hash, the hash of its surroundings, the first stretch
    it marks, and how many it marks."""
    if len(data) < MATCH_BYTES:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    hashes, starts = Hashes(data), np.arange(len(data) - GRAM_BYTES + 1)
    grams = hashes.of(starts, starts + GRAM_BYTES)
    views = np.lib.stride_tricks.sliding_window_view(grams, MATCH_BYTES - GRAM_BYTES + 1)
    marked = views.argmin(1) + np.arange(len(views))
    first = np.flatnonzero(np.concatenate([[True], marked[1:] != marked[:-1]]))
    count = np.diff(np.append(first, len(marked)))
    around = hashes.of(first, first + count + MATCH_BYTES - 1) + (marked[first] - first).astype(np.uint64) * MIX
    return grams[marked[first]].view(np.int64), around.view(np.int64), first, count


def _bytes(texts: pa.Array) -> list[bytes]:
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [anchors(data) for data in _bytes(batch.column("text"))]
        ids = np.repeat(batch.column("doc_id").to_numpy(), [len(f[0]) for f in found])
        columns = [np.concatenate([f[k] for f in found]) for k in range(4)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (columns[0], columns[1], ids, columns[2].astype(np.int32), columns[3].astype(np.int32))],
            ["gram", "around", "doc_id", "first", "count"])


def _at_positions(docs: DataFrame, places: DataFrame, how: str) -> DataFrame:
    """``docs`` with the ``places`` of each document: a list for each of their columns, such as ``firsts`` for ``first``.
    The lists grow with the texts, so they are joined by shuffle and never sent to every executor."""
    names = [c for c in places.columns if c != "doc_id"]
    lists = places.groupBy(F.col("doc_id").alias("__id")).agg(F.collect_set(F.struct(*names)).alias("p")).select(
        "__id", *[F.col(f"p.{c}").alias(f"{c}s") for c in names])
    return docs.join(stage_table(lists, "suffix-places").hint("merge"), F.col("doc_id") == F.col("__id"), how).drop("__id")


def _numbers(column: pa.Array) -> list[np.ndarray]:
    return [np.asarray(v or [], np.int64) for v in column.to_pylist()]


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        firsts, counts = batch.column("firsts"), batch.column("counts")
        rows = zip(_bytes(batch.column("text")), _numbers(firsts), _numbers(counts), strict=True)
        yield pa.RecordBatch.from_pydict({
            "gram": batch.column("grams").flatten(),
            "around": pa.array([data[f:f + c + MATCH_BYTES - 1] for data, at, n in rows for f, c in zip(at, n, strict=True)], pa.binary()),
            "doc_id": batch.column("doc_id").take(pc.list_parent_indices(firsts)), "first": firsts.flatten()})


def suspects(docs: DataFrame) -> DataFrame:
    """Anchors whose stretches may start in an earlier document too: all of them do
    (``whole``), or they have to be compared with those at the same ``gram``."""
    marked = docs.mapInArrow(_anchor_rows, "gram long, around long, doc_id long, first int, count int")
    gram, around = Window.partitionBy("gram"), Window.partitionBy("gram", "around")
    differs = [F.min(c).over(gram) != F.max(c).over(gram) for c in ("around", "doc_id")]
    return marked.withColumns({
        "whole": F.col("doc_id") > F.min("doc_id").over(around), "edge": differs[0] & differs[1],
    }).where("whole or edge").select("doc_id", "first", "count", "whole", F.when(~F.col("whole"), F.col("gram")).alias("gram"))


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``first``, ``count``: runs of ``count`` neighbouring stretches,
    from byte ``first``, that also start in a document with a smaller id."""
    judged = stage_table(suspects(docs), "sorted-suffixes")
    edges = _at_positions(docs, judged.where("not whole").drop("whole"), "inner").mapInArrow(
        _surroundings, "gram long, around binary, doc_id long, first int").repartition("gram")
    starts = F.sequence(F.lit(0), F.octet_length("around") - MATCH_BYTES)
    cut = edges.select("gram", "around", "doc_id", "first", F.explode(starts).alias("i")).select(
        "gram", F.substring("around", F.col("i") + 1, MATCH_BYTES).alias("stretch"), "doc_id", (F.col("first") + F.col("i")).alias("first"))
    late = cut.withColumn("least", F.min("doc_id").over(Window.partitionBy("gram", "stretch"))).where("doc_id > least")
    return judged.where("whole").select("doc_id", "first", "count").union(late.select("doc_id", "first", F.lit(1)))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, spans = [], []
        for data, firsts, counts in zip(_bytes(batch.column("text")), _numbers(batch.column("firsts")),
                                        _numbers(batch.column("counts")), strict=True):
            depth = np.zeros(len(data) + 1, np.int64)
            np.add.at(depth, firsts, 1)
            np.add.at(depth, firsts + counts + (MATCH_BYTES - 1), -1)
            gone = np.cumsum(depth)[:-1] > 0
            kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes())
            spans.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "n_bytes": pa.array(map(len, _bytes(batch.column("text"))), pa.int64()),
            "n_spans": pa.array(spans, pa.int64()), "kept": pa.array(kept, pa.binary())})


def cut_repeats(docs: DataFrame) -> DataFrame:
    """Per document (``doc_id``, ``text``): ``n_bytes``, ``n_spans`` (removed
    runs) and ``kept``, the remaining bytes joined. A cut may fall inside a character."""
    own = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return _at_positions(own, repeated_stretches(own), "left").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_spans long, kept binary")


def document_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What exact substring dedup leaves of every document."""
    cut = cut_repeats(scan_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
                      "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
