"""N-gram Jaccard join: documents whose sets of word shingles overlap enough.

The join is exact. It works on distinct sets, so copies cost one comparison:

1. **Candidates.** Two similar sets must share one of the rarest shingles of
   each: with the shingles in one global order, rare ones first, it is enough
   to look at the first few of every set. The order comes from a table of counts of fixed size;
   it makes groups small and never decides a result.
2. **Families.** Sets that share such a shingle are compared in size-banded tiles by
   hashed bitmaps. The bits that only one side has bound the overlap from
   above, which clears nearly all chance meetings.
3. **Size bands.** The sets of a family are dealt into bands by size, and those of
   one band or neighbouring ones meet again, by bitmaps that are as long as their sets need. This parts
   long texts that only a full bitmap let pass.
4. **Links.** What is left of a family is intersected, band by band. Sets that are already
   connected are not compared again, and only the links that connect a family
   are returned, never all its pairs.

A group or family larger than a tile, in documents or in shingles, is split, and its tiles meet two by two,
so no task holds more than two tiles.

Texts are lower-cased in ASCII. A text with fewer words than a shingle is one
shingle; an empty or NULL one has none and is linked with nothing.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import components
from strata.llm.set_overlap import Overlaps, connected_rows
from strata.llm.text_columns import shingle_hashes, words
from strata.operators.numbering import broadcast_if_small
from strata.sources.sinks import stage_table
from strata.sources.tables import scan_table

SHINGLE_WORDS = 4
MIN_PERCENT = 85
COUNT_CELLS = 1 << 18
BITMAP_BITS = 2048
TILE_ROWS = 8192
# A tile of full sets holds two parts of about this many shingles.
TILE_SHINGLES = 2_000_000
# A tile of long bitmaps holds two parts of about this many rows, or shingles.
LONG_TILE_ROWS = 2048
LONG_TILE_SHINGLES = 64_000_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def shingle_set(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """Hashes of the distinct shingles of a text, ascending."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.sort_array(F.array_distinct(shingle_hashes(words(lowered), width)))


def shingle_counts(sets: DataFrame) -> np.ndarray:
    """How often shingles occur, over all documents, summed in a fixed number of cells."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros(COUNT_CELLS, np.int64)
        for batch in batches:
            own += np.bincount(batch.column("shingles").flatten().to_numpy() % COUNT_CELLS, minlength=COUNT_CELLS)
        cells = np.flatnonzero(own)
        yield pa.RecordBatch.from_pydict({"cell": cells, "count": own[cells]})

    summed = sets.select("shingles").mapInArrow(run, "cell long, count long").groupBy("cell").agg(F.sum("count").alias("count"))
    found = summed.toPandas()
    counts = np.zeros(COUNT_CELLS, np.int64)
    counts[found["cell"]] = found["count"]
    return counts


def _arrays(column: pa.Array) -> list[np.ndarray]:
    values, ends = column.flatten().to_numpy(), column.offsets.to_numpy() - column.offsets[0].as_py()
    return [values[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]


def _bitmap(shingles: np.ndarray, size: int = BITMAP_BITS) -> bytes:
    bits = np.zeros(size, bool)
    bits[(shingles >> 20) % size] = True
    return np.packbits(bits).tobytes()


def _long_bitmap(shingles: np.ndarray) -> bytes:
    """A bitmap of two to four bits a shingle, its length a power of two."""
    return _bitmap(shingles, max(BITMAP_BITS, 2 << len(shingles).bit_length()))


def _even_rows(bitmaps: list[bytes]) -> np.ndarray:
    """Bitmaps as rows of the shortest one's length. Longer ones are folded: a
    bit that only one side has still stands for a shingle that only it has."""
    width = min(map(len, bitmaps))
    if max(map(len, bitmaps)) > width:
        bitmaps = [np.bitwise_or.reduce(np.frombuffer(b, np.uint64).reshape(-1, width // 8)).tobytes() for b in bitmaps]
    return np.frombuffer(b"".join(bitmaps), np.uint64).reshape(len(bitmaps), -1)


def signatures(sets: DataFrame, counts: np.ndarray, percent: int = MIN_PERCENT) -> DataFrame:
    """Per document: the size and digest of its set, its bitmaps, and its
    ``rarest`` shingles, one of which every similar set must share."""
    shared = sets.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rarest, bitmaps, long_bitmaps = [], [], []
            for s in _arrays(batch.column("shingles")):
                first = len(s) - -(-percent * len(s) // 100) + 1 if len(s) else 0
                rarest.append(s[np.lexsort((s, shared.value[s % COUNT_CELLS]))[:first]])
                bitmaps.append(_bitmap(s))
                long_bitmaps.append(_long_bitmap(s))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_shingles": batch.column("n_shingles"),
                "digest": batch.column("digest"), "bitmap": pa.array(bitmaps, pa.binary()),
                "long_bitmap": pa.array(long_bitmaps, pa.binary()),
                "rarest": pa.array(rarest, pa.list_(pa.int64())),
            })

    listed = sets.select("doc_id", F.size("shingles").cast("long").alias("n_shingles"),
                         F.sha2(F.array_join(F.col("shingles").cast("array<string>"), " "), 256).alias("digest"), "shingles")
    return listed.mapInArrow(run, "doc_id long, n_shingles long, digest string, bitmap binary, long_bitmap binary, rarest array<long>")


def in_tiles(members: DataFrame, group: str, size: str, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Add ``tile``: groups of up to ``tile_rows`` members (``size`` says how
    many) stay whole; a larger one is dealt into parts by hash, and each row goes to every pair
    of parts that holds its own."""
    parts = F.ceil(F.col(size) / tile_rows)
    own = F.pmod(F.xxhash64("doc_id"), parts)
    others = F.transform(F.sequence(F.lit(0), parts - 1), lambda o: F.least(o, own) * parts + F.greatest(o, own))
    return members.withColumn("tile", F.explode(F.when(parts == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.when(parts == 2, F.array(F.lit(1).cast("long"))).otherwise(F.array_remove(others, own * parts + own)))))


def connect(sizes: np.ndarray, bitmaps: np.ndarray, sets: list[np.ndarray] | None,
            percent: int = MIN_PERCENT) -> list[tuple[int, int]]:
    """Links that connect all similar rows of a tile. Each row is compared
    with those not yet connected to anything, first by size and bitmap, then, if
    ``sets`` are given, by exact intersection."""
    overlaps = None if sets is None else Overlaps(sets)

    def alike(i: int, rest: np.ndarray) -> np.ndarray:
        both = sizes[i] + sizes[rest]
        near = np.flatnonzero((100 + percent) * np.minimum(sizes[i], sizes[rest]) >= percent * both)
        only_i = np.bitwise_count(bitmaps[i] & ~bitmaps[rest[near]]).sum(1, dtype=np.int64)
        only_j = np.bitwise_count(~bitmaps[i] & bitmaps[rest[near]]).sum(1, dtype=np.int64)
        most = np.minimum(sizes[i] - only_i, sizes[rest[near]] - only_j)
        near = near[(100 + percent) * most >= percent * both[near]]
        if overlaps is None:
            return near
        return near[(100 + percent) * overlaps.of(i, rest[near]) >= percent * both[near]]

    return connected_rows(len(sizes), alike)


def _connected(members: DataFrame, group: str, exact: bool, percent: int) -> DataFrame:
    """Links ``a``, ``b`` within each (``group``, tile) of ``members``."""

    def links(rows: pa.Table) -> list[tuple[int, int]]:
        ids, sizes = rows["doc_id"].to_numpy(), rows["n_shingles"].to_numpy()
        bitmaps = rows["bitmap"].to_pylist()
        sets = _arrays(rows["shingles"].combine_chunks()) if exact else None
        tile = np.stack([rows[group].to_numpy(), rows["tile"].to_numpy()])
        edges = np.flatnonzero((tile[:, 1:] != tile[:, :-1]).any(0)) + 1
        found = []
        for lo, hi in zip([0, *edges], [*edges, len(ids)], strict=True):
            if hi - lo > 1:
                own = connect(sizes[lo:hi], _even_rows(bitmaps[lo:hi]), sets and sets[lo:hi], percent)
                found += [(ids[lo + i], ids[lo + j]) for i, j in own]
        return found

    return over_sorted_groups(members, [group, "tile"], links, "a long, b long")


def over_sorted_groups(rows: DataFrame, keys: list[str], compute: Callable, schema: str) -> DataFrame:
    """Run ``compute`` on tables of whole groups. Rows are dealt and sorted by
    ``keys``; a task holds one batch and the group that its end cuts."""
    names = [f.split()[0] for f in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def result() -> Iterator[pa.RecordBatch]:
            found = compute(pa.Table.from_batches(held)) if held else []
            if len(found):
                columns = np.array(found).T
                yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], names)

        for batch in batches:
            if not batch.num_rows:
                continue
            changed = np.zeros(batch.num_rows, bool)
            for k in keys:
                values = batch.column(k).to_numpy()
                before = held[-1].column(k)[-1].as_py() if held else values[0]
                changed |= values != np.concatenate([[before], values[:-1]])
            cut = int(np.flatnonzero(changed)[-1]) if changed.any() else 0
            if cut or changed[0]:
                if cut:
                    held.append(batch.slice(0, cut))
                yield from result()
                held = []
            held.append(batch.slice(cut))
        yield from result()

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def _in_size_bands(links: DataFrame, sets: DataFrame, percent: int, tile_rows: int, tile_shingles: int) -> DataFrame:
    """The rows of ``sets`` that ``links`` connect, once for each ``group`` of a
    family's sets of like size. ``n`` says how many tiles a group fills."""
    families = stage_table(components(links), "families")
    labels = families.select(F.col("id").alias("doc_id"), F.col("component").alias("family")).union(
        families.select("component", "component").distinct())
    # Sets of two bands or more apart differ too much in size to link, so neighbouring bands meet.
    # A band is a hair wider than the limit, so that rounding parts no two sets right at it.
    band = F.floor(F.log("n_shingles") / (math.log(100 / percent) + 1e-9))
    banded = stage_table(sets.join(broadcast_if_small(labels), "doc_id").withColumn(
        "band", F.explode(F.array(band, band + 1))).withColumn(
        "group", F.xxhash64("family", "band")).drop("family", "band"), "size-bands")
    weights = banded.groupBy("group").agg(F.count(F.lit(1)).alias("members"), F.sum("n_shingles").alias("total")).where(
        "members > 1").select("group", F.greatest(F.col("members") / tile_rows, F.col("total") / tile_shingles).alias("n"))
    return banded.join(broadcast_if_small(weights), "group")


def link_documents(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that a
    document reaches over links, itself included. ``docs`` has an integer
    ``doc_id`` and ``text``; rows without an id are left out, and rows that share one count as copies."""
    sets = docs.where("doc_id is not null").select("doc_id", shingle_set(F.col("text"), width).alias("shingles"))
    signed = stage_table(signatures(sets, shingle_counts(sets), percent), "shingle-signatures")
    full = signed.where("n_shingles > 0")
    first = stage_table(full.groupBy("digest").agg(F.min("doc_id").alias("first")), "distinct-sets")
    chosen = full.join(first, "digest").where(F.col("doc_id") == F.col("first"))

    rare = stage_table(chosen.select("doc_id", F.explode("rarest").alias("key")), "rare-shingles")
    # Shingles with the same holders need one comparison.
    held = rare.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("doc_id") / 2).alias("who"), F.min("doc_id").alias("least"))
    groups = held.where("n > 1").groupBy("n", "who", "least").agg(F.min("key").alias("key")).select("key", "n")
    members = rare.join(groups, "key").join(chosen.select("doc_id", "n_shingles", "bitmap"), "doc_id")
    near = _connected(in_tiles(members, "key", "n").drop("n"), "key", False, percent)
    long_sets = chosen.select("doc_id", "n_shingles", F.col("long_bitmap").alias("bitmap"))
    close = _in_size_bands(near, long_sets, percent, LONG_TILE_ROWS, LONG_TILE_SHINGLES)
    closer = _connected(in_tiles(close, "group", "n", 1).drop("n"), "group", False, percent)

    met = _in_size_bands(closer, long_sets, percent, TILE_ROWS, TILE_SHINGLES).groupBy("doc_id", "n_shingles", "bitmap").agg(
        F.collect_list(F.struct("group", "n")).alias("groups"))
    texts = docs.select("doc_id", "text").join(broadcast_if_small(stage_table(met, "band-members")), "doc_id")
    whole = texts.select("doc_id", "n_shingles", "bitmap", "groups", shingle_set(F.col("text"), width).alias("shingles"))
    rows = whole.select("doc_id", "n_shingles", "bitmap", "shingles", F.inline("groups"))
    links = components(_connected(in_tiles(rows, "group", "n", 1).drop("n"), "group", True, percent))

    named = first.join(links, F.col("first") == F.col("id"), "left").select(
        "digest", F.coalesce("component", "first").alias("component"))
    return signed.select("doc_id", "n_shingles", "digest").join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of near copies over all documents."""
    return link_documents(scan_table(spark, tables_dir, "documents", ["doc_id", "text"]))
