"""Near-duplicate documents by HyperMinHash sketches.

A document is the set of its word shingles. Each shingle's hash names a
bucket, and a bucket keeps the smallest rest of its hashes in 16 bits: the
number of leading zeros and the ten bits that follow the first one. The share of equal registers
estimates the Jaccard index once the registers that agree by chance are taken off.

1. **Bands.** Sets that agree in one band of neighbouring registers meet. An
   empty bucket borrows the next filled one's register, so that small sets have whole bands
   too. Two sets at the threshold miss each other in all bands about 3 times in a million.
2. **Estimate.** Within a band's group, sets whose registers put them five
   standard errors or more below the threshold part again. The others form families.
3. **Verification.** Links are confirmed on the full sets of a family.

Equal sets are collapsed first. Groups and families are dealt into tiles that
meet two by two, so that no task holds more than two parts, and only the links
that connect a family are returned, never all its pairs.

Texts are lower-cased in ASCII. A text with fewer words than a shingle is one
shingle; an empty or NULL one has none and is linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.components import components
from strata.llm.jaccard_join import in_tiles, over_sorted_groups
from strata.llm.set_overlap import Overlaps, connected_rows
from strata.llm.suffix_dedup import BASE, MIX, Hashes
from strata.operators.numbering import broadcast_if_small
from strata.sources.sinks import stage_table
from strata.sources.tables import scan_table

SHINGLE_WORDS = 4
MIN_PERCENT = 80
BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
BAND = 6
STANDARD_ERRORS = 5
# Registers of equally large sets that agree by chance, times two to the mantissa's bits.
CHANCE = 0.169919487159739093975
TEXTS_AT_ONCE = 64
TILE_ROWS = 4096
# A tile of full sets holds two parts of about this many shingles.
TILE_SHINGLES = 2_000_000

LOWERED = np.arange(256, dtype=np.uint8)
LOWERED[65:91] += 32


def shingle_sets(texts: list[bytes], width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Ascending hashes of the distinct shingles of each UTF-8 text."""
    data = LOWERED[np.frombuffer(b"\n".join([*texts, b""]), np.uint8)]
    inside = np.concatenate([[False], (data != 32) & ((data < 9) | (data > 13)), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    words = Hashes(data.tobytes()).of(edges[::2], edges[1::2])
    ends = np.searchsorted(edges[::2], np.cumsum([len(t) + 1 for t in texts]))
    runs = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for k in range(width):
        runs = (runs ^ words[k:k + len(runs)]) * np.uint64(BASE)
    runs = (runs ^ (runs >> np.uint64(29))) * MIX
    sets = []
    for lo, hi in zip([0, *ends[:-1]], ends, strict=True):
        if 0 < hi - lo < width:
            short = blake2b(words[lo:hi].tobytes(), digest_size=8).digest()
            sets.append(np.frombuffer(short, np.uint64))
        else:
            sets.append(np.unique(runs[lo:max(lo, hi - width + 1)]))
    return sets


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a set, 0 for an empty bucket. The first hash of a bucket is its smallest."""
    bucket = (shingles >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    first = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else bucket
    rest = ((shingles[first] << np.uint64(BUCKET_BITS)) >> np.uint64(11)).astype(np.float64)
    fraction, exponent = np.frexp(rest)
    mantissa = np.maximum(2 * fraction - 1, 0) * (1 << MANTISSA_BITS)
    out = np.zeros(BUCKETS, np.uint16)
    out[bucket[first]] = ((53 - exponent) << MANTISSA_BITS) + mantissa.astype(np.int64) + 1
    return out


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """Distinct keys of all bands, each register with the bucket it comes from."""
    filled = np.flatnonzero(sketch)
    if not len(filled):
        return np.zeros(0, np.int64)
    used = BUCKETS // BAND * BAND
    source = filled[np.searchsorted(filled, np.arange(used)) % len(filled)]
    values = (source.astype(np.uint64) << np.uint64(16) | sketch[source]).reshape(-1, BAND)
    keys = np.zeros(len(values), np.uint64)
    for column in values.T:
        keys = (keys ^ column) * np.uint64(BASE)
        keys ^= keys >> np.uint64(31)
    return np.unique(keys.view(np.int64))


def estimate(sketch: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated Jaccard index of one set with others, corrected for chance, and
    the number of buckets each estimate rests on."""
    filled = np.maximum(((others | sketch) != 0).sum(1), 1)
    equal = ((others == sketch) & (sketch != 0)).sum(1)
    chance = CHANCE / (1 << MANTISSA_BITS) * 4 * size * sizes / (size + sizes) ** 2
    return (equal / filled - chance) / (1 - chance), filled


SIGNED = "doc_id long, n_shingles long, digest binary, sketch binary, bands array<long>"


def _sets(column: pa.Array, width: int) -> list[np.ndarray]:
    texts = [t or b"" for t in column.cast(pa.binary()).to_pylist()]
    return [s for at in range(0, len(texts), TEXTS_AT_ONCE) for s in shingle_sets(texts[at:at + TEXTS_AT_ONCE], width)]


def sign_documents(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """Per document the size and digest of its set, its sketch and its band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, sketches, bands = [], [], [], []
            for shingles in _sets(batch.column("text"), width):
                sketch = registers(shingles)
                sizes.append(len(shingles))
                digests.append(blake2b(shingles.tobytes(), digest_size=16).digest())
                sketches.append(sketch.tobytes())
                bands.append(band_keys(sketch))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_shingles": pa.array(sizes, pa.int64()), "digest": pa.array(digests, pa.binary()),
                "sketch": pa.array(sketches, pa.binary()), "bands": pa.array(bands, pa.list_(pa.int64()))})

    return docs.select("doc_id", "text").mapInArrow(run, SIGNED)


def _full_sets(docs: DataFrame, width: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.view(np.int64) for s in _sets(batch.column("text"), width)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "family": batch.column("family"), "weight": batch.column("weight"),
                "shingles": pa.array(sets, pa.list_(pa.int64()))})

    return docs.select("doc_id", "family", "weight", "text").mapInArrow(
        run, "doc_id long, family long, weight double, shingles array<long>")


def _within_groups(members: DataFrame, group: str, links: object) -> DataFrame:
    """Apply ``links(rows)``, pairs of row numbers, to every (``group``, tile)."""

    def found(rows: pa.Table) -> list[tuple[int, int]]:
        ids = rows["doc_id"].to_numpy()
        tile = np.stack([rows[group].to_numpy(), rows["tile"].to_numpy()])
        edges = np.flatnonzero((tile[:, 1:] != tile[:, :-1]).any(0)) + 1
        return [(ids[lo + i], ids[lo + j]) for lo, hi in zip([0, *edges], [*edges, len(ids)], strict=True) if hi - lo > 1
                for i, j in links(rows.slice(lo, hi - lo))]

    return over_sorted_groups(members, [group, "tile"], found, "a long, b long")


def _near(percent: int) -> object:
    """Rows whose sizes and sketches leave room for a link."""

    def links(rows: pa.Table) -> list[tuple[int, int]]:
        sizes = rows["n_shingles"].to_numpy()
        sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint16).reshape(len(sizes), BUCKETS)
        least = percent / 100

        def alike(i: int, rest: np.ndarray) -> np.ndarray:
            fits = np.flatnonzero(100 * np.minimum(sizes[i], sizes[rest]) >= percent * np.maximum(sizes[i], sizes[rest]))
            value, filled = estimate(sketches[i], sizes[i], sketches[rest[fits]], sizes[rest[fits]])
            return fits[value >= least - STANDARD_ERRORS * np.sqrt(least * (1 - least) / filled)]

        return connected_rows(len(sizes), alike)

    return links


def _confirmed(percent: int) -> object:
    """Rows whose full sets are linked."""

    def links(rows: pa.Table) -> list[tuple[int, int]]:
        column = rows["shingles"].combine_chunks()
        sizes = column.value_lengths().to_numpy()
        overlaps = Overlaps(np.split(column.flatten().to_numpy(), np.cumsum(sizes)[:-1]))

        def alike(i: int, rest: np.ndarray) -> np.ndarray:
            fits = np.flatnonzero(100 * np.minimum(sizes[i], sizes[rest]) >= percent * np.maximum(sizes[i], sizes[rest]))
            both = overlaps.of(i, rest[fits])
            return fits[100 * both >= percent * (sizes[i] + sizes[rest[fits]] - both)]

        return connected_rows(len(sizes), alike)

    return links


def find_copies(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, the smallest id that a
    document reaches over links, itself included, and ``kept``, whether it is that
    document. ``docs`` has an integer ``doc_id`` and ``text``; rows without an id are left out, and
    rows that share one count as copies."""
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stage_table(sign_documents(docs, width), "sketches")
    full = signed.where("n_shingles > 0")
    first = stage_table(full.groupBy("digest").agg(F.min("doc_id").alias("first")), "distinct-sets")
    chosen = full.join(first, "digest").where(F.col("doc_id") == F.col("first"))

    # Most bands have a single holder, so they are dealt by key once and only the others go on.
    holders = Window.partitionBy("key")
    met = stage_table(chosen.select("doc_id", F.explode("bands").alias("key")).select(
        "doc_id", "key", F.count(F.lit(1)).over(holders).alias("n"), F.sum(F.xxhash64("doc_id") / 2).over(holders).alias("who"),
        F.min("doc_id").over(holders).alias("least")).where("n > 1"), "shared-bands")
    # Bands with the same holders need one comparison.
    groups = met.groupBy("n", "who", "least").agg(F.min("key").alias("key")).select("key")
    members = met.select("doc_id", "key", "n").join(broadcast_if_small(groups), "key").join(
        chosen.select("doc_id", "n_shingles", "sketch"), "doc_id")
    near = _within_groups(in_tiles(members, "key", "n", TILE_ROWS).drop("n"), "key", _near(percent))
    families = components(near)

    labels = families.select(F.col("id").alias("doc_id"), F.col("component").alias("family")).union(
        families.select("component", "component").distinct())
    sized = stage_table(labels.join(chosen.select("doc_id", "n_shingles"), "doc_id"), "family-members")
    weights = sized.groupBy("family").agg(F.greatest(
        F.count(F.lit(1)) / TILE_ROWS, F.sum("n_shingles") / TILE_SHINGLES).alias("weight"))
    weighed = stage_table(sized.join(weights, "family").drop("n_shingles"), "weighed-members")  # so that its true size is known
    texts = docs.select("doc_id", "text").join(broadcast_if_small(weighed), "doc_id")
    tiles = in_tiles(_full_sets(texts, width), "family", "weight", 1).drop("weight")
    links = components(_within_groups(tiles, "family", _confirmed(percent)))

    named = first.join(links, F.col("first") == F.col("id"), "left").select(
        "digest", F.coalesce("component", "first").alias("component"))
    return signed.select("doc_id", "n_shingles", "digest").join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        (F.col("doc_id") == F.coalesce("component", "doc_id")).alias("kept"))


def distinct_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the group of near copies each belongs to."""
    return find_copies(scan_table(spark, tables_dir, "documents", ["doc_id", "text"]))
