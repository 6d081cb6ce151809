"""Mixing sources to target weights.

1. Each source gets a target: its weight's share of the whole mix, but at most
   ``max_repeats`` times its own size; what a source cannot give is shared
   among the others by weight until no target is above its limit.
2. A source's documents, laid end to end by id, are packed into blocks of a
   fixed number of words. A block may hold parts of several documents.
3. A source's slots are drawn over the output shards one by one, so its counts
   per shard are multinomial, while their sum over all shards is fixed by the
   target.
4. A pseudorandom permutation per source and pass maps slots to block
   indexes. No block is used a second time before all have been used once,
   and the blocks are joined by (source, index).

Everything follows from hashes of ids, sources and positions, so reruns
agree. A source is any value of the source column; NULL is one. A NULL or
empty text has no words and is never taken.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text_columns import NOT_SPACE, SPACE, bind, words
from strata.operators.numbering import broadcast_if_small, number_rows
from strata.sources.sinks import stage_table
from strata.sources.tables import scan_table

WEIGHTS = (3, 1, 2)
MIX_PERCENT = 150
MAX_REPEATS = 2
BLOCK_WORDS = 64
SLOTS_PER_SHARD = 4096
# Primes for the permutations. The first exceeds any number of blocks, so one always fits.
PRIMES = (2305843009213693951, 2147483647, 1000000009, 998244353)


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, mix_percent: int = MIX_PERCENT,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).
    Sources in code point order, NULL last, take the weights in turn.

    With sources sorted by limit over weight, those that stop at their limit
    come first. A source stops there if the mix still has room when every
    later source gets the same share per unit of weight; the rest divide what
    is left."""
    ordinal = number_rows(sizes.withColumn("__last", F.col("source").isNull()), ["__last", "source"], out="__i")
    turn = F.array(*[F.lit(int(w)) for w in weights])
    weighed = ordinal.withColumn("__w", turn[F.pmod(F.col("__i") - 1, F.lit(len(weights))).cast("int")]).withColumn(
        "__cap", F.col("source_size") * max_repeats).withColumn("__ratio", F.col("__cap") / F.col("__w"))
    by_ratio = number_rows(weighed, ["__ratio", "__i"], out="__caps", weight="__cap")
    by_ratio = number_rows(by_ratio, ["__ratio", "__i"], out="__ws", weight="__w")
    totals = sizes.agg((F.sum("source_size") * mix_percent / 100).alias("__mix")).join(
        weighed.agg(F.sum("__w").alias("__all")))
    placed = by_ratio.withColumn("__one", F.lit(1)).join(F.broadcast(totals.withColumn("__one", F.lit(1))), "__one")
    full = F.col("__caps") + F.col("__ratio") * (F.col("__all") - F.col("__ws")) <= F.col("__mix")
    judged = stage_table(placed.withColumn("__full", full), "source-limits")
    level = judged.groupBy("__one").agg(
        ((F.first("__mix") - F.sum(F.when(F.col("__full"), F.col("__cap")).otherwise(0)))
         / F.nullif(F.sum(F.when(F.col("__full"), 0).otherwise(F.col("__w"))), F.lit(0))).alias("__level"))
    return judged.join(F.broadcast(level), "__one").select(
        "source", "source_size",
        F.when(F.col("__full"), F.col("__cap")).otherwise(F.col("__level") * F.col("__w")).cast("double").alias("target"))


def pack(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Pieces of blocks: ``source``, ``block``, ``doc_id``, ``start`` (the
    piece's first word in its document), ``n`` (its words) and ``opens``
    (whether it holds the block's first word). ``docs`` has ``doc_id``,
    ``source`` and ``size``."""
    laid = number_rows(docs.where("size > 0"), ["doc_id"], partition_by=["source"], out="__end", weight="size")
    begin = F.col("__end") - F.col("size")
    first, last = F.floor(begin / block_words), F.floor((F.col("__end") - 1) / block_words)
    pieces = laid.withColumn("__begin", begin).withColumn("block", F.explode(F.sequence(first, last)))
    lo = F.greatest(F.col("__begin"), F.col("block") * block_words)
    hi = F.least(F.col("__end"), (F.col("block") + 1) * block_words)
    return pieces.select(
        "source", "block", "doc_id", (lo - F.col("__begin")).alias("start"), (hi - lo).alias("n"),
        (lo == F.col("block") * block_words).alias("opens"))


def _permuted(source: Column, turn: Column, index: Column, blocks: Column) -> Column:
    """A permutation of 0..blocks-1: multiply by a prime that does not divide
    the number of blocks, then shift."""
    primes = F.filter(F.array(*[F.lit(p).cast("decimal(19,0)") for p in PRIMES]), lambda p: p % blocks != 0)
    pick = F.pmod(F.xxhash64(source, turn), F.size(primes).cast("long")).cast("int")
    shift = F.pmod(F.xxhash64(turn, source), blocks)
    step = (F.when(blocks == 1, F.lit(1).cast("decimal(19,0)")).otherwise(F.get(primes, pick)) % blocks).cast("decimal(19,0)")
    return ((index.cast("decimal(18,0)") * step + shift) % blocks).cast("long")


def draw_slots(pieces: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS,
               slots_per_shard: int = SLOTS_PER_SHARD, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mix as slots: ``shard``, ``source``, ``turn`` (0 for a block's first
    use), and ``block``, the block the slot takes. Slots are generated where the blocks are, so a
    source of any size is spread over all tasks."""
    blocks = F.ceil(F.col("source_size") / block_words)
    plan = targets.where("source_size > 0").select(
        F.col("source").alias("__s"), blocks.alias("__blocks"),
        F.least(blocks * max_repeats, F.round(F.col("target") * blocks / F.col("source_size"))).cast("long").alias("__slots"))
    shards = plan.agg(F.ceil(F.sum("__slots") / slots_per_shard).alias("__shards"))
    plan = plan.withColumn("__one", F.lit(1)).join(F.broadcast(shards.withColumn("__one", F.lit(1))), "__one").drop("__one")
    own = pieces.where("opens").select("source", F.col("block").alias("__index"))
    turns = F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1)))
    slots = own.join(broadcast_if_small(plan), F.col("source").eqNullSafe(F.col("__s"))).withColumn("turn", turns).where(
        F.col("turn") * F.col("__blocks") + F.col("__index") < F.col("__slots"))
    return slots.select(
        F.pmod(F.xxhash64("source", "turn", "__index"), F.col("__shards")).alias("shard"), "source", "turn",
        _permuted(F.col("source"), F.col("turn"), F.col("__index"), F.col("__blocks")).alias("block"))


def mix_pieces(docs: DataFrame, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """The pieces the mix takes, one row per use, with their ``shard`` and
    ``turn``; and the targets per source."""
    sizes = stage_table(docs.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    targets = stage_table(source_targets(sizes), "source-targets")
    pieces = stage_table(pack(docs, block_words), "packed-blocks")
    slots = draw_slots(pieces, targets, block_words).withColumnsRenamed({"source": "__s", "block": "__b"})
    taken = pieces.join(slots, F.col("source").eqNullSafe(F.col("__s")) & (F.col("block") == F.col("__b")))
    return taken.drop("__s", "__b", "opens"), targets


def n_words(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents with the same columns: one row per use of a
    document (up to two), its ``text`` cut to the words taken and ``n_chars``
    set to match. A document taken whole keeps its exact text."""
    sized = docs.select("doc_id", "source", n_words(F.col("text")).alias("size"))
    taken, _ = mix_pieces(sized)
    uses = taken.groupBy(F.col("doc_id").alias("__id"), "turn").agg(
        F.sort_array(F.collect_list(F.struct("start", "n"))).alias("__parts"), F.sum("n").alias("__taken"))
    # A word with the white space after it; the first one also has what stands before it.
    chunk = f"((?:^{SPACE}+)?{NOT_SPACE}+{SPACE}*)"
    cut = bind(F.regexp_extract_all("text", F.lit(chunk), 1), lambda c: F.when(
        F.size(c) == F.col("__taken"), F.col("text")).otherwise(F.array_join(F.flatten(F.transform(
            "__parts", lambda p: F.slice(c, (p["start"] + 1).cast("int"), p["n"].cast("int")))), "")))
    return docs.join(uses, F.col("doc_id") == F.col("__id")).withColumn("text", cut).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, repeats counted."""
    docs = stage_table(
        scan_table(spark, tables_dir, "documents").select("doc_id", "source", n_words(F.col("text")).alias("size")),
        "document-sizes")
    taken, targets = mix_pieces(docs)
    sums = taken.groupBy(F.col("doc_id").alias("__id")).agg(F.sum("n").alias("taken"))
    goals = broadcast_if_small(targets.withColumnRenamed("source", "__s"))
    return docs.join(goals, F.col("source").eqNullSafe(F.col("__s"))).join(
        sums, F.col("doc_id") == F.col("__id"), "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
