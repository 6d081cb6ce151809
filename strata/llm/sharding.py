"""Sharding by rendezvous hashing.

Every (record key, shard) pair gets a pseudorandom score scaled by the
shard's weight, and the record goes to the best score. A shard's share of the
records follows its weight. The choice depends on the key and the shards
alone, so reruns and other tables agree, and a new shard takes rows from the
others without moving any row between them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.numbering import number_rows
from strata.sources.tables import scan_table


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that ``key`` falls in. ``weights`` holds one
    positive weight per shard. Equal keys, and all NULL keys, share a shard."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    shares = F.array(*[F.lit(float(w)) for w in weights])

    def score(share: Column, shard: Column) -> Column:
        # 52 bits of the hash as a number strictly between 0 and 1.
        uniform = (F.shiftrightunsigned(F.xxhash64(key, shard), 12) + F.lit(0.5)) / F.lit(2.0**52)
        return F.struct((-F.log(uniform) / share).alias("cost"), shard.alias("shard"))

    return F.array_min(F.transform(shares, score))["shard"]


def assign_shards(rows: DataFrame, key: str, weights: Sequence[float], shard: str = "shard",
                  slot: str = "slot") -> DataFrame:
    """Add each row's shard and its slot: its position in the shard by
    ascending key, from 0 without gaps. The rows are staged, so select the
    columns that are needed first. Existing columns of these names are replaced."""
    placed = rows.withColumn(shard, rendezvous_shard(F.col(key), weights))
    return number_rows(placed, [key], partition_by=[shard], out=slot).withColumn(slot, F.col(slot) - 1)


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """Deal all documents into equal shards by their id, with the shard each
    would have if one more were added."""
    text = F.coalesce("text", F.lit(""))
    rows = scan_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"),
    )
    return assign_shards(rows, "doc_id", [1.0] * shards).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
