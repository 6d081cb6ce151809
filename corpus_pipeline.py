"""The corpus pipeline: from raw documents to token ids.

Each stage takes the documents that the one before left and returns those it
keeps, with the same columns; the last returns piece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import jaccard_join, line_dedup, mixing, quality, sentencepiece_codec
from strata.llm.text_columns import NOT_SPACE
from strata.session import new_run_dir
from strata.sources.tables import scan_table

# Two documents are near copies when they share this percentage of their runs of so many words.
COPY_WORDS = 5
COPY_PERCENT = 80


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    trusted = scan_table(spark, sf_dir, "labels").where("quality = 1")
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))  # with columns named like a measure
    return quality.judge_quality(rows, trusted).where("kept").select("row.*")


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier one has; those left without a word go."""
    left = line_dedup.drop_repeated_lines(docs).where(F.col("text").rlike(NOT_SPACE))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near copies."""
    linked = jaccard_join.link_documents(docs, width=COPY_WORDS, percent=COPY_PERCENT)
    first = linked.where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the shares that the target weights give their sources."""
    return mixing.mix_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every text."""
    return sentencepiece_codec.encode_stage(docs)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_lines),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, writing each result before the next stage reads it."""
    docs = scan_table(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
