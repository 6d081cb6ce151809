"""Streaming ingest of delivered feed files into the raw tables.

Feed files land in a folder as Parquet files of (file_name, delivered_at,
line_no, line). A Structured Streaming query reads them oldest first and
hands each micro-batch to ``foreachBatch``, which judges every line alone:
well-formed lines become typed rows of their raw table, malformed ones go
to quarantine.

Exactly once: every write of a batch goes to a folder named by the batch
id and overwrites it. The file source records which files form a batch in
its checkpoint before the batch runs, so a batch replayed after a crash
reads the same files and rewrites the same folders: nothing is lost and
nothing is stored twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.schemas import RAW_TABLES
from strata.sources import feeds

LINE_SCHEMA = "file_name string, delivered_at timestamp_ntz, line_no bigint, line string"
# Every micro-batch costs the same number of tasks however little it reads, so batches are
# bounded by their size and many small files make few of them.
BATCH_BYTES = 1 << 30


def feed_line_stream(spark: SparkSession, landing_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Delivered lines as a stream, files taken oldest first, about ``batch_bytes`` of them at once."""
    return (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxBytesPerTrigger", batch_bytes)
        .option("latestFirst", "false")
        .parquet(landing_dir)
    )


def _batch_dir(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def ingest_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Store one micro-batch: typed rows per raw table and quarantined lines,
    each under ``batch_id=<id>`` (overwritten on replay)."""
    judged = feeds.judge_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for table in RAW_TABLES:
            rows = feeds.typed_rows(judged, table, keep=("file_name",))
            rows.write.mode("overwrite").parquet(_batch_dir(root, "raw", table, f"batch_id={batch_id}"))
        bad = feeds.quarantine(judged).withColumn("table_name", feeds.feed_table(F.col("file_name")))
        bad.write.mode("overwrite").parquet(_batch_dir(root, "quarantine", f"batch_id={batch_id}"))
    finally:
        judged.unpersist()


def start_feed_ingest(spark: SparkSession, landing_dir: str, root: str, checkpoint_dir: str,
                      batch_bytes: int = BATCH_BYTES, available_now: bool = True) -> StreamingQuery:
    """Start (or resume from ``checkpoint_dir``) the ingest stream."""
    writer = (
        feed_line_stream(spark, landing_dir, batch_bytes)
        .writeStream.foreachBatch(lambda df, batch_id: ingest_batch(df, batch_id, root))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stored_rows(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(_batch_dir(root, "raw", table))


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per raw table that received a file: files, kept rows, quarantined rows."""
    kept = None
    for table in RAW_TABLES:
        path = _batch_dir(root, "raw", table)
        part = spark.read.parquet(path).select(F.lit(table).alias("table_name"), "file_name", F.lit(1).alias("kept"))
        kept = part if kept is None else kept.unionByName(part)
    bad = spark.read.parquet(_batch_dir(root, "quarantine")).select("table_name", "file_name", F.lit(0).alias("kept"))
    rows = kept.unionByName(bad)
    return (
        rows.groupBy("table_name")
        .agg(
            F.count_distinct("file_name").alias("files"),
            F.count_if(F.col("kept") == 1).alias("rows_kept"),
            F.count_if(F.col("kept") == 0).alias("rows_quarantined"),
        )
    )
