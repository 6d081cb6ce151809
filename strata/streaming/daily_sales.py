"""Per-day sales totals kept up to date as sales files arrive.

The stream judges each delivered sales line, cleans the good ones with the
silver sales rules and aggregates per order date. Spark's state store holds
the running totals of every day, and no watermark is set, so a late line
still updates its own day. Each micro-batch emits only the days it changed
(update mode); ``foreachBatch`` merges them into the stored totals table as
a new committed version, so a replayed batch writes the same totals again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.plans.models import silver_sales_columns
from strata.sources import feeds, sinks
from strata.streaming.ingest import BATCH_BYTES, feed_line_stream


def daily_sales_stream(lines: DataFrame) -> DataFrame:
    """Streaming per-day totals of well-formed delivered sales lines. The
    delivered lines hold no repeated rows, so no streaming deduplication
    (and no state for it) is needed."""
    sales = lines.where(F.col("file_name").startswith("sales_details_"))
    cleaned = feeds.typed_rows(feeds.judge_lines(sales, dedupe=False), "crm_sales_details").select(*silver_sales_columns())
    return (
        cleaned.where(F.col("sls_order_dt").isNotNull())
        .groupBy(F.col("sls_order_dt").alias("order_date"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.sum(F.col("sls_quantity").cast("long")), F.lit(0)).alias("quantity"),
            F.coalesce(F.sum(F.col("sls_sales").cast("long")), F.lit(0)).alias("revenue"),
        )
    )


def merge_totals(updates: DataFrame, table_dir: str) -> None:
    """Replace the stored totals of the updated days."""
    spark = updates.sparkSession
    if sinks.current_version(spark, table_dir) is None:
        sinks.full_refresh(updates.select("order_date", "lines", "quantity", "revenue"), table_dir)
        return
    current = sinks.read_current(spark, table_dir)
    kept = current.join(updates.select("order_date"), "order_date", "left_anti")
    sinks.full_refresh(kept.unionByName(updates.select(*current.columns)), table_dir)


def start_daily_sales(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                      batch_bytes: int = BATCH_BYTES, available_now: bool = True) -> StreamingQuery:
    """Start (or resume from ``checkpoint_dir``) the daily totals stream."""
    writer = (
        daily_sales_stream(feed_line_stream(spark, landing_dir, batch_bytes))
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, _batch_id: merge_totals(df, table_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stored_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    return sinks.read_current(spark, table_dir)
