"""Readers for the warehouse tables stored as Parquet, one folder or file per table."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from strata.schemas import RAW_SCHEMAS


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def scan_table(spark: SparkSession, root: str, name: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Read table ``name`` under ``root``, keeping only ``cols`` when given so
    the Parquet scan prunes the rest."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*cols) if cols else df


def scan_raw(spark: SparkSession, root: str, name: str, where: Column | None = None) -> DataFrame:
    """Read a raw table, held to its declared columns and types. ``where`` may
    use the file metadata of the rows as well as their columns."""
    schema = RAW_SCHEMAS[name]
    df = spark.read.parquet(table_path(root, name))
    if where is not None:
        df = df.where(where)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
