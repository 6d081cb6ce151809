"""Comma-separated feed files read straight into typed raw tables.

The files carry one header line and no quoting: quotes and spaces are
data, empty fields are NULL, and fields bind to the declared columns by
position, whatever the header says. A malformed row (wrong type, wrong
field count) fails the read, and text wider than the declared width fails
the schema check, so a bad file never half-loads a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.schemas import RAW_SCHEMAS, TEXT_WIDTH


def csv_schema(schema: T.StructType) -> T.StructType:
    """The CSV reader's schema: timestamps without zone are read as text and
    converted afterwards, so date-only values parse as midnight."""
    return T.StructType([
        T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.TimestampNTZType) else f.dataType, True)
        for f in schema.fields
    ])


def ingest_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Read CSV files by position into ``schema``; fail on the first bad row."""
    reader = (
        spark.read.schema(csv_schema(schema))
        .option("header", True)
        .option("sep", sep)
        .option("quote", "")
        .option("escape", "")
        .option("mode", "FAILFAST")
        .option("enforceSchema", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("dateFormat", "yyyy-MM-dd")
    )
    df = reader.csv(path)
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, T.TimestampNTZType):
            text = F.col(f.name)
            padded = F.when(F.length(text) == 10, F.concat(text, F.lit(" 00:00:00"))).otherwise(text)
            cols.append(F.to_timestamp_ntz(padded, F.lit("yyyy-MM-dd HH:mm:ss")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def enforce_schema(df: DataFrame, schema: T.StructType, max_len: int | None = TEXT_WIDTH) -> DataFrame:
    """Hold a table to its declared columns, order and types, and fail on
    text longer than ``max_len`` characters (a cast to a width checks nothing)."""
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if max_len is not None and isinstance(f.dataType, T.StringType):
            c = F.when(
                F.length(c) > max_len,
                F.raise_error(F.concat(F.lit(f"{f.name} longer than {max_len}: "), c)).cast("string"),
            ).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_raw_feed(spark: SparkSession, path: str, table: str) -> DataFrame:
    """One raw table from its CSV feed, typed and width-checked."""
    return enforce_schema(ingest_csv(spark, path, RAW_SCHEMAS[table]), RAW_SCHEMAS[table])
