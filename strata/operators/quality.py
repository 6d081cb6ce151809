"""Data-quality checks. Each returns the offending rows (or groups); an empty
result means the check passes.

Row-level checks are single-scan filters. Checks over several columns build
one array per row and explode it, so a table is read once however many
columns are checked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.dates import int_date_failure
from strata.functions.measures import measures_inconsistent, repaired_amount, repaired_price
from strata.functions.text import match_key


def has_edge_spaces(c: str | Column, sides: str = "both") -> Column:
    """True when the text differs from itself with U+0020 stripped from both
    ends (``sides="both"``) or from the start only (``"leading"``)."""
    col = F.col(c) if isinstance(c, str) else c
    if sides == "both":
        stripped = F.trim(col)
    elif sides == "leading":
        stripped = F.ltrim(col)
    else:
        raise ValueError("sides must be 'both' or 'leading'")
    return F.coalesce(col != stripped, F.lit(False))


def check_whitespace(df: DataFrame, cols: Sequence[str], sides: str = "both") -> DataFrame:
    """Rows where any of ``cols`` carries edge spaces; NULL passes."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | has_edge_spaces(c, sides)
    return df.where(cond)


def check_non_negative(df: DataFrame, col: str) -> DataFrame:
    """Rows whose value is NULL or negative; zero passes."""
    return df.where(F.col(col).isNull() | (F.col(col) < 0))


def check_int_dates(df: DataFrame, id_col: str, bounds: dict[str, tuple[int | None, int]]) -> DataFrame:
    """One row per failing (row, date column): the id, the column name and the
    raw value with 0 shown as NULL. ``bounds`` maps column -> (lo, hi)."""
    items = [
        F.when(int_date_failure(c, lo, hi), F.struct(F.lit(c).alias("date_column"), F.nullif(F.col(c), F.lit(0)).alias("bad_value")))
        for c, (lo, hi) in bounds.items()
    ]
    failing = F.filter(F.array(*items), lambda x: x.isNotNull())
    return (
        df.select(id_col, F.explode(failing).alias("__f"))
        .select(id_col, F.col("__f.date_column").alias("date_column"), F.col("__f.bad_value").cast("int").alias("bad_value"))
    )


def check_date_order(df: DataFrame, pairs: Iterable[tuple[str, str]]) -> DataFrame:
    """Rows where an earlier date is after a later one; NULL passes."""
    cond = F.lit(False)
    for earlier, later in pairs:
        cond = cond | F.coalesce(F.col(earlier) > F.col(later), F.lit(False))
    return df.where(cond)


def check_date_range(df: DataFrame, col: str, lo: Column, hi: Column) -> DataFrame:
    """Distinct values before ``lo`` or after ``hi``; NULL is not listed."""
    return df.where((F.col(col) < lo) | (F.col(col) > hi)).select(col).distinct()


def check_measures(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Rows whose measures are missing, not positive or inconsistent."""
    return df.where(measures_inconsistent(amount, qty, price))


def preview_repairs(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """For rows failing ``check_measures``, raw and repaired values side by side."""
    return check_measures(df, amount, qty, price).select(
        F.col(amount).alias("old_sales"),
        F.col(qty).alias(qty),
        F.col(price).alias("old_price"),
        repaired_amount(amount, qty, price).alias("new_sales"),
        repaired_price(amount, qty, price).alias("new_price"),
    )


def check_primary_key(df: DataFrame, keys: Sequence[str], out: str = "row_count") -> DataFrame:
    """Keys that repeat or are NULL, with their row counts. A single NULL is
    reported. Partial aggregation keeps a hot key cheap."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    return counted.where((F.col(out) > 1) | null_key)


def check_unique(df: DataFrame, keys: Sequence[Column | str], out: str = "duplicate_count") -> DataFrame:
    """Keys that occur more than once (NULL has no clause of its own)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out)).where(F.col(out) > 1)


def check_unique_text(df: DataFrame, key: str, out: str = "duplicate_count") -> DataFrame:
    """Text keys repeated when compared ignoring case and trailing spaces,
    shown by their smallest spelling."""
    return (
        df.groupBy(match_key(key).alias("__k"))
        .agg(F.min(key).alias(key), F.count(F.lit(1)).alias(out))
        .where(F.col(out) > 1)
        .drop("__k")
    )


def profile_domain(df: DataFrame, table_name: str, cols: Sequence[str]) -> DataFrame:
    """Distinct stored values of each column as text, NULL included, with row
    counts: one scan for all columns."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
    return (
        df.select(F.explode(pairs).alias("__p"))
        .groupBy(F.col("__p.column_name").alias("column_name"), F.col("__p.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(table_name).alias("table_name"), "column_name", "value", "row_count")
    )


def audit_mapping(df: DataFrame, col: str, rule: Callable[[Column], Column]) -> DataFrame:
    """Distinct (raw value, cleaned value) pairs of a cleaning rule."""
    return df.select(F.col(col).alias("raw_value"), rule(F.col(col)).alias("clean_value")).distinct()


def check_text_width(df: DataFrame, table_name: str, width: int) -> DataFrame:
    """Per text column with values longer than ``width`` characters: how many
    rows, and the longest length. One aggregate per table."""
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not text_cols:
        return df.sparkSession.createDataFrame([], "table_name string, column_name string, too_long bigint, max_length int")
    aggs = []
    for c in text_cols:
        aggs.append(F.count_if(F.length(c) > width).alias(f"n_{c}"))
        aggs.append(F.max(F.when(F.length(c) > width, F.length(c))).alias(f"m_{c}"))
    wide = df.agg(*aggs)
    items = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("too_long"), F.col(f"m_{c}").alias("max_length"))
        for c in text_cols
    ])
    return (
        wide.select(F.explode(items).alias("__i"))
        .select(
            F.lit(table_name).alias("table_name"),
            F.col("__i.column_name").alias("column_name"),
            F.col("__i.too_long").cast("long").alias("too_long"),
            F.col("__i.max_length").cast("int").alias("max_length"),
        )
        .where(F.col("too_long") > 0)
    )


def check_join_fanout(enriched: DataFrame, id_col: str, out: str = "row_count") -> DataFrame:
    """Base ids that come out of enrichment joins more than once."""
    return check_unique(enriched, [id_col], out=out)


def profile_missing(df: DataFrame, key: str, col: str) -> DataFrame:
    """Distinct keys whose attribute is NULL."""
    return df.where(F.col(col).isNull()).select(key, col).distinct()


def audit_source_conflicts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of source values and their resolution."""
    return df.select(*cols).distinct()


def check_star_integrity(fact: DataFrame, dims: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Fact rows whose surrogate key reaches no dimension row, for any of
    ``dims`` = (fact key column, dimension, dimension key column). A NULL key
    never matches. Each dimension contributes its distinct keys only."""
    out = fact
    flags = []
    for i, (fact_key, dim, dim_key) in enumerate(dims):
        keys = dim.select(F.col(dim_key).alias(f"__k{i}")).distinct().withColumn(f"__ok{i}", F.lit(True))
        out = out.join(keys, out[fact_key] == keys[f"__k{i}"], "left").drop(f"__k{i}")
        flags.append(F.col(f"__ok{i}").isNull())
    bad = flags[0]
    for f in flags[1:]:
        bad = bad | f
    return out.where(bad).select(*fact.columns)
