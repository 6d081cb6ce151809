"""Table-level cleaning operators: each takes a DataFrame and returns one,
applying a column rule from ``strata.functions`` to the named columns.

They compose with ``DataFrame.transform``::

    df.transform(drop_null_keys, ["cst_id"]).transform(trim_columns, ["cst_firstname"])
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import dates as D
from strata.functions import measures as M
from strata.functions import text as X


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select, order and rename columns: ``{source: business name}``."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows where the predicate is true (NULL counts as false)."""
    return df.where(predicate)


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose business key columns are all present."""
    return df.dropna(subset=list(keys))


def trim_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Strip spaces from both ends of text columns; NULL stays NULL."""
    return df.withColumns({c: X.strip_spaces(c) for c in cols})


def decode_codes(df: DataFrame, col: str, mapping: Mapping[str, str], default: str = X.NOT_AVAILABLE) -> DataFrame:
    """Replace a code column by its label; unknown codes and NULL get ``default``."""
    return df.withColumn(col, X.decode_codes(col, mapping, default))


def unify_synonyms(df: DataFrame, col: str, groups: Mapping[str, Iterable[str]], default: str = X.NOT_AVAILABLE) -> DataFrame:
    """Map many spellings onto a closed set of labels."""
    return df.withColumn(col, X.unify_synonyms(col, groups, default))


def standardize_values(df: DataFrame, col: str, groups: Mapping[str, Iterable[str]], blank: str = X.NOT_AVAILABLE) -> DataFrame:
    """Map known spellings onto labels, blanks onto ``blank``; keep the rest, trimmed."""
    return df.withColumn(col, X.standardize_values(col, groups, blank))


def split_composite_key(df: DataFrame, col: str, prefix_col: str = "cat_id", prefix_len: int = 5,
                        rest_start: int = 7) -> DataFrame:
    """Split a product key into its category prefix (with '-' as '_') and the
    remainder, in one projection so both read the original key."""
    return df.withColumns({
        prefix_col: X.key_prefix_category(col, prefix_len),
        col: X.key_suffix(col, rest_start),
    })


def strip_key_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Remove one leading ``prefix`` in any case."""
    return df.withColumn(col, X.strip_key_prefix(col, prefix))


def strip_key_separators(df: DataFrame, col: str, sep: str = "-") -> DataFrame:
    """Remove every ``sep`` from a key."""
    return df.withColumn(col, X.strip_key_separators(col, sep))


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL by a default per column; other values are kept."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def conform_int_dates(df: DataFrame, cols: Sequence[str], strict: bool = False) -> DataFrame:
    """``yyyymmdd`` integers to dates; NULL, 0 or a length other than 8 give
    NULL. An eight-digit value that is no calendar date gives NULL, or with
    ``strict`` fails the job with an error naming the value."""
    out = {}
    for c in cols:
        parsed = D.int_to_date(c)
        if strict:
            text = F.col(c).cast("string")
            plausible = F.col(c).isNotNull() & (F.col(c) != 0) & (F.length(text) == 8)
            parsed = F.when(
                plausible & parsed.isNull(),
                F.raise_error(F.concat(F.lit(f"impossible date in {c}: "), text)).cast("date"),
            ).otherwise(parsed)
        out[c] = parsed
    return df.withColumns(out)


def truncate_to_dates(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop the time of day."""
    return df.withColumns({c: F.col(c).cast("date") for c in cols})


def null_future_dates(df: DataFrame, col: str, as_of: str = D.DEFAULT_AS_OF) -> DataFrame:
    """A date after the run date becomes NULL; old dates are kept."""
    return df.withColumn(col, F.when(F.col(col) <= D.as_of_date(as_of), F.col(col)))


def repair_measures(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Repair amount and price from the raw values, in one projection."""
    return df.withColumns({
        amount: M.repaired_amount(amount, qty, price),
        price: M.repaired_price(amount, qty, price),
    })


def prefer_source(df: DataFrame, out: str, primary: str, fallback: str, unknown: str = X.NOT_AVAILABLE) -> DataFrame:
    """``out`` = primary unless unknown or NULL, then fallback, then ``unknown``."""
    return df.withColumn(out, X.prefer_source(primary, fallback, unknown))


def stamp_load_time(df: DataFrame, as_of: str = D.DEFAULT_AS_OF, col: str = "dwh_create_date") -> DataFrame:
    """Add the run's load time, one value for every row of a run."""
    return df.withColumn(col, D.as_of_timestamp(as_of))


def sort_report(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sort a report ascending by ``cols``, NULL first."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols])
