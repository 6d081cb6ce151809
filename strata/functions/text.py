"""Column expressions for text cleaning and key matching.

Every function here takes and returns a ``Column`` built only from Spark
built-ins, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "N/A"

# Code tables of the cleaning rules: raw code (after trimming spaces and
# upper-casing) -> business label.
MARITAL_STATUS_CODES = {"S": "Single", "M": "Married"}
GENDER_CODES = {"F": "Female", "M": "Male"}
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}

# Spellings unified onto one label for the ERP gender column.
GENDER_SYNONYMS = {"Female": ["F", "FEMALE"], "Male": ["M", "MALE"]}

# Spellings unified onto one country name; every other country passes through.
COUNTRY_SYNONYMS = {"Germany": ["DE", "GERMANY"], "United States": ["US", "USA", "UNITED STATES"]}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: str | Column) -> Column:
    """Remove U+0020 spaces from both ends; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def strip_leading_spaces(c: str | Column) -> Column:
    return F.ltrim(_col(c))


def norm_code(c: str | Column) -> Column:
    """Upper-cased value with spaces stripped from both ends."""
    return F.upper(F.trim(_col(c)))


def match_key(c: str | Column) -> Column:
    """Join key that ignores case and trailing spaces."""
    return F.upper(F.rtrim(_col(c)))


def decode_codes(c: str | Column, mapping: Mapping[str, str], default: str = NOT_AVAILABLE) -> Column:
    """Map a normalized code to its label; anything else, NULL included, gets ``default``."""
    n = norm_code(c)
    out = None
    for code, label in mapping.items():
        out = F.when(n == F.lit(code), F.lit(label)) if out is None else out.when(n == F.lit(code), F.lit(label))
    return out.otherwise(F.lit(default))


def unify_synonyms(c: str | Column, groups: Mapping[str, Iterable[str]], default: str = NOT_AVAILABLE) -> Column:
    """Closed set: each group of spellings maps to its label, the rest to ``default``."""
    n = norm_code(c)
    out = None
    for label, spellings in groups.items():
        cond = n.isin(list(spellings))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))


def standardize_values(c: str | Column, groups: Mapping[str, Iterable[str]], blank: str = NOT_AVAILABLE) -> Column:
    """Open set: known spellings map to their label, NULL or blank to ``blank``,
    other values pass through with spaces stripped and case kept."""
    col = _col(c)
    n = norm_code(col)
    out = None
    for label, spellings in groups.items():
        cond = n.isin(list(spellings))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.when(col.isNull() | (n == F.lit("")), F.lit(blank)).otherwise(strip_spaces(col))


def key_prefix_category(c: str | Column, length: int = 5) -> Column:
    """Category id hidden in a product key: its first characters with '-' as '_'."""
    return F.replace(F.substring(_col(c), 1, length), F.lit("-"), F.lit("_"))


def key_suffix(c: str | Column, start: int = 7) -> Column:
    """Characters from ``start`` (1-based) onward; '' when shorter, NULL stays NULL."""
    return F.substring(_col(c), start, 2147483647)


def strip_key_prefix(c: str | Column, prefix: str) -> Column:
    """Remove one leading ``prefix`` in any case; other values are unchanged."""
    col = _col(c)
    n = len(prefix)
    return F.when(F.upper(F.substring(col, 1, n)) == F.lit(prefix.upper()), key_suffix(col, n + 1)).otherwise(col)


def strip_key_separators(c: str | Column, sep: str = "-") -> Column:
    """Remove every occurrence of ``sep``."""
    return F.replace(_col(c), F.lit(sep), F.lit(""))


def prefer_source(primary: str | Column, fallback: str | Column, unknown: str = NOT_AVAILABLE) -> Column:
    """Primary value unless it is unknown or NULL, then the fallback, then ``unknown``."""
    return F.coalesce(F.nullif(_col(primary), F.lit(unknown)), _col(fallback), F.lit(unknown))
