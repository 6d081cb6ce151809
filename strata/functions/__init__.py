"""Scalar column expressions used by the table operators."""

from strata.functions.dates import (
    DEFAULT_AS_OF,
    as_of_date,
    as_of_timestamp,
    int_date_failure,
    int_to_date,
    month_start,
)
from strata.functions.measures import (
    measures_inconsistent,
    repaired_amount,
    repaired_price,
    truncating_div,
)
from strata.functions.text import (
    COUNTRY_SYNONYMS,
    GENDER_CODES,
    GENDER_SYNONYMS,
    MARITAL_STATUS_CODES,
    NOT_AVAILABLE,
    PRODUCT_LINE_CODES,
    decode_codes,
    key_prefix_category,
    key_suffix,
    match_key,
    norm_code,
    prefer_source,
    standardize_values,
    strip_key_prefix,
    strip_key_separators,
    strip_leading_spaces,
    strip_spaces,
    unify_synonyms,
)

__all__ = [
    "COUNTRY_SYNONYMS", "DEFAULT_AS_OF", "GENDER_CODES", "GENDER_SYNONYMS", "MARITAL_STATUS_CODES",
    "NOT_AVAILABLE", "PRODUCT_LINE_CODES", "as_of_date", "as_of_timestamp", "decode_codes",
    "int_date_failure", "int_to_date", "key_prefix_category", "key_suffix", "match_key",
    "measures_inconsistent", "month_start", "norm_code", "prefer_source", "repaired_amount",
    "repaired_price", "standardize_values", "strip_key_prefix", "strip_key_separators",
    "strip_leading_spaces", "strip_spaces", "truncating_div", "unify_synonyms",
]
