"""Cleaning rules on small hand-made rows, edge cases included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions import (
    COUNTRY_SYNONYMS,
    GENDER_CODES,
    GENDER_SYNONYMS,
    MARITAL_STATUS_CODES,
    PRODUCT_LINE_CODES,
    decode_codes,
    int_to_date,
    key_prefix_category,
    key_suffix,
    prefer_source,
    repaired_amount,
    repaired_price,
    standardize_values,
    strip_key_prefix,
    strip_key_separators,
    unify_synonyms,
)
from strata.operators.quality import has_edge_spaces

MEASURE_CASES = [
    # amount, quantity, price -> repaired amount, repaired price
    ((20, 2, 10), (20, 10)),
    ((None, 2, 10), (20, 10)),
    ((0, 2, 10), (20, 10)),
    ((-20, 2, 10), (20, 10)),
    ((25, 2, 10), (20, 10)),
    ((20, 2, None), (20, 10)),
    ((20, 2, -10), (20, 10)),
    ((25, 2, None), (25, 12)),
    ((30, 2, -10), (20, 15)),
    ((None, 2, -10), (20, None)),
    ((20, 2, 0), (0, 10)),
    ((20, 0, None), (20, None)),
    ((None, 2, None), (None, None)),
    ((-7, 2, None), (None, -3)),
    ((20, None, 10), (20, 10)),
    ((20, -2, 10), (-20, 10)),
]


def _one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_measure_repairs_read_raw_values(spark):
    df = spark.createDataFrame([c[0] for c in MEASURE_CASES], "a int, q int, p int")
    got = df.select(repaired_amount("a", "q", "p"), repaired_price("a", "q", "p")).collect()
    assert [tuple(r) for r in got] == [c[1] for c in MEASURE_CASES]


def test_code_decoding(spark):
    assert _one_col(spark, [" s", "M", "Single", "", None], lambda c: decode_codes(c, MARITAL_STATUS_CODES)) == [
        "Single", "Married", "N/A", "N/A", "N/A"]
    assert _one_col(spark, ["f ", "M", "Female", None], lambda c: decode_codes(c, GENDER_CODES)) == [
        "Female", "Male", "N/A", "N/A"]
    assert _one_col(spark, ["R ", "m", "S", "T", "X", None], lambda c: decode_codes(c, PRODUCT_LINE_CODES)) == [
        "Road", "Mountain", "Other Sales", "Touring", "N/A", "N/A"]


def test_tab_is_not_a_space(spark):
    assert _one_col(spark, ["\tM"], lambda c: decode_codes(c, GENDER_CODES)) == ["N/A"]


def test_gender_synonyms(spark):
    assert _one_col(spark, [" female", "F", "MALE", " ", None], lambda c: unify_synonyms(c, GENDER_SYNONYMS)) == [
        "Female", "Female", "Male", "N/A", "N/A"]


def test_country_standardization_keeps_other_values(spark):
    got = _one_col(spark, ["de", "GERMANY", "usa ", "united states", " france ", "  ", None, " Côte d'Ivoire"],
                   lambda c: standardize_values(c, COUNTRY_SYNONYMS))
    assert got == ["Germany", "Germany", "United States", "United States", "france", "N/A", "N/A", "Côte d'Ivoire"]


def test_key_split(spark):
    df = spark.createDataFrame([("AA-BB-X-1",), ("AB",), (None,)], "k string")
    got = [tuple(r) for r in df.select(key_prefix_category("k"), key_suffix("k")).collect()]
    assert got == [("AA_BB", "X-1"), ("AB", ""), (None, None)]


def test_prefix_and_separator_removal(spark):
    assert _one_col(spark, ["NASCU1", "nasCU1", "CU1", "NASNAS1", "XNAS1", None], lambda c: strip_key_prefix(c, "NAS")) == [
        "CU1", "CU1", "CU1", "NAS1", "XNAS1", None]
    assert _one_col(spark, ["CU-0-1"], strip_key_separators) == ["CU01"]


def test_integer_dates(spark):
    got = _one_col(spark, [20240229, 20600101, 0, 5489, 202301011, None, 20230230, -2023011], int_to_date, "int")
    assert got == [dt.date(2024, 2, 29), dt.date(2060, 1, 1), None, None, None, None, None, None]


def test_prefer_source(spark):
    df = spark.createDataFrame([("Male", "Female"), ("N/A", "Female"), ("N/A", None)], "a string, b string")
    assert [r[0] for r in df.select(prefer_source("a", "b")).collect()] == ["Male", "Female", "N/A"]


@pytest.mark.parametrize("sides,expected", [("both", [True, True, False, False]), ("leading", [True, False, False, False])])
def test_edge_spaces(spark, sides, expected):
    assert _one_col(spark, [" a", "a ", None, "a\t"], lambda c: has_edge_spaces(c, sides)) == expected


def test_scale_settings_size_partitions_from_input():
    from strata.session import scale_settings

    big = scale_settings(100 * 1024**4, cores=8000)
    assert big["spark.sql.shuffle.partitions"] == str(100 * 1024**4 // (256 * 1024**2))
    assert scale_settings(1024, cores=8)["spark.sql.shuffle.partitions"] == "16"
