"""Table operators on small hand-made tables, edge cases included."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from strata.operators import cleanse, quality
from strata.operators.integrate import find_orphans, find_unreferenced, integrate_sources
from strata.plans import jobs, models
from strata.session import new_run_dir
from strata.sources import csv_feeds, sinks
from strata.schemas import RAW_SCHEMAS

AS_OF = "2026-01-01 00:00:00"


def _raw(spark, table, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[table])


def test_not_in_semantics(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    parent = spark.createDataFrame([(1,), (None,)], "k long")
    empty = spark.createDataFrame([], "k long")

    def ks(df):
        return sorted((r.k for r in df.collect()), key=lambda v: (v is None, v))

    assert ks(find_orphans(child, F.col("k"), parent, F.col("k"), text_key=False)) == [2]
    assert ks(find_orphans(child, F.col("k"), parent, F.col("k"), text_key=False, null_aware=True)) == []
    assert ks(find_orphans(child, F.col("k"), empty, F.col("k"), text_key=False)) == [1, 2]
    assert ks(find_orphans(child, F.col("k"), empty, F.col("k"), text_key=False, null_aware=True)) == [1, 2, None]


def test_unreferenced_dimension_rows(spark):
    dim = spark.createDataFrame([("A",), ("b ",), ("C",), (None,)], "k string")
    fact = spark.createDataFrame([("a",), ("B",), (None,)], "k string")
    assert [r.k for r in find_unreferenced(dim, F.col("k"), fact, F.col("k")).collect()] == ["C"]


def test_key_checks(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k long")
    assert sorted(map(tuple, quality.check_primary_key(df, ["k"]).collect()), key=str) == sorted([(1, 2), (None, 1)], key=str)
    assert [tuple(r) for r in quality.check_unique(df, ["k"]).collect()] == [(1, 2)]


def test_silver_customers_fixture(spark):
    raw = _raw(spark, "crm_cust_info", [
        (1, "CU1", " Al ", "X", "S", "M", dt.date(2024, 1, 1)),
        (1, "CU1", "Al", "X", "S", "M", dt.date(2024, 2, 1)),
        (1, "CU1", "Al", "X", "S", "M", None),
        (None, "CU9", "Zed", "Y", "M", "F", dt.date(2024, 5, 1)),
        (None, "CU8", "Zoe", "Y", "M", "F", dt.date(2024, 5, 1)),
        (2, "CU2", "Bo", "Z", None, None, dt.date(2024, 3, 1)),
        (2, "CU2", "Al", "Z", None, None, dt.date(2024, 3, 1)),
    ])
    out = {r.cst_id: r for r in models.silver_customers(raw.repartition(3), AS_OF).collect()}
    assert set(out) == {1, 2}
    assert out[1].cst_create_date == dt.date(2024, 2, 1) and out[1].cst_marital_status == "Single"
    assert out[2].cst_firstname == "Al" and out[2].cst_gndr == "N/A"


def test_validity_rebuild_and_same_day_versions(spark):
    raw = _raw(spark, "crm_prd_info", [
        (1, "AA-BB-X1", "n", 5, "R ", dt.datetime(2023, 3, 1), dt.datetime(2001, 1, 1)),
        (2, "AA-BB-X1", "n", 5, "R ", dt.datetime(2024, 3, 1), dt.datetime(2001, 1, 1)),
        (3, "CC-DD-Y1", "n", None, None, dt.datetime(2024, 1, 10), None),
        (4, "CC-DD-Y1", "n", 7, "m", dt.datetime(2024, 1, 10), None),
    ])
    out = {r.prd_id: r for r in models.silver_products(raw, AS_OF).collect()}
    assert out[1].prd_end_dt == dt.date(2024, 2, 29) and out[2].prd_end_dt is None
    assert out[3].prd_end_dt == dt.date(2024, 1, 9) and out[4].prd_end_dt is None
    assert (out[3].cat_id, out[3].prd_key, out[3].prd_cost, out[3].prd_line) == ("CC_DD", "Y1", 0, "N/A")


def test_category_change_gives_two_current_products_and_two_fact_rows(spark):
    products = models.silver_products(_raw(spark, "crm_prd_info", [
        (1, "AA-BB-X1", "n", 5, "R", dt.datetime(2024, 1, 1), None),
        (2, "CC-DD-X1", "n", 6, "R", dt.datetime(2024, 6, 1), None),
    ]), AS_OF)
    cats = models.silver_categories(_raw(spark, "erp_px_cat_g1v2", [("AA_BB", "c", "s", "Yes")]), AS_OF)
    dim = models.dim_products(products, cats)
    assert dim.count() == 2
    sales = models.silver_sales(_raw(spark, "crm_sales_details", [("SO1", "x1 ", 7, 20240701, 20240702, 20240703, 10, 1, 10)]), AS_OF)
    customers = spark.createDataFrame([(1, 7)], "customer_key long, customer_id long")
    fact = models.fact_sales(sales, dim, customers).collect()
    assert len(fact) == 2 and {r.customer_key for r in fact} == {1}


def test_integration_matches_case_and_trailing_spaces(spark):
    master = spark.createDataFrame([("CU1",), ("CU2",)], "k string")
    src = spark.createDataFrame([("cu1 ", "x"), ("CU2", "y"), ("CU2", "z")], "k string, v string")
    out = sorted(tuple(r) for r in integrate_sources(master, F.col("k"), [(src, F.col("k"), ["v"])]).collect())
    assert out == [("CU1", "x"), ("CU2", "y"), ("CU2", "z")]


def test_customer_dimension_fixture(spark):
    customers = spark.createDataFrame(
        [(30, "CU3", "a", "b", "Single", "N/A", None), (10, "CU1", "c", "d", "Married", "Male", None),
         (20, "CU2", "e", "f", "N/A", "N/A", None)],
        "cst_id long, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, "
        "cst_gndr string, cst_create_date date")
    demo = spark.createDataFrame([("CU3", None, "Female")], "cid string, bdate date, gen string")
    loc = spark.createDataFrame([("CU1", "Germany"), ("CU1", "France"), ("CU2", "N/A")], "cid string, cntry string")
    rows = models.dim_customers(customers, demo, loc).collect()
    by = {(r.customer_id, r.country): r for r in rows}
    assert by[(30, None)].gender == "Female" and by[(30, None)].customer_key == 4
    assert by[(20, "N/A")].gender == "N/A"
    assert sorted(r.customer_key for r in rows) == [1, 2, 3, 4]
    assert quality.check_join_fanout(models.customer_dimension_rows(customers, demo, loc), "customer_id").first() == (10, 2)


def test_cleanse_operators(spark):
    df = spark.createDataFrame([("AA-BB-X-1", 20240230, None, " x ")], "k string, d int, c int, t string")
    with pytest.raises(Exception):
        cleanse.conform_int_dates(df, ["d"], strict=True).collect()
    assert cleanse.conform_int_dates(df, ["d"]).first().d is None
    out = (df.transform(cleanse.split_composite_key, "k").transform(cleanse.fill_missing, {"c": 0})
           .transform(cleanse.trim_columns, ["t"]).first())
    assert (out.cat_id, out.k, out.c, out.t) == ("AA_BB", "X-1", 0, "x")
    report = spark.createDataFrame([(2,), (None,), (1,)], "v int")
    assert [r.v for r in cleanse.sort_report(report, ["v"]).collect()] == [None, 1, 2]


def test_enforce_schema_rejects_wide_text(spark):
    df = spark.createDataFrame([("CU1", "x" * 51)], "cid string, cntry string")
    with pytest.raises(Exception):
        csv_feeds.enforce_schema(df, RAW_SCHEMAS["erp_loc_a101"]).collect()


def _write(path, text):
    with open(path, "w", newline="") as fh:
        fh.write(text)


def test_csv_ingest_and_failed_load_keeps_previous_rows(spark, tmp_path):
    # Made-up feed files: CRLF, upper-case header, no final newline; then a bad file.
    good = tmp_path / "cat_good.csv"
    _write(good, 'ID,CAT,SUBCAT,MAINTENANCE\r\nAA_BB,Bikes,Road ,Yes\r\nCC_DD,,"q",No')
    df = csv_feeds.read_raw_feed(spark, str(good), "erp_px_cat_g1v2")
    assert [tuple(r) for r in df.orderBy("id").collect()] == [("AA_BB", "Bikes", "Road ", "Yes"), ("CC_DD", None, '"q"', "No")]
    prd = tmp_path / "prd.csv"
    _write(prd, "prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt\n1,AA-BB-X,N,5,R ,2024-01-01,\n")
    row = csv_feeds.read_raw_feed(spark, str(prd), "crm_prd_info").first()
    assert row.prd_start_dt == dt.datetime(2024, 1, 1) and row.prd_end_dt is None and row.prd_line == "R "

    wh = jobs.Warehouse(spark, new_run_dir(spark, "t-csv"))
    jobs.load_bronze_csv(wh, {"erp_px_cat_g1v2": str(good)})
    bad = tmp_path / "loc_bad.csv"
    _write(bad, "cid,cntry\nCU1," + "x" * 51 + "\n")
    bad_cat = tmp_path / "cat_bad.csv"
    _write(bad_cat, "id,cat,subcat,maintenance\nAA_BB,Bikes,Road,Yes,extra\n")
    with pytest.raises(jobs.LoadFailure) as failure:
        jobs.load_bronze_csv(wh, {"erp_px_cat_g1v2": str(bad_cat)})
    assert failure.value.results[-1].status == "failed"
    assert wh.bronze("erp_px_cat_g1v2").count() == 2
    with pytest.raises(jobs.LoadFailure):
        jobs.load_bronze_csv(wh, {"erp_loc_a101": str(bad)})
    assert not sinks.path_exists(spark, os.path.join(wh.root, "bronze", "erp_loc_a101", "source_file=__extract__"))


def test_country_gender_totals_with_missing_and_repeated_keys(spark):
    from strata.operators.analytics import sales_by_country_gender

    fact = spark.createDataFrame(
        [
            (1, "A", 10), (1, "A", None), (1, "B", 5), (2, "B", 7), (2, None, 1), (3, "C", None),
            (4, "D", 2), (9, "E", 3), (None, "A", 4), (None, None, None),
        ],
        "customer_key long, order_number string, sales_amount int",
    )
    customers = spark.createDataFrame(
        [(1, "France", "Male"), (2, "France", "Male"), (3, None, "Female"), (4, "Canada", "Male"), (4, "Canada", "Female"),
         (5, "Canada", "Other"), (None, "Nowhere", "Male")],
        "customer_key long, country string, gender string",
    )
    assert {tuple(r) for r in sales_by_country_gender(fact, customers).collect()} == {
        ("France", "Male", 2, 2, 23), (None, "Female", 1, 1, None), ("Canada", "Male", 1, 1, 2),
        ("Canada", "Female", 1, 1, 2), (None, None, 1, 2, 7),
    }
    assert sales_by_country_gender(fact.where("false"), customers).collect() == []
