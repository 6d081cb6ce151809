"""Warehouse jobs: loads are idempotent, failures leave earlier data readable,
and merges do not depend on how deliveries are grouped."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from strata.plans import jobs, models
from strata.schemas import RAW_TABLES
from strata.session import new_run_dir
from strata.sources import sinks
from strata.sources.tables import scan_raw, scan_table
from tests.compare import rows_multiset


@pytest.fixture()
def wh(spark):
    return jobs.Warehouse(spark, new_run_dir(spark, "test-warehouse"))


def _lines(spark, d):
    return scan_table(spark, d, "feed_file_lines", ["file_name", "delivered_at", "line_no", "line"])


def _extracts(spark, d):
    return {t: scan_raw(spark, d, t) for t in RAW_TABLES}


def test_failed_refresh_keeps_previous_version(spark, wh):
    table = wh.dir("silver", "t")
    first, _ = sinks.full_refresh(spark.range(5), table)
    bad = spark.range(5).select(F.when(F.col("id") == 3, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        sinks.full_refresh(bad, table)
    assert sinks.current_version(spark, table) == first
    assert sorted(r.id for r in sinks.read_current(spark, table).collect()) == [0, 1, 2, 3, 4]


def test_load_silver_counts_and_rerun(spark, wh, sf0001):
    extracts = _extracts(spark, sf0001)
    results = jobs.load_silver(wh, extracts)
    rows = {r.table_name: r.rows for r in results}
    assert rows["silver_customers"] == extracts["crm_cust_info"].where("cst_id IS NOT NULL").select("cst_id").distinct().count()
    for raw, name in (("crm_sales_details", "silver_sales"), ("crm_prd_info", "silver_products"), ("erp_loc_a101", "silver_locations")):
        assert rows[name] == extracts[raw].count()
    first = {r.table_name: rows_multiset(wh.silver(r.table_name).collect()) for r in results}
    jobs.load_silver(wh, extracts)
    assert first == {n: rows_multiset(wh.silver(n).collect()) for n in first}
    assert spark.table("silver.silver_customers").count() == rows["silver_customers"]


def test_publish_gold_fact_rows_follow_match_counts(spark, wh, sf0001):
    jobs.load_silver(wh, _extracts(spark, sf0001))
    results = {r.table_name: r.rows for r in jobs.publish_gold(wh)}
    sales = wh.silver("silver_sales").withColumn("k", F.upper(F.rtrim("sls_prd_key")))
    pk = wh.gold("dim_products").groupBy(F.upper(F.rtrim("product_number")).alias("k")).agg(F.count(F.lit(1)).alias("np"))
    ck = wh.gold("dim_customers").groupBy(F.col("customer_id").alias("sls_cust_id")).agg(F.count(F.lit(1)).alias("nc"))
    expected = (
        sales.join(pk, "k", "left").join(ck, "sls_cust_id", "left")
        .select(F.sum(F.greatest(F.coalesce("np", F.lit(1)), F.lit(1)) * F.greatest(F.coalesce("nc", F.lit(1)), F.lit(1))))
        .first()[0]
    )
    assert results["fact_sales"] == expected == spark.table("gold.fact_sales").count()
    keys = wh.gold("dim_customers").agg(F.min("customer_key"), F.max("customer_key"), F.count_distinct("customer_key"), F.count(F.lit(1))).first()
    assert keys[0] == 1 and keys[1] == keys[2] == keys[3]


def test_upsert_is_independent_of_grouping(spark, sf0001):
    lines = _lines(spark, sf0001).where(F.col("file_name").startswith("cust_info_"))
    raw = scan_raw(spark, sf0001, "crm_cust_info")
    all_at_once = jobs.upsert_customer_deliveries(jobs.Warehouse(spark, new_run_dir(spark, "t")), raw, lines)
    one_by_one_wh = jobs.Warehouse(spark, new_run_dir(spark, "t"))
    files = [r.file_name for r in lines.select("file_name", "delivered_at").distinct().orderBy("delivered_at").collect()]
    out = None
    for name in files + files[:1]:
        out = jobs.upsert_customer_deliveries(one_by_one_wh, raw, lines.where(F.col("file_name") == name))
    assert rows_multiset(all_at_once.collect()) == rows_multiset(out.collect())
    assert all_at_once.count() == all_at_once.select("cst_id").distinct().count()


def test_incremental_refresh_keeps_published_keys(spark, sf0001):
    wh = jobs.Warehouse(spark, new_run_dir(spark, "t"))
    jobs.seed_bronze(wh, _extracts(spark, sf0001))
    jobs.load_silver(wh, {t: wh.bronze(t) for t in RAW_TABLES})
    jobs.publish_gold(wh)
    def single_row_keys(dim):
        rows = dim.collect()
        ids = [r.customer_id for r in rows]
        return {r.customer_id: r.customer_key for r in rows if ids.count(r.customer_id) == 1}

    before = single_row_keys(wh.gold("dim_customers"))
    fact_before = wh.gold("fact_sales").count()
    out = {r.table_name: r for r in jobs.incremental_gold_refresh(wh, _lines(spark, sf0001)).collect()}
    after = wh.gold("dim_customers")
    now = single_row_keys(after)
    common = set(before) & set(now)
    assert len(common) > 100 and all(before[c] == now[c] for c in common)
    assert min(k for c, k in now.items() if c not in before) > max(before.values())
    assert after.select("customer_key").distinct().count() == after.count()
    assert out["fact_sales"].rows_before == fact_before
    assert out["fact_sales"].rows_after == wh.gold("fact_sales").count() >= fact_before


def test_quality_report_counts_match_the_checks(spark, sf0001):
    from strata.plans import checks as C
    from strata.plans.checks_suite import run_quality_suite

    report = {(r.layer, r.table_name, r.check_name): r.violations for r in run_quality_suite(spark, sf0001).collect()}
    assert len(report) == 39
    assert report[("bronze", "crm_sales_details", "check_sales_int_dates")] == C.check_sales_int_dates(spark, sf0001).count()
    assert report[("bronze", "crm_cust_info", "check_name_spaces")] == C.check_name_spaces(spark, sf0001).count()
    assert report[("bronze", "crm_sales_details", "preview_measure_repairs")] == C.preview_measure_repairs(spark, sf0001).count()
    assert report[("silver", "silver_products", "check_version_date_order")] == C.check_version_date_order(spark, sf0001).count()
    assert report[("gold", "fact_sales", "check_star_integrity")] == C.check_star_integrity(spark, sf0001).count()


def test_gold_views_match_materialized_gold(spark, sf0001):
    from strata.sources.sinks import read_published

    wh = jobs.Warehouse(spark, new_run_dir(spark, "t"))
    jobs.load_silver(wh, _extracts(spark, sf0001))
    jobs.publish_gold(wh)
    stored = rows_multiset(read_published(spark, "gold", "fact_sales").collect())
    jobs.publish_gold_views(wh)
    assert rows_multiset(spark.sql("SELECT * FROM fact_sales").collect()) == stored


def test_upsert_tie_breaks(spark):
    raw = spark.createDataFrame(
        [(1, "CU1", "Raw", "X", "S", "F", dt.date(2025, 1, 1)), (2, "CU2", "Raw", "X", "S", "F", dt.date(2025, 3, 1))],
        "cst_id long, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, "
        "cst_gndr string, cst_create_date date",
    )
    header = "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date"
    # Made-up delivered customer lines: same-day records in two files and an older record.
    rows = [
        ("cust_info_a.csv", dt.datetime(2026, 1, 1), 1, header),
        ("cust_info_a.csv", dt.datetime(2026, 1, 1), 2, "1,CU1,Early,X,M,M,2025-01-01"),
        ("cust_info_a.csv", dt.datetime(2026, 1, 1), 3, "1,CU1,EarlyLater,X,M,M,2025-01-01"),
        ("cust_info_b.csv", dt.datetime(2026, 2, 1), 1, header),
        ("cust_info_b.csv", dt.datetime(2026, 2, 1), 2, "1,CU1,Late,X,M,M,2025-01-01"),
        ("cust_info_b.csv", dt.datetime(2026, 2, 1), 3, "2,CU2,Old,X,M,M,2024-01-01"),
        ("cust_info_b.csv", dt.datetime(2026, 2, 1), 4, ",CU3,NoId,X,M,M,2025-01-01"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, delivered_at timestamp_ntz, line_no long, line string")
    out = {r.cst_id: r for r in jobs.upsert_customer_deliveries(jobs.Warehouse(spark, new_run_dir(spark, "t")), raw, lines).collect()}
    assert set(out) == {1, 2}
    assert out[1].cst_firstname == "Late" and out[1].cst_marital_status == "Married"
    assert out[2].cst_firstname == "Raw"
    wh = jobs.Warehouse(spark, new_run_dir(spark, "t"))
    jobs.upsert_customer_deliveries(wh, raw, lines.where("file_name = 'cust_info_b.csv'"))
    again = {r.cst_id: r for r in jobs.upsert_customer_deliveries(wh, raw, lines.where("file_name = 'cust_info_a.csv'")).collect()}
    assert again[1].cst_firstname == "Late"


def test_gold_holds_the_silver_revenue_and_a_rerun_adds_nothing(spark, sf0001):
    wh = jobs.Warehouse(spark, new_run_dir(spark, "t"))
    lines = scan_table(spark, sf0001, "feed_file_lines")
    jobs.load_audit(wh, lines, {t: scan_raw(spark, sf0001, t) for t in RAW_TABLES})
    categories = wh.bronze("erp_px_cat_g1v2")
    assert categories.count() == categories.select("id").distinct().count()
    matches = wh.gold("dim_products").groupBy("product_number").count().agg(F.max("count")).first()[0]
    silver, gold = (df.agg(F.sum(c)).first()[0] for df, c in (
        (wh.silver("silver_sales"), "sls_sales"), (wh.gold("fact_sales"), "sales_amount")))
    assert silver <= gold <= silver * matches * 1.1
    again = jobs.incremental_gold_refresh(wh, lines)
    assert {r.table_name: r.rows_added for r in again.collect()}["fact_sales"] == 0


def test_a_failed_fact_leaves_the_published_star_whole(spark, sf0001, monkeypatch):
    wh = jobs.Warehouse(spark, new_run_dir(spark, "t"))
    jobs.load_silver(wh, {t: scan_raw(spark, sf0001, t) for t in RAW_TABLES})
    jobs.publish_gold(wh)
    before = wh.released()

    def broken(*_):
        raise ValueError("no fact today")

    with monkeypatch.context() as patch:
        patch.setattr(jobs.models, "keyed_sales", broken)
        with pytest.raises(jobs.LoadFailure):
            jobs.publish_gold(wh)
    assert wh.released() == before and spark.table("gold.fact_sales").count() == wh.gold("fact_sales").count()

    def cut_off(*_):
        raise KeyboardInterrupt

    # Stopped between the release and the SQL names: the whole new star counts, and the names can be set again.
    with monkeypatch.context() as patch:
        patch.setattr(jobs, "show_released_star", cut_off)
        with pytest.raises(KeyboardInterrupt):
            jobs.publish_gold(wh)
    after = wh.released()
    assert not {p for n in ("dim_customers", "dim_products", "fact_sales") for p in before[n]} & {p for v in after.values() for p in v}
    jobs.show_released_star(wh)
    assert set(spark.table("gold.dim_products").inputFiles()) == set(wh.gold("dim_products").inputFiles())


def _delivery(spark, name, day, *lines):
    """A made-up delivered file; its first line is the header."""
    rows = [(name, dt.datetime(2026, 2, day), n, line) for n, line in enumerate(["header", *lines], 1)]
    return spark.createDataFrame(rows, "file_name string, delivered_at timestamp_ntz, line_no long, line string")


def test_a_merge_keeps_what_a_refresh_wrote(spark, sf0001):
    wh = jobs.Warehouse(spark, new_run_dir(spark, "t"))
    raw, lines = scan_raw(spark, sf0001, "crm_cust_info"), _lines(spark, sf0001)
    jobs.upsert_customer_deliveries(wh, raw, lines)
    renamed = raw.withColumns({"cst_lastname": F.lit("Renamed"), "cst_create_date": F.lit("2026-03-31").cast("date")})
    jobs.load_silver(wh, {"crm_cust_info": renamed}, tables=("crm_cust_info",))
    known = wh.silver("silver_customers").count()
    after = jobs.upsert_customer_deliveries(wh, raw, lines)
    assert after.where("cst_lastname = 'Renamed'").count() == known < after.count()
    assert spark.table("silver.silver_customers").columns == after.columns


def test_the_category_list_delivered_last_counts(spark, wh, sf0001):
    jobs.seed_bronze(wh, {"erp_px_cat_g1v2": scan_raw(spark, sf0001, "erp_px_cat_g1v2")})
    jobs.load_bronze(wh, _delivery(spark, "PX_CAT_G1V2_9.csv", 1, "AA_BB,Old,Old,Yes"))
    jobs.load_bronze(wh, _delivery(spark, "PX_CAT_G1V2_1.csv", 9, "AA_BB,New,New,Yes"))
    assert [r.cat for r in wh.bronze("erp_px_cat_g1v2").collect()] == ["New"]


def test_late_customers_and_products_get_their_sales(spark, sf0001):
    wh = jobs.Warehouse(spark, new_run_dir(spark, "t"))
    jobs.seed_bronze(wh, _extracts(spark, sf0001))
    jobs.load_silver(wh, {t: wh.bronze(t) for t in RAW_TABLES})
    jobs.publish_gold(wh)
    jobs.incremental_gold_refresh(wh, _delivery(
        spark, "sales_details_late.csv", 1, "SOLATE,NEW-1,987654321,20251201,20251202,20251209,30,3,10"))
    early = wh.gold("fact_sales").where("order_number = 'SOLATE'").collect()
    assert [(r.customer_key, r.product_key) for r in early] == [(None, None)]
    kept = {p for p in wh.released()["fact_sales"] if p.endswith(jobs.DONE)}
    rows = wh.gold("fact_sales").count()
    jobs.incremental_gold_refresh(wh, _delivery(
        spark, "cust_info_late.csv", 2, "987654321,CU987,Late,Comer,S,F,2026-01-01").union(_delivery(
            spark, "prd_info_late.csv", 2, "987654321,AA-BB-NEW-1,Late thing,5,R,2025-01-01,")))
    line = wh.gold("fact_sales").where("order_number = 'SOLATE'").first()
    assert line.customer_key == wh.gold("dim_customers").where("customer_id = 987654321").first().customer_key
    assert line.product_key == wh.gold("dim_products").where("product_number = 'NEW-1'").first().product_key
    assert kept <= set(wh.released()["fact_sales"]) and wh.gold("fact_sales").count() == rows
    sales = wh.silver("silver_sales").select(F.col("sls_ord_num").alias("order_number"), "sls_cust_id")
    unkeyed = wh.gold("fact_sales").where("customer_key is null").join(sales, "order_number")
    assert unkeyed.join(wh.gold("dim_customers"), F.col("sls_cust_id") == F.col("customer_id"), "left_semi").join(
        wh.gold("fact_sales").where("customer_key is not null").select("order_number"), "order_number", "left_anti").count() == 0


def test_labels_outside_the_agreed_ones_are_counted(spark):
    from strata.plans.checks_suite import GENDERS, _unagreed

    rows = spark.createDataFrame([("Female",), ("N/A",), ("female",), ("",), (None,)], "gen string")
    assert rows.where(_unagreed("gen", GENDERS)).count() == 3


def test_quality_report_repeats_checks_after_cleaning(spark, sf0001):
    from strata.plans import checks
    from strata.plans.checks_suite import run_quality_suite

    report = {(r.layer, r.table_name, r.check_name): r.violations for r in run_quality_suite(spark, sf0001).collect()}
    spaced = {r.layer: r["count"] for r in checks.check_product_name_spaces(spark, sf0001).groupBy("layer").count().collect()}
    assert report["bronze", "crm_prd_info", "check_product_name_spaces"] == spaced.get("bronze", 0)
    assert report["silver", "silver_products", "check_product_name_spaces"] == spaced.get("silver", 0)
    assert report["silver", "silver_demographics", "demographics_unknown_customers"] == checks.demographics_unknown_customers(
        spark, sf0001).count()
    assert not any(report["silver", t, "check_labels"] for t in ("silver_customers", "silver_products", "silver_demographics"))


def test_deliveries_reach_gold(spark, sf0001):
    wh = jobs.Warehouse(spark, new_run_dir(spark, "t"))
    extracts, lines = _extracts(spark, sf0001), _lines(spark, sf0001)
    jobs.load_silver(wh, extracts)
    customers = jobs.upsert_customer_deliveries(wh, extracts["crm_cust_info"], lines)
    sales = jobs.append_sales_deliveries(wh, extracts["crm_sales_details"], lines)
    assert sales.count() > extracts["crm_sales_details"].count()
    jobs.publish_gold(wh)
    ids = wh.gold("dim_customers").select(F.col("customer_id").alias("cst_id"))
    assert not customers.join(ids, "cst_id", "left_anti").count()
    delivered = sales.select(F.col("sls_ord_num").alias("order_number"))
    assert not delivered.join(wh.gold("fact_sales"), "order_number", "left_anti").where("order_number is not null").count()


def test_a_broken_off_append_is_finished_or_repeated(spark, wh):
    version, _ = sinks.full_refresh(spark.range(5), wh.dir("t"))
    manifest = wh.dir("_t_sources")

    def files(name):
        return spark.createDataFrame([(name,)], "source_file string")

    def held():
        return sorted(r.source_file for r in sinks.read_current(spark, manifest).collect())

    sinks.full_refresh(files("a"), manifest)
    assert sinks.append_files(spark.range(3), files("b"), version, manifest) == 3 and held() == ["a", "b"]
    # The record of "b" is lost, as if the run had stopped after adding the rows.
    sinks.full_refresh(files("a"), manifest)
    sinks.finish_append(spark, version, manifest)
    assert held() == ["a", "b"] and spark.read.parquet(version).count() == 8
    # A later version never got the rows, so nothing is recorded for it.
    sinks.full_refresh(files("a"), manifest)
    newer, _ = sinks.full_refresh(spark.range(5), wh.dir("t"))
    sinks.finish_append(spark, newer, manifest)
    assert held() == ["a"]
