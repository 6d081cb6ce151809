"""Each query with an exact answer equals its reference SQL, run on DuckDB
over the same tables, as a multiset of rows."""

import os

import pytest

from strata.plans import (
    checks,
    checks_sql,
    reports,
    reports_sql,
    summaries_sql,
    warehouse,
    warehouse_sql,
)
from tests.compare import assert_same_rows

CASES = {
    "silver_customers": (warehouse.silver_customers, warehouse_sql.SILVER_CUSTOMERS_SQL),
    "silver_products": (warehouse.silver_products, warehouse_sql.SILVER_PRODUCTS_SQL),
    "silver_sales": (warehouse.silver_sales, warehouse_sql.SILVER_SALES_SQL),
    "silver_demographics": (warehouse.silver_demographics, warehouse_sql.SILVER_DEMOGRAPHICS_SQL),
    "silver_locations": (warehouse.silver_locations, warehouse_sql.SILVER_LOCATIONS_SQL),
    "silver_categories": (warehouse.silver_categories, warehouse_sql.SILVER_CATEGORIES_SQL),
    "dim_customers": (warehouse.dim_customers, warehouse_sql.DIM_CUSTOMERS_SQL),
    "dim_products": (warehouse.dim_products, warehouse_sql.DIM_PRODUCTS_SQL),
    "fact_sales": (warehouse.fact_sales, warehouse_sql.FACT_SALES_SQL),
    "product_version_history": (warehouse.product_version_history, warehouse_sql.PRODUCT_VERSION_HISTORY_SQL),
    "customer_360": (warehouse.customer_360, summaries_sql.CUSTOMER_360_SQL),
    "sales_cube": (warehouse.sales_cube, summaries_sql.SALES_CUBE_SQL),
    "check_customer_ids": (checks.check_customer_ids, checks_sql.CHECK_CUSTOMER_IDS_SQL),
    "rank_customer_records": (checks.rank_customer_records, checks_sql.RANK_CUSTOMER_RECORDS_SQL),
    "superseded_customer_records": (checks.superseded_customer_records, checks_sql.SUPERSEDED_CUSTOMER_RECORDS_SQL),
    "check_name_spaces": (checks.check_name_spaces, checks_sql.CHECK_NAME_SPACES_SQL),
    "customers_missing_marital_status": (checks.customers_missing_marital_status, checks_sql.CUSTOMERS_MISSING_MARITAL_STATUS_SQL),
    "check_product_ids": (checks.check_product_ids, checks_sql.CHECK_PRODUCT_IDS_SQL),
    "products_unknown_category": (checks.products_unknown_category, checks_sql.PRODUCTS_UNKNOWN_CATEGORY_SQL),
    "products_never_sold": (checks.products_never_sold, checks_sql.PRODUCTS_NEVER_SOLD_SQL),
    "check_product_cost": (checks.check_product_cost, checks_sql.CHECK_PRODUCT_COST_SQL),
    "check_product_dates": (checks.check_product_dates, checks_sql.CHECK_PRODUCT_DATES_SQL),
    "profile_code_domains": (checks.profile_code_domains, checks_sql.PROFILE_CODE_DOMAINS_SQL),
    "audit_gender_mapping": (checks.audit_gender_mapping, checks_sql.AUDIT_GENDER_MAPPING_SQL),
    "audit_country_mapping": (checks.audit_country_mapping, checks_sql.AUDIT_COUNTRY_MAPPING_SQL),
    "audit_gender_sources": (checks.audit_gender_sources, checks_sql.AUDIT_GENDER_SOURCES_SQL),
    "check_customer_fanout": (checks.check_customer_fanout, checks_sql.CHECK_CUSTOMER_FANOUT_SQL),
    "check_product_fanout": (checks.check_product_fanout, checks_sql.CHECK_PRODUCT_FANOUT_SQL),
    "check_product_number_unique": (checks.check_product_number_unique, checks_sql.CHECK_PRODUCT_NUMBER_UNIQUE_SQL),
    "check_surrogate_keys": (checks.check_surrogate_keys, checks_sql.CHECK_SURROGATE_KEYS_SQL),
    "check_star_integrity": (checks.check_star_integrity, checks_sql.CHECK_STAR_INTEGRITY_SQL),
    "check_category_spaces": (checks.check_category_spaces, checks_sql.CHECK_CATEGORY_SPACES_SQL),
    "check_text_width": (checks.check_text_width, checks_sql.CHECK_TEXT_WIDTH_SQL),
    "check_order_number_spaces": (checks.check_order_number_spaces, checks_sql.CHECK_ORDER_NUMBER_SPACES_SQL),
    "sales_unknown_products": (checks.sales_unknown_products, checks_sql.SALES_UNKNOWN_PRODUCTS_SQL),
    "sales_unknown_customers": (checks.sales_unknown_customers, checks_sql.SALES_UNKNOWN_CUSTOMERS_SQL),
    "check_sales_int_dates": (checks.check_sales_int_dates, checks_sql.CHECK_SALES_INT_DATES_SQL),
    "check_sales_date_order": (checks.check_sales_date_order, checks_sql.CHECK_SALES_DATE_ORDER_SQL),
    "check_sales_measures": (checks.check_sales_measures, checks_sql.CHECK_SALES_MEASURES_SQL),
    "preview_measure_repairs": (checks.preview_measure_repairs, checks_sql.PREVIEW_MEASURE_REPAIRS_SQL),
    "demographics_unknown_customers": (checks.demographics_unknown_customers, checks_sql.DEMOGRAPHICS_UNKNOWN_CUSTOMERS_SQL),
    "check_birth_dates": (checks.check_birth_dates, checks_sql.CHECK_BIRTH_DATES_SQL),
    "locations_unknown_customers": (checks.locations_unknown_customers, checks_sql.LOCATIONS_UNKNOWN_CUSTOMERS_SQL),
    "check_version_date_order": (checks.check_version_date_order, checks_sql.CHECK_VERSION_DATE_ORDER_SQL),
    "check_open_versions": (checks.check_open_versions, checks_sql.CHECK_OPEN_VERSIONS_SQL),
    "check_product_name_spaces": (checks.check_product_name_spaces, checks_sql.CHECK_PRODUCT_NAME_SPACES_SQL),
    "profile_clean_domains": (checks.profile_clean_domains, checks_sql.PROFILE_CLEAN_DOMAINS_SQL),
    "reconcile_layers": (checks.reconcile_layers, checks_sql.RECONCILE_LAYERS_SQL),
    "monthly_sales_by_category": (reports.monthly_sales_by_category, reports_sql.MONTHLY_SALES_BY_CATEGORY_SQL),
    "top_products_by_category": (reports.top_products_by_category, reports_sql.TOP_PRODUCTS_BY_CATEGORY_SQL),
    "customer_rfm": (reports.customer_rfm, reports_sql.CUSTOMER_RFM_SQL),
    "customer_cohort_retention": (reports.customer_cohort_retention, reports_sql.CUSTOMER_COHORT_RETENTION_SQL),
    "sales_by_country_gender": (reports.sales_by_country_gender, reports_sql.SALES_BY_COUNTRY_GENDER_SQL),
    "shipping_lead_times": (reports.shipping_lead_times, reports_sql.SHIPPING_LEAD_TIMES_SQL),
    "customer_order_gaps": (reports.customer_order_gaps, reports_sql.CUSTOMER_ORDER_GAPS_SQL),
    "product_pairs_bought_together": (reports.product_pairs_bought_together, reports_sql.PRODUCT_PAIRS_BOUGHT_TOGETHER_SQL),
    "customer_monthly_running_revenue": (reports.customer_monthly_running_revenue, reports_sql.CUSTOMER_MONTHLY_RUNNING_REVENUE_SQL),
    "daily_revenue_rolling_week": (reports.daily_revenue_rolling_week, reports_sql.DAILY_REVENUE_ROLLING_WEEK_SQL),
    "product_cost_changes": (reports.product_cost_changes, reports_sql.PRODUCT_COST_CHANGES_SQL),
    "yearly_category_share": (reports.yearly_category_share, reports_sql.YEARLY_CATEGORY_SHARE_SQL),
    "sales_with_version_at_order": (reports.sales_with_version_at_order, reports_sql.SALES_WITH_VERSION_AT_ORDER_SQL),
    "price_outlier_lines": (reports.price_outlier_lines, reports_sql.PRICE_OUTLIER_LINES_SQL),
    "product_performance": (reports.product_performance, reports_sql.PRODUCT_PERFORMANCE_SQL),
}


def _folders():
    root = os.environ.get("TEST_DATA_DIR", "")
    return [name for name in ("sf0.01", "odd") if os.path.isdir(os.path.join(root, name))] or ["sf0.01"]


@pytest.mark.parametrize("folder", _folders())
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, name, folder):
    from tests.conftest import data_root

    tables_dir = os.path.join(data_root(), folder)
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, tables_dir), tables_dir, sql)


def test_tables_are_published_as_returned(spark):
    from tests.conftest import data_root

    tables_dir = os.path.join(data_root(), "sf0.001")
    for layer, build in (("silver", warehouse.silver_customers), ("gold", warehouse.fact_sales)):
        got = build(spark, tables_dir)
        stored = spark.table(f"{layer}.{build.__name__}")
        assert got.count() == stored.count() > 0 and not got.exceptAll(stored).count()
    keys = spark.table("gold.dim_customers").select("customer_key")
    assert not spark.table("gold.fact_sales").where("customer_key is not null").join(keys, "customer_key", "left_anti").count()
