"""Runnable data-quality checks over raw, silver and gold tables.

Each function takes a session and the folder of raw feed tables and returns
the violations as a DataFrame; an empty result means the check passes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import DEFAULT_AS_OF, as_of_date, month_start
from strata.functions.text import (
    COUNTRY_SYNONYMS,
    GENDER_SYNONYMS,
    key_prefix_category,
    key_suffix,
    match_key,
    standardize_values,
    strip_key_prefix,
    strip_key_separators,
    unify_synonyms,
)
from strata.operators import quality as Q
from strata.operators.history import rank_versions, superseded_rows
from strata.operators.integrate import find_orphans, find_unreferenced
from strata.plans.models import CUSTOMER_RECORD_ORDER, PRODUCT_VERSION_ORDER, silver_sales_columns
from strata.plans.tableset import TableSet
from strata.schemas import RAW_TABLES, TEXT_WIDTH


# Raw integer-date columns and their accepted bounds (lower, upper); the order
# date has no lower bound.
SALES_DATE_BOUNDS = {
    "sls_order_dt": (None, 20500101),
    "sls_ship_dt": (19000101, 20500101),
    "sls_due_dt": (19000101, 20500101),
}

# Code columns the cleaning rules decode, per raw table.
CODE_COLUMNS = {
    "crm_cust_info": ["cst_marital_status", "cst_gndr"],
    "crm_prd_info": ["prd_line"],
    "erp_cust_az12": ["gen"],
    "erp_loc_a101": ["cntry"],
    "erp_px_cat_g1v2": ["cat", "subcat", "maintenance"],
}

# Label columns of the cleaned tables.
LABEL_COLUMNS = {
    "silver_customers": ["cst_marital_status", "cst_gndr"],
    "silver_products": ["prd_line"],
    "silver_demographics": ["gen"],
    "silver_locations": ["cntry"],
    "dim_customers": ["gender"],
}

OLDEST_PLAUSIBLE_BIRTH_DATE = "1924-01-01"


def check_customer_ids(spark: SparkSession, tables_dir: str, ts: TableSet | None = None) -> DataFrame:
    """Raw customer ids that are NULL or repeated, with row counts."""
    return Q.check_primary_key((ts or TableSet(spark, tables_dir)).raw("crm_cust_info"), ["cst_id"])


def rank_customer_records(spark: SparkSession, tables_dir: str, ts: TableSet | None = None, **numbering) -> DataFrame:
    """Each customer's raw records numbered from newest to oldest."""
    raw = (ts or TableSet(spark, tables_dir)).raw("crm_cust_info")
    return rank_versions(raw, ["cst_id"], CUSTOMER_RECORD_ORDER, out="record_rank", **numbering)


def superseded_customer_records(spark: SparkSession, tables_dir: str, ts: TableSet | None = None, **numbering) -> DataFrame:
    """Raw customer records that deduplication discards."""
    raw = (ts or TableSet(spark, tables_dir)).raw("crm_cust_info")
    return superseded_rows(raw, ["cst_id"], CUSTOMER_RECORD_ORDER, out="record_rank", **numbering)


def check_name_spaces(spark: SparkSession, tables_dir: str, sides: str = "both", ts: TableSet | None = None) -> DataFrame:
    """Raw customer records whose first or last name has edge spaces."""
    return Q.check_whitespace((ts or TableSet(spark, tables_dir)).raw("crm_cust_info"), ["cst_firstname", "cst_lastname"], sides)


def customers_missing_marital_status(spark: SparkSession, tables_dir: str, ts: TableSet | None = None) -> DataFrame:
    """Distinct customer ids with a record whose marital status is NULL."""
    raw = (ts or TableSet(spark, tables_dir)).raw("crm_cust_info")
    return Q.profile_missing(raw, "cst_id", "cst_marital_status")


def check_product_ids(spark: SparkSession, tables_dir: str, ts: TableSet | None = None) -> DataFrame:
    """Raw product version ids that are NULL or repeated, with row counts."""
    return Q.check_primary_key((ts or TableSet(spark, tables_dir)).raw("crm_prd_info"), ["prd_id"])


def products_unknown_category(spark: SparkSession, tables_dir: str, ts: TableSet | None = None) -> DataFrame:
    """Product versions whose key prefix names no category."""
    ts = (ts or TableSet(spark, tables_dir))
    products = ts.raw("crm_prd_info").select("prd_id", "prd_key", key_prefix_category("prd_key").alias("cat_id"))
    return find_orphans(products, F.col("cat_id"), ts.raw("erp_px_cat_g1v2"), F.col("id"))


def products_never_sold(spark: SparkSession, tables_dir: str, ts: TableSet | None = None) -> DataFrame:
    """Product versions whose product number is on no order line. The sales
    side is reduced to its distinct keys before the anti join."""
    ts = (ts or TableSet(spark, tables_dir))
    products = ts.raw("crm_prd_info").select("prd_id", "prd_key", key_suffix("prd_key").alias("product_number"))
    return find_unreferenced(products, F.col("product_number"), ts.raw("crm_sales_details"), F.col("sls_prd_key"))


def check_product_cost(spark: SparkSession, tables_dir: str, ts: TableSet | None = None) -> DataFrame:
    """Raw product versions with a missing or negative cost."""
    raw = (ts or TableSet(spark, tables_dir)).raw("crm_prd_info")
    return Q.check_non_negative(raw, "prd_cost").select("prd_id", "prd_key", "prd_cost")


def check_product_dates(spark: SparkSession, tables_dir: str, ts: TableSet | None = None) -> DataFrame:
    """Raw product versions whose end precedes their start."""
    raw = (ts or TableSet(spark, tables_dir)).raw("crm_prd_info")
    return Q.check_date_order(raw, [("prd_start_dt", "prd_end_dt")]).select("prd_id", "prd_key", "prd_start_dt", "prd_end_dt")


def profile_code_domains(spark: SparkSession, tables_dir: str, ts: TableSet | None = None) -> DataFrame:
    """Distinct raw spellings of every decoded code column, with row counts."""
    ts = (ts or TableSet(spark, tables_dir))
    parts = [Q.profile_domain(ts.raw(t), t, cols) for t, cols in CODE_COLUMNS.items()]
    return reduce(DataFrame.unionByName, parts)


def audit_gender_mapping(spark: SparkSession, tables_dir: str, ts: TableSet | None = None) -> DataFrame:
    """Each raw ERP gender spelling with its cleaned label."""
    raw = (ts or TableSet(spark, tables_dir)).raw("erp_cust_az12")
    return Q.audit_mapping(raw, "gen", lambda c: unify_synonyms(c, GENDER_SYNONYMS))


def audit_country_mapping(spark: SparkSession, tables_dir: str, ts: TableSet | None = None) -> DataFrame:
    """Each raw country spelling with its standardized country."""
    raw = (ts or TableSet(spark, tables_dir)).raw("erp_loc_a101")
    return Q.audit_mapping(raw, "cntry", lambda c: standardize_values(c, COUNTRY_SYNONYMS))


def audit_gender_sources(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, ts: TableSet | None = None) -> DataFrame:
    """Distinct (CRM gender, ERP gender, resolved gender) after integration."""
    rows = (ts or TableSet(spark, tables_dir, as_of)).customer_rows
    return Q.audit_source_conflicts(rows, ["crm_gender", "erp_gender", "gender"])


def check_customer_fanout(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, ts: TableSet | None = None) -> DataFrame:
    """Customer ids repeated after joining demographics and locations."""
    return Q.check_join_fanout((ts or TableSet(spark, tables_dir, as_of)).customer_rows, "customer_id")


def check_product_fanout(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, ts: TableSet | None = None) -> DataFrame:
    """Current product ids repeated after the category lookup."""
    return Q.check_join_fanout((ts or TableSet(spark, tables_dir, as_of)).product_rows, "product_id")


def check_product_number_unique(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, ts: TableSet | None = None) -> DataFrame:
    """Product numbers on more than one current product row."""
    return Q.check_unique_text((ts or TableSet(spark, tables_dir, as_of)).dim_products, "product_number")


def check_surrogate_keys(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, ts: TableSet | None = None) -> DataFrame:
    """Repeated surrogate keys in either dimension."""
    ts = (ts or TableSet(spark, tables_dir, as_of))
    parts = [
        Q.check_unique(ts.dim_customers.select(F.col("customer_key").alias("surrogate_key")), ["surrogate_key"])
        .select(F.lit("dim_customers").alias("table_name"), "surrogate_key", "duplicate_count"),
        Q.check_unique(ts.dim_products.select(F.col("product_key").alias("surrogate_key")), ["surrogate_key"])
        .select(F.lit("dim_products").alias("table_name"), "surrogate_key", "duplicate_count"),
    ]
    return parts[0].unionByName(parts[1])


def check_star_integrity(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, ts: TableSet | None = None) -> DataFrame:
    """Fact rows that reach no product or no customer dimension row."""
    ts = ts or TableSet(spark, tables_dir, as_of)
    return Q.check_star_integrity(
        ts.fact_sales, [("product_key", ts.dim_products, "product_key"), ("customer_key", ts.dim_customers, "customer_key")]
    )


def check_category_spaces(spark: SparkSession, tables_dir: str, ts: TableSet | None = None) -> DataFrame:
    """Category rows whose text fields have edge spaces."""
    return Q.check_whitespace((ts or TableSet(spark, tables_dir)).raw("erp_px_cat_g1v2"), ["id", "cat", "subcat", "maintenance"])


def check_text_width(spark: SparkSession, tables_dir: str, width: int = TEXT_WIDTH, ts: TableSet | None = None) -> DataFrame:
    """Per raw table and text column, values wider than the declared width."""
    ts = (ts or TableSet(spark, tables_dir))
    return reduce(DataFrame.unionByName, [Q.check_text_width(ts.raw(t), t, width) for t in RAW_TABLES])


def check_order_number_spaces(spark: SparkSession, tables_dir: str, sides: str = "both", ts: TableSet | None = None) -> DataFrame:
    """Raw order lines whose order number has edge spaces."""
    return Q.check_whitespace((ts or TableSet(spark, tables_dir)).raw("crm_sales_details"), ["sls_ord_num"], sides)


def sales_unknown_products(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, ts: TableSet | None = None) -> DataFrame:
    """Raw order lines whose product number matches no cleaned product."""
    ts = (ts or TableSet(spark, tables_dir, as_of))
    keys = ts.silver_products.select(match_key("prd_key").alias("k")).distinct()
    return find_orphans(ts.raw("crm_sales_details"), F.col("sls_prd_key"), keys, F.col("k"))


def sales_unknown_customers(spark: SparkSession, tables_dir: str, ts: TableSet | None = None) -> DataFrame:
    """Raw order lines whose customer id matches no customer record."""
    ts = (ts or TableSet(spark, tables_dir))
    ids = ts.raw("crm_cust_info").select("cst_id").distinct()
    return find_orphans(ts.raw("crm_sales_details"), F.col("sls_cust_id"), ids, F.col("cst_id"), text_key=False)


def check_sales_int_dates(spark: SparkSession, tables_dir: str, ts: TableSet | None = None) -> DataFrame:
    """Raw integer dates that are non-positive, not 8 digits or out of bounds."""
    return Q.check_int_dates((ts or TableSet(spark, tables_dir)).raw("crm_sales_details"), "sls_ord_num", SALES_DATE_BOUNDS)


def check_sales_date_order(spark: SparkSession, tables_dir: str, ts: TableSet | None = None) -> DataFrame:
    """Raw order lines ordered after their ship or due date."""
    raw = (ts or TableSet(spark, tables_dir)).raw("crm_sales_details")
    return Q.check_date_order(raw, [("sls_order_dt", "sls_ship_dt"), ("sls_order_dt", "sls_due_dt")])


def check_sales_measures(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, ts: TableSet | None = None) -> DataFrame:
    """Cleaned order lines whose measures are still missing or inconsistent."""
    silver = (ts or TableSet(spark, tables_dir, as_of)).silver_sales
    return Q.check_measures(silver, "sls_sales", "sls_quantity", "sls_price").select("sls_sales", "sls_quantity", "sls_price")


def preview_measure_repairs(spark: SparkSession, tables_dir: str, ts: TableSet | None = None) -> DataFrame:
    """Raw and repaired amount and price for inconsistent raw order lines."""
    return Q.preview_repairs((ts or TableSet(spark, tables_dir)).raw("crm_sales_details"), "sls_sales", "sls_quantity", "sls_price")


def demographics_unknown_customers(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, ts: TableSet | None = None) -> DataFrame:
    """ERP demographic rows whose aligned id matches no cleaned customer number."""
    ts = (ts or TableSet(spark, tables_dir, as_of))
    rows = ts.raw("erp_cust_az12").select("cid", strip_key_prefix("cid", "NAS").alias("aligned_cid"), "bdate", "gen")
    return find_orphans(rows, F.col("aligned_cid"), ts.silver_customers, F.col("cst_key"))


def check_birth_dates(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, ts: TableSet | None = None) -> DataFrame:
    """Distinct raw birth dates before 1924 or after the run date."""
    raw = (ts or TableSet(spark, tables_dir, as_of)).raw("erp_cust_az12")
    return Q.check_date_range(raw, "bdate", F.lit(OLDEST_PLAUSIBLE_BIRTH_DATE).cast("date"), as_of_date(as_of))


def locations_unknown_customers(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, ts: TableSet | None = None) -> DataFrame:
    """ERP location rows whose id, hyphens removed, matches no cleaned customer number."""
    ts = (ts or TableSet(spark, tables_dir, as_of))
    rows = ts.raw("erp_loc_a101").select("cid", strip_key_separators("cid").alias("aligned_cid"), "cntry")
    return find_orphans(rows, F.col("aligned_cid"), ts.silver_customers, F.col("cst_key"))


def check_version_date_order(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, ts: TableSet | None = None) -> DataFrame:
    """Cleaned product versions whose rebuilt end precedes their start."""
    silver = (ts or TableSet(spark, tables_dir, as_of)).silver_products
    return Q.check_date_order(silver, [("prd_start_dt", "prd_end_dt")]).select(
        "prd_id", "cat_id", "prd_key", "prd_start_dt", "prd_end_dt"
    )


def check_open_versions(spark: SparkSession, tables_dir: str, ts: TableSet | None = None) -> DataFrame:
    """Full product keys that do not end with exactly one open version."""
    from strata.operators.history import derive_validity

    raw = (ts or TableSet(spark, tables_dir)).raw("crm_prd_info").withColumn("__full_key", match_key("prd_key"))
    rebuilt = derive_validity(raw, "__full_key", "prd_start_dt", PRODUCT_VERSION_ORDER, out="__valid_to")
    return (
        rebuilt.groupBy("__full_key")
        .agg(
            F.min("prd_key").alias("full_key"),
            F.count(F.lit(1)).alias("versions"),
            F.count_if(F.col("__valid_to").isNull()).alias("open_versions"),
        )
        .where(F.col("open_versions") != 1)
        .drop("__full_key")
    )


def check_product_name_spaces(spark: SparkSession, tables_dir: str, ts: TableSet | None = None) -> DataFrame:
    """Raw and cleaned product versions whose name has edge spaces."""
    ts = ts or TableSet(spark, tables_dir)
    layers = {"bronze": ts.raw("crm_prd_info"), "silver": ts.silver_products}
    return reduce(DataFrame.unionByName, [
        Q.check_whitespace(df.select("prd_id", "prd_nm"), ["prd_nm"]).select(
            F.lit(layer).alias("layer"), F.col("prd_id").cast("long").alias("prd_id"), "prd_nm")
        for layer, df in layers.items()
    ])


def profile_clean_domains(spark: SparkSession, tables_dir: str, ts: TableSet | None = None) -> DataFrame:
    """Distinct labels left in every code column after cleaning, with row counts."""
    ts = ts or TableSet(spark, tables_dir)
    # Numbering adds no row and no label, so the dimension's rows serve without their keys.
    tables = {t: ts.customer_rows if t == "dim_customers" else ts.silver(t) for t in LABEL_COLUMNS}
    return reduce(DataFrame.unionByName, [Q.profile_domain(tables[t], t, cols) for t, cols in LABEL_COLUMNS.items()])


def reconcile_layers(spark: SparkSession, tables_dir: str, ts: TableSet | None = None) -> DataFrame:
    """Order lines and revenue of raw, silver and gold sales per order month,
    to find lines lost or multiplied on the way. Raw and silver are summed in one
    scan, since cleaning keeps every line."""
    ts = ts or TableSet(spark, tables_dir)
    one, none = F.lit(1), F.lit(0)
    amounts = ["raw_amount", "silver_amount", "gold_amount"]
    lines = ["raw_lines", "silver_lines", "gold_lines"]

    def rows(df: DataFrame, date: str, values: list) -> DataFrame:
        return df.select(month_start(date).alias("order_month"), *[
            F.coalesce(v.cast("long"), F.lit(0).cast("long")).alias(n) for n, v in zip(lines + amounts, values, strict=True)])

    cleaned = ts.raw("crm_sales_details").select(F.col("sls_sales").alias("raw_sales"), *silver_sales_columns(ts.as_of))
    both = rows(cleaned, "sls_order_dt", [one, one, none, F.col("raw_sales"), F.col("sls_sales"), none]).unionByName(
        rows(ts.fact_sales, "order_date", [none, none, one, none, none, F.col("sales_amount")]))
    same = (F.col("gold_lines") == F.col("silver_lines")) & (F.col("gold_amount") == F.col("silver_amount"))
    return both.groupBy("order_month").agg(*[F.sum(c).alias(c) for c in lines + amounts]).select(
        "order_month", *lines, *amounts,
        (F.col("silver_amount") - F.col("raw_amount")).alias("repaired_amount"),
        (F.col("gold_amount") - F.col("silver_amount")).alias("multiplied_amount"),
        F.when(same, "ok").otherwise("differs").alias("status"))
