"""The whole data-quality suite as one report: one row per check with its
layer, table and violation count.

Row-level checks of one table are fused into a single conditional
aggregate (one ``count_if`` per check), so each table is scanned once for
all of them. Checks that need a join, a distinct or a group-by run as
their own aggregates. All checks share one ``TableSet``, so silver and
gold tables are defined once, and the counts are combined with
``unionByName`` into one plan.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import DEFAULT_AS_OF, as_of_date, int_date_failure
from strata.functions.measures import measures_inconsistent
from strata.operators import quality as Q
from strata.operators.integrate import find_orphans
from strata.plans import checks as C
from strata.plans.tableset import TableSet

Check = tuple[str, str, str, Callable[[], DataFrame]]


def _fused(layer: str, table: str, df: DataFrame, predicates: dict[str, Column]) -> DataFrame:
    """One scan of ``df`` counting the rows that fail each predicate; a
    number in place of a predicate is summed."""
    wide = df.agg(*[F.coalesce(F.sum(p.cast("long")), F.lit(0)).alias(f"c{i}") for i, p in enumerate(predicates.values())])
    items = F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.col(f"c{i}").alias("violations")) for i, name in enumerate(predicates)
    ])
    return wide.select(F.explode(items).alias("__c")).select(
        F.lit(layer).alias("layer"), F.lit(table).alias("table_name"),
        F.col("__c.check_name").alias("check_name"), F.col("__c.violations").alias("violations"),
    )


def _edges(*cols: str) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | Q.has_edge_spaces(c)
    return out


GENDERS = ("Female", "Male", "N/A")
MARITAL_STATUSES = ("Single", "Married", "N/A")
PRODUCT_LINES = ("Mountain", "Road", "Other Sales", "Touring", "N/A")


def _unagreed(col: str, labels: tuple[str, ...]) -> Column:
    """A label outside the agreed ones; NULL is outside."""
    return ~F.coalesce(F.col(col).isin(*labels), F.lit(False))


def raw_row_checks(as_of: str = DEFAULT_AS_OF) -> dict[str, dict[str, Column]]:
    """Per raw table the tests that judge a row by itself, true for a
    violation. ``check_sales_int_dates`` gives the number of bad dates instead."""
    dates = [int_date_failure(c, lo, hi).cast("int") for c, (lo, hi) in C.SALES_DATE_BOUNDS.items()]
    return {
        "crm_cust_info": {"check_name_spaces": _edges("cst_firstname", "cst_lastname")},
        "crm_prd_info": {
            "check_product_name_spaces": _edges("prd_nm"),
            "check_product_cost": F.col("prd_cost").isNull() | (F.col("prd_cost") < 0),
            "check_product_dates": F.col("prd_end_dt") < F.col("prd_start_dt"),
        },
        "crm_sales_details": {
            "check_order_number_spaces": _edges("sls_ord_num"),
            "check_sales_date_order": F.coalesce(F.col("sls_order_dt") > F.col("sls_ship_dt"), F.lit(False))
            | F.coalesce(F.col("sls_order_dt") > F.col("sls_due_dt"), F.lit(False)),
            "preview_measure_repairs": measures_inconsistent("sls_sales", "sls_quantity", "sls_price"),
            "check_sales_int_dates": reduce(Column.__add__, dates),
        },
        "erp_cust_az12": {"check_birth_dates": (F.col("bdate") < F.lit(C.OLDEST_PLAUSIBLE_BIRTH_DATE).cast("date"))
                          | (F.col("bdate") > as_of_date(as_of))},
        "erp_px_cat_g1v2": {"check_category_spaces": _edges("id", "cat", "subcat", "maintenance")},
    }


def fused_row_checks(ts: TableSet) -> list[DataFrame]:
    """Row-level checks, one aggregate per table. Birth dates are reported as
    distinct values elsewhere."""
    raw = {table: checks for table, checks in raw_row_checks(ts.as_of).items() if table != "erp_cust_az12"}
    return [
        *[_fused("bronze", table, ts.raw(table), checks) for table, checks in raw.items()],
        _fused("silver", "silver_customers", ts.silver_customers, {
            "check_labels": _unagreed("cst_marital_status", MARITAL_STATUSES) | _unagreed("cst_gndr", GENDERS),
            "check_name_spaces": _edges("cst_firstname", "cst_lastname"),
        }),
        _fused("silver", "silver_demographics", ts.silver_demographics, {"check_labels": _unagreed("gen", GENDERS)}),
        _fused("silver", "silver_products", ts.silver_products, {
            "check_labels": _unagreed("prd_line", PRODUCT_LINES),
            "check_product_name_spaces": _edges("prd_nm"),
            "check_product_cost": F.col("prd_cost").isNull() | (F.col("prd_cost") < 0),
            "check_version_date_order": F.col("prd_end_dt") < F.col("prd_start_dt"),
        }),
        _fused("silver", "silver_sales", ts.silver_sales, {
            "check_sales_measures": measures_inconsistent("sls_sales", "sls_quantity", "sls_price"),
            "check_sales_date_order": (F.col("sls_order_dt") > F.col("sls_ship_dt")) | (F.col("sls_order_dt") > F.col("sls_due_dt")),
        }),
    ]


def quality_checks(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                   ts: TableSet | None = None) -> list[Check]:
    """(layer, table, check name, violations) for every check that is not a
    plain row filter."""
    ts = ts or TableSet(spark, tables_dir, as_of)
    d = tables_dir
    return [
        ("bronze", "crm_cust_info", "check_customer_ids", lambda: C.check_customer_ids(spark, d, ts=ts)),
        ("bronze", "crm_cust_info", "customers_missing_marital_status", lambda: C.customers_missing_marital_status(spark, d, ts=ts)),
        ("bronze", "crm_prd_info", "check_product_ids", lambda: C.check_product_ids(spark, d, ts=ts)),
        ("bronze", "crm_prd_info", "products_unknown_category", lambda: C.products_unknown_category(spark, d, ts=ts)),
        ("bronze", "crm_prd_info", "products_never_sold", lambda: C.products_never_sold(spark, d, ts=ts)),
        ("bronze", "crm_prd_info", "check_open_versions", lambda: C.check_open_versions(spark, d, ts=ts)),
        ("bronze", "crm_sales_details", "sales_unknown_products", lambda: C.sales_unknown_products(spark, d, as_of, ts=ts)),
        ("bronze", "crm_sales_details", "sales_unknown_customers", lambda: C.sales_unknown_customers(spark, d, ts=ts)),
        ("bronze", "erp_cust_az12", "demographics_unknown_customers", lambda: C.demographics_unknown_customers(spark, d, as_of, ts=ts)),
        ("bronze", "erp_cust_az12", "check_birth_dates", lambda: C.check_birth_dates(spark, d, as_of, ts=ts)),
        ("bronze", "erp_loc_a101", "locations_unknown_customers", lambda: C.locations_unknown_customers(spark, d, as_of, ts=ts)),
        ("bronze", "all", "check_text_width", lambda: C.check_text_width(spark, d, ts=ts)),
        ("silver", "silver_customers", "check_customer_ids",
         lambda: Q.check_primary_key(ts.silver_customers, ["cst_id"])),
        ("silver", "silver_products", "check_product_ids", lambda: Q.check_primary_key(ts.silver_products, ["prd_id"])),
        ("silver", "silver_demographics", "demographics_unknown_customers",
         lambda: find_orphans(ts.silver_demographics, F.col("cid"), ts.silver_customers, F.col("cst_key"))),
        ("silver", "silver_demographics", "check_birth_dates",
         lambda: Q.check_date_range(ts.silver_demographics, "bdate", F.lit("1924-01-01").cast("date"), as_of_date(as_of))),
        ("gold", "dim_customers", "check_customer_fanout", lambda: C.check_customer_fanout(spark, d, as_of, ts=ts)),
        ("gold", "dim_products", "check_product_fanout", lambda: C.check_product_fanout(spark, d, as_of, ts=ts)),
        ("gold", "dim_products", "check_product_number_unique", lambda: C.check_product_number_unique(spark, d, as_of, ts=ts)),
        ("gold", "dim_customers+dim_products", "check_surrogate_keys", lambda: C.check_surrogate_keys(spark, d, as_of, ts=ts)),
        ("gold", "fact_sales", "check_star_integrity", lambda: C.check_star_integrity(spark, d, as_of, ts=ts)),
    ]


def run_quality_suite(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per check: layer, table_name, check_name, violations."""
    ts = TableSet(spark, tables_dir, as_of)
    counts = fused_row_checks(ts) + [
        build().agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), F.lit(name).alias("check_name"),
            F.col("violations").cast("long"),
        )
        for layer, table, name, build in quality_checks(spark, tables_dir, as_of, ts)
    ]
    return reduce(DataFrame.unionByName, counts)
