"""Runnable warehouse tables: each function takes a session and the folder
holding the raw feed tables, replaces the table of its name in the catalog
(``silver.silver_customers``, ``gold.fact_sales``), and returns what it stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import DEFAULT_AS_OF
from strata.operators import summaries
from strata.plans.tableset import TableSet
from strata.schemas import GOLD_SCHEMAS, SILVER_SCHEMAS, SUMMARY_SCHEMAS
from strata.session import new_run_dir
from strata.sources import sinks
from strata.sources.csv_feeds import enforce_schema


def _stored(spark: SparkSession, layer: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Write all ``tables``, then publish them together, so a failed write
    changes nothing. Returns the last one as stored."""
    layer_dir = f"{new_run_dir(spark, 'warehouse')}/{layer}"
    schemas = SILVER_SCHEMAS | GOLD_SCHEMAS | SUMMARY_SCHEMAS
    paths = {
        name: sinks.full_refresh(enforce_schema(df, schemas[name], max_len=None), f"{layer_dir}/{name}")[0]
        for name, df in tables.items()
    }
    for name, path in paths.items():
        sinks.publish(spark, layer, name, path, layer_dir, schemas[name])
    return spark.read.parquet(path)


def silver_customers(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Newest cleaned record per CRM customer id."""
    return _stored(spark, "silver", {"silver_customers": TableSet(spark, tables_dir, as_of).silver_customers})


def silver_products(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Cleaned product versions with rebuilt validity end dates."""
    return _stored(spark, "silver", {"silver_products": TableSet(spark, tables_dir, as_of).silver_products})


def silver_sales(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Cleaned order lines with real dates and repaired amount and price."""
    return _stored(spark, "silver", {"silver_sales": TableSet(spark, tables_dir, as_of).silver_sales})


def silver_demographics(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Cleaned ERP demographics aligned with CRM customer numbers."""
    return _stored(spark, "silver", {"silver_demographics": TableSet(spark, tables_dir, as_of).silver_demographics})


def silver_locations(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Cleaned ERP locations with standardized countries."""
    return _stored(spark, "silver", {"silver_locations": TableSet(spark, tables_dir, as_of).silver_locations})


def silver_categories(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The product category list stamped with the load time."""
    return _stored(spark, "silver", {"silver_categories": TableSet(spark, tables_dir, as_of).silver_categories})


def dim_customers(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customer dimension of the star schema."""
    return _stored(spark, "gold", {"dim_customers": TableSet(spark, tables_dir, as_of).dim_customers})


def dim_products(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Product dimension of current product versions."""
    return _stored(spark, "gold", {"dim_products": TableSet(spark, tables_dir, as_of).dim_products})


def fact_sales(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Sales fact with surrogate keys of both dimensions, published with them so that the keys agree."""
    ts = TableSet(spark, tables_dir, as_of)
    return _stored(spark, "gold", {
        "dim_customers": ts.dim_customers, "dim_products": ts.dim_products, "fact_sales": ts.fact_sales})


def customer_360(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One full row per customer: who they are, where they live, what and when they buy."""
    ts = TableSet(spark, tables_dir, as_of)
    profiles = summaries.customer_profiles(ts.silver_customers, ts.silver_demographics, ts.silver_locations)
    lines = summaries.with_line_category(ts.silver_sales, ts.silver_products, ts.silver_categories)
    return _stored(spark, "gold", {"customer_360": summaries.customer_360(profiles, lines, as_of)})


def sales_cube(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Sales by order year, category and country with every subtotal and the grand total."""
    ts = TableSet(spark, tables_dir, as_of)
    profiles = summaries.customer_profiles(ts.silver_customers, ts.silver_demographics, ts.silver_locations)
    lines = summaries.with_line_category(ts.silver_sales, ts.silver_products, ts.silver_categories)
    return _stored(spark, "gold", {"sales_cube": summaries.sales_cube(lines, profiles)})


def product_version_history(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every product version with its validity interval and category, for
    point-in-time analysis (all versions, not only the current ones)."""
    from strata.operators.integrate import lookup_attributes

    ts = TableSet(spark, tables_dir, as_of)
    enriched = lookup_attributes(ts.silver_products, F.col("cat_id"), ts.silver_categories, F.col("id"), ["cat", "subcat"])
    return enriched.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("line"),
        F.col("prd_start_dt").alias("valid_from"),
        F.col("prd_end_dt").alias("valid_to"),
        F.col("prd_end_dt").isNull().alias("is_current"),
    )
