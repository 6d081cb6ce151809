"""Runnable reports over the warehouse: each takes a session and the folder of
raw feed tables, builds the silver and gold tables it needs, and returns
the report as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import DEFAULT_AS_OF, month_start
from strata.functions.text import match_key
from strata.operators import analytics as A
from strata.operators import statistics as S
from strata.plans import models
from strata.plans.tableset import TableSet
from strata.sources.tables import scan_raw


def monthly_sales_by_category(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Order lines, orders, units and revenue per order month and category."""
    ts = TableSet(spark, tables_dir, as_of)
    return A.monthly_sales_by_category(ts.fact_sales, ts.dim_products)


def top_products_by_category(spark: SparkSession, tables_dir: str, k: int = 10, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The top ``k`` products by revenue in each category."""
    ts = TableSet(spark, tables_dir, as_of)
    return A.top_products_by_category(ts.fact_sales, ts.dim_products, k)


def customer_rfm(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    return A.customer_rfm(TableSet(spark, tables_dir, as_of).fact_sales, as_of)


def customer_cohort_retention(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customers per first-purchase month buying again in later months."""
    return A.customer_cohort_retention(TableSet(spark, tables_dir, as_of).fact_sales)


def sales_by_country_gender(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customers, orders and revenue per customer country and gender."""
    ts = TableSet(spark, tables_dir, as_of)
    return A.sales_by_country_gender(ts.fact_sales, ts.dim_customers)


def shipping_lead_times(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Order-to-shipment days and late shipments per order month."""
    return A.shipping_lead_times(TableSet(spark, tables_dir, as_of).silver_sales)


def customer_order_gaps(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Purchase days and mean days between them per customer."""
    return A.customer_order_gaps(TableSet(spark, tables_dir, as_of).fact_sales)


def product_pairs_bought_together(spark: SparkSession, tables_dir: str, min_orders: int = 20,
                                  as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders."""
    return A.product_pairs_bought_together(TableSet(spark, tables_dir, as_of).silver_sales, min_orders)


def customer_monthly_running_revenue(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Monthly revenue per customer with its running total."""
    return A.customer_monthly_running_revenue(TableSet(spark, tables_dir, as_of).fact_sales)


def daily_revenue_rolling_week(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Daily revenue with a trailing seven-day total."""
    return A.daily_revenue_rolling_week(TableSet(spark, tables_dir, as_of).silver_sales)


def product_cost_changes(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Versions and first-to-latest cost change per product number."""
    return A.product_cost_changes(TableSet(spark, tables_dir, as_of).silver_products)


def yearly_category_share(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Revenue per category and year with its share of the year."""
    ts = TableSet(spark, tables_dir, as_of)
    return A.yearly_category_share(ts.fact_sales, ts.dim_products)


def sales_with_version_at_order(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each order line with the product version valid on its order date."""
    ts = TableSet(spark, tables_dir, as_of)
    return A.sales_with_version_at_order(ts.silver_sales, ts.silver_products)


def product_performance(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Orders, units, revenue, active period, category share and rank per product."""
    ts = TableSet(spark, tables_dir, as_of)
    return A.product_performance(ts.fact_sales, ts.dim_products)


def approx_customers_by_product_month(spark: SparkSession, tables_dir: str, rsd: float = 0.01,
                                      as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Estimated distinct buying customers per product number and order month."""
    sales = TableSet(spark, tables_dir, as_of).silver_sales
    rows = sales.where(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull())
    keys = [match_key("sls_prd_key").alias("product_number"), month_start("sls_order_dt").alias("order_month")]
    return S.approx_distinct_by(rows, keys, "sls_cust_id", "customers_estimate", rsd)


def approx_line_amount_quantiles(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Estimated median, 90th and 99th percentile line amount per category."""
    ts = TableSet(spark, tables_dir, as_of)
    rows = A.with_category(ts.fact_sales.where(F.col("sales_amount").isNotNull()), ts.dim_products)
    out = S.approx_quantiles_by(rows, "category", "sales_amount", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])
    return out.select("category", "lines", *[F.col(c).cast("int").alias(c) for c in ("p50", "p90", "p99")])


def sample_sales_by_month(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42,
                          as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """About one cleaned order line in a hundred from every order month."""
    raw = scan_raw(spark, tables_dir, "crm_sales_details", where=S.drawn(fraction, seed))
    return models.silver_sales(raw, as_of).withColumn("order_month", month_start("sls_order_dt"))


def price_outlier_lines(spark: SparkSession, tables_dir: str, k: float = 5, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Order lines priced far from their product's median price."""
    return S.price_outlier_lines(TableSet(spark, tables_dir, as_of).silver_sales, k)
