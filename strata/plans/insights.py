"""Runnable customer and demand insights: identity resolution across
sources, behaviour segments, repeat-purchase scores and a monthly demand forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import DEFAULT_AS_OF, as_of_date
from strata.operators import analytics as A
from strata.operators.forecast import forecast_units, plausible_order_date
from strata.operators.identity import identity_clusters
from strata.operators.repeat_purchase import repeat_purchase_scores as score_repeat_purchases
from strata.operators.segments import customer_segments as segment_customers
from strata.operators.summaries import with_line_category
from strata.plans.tableset import TableSet
from strata.session import shared_dir


def customer_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every CRM record, demographics row and location row with the identity
    it belongs to across differing key spellings."""
    shared_dir(spark)
    ts = TableSet(spark, tables_dir)
    return identity_clusters(ts.raw("crm_cust_info"), ts.raw("erp_cust_az12"), ts.raw("erp_loc_a101"))


def customer_segments(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customers with recency, frequency and spend scores and a segment."""
    rfm = A.customer_rfm(TableSet(spark, tables_dir, as_of).fact_sales, as_of)
    return segment_customers(rfm)


def repeat_purchase_scores(spark: SparkSession, tables_dir: str, cutoff: str = "2025-10-01") -> DataFrame:
    """How likely each customer is to order again within 90 days from ``cutoff``."""
    ts = TableSet(spark, tables_dir)
    return score_repeat_purchases(ts.silver_customers, ts.silver_sales, F.lit(cutoff).cast("date"))


def monthly_demand_forecast(spark: SparkSession, tables_dir: str, horizon: int = 6,
                            as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Units per product category forecast for the ``horizon`` months after
    each category's last month of sales. Lines whose order
    date is implausible are left out. A product
    number with several current versions counts for the newest one's category."""
    ts = TableSet(spark, tables_dir, as_of)
    sales = ts.silver_sales.where(plausible_order_date(as_of_date(as_of)))
    rows = with_line_category(sales, ts.silver_products, ts.silver_categories).withColumn(
        "__group", F.when(F.col("category").isNull(), F.lit("-")).otherwise(F.concat(F.lit("+"), F.col("category"))))
    out = forecast_units(rows, "__group", "sls_order_dt", "sls_quantity", horizon)
    return out.select(
        F.when(F.col("__group") == "-", F.lit(None).cast("string")).otherwise(F.substring("__group", 2, 2147483647)).alias("category"),
        "forecast_month", "months_ahead", "units_forecast",
    )
