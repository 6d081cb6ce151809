"""Lazy access to the raw, silver and gold tables of one folder of raw feeds.

A ``TableSet`` builds each table's DataFrame once and hands the same object
to every consumer, so the dimensions used by the fact and by a report come
from one refresh and one set of surrogate keys.

The rows of the two dimensions (after their joins, before numbering) are
staged: written once as Parquet to a fresh folder under the session's
shared folder and read back. This runs their joins and deduplication once
for every consumer, cuts their lineage (a lost executor re-reads the
staged files), and gives the planner their real size: numbering a small
dimension needs no counting pass, and the planner broadcasts a small
dimension into the fact join and shuffles a large one. Numbering over the
staged rows is deterministic, so every consumer sees the same keys.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from strata.functions.dates import DEFAULT_AS_OF
from strata.plans import models
from strata.sources.sinks import stage_table
from strata.sources.tables import scan_raw


class TableSet:
    def __init__(self, spark: SparkSession, raw_root: str, as_of: str = DEFAULT_AS_OF, stage: bool = True,
                 **numbering):
        self.spark = spark
        self.raw_root = raw_root
        self.as_of = as_of
        self.stage = stage
        self.numbering = numbering

    def _staged(self, name: str, df: DataFrame) -> DataFrame:
        return stage_table(df, name) if self.stage else df

    def raw(self, name: str) -> DataFrame:
        return scan_raw(self.spark, self.raw_root, name)

    @cached_property
    def silver_customers(self) -> DataFrame:
        return models.silver_customers(self.raw("crm_cust_info"), self.as_of)

    @cached_property
    def silver_products(self) -> DataFrame:
        return models.silver_products(self.raw("crm_prd_info"), self.as_of)

    @cached_property
    def silver_sales(self) -> DataFrame:
        return models.silver_sales(self.raw("crm_sales_details"), self.as_of)

    @cached_property
    def silver_demographics(self) -> DataFrame:
        return models.silver_demographics(self.raw("erp_cust_az12"), self.as_of)

    @cached_property
    def silver_locations(self) -> DataFrame:
        return models.silver_locations(self.raw("erp_loc_a101"), self.as_of)

    @cached_property
    def silver_categories(self) -> DataFrame:
        return models.silver_categories(self.raw("erp_px_cat_g1v2"), self.as_of)

    @cached_property
    def customer_rows(self) -> DataFrame:
        return self._staged("customer_rows", models.customer_dimension_rows(
            self.silver_customers, self.silver_demographics, self.silver_locations
        ))

    @cached_property
    def product_rows(self) -> DataFrame:
        return self._staged("product_rows", models.product_dimension_rows(self.silver_products, self.silver_categories))

    @cached_property
    def dim_customers(self) -> DataFrame:
        return models.number_customer_rows(self.customer_rows, **self.numbering)

    @cached_property
    def dim_products(self) -> DataFrame:
        return models.number_product_rows(self.product_rows, **self.numbering)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return models.fact_sales(self.silver_sales, self.dim_products, self.dim_customers)

    def silver(self, name: str) -> DataFrame:
        return getattr(self, name)

    def gold(self, name: str) -> DataFrame:
        return getattr(self, name)
