"""Wide summaries for analysts: one full row per customer, and a cube of sales
with all its subtotals.

Both count every cleaned order line once, however many dimension rows it would
match in the star schema.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import as_of_date
from strata.functions.text import NOT_AVAILABLE, match_key, prefer_source
from strata.sources.sinks import stage_table

CUBE = {"order_year": "int", "category": "string", "country": "string"}


def with_line_category(sales: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Each order line with ``category``: that of its product's newest current
    version, NULL when there is none."""
    newest = F.max_by("cat_id", F.struct("prd_start_dt", "prd_id", "cat_id"))
    current = products.where(F.col("prd_end_dt").isNull()).groupBy(match_key("prd_key").alias("__k")).agg(newest.alias("__cat_id"))
    named = categories.groupBy(match_key("id").alias("__c")).agg(F.min("cat").alias("category"))
    by_product = current.join(named, match_key("__cat_id") == F.col("__c"), "left").select("__k", "category")
    return sales.join(stage_table(by_product, "product-categories"), match_key("sls_prd_key") == F.col("__k"), "left").drop("__k")


def customer_profiles(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per customer. Of several matching demographics or location rows,
    each field takes its smallest known value."""

    def known(c: str) -> Column:
        return F.min(F.nullif(F.col(c), F.lit(NOT_AVAILABLE))).alias(c)

    people = demographics.groupBy(match_key("cid").alias("__d")).agg(known("gen"), F.min("bdate").alias("bdate"))
    places = locations.groupBy(match_key("cid").alias("__l")).agg(known("cntry"))
    key = match_key("cst_key")
    return customers.join(people, key == F.col("__d"), "left").join(places, key == F.col("__l"), "left").select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.coalesce("cntry", F.lit(NOT_AVAILABLE)).alias("country"),
        prefer_source("cst_gndr", "gen").alias("gender"),
        F.col("bdate").alias("birthdate"),
    )


def customer_360(profiles: DataFrame, lines: DataFrame, as_of: str) -> DataFrame:
    """Profiles with what each customer bought and when. ``lines`` are order
    lines with their category; order dates after ``as_of`` are ignored."""
    lines = lines.where(F.col("sls_cust_id").isNotNull())
    revenue = F.sum(F.coalesce(F.col("sls_sales"), F.lit(0)).cast("long"))
    past = F.when(F.col("sls_order_dt") <= as_of_date(as_of), F.col("sls_order_dt"))
    bought = lines.groupBy(F.col("sls_cust_id").alias("__b")).agg(
        F.min(past).alias("first_order_date"),
        F.max(past).alias("last_order_date"),
        F.count_distinct(match_key("sls_ord_num")).alias("orders"),
        F.sum(F.coalesce(F.col("sls_quantity"), F.lit(0)).cast("long")).alias("quantity"),
        revenue.alias("revenue"),
    )
    by_category = lines.where(F.col("category").isNotNull()).groupBy("sls_cust_id", "category").agg(revenue.alias("__r"))
    favourite = by_category.groupBy(F.col("sls_cust_id").alias("__t")).agg(
        F.min_by("category", F.struct(-F.col("__r"), "category")).alias("top_category"))
    joined = profiles.join(bought, F.col("customer_id") == F.col("__b"), "left").join(
        favourite, F.col("customer_id") == F.col("__t"), "left")
    totals = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("orders", "quantity", "revenue")]
    return joined.select(*profiles.columns, "first_order_date", "last_order_date", *totals, "top_category")


def _subtotals(cell: Column) -> Column:
    """The eight cells of the cube that one (year, category, country) counts in."""

    def of(kept: tuple[str, ...]) -> Column:
        values = [(cell[d] if d in kept else F.lit(None).cast(t)).alias(d) for d, t in CUBE.items()]
        return F.struct(F.lit(",".join(kept)).alias("grouped_by"), *values)

    return F.array(*[of(kept) for n in range(len(CUBE) + 1) for kept in combinations(CUBE, n)])


def sales_cube(lines: DataFrame, profiles: DataFrame) -> DataFrame:
    """Lines, orders, customers, quantity and revenue for every subset of order
    year, category and country.

    Sums are taken over the finest cells first and then added up. For a distinct
    count, each order (or customer) gathers the few cells it occurs in and is
    spread over their subtotals within its task, so the order lines are never multiplied."""
    places = profiles.select("customer_id", "country")
    rows = stage_table(lines.join(places, F.col("sls_cust_id") == F.col("customer_id"), "left").select(
        F.year("sls_order_dt").alias("order_year"), "category", "country",
        match_key("sls_ord_num").alias("orders"), F.col("sls_cust_id").alias("customers"),
        F.coalesce(F.col("sls_quantity"), F.lit(0)).cast("long").alias("quantity"),
        F.coalesce(F.col("sls_sales"), F.lit(0)).cast("long").alias("revenue"),
    ), "cube-lines")
    measures = ["lines", "orders", "customers", "quantity", "revenue"]

    def part(cells: DataFrame, counted: list[str]) -> DataFrame:
        return cells.select("grouped_by", *CUBE, *[
            (F.col(m) if m in counted else F.lit(0)).cast("long").alias(m) for m in measures])

    def distinct(of: str) -> DataFrame:
        where = rows.where(F.col(of).isNotNull()).groupBy(of).agg(F.collect_set(F.struct(*CUBE)).alias("cells"))
        spread = where.select(F.inline(F.array_distinct(F.flatten(F.transform("cells", _subtotals)))))
        return part(spread.groupBy("grouped_by", *CUBE).agg(F.count(F.lit(1)).alias(of)), [of])

    finest = rows.groupBy(*CUBE).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue"))
    sums = finest.select(F.inline(_subtotals(F.struct(*CUBE))), "lines", "quantity", "revenue")
    every = part(sums, ["lines", "quantity", "revenue"]).union(distinct("orders")).union(distinct("customers"))
    return every.groupBy("grouped_by", *CUBE).agg(*[F.sum(m).alias(m) for m in measures])
