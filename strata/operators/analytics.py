"""Reports over the star schema and the cleaned sales lines.

Every report aggregates first (partial aggregation before the shuffle) and
applies windows only to the small aggregated result, so a hot product or
customer never lands all its raw lines in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.dates import as_of_date, month_start
from strata.functions.text import match_key, strip_spaces
from strata.operators.numbering import hash_if_shuffled, number_rows
from strata.sources.sinks import stage_table


def _sum_long(c: str):
    return F.sum(F.col(c).cast("long"))


def _sum_zero(c: str):
    return F.coalesce(F.sum(F.col(c).cast("long")), F.lit(0)).cast("long")


def with_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Each fact row with the category of its product (NULL when none).
    The dimension is cut to two columns; the join is left, so no fact row is lost."""
    p = products.select(F.col("product_key").alias("__pk"), F.col("category"))
    return fact.join(p, fact["product_key"] == p["__pk"], "left").drop("__pk")


def monthly_sales_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines, distinct orders, units and revenue per order month and category."""
    rows = with_category(fact, products).withColumn("order_month", month_start("order_date"))
    return rows.groupBy("order_month", "category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_number").alias("orders"),
        _sum_long("quantity").alias("quantity"),
        _sum_long("sales_amount").alias("sales_amount"),
    )


def top_products_by_category(fact: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue in each category. Revenue is
    aggregated per product first; the ``rank <= k`` filter lets Spark keep
    only ``k`` rows per category in each task before the shuffle."""
    revenue = (
        fact.where(F.col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(_sum_long("sales_amount").alias("revenue"))
    )
    p = products.select(F.col("product_key").alias("__pk"), "category", "product_number")
    ranked = revenue.join(p, revenue["product_key"] == p["__pk"], "left").drop("__pk")
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc_nulls_last(), F.col("product_key").asc())
    return (
        ranked.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("category", "rank", "product_key", "product_number", "revenue")
    )


def customer_rfm(fact: DataFrame, as_of: str) -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    return (
        fact.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(
            F.max("order_date").alias("last_order_date"),
            F.count_distinct("order_number").alias("orders"),
            _sum_long("sales_amount").alias("revenue"),
        )
        .select(
            "customer_key",
            "last_order_date",
            F.date_diff(as_of_date(as_of), F.col("last_order_date")).cast("int").alias("recency_days"),
            "orders",
            "revenue",
        )
    )


def customer_months(fact: DataFrame) -> DataFrame:
    """Distinct (customer, order month) pairs of dated, keyed fact rows."""
    return (
        fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_key", month_start("order_date").alias("order_month"))
        .distinct()
    )


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Customers per first-purchase month and months since it. The window runs
    over distinct customer months, at most one row per month per customer."""
    months = customer_months(fact)
    first = months.withColumn("cohort_month", F.min("order_month").over(Window.partitionBy("customer_key")))
    return (
        first.select(
            "cohort_month",
            F.months_between("order_month", "cohort_month").cast("int").alias("months_since"),
            "customer_key",
        )
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def sales_by_country_gender(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers, orders and revenue per customer country and gender.

    Customers and revenue come from one total per customer, orders from the
    distinct orders alone: two distinct counts in one aggregate would repeat
    every fact row for each of them."""
    places = hash_if_shuffled(customers.select(F.col("customer_key").alias("__ck"), "country", "gender"))

    def by_place(rows: DataFrame):
        return rows.join(places, rows["customer_key"] == places["__ck"], "left").groupBy("country", "gender")

    spent = fact.groupBy("customer_key").agg(_sum_long("sales_amount").alias("__revenue"))
    totals = by_place(spent).agg(
        F.count_distinct("customer_key").alias("customers"), F.sum("__revenue").alias("revenue")
    )
    orders = by_place(fact.select("customer_key", "order_number")).agg(F.count_distinct("order_number").alias("orders"))
    orders = orders.withColumnsRenamed({"country": "__country", "gender": "__gender"})
    same = totals["country"].eqNullSafe(orders["__country"]) & totals["gender"].eqNullSafe(orders["__gender"])
    return totals.join(orders, same).select("country", "gender", "customers", "orders", "revenue")


def shipping_lead_times(sales: DataFrame) -> DataFrame:
    """Days from order to shipment and late shipments per order month."""
    days = F.date_diff(F.col("sls_ship_dt"), F.col("sls_order_dt"))
    return (
        sales.where(F.col("sls_order_dt").isNotNull())
        .withColumn("__days", days)
        .groupBy(month_start("sls_order_dt").alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count("sls_ship_dt").alias("shipped_lines"),
            F.avg(F.col("__days").cast("double")).alias("avg_days_to_ship"),
            F.max("__days").cast("int").alias("max_days_to_ship"),
            F.count_if(F.col("sls_ship_dt") > F.col("sls_due_dt")).alias("late_lines"),
        )
    )


def customer_order_gaps(fact: DataFrame) -> DataFrame:
    """Purchase days and mean gap between consecutive purchase days per
    customer. The mean of consecutive gaps telescopes to (last - first) /
    (days - 1), so no window is needed."""
    days = (
        fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_key", "order_date")
        .distinct()
    )
    agg = days.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("purchase_days"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )
    return agg.withColumn(
        "mean_gap_days",
        F.when(
            F.col("purchase_days") > 1,
            F.date_diff("last_date", "first_date").cast("double") / (F.col("purchase_days") - 1).cast("double"),
        ),
    )


def product_pairs_bought_together(sales: DataFrame, min_orders: int = 20, max_basket: int = 1000,
                                  short_basket: int = 8) -> DataFrame:
    """Pairs of products bought in the same order, in at least ``min_orders``
    orders; exact.

    Most orders hold few products. Their products are gathered into one row
    per order, and baskets of at most ``short_basket`` products are paired
    inside that row, so their lines are shuffled once. Orders of more than
    ``max_basket`` lines are kept out of the gathering, so no row gets large.

    Longer baskets make many pairs a line, so they are first cut to frequent
    products: a pair can only reach the support if both products do. Up to
    ``max_basket`` products they are paired by a self join on the order. A
    larger basket is cut into about size / ``max_basket`` blocks by a hash of
    the product and paired block by block: each row is repeated for the block
    pairs it takes part in and the join key is (order, block, block), so a
    task pairs about ``max_basket`` squared rows, however large the order."""
    lines = sales.select(
        strip_spaces("sls_ord_num").alias("order_id"), match_key("sls_prd_key").alias("product")
    ).where(F.col("order_id").isNotNull() & F.col("product").isNotNull())
    crowded = stage_table(
        lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("__lines"))
        .where(F.col("__lines") > max_basket).select("order_id"),
        "crowded-orders",
    )
    baskets = (
        lines.join(crowded, "order_id", "left_anti")
        .groupBy("order_id").agg(F.collect_set("product").alias("products"))
    )
    short_pairs = (
        baskets.where(F.size("products") <= short_basket)
        .select(F.explode("products").alias("product_a"), "products")
        .select("product_a", F.explode("products").alias("product_b"))
        .where(F.col("product_a") < F.col("product_b"))
    )

    longer = (
        baskets.where(F.size("products") > short_basket)
        .select("order_id", F.explode("products").alias("product"))
        .unionByName(lines.join(crowded, "order_id", "left_semi").distinct())
    )
    # Lines per product are never fewer than its orders, so no frequent product is lost.
    frequent = (
        lines.groupBy("product").agg(F.count(F.lit(1)).alias("__lines"))
        .where(F.col("__lines") >= min_orders).select("product")
    )
    kept = longer.join(frequent, "product", "left_semi")
    sizes = kept.groupBy("order_id").agg(F.count(F.lit(1)).alias("__size"))
    large_orders = sizes.where(F.col("__size") > max_basket).select("order_id")
    small = kept.join(large_orders, "order_id", "left_anti")
    a = small.select(F.col("order_id"), F.col("product").alias("product_a"))
    b = small.select(F.col("order_id").alias("__order_b"), F.col("product").alias("product_b"))
    pairs = a.join(b, (a["order_id"] == b["__order_b"]) & (a["product_a"] < b["product_b"]), "inner").select(
        "product_a", "product_b"
    )

    large = kept.join(sizes.where(F.col("__size") > max_basket), "order_id")
    blocked = large.withColumn("__blocks", F.ceil(F.col("__size") / max_basket).cast("int")).withColumn(
        "__block", F.pmod(F.xxhash64("product"), F.col("__blocks")).cast("int")
    )
    left = blocked.select(
        "order_id", F.col("product").alias("product_a"), F.col("__block").alias("__i"),
        F.explode(F.sequence(F.col("__block"), F.col("__blocks") - 1)).alias("__j"),
    )
    right = blocked.select(
        F.col("order_id").alias("__o"), F.col("product").alias("product_b"), F.col("__block").alias("__jb"),
        F.explode(F.sequence(F.lit(0), F.col("__block"))).alias("__ib"),
    )
    same_block = left["__i"] == right["__jb"]
    cond = (
        (left["order_id"] == right["__o"]) & (left["__i"] == right["__ib"]) & (left["__j"] == right["__jb"])
        & (~same_block | (left["product_a"] < right["product_b"]))
    )
    large_pairs = left.join(right, cond, "inner").select(
        F.least("product_a", "product_b").alias("product_a"), F.greatest("product_a", "product_b").alias("product_b")
    )
    return (
        short_pairs.unionByName(pairs)
        .unionByName(large_pairs)
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") >= min_orders)
    )


def customer_monthly_running_revenue(fact: DataFrame) -> DataFrame:
    """Monthly revenue per customer and the running total up to each month.
    The window runs over monthly totals, one row per customer month."""
    monthly = (
        fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_key", month_start("order_date").alias("order_month"))
        .agg(_sum_zero("sales_amount").alias("month_revenue"))
    )
    w = Window.partitionBy("customer_key").orderBy("order_month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("running_revenue", F.sum("month_revenue").over(w).cast("long"))


def daily_revenue_rolling_week(sales: DataFrame, days: int = 7) -> DataFrame:
    """Revenue per order date and over the trailing ``days`` calendar days.
    Each daily total is sent to the ``days`` dates whose window covers it and
    summed there, which needs no global ordering and no single-task window."""
    daily = (
        sales.where(F.col("sls_order_dt").isNotNull())
        .groupBy(F.col("sls_order_dt").alias("order_date"))
        .agg(_sum_zero("sls_sales").alias("day_revenue"))
    )
    spread = daily.select(
        "order_date", "day_revenue", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("__shift")
    ).select(F.date_add("order_date", F.col("__shift")).alias("__target"), "day_revenue")
    week = spread.groupBy("__target").agg(F.sum("day_revenue").cast("long").alias("week_revenue"))
    return daily.join(week, daily["order_date"] == week["__target"], "inner").select(
        "order_date", "day_revenue", "week_revenue"
    )


def product_cost_changes(products: DataFrame) -> DataFrame:
    """Versions, first and latest cost per product number. First and last are
    picked by ``min_by``/``max_by`` over (start, id), an aggregate that
    combines partially before the shuffle."""
    order = F.struct(F.col("prd_start_dt"), F.col("prd_id"), F.col("prd_cost"))
    return (
        products.groupBy(F.col("prd_key").alias("product_number"))
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min_by("prd_cost", order).alias("first_cost"),
            F.max_by("prd_cost", order).alias("last_cost"),
        )
        .withColumn("cost_change", (F.col("last_cost") - F.col("first_cost")).cast("int"))
    )


def yearly_category_share(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per order year and category with its share of the year."""
    rows = with_category(fact.where(F.col("order_date").isNotNull()), products)
    per = rows.groupBy(F.year("order_date").alias("order_year"), "category").agg(
        _sum_zero("sales_amount").alias("revenue")
    )
    total = F.sum("revenue").over(Window.partitionBy("order_year"))
    return per.withColumn(
        "share", F.when(total != 0, F.col("revenue").cast("double") / total.cast("double"))
    )


def sales_with_version_at_order(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each order line with the product version valid on its order date: an
    equi-join on the product number plus an interval condition, so rows only
    meet the few versions of their own product. The versions are the hash
    table of the join, and the order lines stream past them unsorted."""
    s = sales.withColumn("__k", match_key("sls_prd_key"))
    p = hash_if_shuffled(products.select(
        match_key("prd_key").alias("__pk"), "prd_id", "cat_id", "prd_cost", "prd_start_dt", "prd_end_dt"
    ))
    cond = (
        (s["__k"] == p["__pk"])
        & (p["prd_start_dt"] <= s["sls_order_dt"])
        & (p["prd_end_dt"].isNull() | (p["prd_end_dt"] >= s["sls_order_dt"]))
    )
    joined = s.join(p, cond, "left")
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_prd_key").alias("product_number"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("prd_id").alias("product_id"),
        "cat_id",
        F.col("prd_cost").alias("unit_cost"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_sales").alias("sales_amount"),
        (F.col("sls_sales").cast("long") - F.col("sls_quantity").cast("long") * F.col("prd_cost").cast("long")).alias("margin"),
    )


def product_performance(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: orders, lines, units, revenue, first and last order date,
    share of its category's revenue and rank in its category (revenue
    descending, NULL last, then product key). The per-product totals are
    staged once; category totals come from a grouped join and ranks from
    the skew-safe ``number_rows``, so a category with very many products is
    still spread over tasks and the order lines are read once."""
    per = (
        fact.where(F.col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(
            F.count_distinct("order_number").alias("orders"),
            F.count(F.lit(1)).alias("lines"),
            _sum_long("quantity").alias("quantity"),
            _sum_long("sales_amount").alias("revenue"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    p = products.select(F.col("product_key").alias("__pk"), "product_number", "category")
    rows = stage_table(per.join(p, per["product_key"] == p["__pk"], "left").drop("__pk"), "product-totals")
    totals = rows.groupBy("category").agg(F.sum("revenue").alias("__total"))
    shared = rows.join(totals, rows["category"].eqNullSafe(totals["category"]), "left").drop(totals["category"])
    ranked = number_rows(
        shared.withColumn("__rev_missing", F.col("revenue").isNull()),
        ["__rev_missing", ("revenue", True), "product_key"], partition_by=["category"], out="category_rank",
    )
    return ranked.select(
        "product_key", "product_number", "category", "orders", "lines", "quantity", "revenue",
        "first_order_date", "last_order_date",
        F.when(F.col("__total") != 0, F.col("revenue").cast("double") / F.col("__total").cast("double")).alias("category_share"),
        F.col("category_rank").cast("int").alias("category_rank"),
    )
