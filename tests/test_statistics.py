"""Estimates stay within their error bounds; samples and outliers agree with
exact computations."""

import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from strata.plans import reports
from strata.plans.tableset import TableSet


def test_approx_distinct_within_five_percent(spark, sf001):
    est = reports.approx_customers_by_product_month(spark, sf001)
    sales = TableSet(spark, sf001).silver_sales.where("sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL")
    exact = sales.groupBy(F.upper(F.rtrim("sls_prd_key")).alias("product_number"),
                          F.trunc("sls_order_dt", "month").alias("order_month")).agg(
        F.count_distinct("sls_cust_id").alias("n"))
    joined = exact.join(est, ["product_number", "order_month"], "full")
    assert joined.where("n IS NULL OR customers_estimate IS NULL").count() == 0
    assert joined.where(F.abs(F.col("customers_estimate") - F.col("n")) > 0.05 * F.col("n")).count() == 0


def test_quantiles_rank_within_bounds(spark, sf001):
    got = {r.category: r for r in reports.approx_line_amount_quantiles(spark, sf001).collect()}
    ts = TableSet(spark, sf001)
    from strata.operators.analytics import with_category

    rows = with_category(ts.fact_sales.where("sales_amount IS NOT NULL"), ts.dim_products).select("category", "sales_amount")
    values = defaultdict(list)
    for r in rows.collect():
        values[r.category].append(r.sales_amount)
    assert set(values) == set(got)
    for cat, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[cat].lines == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[cat], name)
            lo, hi = math.floor(n * (q - 0.01)), math.ceil(n * (q + 0.01))
            first = vals.index(v) + 1
            last = n - vals[::-1].index(v)
            assert first <= hi and last >= lo, (cat, name, v, first, last, lo, hi)


def test_sample_is_reproducible_and_within_bounds(spark, sf001):
    a = reports.sample_sales_by_month(spark, sf001, fraction=0.05, seed=3)
    b = reports.sample_sales_by_month(spark, sf001, fraction=0.05, seed=3)
    assert Counter(map(tuple, a.drop("dwh_create_date").collect())) == Counter(map(tuple, b.drop("dwh_create_date").collect()))
    sales = TableSet(spark, sf001).silver_sales.withColumn("order_month", F.trunc("sls_order_dt", "month"))
    sizes = {r.order_month: r["count"] for r in sales.groupBy("order_month").count().collect()}
    drawn = Counter(r.order_month for r in a.collect())
    for month, n in sizes.items():
        bound = 4 * math.sqrt(n * 0.05 * 0.95) + 1
        assert abs(drawn.get(month, 0) - n * 0.05) <= bound
    population = Counter(map(tuple, sales.drop("dwh_create_date", "order_month").collect()))
    for row, k in Counter(map(tuple, a.drop("dwh_create_date", "order_month").collect())).items():
        assert k <= population[row]


def test_price_outliers_match_brute_force(spark, sf001):
    got = Counter(map(tuple, reports.price_outlier_lines(spark, sf001).collect()))
    rows = TableSet(spark, sf001).silver_sales.select(
        "sls_ord_num", F.upper(F.rtrim("sls_prd_key")).alias("p"), "sls_price"
    ).where("p IS NOT NULL AND sls_price IS NOT NULL").collect()
    by = defaultdict(list)
    for r in rows:
        by[r.p].append(r.sls_price)

    def lower_median(xs):
        xs = sorted(xs)
        return xs[math.ceil(len(xs) / 2) - 1]

    stats = {}
    for p, xs in by.items():
        m = lower_median(xs)
        stats[p] = (m, lower_median([abs(x - m) for x in xs]))
    want = Counter(
        (r.sls_ord_num, r.p, r.sls_price, stats[r.p][0], stats[r.p][1])
        for r in rows if stats[r.p][1] > 0 and abs(r.sls_price - stats[r.p][0]) > 5 * stats[r.p][1]
    )
    assert got == want and sum(want.values()) > 0


def test_odd_folder_runs_estimates(spark):
    from tests.conftest import data_root

    odd = os.path.join(data_root(), "odd")
    if os.path.isdir(odd):
        assert reports.approx_line_amount_quantiles(spark, odd).count() > 0


@pytest.mark.parametrize("max_basket,short_basket", [(2, 8), (5, 2), (1000, 2), (1000, 8)])
def test_pairs_of_short_long_and_very_large_orders_match_brute_force(spark, max_basket, short_basket):
    from itertools import combinations

    from strata.operators.analytics import product_pairs_bought_together

    # Made-up order lines: one very large order and many small ones.
    rows = [("SO-BIG", f"P{i}") for i in range(9)]
    rows += [(f"SO{o}", f"P{(o * 7 + j) % 9}") for o in range(40) for j in range(3)]
    rows += [("SO1 ", "p1 "), ("SO2", None), (None, "P1"), (None, None), ("", "P1"), (" ", "P2"), ("SO3", ""), ("SO4", "")]
    rows += [(f"MID{o}", f"P{(o + j) % 9}") for o in range(6) for j in range(4)] + [("MID1", "P1")] * 3
    df = spark.createDataFrame(rows, "sls_ord_num string, sls_prd_key string")
    pairs = product_pairs_bought_together(df, 3, max_basket=max_basket, short_basket=short_basket).collect()
    got = {(r.product_a, r.product_b): r.orders for r in pairs}
    assert len(got) == len(pairs)
    baskets = defaultdict(set)
    for o, p in rows:
        if o is not None and p is not None:
            baskets[o.strip(" ")].add(p.rstrip(" ").upper())
    support = Counter(p for items in baskets.values() for p in items)
    counts = Counter()
    for items in baskets.values():
        for a, b in combinations(sorted(i for i in items if support[i] >= 3), 2):
            counts[(a, b)] += 1
    assert got == {k: v for k, v in counts.items() if v >= 3} and got
