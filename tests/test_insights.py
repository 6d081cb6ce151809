"""Identity clusters equal a plain union-find; segments cover every customer
once; the demand forecast beats a flat forecast on held-out months."""

import datetime as dt
import os
from collections import defaultdict

from pyspark.sql import functions as F

from strata.operators.forecast import forecast_units, plausible_order_date
from strata.operators.identity import connected_components, identity_clusters
from strata.operators.repeat_purchase import repeat_purchase_scores as score_repeat_purchases
from strata.plans import insights
from strata.plans.tableset import TableSet


def test_connected_components_match_union_find(spark):
    edges = [(1, 2), (2, 3), (4, 5), (6, 6), (7, 8), (8, 9), (9, 7), (10, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(set)
    for n in parent:
        members[find(n)].add(n)
    want = {n: min(group) for group in members.values() for n in group}
    assert got == want


def test_identity_clusters_link_key_spellings(spark):
    # Made-up customer records with differing key spellings, for the test.
    crm = spark.createDataFrame(
        [(1, "CU0001"), (1, "cu0001 "), (2, "CU0002"), (3, "CU0003"), (None, "CU0003")],
        "cst_id bigint, cst_key string",
    )
    demo = spark.createDataFrame([("NASCU0001",), ("nascu0002",), ("CU0009",)], "cid string")
    loc = spark.createDataFrame([("CU-0001",), ("CU-00-03",), ("CU-0008",)], "cid string")
    rows = identity_clusters(crm, demo, loc).collect()
    ident = defaultdict(set)
    for r in rows:
        ident[r.identity_id].add((r.source, r.source_key))
    groups = sorted(sorted(g) for g in ident.values())
    assert sorted(["crm_cust_info", "erp_cust_az12", "erp_loc_a101"]) == sorted({s for s, _ in next(
        g for g in groups if ("crm_cust_info", "CU0001") in g)})
    assert any(("crm_cust_info", "CU0003") in g and ("erp_loc_a101", "CU-00-03") in g for g in groups)
    assert any(g == [("erp_cust_az12", "CU0009")] for g in groups)
    assert len(rows) == 11


def test_identity_clusters_cover_every_record(spark, sf0001):
    out = insights.customer_identity_clusters(spark, sf0001)
    ts = TableSet(spark, sf0001)
    assert out.count() == sum(ts.raw(t).count() for t in ("crm_cust_info", "erp_cust_az12", "erp_loc_a101"))
    ids = out.where("source = 'crm_cust_info' AND cst_id IS NOT NULL").groupBy("cst_id").agg(
        F.count_distinct("identity_id").alias("n"))
    assert ids.where("n > 1").count() == 0


def test_segments_cover_each_customer_once(spark, sf0001):
    seg = insights.customer_segments(spark, sf0001)
    assert seg.count() == seg.select("customer_key").distinct().count() > 0
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= {
        "champions", "loyal", "promising", "at_risk", "hibernating"}
    champions = seg.where("segment = 'champions'").agg(F.min("r_score"), F.min("f_score"), F.min("m_score")).first()
    assert all(v is None or v >= 3 for v in champions)


def test_forecast_beats_flat_forecast_on_held_out_months(spark, sf001):
    ts = TableSet(spark, sf001)
    sales = ts.silver_sales.where(plausible_order_date(F.lit("2025-12-31").cast("date"))).withColumn("g", F.lit("all"))
    cutoff = dt.date(2025, 7, 1)
    train = sales.where(F.col("sls_order_dt") < F.lit(cutoff))
    fc = {r.forecast_month: r.units_forecast for r in forecast_units(train, "g", "sls_order_dt", "sls_quantity", 6).collect()}
    actual = {r.m: r.u for r in sales.where(F.col("sls_order_dt") >= F.lit(cutoff)).groupBy(
        F.trunc("sls_order_dt", "month").alias("m")).agg(F.sum("sls_quantity").alias("u")).collect()}
    history = train.groupBy(F.trunc("sls_order_dt", "month").alias("m")).agg(F.sum("sls_quantity").alias("u")).collect()
    flat = sum(r.u for r in history) / len(history)
    months = sorted(set(fc) & set(actual))
    assert len(months) == 6
    model_err = sum(abs(fc[m] - actual[m]) for m in months)
    flat_err = sum(abs(flat - actual[m]) for m in months)
    assert model_err < flat_err


def test_forecast_query_shape(spark, sf0001):
    out = insights.monthly_demand_forecast(spark, sf0001)
    rows = out.collect()
    assert rows and all(r.units_forecast >= 0 for r in rows)
    per = defaultdict(int)
    for r in rows:
        per[r.category] += 1
    assert set(per.values()) == {6}
    assert os.path.isdir(sf0001)


def test_repeat_purchase_scores_rank_and_calibrate(spark, sf001):
    cutoff = F.lit("2025-10-01").cast("date")
    sales = TableSet(spark, sf001).silver_sales.where("sls_order_dt is not null")
    bought = sales.groupBy(F.col("sls_cust_id").alias("customer_id")).agg(
        F.count_distinct(F.when(F.col("sls_order_dt") < cutoff, F.upper(F.rtrim("sls_ord_num")))).alias("orders"),
        F.max((F.col("sls_order_dt") >= cutoff) & (F.col("sls_order_dt") < F.date_add(cutoff, 90))).alias("again"))
    rows = insights.repeat_purchase_scores(spark, sf001).join(bought, "customer_id").collect()
    yes, no = [r for r in rows if r.again], [r for r in rows if not r.again]

    def ranking(value):
        return sum((value(a) > value(b)) + (value(a) == value(b)) / 2 for a in yes for b in no) / (len(yes) * len(no))

    assert ranking(lambda r: r.score) >= ranking(lambda r: r.orders) - 0.01
    assert abs(sum(r.score for r in rows) / len(rows) - len(yes) / len(rows)) < 0.05


def test_repeat_purchase_scores_use_the_past_only(spark, sf0001):
    ts = TableSet(spark, sf0001)
    cutoff = F.lit("2025-10-01").cast("date")
    whole = score_repeat_purchases(ts.silver_customers, ts.silver_sales, cutoff)
    past = score_repeat_purchases(ts.silver_customers, ts.silver_sales.where(F.col("sls_order_dt") < cutoff), cutoff)
    assert sorted(whole.collect()) == sorted(past.collect())
    assert score_repeat_purchases(ts.silver_customers, ts.silver_sales.limit(0), cutoff).count() == 0
