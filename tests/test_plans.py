"""Physical plans keep the properties the warehouse relies on at scale."""

import pytest

from strata.plans import checks, reports, warehouse
from strata.plans.tableset import TableSet
from strata.schemas import GOLD_SCHEMAS, SILVER_SCHEMAS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [
    lambda *a: TableSet(*a).silver_sales, lambda *a: TableSet(*a).dim_customers, lambda *a: TableSet(*a).fact_sales,
    reports.customer_rfm,
    reports.product_pairs_bought_together, reports.price_outlier_lines, checks.check_sales_int_dates,
])
def test_no_python_udfs(spark, sf0001, fn):
    plan = _plan(fn(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_cleaning_sales_needs_no_shuffle(spark, sf0001):
    plan = _plan(TableSet(spark, sf0001).silver_sales)
    assert "Exchange" not in plan


def test_fact_broadcasts_small_dimensions(spark, sf0001):
    plan = _plan(TableSet(spark, sf0001).fact_sales)
    # Both dimensions, and the small table of key offsets that each is numbered with.
    assert plan.count("BroadcastHashJoin") == 4
    assert "SortMergeJoin" not in plan


def test_scan_prunes_columns(spark, sf0001):
    df = checks.check_product_cost(spark, sf0001)
    plan = _plan(df)
    assert "prd_nm" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_dedup_limits_each_key_before_the_shuffle(spark, sf0001):
    plan = _plan(TableSet(spark, sf0001).silver_customers)
    assert plan.count("WindowGroupLimit") >= 1


def test_filters_reach_the_scan(spark, sf0001):
    plan = _plan(checks.customers_missing_marital_status(spark, sf0001))
    assert "PushedFilters: [IsNull(cst_marital_status)]" in plan


def test_short_orders_are_paired_without_a_join(spark):
    from strata.operators.analytics import product_pairs_bought_together

    lines = spark.range(600).selectExpr("concat('SO', id div 3) AS sls_ord_num", "concat('P', id % 3) AS sls_prd_key")
    pairs = product_pairs_bought_together(lines)
    assert {tuple(r) for r in pairs.collect()} == {("P0", "P1", 200), ("P0", "P2", 200), ("P1", "P2", 200)}
    ran = _plan(pairs).split("== Initial Plan ==")[0]
    assert "== Final Plan ==" in ran and "Join" not in ran


@pytest.fixture
def no_broadcast(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_country_gender_totals_neither_sort_nor_repeat_fact_rows(spark, no_broadcast):
    from strata.operators.analytics import sales_by_country_gender

    fact = spark.range(9).selectExpr("id % 3 AS customer_key", "string(id) AS order_number", "int(id) AS sales_amount")
    customers = spark.range(3).selectExpr("id AS customer_key", "'France' AS country", "'Male' AS gender")
    plan = _plan(sales_by_country_gender(fact, customers))
    assert "Expand" not in plan and plan.count("ShuffledHashJoin") == 2


def test_order_lines_meet_product_versions_without_a_sort(spark, no_broadcast):
    from strata.operators.analytics import sales_with_version_at_order

    sales = spark.sql("""SELECT * FROM VALUES
        ('A', 'p1 ', DATE'2020-01-05', 2, 30), ('A', 'p1 ', DATE'2020-01-05', 2, 30), ('B', 'P1', DATE'2020-02-01', 1, 9),
        ('C', 'P1', NULL, 1, 9), ('D', NULL, DATE'2020-02-01', 1, 9), ('E', 'P2', DATE'2020-02-01', NULL, 9)
        AS t(sls_ord_num, sls_prd_key, sls_order_dt, sls_quantity, sls_sales)""")
    products = spark.sql("""SELECT * FROM VALUES
        (1L, 'C1', 'P1', 10, DATE'2020-01-01', DATE'2020-01-31'), (2L, 'C1', 'P1', 4, DATE'2020-02-01', NULL),
        (3L, 'C1', 'P1', 5, DATE'2020-02-01', NULL), (4L, 'C2', 'P2', 1, DATE'2020-01-01', NULL), (5L, 'C3', NULL, 1, NULL, NULL)
        AS t(prd_id, cat_id, prd_key, prd_cost, prd_start_dt, prd_end_dt)""")
    lines = sales_with_version_at_order(sales, products)
    plan = _plan(lines)
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
    got = sorted((r.order_number, r.product_id or 0, r.margin) for r in lines.collect())
    assert got == [("A", 1, 10), ("A", 1, 10), ("B", 2, 5), ("B", 3, 4), ("C", 0, None), ("D", 0, None), ("E", 4, None)]


def _read_only_queries():
    from strata.plans import insights

    # The warehouse queries return stored tables; what matters is how their rows are made.
    out = [(f"tables.{t}", lambda spark, folder, t=t: getattr(TableSet(spark, folder), t)) for t in SILVER_SCHEMAS | GOLD_SCHEMAS]
    out.append(("warehouse.product_version_history", warehouse.product_version_history))
    for module in (checks, reports, insights):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                out.append((f"{module.__name__.rsplit('.', 1)[1]}.{name}", fn))
    return out


@pytest.mark.parametrize("name,fn", _read_only_queries(), ids=[n for n, _ in _read_only_queries()])
def test_no_nested_loop_or_python_evaluation(spark, sf0001, name, fn):
    plan = _plan(fn(spark, sf0001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, (name, bad)
