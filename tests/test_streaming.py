"""Streaming ingest and daily totals: a stop and restart gives the same
result as one uninterrupted run, and late lines count in their own day."""

import datetime as dt
import os

from strata.session import new_run_dir
from strata.streaming import daily_sales, ingest
from tests.compare import rows_multiset

SALES_HEADER = "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price"

# Made-up delivered files for the test: good lines, a late line, a
# malformed line and a customer file.
FILES = [
    ("sales_details_1.csv", dt.datetime(2026, 1, 5), [
        SALES_HEADER, "SO1,PT-1,10,20251201,20251203,20251210,20,2,10", "SO2,PT-2,11,20251202,20251204,20251212,5,1,5",
    ]),
    ("cust_info_1.csv", dt.datetime(2026, 1, 6), [
        "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date",
        "10,CU10, Ann ,Lee,S,F,2025-12-01", "11,CU11,Bo,Ng,M,M,not-a-date",
    ]),
    ("sales_details_2.csv", dt.datetime(2026, 1, 7), [
        SALES_HEADER, "SO3,PT-1,10,20251201,20251205,20251211,30,3,10", "SO4,PT-3,12,20190105,20190106,20190110,7,1,7\r",
        "SO5,PT-1,10,oops,20251205,20251211,30,3,10", "SO3,PT-1,10,20251201,20251205,20251211,30,3,10",
    ]),
]


def _land(spark, landing, files):
    for name, at, lines in files:
        rows = [(name, at, i + 1, line) for i, line in enumerate(lines)]
        target = os.path.join(landing, f"file={name}")
        spark.createDataFrame(rows, ingest.LINE_SCHEMA).coalesce(1).write.parquet(target)
        for root, _, names in os.walk(target):
            for n in names:
                os.utime(os.path.join(root, n), (at.timestamp(), at.timestamp()))


def _run_ingest(spark, phases):
    root = new_run_dir(spark, "t-stream")
    landing, store, ckpt = (os.path.join(root, p) for p in ("landing", "store", "ckpt"))
    for files in phases:
        _land(spark, landing, files)
        ingest.start_feed_ingest(spark, landing, store, ckpt).awaitTermination()
    return store


def test_ingest_restart_equals_single_run(spark):
    one = _run_ingest(spark, [FILES])
    two = _run_ingest(spark, [FILES[:1], FILES[1:]])
    s1 = {r.table_name: tuple(r) for r in ingest.ingest_summary(spark, one).collect()}
    s2 = {r.table_name: tuple(r) for r in ingest.ingest_summary(spark, two).collect()}
    assert s1 == s2
    assert s1["crm_sales_details"] == ("crm_sales_details", 2, 5, 1)
    assert s1["crm_cust_info"] == ("crm_cust_info", 1, 1, 1)
    for table in ("crm_sales_details", "crm_cust_info"):
        a = ingest.stored_rows(spark, one, table).drop("batch_id").collect()
        b = ingest.stored_rows(spark, two, table).drop("batch_id").collect()
        assert rows_multiset(a) == rows_multiset(b)


def test_ingest_replayed_batch_is_not_stored_twice(spark):
    root = new_run_dir(spark, "t-stream")
    batch = spark.createDataFrame([(n, at, i + 1, line) for n, at, lines in FILES for i, line in enumerate(lines)],
                                  ingest.LINE_SCHEMA)
    ingest.ingest_batch(batch, 0, root)
    ingest.ingest_batch(batch, 0, root)
    assert ingest.stored_rows(spark, root, "crm_sales_details").count() == 5


def test_daily_totals_count_late_lines_in_their_day(spark):
    results = []
    for phases in ([FILES], [FILES[:1], FILES[1:2], FILES[2:]]):
        root = new_run_dir(spark, "t-daily")
        landing, table, ckpt = (os.path.join(root, p) for p in ("landing", "totals", "ckpt"))
        for files in phases:
            _land(spark, landing, files)
            daily_sales.start_daily_sales(spark, landing, table, ckpt).awaitTermination()
        results.append({r.order_date: (r.lines, r.quantity, r.revenue) for r in daily_sales.stored_totals(spark, table).collect()})
    assert results[0] == results[1] == {
        dt.date(2025, 12, 1): (3, 8, 80),
        dt.date(2025, 12, 2): (1, 1, 5),
        dt.date(2019, 1, 5): (1, 1, 7),
    }


def test_many_small_files_make_few_batches(spark):
    root = new_run_dir(spark, "t-batches")
    landing, store, totals = (os.path.join(root, p) for p in ("landing", "store", "totals"))
    at = dt.datetime(2026, 1, 5)
    rows = [(f"sales_details_{i}.csv", at, n, line, i) for i in range(12)
            for n, line in ((1, SALES_HEADER), (2, f"SO{i},PT-1,10,20251201,20251203,20251210,20,2,10"))]  # made up for the test
    lines = spark.createDataFrame(rows, f"{ingest.LINE_SCHEMA}, file int")
    lines.repartition("file").write.partitionBy("file").parquet(landing)
    for start, target in ((ingest.start_feed_ingest, store), (daily_sales.start_daily_sales, totals)):
        query = start(spark, landing, target, f"{target}-progress")
        query.awaitTermination()
        assert [p["numInputRows"] > 0 for p in query.recentProgress].count(True) == 1
    assert ingest.stored_rows(spark, store, "crm_sales_details").count() == 12
    assert [r.lines for r in daily_sales.stored_totals(spark, totals).collect()] == [12]
