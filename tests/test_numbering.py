"""Distributed numbering equals a single-partition window, including a hot
group holding a third of all rows and NULL keys."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.history import keep_latest, rank_versions, superseded_rows
from strata.operators.numbering import number_rows


def _rows(n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        group = 1 if i % 3 == 0 else (None if i % 97 == 0 else rng.randrange(2, 60))
        day = None if i % 89 == 0 else rng.randrange(0, 400)
        rows.append((group, day, rng.choice(["a", "b", None, "é", "Z"]), i))
    return rows


def _frame(spark):
    return spark.createDataFrame(_rows(), "g int, d int, s string, id int").withColumn(
        "dt", F.expr("date_add(DATE '2020-01-01', d)")
    )


def test_global_numbering_matches_window(spark):
    df = _frame(spark)
    order = ["dt", "s", "id"]
    got = number_rows(df, order, out="n", buckets=30).select("id", "n")
    want = df.select("id", F.row_number().over(Window.orderBy(
        F.col("dt").asc_nulls_first(), F.col("s").asc_nulls_first(), "id")).alias("n"))
    assert sorted(got.collect()) == sorted(want.collect())
    assert got.agg(F.min("n"), F.max("n"), F.count_distinct("n")).first() == (1, 3000, 3000)


def test_group_numbering_with_hot_group_matches_window(spark):
    df = _frame(spark)
    order = [("dt", True), "s", "id"]
    got = number_rows(df, order, partition_by=["g"], out="n", buckets=20)
    w = Window.partitionBy("g").orderBy(F.col("dt").desc_nulls_last(), F.col("s").asc_nulls_first(), "id")
    want = df.select("id", F.row_number().over(w).alias("n"))
    assert sorted(got.select("id", "n").collect()) == sorted(want.collect())


def test_rank_and_superseded_partition_the_input(spark):
    df = _frame(spark)
    order = [("dt", True), "s", "id"]
    ranked = rank_versions(df, ["g"], order, out="r", buckets=15)
    firsts = ranked.where("r = 1").select("id")
    rest = superseded_rows(df, ["g"], order, out="r", buckets=15).select("id")
    latest = keep_latest(df, ["g"], order).select("id")
    assert sorted(firsts.collect()) == sorted(latest.collect())
    assert sorted(firsts.union(rest).collect()) == sorted(df.select("id").collect())


def test_surrogate_keys_shift_when_an_earlier_member_arrives(spark):
    df = spark.createDataFrame([(30,), (10,), (20,)], "id int")
    assert [r.k for r in number_rows(df, ["id"], out="k").orderBy("id").collect()] == [1, 2, 3]
    df2 = df.union(spark.createDataFrame([(5,)], "id int"))
    assert [(r.id, r.k) for r in number_rows(df2, ["id"], out="k").orderBy("id").collect()] == [
        (5, 1), (10, 2), (20, 3), (30, 4)]


def test_validity_by_join_matches_window(spark):
    from strata.operators.history import derive_validity

    df = _frame(spark).withColumn("k", F.col("g").cast("string"))
    order = ["dt", "id"]
    w = Window.partitionBy("k").orderBy(F.col("dt").asc_nulls_first(), "id")
    by_window = df.withColumn("end", F.date_sub(F.lead("dt").over(w), 1))
    by_join = derive_validity(df, "k", "dt", order, out="end", buckets=20)
    assert sorted(by_window.select("id", "end").collect()) == sorted(by_join.select("id", "end").collect())


def test_thousands_of_buckets_and_many_sort_columns(spark):
    df = _frame(spark).select("*", *[(F.col("id") % m).alias(f"m{m}") for m in (2, 3, 5, 7, 11)])
    order = ["m2", "m3", "m5", "m7", "m11", "d", "s", "dt", "id"]
    got = number_rows(df, order, out="n", buckets=2000).select("id", "n")
    want = df.select("id", F.row_number().over(Window.orderBy(
        *[F.col(c).asc_nulls_first() for c in order])).alias("n"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_rows_equal_in_every_sort_column_are_all_numbered(spark):
    df = spark.range(1000).select(F.lit("same").alias("g"), F.lit(1).alias("v"))
    got = number_rows(df, ["v"], partition_by=["g"], out="n", buckets=20)
    assert sorted(r.n for r in got.collect()) == list(range(1, 1001))


def test_running_sum_over_groups(spark):
    df = _frame(spark).withColumn("w", F.col("id") % 10)
    got = number_rows(df, ["id"], partition_by=["g"], out="cum", weight="w", buckets=25)
    w = Window.partitionBy("g").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("id", F.sum("w").over(w).alias("cum"))
    assert sorted(got.select("id", "cum").collect()) == sorted(want.collect())
