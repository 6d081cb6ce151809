"""Connected components of a graph given as a table of links.

Links are rewired in alternating star steps: each node hands its larger
neighbours, then its smaller ones, to the smallest node it knows. Every
component shrinks to a star around its smallest node within a few rounds, about the
logarithm of its longest path. A node with very many links is spread over
tasks like any skewed join key. Each round is staged, so lost executors
re-read files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.sinks import stage_table


def _handed_on(links: DataFrame, larger: bool) -> DataFrame:
    """Link each neighbour of a node to the smallest of the node and its
    neighbours. ``larger`` looks at all neighbours and hands on the larger
    ones; otherwise only smaller neighbours count."""
    near = links.union(links.select("b", "a")) if larger else links
    least = near.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m")).withColumn("m", F.least("n", "m"))
    known = near.join(least, F.col("a") == F.col("n"))
    moved = known.where("b > a").select("b", "m") if larger else known.select("b", "m").union(
        least.select("n", "m"))
    return moved.toDF("a", "b").where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``links`` has two columns of ids of one type. Returns ``id`` and
    ``component``, the smallest id it is linked with, for every linked id other
    than that smallest one. Links to NULL or to itself are ignored."""
    a, b = links.columns
    edges = stage_table(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(),
        "links")
    seen = None
    while True:
        mark = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        seen = mark
        edges = stage_table(_handed_on(_handed_on(edges, True), False), "links")
