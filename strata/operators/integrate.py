"""Equi-joins of the warehouse: source integration, lookups and orphan checks.

String keys match ignoring case and trailing spaces (``match_key``); the
joins are plain equi-joins, so Catalyst picks broadcast or sort-merge and
adaptive execution splits skewed partitions at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import match_key
from strata.operators.numbering import broadcast_if_small


def integrate_sources(master: DataFrame, key: Column, sources: Sequence[tuple[DataFrame, Column, Sequence[str]]]) -> DataFrame:
    """Left-join each source onto the master by key. ``sources`` holds
    (frame, key expression, columns to keep). No match gives NULLs; several
    matches multiply rows."""
    out = master.withColumn("__mk", match_key(key))
    for i, (src, src_key, cols) in enumerate(sources):
        right = src.select(match_key(src_key).alias(f"__sk{i}"), *cols)
        out = out.join(right, out["__mk"] == right[f"__sk{i}"], "left").drop(f"__sk{i}")
    return out.drop("__mk")


def lookup_attributes(df: DataFrame, key: Column, lookup: DataFrame, lookup_key: Column, cols: Sequence[str],
                      max_broadcast_bytes: int = 64 * 1024 * 1024) -> DataFrame:
    """Add ``cols`` of a lookup list by key; unmatched rows stay with NULLs.
    The lookup is broadcast only when its estimated size is checked small."""
    right = broadcast_if_small(lookup.select(match_key(lookup_key).alias("__lk"), *cols), max_broadcast_bytes)
    left = df.withColumn("__mk", match_key(key))
    return left.join(right, left["__mk"] == right["__lk"], "left").drop("__mk", "__lk")


def find_orphans(child: DataFrame, child_key: Column, parent: DataFrame, parent_key: Column,
                 text_key: bool = True, null_aware: bool = False) -> DataFrame:
    """Child rows whose non-NULL key matches no parent key.

    With ``null_aware`` the answer is that of SQL ``NOT IN``: a NULL parent
    key hides every orphan, and a NULL child key is reported only against an
    empty parent. A one-row guard aggregate (two counts read back to the
    driver) decides this without a nested-loop join."""
    norm = match_key if text_key else (lambda c: c)
    left = child.withColumn("__ck", norm(child_key))
    right = parent.select(norm(parent_key).alias("__pk")).where(F.col("__pk").isNotNull())
    anti = left.where(F.col("__ck").isNotNull()).join(right, left["__ck"] == right["__pk"], "left_anti")
    if not null_aware:
        return anti.drop("__ck")
    guard = parent.agg(F.count(F.lit(1)).alias("rows"), F.count_if(norm(parent_key).isNull()).alias("nulls")).first()
    if guard["nulls"] > 0:
        return anti.where(F.lit(False)).drop("__ck")
    if guard["rows"] == 0:
        return left.drop("__ck")
    return anti.drop("__ck")


def lookup_surrogate_keys(fact: DataFrame, lookups: Sequence[tuple[Column, DataFrame, Column, str]]) -> DataFrame:
    """Swap business keys for dimension keys. ``lookups`` holds (fact key,
    dimension, dimension key, surrogate column). Each dimension is cut to
    its two join columns and broadcast when its estimated size is small; an
    unmatched fact row keeps a NULL key and several matches multiply it."""
    out = fact
    for i, (fact_key, dim, dim_key, surrogate) in enumerate(lookups):
        right = broadcast_if_small(dim.select(dim_key.alias(f"__dk{i}"), F.col(surrogate)))
        out = out.withColumn(f"__fk{i}", fact_key)
        out = out.join(right, out[f"__fk{i}"] == right[f"__dk{i}"], "left").drop(f"__fk{i}", f"__dk{i}")
    return out


def find_unreferenced(dim: DataFrame, dim_key: Column, fact: DataFrame, fact_key: Column, text_key: bool = True) -> DataFrame:
    """Dimension rows whose non-NULL key no fact row uses. The fact side, the
    large one, is reduced to its distinct keys before the anti join."""
    norm = match_key if text_key else (lambda c: c)
    used = fact.select(norm(fact_key).alias("__used")).where(F.col("__used").isNotNull()).distinct()
    return find_orphans(dim, dim_key, used, F.col("__used"), text_key=text_key)
