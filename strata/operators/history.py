"""Version history: newest record per key, superseded records, validity intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.numbering import OrderSpec, number_rows, sort_columns


def rank_versions(df: DataFrame, keys: Sequence[str], order: Sequence[OrderSpec], out: str = "record_rank",
                  **kw) -> DataFrame:
    """Number each key's records 1, 2, ... in ``order`` (NULL keys form one
    group). Spread over range buckets, so one hot key does not land in one task."""
    return number_rows(df, order, partition_by=keys, out=out, **kw).withColumn(out, F.col(out).cast("int"))


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[OrderSpec]) -> DataFrame:
    """One whole row per key, the first in ``order``. The ``= 1`` filter on
    ``row_number`` lets Spark cut each key to one row before the shuffle
    (a partial group limit), so a hot key costs one row per map task."""
    w = Window.partitionBy(*keys).orderBy(*sort_columns(order))
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def superseded_rows(df: DataFrame, keys: Sequence[str], order: Sequence[OrderSpec], out: str = "record_rank",
                    **kw) -> DataFrame:
    """Rows ranked after the first of their key."""
    return rank_versions(df, keys, order, out=out, **kw).where(F.col(out) > 1)


def derive_validity(df: DataFrame, group: str, start: str, order: Sequence[OrderSpec], out: str = "valid_to",
                    **numbering) -> DataFrame:
    """Type-2 end dates: each version ends the day before the next version of
    its group starts; the last stays open (NULL). ``group`` is a column
    holding the grouping key, ``order`` the full ordering within it.

    Each version is numbered within its group (skew-safe ``number_rows``) and
    joined to the version numbered one higher: the join is keyed by (group,
    position), so even a group holding a large share of all versions is
    spread over tasks."""
    numbered = number_rows(df, order, partition_by=[group], out="__pos", **numbering)
    nxt = numbered.select(
        F.col(group).alias("__g"), (F.col("__pos") - 1).alias("__prev"), F.col(start).cast("date").alias("__next_start")
    )
    cond = numbered[group].eqNullSafe(nxt["__g"]) & (numbered["__pos"] == nxt["__prev"])
    joined = numbered.join(nxt, cond, "left")
    return joined.withColumn(out, F.date_sub(F.col("__next_start"), 1)).drop("__pos", "__g", "__prev", "__next_start")


def current_versions(df: DataFrame, end_col: str) -> DataFrame:
    """Versions still open: their end date is NULL."""
    return df.where(F.col(end_col).isNull())
