"""Customer behaviour segments from recency, frequency and spend.

Each measure is scored 1-4 by its quartile over all customers (4 = best:
most recent, most orders, most revenue). Quartile bounds come from one
mergeable quantile-sketch aggregate; the handful of bounds is read back
and applied as literals, so scoring is a plain projection.

Segments, checked in this order:

* ``champions``   - recent, frequent and high-spending (all scores >= 3);
* ``loyal``       - frequent buyers (frequency >= 3);
* ``promising``   - recent but not yet frequent (recency >= 3);
* ``at_risk``     - lapsed buyers who spent well (recency <= 2, spend >= 3);
* ``hibernating`` - everyone else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEGMENT_ORDER = ["champions", "loyal", "promising", "at_risk", "hibernating"]


def _score(c: Column, bounds: list, higher_is_better: bool) -> Column:
    if bounds is None:
        return F.lit(1)
    q1, q2, q3 = bounds
    if higher_is_better:
        return F.when(c.isNull(), 1).when(c > q3, 4).when(c > q2, 3).when(c > q1, 2).otherwise(1)
    return F.when(c.isNull(), 1).when(c <= q1, 4).when(c <= q2, 3).when(c <= q3, 2).otherwise(1)


def customer_segments(rfm: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``rfm`` has customer_key, recency_days, orders, revenue. A customer
    without a dated order scores 1 on recency."""
    rows = rfm.select(
        "customer_key",
        "recency_days",
        "orders",
        F.coalesce(F.col("revenue"), F.lit(0)).alias("revenue"),
    )
    probs = [0.25, 0.5, 0.75]
    bounds = rows.agg(
        F.percentile_approx("recency_days", probs, accuracy).alias("r"),
        F.percentile_approx("orders", probs, accuracy).alias("f"),
        F.percentile_approx("revenue", probs, accuracy).alias("m"),
    ).first()
    scored = rows.select(
        "*",
        _score(F.col("recency_days"), bounds["r"], higher_is_better=False).alias("r_score"),
        _score(F.col("orders"), bounds["f"], higher_is_better=True).alias("f_score"),
        _score(F.col("revenue"), bounds["m"], higher_is_better=True).alias("m_score"),
    )
    segment = (
        F.when((F.col("r_score") >= 3) & (F.col("f_score") >= 3) & (F.col("m_score") >= 3), "champions")
        .when(F.col("f_score") >= 3, "loyal")
        .when(F.col("r_score") >= 3, "promising")
        .when(F.col("m_score") >= 3, "at_risk")
        .otherwise("hibernating")
    )
    return scored.withColumn("segment", segment)
