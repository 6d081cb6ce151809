"""How likely each customer is to order again soon.

Customers order at a steady rate of their own, and rates differ between
customers by a gamma distribution, whose two parameters follow from the mean
and variance of the order counts. A customer's score is the chance of an order
in the coming days, given how many there were so far. One order fewer or more moves
a score less when the counts say that customers hardly differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import match_key
from strata.sources.sinks import stage_table


def repeat_purchase_scores(customers: DataFrame, sales: DataFrame, cutoff: Column, days: int = 90) -> DataFrame:
    """``customer_id`` and ``score``, the probability of an order in the
    ``days`` from ``cutoff``, for every customer who ordered before it. Later
    sales and those without an order date are not used."""
    history = sales.where(F.col("sls_order_dt") < cutoff).groupBy(F.col("sls_cust_id").alias("customer_id")).agg(
        F.count_distinct(match_key("sls_ord_num")).alias("orders"),
        F.sum(F.date_diff(cutoff, "sls_order_dt")).alias("age"),
        F.count(F.lit(1)).alias("lines"),
    )
    known = customers.select(F.col("cst_id").alias("customer_id"))
    counts = stage_table(history.join(known, "customer_id", "left_semi"), "order-counts")
    total = counts.agg(F.count(F.lit(1)).alias("n"), F.sum("orders").alias("orders"), F.sum(F.col("orders") * F.col("orders")).alias("squares"),
                       F.sum("age").alias("age"), F.sum("lines").alias("lines")).first()
    if not total["orders"]:
        return counts.select("customer_id", F.lit(0.0).alias("score"))
    mean = total["orders"] / total["n"]
    # With steady sales, order lines are on average half as old as the history is long. A few stray dates hardly matter.
    observed = 2 * total["age"] / total["lines"]
    spread = max(total["squares"] / total["n"] - mean * mean - mean, 0.01 * mean)
    shape = mean * mean / spread
    scale = observed * shape / mean
    none = F.pow(F.lit((scale + observed) / (scale + observed + days)), F.col("orders") + shape)
    return counts.select("customer_id", (1 - none).alias("score"))
