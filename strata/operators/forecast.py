"""Monthly demand forecast per product category.

Model per category: a least-squares linear trend over the month index,
times a seasonal index per calendar month (observed units over trend units
in that calendar month). The trend is fitted in closed form from five sums
(n, sum x, sum y, sum xy, sum x^2), so fitting is one aggregate per
category, and forecasting projects the trend ``horizon`` months past the
category's last month. The whole history counts; months without sales
between a category's first and last count as zero units. Callers leave out
rows whose dates cannot be right.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import month_start
from strata.sources.sinks import stage_table


def plausible_order_date(until: Column) -> Column:
    """Whether an order date is confirmed: at most a year before the line was
    due (or shipped, where no due date is known), and not after ``until``."""
    return F.col("sls_order_dt").between(F.add_months(F.coalesce("sls_due_dt", "sls_ship_dt"), -12), until)


def monthly_units(rows: DataFrame, group: str, date_col: str, qty_col: str) -> DataFrame:
    """Units per (group, month) without gaps from each group's first month to
    its last. Staged, since the fit reads it several times."""
    monthly = stage_table(rows.where(F.col(date_col).isNotNull()).groupBy(
        group, month_start(date_col).alias("month")
    ).agg(F.coalesce(F.sum(F.col(qty_col).cast("long")), F.lit(0)).alias("units")), "monthly-units")
    span = monthly.groupBy(group).agg(F.min("month").alias("first"), F.max("month").alias("last"))
    grid = span.select(
        group, "first", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    return (
        grid.join(monthly, [group, "month"], "left")
        .select(
            group, "month", F.coalesce("units", F.lit(0)).cast("double").alias("units"),
            F.months_between("month", "first").cast("int").alias("t"),
        )
    )


def fit_trend(series: DataFrame, group: str) -> DataFrame:
    """Per group: intercept a, slope b, last month index and last month."""
    sums = series.groupBy(group).agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum("t").cast("double").alias("sx"),
        F.sum("units").alias("sy"),
        F.sum(F.col("t") * F.col("units")).alias("sxy"),
        F.sum(F.col("t") * F.col("t")).cast("double").alias("sxx"),
        F.max("t").alias("t_last"),
        F.max("month").alias("last_month"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    return sums.select(
        group, "t_last", "last_month",
        slope.alias("b"),
    ).join(sums.select(group, "n", "sx", "sy"), group).select(
        group, "t_last", "last_month", "b", ((F.col("sy") - F.col("b") * F.col("sx")) / F.col("n")).alias("a")
    )


def seasonal_index(series: DataFrame, trend: DataFrame, group: str) -> DataFrame:
    """Per (group, calendar month): observed over fitted units (1 when undefined)."""
    fitted = series.join(trend, group).withColumn("fit", F.greatest(F.col("a") + F.col("b") * F.col("t"), F.lit(0.0)))
    idx = fitted.groupBy(group, F.month("month").alias("cal_month")).agg(
        F.sum("units").alias("obs"), F.sum("fit").alias("fit")
    )
    return idx.select(group, "cal_month", F.when(F.col("fit") > 0, F.col("obs") / F.col("fit")).otherwise(1.0).alias("season"))


def forecast_units(rows: DataFrame, group: str, date_col: str, qty_col: str, horizon: int = 6) -> DataFrame:
    """(group, forecast_month, months_ahead, units_forecast) for the next ``horizon`` months."""
    series = monthly_units(rows, group, date_col, qty_col)
    trend = fit_trend(series, group)
    season = seasonal_index(series, trend, group)
    ahead = trend.select(
        group, "t_last", "last_month", "a", "b", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("months_ahead")
    ).withColumn("forecast_month", F.add_months("last_month", F.col("months_ahead")))
    out = ahead.join(season, (ahead[group].eqNullSafe(season[group])) & (F.month(ahead["forecast_month"]) == season["cal_month"]), "left")
    level = F.greatest(F.col("a") + F.col("b") * (F.col("t_last") + F.col("months_ahead")), F.lit(0.0))
    return out.select(
        ahead[group].alias(group), "forecast_month", "months_ahead",
        (level * F.coalesce(F.col("season"), F.lit(1.0))).alias("units_forecast"),
    )
