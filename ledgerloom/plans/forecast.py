"""Next month's demand per product and store.

A seasonal blend computed in one aggregation over monthly units: the mean of
the last three months (missing months count as zero) and, when the pair has
sold for over a year, the units of the same month a year earlier.  Each
(product, store) pair is one group of at most one row per month, so no pair
is densified over the calendar and no window spans a hot product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_index
from ledgerloom.plans.common import distinct_lines
from ledgerloom.sources.tables import Tables

SEASONAL_WEIGHT = 0.5


def monthly_units(t: Tables) -> DataFrame:
    """Units sold per product, store and month index (orders of any status)."""
    orders = t.purchases.select("order_id", "store_id",
                                month_index("order_datetime").alias("month"))
    return (distinct_lines(t).select("order_id", "product_id", "quantity")
            .join(orders, "order_id")
            .groupBy("product_id", "store_id", "month")
            .agg(F.sum("quantity").cast("long").alias("units")))


def forecast_from(units: DataFrame, last_month: int | Column) -> DataFrame:
    """Forecast for ``last_month + 1`` from monthly units up to ``last_month``.

    ``last_month`` is a month index, given as a number or as a scalar column
    (for example a scalar subquery over the units themselves).
    """
    last = F.lit(last_month) if isinstance(last_month, int) else last_month
    target = last + 1
    m = F.col("month")
    history = units.filter(m <= last)
    per_pair = history.groupBy("product_id", "store_id").agg(
        F.coalesce(F.sum(F.when(m > last - 3, F.col("units"))), F.lit(0))
        .alias("last_3_month_units"),
        F.coalesce(F.sum(F.when(m == target - 12, F.col("units"))), F.lit(0))
        .alias("same_month_last_year_units"),
        F.min(m).alias("_first"))
    recent = F.col("last_3_month_units") / 3.0
    seasonal_ok = F.col("_first") <= target - 12
    forecast = F.when(seasonal_ok, (1 - SEASONAL_WEIGHT) * recent
                      + SEASONAL_WEIGHT * F.col("same_month_last_year_units")).otherwise(recent)
    forecast_month = F.make_date(F.floor(target / 12).cast("int"),
                                 (target % 12 + 1).cast("int"), F.lit(1))
    return per_pair.select(
        "product_id", "store_id", forecast_month.alias("forecast_month"),
        forecast.cast("double").alias("forecast_units"),
        F.col("last_3_month_units").cast("long"), F.col("same_month_last_year_units").cast("long"),
        F.when(seasonal_ok, "seasonal_blend").otherwise("recent_mean").alias("method"))


def demand_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast next month's units per product and store from the whole order history.

    The last month with sales is a scalar subquery over the monthly units, so
    the lines are read once for both (with no sales there is no forecast).
    """
    units = monthly_units(Tables(spark, sf_dir))
    return forecast_from(units, units.agg(F.max("month")).scalar())
