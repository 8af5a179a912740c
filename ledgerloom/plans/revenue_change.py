"""Why a store's revenue differs from that of the same month a year earlier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import order_date
from ledgerloom.functions.money import SUM_TYPE, line_amount
from ledgerloom.plans.common import distinct_lines
from ledgerloom.sources.tables import Tables


def explain_revenue_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each store's change of revenue on the year, split into volume, prices and range.

    A product sold in both months changes the revenue by its units at the earlier
    average price (volume) and by what its units now cost more or less than that
    (price).  Products sold in one of the months only, or without a positive number
    of units in both, count whole as a change of range.  Only months with lines in
    both years are compared.

    Every month's sum is dealt to its own month and to the one a year later, where
    the two meet in one aggregation instead of a join of the sales with themselves.
    """
    t = Tables(spark, sf_dir)
    orders = t.purchases.select("order_id", "store_id", F.trunc(order_date(), "month").alias("order_month"))
    sold = (distinct_lines(t).join(orders, "order_id").groupBy("store_id", "order_month", "product_id")
            .agg(F.sum(line_amount()).cast(SUM_TYPE).alias("revenue"), F.sum("quantity").alias("units")))
    dealt = sold.withColumn("later", F.explode(F.array(F.lit(False), F.lit(True)))).withColumn(
        "order_month", F.when(F.col("later"), F.add_months("order_month", 12)).otherwise(F.col("order_month")))

    def of(later: bool, column: str):
        return F.sum(F.when(F.col("later") == later, F.col(column)))

    products = dealt.groupBy("store_id", "order_month", "product_id").agg(
        of(False, "revenue").alias("revenue"), of(True, "revenue").alias("revenue_before"),
        of(False, "units").alias("units"), of(True, "units").alias("units_before"))
    now, before = (F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in ("revenue", "revenue_before"))
    goes_on = F.coalesce((F.col("units") > 0) & (F.col("units_before") > 0), F.lit(False))
    at_old_price = F.col("units") * before / F.col("units_before")

    def effect(condition, value, name: str):
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0.0)).alias(name)

    return (products.groupBy("store_id", "order_month").agg(
        F.sum("revenue").cast(SUM_TYPE).alias("revenue"), F.sum("revenue_before").cast(SUM_TYPE).alias("revenue_before"),
        effect(goes_on, at_old_price - before, "volume_effect"), effect(goes_on, now - at_old_price, "price_effect"),
        effect(~goes_on, now - before, "range_effect"))
        .filter(F.col("revenue").isNotNull() & F.col("revenue_before").isNotNull()))


EXPLAIN_REVENUE_CHANGE_SQL = """
WITH sold AS (
  SELECT store_id, CAST(date_trunc('month', order_datetime) AS DATE) AS order_month, product_id,
         sum(quantity * unit_price) AS revenue, sum(quantity) AS units
  FROM (SELECT DISTINCT * FROM order_lines) JOIN purchases USING (order_id) GROUP BY ALL),
pairs AS (
  SELECT coalesce(n.store_id, b.store_id) AS store_id,
         coalesce(n.order_month, CAST(b.order_month + INTERVAL 1 YEAR AS DATE)) AS order_month,
         n.revenue AS now, b.revenue AS before, coalesce(n.revenue, 0)::DOUBLE AS r1, coalesce(b.revenue, 0)::DOUBLE AS r0,
         n.units AS u1, b.units AS u0, coalesce(n.units > 0 AND b.units > 0, false) AS goes_on
  FROM sold n FULL JOIN sold b ON n.store_id = b.store_id AND n.product_id = b.product_id
   AND n.order_month = CAST(b.order_month + INTERVAL 1 YEAR AS DATE))
SELECT store_id, order_month, sum(now)::DECIMAL(38,2) AS revenue, sum(before)::DECIMAL(38,2) AS revenue_before,
       coalesce(sum((u1 - u0) * r0 / u0) FILTER (goes_on), 0) AS volume_effect,
       coalesce(sum(r1 - u1 * r0 / u0) FILTER (goes_on), 0) AS price_effect,
       coalesce(sum(r1 - r0) FILTER (NOT goes_on), 0) AS range_effect
FROM pairs GROUP BY store_id, order_month HAVING count(now) > 0 AND count(before) > 0
"""
