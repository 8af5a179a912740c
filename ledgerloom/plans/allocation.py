"""Stock promised to the order lines that still wait for dispatch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.plans.common import distinct_lines
from ledgerloom.sources.tables import Tables

WAITING = ("OPEN", "PAID")
SEQUENCE = ("order_datetime", "order_id", "line_item_id", "quantity")
LINE = ("order_id", "line_item_id", "product_id", "quantity")


def allocate_stock(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Units that each store gives to each waiting line, first come, first served.

    Lines first draw on the store of their order, then on what is left in all
    stores by ascending id.  What can't be supplied is a row without a store.

    Running sums lay demand and stock of a product on one scale; where their
    stretches overlap, the store supplies the line.  No line meets all stores.
    """
    t = Tables(spark, sf_dir)
    orders = t.purchases.filter(F.col("order_status").isin(*WAITING)).select("order_id", "order_datetime", "store_id")
    waiting = (distinct_lines(t).filter(F.col("shipment_id").isNull() & (F.col("quantity") > 0))
               .join(orders, "order_id").select(*LINE, "order_datetime", "store_id"))
    stock = t.stock_levels.groupBy("product_id", "store_id").agg(
        F.greatest(F.sum("product_inventory"), F.lit(0)).alias("stock"))

    place = ["product_id", "store_id"]
    so_far = Window.orderBy(*SEQUENCE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = (waiting.join(stock, place, "left").fillna(0, ["stock"])
           .withColumn("upto", F.sum("quantity").over(so_far.partitionBy(*place)))
           .withColumn("units", F.greatest(F.least("upto", "stock") - F.col("upto") + F.col("quantity"), F.lit(0))))
    asked = waiting.groupBy(*place).agg(F.sum("quantity").alias("asked"))
    left = (stock.join(asked, place, "left").withColumn("left", F.col("stock") - F.coalesce("asked", F.lit(0)))
            .filter("left > 0"))

    lacking = own.withColumn("lack", F.col("quantity") - F.col("units")).filter("lack > 0")
    line, store = F.struct(*LINE), F.col("store_id")
    by_store = Window.partitionBy("product_id").orderBy("store_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = (lacking.select("product_id", F.sum("lack").over(so_far.partitionBy("product_id")).alias("upto"),
                           line.alias("line"), F.lit(None).cast("long").alias("store_id"))
            .unionByName(left.select("product_id", F.sum("left").over(by_store).alias("upto"), store),
                         allowMissingColumns=True)
            .groupBy("product_id", "upto").agg(F.max("line").alias("line"), F.max("store_id").alias("store_id")))
    back = Window.partitionBy("product_id").orderBy(F.desc("upto"))
    others = ends.select(F.last("line", ignorenulls=True).over(back).alias("line"),
                         F.last("store_id", ignorenulls=True).over(back).alias("store_id"),
                         (F.col("upto") - F.lead("upto", 1, 0).over(back)).cast("long").alias("units")).filter("line IS NOT NULL")
    return (own.filter("units > 0").select(*LINE, "store_id", F.col("units").cast("long"))
            .unionByName(others.select("line.*", "store_id", "units")))


ALLOCATE_STOCK_SQL = """
WITH waiting AS (
  SELECT l.order_id, line_item_id, product_id, quantity, store_id, order_datetime
  FROM (SELECT DISTINCT * FROM order_lines) l JOIN purchases p ON l.order_id = p.order_id
  WHERE shipment_id IS NULL AND quantity > 0 AND order_status IN ('OPEN', 'PAID')),
stock AS (SELECT product_id, store_id, greatest(sum(product_inventory), 0) AS stock FROM stock_levels GROUP BY ALL),
own AS (
  SELECT w.*, sum(quantity) OVER (PARTITION BY product_id, store_id ORDER BY order_datetime, order_id, line_item_id, quantity
                                  ROWS UNBOUNDED PRECEDING) AS upto, coalesce(stock, 0) AS stock
  FROM waiting w LEFT JOIN stock USING (product_id, store_id)),
given AS (SELECT *, greatest(least(upto, stock) - upto + quantity, 0) AS units FROM own),
lacks AS (
  SELECT *, quantity - units AS lack, sum(quantity - units) OVER (
    PARTITION BY product_id ORDER BY order_datetime, order_id, line_item_id, quantity ROWS UNBOUNDED PRECEDING) AS ends
  FROM given WHERE units < quantity),
spare AS (
  SELECT product_id, s.store_id, stock - coalesce(taken, 0) AS spare,
         sum(stock - coalesce(taken, 0)) OVER (PARTITION BY product_id ORDER BY s.store_id) AS ends
  FROM stock s LEFT JOIN (SELECT product_id, store_id, sum(units) AS taken FROM given GROUP BY ALL) USING (product_id, store_id)),
total AS (SELECT product_id, sum(spare) AS total FROM spare GROUP BY product_id)
SELECT order_id, line_item_id, product_id, quantity, store_id, units::BIGINT AS units FROM given WHERE units > 0
UNION ALL
SELECT order_id, line_item_id, l.product_id, quantity, s.store_id,
       (least(l.ends, s.ends) - greatest(l.ends - lack, s.ends - spare))::BIGINT
FROM lacks l JOIN spare s ON l.product_id = s.product_id AND least(l.ends, s.ends) > greatest(l.ends - lack, s.ends - spare)
UNION ALL
SELECT order_id, line_item_id, product_id, quantity, NULL, least(lack, ends - coalesce(total, 0))::BIGINT
FROM lacks LEFT JOIN total USING (product_id) WHERE ends > coalesce(total, 0)
"""
