"""What happens after the order: shipments, stock moves between stores, and baskets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import order_date
from ledgerloom.plans.common import distinct_lines, left_join_known
from ledgerloom.sources.tables import Tables

# The way of a shipment, least advanced first.
SHIPMENT_STEPS = ("CREATED", "SHIPPED", "IN-TRANSIT", "DELIVERED")


# ------------------------------------------------------ track_order_fulfilment

def track_order_fulfilment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every order with its delivered and waiting lines, the status of its slowest shipment
    and whether the order's own status contradicts it.

    A line waits if it has no shipment or one that is unknown.  A complete order
    contradicts any shipment still under way, a shipped one a shipment that is
    only created.
    """
    t = Tables(spark, sf_dir)
    steps = F.array(*map(F.lit, SHIPMENT_STEPS))
    step = F.array_position(steps, F.col("shipment_status"))
    shipments = t.deliveries.select("shipment_id", F.lit(True).alias("known"), F.nullif(step, F.lit(0)).alias("step"))
    per_order = (left_join_known(distinct_lines(t).select("order_id", "shipment_id"), shipments, "shipment_id")
                 .groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"),
                                          F.count_if(F.col("step") == len(SHIPMENT_STEPS)).alias("delivered_lines"),
                                          F.count_if(F.col("known").isNull()).alias("waiting_lines"),
                                          F.min("step").cast("int").alias("step")))
    status, slowest = F.col("order_status"), F.col("step")
    contradiction = (((status == "COMPLETE") & (slowest < len(SHIPMENT_STEPS))) | ((status == "SHIPPED") & (slowest == 1)))
    return (t.purchases.select("order_id", "order_status").join(per_order, "order_id", "left")
            .select("order_id", "order_status",
                    *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("lines", "delivered_lines", "waiting_lines")),
                    F.get(steps, slowest - 1).alias("slowest_status"),
                    F.coalesce(contradiction, F.lit(False)).alias("contradiction")))


TRACK_ORDER_FULFILMENT_SQL = """
WITH steps(step, shipment_status) AS (
  VALUES (1, 'CREATED'), (2, 'SHIPPED'), (3, 'IN-TRANSIT'), (4, 'DELIVERED')),
per_order AS (
  SELECT l.order_id, count(*) AS lines, count(*) FILTER (d.shipment_status = 'DELIVERED') AS delivered_lines,
         count(*) FILTER (d.shipment_id IS NULL) AS waiting_lines, min(s.step) AS step
  FROM (SELECT DISTINCT * FROM order_lines) l LEFT JOIN deliveries d ON l.shipment_id = d.shipment_id
  LEFT JOIN steps s ON d.shipment_status = s.shipment_status GROUP BY l.order_id)
SELECT p.order_id, p.order_status, coalesce(lines, 0), coalesce(delivered_lines, 0), coalesce(waiting_lines, 0),
       s.shipment_status AS slowest_status,
       coalesce((p.order_status = 'COMPLETE' AND o.step < 4) OR (p.order_status = 'SHIPPED' AND o.step = 1), false)
FROM purchases p LEFT JOIN per_order o USING (order_id) LEFT JOIN steps s USING (step)
"""


# ------------------------------------------------------------- rebalance_stock

def rebalance_stock(spark: SparkSession, sf_dir: str, days: int = 30) -> DataFrame:
    """Units of each product to move between stores, from stock above the sales of the last
    ``days`` days to stores that sold more than they hold, both in order of store id.

    Surplus and shortage of a product are laid side by side on one line of units.
    Every border of either side cuts the line; each cut piece is one move.
    """
    t = Tables(spark, sf_dir)
    latest = t.purchases.agg(F.max(order_date())).first()[0] or dt.date.max
    recent = t.purchases.filter(F.col("order_datetime") >= F.lit(latest - dt.timedelta(days - 1)))
    demand = (distinct_lines(t).join(recent.select("order_id", "store_id"), "order_id")
              .groupBy("product_id", "store_id").agg(F.sum("quantity").alias("demand")))
    stock = t.stock_levels.groupBy("product_id", "store_id").agg(F.sum("product_inventory").alias("stock"))
    at_least_0 = {c: F.greatest(F.coalesce(c, F.lit(0)), F.lit(0)) for c in ("stock", "demand")}
    spare = (stock.join(demand, ["product_id", "store_id"], "full")
             .select("product_id", "store_id", (at_least_0["stock"] - at_least_0["demand"]).alias("spare"))
             .filter("spare <> 0").withColumn("sends", F.col("spare") > 0))
    # Windows hold the stores of one product.
    side = Window.partitionBy("product_id", "sends").orderBy("store_id")
    cuts = (spare.withColumn("upto", F.sum(F.abs("spare")).over(side)).groupBy("product_id", "upto")
            .agg(F.max(F.when(F.col("sends"), F.col("store_id"))).alias("sender"),
                 F.max(F.when(~F.col("sends"), F.col("store_id"))).alias("receiver")))
    back = Window.partitionBy("product_id").orderBy(F.desc("upto"))
    return (cuts.select("product_id", F.last("sender", ignorenulls=True).over(back).alias("from_store_id"),
                        F.last("receiver", ignorenulls=True).over(back).alias("to_store_id"),
                        (F.col("upto") - F.lead("upto", 1, 0).over(back)).cast("long").alias("units"))
            .dropna(subset=["from_store_id", "to_store_id"]))


REBALANCE_STOCK_SQL = """
WITH latest AS (SELECT max(CAST(order_datetime AS DATE)) AS day FROM purchases),
demand AS (
  SELECT product_id, store_id, sum(quantity) AS demand
  FROM (SELECT DISTINCT * FROM order_lines) JOIN purchases USING (order_id) CROSS JOIN latest
  WHERE CAST(order_datetime AS DATE) > day - 30 GROUP BY ALL),
stock AS (SELECT product_id, store_id, sum(product_inventory) AS stock FROM stock_levels GROUP BY ALL),
spare AS (
  SELECT product_id, store_id, greatest(coalesce(stock, 0), 0) - greatest(coalesce(demand, 0), 0) AS spare
  FROM stock FULL JOIN demand USING (product_id, store_id)),
ends AS (
  SELECT *, sum(abs(spare)) OVER (PARTITION BY product_id, spare > 0 ORDER BY store_id) AS upto
  FROM spare WHERE spare <> 0)
SELECT s.product_id, s.store_id AS from_store_id, r.store_id AS to_store_id,
       (least(s.upto, r.upto) - greatest(s.upto - s.spare, r.upto + r.spare))::BIGINT AS units
FROM ends s JOIN ends r ON s.product_id = r.product_id AND s.spare > 0 AND r.spare < 0
WHERE least(s.upto, r.upto) > greatest(s.upto - s.spare, r.upto + r.spare)
"""


# ---------------------------------------------------- products_bought_together

def products_bought_together(spark: SparkSession, sf_dir: str, min_orders: int = 10) -> DataFrame:
    """Pairs of products that at least ``min_orders`` orders hold both of, with support,
    confidence both ways and lift.

    Products in fewer orders can't be in such a pair and leave before pairs are
    made.  Pairs grow with the square of the products in one order.
    """
    baskets = Tables(spark, sf_dir).order_lines.select("order_id", "product_id").distinct()
    total = F.lit(float(baskets.select("order_id").distinct().count()))
    held = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("held")).filter(F.col("held") >= min_orders)
    frequent = baskets.join(held.select("product_id"), "product_id", "left_semi")
    pairs = (frequent.withColumnRenamed("product_id", "product_a")
             .join(frequent.withColumnRenamed("product_id", "product_b"), "order_id").filter("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
             .filter(F.col("orders") >= min_orders))
    both = F.col("orders")
    return (pairs.join(held.toDF("product_a", "held_a"), "product_a").join(held.toDF("product_b", "held_b"), "product_b")
            .select("product_a", "product_b", "orders", (both / total).alias("support"),
                    (both / F.col("held_a")).alias("confidence_ab"), (both / F.col("held_b")).alias("confidence_ba"),
                    (both * total / (F.col("held_a").cast("double") * F.col("held_b"))).alias("lift")))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT order_id, product_id FROM order_lines),
held AS (SELECT product_id, count(*)::DOUBLE AS held FROM baskets GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY ALL HAVING count(*) >= 10)
SELECT product_a, product_b, orders, orders / n AS support, orders / x.held AS confidence_ab,
       orders / y.held AS confidence_ba, orders * n / (x.held * y.held) AS lift
FROM pairs JOIN held x ON product_a = x.product_id JOIN held y ON product_b = y.product_id
CROSS JOIN (SELECT count(DISTINCT order_id)::DOUBLE AS n FROM order_lines)
"""
