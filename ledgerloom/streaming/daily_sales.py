"""Daily distinct orders and revenue maintained from the order and line streams.

No watermark: a row dated however far back still updates its day.  Each
micro-batch lands its rows (bucketed by order id) and recomputes only the
orders it touched, from every landed row of those orders, re-reading just
their landing buckets.  The per-order results go to a log partitioned by
sale month; the days those orders fall on are then recomputed from the log,
reading only the month partitions that hold them.  Logs keep one entry per (key, batch)
and readers take each key's newest, so a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_start, order_date
from ledgerloom.functions.money import SUM_TYPE
from ledgerloom.operators.sinks import clustered
from ledgerloom.plans.common import order_totals
from ledgerloom.session import input_folder
from ledgerloom.streaming.sources import (land, landed_lines, landed_orders, latest_per_key,
                                          orders_and_lines, touched_buckets)


def _daily_batch(spark: SparkSession, out: str):
    landing, order_log = f"{out}/landing", f"{out}/orders"

    def process(batch: DataFrame, batch_id: int) -> None:
        land(batch, landing, batch_id)
        touched = batch.select("order_id").distinct()
        buckets = touched_buckets(touched)
        orders = landed_orders(spark, landing, buckets).join(touched, "order_id", "left_semi")
        lines = landed_lines(spark, landing, buckets).join(touched, "order_id", "left_semi")
        # line_count stays NULL for an order none of whose lines has landed yet.
        per_order = (orders.select("order_id", order_date().alias("sale_day"),
                                   month_start().alias("sale_month"))
                     .join(order_totals(lines).select("order_id", "line_count", "revenue"),
                           "order_id", "left")
                     .withColumn("batch_id", F.lit(batch_id))
                     .persist(StorageLevel.MEMORY_AND_DISK))
        try:
            # The days of one batch's orders: at most one value per calendar day.
            days = [r[0] for r in per_order.select("sale_day").distinct().collect()]
            if not days:
                return
            clustered(per_order, ["sale_month"], ["sale_day", "order_id"]).write.mode(
                "append").partitionBy("sale_month").parquet(order_log)
        finally:
            per_order.unpersist()
        months = sorted({d.replace(day=1) for d in days})
        log = spark.read.parquet(order_log).filter(
            F.col("sale_month").isin(months) & F.col("sale_day").isin(days)).drop("sale_month")
        current = latest_per_key(log, "order_id").filter(F.col("line_count").isNotNull())
        per_day = current.groupBy("sale_day").agg(
            F.count(F.lit(1)).cast("long").alias("number_of_orders"),
            F.sum("revenue").cast(SUM_TYPE).alias("value_of_orders"))
        # Days whose orders still have no line are recorded as empty so that
        # the newest entry per day always reflects the latest recomputation.
        day_frame = spark.createDataFrame([(d,) for d in days], "sale_day date")
        result = day_frame.join(per_day, "sale_day", "left").withColumn("batch_id",
                                                                       F.lit(batch_id))
        result.write.mode("append").parquet(f"{out}/result")
    return process


def stream_daily_sales(spark: SparkSession, sf_dir: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the daily sales stream over what is available and return the current result."""
    out = out_dir or input_folder(spark, "daily_sales_stream", sf_dir)
    query = (orders_and_lines(spark, sf_dir, max_files_per_trigger).writeStream
             .foreachBatch(_daily_batch(spark, out))
             .option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    current = latest_per_key(spark.read.parquet(f"{out}/result"), "sale_day")
    return current.filter(F.col("number_of_orders").isNotNull()).select(
        "sale_day", "number_of_orders", "value_of_orders")


STREAM_DAILY_SALES_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_lines),
per_order AS (SELECT order_id, sum(quantity * unit_price) AS revenue FROM lines GROUP BY order_id)
SELECT CAST(p.order_datetime AS DATE) AS sale_day, count(*)::BIGINT AS number_of_orders,
       sum(r.revenue)::DECIMAL(38,2) AS value_of_orders
FROM purchases p JOIN per_order r USING (order_id) GROUP BY 1
"""
