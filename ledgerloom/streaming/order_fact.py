"""The order fact maintained from orders and order lines read as streams.

Each micro-batch lands its rows, then recomputes the fact rows of just the
orders it touched (a line may arrive before its order, so both kinds of rows
name affected orders) from everything landed so far, and appends them to a
fact log tagged with the batch id.  The current fact holds, per order, the
rows of the newest batch that recomputed it.  Progress is checkpointed by
Structured Streaming; a batch replayed after a stop lands exact copies and
rewrites the same rows, which the readers collapse, so a restart neither
duplicates nor loses rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans.facts import fact_rows
from ledgerloom.session import input_folder
from ledgerloom.streaming.sources import (land, landed_lines, landed_orders, latest_per_key,
                                          orders_and_lines, touched_buckets)

STREAM_FACT_COLUMNS = ("order_id", "customerkey", "storekey", "productkey", "shipmentkey",
                       "datekey", "order_status", "unit_price", "quantity")


def _fact_batch(spark: SparkSession, out: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        land(batch, f"{out}/landing", batch_id)
        touched = batch.select("order_id").distinct()
        buckets = touched_buckets(touched)
        orders = landed_orders(spark, f"{out}/landing", buckets).join(touched, "order_id",
                                                                      "left_semi")
        lines = landed_lines(spark, f"{out}/landing", buckets).join(touched, "order_id",
                                                                    "left_semi")
        rows = fact_rows(lines, orders).select(*STREAM_FACT_COLUMNS)
        rows.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(f"{out}/fact")
    return process


def run_order_fact_stream(spark: SparkSession, sf_dir: str, out: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Consume everything available now, then stop; rerunning resumes from the checkpoint."""
    query = (orders_and_lines(spark, sf_dir, max_files_per_trigger).writeStream
             .foreachBatch(_fact_batch(spark, out))
             .option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def current_fact(spark: SparkSession, out: str) -> DataFrame:
    """The fact as of the last finished batch."""
    return latest_per_key(spark.read.parquet(f"{out}/fact"), "order_id")


def stream_order_fact(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Maintain the order fact from the order and line streams and return it."""
    out = out_dir or input_folder(spark, "order_fact_stream", sf_dir)
    run_order_fact_stream(spark, sf_dir, out)
    return current_fact(spark, out).select(*STREAM_FACT_COLUMNS)


STREAM_ORDER_FACT_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_lines)
SELECT l.order_id, p.customer_id AS customerkey, p.store_id AS storekey, l.product_id AS productkey,
       l.shipment_id AS shipmentkey,
       CAST(strftime(CAST(p.order_datetime AS DATE), '%Y%m%d') AS INTEGER) AS datekey, p.order_status,
       CAST(CAST((2 * sum(CAST(l.unit_price * 100 AS BIGINT)) + count(*)) // (2 * count(*))
                 AS DECIMAL(18,0)) / 100 AS DECIMAL(10,2)) AS unit_price,
       sum(l.quantity)::BIGINT AS quantity
FROM lines l JOIN purchases p USING (order_id)
WHERE l.shipment_id IS NOT NULL
GROUP BY l.order_id, p.customer_id, p.store_id, l.product_id, l.shipment_id, p.order_datetime,
         p.order_status
"""
