"""Hourly order counts per store from the orders stream, with a watermark.

Event time is the order time.  A window is emitted once the watermark (the
latest order time seen minus the allowed lateness) passes its end; an order
arriving after that is dropped rather than reopening a closed hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import input_folder
from ledgerloom.streaming.sources import read_stream


def hourly_counts(orders: DataFrame, lateness: str) -> DataFrame:
    """The streaming aggregation: orders per store and clock hour, watermarked."""
    events = orders.select("store_id", F.col("order_datetime").cast("timestamp").alias("event_time"))
    return (events.withWatermark("event_time", lateness)
            .groupBy("store_id", F.window("event_time", "1 hour"))
            .agg(F.count(F.lit(1)).alias("orders"))
            .select("store_id", F.col("window.start").cast("timestamp_ntz").alias("hour_start"),
                    F.col("orders").cast("long")))


def stream_store_hourly_orders(spark: SparkSession, sf_dir: str, out_dir: str | None = None,
                               lateness: str = "2 hours",
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Append closed hourly windows to a Parquet table and return what it holds."""
    out = out_dir or input_folder(spark, "stream_hourly_orders", sf_dir)
    counts = hourly_counts(read_stream(spark, sf_dir, "purchases", max_files_per_trigger),
                           lateness)
    query = (counts.writeStream.outputMode("append").format("parquet")
             .option("path", f"{out}/hourly").option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{out}/hourly")
