"""Streaming sources and the landing area shared by the streaming jobs.

Tables are read as file streams under their declared schemas.  The order
jobs consume orders and order lines as one stream (a union under a common
schema tagged by ``kind``), so one micro-batch sees whatever arrived of both,
in any order.  Each batch is appended to landing tables tagged with its batch
id; readers deduplicate, so a batch replayed after a failure adds nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.sources.schemas import SCHEMAS

ORDER_COLUMNS = ("order_id", "order_datetime", "customer_id", "order_status", "store_id")
LINE_COLUMNS = ("order_id", "line_item_id", "product_id", "unit_price", "quantity", "shipment_id")


def stream_path(base: str, name: str) -> str:
    """A path pattern for a table's files that the file stream source accepts whether
    the table is one file or a folder of files."""
    return f"{base.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, base: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(base, name))


def orders_and_lines(spark: SparkSession, base: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Orders and order lines as one stream with ``kind`` 'order' or 'line'."""
    orders = read_stream(spark, base, "purchases", max_files_per_trigger)
    lines = read_stream(spark, base, "order_lines", max_files_per_trigger)
    schema_o = SCHEMAS["purchases"]
    schema_l = SCHEMAS["order_lines"]

    def shape(df: DataFrame, kind: str, have) -> DataFrame:
        cols = [F.lit(kind).alias("kind"), F.col("order_id")]
        for f in list(schema_o.fields[1:]) + list(schema_l.fields[1:]):
            cols.append(F.col(f.name) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name))
        return df.select(*cols)

    return shape(orders, "order", ORDER_COLUMNS).unionByName(shape(lines, "line", LINE_COLUMNS))


# Landed rows are spread over this many order-id buckets, so a micro-batch
# that touches few orders re-reads only their buckets.
LANDING_BUCKETS = 64


def order_bucket(col: str = "order_id") -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(LANDING_BUCKETS)).cast("int")


def land(batch: DataFrame, landing: str, batch_id: int) -> None:
    """Append one micro-batch to the landing area, by kind and order-id bucket.

    Rows are rebalanced on the folder columns first, so each bucket gets few
    files per batch; adaptive execution splits a bucket that a hot order
    makes large and merges small ones.
    """
    (batch.withColumn("batch_id", F.lit(batch_id)).withColumn("bucket", order_bucket())
     .hint("rebalance", "kind", "bucket")
     .write.mode("append").partitionBy("kind", "bucket").parquet(landing))


def touched_buckets(touched: DataFrame) -> list[int]:
    """The landing buckets holding a set of order ids (at most ``LANDING_BUCKETS`` values)."""
    return [r[0] for r in touched.select(order_bucket().alias("b")).distinct().collect()]


def _landed(spark: SparkSession, path: str, name: str, buckets: list[int] | None) -> DataFrame:
    schema = SCHEMAS[name]
    try:
        df = spark.read.parquet(path)
    except AnalysisException:  # nothing of this kind has landed yet
        return spark.createDataFrame([], schema)
    if buckets is not None:
        df = df.filter(F.col("bucket").isin(buckets))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def landed_orders(spark: SparkSession, landing: str, buckets: list[int] | None = None) -> DataFrame:
    """Every order landed so far (optionally only in some buckets), each once."""
    return _landed(spark, f"{landing}/kind=order", "purchases", buckets).dropDuplicates(
        ["order_id"])


def landed_lines(spark: SparkSession, landing: str, buckets: list[int] | None = None) -> DataFrame:
    """Every order line landed so far (optionally only in some buckets), exact repeats once."""
    return _landed(spark, f"{landing}/kind=line", "order_lines", buckets).dropDuplicates()


def latest_per_key(deltas: DataFrame, key: str) -> DataFrame:
    """Rows of the newest batch that wrote each key (exact repeats once)."""
    newest = deltas.groupBy(key).agg(F.max("batch_id").alias("batch_id"))
    return deltas.join(newest, [key, "batch_id"], "left_semi").dropDuplicates().drop("batch_id")
