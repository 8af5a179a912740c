"""The type 1 shipment dimension kept current from the shipments stream.

Of several states of a shipment in one micro-batch the last to arrive counts: by
the file's time and name, then by row.  So the size of a batch changes no result.
Each micro-batch appends its shipments, tagged with the batch id, to a change
log; the current dimension holds, per shipment, the row of the newest batch
that carried it (new shipments appear, known ones take the new address and
status, nothing is deleted).  A batch therefore costs a write of its own
rows, not a rewrite of the whole dimension, and a batch replayed after a stop
appends exact copies that the reader merges.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans.dimensions import SHIPMENT_ATTRIBUTES
from ledgerloom.session import input_folder
from ledgerloom.sources.schemas import SCHEMAS
from ledgerloom.streaming.sources import read_stream

DIM_COLUMNS = ("shipmentkey", *SHIPMENT_ATTRIBUTES)
ARRIVAL = ("file_modification_time", "file_path", "row_index")


def _append_changes(changes_path: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        last = batch.groupBy(F.col("shipment_id").alias("shipmentkey")).agg(
            F.max_by(F.struct(*SHIPMENT_ATTRIBUTES), "arrival").alias("last"))
        (last.select("shipmentkey", "last.*", F.lit(batch_id).alias("batch_id"))
         .write.mode("append").parquet(changes_path))
    return process


def current_shipments(spark: SparkSession, changes_path: str) -> DataFrame:
    """The dimension as of the last finished batch: each shipment's newest row."""
    try:
        changes = spark.read.parquet(changes_path)
    except AnalysisException:  # no batch has run yet
        fields = {f.name: f.dataType for f in SCHEMAS["deliveries"].fields}
        schema = ", ".join(f"{c} {fields['shipment_id' if c == 'shipmentkey' else c].simpleString()}"
                           for c in DIM_COLUMNS)
        return spark.createDataFrame([], schema)
    newest = changes.groupBy("shipmentkey").agg(
        F.max_by(F.struct(*SHIPMENT_ATTRIBUTES), "batch_id").alias("_row"))
    return newest.select("shipmentkey", *[F.col(f"_row.{a}").alias(a)
                                          for a in SHIPMENT_ATTRIBUTES])


def stream_shipment_upserts(spark: SparkSession, sf_dir: str, out_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert the shipments stream into the dimension, one change-log append per micro-batch."""
    out = out_dir or input_folder(spark, "shipment_change_log", sf_dir)
    arrival = F.struct(*(F.col(f"_metadata.{c}") for c in ARRIVAL)).alias("arrival")
    query = (read_stream(spark, sf_dir, "deliveries", max_files_per_trigger).select("*", arrival).writeStream
             .foreachBatch(_append_changes(f"{out}/changes"))
             .option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return current_shipments(spark, f"{out}/changes")
