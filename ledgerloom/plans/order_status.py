"""The order status dimension: keys are given once and never change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.keys import keys_after_max, sequential_keys
from ledgerloom.operators.sinks import publish, read_latest, read_version
from ledgerloom.session import input_folder
from ledgerloom.sources.tables import Tables


def order_status_dimension(purchases: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Existing rows unchanged plus unseen statuses keyed above the current maximum."""
    statuses = purchases.select("order_status").distinct()
    if existing is None:
        return sequential_keys(statuses, ["order_status"], "orderstatuskey").select(
            "orderstatuskey", "order_status")
    unseen = statuses.join(existing, "order_status", "left_anti")
    added = keys_after_max(unseen, existing, "orderstatuskey", ["order_status"], "orderstatuskey")
    return existing.select("orderstatuskey", "order_status").unionByName(
        added.select("orderstatuskey", "order_status"))


def load_order_status_dimension(spark: SparkSession, sf_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Add every unseen order status to the status dimension; a rerun keeps keys."""
    out = out_dir or input_folder(spark, "dim_order_status", sf_dir)
    existing = read_latest(spark, out)
    dim = order_status_dimension(Tables(spark, sf_dir).purchases, existing)
    return read_version(spark, out, publish(dim, out))


LOAD_ORDER_STATUS_DIMENSION_SQL = """
SELECT row_number() OVER (ORDER BY order_status)::BIGINT AS orderstatuskey, order_status
FROM (SELECT DISTINCT order_status FROM purchases)
"""
