"""Building blocks shared by the jobs: clean order lines and per-order revenue.

Exact repeated order lines count once everywhere.  ``distinct_lines`` removes
them with an aggregation whose map-side phase collapses copies before the
shuffle, so even a very large group of copies costs one row per task.
Reports that need only order-level numbers aggregate lines per order first
(``order_totals``) and join the much smaller result to the orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import line_amount, money_sum
from ledgerloom.sources.tables import Tables


def distinct_lines(t: Tables) -> DataFrame:
    """Order lines with exact repeats removed."""
    return t.order_lines.dropDuplicates()


def order_totals(lines: DataFrame) -> DataFrame:
    """One row per order id found in ``lines``: ``order_id, line_count, revenue, quantity``."""
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        money_sum(line_amount()).alias("revenue"),
        F.sum("quantity").cast("long").alias("quantity"))


def left_join_known(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """A left join on ``key`` in which rows without a key take no part.

    They match nothing, yet Spark would send all of them to one task.
    """
    lacks_key = F.col(key).isNull()
    return left.filter(~lacks_key).join(right, key, "left").unionByName(left.filter(lacks_key), allowMissingColumns=True)
