"""Surrogate keys.

``sequential_keys`` numbers rows ``start + 1, start + 2, ...`` in a given
order without funnelling the table through one task: rows are
range-partitioned on the ordering, numbered inside each partition, and each
partition's offset is the row count of the partitions before it.  Only one
small row per partition is aggregated globally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import checkpoint_root

_PART_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def sequential_keys(df: DataFrame, order_cols: Sequence[str], key_col: str,
                    start_after: int | Column = 0) -> DataFrame:
    """Add ``key_col`` = ``start_after`` + 1-based position of the row in ``order_cols`` order.

    The remaining columns break ties.  The ranged rows are checkpointed, so the
    offsets and the keys come from the same partitions whatever plan Spark
    chooses and however often a task runs.  ``start_after`` may be a literal or
    a one-row aggregate column such as the previous maximum key.
    """
    checkpoint_root(df.sparkSession)
    order = list(order_cols) + [c for c in df.columns if c not in order_cols]
    ranged = (df.repartitionByRange(*order_cols).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright("_mid", _PART_BITS)).checkpoint())
    offsets = (ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(
                   F.sum("_n").over(Window.orderBy("_part")
                                    .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0))))
    start = F.lit(start_after) if isinstance(start_after, int) else start_after
    # One row per partition: its size is bounded by the partition count.
    keyed = ranged.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
    position = F.col("_mid") - F.shiftleft(F.col("_part"), _PART_BITS)
    return (keyed.withColumn(key_col, (start + F.col("_offset") + position + 1).cast("long"))
            .drop("_mid", "_part", "_offset"))


def keys_after_max(df: DataFrame, existing: DataFrame, existing_key: str,
                   order_cols: Sequence[str], key_col: str) -> DataFrame:
    """Number ``df`` after the largest ``existing_key`` of ``existing`` (0 when empty)."""
    return sequential_keys(df, order_cols, key_col, previous_max(existing, existing_key))


def previous_max(existing: DataFrame, key: str) -> int:
    """The largest key of a table, 0 when it is empty (one scalar to the driver)."""
    value = existing.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def fill_missing_ids(df: DataFrame, id_col: str, key_col: str,
                     order_cols: Sequence[str]) -> DataFrame:
    """Keep supplied ids as keys; number rows without one above the largest supplied id."""
    given = df.filter(F.col(id_col).isNotNull()).withColumn(key_col, F.col(id_col))
    missing = df.filter(F.col(id_col).isNull())
    new = keys_after_max(missing, given, id_col, order_cols, key_col)
    return given.unionByName(new.select(*given.columns))
