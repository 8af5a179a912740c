"""Ordered text aggregation with an overflow marker.

Joins the values of a group in a given order with a separator.  When the
joined text would exceed a character limit it keeps the longest run of
leading values whose joined text fits and appends ``<sep>...(n)`` with the
number of values left out.

Groups are worked in blocks, stretches of the order that tasks collect
independently.  The lengths of the blocks before it tell where a block starts in
the joined text; those that start beyond the limit only count their values.  So a
group of a million values is spread over tasks, and what comes together in the
end is one short row for each block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered_join_with_overflow(df: DataFrame, group_cols: Sequence[str],
                               order_cols: Sequence[str], value_col: str,
                               out_col: str, sep: str = ", ", limit: int = 4000,
                               block: Column | None = None,
                               sums: Mapping[str, str] | None = None) -> DataFrame:
    """One row per group: ``group_cols``, the joined text in ``out_col`` and a sum for each
    entry of ``sums`` (new column: summed column).

    ``block`` cuts large groups; it must rise with ``order_cols``, such as a line number
    divided by a thousand.  Without it each group is one block.
    """
    sums = sums or {}
    blocks = df.groupBy(*group_cols, (F.lit(0) if block is None else block).alias("_block")).agg(
        F.count(F.lit(1)).alias("_count"),
        F.sum(F.length(value_col) + len(sep)).alias("_size"),
        F.array_sort(F.collect_list(F.struct(*order_cols, F.col(value_col).alias("_value")))).alias("_rows"),
        *[F.sum(c).alias(name) for name, c in sums.items()])
    before = Window.partitionBy(*group_cols).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts_within = F.coalesce(F.sum("_size").over(before), F.lit(0)) <= limit
    placed = blocks.withColumn("_part", F.when(starts_within, F.struct("_block", F.col("_rows._value").alias("values"))))
    joined = placed.groupBy(*group_cols).agg(
        F.sum("_count").alias("_count"), (F.sum("_size") - len(sep)).alias("_total"),
        F.flatten(F.array_sort(F.collect_list("_part"))["values"]).alias("_values"),
        *[F.sum(name).alias(name) for name in sums])

    def add(done: Column, value: Column) -> Column:
        upto = done["upto"] + len(sep) + F.coalesce(F.length(value), F.lit(0))
        return F.struct(upto.alias("upto"), (done["kept"] + (upto <= limit).cast("int")).alias("kept"))

    kept = F.aggregate("_values", F.struct(F.lit(-len(sep)).alias("upto"), F.lit(0).alias("kept")), add)["kept"]
    leading = F.array_join(F.slice("_values", 1, kept), sep)
    text = F.when(F.col("_total") <= limit, F.array_join("_values", sep)).otherwise(
        F.concat(leading, F.lit(f"{sep}...("), (F.col("_count") - kept).cast("string"), F.lit(")")))
    return joined.withColumn(out_col, text).drop("_count", "_total", "_values")
