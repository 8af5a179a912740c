"""Exact order statistics from value histograms.

An exact median or mode needs every value of a group.  Instead of gathering a
group's values into one buffer, the values are first counted per (group,
value); medians, modes, means and extremes are then read off the histogram,
whose size per group is the number of distinct values, not the number of
rows.  A grand total is the same histogram summed over groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import round_half_up_ratio


def value_histogram(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Rows per (group, value), NULL values included as their own bucket."""
    return df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_n"))


def histogram_stats(hist: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Per group: ``rows`` (NULLs included), ``values`` (non-NULL), ``mean`` (half up to
    2 places, double), ``median`` (double; mean of the middle two on even counts),
    ``mode`` (most frequent, lowest on ties), ``lowest`` and ``highest``.

    Every statistic is NULL for a group without non-NULL values.  The value
    column must be integer valued and ``group_cols`` non-empty (use a
    literal column for a grand total).
    """
    v = F.col(value_col)
    group = list(group_cols)
    present = hist.filter(v.isNotNull())
    by_value = Window.partitionBy(*group).orderBy(value_col)
    whole = Window.partitionBy(*group)
    ranked = (present
              .withColumn("_cum", F.sum("_n").over(
                  by_value.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .withColumn("_tot", F.sum("_n").over(whole)))
    lower_pos = F.floor((F.col("_tot") + 1) / 2)
    upper_pos = F.floor(F.col("_tot") / 2) + 1
    first_pos = F.col("_cum") - F.col("_n") + 1

    def holds(pos):
        return (first_pos <= pos) & (F.col("_cum") >= pos)

    stats = ranked.groupBy(*group).agg(
        F.sum("_n").alias("values"),
        F.sum(v.cast("long") * F.col("_n")).alias("_sum"),
        F.max(F.when(holds(lower_pos), v)).alias("_lo"),
        F.max(F.when(holds(upper_pos), v)).alias("_hi"),
        F.max_by(v, F.struct(F.col("_n"), -v)).alias("mode"),
        F.min(v).alias("lowest"),
        F.max(v).alias("highest"),
    )
    stats = (stats
             .withColumn("mean", round_half_up_ratio(F.col("_sum"), F.col("values"), 2)
                         .cast("double"))
             .withColumn("median", (F.col("_lo").cast("double") + F.col("_hi").cast("double"))
                         / 2)
             .drop("_sum", "_lo", "_hi"))
    rows = hist.groupBy(*group).agg(F.sum("_n").alias("rows"))
    return rows.join(stats, group, "left")
