"""Maximal runs of consecutive periods (gaps and islands).

Rows are first reduced to one per key and period, so a window partition holds
at most one row per period of the calendar, never the raw rows of a key.
Within a key, consecutive periods share ``period - row_number``; grouping on
that difference yields one row per maximal run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def consecutive_runs(df: DataFrame, key_cols: Sequence[str], period_col: str,
                     extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """One row per maximal run of consecutive integer periods per key.

    ``df`` holds one row per (key, period).  Returns the key columns,
    ``run_first`` (first period), ``run_length`` and any ``extra_aggs``
    computed over the run's rows.
    """
    w = Window.partitionBy(*key_cols).orderBy(period_col)
    islands = df.withColumn("_island", F.col(period_col) - F.row_number().over(w))
    return (islands.groupBy(*key_cols, "_island")
            .agg(F.min(period_col).alias("run_first"),
                 F.count(F.lit(1)).alias("run_length"), *extra_aggs)
            .drop("_island"))
