"""Top-k rows with a rank taken over the whole table.

A global ``rank()`` window sorts every row in one task.  Only the k winners
need a rank, and a row's rank is one plus the number of rows with a strictly
greater measure, so the winners are found with a distributed top-k and their
ranks with one conditional count per winner in a single aggregation pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def top_k_with_rank(agg: DataFrame, k: int, order: Sequence[Column], rank_measure: str,
                    rank_col: str, columns: Sequence[str]) -> DataFrame:
    """The first ``k`` rows of ``agg`` in ``order``, numbered ``position`` 1..k, each with
    ``rank_col`` = 1 + number of rows of ``agg`` whose ``rank_measure`` is strictly greater.

    ``order`` must be a total order (include a tie-breaker).  Only the k
    winners reach the driver.  ``agg`` is kept (memory, then disk) for the two
    passes, so its input is read once; a lost block is rebuilt from lineage.
    """
    agg = agg.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _top_k_with_rank(agg, k, order, rank_measure, rank_col, columns)
    finally:
        agg.unpersist()


def _top_k_with_rank(agg: DataFrame, k: int, order: Sequence[Column], rank_measure: str,
                     rank_col: str, columns: Sequence[str]) -> DataFrame:
    winners = agg.orderBy(*order).limit(k).collect()
    spark = agg.sparkSession
    fields = [f for f in agg.schema.fields if f.name in columns]
    schema = T.StructType([T.StructField("position", T.IntegerType(), False)]
                          + [T.StructField(f.name, f.dataType, True) for f in fields]
                          + [T.StructField(rank_col, T.IntegerType(), True)])
    if not winners:
        return spark.createDataFrame([], schema)
    m = F.col(rank_measure)
    counts = agg.agg(*[
        F.count(F.when(m > F.lit(w[rank_measure]), 1)).alias(f"_c{i}")
        if w[rank_measure] is not None else F.count(F.when(m.isNotNull(), 1)).alias(f"_c{i}")
        for i, w in enumerate(winners)]).first()
    rows = [(i + 1, *[w[f.name] for f in fields], int(counts[i]) + 1)
            for i, w in enumerate(winners)]
    return spark.createDataFrame(rows, schema)
