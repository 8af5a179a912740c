"""Building blocks of the jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerloom.plans.common import left_join_known


def test_rows_without_key_stay_spread(spark):
    key = F.when(F.col("id") % 10 == 0, F.col("id"))
    left = spark.range(0, 1000, 1, 4).select("id", key.alias("k"))
    right = spark.createDataFrame([(0, "a"), (10, "b"), (10, "c"), (None, "never")], "k long, found string").hint("merge")
    joined = left_join_known(left, right, "k")
    assert joined.filter("found is not null").orderBy("id", "found").select("id", "found").collect() == [(0, "a"), (10, "b"), (10, "c")]
    assert joined.count() == 1001
    assert joined.filter("k is null").select(F.spark_partition_id()).distinct().count() == 4
