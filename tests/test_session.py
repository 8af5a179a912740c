"""Settings that jobs make in the caller's session."""

from __future__ import annotations

import pytest

from ledgerloom.session import INITIAL_PARTS, SHUFFLE_PARTS, TASK_BYTES
from ledgerloom.sources.tables import Tables


@pytest.mark.parametrize("key", TASK_BYTES)
@pytest.mark.parametrize("before, after", [("1g", None), ("134217728b", None), ("4096k", "4096k"), ("1000", "1000")])
def test_tables_bound_what_a_task_reads(spark, key, before, after):
    kept = spark.conf.get(key)
    try:
        spark.conf.set(key, before)
        Tables(spark, "unread")
        assert spark.conf.get(key) == (after or f"{TASK_BYTES[key]}b")
    finally:
        spark.conf.set(key, kept)


@pytest.mark.parametrize("before, after", [("12", SHUFFLE_PARTS), ("5000", 5000)])
def test_tables_deal_shuffles_into_enough_parts(spark, before, after):
    kept = spark.conf.get(INITIAL_PARTS, None)
    try:
        spark.conf.set(INITIAL_PARTS, before)
        Tables(spark, "unread")
        dealt = spark.range(100).selectExpr("id % 7 AS k").groupBy("k").count()
        dealt.collect()
        assert f", {after})" in dealt._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset(INITIAL_PARTS) if kept is None else spark.conf.set(INITIAL_PARTS, kept)
