"""Physical plans: no Python UDF or cartesian product, filters reach the Parquet scan."""

from __future__ import annotations

import pytest

from ledgerloom.plans import cube, facts, reports
from ledgerloom.sources.text_records import parse_inserts


def _plan(df) -> str:
    """The formatted physical plan, with every scan's pushed filters and read schema."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("job", [reports.store_orders, reports.customer_order_products,
                                 reports.product_reviews, reports.high_value_customers,
                                 reports.daily_sales, cube.cube_all_levels,
                                 facts.order_fact_frame])
def test_no_python_udf_or_cartesian_product(spark, sf_tiny, job):
    plan = _plan(job(spark, sf_tiny))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_daily_window_filter_is_pushed_to_the_scan(spark, sf_tiny):
    plan = _plan(reports.daily_sales(spark, sf_tiny))
    assert "GreaterThanOrEqual(order_datetime," in plan and "LessThan(order_datetime," in plan


def test_scans_read_only_needed_columns(spark, sf_tiny):
    plan = _plan(reports.store_sales_streak(spark, sf_tiny))
    assert "ReadSchema: struct<order_datetime:timestamp_ntz,store_id:bigint>" in plan


def test_columns_of_insert_records_are_looked_up_in_compiled_code(spark):
    records = spark.createDataFrame([], "record string")
    assert "* Generate" in _plan(parse_inserts(records))
