"""Streaming jobs: multi-batch arrival, lines before orders, restarts and the watermark."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import time
from decimal import Decimal

from table_checks import assert_same_rows, duck_for

from ledgerloom.plans import dimensions, facts
from ledgerloom.sources.schemas import SCHEMAS
from ledgerloom.streaming import daily_sales, hourly_orders, order_fact, shipment_upserts


def _write_files(spark, folder, name, batches):
    """One Parquet file per batch directly under ``<folder>/<name>.parquet/``."""
    target = os.path.join(folder, f"{name}.parquet")
    os.makedirs(target, exist_ok=True)
    for i, rows in enumerate(batches):
        scratch = os.path.join(folder, f"_scratch-{name}-{i}")
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(scratch)
        part = [f for f in os.listdir(scratch) if f.endswith(".parquet")][0]
        shutil.copy(os.path.join(scratch, part), os.path.join(target, f"part-{i:03d}.parquet"))
        # Distinct modification times keep the arrival order of the files.
        time.sleep(1.1)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_order_fact_stream_matches_batch_load_across_restarts(spark, sf_tiny, tmp_path):
    src = str(tmp_path / "src")
    orders = spark.read.parquet(f"{sf_tiny}/purchases.parquet").orderBy("order_id").collect()
    lines = spark.read.parquet(f"{sf_tiny}/order_lines.parquet").collect()
    # Lines arrive first, orders later, in three files each.
    _write_files(spark, src, "order_lines", [lines[i::3] for i in range(3)])
    _write_files(spark, src, "purchases", [orders[i::3] for i in range(3)])
    out = str(tmp_path / "out")
    order_fact.run_order_fact_stream(spark, src, out, max_files_per_trigger=1)
    order_fact.run_order_fact_stream(spark, src, out, max_files_per_trigger=1)
    streamed = order_fact.current_fact(spark, out).select(*order_fact.STREAM_FACT_COLUMNS)
    batch = facts.order_fact_frame(spark, sf_tiny).select(*order_fact.STREAM_FACT_COLUMNS)
    assert _rows(streamed) == _rows(batch)


def test_daily_sales_stream_keeps_late_rows(spark, tmp_path):
    src = str(tmp_path / "src")
    late = dt.datetime(2018, 1, 1, 9)
    _write_files(spark, src, "purchases", [[(1, dt.datetime(2019, 6, 1, 9), 1, "COMPLETE", 1)],
                                           [(2, late, 1, "COMPLETE", 1)]])
    _write_files(spark, src, "order_lines", [[(2, 1, 1, Decimal("3.00"), 2, None)],
                                             [(1, 1, 1, Decimal("1.00"), 1, None)]])
    got = _rows(daily_sales.stream_daily_sales(spark, src, str(tmp_path / "out")))
    assert got == [(dt.date(2018, 1, 1), 1, Decimal("6.00")), (dt.date(2019, 6, 1), 1,
                                                              Decimal("1.00"))]


def test_daily_sales_stream_matches_the_batch_answer_across_restarts(spark, sf_tiny, tmp_path):
    src = str(tmp_path / "src")
    orders = spark.read.parquet(f"{sf_tiny}/purchases.parquet").orderBy("order_id").collect()
    lines = spark.read.parquet(f"{sf_tiny}/order_lines.parquet").collect()
    # Lines arrive first, orders later, in three files each, one file per batch.
    _write_files(spark, src, "order_lines", [lines[i::3] for i in range(3)])
    _write_files(spark, src, "purchases", [orders[i::3] for i in range(3)])
    out = str(tmp_path / "out")
    daily_sales.stream_daily_sales(spark, src, out, max_files_per_trigger=1)
    again = daily_sales.stream_daily_sales(spark, src, out, max_files_per_trigger=1)
    assert_same_rows(again, duck_for(sf_tiny), daily_sales.STREAM_DAILY_SALES_SQL)


def test_shipment_upserts_equal_the_batch_load(spark, tmp_path):
    src = str(tmp_path / "src")
    _write_files(spark, src, "deliveries", [[(1, 1, 1, "A", "CREATED"), (2, 1, 1, "B", "CREATED")],
                                            [(1, 1, 1, "A", "DELIVERED")]])
    out = str(tmp_path / "out")
    streamed = shipment_upserts.stream_shipment_upserts(spark, src, out, max_files_per_trigger=1)
    assert _rows(streamed) == [(1, "A", "DELIVERED"), (2, "B", "CREATED")]
    again = shipment_upserts.stream_shipment_upserts(spark, src, out, max_files_per_trigger=1)
    assert _rows(again) == _rows(streamed)


def test_last_state_of_a_shipment_counts_whatever_the_batch_size(spark, tmp_path):
    src = str(tmp_path / "src")
    _write_files(spark, src, "deliveries", [[(1, 1, 1, "A", "SHIPPED"), (1, 1, 1, "A", "DELIVERED"), (2, 1, 1, "B", "SHIPPED")],
                                            [(2, 1, 1, "B", "CREATED")]])
    for files in (1, 2):
        got = shipment_upserts.stream_shipment_upserts(spark, src, str(tmp_path / f"out-{files}"), max_files_per_trigger=files)
        assert _rows(got) == [(1, "A", "DELIVERED"), (2, "B", "CREATED")]


def test_hourly_counts_drop_rows_behind_the_watermark(spark, tmp_path):
    src = str(tmp_path / "src")
    base = dt.datetime(2019, 6, 1, 10)
    first = [(i, base + dt.timedelta(hours=i), 1, "COMPLETE", 1) for i in range(6)]
    more = [(50, base + dt.timedelta(hours=6), 1, "COMPLETE", 1)]
    late = [(100, base, 1, "COMPLETE", 1)]
    # Spark judges lateness against the watermark of the batch before, so the
    # late order comes two batches after the rows that moved the watermark.
    _write_files(spark, src, "purchases", [first, more, late])
    got = hourly_orders.stream_store_hourly_orders(spark, src, str(tmp_path / "out"),
                                                   max_files_per_trigger=1)
    counts = {r["hour_start"]: r["orders"] for r in got.collect()}
    assert counts[base] == 1  # the late order for 10:00 was dropped
