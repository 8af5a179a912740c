"""Loads that run again after their input changed, and published versions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerloom.operators.sinks import latest_version, publish, read_latest, read_version
from ledgerloom.plans import cube, dimensions, facts, order_status, quality, refresh

MAY, JUNE = dt.datetime(2019, 5, 6, 12), dt.datetime(2019, 6, 7, 12)
SHIPMENTS = [(70, 2, 5, "Town", "DELIVERED")]


def _shop(store_id, name):
    return (store_id, name, "n.example", None, None, None, None, None, None, None, None)


def _orders(*orders):
    """Tables with one line of 10.00 for each order ``(id, time, status)``."""
    return {"purchases": [(i, at, 5, status, 2) for i, at, status in orders],
            "order_lines": [(i, 1, 9, Decimal("10.00"), 1, 70) for i, _, _ in orders],
            "deliveries": SHIPMENTS}


def test_empty_versions_are_current_and_unfinished_ones_unseen(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = spark.createDataFrame([(1, "a")], "id long, part string")
    assert read_latest(spark, path) is None
    publish(rows.limit(0), path, ["part"])
    assert read_latest(spark, path).columns == ["id", "part"] and read_latest(spark, path).isEmpty()
    publish(rows, path, ["part"])
    rows.write.parquet(f"{path}/rows/load_version=3/attempt=stopped")
    assert latest_version(spark, path) == 2
    assert [tuple(r) for r in read_latest(spark, path).collect()] == [(1, "a")]
    publish(rows.limit(0), path, ["part"])
    assert read_latest(spark, path).isEmpty() and read_version(spark, path, 2).count() == 1


def test_incremental_load_takes_late_changed_and_removed_orders(spark, make_tables, tmp_path):
    out = str(tmp_path / "inc")

    def load(*orders):
        rows = facts.incremental_daily_fact_load(spark, make_tables(_orders(*orders)), out).collect()
        return {r["order_date"].month: r["fact_rows"] for r in rows}

    assert load((1, MAY, "OPEN"), (2, JUNE, "OPEN")) == {5: 1, 6: 1}
    assert load((1, MAY, "OPEN"), (2, JUNE, "OPEN"), (3, MAY, "OPEN")) == {5: 2, 6: 1}
    assert load((1, MAY, "OPEN"), (2, MAY, "OPEN"), (3, MAY, "OPEN")) == {5: 3}


def test_fact_uses_the_stored_status_keys(spark, make_tables, tmp_path):
    statuses, out = str(tmp_path / "statuses"), str(tmp_path / "fact")
    order_status.load_order_status_dimension(spark, make_tables(_orders((1, MAY, "OPEN"))), statuses)
    later = make_tables(_orders((1, MAY, "OPEN"), (2, MAY, "CANCELLED")))
    fact = facts.load_order_fact(spark, later, out, statuses).collect()
    assert {r["order_status"]: r["orderstatuskey"] for r in fact} == {"OPEN": 1, "CANCELLED": 2}


def test_new_extract_keeps_version_keys(spark, make_tables, tmp_path):
    first = [(5, "a@x", "Ann", dt.date(2018, 1, 1)), (6, "b@x", "Bob", dt.date(2018, 1, 1))]
    later = [(5, "new@x", "Ann", dt.date(2018, 1, 2)), (6, "b@x", "Bob", dt.date(2018, 1, 2))]

    def keys(rows):
        dim = dimensions.load_customer_history(spark, make_tables({"shopper_snapshots": rows}), str(tmp_path / "c"))
        return {(r["customer_id"], r["start_date"].day): r["customerkey"] for r in dim.collect()}

    assert keys(first) == {(5, 1): 1, (6, 1): 2}
    assert keys(first + later) == {(5, 1): 1, (6, 1): 2, (5, 2): 3}


def test_refresh_reads_new_orders_and_resumes_a_stopped_run(spark, make_tables, tmp_path, monkeypatch):
    out, day = str(tmp_path / "star"), dt.date(2019, 1, 1)
    base = {"shops": [_shop(2, "North")], "goods": [(9, "Coat", None, None, None, None, None, None, None)],
            "shoppers": [(5, "a@x", "Ann")], "stock_levels": [(1, 2, 9, 4)],
            "shop_snapshots": [(*_shop(2, "North")[:len(dimensions.STORE_ATTRIBUTES) + 1], day)],
            "shopper_snapshots": [(5, "a@x", "Ann", day)]}
    one = make_tables(base | _orders((1, MAY, "OPEN")))
    two = make_tables(base | _orders((1, MAY, "OPEN"), (2, MAY, "OPEN")))
    report = {r["step"]: r for r in refresh.refresh_star_schema(spark, one, out).collect()}
    assert len(report) == 10 and report["fact_orders"]["rows"] == 1
    with monkeypatch.context() as stopped:
        stopped.setattr(cube, "cube_summary_table", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.refresh_star_schema(spark, two, out)
    report = {r["step"]: r for r in refresh.refresh_star_schema(spark, two, out).collect()}
    assert (report["fact_orders"]["rows"], report["fact_orders"]["version"]) == (2, 2)


def test_totals_count_unknown_stores_and_products(spark, make_tables):
    tables = _orders((1, MAY, "OPEN"), (2, MAY, "OPEN"))
    tables["purchases"][1] = (2, MAY, 5, "OPEN", 3)
    tables["order_lines"][1] = (2, 1, 8, Decimal("5.00"), 1, 70)
    folder = make_tables(tables | {"shops": [_shop(2, "North")],
                                   "goods": [(9, "Coat", None, None, None, None, None, None, None)]})
    prices = {r["product_name"]: r["revenue"] for r in cube.cube_avg_price(spark, folder).collect()}
    assert prices == {"Coat": 10, None: 15}
    assert [r["value"] for r in cube.cube_sales_kpi(spark, folder).collect() if r["level"] == 2] == [15]
    assert [r["revenue"] for r in cube.cube_all_levels(spark, folder).collect() if r["grouping_level"] == 7] == [15]
    by_store = cube.cube_query(spark, folder, [["store_name"], ["c_year"], ["store_name"]]).collect()
    assert sorted((r["question"], r["store_name"] or "", r["revenue"]) for r in by_store) == [
        (1, "", 5), (1, "North", 10), (2, "", 15), (3, "", 5), (3, "North", 10)]


def test_shipments_are_classified_by_exact_text(spark):
    incoming = spark.createDataFrame([(1, "A ", "SHIPPED"), (2, "B", "SHIPPED"), (3, "C", "SHIPPED")],
                                     "shipment_id long, delivery_address string, shipment_status string")
    stored = spark.createDataFrame([(1, "A", "SHIPPED"), (2, "B", "SHIPPED")],
                                   "shipmentkey long, delivery_address string, shipment_status string")
    rows = {r["shipmentkey"]: (r["change_type"], r["address_changed"])
            for r in dimensions.classify_shipments(incoming, stored).collect()}
    assert rows == {1: ("changed", True), 2: ("unchanged", False), 3: ("new", False)}


def test_repeated_json_keys_are_valid(spark, make_tables):
    goods = [(1, "Coat", None, '{"a": 1, "a": 2}', None, None, None, None, None),
             (2, "Hat", None, '{"a": 1', None, None, None, None, None)]
    assert [r["product_id"] for r in quality.check_json(spark, make_tables({"goods": goods})).collect()] == [2]
