"""Hand-made cases for the dimension loads: type 2 history, type 1 merges, keys, guards."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerloom.operators.checks import EmptyInputError
from ledgerloom.plans import dimensions, order_status

D = dt.date


def _versions(df, cols=("customer_id", "email_address", "start_date", "end_date")):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_changed_value_closes_the_old_version(spark, make_tables, tmp_path):
    folder = make_tables({"shopper_snapshots": [
        (1, "a@x", "Ann", D(2013, 1, 1)),
        (1, "b@x", "Ann", D(2013, 1, 3)),
        (1, "b@x", "Ann", D(2013, 1, 4)),
    ]})
    dim = dimensions.load_customer_history(spark, folder, out_dir=str(tmp_path / "d"))
    assert _versions(dim) == [(1, "a@x", D(2013, 1, 1), D(2013, 1, 2)),
                              (1, "b@x", D(2013, 1, 3), None)]


def test_member_that_returns_gets_a_new_version(spark, make_tables, tmp_path):
    folder = make_tables({"shopper_snapshots": [
        (1, "a@x", "Ann", D(2013, 1, 1)),
        (2, "z@x", "Zed", D(2013, 1, 1)),
        (2, "z@x", "Zed", D(2013, 1, 2)),
        (1, "a@x", "Ann", D(2013, 1, 4)),
        (2, "z@x", "Zed", D(2013, 1, 4)),
    ]})
    dim = dimensions.load_customer_history(spark, folder, out_dir=str(tmp_path / "d"))
    ann = [v for v in _versions(dim) if v[0] == 1]
    assert ann == [(1, "a@x", D(2013, 1, 1), D(2013, 1, 1)), (1, "a@x", D(2013, 1, 4), None)]
    keys = [r["customerkey"] for r in dim.collect()]
    assert len(keys) == len(set(keys)) and min(keys) > 0


def test_change_to_and_from_null_makes_new_versions(spark, make_tables, tmp_path):
    def row(price, day):
        return (7, "Coat", price, None, None, None, None, day)
    folder = make_tables({"goods_snapshots": [
        row(None, D(2013, 1, 1)), row(Decimal("10.00"), D(2013, 1, 2)),
        row(None, D(2013, 1, 3))]})
    dim = dimensions.load_product_history(spark, folder, out_dir=str(tmp_path / "d"))
    got = sorted(((r["start_date"], r["end_date"], r["unit_price"]) for r in dim.collect()))
    assert got == [(D(2013, 1, 1), D(2013, 1, 1), None), (D(2013, 1, 2), D(2013, 1, 2), Decimal("10.00")),
                   (D(2013, 1, 3), None, None)]


def test_exact_repeats_in_an_extract_count_once(spark, make_tables, tmp_path):
    folder = make_tables({"shopper_snapshots": [
        (1, "a@x", "Ann", D(2013, 1, 1)), (1, "a@x", "Ann", D(2013, 1, 1))]})
    dim = dimensions.load_customer_history(spark, folder, out_dir=str(tmp_path / "d"))
    assert dim.count() == 1


def test_replay_resumes_and_reruns_change_nothing(spark, sf_tiny, tmp_path):
    out = str(tmp_path / "replay")
    first = sorted(map(tuple, dimensions.replay_customer_history_by_extract(
        spark, sf_tiny, out_dir=out).collect()))
    again = sorted(map(tuple, dimensions.replay_customer_history_by_extract(
        spark, sf_tiny, out_dir=out).collect()))
    assert first == again and len(first) == 4


def test_store_keys_survive_updates_and_changes_to_null(spark, make_tables, tmp_path):
    def shop(sid, name, web, phys, day):
        return (sid, name, web, phys, None, None, None, None, None, day)
    folder = make_tables({"shop_snapshots": [
        shop(1, "North", None, "1 Road", D(2013, 1, 1)),
        shop(2, "South", "s.example", None, D(2013, 1, 2)),
        shop(1, "North", None, "9 Lane", D(2013, 1, 2)),
        shop(2, "South", None, "2 Road", D(2013, 1, 3)),
    ]})
    dim = {r["store_id"]: r for r in dimensions.load_store_dimension(
        spark, folder, out_dir=str(tmp_path / "s")).collect()}
    assert dim[1]["physical_address"] == "9 Lane"
    assert dim[2]["web_address"] is None and dim[2]["physical_address"] == "2 Road"
    assert dim[1]["storekey"] == 1 and dim[2]["storekey"] == 2


def test_empty_store_extracts_fail(spark, make_tables, tmp_path):
    folder = make_tables({})
    with pytest.raises(EmptyInputError):
        dimensions.load_store_dimension(spark, folder, out_dir=str(tmp_path / "s"))


def test_status_dimension_rerun_keeps_keys_and_appends_new(spark, make_tables, tmp_path):
    ts = dt.datetime(2018, 3, 1, 10)
    first = make_tables({"purchases": [(1, ts, 1, "COMPLETE", 1), (2, ts, 1, "CANCELLED", 1)]})
    out = str(tmp_path / "status")
    a = sorted(map(tuple, order_status.load_order_status_dimension(spark, first, out).collect()))
    b = sorted(map(tuple, order_status.load_order_status_dimension(spark, first, out).collect()))
    assert a == b and len(a) == 2
    later = make_tables({"purchases": [(3, ts, 1, "COMPLETE ", 1)]})
    c = dict((s, k) for k, s in order_status.load_order_status_dimension(spark, later, out).collect())
    assert {s: k for k, s in a}.items() <= c.items()
    assert c["COMPLETE "] > max(k for k, _ in a)


def test_shipment_type1_overwrites_keeps_absent_and_rerun_is_stable(spark, make_tables, tmp_path):
    out = str(tmp_path / "ship")
    first = make_tables({"deliveries": [(1, 1, 1, "A Town\nUSA", "CREATED"),
                                        (2, 1, 1, "B Town", "CREATED")]})
    dimensions.load_shipment_dimension(spark, first, out)
    later = make_tables({"deliveries": [(1, 1, 1, "A Town\nUSA", "DELIVERED"),
                                        (3, 1, 1, "C Town  ", "CREATED")]})
    once = sorted(map(tuple, dimensions.load_shipment_dimension(spark, later, out).collect()))
    twice = sorted(map(tuple, dimensions.load_shipment_dimension(spark, later, out).collect()))
    assert once == twice == [(1, "A Town\nUSA", "DELIVERED"), (2, "B Town", "CREATED"),
                             (3, "C Town  ", "CREATED")]


def test_empty_customer_source_leaves_the_stage_untouched(spark, make_tables, tmp_path):
    out = str(tmp_path / "stage")
    full = make_tables({"shoppers": [(1, "a@x", "Ann ")]})
    assert dimensions.extract_customer_stage(spark, full, out).collect()[0]["full_name"] == "Ann "
    empty = make_tables({})
    with pytest.raises(EmptyInputError):
        dimensions.extract_customer_stage(spark, empty, out)
    from ledgerloom.operators.sinks import read_latest
    assert read_latest(spark, out).count() == 1


def test_inventory_keys_kept_and_assigned_above_the_largest(spark, make_tables, tmp_path):
    folder = make_tables({"stock_levels": [(10, 1, 1, 5), (None, 1, 2, -3), (None, 2, 2, 7),
                                           (None, 2, 2, 8)]})
    dim = dimensions.load_inventory_dimension(spark, folder, str(tmp_path / "inv")).collect()
    keys = [r["inventorykey"] for r in dim]
    assert len(keys) == len(set(keys)) == 4
    assert 10 in keys and all(k > 10 for k in keys if k != 10)
    assert sorted((r["store_id"], r["product_id"], r["product_inventory"]) for r in dim) == \
        [(1, 1, 5), (1, 2, -3), (2, 2, 7), (2, 2, 8)]


def test_classify_changes_labels_every_case(spark, make_tables):
    folder = make_tables({"shopper_snapshots": [
        (1, "a@x", "Ann", D(2013, 1, 1)), (2, "b@x", "Bo", D(2013, 1, 1)),
        (3, "c@x", "Cy", D(2013, 1, 1)),
        (1, "a@x", "Ann", D(2013, 1, 2)), (2, "B@x", "Bo", D(2013, 1, 2)),
        (4, "d@x", "Di", D(2013, 1, 2)),
    ]})
    got = {(r["snapshot_date"].day, r["customer_id"]): r["change_type"]
           for r in dimensions.classify_customer_changes(spark, folder).collect()}
    assert got == {(1, 1): "new", (1, 2): "new", (1, 3): "new", (2, 1): "unchanged",
                   (2, 2): "changed", (2, 3): "missing", (2, 4): "new"}
