"""Each quality rule finds one planted violation; a NULL reference passes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerloom.operators.checks import EmptyInputError
from ledgerloom.plans import quality

TS = dt.datetime(2019, 1, 1)


@pytest.fixture
def planted(make_tables):
    return make_tables({
        "shops": [(1, "North", None, None, None, None, None, None, None, None, None),
                  (2, "North", "n.example", None, None, None, None, None, None, None, None)],
        "goods": [(1, "Hat", None, '{"a":1', None, None, None, None, None),
                  (2, "Hat", None, None, None, None, None, None, None)],
        "shoppers": [(1, "a@x", "Ann"), (2, "a@x", "Bo"), (3, "A@x", "Cy")],
        "purchases": [(1, TS, 1, "COMPLETE", 1), (2, TS, 9, "complete", 1)],
        "order_lines": [(1, 1, 1, Decimal("1.00"), 1, None), (1, 1, 1, Decimal("1.00"), 1, None),
                        (1, 2, 1, Decimal("1.00"), 1, None), (5, 1, 2, Decimal("1.00"), 1, 44)],
        "deliveries": [(1, 1, 1, "x" * 600, "LOST")],
        "stock_levels": [(None, 1, 1, 3), (None, 1, 1, 4), (7, 3, 1, 1)],
    })


def test_check_each_rule(spark, planted):
    pk = {(r["table_name"], r["key_value"], r["violation"]): r["row_count"]
          for r in quality.check_primary_key(spark, planted).collect()}
    assert pk == {("order_lines", "1|1", "duplicate"): 2}
    uq = {(r["rule"], r["value"]): r["row_count"]
          for r in quality.check_unique(spark, planted).collect()}
    assert uq == {("shoppers.email_address", "a@x"): 2, ("shops.store_name", "North"): 2,
                  ("order_lines.product_id,order_id", "1|1"): 3,
                  ("stock_levels.store_id,product_id", "1|1"): 2}
    fk = {(r["rule"], r["missing_value"]): r["row_count"]
          for r in quality.check_foreign_key(spark, planted).collect()}
    assert fk == {("purchases.customer_id", 9): 1, ("order_lines.order_id", 5): 1,
                  ("order_lines.shipment_id", 44): 1, ("stock_levels.store_id", 3): 1}
    dom = {(r["rule"], r["bad_value"]) for r in quality.check_domain(spark, planted).collect()}
    assert dom == {("purchases.order_status", "complete"), ("deliveries.shipment_status", "LOST")}
    assert [r["store_id"] for r in quality.check_row_rule(spark, planted).collect()] == [1]
    assert [r["product_id"] for r in quality.check_json(spark, planted).collect()] == [1]
    cols = {(r["table_name"], r["column_name"], r["rule"]): r["rows"]
            for r in quality.check_columns(spark, planted).collect()}
    assert cols == {("deliveries", "delivery_address", "max_length"): 1}


def test_quarantine_reasons(spark, planted, tmp_path):
    got = {r["reason"]: r["row_count"]
           for r in quality.quarantine_order_lines(spark, planted, str(tmp_path / "q")).collect()}
    assert got == {"repeated_row": 1, "product_twice_in_order": 3, "unknown_order": 1,
                   "unknown_shipment": 1}


def test_ingest_rejects_broken_rows_and_fails_on_empty(spark, planted, make_tables, tmp_path):
    got = {r["table_name"]: (r["rows_read"], r["rows_loaded"], r["rows_rejected"])
           for r in quality.ingest_operational_tables(spark, planted, str(tmp_path / "i")).collect()}
    assert got["deliveries"] == (1, 0, 1) and got["order_lines"] == (4, 4, 0)
    with pytest.raises(EmptyInputError):
        quality.ingest_operational_tables(spark, make_tables({}), str(tmp_path / "j"))


def test_not_empty_names_the_empty_table(spark, make_tables):
    folder = make_tables({"shops": [(1, "N", "w", None, None, None, None, None, None, None,
                                     None)]})
    with pytest.raises(EmptyInputError, match="goods"):
        quality.check_not_empty(spark, folder)
