"""Small made-up cases for customer scores, merged accounts, fulfilment, stock moves and baskets."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from table_checks import assert_same_rows, duck_for, rows_of_spark
from ledgerloom.plans import customers, fulfilment

JOBS = [(customers.score_customers, customers.SCORE_CUSTOMERS_SQL),
        (customers.merge_customer_accounts, customers.MERGE_CUSTOMER_ACCOUNTS_SQL),
        (fulfilment.track_order_fulfilment, fulfilment.TRACK_ORDER_FULFILMENT_SQL),
        (fulfilment.rebalance_stock, fulfilment.REBALANCE_STOCK_SQL),
        (fulfilment.products_bought_together, fulfilment.PRODUCTS_BOUGHT_TOGETHER_SQL)]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_whole_tables_match_the_reference_sql(spark, sf_small, odd_dir, job, sql):
    for folder in (sf_small, odd_dir):
        assert_same_rows(job(spark, folder), duck_for(folder), sql)


@pytest.mark.parametrize("job", [j[0] for j in JOBS], ids=[j[0].__name__ for j in JOBS])
def test_empty_tables(spark, make_tables, job):
    assert job(spark, make_tables({})).collect() == []


def order(i, customer=1, status="COMPLETE", store=1, day=1):
    return i, dt.datetime(2020, 3, day, 12), customer, status, store


def line(i, product=1, quantity=1, shipment=None, number=1):
    return i, number, product, Decimal("2.00"), quantity, shipment


def test_equal_customers_get_equal_scores(spark, make_tables):
    folder = make_tables({"purchases": [order(i, customer=i, day=1 + i // 4) for i in range(1, 6)],
                          "order_lines": [line(i, quantity=i) for i in range(1, 6)]})
    got = {r["customer_id"]: tuple(r)[4:] for r in customers.score_customers(spark, folder).collect()}
    assert got == {1: (1, 1, 1), 2: (1, 1, 2), 3: (1, 1, 3), 4: (4, 1, 4), 5: (4, 1, 5)}


def test_accounts_are_linked_through_others(spark, make_tables):
    folder = make_tables({
        "shoppers": [(1, "a@x.test", "Ann  Lee"), (2, "A@X.test ", "Ann L."), (3, "c@x.test", "ann l."), (4, "d@x.test", "Ann L.")],
        "deliveries": [(1, 1, 2, "1 Main St", "CREATED"), (2, 1, 3, "1  main st", "CREATED"), (3, 1, 4, "2 Main St", "CREATED")]})
    assert rows_of_spark(customers.merge_customer_accounts(spark, folder)) == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1)]


def test_contradicting_statuses(spark, make_tables):
    folder = make_tables({
        "purchases": [order(1), order(2), order(3, status="SHIPPED"), order(4)],
        "order_lines": [line(1, shipment=1), line(1, shipment=2, number=2), line(2, shipment=1), line(2, shipment=9, number=2), line(3, shipment=2)],
        "deliveries": [(1, 1, 1, "x", "DELIVERED"), (2, 1, 1, "x", "SHIPPED")]})
    assert rows_of_spark(fulfilment.track_order_fulfilment(spark, folder)) == [
        (1, "COMPLETE", 2, 1, 0, "SHIPPED", True), (2, "COMPLETE", 2, 1, 1, "DELIVERED", False),
        (3, "SHIPPED", 1, 0, 0, "SHIPPED", False), (4, "COMPLETE", 0, 0, 0, None, False)]


def test_surplus_fills_shortages_in_store_order(spark, make_tables):
    folder = make_tables({
        "stock_levels": [(1, 1, 7, 5), (2, 2, 7, 4), (3, 3, 7, -2)],
        "purchases": [order(1, store=3), order(2, store=4)],
        "order_lines": [line(1, product=7, quantity=3), line(2, product=7, quantity=10)]})
    assert rows_of_spark(fulfilment.rebalance_stock(spark, folder)) == [(7, 1, 3, 3), (7, 1, 4, 2), (7, 2, 4, 4)]


def test_pairs_count_each_order_once(spark, make_tables):
    folder = make_tables({"order_lines": [line(1, 1), line(1, 2, number=2), line(1, 2, number=3), line(2, 1), line(2, 2), line(3, 1), line(4, 3)]})
    assert rows_of_spark(fulfilment.products_bought_together(spark, folder, min_orders=2)) == [
        (1, 2, 2, 0.5, round(2 / 3, 9), 1.0, round(4 / 3, 9))]
