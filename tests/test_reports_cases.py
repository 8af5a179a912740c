"""Hand-made cases for the reports: runs, reviews, statistics, gaps and overflow."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from ledgerloom.plans import reports


def _shop(sid, name):
    return (sid, name, f"{name.lower()}.example", None, None, None, None, None, None, None, None)


def _good(pid, name, details):
    return (pid, name, None, details, None, None, None, None, None)


def test_streak_counts_distinct_days_only(spark, make_tables):
    days = [1, 2, 2, 3, 5, 6, 7]
    folder = make_tables({
        "purchases": [(i, dt.datetime(2019, 3, d, 9 + i), 1, "COMPLETE", 1)
                      for i, d in enumerate(days)],
        "shops": [_shop(1, "North")]})
    rows = reports.store_sales_streak(spark, folder).collect()
    assert [(r["store_name"], r["consecutive_days"], r["store_mx"]) for r in rows] == \
        [("North", 3, 3)]


def test_high_value_runs_use_at_least_and_cross_the_year(spark, make_tables):
    months = [(2018, 11, "100.00"), (2018, 12, "150.00"), (2019, 1, "100.00"),
              (2019, 2, "99.99"), (2019, 3, "200.00")]
    folder = make_tables({
        "purchases": [(i, dt.datetime(y, m, 10), 7, "COMPLETE", 1)
                      for i, (y, m, _) in enumerate(months)],
        "order_lines": [(i, 1, 1, Decimal(v), 1, None) for i, (_, _, v) in enumerate(months)],
        "goods": [_good(1, "Hat", None)]})
    rows = reports.high_value_customers(spark, folder).collect()
    assert [(r["customer_id"], r["first_month"], r["num_months"], r["total_value"])
            for r in rows] == [(7, dt.date(2018, 11, 1), 3, Decimal("350.00"))]


def test_reviews_outer_and_inner_forms(spark, make_tables):
    long_text = "x" * 2000
    docs = {
        1: json.dumps({"reviews": []}),
        2: json.dumps({"reviews": [{"rating": 4}, {"rating": 2, "review": long_text}]}),
        3: '{colour:"red","reviews":[{"rating":9}]}',  # made-up invalid document
        4: None,
        5: '{"reviews":[{"rating":1,"review":"a"}]} trailing',  # made-up trailing text
    }
    folder = make_tables({"goods": [_good(pid, "Hat", d) for pid, d in docs.items()]})
    outer = {(r["product_id"], r["review_index"]): (r["rating"], r["review"], r["avg_rating"])
             for r in reports.product_reviews(spark, folder).collect()}
    assert outer[(1, None)] == (None, None, 3.0)
    assert outer[(2, 0)] == (4, None, 3.0)
    assert outer[(2, 1)] == (2, long_text, 3.0)
    assert (3, None) in outer and (4, None) in outer and (5, None) in outer
    stats = {r["product_name"]: r for r in reports.product_rating_stats(spark, folder).collect()}
    assert stats["Hat"]["number_of_reviews"] == 2


def test_rating_statistics_median_and_lowest_mode(spark, make_tables):
    doc = json.dumps({"reviews": [{"rating": r} for r in (1, 1, 2, 2)] + [{"review": "none"}]})
    folder = make_tables({"goods": [_good(1, "Hat", doc)]})
    rows = {r["product_name"]: r for r in reports.product_rating_stats(spark, folder).collect()}
    hat = rows["Hat"]
    assert (hat["number_of_reviews"], hat["product_median_rating"], hat["product_mode_rating"],
            hat["product_mean_rating"], hat["product_lowest_rating"],
            hat["product_highest_rating"]) == (5, 1.5, 1, 1.5, 1, 2)
    assert rows["TOTAL"]["number_of_reviews"] == 5


def test_empty_day_is_zero_and_empty_month_is_null(spark, make_tables):
    folder = make_tables({
        "purchases": [(1, dt.datetime(2018, 2, 4, 8), 1, "CANCELLED", 1)],
        "order_lines": [(1, 1, 1, Decimal("2.50"), 2, None)]})
    daily = {r["sale_day"]: r for r in reports.daily_sales(spark, folder).collect()}
    assert len(daily) == 433
    assert daily[dt.date(2018, 2, 4)]["value_of_orders"] == Decimal("5.00")
    assert daily[dt.date(2018, 2, 4)]["sale_date"] == "04-FEB-2018"
    assert daily[dt.date(2018, 2, 5)]["number_of_orders"] == 0
    matrix = reports.monthly_sales_matrix(spark, folder).collect()[0]
    assert matrix["feb_value"] == Decimal("5.00") and matrix["mar_value"] is None


def test_item_list_overflow_keeps_whole_names(spark, make_tables):
    name = "N" * 998
    folder = make_tables({
        "purchases": [(1, dt.datetime(2019, 1, 1), 3, "COMPLETE", 1)],
        "shoppers": [(3, "c@x", "Cy")],
        "order_lines": [(1, i, i, Decimal("1.00"), 1, None) for i in range(1, 7)],
        "goods": [_good(i, name, None) for i in range(1, 7)]})
    row = reports.customer_order_products(spark, folder).collect()[0]
    # Four names and three separators make exactly 3,998 characters.
    assert row["items"] == ", ".join([name] * 4) + ", ...(2)"
    assert row["order_total"] == Decimal("6.00")


def test_store_orders_subtotals_add_up(spark, sf_tiny):
    rows = reports.store_orders(spark, sf_tiny).collect()
    grand = [r for r in rows if r["total"] == "GRAND TOTAL"][0]["total_sales"]
    assert sum(r["total_sales"] for r in rows if r["total"] == "STORE TOTAL") == grand
    assert sum(r["total_sales"] for r in rows if r["total"] == "STATUS TOTAL") == grand


def test_word_search_is_whole_word_and_case_insensitive(spark, make_tables):
    doc = json.dumps({"reviews": [{"rating": 1, "review": "TEMPA bene"},
                                  {"rating": 2, "review": "tempaX no"},
                                  {"rating": 3, "review": "très-tempa."}]})
    folder = make_tables({"goods": [_good(1, "Hat", doc)]})
    got = sorted(r["review_index"] for r in reports.review_text_search(spark, folder).collect())
    assert got == [0, 2]


def test_price_drift_uses_the_version_valid_on_the_order_day(spark, make_tables):
    def snap(pid, price, day):
        return (pid, "Hat", None if price is None else Decimal(price), None, None, None, None, day)

    jan, feb, mar = dt.date(2019, 1, 1), dt.date(2019, 2, 1), dt.date(2019, 3, 1)
    # Product 1 lists at 10.00, then 12.00, then leaves the catalogue; product 2 has no price.
    snapshots = [snap(1, "10.00", jan), snap(1, "12.00", feb), snap(2, None, jan),
                 snap(2, None, feb), snap(2, None, mar)]
    order_days = {1: dt.datetime(2018, 12, 31, 12), 2: dt.datetime(2019, 1, 31, 23),
                  3: dt.datetime(2019, 2, 1), 4: dt.datetime(2019, 3, 5), 5: dt.datetime(2019, 2, 10)}
    lines = [(1, 1, 1, Decimal("9.00"), 1, None),    # before the first extract: unpriced
             (2, 1, 1, Decimal("9.00"), 2, None),    # last day of the 10.00 version: below
             (2, 2, 2, Decimal("5.00"), 1, None),    # no list price: unpriced
             (3, 1, 1, Decimal("12.00"), 1, None),   # at list
             (3, 1, 1, Decimal("12.00"), 1, None),   # exact repeat, counted once
             (4, 1, 1, Decimal("13.00"), 1, None),   # after the product left: unpriced
             (5, 1, 1, Decimal("12.50"), 2, None),   # above list
             (99, 1, 1, Decimal("1.00"), 1, None)]   # unknown order: not a sale
    folder = make_tables({
        "goods_snapshots": snapshots, "order_lines": lines,
        "purchases": [(o, ts, 1, "COMPLETE", 1) for o, ts in order_days.items()]})
    got = {r["product_id"]: r.asDict() for r in reports.product_price_drift(spark, folder).collect()}
    assert got[1] == {"product_id": 1, "lines": 5, "priced_lines": 3, "below_list_lines": 1,
                      "at_list_lines": 1, "above_list_lines": 1, "list_value": Decimal("56.00"),
                      "paid_value": Decimal("55.00"), "discount_value": Decimal("1.00"),
                      "discount_share": 0.0179}
    assert got[2] == {"product_id": 2, "lines": 1, "priced_lines": 0, "below_list_lines": 0,
                      "at_list_lines": 0, "above_list_lines": 0, "list_value": None,
                      "paid_value": None, "discount_value": None, "discount_share": None}
