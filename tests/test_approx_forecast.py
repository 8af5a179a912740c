"""Approximate answers stay inside their stated bounds; the forecast beats naive baselines."""

from __future__ import annotations

from pyspark.sql import functions as F

from table_checks import duck_for
from ledgerloom.plans import approx, forecast
from ledgerloom.sources.tables import Tables


def test_distinct_customer_estimates_within_bounds(spark, sf_small):
    est = {(r["store_id"], r["order_month"]): (r["customers_estimate"], r["orders"])
           for r in approx.approx_distinct_customers_by_store_month(spark, sf_small).collect()}
    exact = duck_for(sf_small).execute(approx.DISTINCT_CUSTOMERS_BY_STORE_MONTH_EXACT_SQL).fetchall()
    assert len(exact) == len(est)
    for store, month, customers, orders in exact:
        got, got_orders = est[(store, month)]
        assert got_orders == orders
        if customers <= 100:
            assert abs(got - customers) <= 2
        else:
            assert abs(got - customers) <= 0.05 * customers


def test_percentiles_within_rank_error(spark, sf_small):
    got = {r["store_id"]: r for r in approx.approx_order_total_percentiles(spark, sf_small).collect()}
    totals = {}
    for store, total in duck_for(sf_small).execute(approx.ORDER_TOTALS_BY_STORE_SQL).fetchall():
        totals.setdefault(store, []).append(total)
    for store, values in totals.items():
        row = got[store]
        assert row["orders"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            share = sum(v <= row[col] for v in values) / len(values)
            assert abs(share - q) <= 0.01 + 1e-9


def test_forecast_beats_naive_baselines_on_a_held_out_month(spark, sf_small):
    units = forecast.monthly_units(Tables(spark, sf_small))
    last = units.agg(F.max("month")).first()[0]
    held_out = last - 1
    predicted = forecast.forecast_from(units, held_out - 1)
    key = ["product_id", "store_id"]
    actual = units.filter(F.col("month") == held_out).select(*key, F.col("units").alias("actual"))
    previous = units.filter(F.col("month") == held_out - 1).select(
        *key, F.col("units").alias("previous"))
    joined = predicted.join(actual, key, "full").join(previous, key, "left").fillna(
        {"forecast_units": 0.0, "actual": 0, "previous": 0})
    err = joined.agg(
        F.sum(F.abs(F.col("forecast_units") - F.col("actual"))).alias("model"),
        F.sum(F.abs(F.col("previous") - F.col("actual"))).alias("last_month"),
        F.sum("forecast_units").alias("forecast_total"),
        F.sum("actual").alias("actual_total")).first()
    assert err["model"] < err["last_month"]
    assert abs(err["forecast_total"] - err["actual_total"]) <= 0.2 * err["actual_total"]
