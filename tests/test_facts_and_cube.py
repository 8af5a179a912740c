"""Hand-made cases for the order fact, its reconciliations and the cube measures."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerloom.plans import cube, facts

TS = dt.datetime(2019, 5, 6, 12, 30)


def _shop(sid, name):
    return (sid, name, f"{name.lower()}.example", None, None, None, None, None, None, None, None)


def test_fact_groups_lines_with_mean_price_and_summed_quantity(spark, make_tables, tmp_path):
    folder = make_tables({
        "purchases": [(1, TS, 5, "COMPLETE", 2)],
        "order_lines": [(1, 1, 9, Decimal("10.00"), 1, 70), (1, 2, 9, Decimal("20.00"), 3, 70),
                        (1, 3, 8, Decimal("5.00"), 2, None)],
        "deliveries": [(70, 2, 5, "Town", "DELIVERED")],
        "shops": [_shop(2, "North")],
        "goods": [(9, "Coat", None, None, None, None, None, None, None)],
    })
    fact = facts.load_order_fact(spark, folder, out_dir=str(tmp_path / "f")).collect()
    assert len(fact) == 1
    row = fact[0]
    assert (row["unit_price"], row["quantity"], row["datekey"], row["customerkey"],
            row["storekey"]) == (Decimal("15.00"), 4, 20190506, 5, 2)
    # Cube revenue uses the mean price (60.00); line revenue would be 70.00.
    measures = cube.cube_measures(spark, folder).collect()[0]
    assert measures["revenue"] == Decimal("60.00")
    assert measures["sum_unit_price"] == Decimal("15.00")
    recon = {r["route"]: (r["line_count"], r["quantity"])
             for r in facts.fact_quantity_reconciliation(spark, folder).collect()}
    assert recon == {"fact": (2, 4), "no_shipment": (1, 2), "unknown_order": (0, 0),
                     "source": (3, 6)}


def test_mean_price_rounds_half_up_to_cents(spark, make_tables, tmp_path):
    folder = make_tables({
        "purchases": [(1, TS, 5, "COMPLETE", 2)],
        "order_lines": [(1, 1, 9, Decimal("1.00"), 1, 70), (1, 2, 9, Decimal("1.01"), 1, 70)],
    })
    fact = facts.load_order_fact(spark, folder, out_dir=str(tmp_path / "f")).collect()
    assert fact[0]["unit_price"] == Decimal("1.01")


def test_ratio_of_sums_is_not_a_mean_of_ratios(spark, make_tables):
    folder = make_tables({
        "purchases": [(1, TS, 5, "COMPLETE", 2), (2, TS, 5, "COMPLETE", 2)],
        "order_lines": [(1, 1, 9, Decimal("10.00"), 1, 70), (2, 1, 9, Decimal("20.00"), 3, 71)],
        "goods": [(9, "Coat", None, None, None, None, None, None, None)],
    })
    rows = {r["product_name"]: r for r in cube.cube_avg_price(spark, folder).collect()}
    assert rows["Coat"]["avg_price"] == 17.5
    assert rows["Coat"]["mean_unit_price"] == 15.0
    assert rows[None]["revenue"] == Decimal("70.00")


def test_kpi_status_compares_exact_decimals(spark, make_tables):
    day = [dt.datetime(2018, 1, 1), dt.datetime(2019, 1, 1), dt.datetime(2020, 1, 1)]
    folder = make_tables({
        "purchases": [(i + 1, day[i], 5, "COMPLETE", 2) for i in range(3)],
        "order_lines": [(1, 1, 9, Decimal("99999.99"), 1, 70),
                        (2, 1, 9, Decimal("100000.00"), 1, 71),
                        (3, 1, 9, Decimal("100000.01"), 1, 72)],
        "shops": [_shop(2, "North")],
    })
    status = {r["c_year"]: r["status"] for r in cube.cube_sales_kpi(spark, folder).collect()
              if r["level"] == 0}
    assert status == {2018: -1, 2019: 0, 2020: 1}


def test_summary_reaggregates_to_the_fact(spark, sf_tiny, tmp_path):
    summary = cube.cube_summary_table(spark, sf_tiny, out_dir=str(tmp_path / "s"))
    by_store = {r["storekey"]: (r["revenue"], r["fact_count"], r["min_unit_price"])
                for r in cube.reaggregate_summary(summary, ["storekey"]).collect()}
    fact = facts.order_fact_frame(spark, sf_tiny)
    from pyspark.sql import functions as F
    direct = {r["storekey"]: (r["revenue"], r["fact_count"], r["min_unit_price"])
              for r in fact.groupBy("storekey").agg(
                  F.sum(F.col("unit_price") * F.col("quantity")).cast("decimal(38,2)")
                  .alias("revenue"), F.count("*").alias("fact_count"),
                  F.min("unit_price").alias("min_unit_price")).collect()}
    assert by_store == direct


def test_incremental_load_resumes_without_duplicates(spark, sf_tiny, tmp_path):
    out = str(tmp_path / "inc")
    first = sorted(map(tuple, facts.incremental_daily_fact_load(
        spark, sf_tiny, out_dir=out, days_per_step=200).collect()))
    second = sorted(map(tuple, facts.incremental_daily_fact_load(
        spark, sf_tiny, out_dir=out, days_per_step=200).collect()))
    assert first == second
    total = sum(r[2] for r in first)
    direct = facts.order_fact_frame(spark, sf_tiny).agg({"quantity": "sum"}).first()[0]
    assert total == direct


def test_rerun_of_fact_by_month_overwrites(spark, sf_tiny, tmp_path):
    out = str(tmp_path / "m")
    a = sorted(map(tuple, facts.write_fact_by_month(spark, sf_tiny, out).collect()))
    b = sorted(map(tuple, facts.write_fact_by_month(spark, sf_tiny, out).collect()))
    assert a == b


def test_version_lookup_includes_the_end_date(spark, make_tables):
    folder = make_tables({
        "purchases": [(1, dt.datetime(2018, 1, 2, 23, 59), 5, "COMPLETE", 2)],
        "order_lines": [(1, 1, 9, Decimal("10.00"), 1, 70)],
        "shopper_snapshots": [(5, "a@x", "Ann", dt.date(2018, 1, 1)),
                              (5, "b@x", "Ann", dt.date(2018, 1, 3))],
        "goods_snapshots": [(9, "Coat", None, None, None, None, None, dt.date(2018, 1, 3))],
    })
    row = facts.resolve_fact_member_keys(spark, folder).collect()[0]
    assert row["customer_version_start"] == dt.date(2018, 1, 1)
    assert row["product_version_start"] is None and row["productkey"] is None
    assert facts.unresolved_fact_rows(spark, folder).count() == 1
