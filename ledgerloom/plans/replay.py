"""Replaying the star's refresh extract by extract, as nightly runs would have built it.

Every run brings the extracts of one date into the customer, product and store dimensions and
adds the orders entered before that date to the fact; a last run adds the remaining orders.
Tables are written first and then named together in one log record.  Readers follow the
newest record, so a run that stops between two tables shows none of them, and the next call
starts that run again from the tables that the record before it names.

A record's name is made from its run's date and order range and from the record before it.
When further extracts or orders arrive, the runs that they don't touch keep their records
and the others are done anew.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import order_date
from ledgerloom.functions.money import SUM_TYPE, line_amount
from ledgerloom.operators.keys import keys_after_max, sequential_keys
from ledgerloom.operators.scd import scd1_merge, scd2_step
from ledgerloom.operators.sinks import done_steps, mark_done, publish, read_all_versions, read_version
from ledgerloom.plans.dimensions import CUSTOMER_HISTORY_SQL, PRODUCT_HISTORY_SQL
from ledgerloom.plans.facts import ORDER_FACT_CTE, fact_rows
from ledgerloom.session import input_folder
from ledgerloom.sources.schemas import CUSTOMER_ATTRIBUTES, PRODUCT_ATTRIBUTES, STORE_ATTRIBUTES
from ledgerloom.sources.tables import Tables

DIMENSIONS = ("customers", "products", "stores")


def store_step(dim: DataFrame | None, extract: DataFrame) -> DataFrame:
    """Apply one store extract: known stores keep their key and take its values, new ones get the next keys."""
    merged = scd1_merge(dim, extract, "store_id", STORE_ATTRIBUTES)
    columns = ["storekey", "store_id", *STORE_ATTRIBUTES]
    if dim is None:
        return sequential_keys(merged, ["store_id"], "storekey").select(*columns)
    new = keys_after_max(merged.filter("change_type = 'new'"), dim, "storekey", ["store_id"], "storekey")
    return merged.join(dim.select("storekey", "store_id"), "store_id").select(*columns).union(new.select(*columns))


def planned_runs(t: Tables) -> list[tuple[dt.date | None, int, int]]:
    """``(extract date, first order id, order id after the last)`` of every run.

    Orders are entered by id, so those entered before a day are the ones below the first
    order that is dated on it or later.  One pass finds these ids for all dates.
    """
    extracts = t.shop_snapshots.select("snapshot_date").union(t.goods_snapshots.select("snapshot_date")).union(
        t.shopper_snapshots.select("snapshot_date"))
    dates = sorted(r[0] for r in extracts.distinct().collect())  # one row for each extract
    day = order_date()
    found = t.purchases.agg(F.min("order_id"), F.max("order_id") + 1, *[
        F.min(F.when(day >= F.lit(d), F.col("order_id"))) for d in dates]).first()
    first, end = found[0] or 0, found[1] or 0
    ends = [end if bound is None else bound for bound in found[2:]] + [end]
    # A later date's first order has the same or a higher id, so the ranges follow each other.
    return list(zip([*dates, None], [first, *ends[:-1]], ends))


def _apply_run(spark: SparkSession, t: Tables, out: str, before: dict, run: tuple[dt.date | None, int, int]) -> dict:
    """Write the tables of one run and return their versions."""
    date, first, end = run
    after = dict(before)

    def apply(name: str, extract: DataFrame, step) -> None:
        rows = extract.filter(F.col("snapshot_date") == F.lit(date))
        dim = read_version(spark, f"{out}/{name}", before[name]) if name in before else None
        if rows.limit(1).count():
            after[name] = publish(step(dim, rows), f"{out}/{name}")

    if date is not None:
        apply("customers", t.shopper_snapshots, lambda dim, rows: scd2_step(
            dim, rows, date, "customer_id", CUSTOMER_ATTRIBUTES, "customerkey"))
        apply("products", t.goods_snapshots, lambda dim, rows: scd2_step(
            dim, rows, date, "product_id", PRODUCT_ATTRIBUTES, "productkey"))
        apply("stores", t.shop_snapshots, store_step)
    entered = (F.col("order_id") >= first) & (F.col("order_id") < end)
    rows = fact_rows(t.order_lines.filter(entered).dropDuplicates(), t.purchases.filter(entered))
    after["fact"] = [*before.get("fact", []), publish(rows, f"{out}/fact")]
    return after


def replay(spark: SparkSession, sf_dir: str, out: str) -> list[dict]:
    """Do all runs that have no record yet; returns the table versions after each run."""
    t, log = Tables(spark, sf_dir), f"{out}/runs"
    done = done_steps(spark, log)
    tables: dict = {}
    name, states = "", []
    for run in planned_runs(t):
        name = hashlib.sha256(f"{name} {run}".encode()).hexdigest()[:16]
        if name not in done:
            done[name] = json.dumps(_apply_run(spark, t, out, tables, run))
            mark_done(spark, log, {name: done[name]})
        tables = json.loads(done[name])
        states.append({"snapshot_date": run[0], **tables})
    return states


def replayed_table(spark: SparkSession, out: str, state: dict, name: str) -> DataFrame:
    """A table of the star as one run left it; the fact is made of the rows that each run added."""
    if name != "fact":
        return read_version(spark, f"{out}/{name}", state[name])
    return read_all_versions(spark, f"{out}/fact").filter(F.col("load_version").isin(state["fact"])).drop("load_version")


def replay_star_refresh(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the refresh once per extract date and report the star after every run."""
    out = out_dir or input_folder(spark, "replay_star", sf_dir)
    states = replay(spark, sf_dir, out)
    rows = [(k, s["snapshot_date"], states[k - 2]["snapshot_date"] if k > 1 else None, s["fact"][-1], *[s.get(d) for d in DIMENSIONS])
            for k, s in enumerate(states, 1)]
    report = spark.createDataFrame(rows, "run int, snapshot_date date, previous date, fact int, " + ", ".join(f"{d} int" for d in DIMENSIONS))
    for name in DIMENSIONS:
        if any(name in s for s in states):
            counts = read_all_versions(spark, f"{out}/{name}").groupBy(F.col("load_version").alias(name)).agg(F.count(F.lit(1)).alias(f"{name}_rows"))
            report = report.join(counts, name, "left")
        else:
            report = report.withColumn(f"{name}_rows", F.lit(0))
    runs = F.broadcast(report.select("fact", "previous"))  # one row for each run
    added = (read_all_versions(spark, f"{out}/fact").withColumnRenamed("load_version", "fact").join(runs, "fact").groupBy("fact").agg(
        F.count(F.lit(1)).alias("added"), F.count(F.when(F.col("order_date") < F.col("previous"), 1)).alias("late"),
        F.sum(line_amount("quantity", "unit_price")).alias("amount")))
    so_far = Window.orderBy("run")  # one row for each run
    return report.join(added, "fact", "left").select(
        "run", "snapshot_date", *[F.coalesce(f"{d}_rows", F.lit(0)).cast("long").alias(c) for d, c in
                                  zip(DIMENSIONS, ("customer_versions", "product_versions", "stores"))],
        F.coalesce(F.sum("added").over(so_far), F.lit(0)).alias("fact_rows"), F.coalesce("late", F.lit(0)).alias("late_rows"),
        F.coalesce(F.sum("amount").over(so_far), F.lit(0)).cast(SUM_TYPE).alias("revenue"))


REPLAY_STAR_REFRESH_SQL = f"""
WITH {ORDER_FACT_CTE},
c AS ({CUSTOMER_HISTORY_SQL}), p AS ({PRODUCT_HISTORY_SQL}),
d AS (SELECT snapshot_date FROM shop_snapshots UNION SELECT snapshot_date FROM goods_snapshots
      UNION SELECT snapshot_date FROM shopper_snapshots UNION ALL SELECT NULL),
r AS (SELECT row_number() OVER w AS run, snapshot_date, lag(snapshot_date) OVER w AS previous,
             coalesce(snapshot_date, DATE '9999-12-31') AS until
      FROM d WINDOW w AS (ORDER BY snapshot_date NULLS LAST)),
e AS (SELECT order_id, max(CAST(order_datetime AS DATE)) OVER (ORDER BY order_id) AS entered FROM purchases),
a AS (SELECT r.run, f.order_date < r.previous AS late, f.unit_price * f.quantity AS amount
      FROM f JOIN e USING (order_id)
      JOIN r ON e.entered < r.until AND (r.previous IS NULL OR e.entered >= r.previous))
SELECT r.run::INTEGER AS run, r.snapshot_date,
       (SELECT count(*) FROM c WHERE c.start_date <= r.until)::BIGINT AS customer_versions,
       (SELECT count(*) FROM p WHERE p.start_date <= r.until)::BIGINT AS product_versions,
       (SELECT count(DISTINCT store_id) FROM shop_snapshots s WHERE s.snapshot_date <= r.until)::BIGINT AS stores,
       (SELECT count(*) FROM a WHERE a.run <= r.run)::BIGINT AS fact_rows,
       (SELECT count(*) FROM a WHERE a.run = r.run AND a.late)::BIGINT AS late_rows,
       (SELECT coalesce(sum(amount), 0) FROM a WHERE a.run <= r.run)::DECIMAL(38,2) AS revenue
FROM r
"""
