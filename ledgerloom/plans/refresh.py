"""The nightly end-to-end refresh of the star schema.

Steps run in dependency order: typed ingest, calendar, the dimensions, the
order fact and the cube summary.  The ingest step is reported by its order
lines.  Each step writes its table as a new
version and is then recorded in the run's progress log; rerunning after a
stop skips the recorded steps and continues with the first unfinished one.
Nothing is appended to a table twice, since each step writes its table whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.sinks import done_steps, latest_version, mark_done, publish, read_version
from ledgerloom.plans import cube, dimensions, facts, quality
from ledgerloom.plans.order_status import load_order_status_dimension
from ledgerloom.session import input_folder
from ledgerloom.sources.tables import Tables


def _calendar(spark: SparkSession, t: Tables) -> DataFrame:
    years = t.purchases.agg(F.min(F.year("order_datetime")).alias("lo"),
                            F.max(F.year("order_datetime")).alias("hi")).first()
    return dimensions.calendar(spark, int(years["lo"]), int(years["hi"]))


def refresh_star_schema(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the refresh, or resume the one that was stopped, and report each step's table
    version and row count.  A finished run is closed, so the next call reads all tables anew."""
    t = Tables(spark, sf_dir)
    out = out_dir or input_folder(spark, "star", sf_dir)
    closed = f"{out}/progress/closed"
    run = len(done_steps(spark, closed)) + 1
    log = f"{out}/progress/run-{run}"
    done = done_steps(spark, log)

    def step(name: str, build, table: str | None = None) -> None:
        """Build a table unless the run has it already, and record its version and rows."""
        if name not in done:
            build()
            path = f"{out}/{table or name}"
            version = latest_version(spark, path)
            done[name] = f"{version} {read_version(spark, path, version).count()}"
            mark_done(spark, log, {name: done[name]})

    step("ingest", lambda: quality.ingest_operational_tables(spark, sf_dir, f"{out}/ingest"),
         "ingest/order_lines")
    step("dim_date", lambda: publish(_calendar(spark, t), f"{out}/dim_date"))
    step("dim_order_status", lambda: load_order_status_dimension(spark, sf_dir, f"{out}/dim_order_status"))
    step("dim_shipments", lambda: dimensions.load_shipment_dimension(spark, sf_dir, f"{out}/dim_shipments"),
         "dim_shipments/dim")
    step("dim_stores", lambda: dimensions.load_store_dimension(spark, sf_dir, f"{out}/dim_stores"))
    step("dim_customers", lambda: dimensions.load_customer_history(spark, sf_dir, f"{out}/dim_customers"))
    step("dim_products", lambda: dimensions.load_product_history(spark, sf_dir, f"{out}/dim_products"))
    step("dim_inventory", lambda: dimensions.load_inventory_dimension(spark, sf_dir, f"{out}/dim_inventory"),
         "dim_inventory/dim")
    step("fact_orders", lambda: facts.load_order_fact(spark, sf_dir, f"{out}/fact_orders",
                                                      f"{out}/dim_order_status"), "fact_orders/fact")
    step("cube_summary", lambda: cube.cube_summary_table(spark, sf_dir, f"{out}/cube_summary"))
    mark_done(spark, closed, {str(run): ""})
    return spark.createDataFrame([(name, *map(int, detail.split())) for name, detail in done.items()],
                                 "step string, version int, rows long")
