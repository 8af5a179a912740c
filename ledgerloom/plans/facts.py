"""The order fact: routing of order lines, the fact load and its reconciliations.

A line reaches the fact when its order exists and it has a shipment.  Kept
lines are grouped per (order, product, shipment) with the mean line price
(rounded half up to cents) and the summed quantity; the order gives the
customer, store, date key and status.  Lines are joined to orders once and
the aggregation reuses the join's partitioning on ``order_id``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import datekey, month_start, order_date
from ledgerloom.functions.money import SUM_TYPE, cents_mean, line_amount, mean_price_half_up
from ledgerloom.operators.keys import sequential_keys
from ledgerloom.operators.scd import history_from_snapshots
from ledgerloom.operators.sinks import clustered, done_steps, mark_done, publish, read_version
from ledgerloom.plans.common import distinct_lines
from ledgerloom.plans.order_status import load_order_status_dimension, order_status_dimension
from ledgerloom.session import input_folder
from ledgerloom.sources.schemas import CUSTOMER_ATTRIBUTES, PRODUCT_ATTRIBUTES
from ledgerloom.sources.tables import Tables

ROUTES = ("unknown_order", "no_shipment", "fact")


def route_lines(t: Tables) -> DataFrame:
    """Distinct order lines with ``route``: the first of 'unknown_order', 'no_shipment', 'fact'."""
    orders = t.purchases.select("order_id", F.lit(True).alias("_has_order"))
    routed = distinct_lines(t).join(orders, "order_id", "left")
    route = (F.when(F.col("_has_order").isNull(), "unknown_order")
             .when(F.col("shipment_id").isNull(), "no_shipment").otherwise("fact"))
    return routed.withColumn("route", route).drop("_has_order")


def group_fact_rows(lines: DataFrame) -> DataFrame:
    """Fact rows (without the status key) from shipped lines that hold their order's columns."""
    grouped = lines.groupBy("order_id", "product_id", "shipment_id", "customer_id", "store_id",
                            "order_status", order_date().alias("order_date")).agg(
        *mean_price_half_up("unit_price"), F.sum("quantity").cast("long").alias("quantity"))
    return grouped.select(
        "order_id", F.col("customer_id").alias("customerkey"), F.col("store_id").alias("storekey"),
        F.col("product_id").alias("productkey"), F.col("shipment_id").alias("shipmentkey"),
        datekey("order_date").alias("datekey"), "order_status", "order_date",
        cents_mean().alias("unit_price"), "quantity")


def shipped_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines with a shipment and a known order, with the order's columns."""
    return lines.filter(F.col("shipment_id").isNotNull()).join(
        orders.select("order_id", "customer_id", "store_id", "order_status", "order_datetime"),
        "order_id")


def fact_rows(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Fact rows (without the status key) from distinct lines and orders."""
    return group_fact_rows(shipped_lines(lines, orders))


FACT_COLUMNS = ("order_id", "customerkey", "storekey", "productkey", "shipmentkey", "datekey",
                "order_status", "orderstatuskey", "unit_price", "quantity")


def order_fact(t: Tables, status_dim: DataFrame | None = None) -> DataFrame:
    """The order fact with ``order_date`` (for partitioning) beside the contract columns."""
    rows = fact_rows(distinct_lines(t), t.purchases)
    dim = status_dim if status_dim is not None else order_status_dimension(t.purchases, None)
    return rows.join(dim, "order_status", "left").select(*FACT_COLUMNS, "order_date")


def rejected_lines(t: Tables) -> DataFrame:
    """Distinct lines kept out of the fact, with ``reason`` 'unknown_order' or 'no_shipment'."""
    return route_lines(t).filter(F.col("route") != "fact").withColumnRenamed("route", "reason")


def order_fact_frame(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The order fact as a DataFrame, without writing it."""
    return order_fact(Tables(spark, sf_dir)).select(*FACT_COLUMNS)


def load_order_fact(spark: SparkSession, sf_dir: str, out_dir: str | None = None,
                    status_dir: str | None = None) -> DataFrame:
    """Replace the order fact whole (partitioned by order month) and write the rejected
    lines with their reason; returns the fact as written.

    Status keys are those of the stored status dimension in ``status_dir``, to which
    unseen statuses are added first.
    """
    t = Tables(spark, sf_dir)
    statuses = load_order_status_dimension(spark, sf_dir, status_dir)
    out = out_dir or input_folder(spark, "order_fact", sf_dir)
    fact = clustered(order_fact(t, statuses).withColumn("order_month", month_start("order_date"))
                     .drop("order_date"), ["order_month"], ["storekey", "productkey", "order_id"])
    version = publish(fact, f"{out}/fact", ["order_month"])
    publish(rejected_lines(t), f"{out}/rejected")
    return read_version(spark, f"{out}/fact", version).select(*FACT_COLUMNS)


ORDER_FACT_CTE = """
lines AS (SELECT DISTINCT * FROM order_lines),
st AS (SELECT order_status, row_number() OVER (ORDER BY order_status) AS orderstatuskey
       FROM (SELECT DISTINCT order_status FROM purchases)),
fact AS (
  SELECT l.order_id, p.customer_id AS customerkey, p.store_id AS storekey, l.product_id AS productkey,
         l.shipment_id AS shipmentkey,
         CAST(strftime(CAST(p.order_datetime AS DATE), '%Y%m%d') AS INTEGER) AS datekey,
         p.order_status, CAST(p.order_datetime AS DATE) AS order_date,
         CAST((2 * sum(CAST(l.unit_price * 100 AS BIGINT)) + count(*)) // (2 * count(*)) AS DECIMAL(18,0))
           / 100 AS unit_price_raw,
         sum(l.quantity)::BIGINT AS quantity
  FROM lines l JOIN purchases p USING (order_id)
  WHERE l.shipment_id IS NOT NULL
  GROUP BY l.order_id, p.customer_id, p.store_id, l.product_id, l.shipment_id, p.order_datetime,
           p.order_status),
f AS (SELECT fact.* EXCLUDE (unit_price_raw), CAST(unit_price_raw AS DECIMAL(10,2)) AS unit_price,
             st.orderstatuskey::BIGINT AS orderstatuskey
      FROM fact JOIN st USING (order_status))"""

LOAD_ORDER_FACT_SQL = f"""
WITH {ORDER_FACT_CTE}
SELECT order_id, customerkey, storekey, productkey, shipmentkey, datekey, order_status,
       orderstatuskey, unit_price, quantity FROM f
"""


# ------------------------------------------------------ reconciliations

def fact_quantity_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Line counts and quantities per route, and the source total they add up to."""
    t = Tables(spark, sf_dir)
    routed = route_lines(t)
    per_route = routed.groupBy("route").agg(F.count(F.lit(1)).alias("_n"),
                                            F.sum("quantity").alias("_q"))
    # The three route names are the report's row labels, not input data.
    routes = spark.createDataFrame([(r,) for r in ROUTES], "route string")
    rows = routes.join(per_route, "route", "left").select(
        "route", F.coalesce("_n", F.lit(0)).cast("long").alias("line_count"),
        F.coalesce("_q", F.lit(0)).cast("long").alias("quantity"))
    source = routed.agg(F.count(F.lit(1)).cast("long").alias("line_count"),
                        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity")
                        ).select(F.lit("source").alias("route"), "line_count", "quantity")
    return rows.unionByName(source)


FACT_QUANTITY_RECONCILIATION_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_lines),
r AS (SELECT CASE WHEN p.order_id IS NULL THEN 'unknown_order'
                  WHEN l.shipment_id IS NULL THEN 'no_shipment' ELSE 'fact' END AS route, l.quantity
      FROM lines l LEFT JOIN (SELECT DISTINCT order_id FROM purchases) p USING (order_id)),
routes AS (SELECT * FROM (VALUES ('unknown_order'), ('no_shipment'), ('fact')) v(route))
SELECT routes.route, count(r.route)::BIGINT AS line_count, coalesce(sum(r.quantity), 0)::BIGINT AS quantity
FROM routes LEFT JOIN r USING (route) GROUP BY routes.route
UNION ALL
SELECT 'source', count(*)::BIGINT, coalesce(sum(quantity), 0)::BIGINT FROM r
"""


def order_line_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders without lines and order ids found only in lines (full outer match)."""
    t = Tables(spark, sf_dir)
    per_order = distinct_lines(t).groupBy("order_id").agg(F.count(F.lit(1)).alias("_lines"))
    orders = t.purchases.select("order_id", F.lit(True).alias("_has_order"))
    both = orders.join(per_order, "order_id", "full")
    return both.filter(F.col("_has_order").isNull() | F.col("_lines").isNull()).select(
        F.when(F.col("_has_order").isNull(), "lines_without_order")
        .otherwise("order_without_lines").alias("side"),
        "order_id", F.coalesce("_lines", F.lit(0)).cast("long").alias("line_count"))


ORDER_LINE_RECONCILIATION_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_lines),
pl AS (SELECT order_id, count(*) AS n FROM lines GROUP BY order_id)
SELECT CASE WHEN p.order_id IS NULL THEN 'lines_without_order' ELSE 'order_without_lines' END AS side,
       coalesce(p.order_id, pl.order_id) AS order_id, coalesce(pl.n, 0)::BIGINT AS line_count
FROM purchases p FULL OUTER JOIN pl ON p.order_id = pl.order_id
WHERE p.order_id IS NULL OR pl.order_id IS NULL
"""


def order_line_amounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every distinct order line with its exact amount, under renamed columns."""
    return distinct_lines(Tables(spark, sf_dir)).select(
        "order_id", F.col("line_item_id").alias("line_no"), "product_id", "unit_price",
        "quantity", "shipment_id", line_amount().alias("line_amount"))


ORDER_LINE_AMOUNTS_SQL = """
SELECT order_id, line_item_id AS line_no, product_id, unit_price, quantity, shipment_id,
       CAST(unit_price * quantity AS DECIMAL(21,2)) AS line_amount
FROM (SELECT DISTINCT * FROM order_lines)
"""


# ------------------------------------------------------ written fact

def write_fact_by_month(spark: SparkSession, sf_dir: str, out_dir: str | None = None,
                        status_dir: str | None = None) -> DataFrame:
    """Write the fact partitioned by order month, sorted by keys within files, and report
    each partition's rows and revenue as read back.  Status keys are those of the stored dimension."""
    t = Tables(spark, sf_dir)
    out = out_dir or input_folder(spark, "fact_by_month", sf_dir)
    statuses = load_order_status_dimension(spark, sf_dir, status_dir)
    fact = clustered(order_fact(t, statuses).withColumn("order_month", month_start("order_date"))
                     .drop("order_date"), ["order_month"], ["storekey", "productkey", "order_id"])
    version = publish(fact, out, ["order_month"])
    written = read_version(spark, out, version)
    return written.groupBy("order_month").agg(
        F.count(F.lit(1)).cast("long").alias("fact_rows"),
        F.sum(line_amount("quantity", "unit_price")).cast(SUM_TYPE).alias("revenue"))


WRITE_FACT_BY_MONTH_SQL = f"""
WITH {ORDER_FACT_CTE}
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*)::BIGINT AS fact_rows,
       sum(unit_price * quantity)::DECIMAL(38,2) AS revenue
FROM f GROUP BY 1
"""


def day_fingerprints(lines: DataFrame) -> dict[str, str]:
    """For every order day, a fingerprint of its lines and orders (one row per day)."""
    rows = lines.groupBy(order_date().alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*lines.columns).cast("decimal(38,0)")).alias("hashes"))
    return {r["day"].isoformat(): f"{r['n']}:{r['hashes']}" for r in rows.collect()}


def incremental_daily_fact_load(spark: SparkSession, sf_dir: str, out_dir: str | None = None,
                                days_per_step: int = 92) -> DataFrame:
    """Load the fact day by day, resumable, each day again when its orders change.

    The progress log holds a fingerprint of each loaded day's input.  Only days
    whose fingerprint is new or different are staged, partitioned by date, and
    loaded, so late and corrected orders are picked up while other days cost
    nothing more.  Each step writes its days under a fresh run id and then records
    them; a stopped run resumes at the first unfinished day, and a day loaded twice
    is read from its latest recorded run only.
    """
    t = Tables(spark, sf_dir)
    out = out_dir or input_folder(spark, "incremental_fact", sf_dir)
    log = f"{out}/progress"
    now = day_fingerprints(shipped_lines(t.order_lines, t.purchases))
    done = done_steps(spark, log)
    todo = sorted(day for day, mark in now.items() if done.get(day, "").partition(" ")[2] != mark)
    if todo:
        statuses = load_order_status_dimension(spark, sf_dir, f"{out}/statuses")
        staged_path = f"{out}/staged-{uuid.uuid4().hex[:8]}"
        orders = t.purchases.filter(order_date().isin([dt.date.fromisoformat(d) for d in todo]))
        (clustered(shipped_lines(distinct_lines(t), orders).withColumn("staged_day", order_date()),
                   ["staged_day"], ["order_id"])
         .write.partitionBy("staged_day").parquet(staged_path))
        staged = spark.read.parquet(staged_path)
        for i in range(0, len(todo), days_per_step):
            days = todo[i:i + days_per_step]
            run = f"r{uuid.uuid4().hex[:12]}"
            lines = staged.filter(F.col("staged_day").isin([dt.date.fromisoformat(d) for d in days]))
            rows = group_fact_rows(lines).join(statuses, "order_status", "left")
            (clustered(rows.select(*FACT_COLUMNS, "order_date").withColumn("run_id", F.lit(run)),
                       ["order_date"], ["storekey", "productkey", "order_id"])
             .write.mode("append").partitionBy("order_date", "run_id").parquet(f"{out}/fact"))
            finished = {day: f"{run} {now[day]}" for day in days}
            mark_done(spark, log, finished)
            done |= finished
    return incremental_fact_summary(spark, out, {day: done[day].partition(" ")[0] for day in now})


def incremental_fact_summary(spark: SparkSession, out: str, runs: dict[str, str]) -> DataFrame:
    """Per day: fact rows and quantity of the run that loaded the day last."""
    if not runs:
        return spark.createDataFrame([], "order_date date, fact_rows long, quantity long")
    current = spark.createDataFrame(list(runs.items()), "day string, run_id string").select(
        F.to_date("day").alias("order_date"), "run_id")
    fact = spark.read.parquet(f"{out}/fact").join(F.broadcast(current), ["order_date", "run_id"], "left_semi")
    return fact.groupBy("order_date").agg(
        F.count(F.lit(1)).cast("long").alias("fact_rows"),
        F.sum("quantity").cast("long").alias("quantity"))


INCREMENTAL_DAILY_FACT_LOAD_SQL = f"""
WITH {ORDER_FACT_CTE}
SELECT order_date, count(*)::BIGINT AS fact_rows, sum(quantity)::BIGINT AS quantity FROM f GROUP BY 1
"""


# ------------------------------------------------------ member versions

def customer_versions(t: Tables) -> DataFrame:
    """Type 2 customer versions with their surrogate ``customerkey``.

    Keys follow the start date, so later extracts add keys and change none.
    """
    hist = history_from_snapshots(t.shopper_snapshots, "customer_id", CUSTOMER_ATTRIBUTES)
    return sequential_keys(hist, ["start_date", "customer_id"], "customerkey").select(
        "customerkey", "customer_id", *CUSTOMER_ATTRIBUTES, "start_date", "end_date")


def product_versions(t: Tables) -> DataFrame:
    """Type 2 product versions with their surrogate ``productkey``, numbered like customers."""
    hist = history_from_snapshots(t.goods_snapshots, "product_id", PRODUCT_ATTRIBUTES)
    return sequential_keys(hist, ["start_date", "product_id"], "productkey").select(
        "productkey", "product_id", *PRODUCT_ATTRIBUTES, "start_date", "end_date")


def _valid_on(versions: DataFrame, key: str, prefix: str) -> DataFrame:
    return versions.select(F.col(key).alias(f"_{prefix}_id"), *[
        F.col(c).alias(f"_{prefix}_{c}") for c in versions.columns if c != key])


def versions_by_year(versions: DataFrame, member: str, values: tuple[str, ...], last_year: int) -> DataFrame:
    """``member, year, versions``: for each year up to the last one the versions valid in it, with ``values``."""
    ends = F.least(F.coalesce(F.year("end_date"), F.lit(last_year)), F.lit(last_year))
    return (versions.select(member, F.explode(F.sequence(F.year("start_date"), ends)).alias("year"),
                            F.struct("start_date", "end_date", *values).alias("version"))
            .groupBy(member, "year").agg(F.collect_list("version").alias("versions")))


def attach_version(fact: DataFrame, member_key: str, versions: DataFrame, member: str, values: tuple[str, ...], name: str) -> DataFrame:
    """Fact rows with the struct ``name``: the member's version valid on the order date, null if none is.

    Each fact row meets one row, the member's versions of the order's year, so a
    member with a long history multiplies nothing.  Orders after the last extract's year look
    among the versions of that year, which are those still open.
    """
    last = versions.agg(F.max(F.year(F.coalesce("end_date", "start_date")))).first()[0] or 0
    known = versions_by_year(versions, member, values, last).select(
        F.col(member).alias("_member"), F.col("year").alias("_year"), F.col("versions").alias("_versions"))
    day = F.col("order_date")
    own = fact.join(known, (F.col(member_key) == F.col("_member")) & (F.least(F.year(day), F.lit(last)) == F.col("_year")), "left")
    valid = F.filter("_versions", lambda v: (v["start_date"] <= day) & (v["end_date"].isNull() | (day <= v["end_date"])))
    return own.withColumn(name, F.get(valid, F.lit(0))).drop("_member", "_year", "_versions")


def resolved_fact(t: Tables) -> DataFrame:
    fact = fact_rows(distinct_lines(t), t.purchases)
    with_customers = attach_version(fact, "customerkey", customer_versions(t), "customer_id", ("customerkey",), "_c")
    joined = attach_version(with_customers, "productkey", product_versions(t), "product_id", ("productkey", "unit_price"), "_p")
    return joined.select(
        "order_id", F.col("productkey").alias("product_id"),
        F.col("shipmentkey").alias("shipment_id"), "order_date",
        F.col("_c.customerkey").alias("customerkey"), F.col("_c.start_date").alias("customer_version_start"),
        F.col("_p.productkey").alias("productkey"), F.col("_p.start_date").alias("product_version_start"),
        F.col("_p.unit_price").alias("_list_price"), "unit_price", "quantity")


def resolve_fact_member_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each fact row with the customer and product versions valid on its order date."""
    return resolved_fact(Tables(spark, sf_dir)).drop("_list_price", "unit_price", "quantity")


def unresolved_fact_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fact rows whose customer or product has no version valid on the order date."""
    return resolve_fact_member_keys(spark, sf_dir).filter(
        F.col("customerkey").isNull() | F.col("productkey").isNull())


def revenue_by_product_version(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fact revenue and quantity per product version valid on the order date.

    Fact rows are summed per product and day before they meet the versions,
    so the validity-range join sees one row per product and day; no
    surrogate keys are needed, since versions are named by their start date.
    """
    t = Tables(spark, sf_dir)
    daily = fact_rows(distinct_lines(t), t.purchases).groupBy("productkey", "order_date").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("quantity").alias("_qty"),
        F.sum(line_amount("quantity", "unit_price")).alias("_revenue"))
    versions = _valid_on(history_from_snapshots(t.goods_snapshots, "product_id",
                                                PRODUCT_ATTRIBUTES), "product_id", "p")
    d = F.col("order_date")
    valid = ((daily["productkey"] == versions["_p_id"]) & (F.col("_p_start_date") <= d)
             & (F.col("_p_end_date").isNull() | (d <= F.col("_p_end_date"))))
    rows = daily.join(versions, valid, "left")
    return rows.groupBy(F.col("productkey").alias("product_id"),
                        F.col("_p_start_date").alias("version_start")).agg(
        F.first("_p_unit_price").alias("list_price"),
        F.sum("_rows").cast("long").alias("fact_rows"),
        F.sum("_qty").cast("long").alias("quantity"),
        F.sum("_revenue").cast(SUM_TYPE).alias("revenue"))
