"""Dimension loads: calendar, shipments, stores, customers, products, stock.

Dimensions are written whole as a new version of their table (see
``operators.sinks``), so a load never edits rows in place and a failed load
leaves the previous version current.  Type 2 history is built from the dated
full extracts of the master-data tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import calendar_columns, order_date
from ledgerloom.operators.checks import duplicate_keys, require_rows
from ledgerloom.operators.keys import fill_missing_ids, sequential_keys
from ledgerloom.operators.scd import (assert_one_row_per_key, classify_against_previous,
                                      history_from_snapshots, scd1_merge, scd2_step,
                                      values_differ)
from ledgerloom.operators.sinks import (done_steps, mark_done, publish, read_all_versions,
                                        read_latest, read_version)
from ledgerloom.plans.common import distinct_lines
from ledgerloom.plans.facts import ORDER_FACT_CTE, customer_versions, product_versions
from ledgerloom.session import input_folder
from ledgerloom.sources.schemas import (CUSTOMER_ATTRIBUTES, PRODUCT_ATTRIBUTES,
                                        STORE_ATTRIBUTES)
from ledgerloom.sources.tables import Tables


# ------------------------------------------------------------------ calendar

def calendar(spark: SparkSession, start_year: int, end_year: int) -> DataFrame:
    """Calendar dimension: one row per day of the years given, both ends included."""
    first = dt.date(start_year, 1, 1)
    days = (dt.date(end_year, 12, 31) - first).days + 1
    spine = spark.range(days).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("d"))
    return spine.select(*[c.alias(n) for n, c in calendar_columns("d").items()])


def calendar_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The calendar dimension for every year in which an order falls."""
    years = Tables(spark, sf_dir).purchases.agg(
        F.min(F.year("order_datetime")).alias("lo"), F.max(F.year("order_datetime")).alias("hi"))
    bounds = years.first()
    if bounds["lo"] is None:
        return calendar(spark, 2000, 2000).limit(0)
    return calendar(spark, int(bounds["lo"]), int(bounds["hi"]))


CALENDAR_DIMENSION_SQL = """
WITH b AS (SELECT make_date(min(year(order_datetime)), 1, 1) AS f,
                  make_date(max(year(order_datetime)), 12, 31) AS l FROM purchases),
d AS (SELECT CAST(b.f + CAST(i AS INTEGER) AS DATE) AS d FROM b, range(0, (SELECT l - f + 1 FROM b)) t(i))
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS datekey, d AS date_value,
       CAST(year(d) AS INTEGER) AS c_year, CAST(quarter(d) AS INTEGER) AS c_qtr,
       CAST(month(d) AS INTEGER) AS c_month, CAST(day(d) AS INTEGER) AS day,
       CAST(date_trunc('month', d) AS DATE) AS start_of_month, last_day(d) AS end_of_month,
       strftime(d, '%B') AS month_name, strftime(d, '%A') AS day_of_week_name
FROM d
"""


def order_date_spine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per day from the first to the last order date, flagged when it has orders."""
    orders = Tables(spark, sf_dir).purchases.select(order_date().alias("day"))
    bounds = orders.agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    spine = bounds.filter(F.col("_first").isNotNull()).select(
        "_first", F.explode(F.sequence("_first", "_last")).alias("day"))
    with_orders = orders.distinct().withColumn("has_orders", F.lit(True))
    return spine.join(with_orders, "day", "left").select(
        "day", F.datediff("day", "_first").cast("int").alias("day_number"),
        F.coalesce("has_orders", F.lit(False)).alias("has_orders"))


ORDER_DATE_SPINE_SQL = """
WITH d AS (SELECT DISTINCT CAST(order_datetime AS DATE) AS day FROM purchases),
b AS (SELECT min(day) AS f, max(day) AS l FROM d),
s AS (SELECT CAST(b.f + CAST(i AS INTEGER) AS DATE) AS day, CAST(i AS INTEGER) AS day_number
      FROM b, range(0, (SELECT l - f + 1 FROM b)) t(i))
SELECT s.day, s.day_number, d.day IS NOT NULL AS has_orders FROM s LEFT JOIN d USING (day)
"""


# ---------------------------------------------------------------- shipments

SHIPMENT_ATTRIBUTES = ("delivery_address", "shipment_status")


def load_shipment_dimension(spark: SparkSession, sf_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Type 1 shipment dimension: insert new, overwrite known, keep absent shipments.

    The class of each shipment (new, changed, unchanged, kept) is written beside it.
    """
    out = out_dir or input_folder(spark, "dim_shipments", sf_dir)
    existing = read_latest(spark, f"{out}/dim")
    target = None if existing is None else existing.withColumnRenamed("shipmentkey", "shipment_id")
    merged = scd1_merge(target, Tables(spark, sf_dir).deliveries, "shipment_id",
                        SHIPMENT_ATTRIBUTES).withColumnRenamed("shipment_id", "shipmentkey")
    publish(merged.select("shipmentkey", "change_type"), f"{out}/changes")
    dim = merged.select("shipmentkey", *SHIPMENT_ATTRIBUTES)
    return read_version(spark, f"{out}/dim", publish(dim, f"{out}/dim"))


LOAD_SHIPMENT_DIMENSION_SQL = """
SELECT DISTINCT shipment_id AS shipmentkey, delivery_address, shipment_status FROM deliveries
"""


def classify_shipments(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Label every incoming shipment against the stored dimension, before it is loaded.

    ``change_type`` is 'new', 'changed' or 'unchanged'; texts are compared exactly.
    """
    known = stored.select("shipmentkey", F.col("delivery_address").alias("_address"),
                          F.col("shipment_status").alias("stored_status"), F.lit(True).alias("_known"))
    both = incoming.withColumnRenamed("shipment_id", "shipmentkey").join(known, "shipmentkey", "left")
    moved = F.col("_known").isNotNull() & ~F.col("delivery_address").eqNullSafe(F.col("_address"))
    change = (F.when(F.col("_known").isNull(), "new")
              .when(moved | ~F.col("shipment_status").eqNullSafe(F.col("stored_status")), "changed")
              .otherwise("unchanged"))
    return both.select("shipmentkey", change.alias("change_type"), "stored_status", "shipment_status",
                       moved.alias("address_changed"))


# ------------------------------------------------------------------- stores

def store_dimension(snapshots: DataFrame) -> DataFrame:
    """Type 1 stores from dated extracts: latest values per store, keys in order of first
    appearance (then store id), so a key never changes when later extracts arrive."""
    snap = snapshots.select("store_id", *STORE_ATTRIBUTES, "snapshot_date").dropDuplicates()
    assert_one_row_per_key(snap, ["store_id", "snapshot_date"], "extract")
    latest = snap.groupBy("store_id").agg(
        F.min("snapshot_date").alias("_first_seen"),
        F.max_by(F.struct(*STORE_ATTRIBUTES), "snapshot_date").alias("_v"))
    keyed = sequential_keys(latest, ["_first_seen", "store_id"], "storekey")
    return keyed.select("storekey", "store_id", *[F.col(f"_v.{a}").alias(a)
                                                  for a in STORE_ATTRIBUTES])


def load_store_dimension(spark: SparkSession, sf_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Build and write the type 1 store dimension; fails on an empty extract table."""
    t = Tables(spark, sf_dir)
    snaps = t.shop_snapshots
    require_rows({"shop_snapshots": snaps.limit(1).count()})
    out = out_dir or input_folder(spark, "dim_stores", sf_dir)
    return read_version(spark, out, publish(store_dimension(snaps), out))


LOAD_STORE_DIMENSION_SQL = """
WITH s AS (SELECT DISTINCT * FROM shop_snapshots),
f AS (SELECT store_id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen
      FROM s GROUP BY store_id)
SELECT row_number() OVER (ORDER BY f.first_seen, f.store_id)::BIGINT AS storekey, s.store_id,
       s.store_name, s.web_address, s.physical_address, s.latitude, s.longitude,
       s.logo_mime_type, s.logo_filename, s.logo_charset
FROM s JOIN f ON s.store_id = f.store_id AND s.snapshot_date = f.last_seen
"""


def store_history_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per store: extracts holding it and how many of them changed each address column."""
    snap = Tables(spark, sf_dir).shop_snapshots.dropDuplicates()
    w = Window.partitionBy("store_id").orderBy("snapshot_date")

    def changed(*cols):
        return F.when(F.lag("snapshot_date").over(w).isNotNull()
                      & values_differ([F.col(c) for c in cols],
                                      [F.lag(c).over(w) for c in cols]), 1).otherwise(0)

    marked = snap.select("store_id",
                         changed("physical_address").alias("_a"),
                         changed("web_address").alias("_w"),
                         changed("latitude", "longitude").alias("_c"))
    return marked.groupBy("store_id").agg(
        F.count(F.lit(1)).cast("long").alias("appearances"),
        F.sum("_a").cast("long").alias("address_changes"),
        F.sum("_w").cast("long").alias("web_changes"),
        F.sum("_c").cast("long").alias("coordinate_changes"))


STORE_HISTORY_CHANGES_SQL = """
WITH s AS (SELECT DISTINCT * FROM shop_snapshots),
l AS (SELECT store_id, snapshot_date,
             lag(snapshot_date) OVER w AS pd,
             physical_address IS DISTINCT FROM lag(physical_address) OVER w AS a,
             web_address IS DISTINCT FROM lag(web_address) OVER w AS wb,
             (latitude IS DISTINCT FROM lag(latitude) OVER w)
               OR (longitude IS DISTINCT FROM lag(longitude) OVER w) AS c
      FROM s WINDOW w AS (PARTITION BY store_id ORDER BY snapshot_date))
SELECT store_id, count(*)::BIGINT AS appearances,
       count(*) FILTER (WHERE pd IS NOT NULL AND a)::BIGINT AS address_changes,
       count(*) FILTER (WHERE pd IS NOT NULL AND wb)::BIGINT AS web_changes,
       count(*) FILTER (WHERE pd IS NOT NULL AND c)::BIGINT AS coordinate_changes
FROM l GROUP BY store_id
"""


def _extract_at(snapshots: DataFrame, which: str) -> DataFrame:
    """The rows of the earliest or latest extract, exact repeats once."""
    pick = F.min if which == "first" else F.max
    day = snapshots.agg(pick("snapshot_date").alias("_d"))
    return snapshots.join(F.broadcast(day), snapshots["snapshot_date"] == day["_d"],
                          "left_semi").dropDuplicates()


def update_store_addresses_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overwrite the address columns of target stores from the latest extract; never insert."""
    snaps = Tables(spark, sf_dir).shop_snapshots
    target = _extract_at(snaps, "first").select("store_id", "store_name", "web_address",
                                               "physical_address")
    changes = _extract_at(snaps, "last").select(
        "store_id", F.col("web_address").alias("_web"),
        F.col("physical_address").alias("_phys"), F.lit(True).alias("_hit"))
    joined = target.join(changes, "store_id", "left")
    hit = F.col("_hit").isNotNull()
    return joined.select(
        "store_id", "store_name",
        F.when(hit, F.col("_web")).otherwise(F.col("web_address")).alias("web_address"),
        F.when(hit, F.col("_phys")).otherwise(F.col("physical_address")).alias("physical_address"))


UPDATE_STORE_ADDRESSES_BY_KEY_SQL = """
WITH s AS (SELECT DISTINCT * FROM shop_snapshots),
t AS (SELECT * FROM s WHERE snapshot_date = (SELECT min(snapshot_date) FROM s)),
c AS (SELECT * FROM s WHERE snapshot_date = (SELECT max(snapshot_date) FROM s))
SELECT t.store_id, t.store_name,
       CASE WHEN c.store_id IS NOT NULL THEN c.web_address ELSE t.web_address END AS web_address,
       CASE WHEN c.store_id IS NOT NULL THEN c.physical_address ELSE t.physical_address END
         AS physical_address
FROM t LEFT JOIN c USING (store_id)
"""


# ------------------------------------------------------------------ products

def replace_product_rows_by_key(spark: SparkSession, sf_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Load the latest product extract into the earliest one by key: preload rows replace
    target rows with the same id, other target rows stay.  Written to a new location."""
    snaps = Tables(spark, sf_dir).goods_snapshots
    cols = ["product_id", "product_name", "unit_price"]
    target = _extract_at(snaps, "first").select(*cols).dropDuplicates()
    preload = _extract_at(snaps, "last").select(*cols).dropDuplicates()
    kept = target.join(preload.select("product_id"), "product_id", "left_anti")
    result = (preload.withColumn("from_preload", F.lit(True))
              .unionByName(kept.withColumn("from_preload", F.lit(False))))
    out = out_dir or input_folder(spark, "products_replaced", sf_dir)
    return read_version(spark, out, publish(result, out))


REPLACE_PRODUCT_ROWS_BY_KEY_SQL = """
WITH s AS (SELECT DISTINCT product_id, product_name, unit_price, snapshot_date FROM goods_snapshots),
t AS (SELECT * FROM s WHERE snapshot_date = (SELECT min(snapshot_date) FROM s)),
p AS (SELECT * FROM s WHERE snapshot_date = (SELECT max(snapshot_date) FROM s))
SELECT product_id, product_name, unit_price, TRUE AS from_preload FROM p
UNION ALL
SELECT product_id, product_name, unit_price, FALSE FROM t
WHERE product_id NOT IN (SELECT product_id FROM p)
"""


def assign_product_surrogate_keys(spark: SparkSession, sf_dir: str,
                                  previous_max: int = 0) -> DataFrame:
    """Keys ``previous_max + position`` of each product in product id order."""
    goods = Tables(spark, sf_dir).goods.select("product_id")
    return sequential_keys(goods, ["product_id"], "productkey", previous_max)


ASSIGN_PRODUCT_SURROGATE_KEYS_SQL = """
SELECT product_id, row_number() OVER (ORDER BY product_id)::BIGINT AS productkey FROM goods
"""


# ------------------------------------------------------------ type 2 history

def _history_sql(table: str, key: str, attrs: tuple[str, ...]) -> str:
    cols = ", ".join(attrs)
    diff = " OR ".join(f"{a} IS DISTINCT FROM lag({a}) OVER w" for a in attrs)
    return f"""
WITH s AS (SELECT DISTINCT {key}, {cols}, snapshot_date FROM {table}),
cal AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS o,
               lead(snapshot_date) OVER (ORDER BY snapshot_date) AS nxt
        FROM (SELECT DISTINCT snapshot_date FROM s)),
r AS (SELECT s.*, cal.o, cal.nxt,
             CASE WHEN lag(cal.o) OVER w IS NULL OR lag(cal.o) OVER w <> cal.o - 1 OR {diff}
                  THEN 1 ELSE 0 END AS st
      FROM s JOIN cal USING (snapshot_date) WINDOW w AS (PARTITION BY {key} ORDER BY cal.o)),
v AS (SELECT *, sum(st) OVER (PARTITION BY {key} ORDER BY o ROWS UNBOUNDED PRECEDING) AS ver FROM r),
g AS (SELECT {key}, {cols}, min(snapshot_date) AS start_date, max(o) AS last_o
      FROM v GROUP BY {key}, ver, {cols})
SELECT g.{key}, {", ".join("g." + a for a in attrs)}, g.start_date,
       CAST(cal.nxt - INTERVAL 1 DAY AS DATE) AS end_date
FROM g JOIN cal ON cal.o = g.last_o"""


def load_customer_history(spark: SparkSession, sf_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Type 2 customer dimension from the dated customer extracts, written whole."""
    dim = customer_versions(Tables(spark, sf_dir))
    out = out_dir or input_folder(spark, "dim_customers", sf_dir)
    return read_version(spark, out, publish(dim, out))


def load_product_history(spark: SparkSession, sf_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Type 2 product dimension from the dated product extracts, written whole."""
    dim = product_versions(Tables(spark, sf_dir))
    out = out_dir or input_folder(spark, "dim_products", sf_dir)
    return read_version(spark, out, publish(dim, out))


CUSTOMER_HISTORY_SQL = _history_sql("shopper_snapshots", "customer_id", CUSTOMER_ATTRIBUTES)
PRODUCT_HISTORY_SQL = _history_sql("goods_snapshots", "product_id", PRODUCT_ATTRIBUTES)


RESOLVE_FACT_MEMBER_KEYS_SQL = f"""
WITH {ORDER_FACT_CTE},
c AS (SELECT *, row_number() OVER (ORDER BY start_date, customer_id)::BIGINT AS version_key FROM ({CUSTOMER_HISTORY_SQL})),
p AS (SELECT *, row_number() OVER (ORDER BY start_date, product_id)::BIGINT AS version_key FROM ({PRODUCT_HISTORY_SQL}))
SELECT f.order_id, f.productkey AS product_id, f.shipmentkey AS shipment_id, f.order_date, c.version_key AS customerkey,
       c.start_date AS customer_version_start, p.version_key AS productkey, p.start_date AS product_version_start
FROM f
LEFT JOIN c ON c.customer_id = f.customerkey AND f.order_date BETWEEN c.start_date AND coalesce(c.end_date, f.order_date)
LEFT JOIN p ON p.product_id = f.productkey AND f.order_date BETWEEN p.start_date AND coalesce(p.end_date, f.order_date)
"""


def customer_history_current_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current version of each customer with its total number of versions."""
    hist = history_from_snapshots(Tables(spark, sf_dir).shopper_snapshots, "customer_id",
                                  CUSTOMER_ATTRIBUTES)
    per_customer = hist.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("long").alias("versions"),
        F.max_by(F.struct("email_address", "full_name", "start_date"),
                 F.col("end_date").isNull()).alias("_cur"),
        F.max(F.col("end_date").isNull().cast("int")).alias("_open"))
    return per_customer.filter(F.col("_open") == 1).select(
        "customer_id", "_cur.email_address", "_cur.full_name",
        F.col("_cur.start_date").alias("current_since"), "versions")


CUSTOMER_HISTORY_CURRENT_VIEW_SQL = f"""
WITH h AS ({CUSTOMER_HISTORY_SQL})
SELECT customer_id, arg_max(email_address, end_date IS NULL) AS email_address,
       arg_max(full_name, end_date IS NULL) AS full_name,
       arg_max(start_date, end_date IS NULL) AS current_since, count(*)::BIGINT AS versions
FROM h GROUP BY customer_id HAVING count(*) FILTER (WHERE end_date IS NULL) > 0
"""


def classify_customer_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each customer of each extract labelled against the previous extract."""
    return classify_against_previous(Tables(spark, sf_dir).shopper_snapshots, "customer_id",
                                     CUSTOMER_ATTRIBUTES).select(
        "snapshot_date", "customer_id", "change_type")


CLASSIFY_CUSTOMER_CHANGES_SQL = """
WITH s AS (SELECT DISTINCT customer_id, email_address, full_name, snapshot_date FROM shopper_snapshots),
cal AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev
        FROM (SELECT DISTINCT snapshot_date FROM s)),
cur AS (SELECT s.*, cal.prev FROM s JOIN cal USING (snapshot_date))
SELECT c.snapshot_date, c.customer_id,
       CASE WHEN p.customer_id IS NULL THEN 'new'
            WHEN c.email_address IS DISTINCT FROM p.email_address
              OR c.full_name IS DISTINCT FROM p.full_name THEN 'changed'
            ELSE 'unchanged' END AS change_type
FROM cur c LEFT JOIN s p ON p.customer_id = c.customer_id AND p.snapshot_date = c.prev
UNION ALL
SELECT cal.snapshot_date, p.customer_id, 'missing'
FROM cal JOIN s p ON p.snapshot_date = cal.prev
WHERE NOT EXISTS (SELECT 1 FROM s c WHERE c.customer_id = p.customer_id
                                      AND c.snapshot_date = cal.snapshot_date)
"""


def replay_customer_history_by_extract(spark: SparkSession, sf_dir: str,
                                       out_dir: str | None = None) -> DataFrame:
    """Apply the customer extracts one at a time, persisting the dimension after each,
    and report its state per step.  Finished steps are skipped on a rerun, so a stopped
    run resumes after the last finished extract."""
    snaps = Tables(spark, sf_dir).shopper_snapshots
    out = out_dir or input_folder(spark, "replay_customers", sf_dir)
    log = f"{out}/progress"
    done = done_steps(spark, log)
    dates = [r["snapshot_date"] for r in snaps.select("snapshot_date").distinct()
             .orderBy("snapshot_date").collect()]
    dim = None
    for day in dates:
        if day.isoformat() in done:
            dim = read_version(spark, f"{out}/dim", int(done[day.isoformat()]))
            continue
        extract = snaps.filter(F.col("snapshot_date") == F.lit(day))
        step = scd2_step(dim, extract, day, "customer_id", CUSTOMER_ATTRIBUTES, "customerkey")
        version = publish(step, f"{out}/dim")
        mark_done(spark, log, {day.isoformat(): str(version)})
        done[day.isoformat()] = str(version)
        dim = read_version(spark, f"{out}/dim", version)
    return replay_report(spark, out, done)


def replay_report(spark: SparkSession, out: str, done: dict[str, str]) -> DataFrame:
    """Per finished extract: versions, open versions, opened and closed on that step."""
    steps = spark.createDataFrame([(d, int(v)) for d, v in done.items()],
                                  "day string, load_version int").select(
        F.to_date("day").alias("snapshot_date"), "load_version")
    dims = read_all_versions(spark, f"{out}/dim").join(F.broadcast(steps), "load_version")
    return dims.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).cast("long").alias("versions"),
        F.count(F.when(F.col("end_date").isNull(), 1)).cast("long").alias("open_versions"),
        F.count(F.when(F.col("start_date") == F.col("snapshot_date"), 1)).cast("long")
        .alias("opened"),
        F.count(F.when(F.col("end_date") == F.date_sub("snapshot_date", 1), 1)).cast("long")
        .alias("closed"))


REPLAY_CUSTOMER_HISTORY_BY_EXTRACT_SQL = f"""
WITH h AS ({CUSTOMER_HISTORY_SQL}),
cal AS (SELECT DISTINCT snapshot_date FROM shopper_snapshots)
SELECT c.snapshot_date,
       count(h.customer_id)::BIGINT AS versions,
       count(*) FILTER (WHERE h.end_date IS NULL OR h.end_date >= c.snapshot_date)::BIGINT
         AS open_versions,
       count(*) FILTER (WHERE h.start_date = c.snapshot_date)::BIGINT AS opened,
       count(*) FILTER (WHERE h.end_date = c.snapshot_date - INTERVAL 1 DAY)::BIGINT AS closed
FROM cal c JOIN h ON h.start_date <= c.snapshot_date GROUP BY c.snapshot_date
"""


# -------------------------------------------------------------- customer stage

def extract_customer_stage(spark: SparkSession, sf_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Replace the customer stage with the source's id and descriptive columns.

    An empty source raises before anything is written, leaving the previous
    stage current.
    """
    source = Tables(spark, sf_dir).shoppers.select("customer_id", "email_address", "full_name")
    require_rows({"shoppers": source.limit(1).count()})
    out = out_dir or input_folder(spark, "stage_customers", sf_dir)
    return read_version(spark, out, publish(source, out))


EXTRACT_CUSTOMER_STAGE_SQL = "SELECT customer_id, email_address, full_name FROM shoppers"


# ---------------------------------------------------------------- inventory

def stock_with_keys(stock: DataFrame) -> DataFrame:
    """Stock rows with ``inventorykey``: the given id, or a new key above the largest."""
    return fill_missing_ids(stock, "inventory_id", "inventorykey",
                            ["store_id", "product_id", "product_inventory"])


def load_inventory_dimension(spark: SparkSession, sf_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Stock dimension: supplied inventory ids kept, new keys above the largest for the
    rest.  Also writes the (store, product) pairs and the given ids listed more than once."""
    stock = Tables(spark, sf_dir).stock_levels
    dim = stock_with_keys(stock).select("inventorykey", "store_id", "product_id", "product_inventory")
    out = out_dir or input_folder(spark, "dim_inventory", sf_dir)
    publish(duplicate_keys(stock, ["store_id", "product_id"]), f"{out}/repeated_pairs")
    publish(duplicate_keys(stock, ["inventory_id"]), f"{out}/repeated_ids")
    return read_version(spark, f"{out}/dim", publish(dim, f"{out}/dim"))


def attach_inventory_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every line of a known order with the stock row of its store and product.

    Where a store lists a product several times, lines take the row with the smallest
    count, then the smallest given id, so no line is doubled.
    """
    t = Tables(spark, sf_dir)
    order = [F.col("product_inventory").isNull(), F.col("product_inventory"),
             F.col("inventory_id").isNull(), F.col("inventory_id"), F.col("inventorykey")]
    first = F.min_by(F.struct("inventorykey", "inventory_id", "product_inventory"),
                     F.struct(*[c.alias(f"c{i}") for i, c in enumerate(order)]))
    stock = stock_with_keys(t.stock_levels).groupBy("store_id", "product_id").agg(first.alias("_s"))
    lines = distinct_lines(t).join(t.purchases.select("order_id", "store_id"), "order_id")
    return lines.join(stock, ["store_id", "product_id"], "left").select(
        "order_id", "line_item_id", "product_id", "store_id", "quantity", "_s.inventorykey",
        "_s.inventory_id", "_s.product_inventory")


ATTACH_INVENTORY_KEYS_SQL = """
WITH k AS (SELECT *, row_number() OVER (PARTITION BY inventory_id IS NULL
                                        ORDER BY store_id, product_id, product_inventory) AS n FROM stock_levels),
s AS (SELECT store_id, product_id, inventory_id, product_inventory,
             coalesce(inventory_id, n + (SELECT coalesce(max(inventory_id), 0) FROM stock_levels)) AS inventorykey
      FROM k),
f AS (SELECT * FROM s QUALIFY row_number() OVER (
        PARTITION BY store_id, product_id
        ORDER BY product_inventory NULLS LAST, inventory_id NULLS LAST, inventorykey) = 1)
SELECT l.order_id, l.line_item_id, l.product_id, p.store_id, l.quantity, f.inventorykey::BIGINT AS inventorykey,
       f.inventory_id, f.product_inventory
FROM (SELECT DISTINCT * FROM order_lines) l JOIN purchases p USING (order_id)
LEFT JOIN f ON f.store_id = p.store_id AND f.product_id = l.product_id
"""
