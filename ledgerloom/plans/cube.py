"""Cube analytics over the order fact.

The cube's measures, hierarchy, calculated measure and KPI become DataFrame
queries over the star: the fact rows joined to only the dimensions a query
asks for, then ``groupBy`` / ``rollup`` / ``cube``.  Partial aggregation runs
before each shuffle, so a store or product holding much of the fact is
reduced per task first.  ``cube_summary_table`` stores a fine-grained
summary that coarser questions re-aggregate instead of rescanning the fact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import calendar_columns
from ledgerloom.functions.money import SUM_TYPE, line_amount
from ledgerloom.operators.sinks import clustered, publish, read_version
from ledgerloom.plans.common import distinct_lines
from ledgerloom.plans.dimensions import calendar
from ledgerloom.plans.facts import ORDER_FACT_CTE, fact_rows
from ledgerloom.session import input_folder
from ledgerloom.sources.tables import Tables

GOAL = 100000


def _fact(t: Tables) -> DataFrame:
    fact = fact_rows(distinct_lines(t), t.purchases)
    return fact.select(*fact.columns, line_amount("quantity", "unit_price").alias("_amount"),
                       F.year("order_date").alias("c_year"), F.quarter("order_date").alias("c_qtr"),
                       F.month("order_date").alias("c_month"),
                       F.dayofmonth("order_date").alias("day"))


def _with_store_name(fact: DataFrame, t: Tables) -> DataFrame:
    stores = t.shops.select(F.col("store_id").alias("storekey"), "store_name")
    return fact.join(stores, "storekey", "left")


def _with_shipment_status(fact: DataFrame, t: Tables) -> DataFrame:
    ships = t.deliveries.select(F.col("shipment_id").alias("shipmentkey"),
                                "shipment_status").dropDuplicates(["shipmentkey"])
    return fact.join(ships, "shipmentkey", "left")


def _with_product_name(fact: DataFrame, t: Tables) -> DataFrame:
    goods = t.goods.select(F.col("product_id").alias("productkey"), "product_name")
    return fact.join(goods, "productkey", "left")


def _measures():
    return [F.sum("_amount").cast(SUM_TYPE).alias("revenue"),
            F.sum("quantity").cast("long").alias("quantity"),
            F.count(F.lit(1)).cast("long").alias("fact_count")]


def _cells(fact: DataFrame, *levels: str) -> DataFrame:
    """Measures of the finest cells.  Every coarser level adds these up, so each fact row is read once."""
    return fact.groupBy(*levels).agg(*_measures())


def _added_measures():
    return [F.sum("revenue").cast(SUM_TYPE).alias("revenue"), F.sum("quantity").alias("quantity"),
            F.sum("fact_count").alias("fact_count")]


def cube_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The seven stored measures per store name and calendar month."""
    t = Tables(spark, sf_dir)
    fact = _with_store_name(_fact(t), t)
    return fact.groupBy("store_name", "c_year", "c_month").agg(
        F.sum("unit_price").cast(SUM_TYPE).alias("sum_unit_price"),
        F.sum("quantity").cast("long").alias("quantity"),
        F.count(F.lit(1)).cast("long").alias("fact_count"),
        F.max("unit_price").alias("max_unit_price"),
        F.min("unit_price").alias("min_unit_price"),
        F.sum("_amount").cast(SUM_TYPE).alias("revenue"))


_CUBE_FACT = ORDER_FACT_CTE + """,
cf AS (SELECT f.*, CAST(f.unit_price * f.quantity AS DECIMAL(21,2)) AS amount,
              year(order_date) AS c_year, quarter(order_date) AS c_qtr, month(order_date) AS c_month,
              day(order_date) AS day
       FROM f)"""

CUBE_MEASURES_SQL = f"""
WITH {_CUBE_FACT}
SELECT s.store_name, CAST(c_year AS INTEGER) AS c_year, CAST(c_month AS INTEGER) AS c_month,
       sum(unit_price)::DECIMAL(38,2) AS sum_unit_price, sum(quantity)::BIGINT AS quantity,
       count(*)::BIGINT AS fact_count, max(unit_price) AS max_unit_price,
       min(unit_price) AS min_unit_price, sum(amount)::DECIMAL(38,2) AS revenue
FROM cf LEFT JOIN shops s ON s.store_id = cf.storekey GROUP BY 1, 2, 3
"""


def cube_avg_price(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Revenue over quantity after aggregation, per product name and overall, beside the
    plain mean unit price.  Rows of products without a name count in the overall row only."""
    t = Tables(spark, sf_dir)
    fact = _with_product_name(_fact(t), t)
    grouped = fact.rollup("product_name").agg(
        F.sum("_amount").cast(SUM_TYPE).alias("revenue"),
        F.sum("quantity").cast("long").alias("quantity"),
        F.avg(F.col("unit_price").cast("double")).alias("mean_unit_price"),
        F.grouping("product_name").alias("_overall")).filter("_overall = 1 OR product_name IS NOT NULL")
    avg_price = F.when(F.col("quantity") != 0,
                       F.col("revenue").cast("double") / F.col("quantity").cast("double"))
    return grouped.select("product_name", "revenue", "quantity", avg_price.alias("avg_price"),
                          "mean_unit_price")


CUBE_AVG_PRICE_SQL = f"""
WITH {_CUBE_FACT},
g AS (SELECT g.product_name, sum(amount)::DECIMAL(38,2) AS revenue, sum(quantity)::BIGINT AS quantity,
             avg(CAST(cf.unit_price AS DOUBLE)) AS mean_unit_price
      FROM cf LEFT JOIN goods g ON g.product_id = cf.productkey GROUP BY ROLLUP (g.product_name)
      HAVING grouping(g.product_name) = 1 OR g.product_name IS NOT NULL)
SELECT product_name, revenue, quantity,
       CASE WHEN quantity <> 0 THEN CAST(revenue AS DOUBLE) / CAST(quantity AS DOUBLE) END AS avg_price,
       mean_unit_price FROM g
"""


def cube_sales_kpi(spark: SparkSession, sf_dir: str, goal: int = GOAL) -> DataFrame:
    """Revenue against a fixed goal at store-year, store and overall levels; rows of
    unknown stores form a group without a name."""
    t = Tables(spark, sf_dir)
    fact = _with_store_name(_fact(t), t)
    grouped = fact.rollup("store_name", "c_year").agg(
        F.sum("_amount").cast(SUM_TYPE).alias("value"),
        F.grouping_id().alias("_gid"))
    goal_col = F.lit(goal).cast(SUM_TYPE)
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    status = (F.when(F.col("value") < goal_col, -1).when(F.col("value") > goal_col, 1)
              .otherwise(0))
    return grouped.select(level.cast("int").alias("level"), "store_name",
                          F.col("c_year").cast("int"), "value", goal_col.alias("goal"),
                          status.cast("int").alias("status"))


CUBE_SALES_KPI_SQL = f"""
WITH {_CUBE_FACT},
g AS (SELECT s.store_name, c_year, sum(amount)::DECIMAL(38,2) AS value,
             grouping(s.store_name) AS gs, grouping(c_year) AS gy
      FROM cf LEFT JOIN shops s ON s.store_id = cf.storekey GROUP BY ROLLUP (s.store_name, c_year))
SELECT CAST(gs + gy AS INTEGER) AS level, store_name, CAST(c_year AS INTEGER) AS c_year, value,
       CAST({GOAL} AS DECIMAL(38,2)) AS goal,
       CAST(CASE WHEN value < {GOAL} THEN -1 WHEN value > {GOAL} THEN 1 ELSE 0 END AS INTEGER) AS status
FROM g
"""


def cube_date_hierarchy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures drilled year > quarter > month > day with a subtotal at each level."""
    fact = _fact(Tables(spark, sf_dir))
    levels = ("c_year", "c_qtr", "c_month", "day")
    grouped = _cells(fact, *levels).rollup(*levels).agg(
        *_added_measures(),
        (F.grouping("c_year") + F.grouping("c_qtr") + F.grouping("c_month")
         + F.grouping("day")).alias("level"))
    return grouped.select(F.col("level").cast("int"), *[F.col(c).cast("int") for c in
                                                        ("c_year", "c_qtr", "c_month", "day")],
                          "revenue", "quantity", "fact_count")


CUBE_DATE_HIERARCHY_SQL = f"""
WITH {_CUBE_FACT}
SELECT CAST(grouping(c_year) + grouping(c_qtr) + grouping(c_month) + grouping(day) AS INTEGER) AS level,
       CAST(c_year AS INTEGER), CAST(c_qtr AS INTEGER), CAST(c_month AS INTEGER), CAST(day AS INTEGER),
       sum(amount)::DECIMAL(38,2) AS revenue, sum(quantity)::BIGINT AS quantity, count(*)::BIGINT AS fact_count
FROM cf GROUP BY ROLLUP (c_year, c_qtr, c_month, day)
"""


def cube_all_levels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures at every combination of store, order status and shipment status."""
    t = Tables(spark, sf_dir)
    fact = _with_shipment_status(_with_store_name(_fact(t), t), t)
    levels = ("store_name", "order_status", "shipment_status")
    grouped = _cells(fact, *levels).cube(*levels).agg(
        *_added_measures(), F.grouping_id().alias("grouping_level"))
    return grouped.select(F.col("grouping_level").cast("int"), "store_name", "order_status",
                          "shipment_status", "revenue", "quantity", "fact_count")


CUBE_ALL_LEVELS_SQL = f"""
WITH {_CUBE_FACT},
x AS (SELECT cf.*, s.store_name, d.shipment_status
      FROM cf LEFT JOIN shops s ON s.store_id = cf.storekey
      LEFT JOIN deliveries d ON d.shipment_id = cf.shipmentkey)
SELECT CAST(4 * grouping(store_name) + 2 * grouping(order_status) + grouping(shipment_status) AS INTEGER)
         AS grouping_level,
       store_name, order_status, shipment_status,
       sum(amount)::DECIMAL(38,2) AS revenue, sum(quantity)::BIGINT AS quantity, count(*)::BIGINT AS fact_count
FROM x GROUP BY CUBE (store_name, order_status, shipment_status)
"""


def cube_slice(spark: SparkSession, sf_dir: str, order_status: str = "COMPLETE",
               shipment_status: str = "DELIVERED", year: int = 2019) -> DataFrame:
    """Revenue and quantity by product name for one order status, shipment status and year."""
    t = Tables(spark, sf_dir)
    fact = _fact(t).filter((F.col("order_status") == order_status) & (F.col("c_year") == year))
    ships = t.deliveries.filter(F.col("shipment_status") == shipment_status).select(
        F.col("shipment_id").alias("shipmentkey")).distinct()
    sliced = _with_product_name(fact.join(ships, "shipmentkey", "left_semi"), t)
    return sliced.groupBy("product_name").agg(*_measures())


CUBE_SLICE_SQL = f"""
WITH {_CUBE_FACT}
SELECT g.product_name, sum(amount)::DECIMAL(38,2) AS revenue, sum(quantity)::BIGINT AS quantity,
       count(*)::BIGINT AS fact_count
FROM cf LEFT JOIN goods g ON g.product_id = cf.productkey
WHERE cf.order_status = 'COMPLETE' AND cf.c_year = 2019
  AND cf.shipmentkey IN (SELECT shipment_id FROM deliveries WHERE shipment_status = 'DELIVERED')
GROUP BY g.product_name
"""


def cube_members(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct members of each cube attribute, as text; NULL is never a member."""
    t = Tables(spark, sf_dir)
    cal = calendar(spark, 2018, 2019)
    sources = [(cal, c) for c in ("c_year", "c_qtr", "c_month", "day")] + [
        (t.shops, "store_name"), (t.goods, "product_name"), (t.shoppers, "full_name"),
        (t.purchases, "order_status"), (t.deliveries, "shipment_status")]
    frames = [df.select(F.lit(col).alias("attribute"), F.col(col).cast("string").alias("member"))
              .filter(F.col("member").isNotNull()).distinct() for df, col in sources]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


CUBE_MEMBERS_SQL = """
WITH cal AS (SELECT CAST(DATE '2018-01-01' + CAST(i AS INTEGER) AS DATE) AS d FROM range(730) t(i))
SELECT DISTINCT 'c_year' AS attribute, CAST(year(d) AS VARCHAR) AS member FROM cal
UNION ALL SELECT DISTINCT 'c_qtr', CAST(quarter(d) AS VARCHAR) FROM cal
UNION ALL SELECT DISTINCT 'c_month', CAST(month(d) AS VARCHAR) FROM cal
UNION ALL SELECT DISTINCT 'day', CAST(day(d) AS VARCHAR) FROM cal
UNION ALL SELECT DISTINCT 'store_name', store_name FROM shops WHERE store_name IS NOT NULL
UNION ALL SELECT DISTINCT 'product_name', product_name FROM goods WHERE product_name IS NOT NULL
UNION ALL SELECT DISTINCT 'full_name', full_name FROM shoppers WHERE full_name IS NOT NULL
UNION ALL SELECT DISTINCT 'order_status', order_status FROM purchases WHERE order_status IS NOT NULL
UNION ALL SELECT DISTINCT 'shipment_status', shipment_status FROM deliveries
  WHERE shipment_status IS NOT NULL
"""


def summary_rows(t: Tables) -> DataFrame:
    """The fact summarised at day, store, product, order status and shipment status grain."""
    fact = _with_shipment_status(_fact(t), t)
    return fact.groupBy("datekey", "storekey", "productkey", "order_status",
                        "shipment_status").agg(
        F.sum("_amount").cast(SUM_TYPE).alias("revenue"),
        F.sum("quantity").cast("long").alias("quantity"),
        F.sum("unit_price").cast(SUM_TYPE).alias("sum_unit_price"),
        F.count(F.lit(1)).cast("long").alias("fact_count"),
        F.min("unit_price").alias("min_unit_price"),
        F.max("unit_price").alias("max_unit_price"))


def cube_summary_table(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the summary table (partitioned by order year) and return it as written."""
    summary = summary_rows(Tables(spark, sf_dir)).withColumn(
        "c_year", F.floor(F.col("datekey") / 10000).cast("int"))
    out = out_dir or input_folder(spark, "cube_summary", sf_dir)
    laid_out = clustered(summary, ["c_year"], ["datekey", "storekey", "productkey"])
    return read_version(spark, out, publish(laid_out, out, ["c_year"])).drop("c_year")


def reaggregate_summary(summary: DataFrame, by: list[str]) -> DataFrame:
    """Answer a coarser question from the summary instead of the fact."""
    return summary.groupBy(*by).agg(
        F.sum("revenue").cast(SUM_TYPE).alias("revenue"),
        F.sum("quantity").cast("long").alias("quantity"),
        F.sum("sum_unit_price").cast(SUM_TYPE).alias("sum_unit_price"),
        F.sum("fact_count").cast("long").alias("fact_count"),
        F.min("min_unit_price").alias("min_unit_price"),
        F.max("max_unit_price").alias("max_unit_price"))


CUBE_SUMMARY_TABLE_SQL = f"""
WITH {_CUBE_FACT}
SELECT datekey, storekey, productkey, order_status, d.shipment_status,
       sum(amount)::DECIMAL(38,2) AS revenue, sum(quantity)::BIGINT AS quantity,
       sum(unit_price)::DECIMAL(38,2) AS sum_unit_price, count(*)::BIGINT AS fact_count,
       min(unit_price) AS min_unit_price, max(unit_price) AS max_unit_price
FROM cf LEFT JOIN deliveries d ON d.shipment_id = cf.shipmentkey
GROUP BY datekey, storekey, productkey, order_status, d.shipment_status
"""


def check_dimension_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per cube dimension: NULL keys, repeated keys and fact keys missing from it.

    The fact is built once: each row gives its six keys, which collapse to the
    distinct ones before they meet those of the dimensions.
    """
    t = Tables(spark, sf_dir)
    dims = {"customers": (t.shoppers, "customer_id", "customerkey"),
            "stores": (t.shops, "store_id", "storekey"),
            "products": (t.goods, "product_id", "productkey"),
            "shipments": (t.deliveries, "shipment_id", "shipmentkey"),
            "dates": (calendar(spark, 2018, 2019), "datekey", "datekey"),
            "order_status": (t.purchases.select("order_status").distinct(), "order_status", "order_status")}
    pairs = F.explode(F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(key).cast("string").alias("key"))
                                for name, (_, _, key) in dims.items()])).alias("_p")
    used = (_fact(t).select(pairs).select("_p.*").filter("key IS NOT NULL").distinct()
            .select("dimension", "key", F.lit(0).alias("held"), F.lit(1).alias("used")))
    # A row of 'names' for each dimension keeps those without any key in the report.
    names = spark.createDataFrame([(name,) for name in dims], "dimension string")
    rows = used.unionByName(names.select("dimension", F.lit(None).cast("string").alias("key"),
                                         F.lit(0).alias("held"), F.lit(0).alias("used")))
    for name, (dim, key, _) in dims.items():
        rows = rows.unionByName(dim.select(F.lit(name).alias("dimension"), F.col(key).cast("string").alias("key"),
                                           F.lit(1).alias("held"), F.lit(0).alias("used")))
    keys = rows.groupBy("dimension", "key").agg(F.sum("held").alias("held"), F.max("used").alias("used"))
    return keys.groupBy("dimension").agg(
        F.sum(F.when(F.col("key").isNull(), F.col("held")).otherwise(0)).cast("long").alias("null_keys"),
        F.count(F.when(F.col("key").isNotNull() & (F.col("held") > 1), 1)).alias("duplicate_keys"),
        F.count(F.when((F.col("used") == 1) & (F.col("held") == 0), 1)).alias("missing_keys"))


def _dim_keys_sql(name: str, table: str, key: str, fact_key: str) -> str:
    return (f"SELECT '{name}' AS dimension, "
            f"(SELECT count(*) FROM {table} WHERE {key} IS NULL)::BIGINT AS null_keys, "
            f"(SELECT count(*) FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL "
            f"GROUP BY {key} HAVING count(*) > 1))::BIGINT AS duplicate_keys, "
            f"(SELECT count(DISTINCT {fact_key}) FROM cf WHERE {fact_key} IS NOT NULL AND {fact_key} "
            f"NOT IN (SELECT {key} FROM {table} WHERE {key} IS NOT NULL))::BIGINT AS missing_keys")


CHECK_DIMENSION_KEYS_SQL = f"""
WITH {_CUBE_FACT},
cal AS (SELECT CAST(strftime(CAST(DATE '2018-01-01' + CAST(i AS INTEGER) AS DATE), '%Y%m%d') AS INTEGER)
               AS datekey FROM range(730) t(i)),
statuses AS (SELECT DISTINCT order_status FROM purchases)
""" + "\nUNION ALL\n".join(_dim_keys_sql(*a) for a in [
    ("customers", "shoppers", "customer_id", "customerkey"),
    ("stores", "shops", "store_id", "storekey"),
    ("products", "goods", "product_id", "productkey"),
    ("shipments", "deliveries", "shipment_id", "shipmentkey"),
    ("dates", "cal", "datekey", "datekey"),
    ("order_status", "statuses", "order_status", "order_status")])


# ------------------------------------------------------------ measures by any attribute

CALENDAR_ATTRIBUTES = ("month_name", "day_of_week_name", "c_year", "c_qtr", "c_month", "day", "datekey",
                       "date_value", "start_of_month", "end_of_month")
MEMBER_ATTRIBUTES = ("store_name", "full_name", "product_name", "list_price", "order_status", "shipment_status")
QUESTIONS = (("month_name", "store_name"), ("day_of_week_name", "order_status", "shipment_status"),
             ("product_name", "list_price"), ("c_year", "c_qtr", "full_name"))


def cube_query(spark: SparkSession, sf_dir: str,
               questions: Sequence[Sequence[str]] = QUESTIONS) -> DataFrame:
    """The measures by every combination of attributes that a list of questions asks for.

    One row per question, numbered from 1, and combination of its attributes' values;
    other attributes are NULL.  The fact is read once for all questions and joined
    to the dimensions they name; unknown members keep their rows under NULL.
    """
    t = Tables(spark, sf_dir)
    wanted = [a for a in (*CALENDAR_ATTRIBUTES, *MEMBER_ATTRIBUTES) if any(a in q for q in questions)]
    unknown = {a for q in questions for a in q} - set(wanted)
    if unknown:
        raise ValueError(f"no such attributes: {', '.join(sorted(unknown))}")
    fact = fact_rows(distinct_lines(t), t.purchases)
    if "store_name" in wanted:
        fact = _with_store_name(fact, t)
    if "full_name" in wanted:
        fact = fact.join(t.shoppers.select(F.col("customer_id").alias("customerkey"), "full_name"),
                         "customerkey", "left")
    if {"product_name", "list_price"} & set(wanted):
        fact = fact.join(t.goods.select(F.col("product_id").alias("productkey"), "product_name",
                                        F.col("unit_price").alias("list_price")), "productkey", "left")
    if "shipment_status" in wanted:
        fact = _with_shipment_status(fact, t)
    dates = calendar_columns("order_date")
    rows = fact.select(*[(dates[a] if a in dates else F.col(a)).alias(a) for a in wanted],
                       "quantity", "unit_price", line_amount("quantity", "unit_price").alias("_amount"))

    # A grouping id has a bit for every attribute left out, the first attribute's highest.
    numbers: dict[int, list[int]] = {}
    for number, question in enumerate(questions, 1):
        left_out = sum(1 << i for i, a in enumerate(reversed(wanted)) if a not in question)
        numbers.setdefault(left_out, []).append(number)
    asked = spark.createDataFrame([(g, n) for g, ns in numbers.items() for n in ns], "_set long, question int")
    sets = [[F.col(a) for i, a in enumerate(reversed(wanted)) if not g >> i & 1] for g in numbers]
    measures = rows.groupingSets(sets, *wanted).agg(
        F.grouping_id().cast("long").alias("_set"), F.sum("_amount").cast(SUM_TYPE).alias("revenue"),
        F.sum("quantity").cast("long").alias("quantity"), F.sum("unit_price").cast(SUM_TYPE).alias("sum_unit_price"),
        F.count(F.lit(1)).alias("fact_count"), F.min("unit_price").alias("min_unit_price"),
        F.max("unit_price").alias("max_unit_price"))
    avg_price = F.when(F.col("quantity") != 0, F.col("revenue").cast("double") / F.col("quantity"))
    return measures.join(F.broadcast(asked), "_set").select(
        "question", *wanted, "revenue", "quantity", "sum_unit_price", "fact_count", "min_unit_price",
        "max_unit_price", avg_price.alias("avg_price"))


CUBE_QUERY_SQL = f"""
WITH {_CUBE_FACT},
x AS (SELECT cf.*, strftime(order_date, '%B') AS month_name, strftime(order_date, '%A') AS day_of_week_name,
             s.store_name, c.full_name, g.product_name, g.unit_price AS list_price, d.shipment_status
      FROM cf LEFT JOIN shops s ON s.store_id = cf.storekey LEFT JOIN shoppers c ON c.customer_id = cf.customerkey
      LEFT JOIN goods g ON g.product_id = cf.productkey LEFT JOIN deliveries d ON d.shipment_id = cf.shipmentkey)
SELECT CASE WHEN grouping(month_name) = 0 THEN 1 WHEN grouping(day_of_week_name) = 0 THEN 2
            WHEN grouping(product_name) = 0 THEN 3 ELSE 4 END AS question,
       month_name, day_of_week_name, c_year, c_qtr, store_name, full_name, product_name, list_price,
       order_status, shipment_status, sum(amount)::DECIMAL(38,2) AS revenue, sum(quantity)::BIGINT AS quantity,
       sum(unit_price)::DECIMAL(38,2) AS sum_unit_price, count(*)::BIGINT AS fact_count,
       min(unit_price) AS min_unit_price, max(unit_price) AS max_unit_price,
       CASE WHEN sum(quantity) <> 0 THEN CAST(sum(amount) AS DOUBLE) / CAST(sum(quantity) AS DOUBLE) END AS avg_price
FROM x GROUP BY GROUPING SETS ((month_name, store_name), (day_of_week_name, order_status, shipment_status),
                               (product_name, list_price), (c_year, c_qtr, full_name))
"""
