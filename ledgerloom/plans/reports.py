"""Sales reports over the operational tables.

Every report reads whole tables from a folder (``sf_dir``) and returns a
DataFrame.  None filters on order status, so cancelled and refunded orders
count as sales.  Revenue is always ``sum(quantity * unit_price)`` over order
lines with exact repeats counted once, as an exact decimal.

Each report whose result is fully determined by its inputs carries a
reference SQL text (``*_SQL``) over the same tables, used by the tests to
check the Spark plan against an independent engine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import dd_mon_yyyy, month_index, month_start, order_date
from ledgerloom.functions.money import SUM_TYPE, line_amount, money_sum, round_half_up_ratio
from ledgerloom.functions.reviews import (accept_repeated_keys, review_rating, review_text,
                                          reviews_array)
from ledgerloom.operators.ranking import top_k_with_rank
from ledgerloom.operators.runs import consecutive_runs
from ledgerloom.operators.scd import history_from_snapshots
from ledgerloom.operators.stats import histogram_stats, value_histogram
from ledgerloom.operators.text import ordered_join_with_overflow
from ledgerloom.plans.common import distinct_lines, order_totals
from ledgerloom.plans.dimensions import PRODUCT_HISTORY_SQL
from ledgerloom.sources.schemas import PRODUCT_ATTRIBUTES
from ledgerloom.sources.tables import Tables

# Common table expression for reference SQL: order lines without exact repeats.
LINES_CTE = "lines AS (SELECT DISTINCT * FROM order_lines)"


# ---------------------------------------------------------------- store_orders

def store_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct orders and revenue by store and order status, with store subtotals,
    status subtotals and a grand total, labelled in ``total``.

    Lines are summed per order before joining, so every order appears once
    per grouping level and ``count(*)`` is the distinct order count; no
    distinct aggregation is needed over the expanded grouping sets.
    """
    t = Tables(spark, sf_dir)
    per_order = order_totals(distinct_lines(t))
    stores = t.shops.select(
        "store_id", "store_name",
        F.coalesce("web_address", "physical_address").alias("address"),
        "latitude", "longitude")
    orders = (t.purchases.select("order_id", "store_id", "order_status")
              .join(per_order, "order_id").join(stores, "store_id"))
    store_cols = ["store_id", "store_name", "address", "latitude", "longitude"]
    grouped = orders.groupingSets(
        [[*store_cols, "order_status"], store_cols, ["order_status"], []],
        *store_cols, "order_status",
    ).agg(F.count(F.lit(1)).alias("order_count"),
          F.sum("revenue").cast(SUM_TYPE).alias("total_sales"),
          F.grouping("store_id").alias("_gs"), F.grouping("order_status").alias("_go"))
    level = F.col("_gs") * 2 + F.col("_go")
    total = (F.when(level == 0, F.lit(None).cast("string")).when(level == 1, "STORE TOTAL")
             .when(level == 2, "STATUS TOTAL").otherwise("GRAND TOTAL"))
    return grouped.select(total.alias("total"), "store_name", "address", "latitude",
                          "longitude", "order_status", "order_count", "total_sales")


STORE_ORDERS_SQL = f"""
WITH {LINES_CTE},
per_order AS (SELECT order_id, sum(quantity * unit_price) AS revenue FROM lines GROUP BY order_id),
o AS (
  SELECT s.store_id, s.store_name, coalesce(s.web_address, s.physical_address) AS address,
         s.latitude, s.longitude, p.order_status, p.order_id, r.revenue
  FROM purchases p JOIN per_order r USING (order_id) JOIN shops s USING (store_id))
SELECT CASE WHEN grouping(store_id) = 0 AND grouping(order_status) = 0 THEN NULL
            WHEN grouping(store_id) = 0 THEN 'STORE TOTAL'
            WHEN grouping(order_status) = 0 THEN 'STATUS TOTAL'
            ELSE 'GRAND TOTAL' END AS total,
       store_name, address, latitude, longitude, order_status,
       count(DISTINCT order_id)::BIGINT AS order_count,
       sum(revenue)::DECIMAL(38,2) AS total_sales
FROM o
GROUP BY GROUPING SETS ((store_id, store_name, address, latitude, longitude, order_status),
                        (store_id, store_name, address, latitude, longitude),
                        (order_status), ())
"""


# ----------------------------------------------------- customer_order_products

ITEMS_LIMIT = 4000
LINES_AT_ONCE = 1000


def customer_order_products(spark: SparkSession, sf_dir: str,
                            limit: int = ITEMS_LIMIT) -> DataFrame:
    """One row per order that has lines: customer, time, revenue and the product names
    in line order, joined by ', ' and cut with an overflow marker past ``limit`` characters.
    """
    t = Tables(spark, sf_dir)
    named = distinct_lines(t).join(t.goods.select("product_id", "product_name"), "product_id")
    items = ordered_join_with_overflow(
        named.withColumn("_amount", line_amount()), ["order_id"], ["line_item_id", "product_id"],
        "product_name", "items", sep=", ", limit=limit,
        block=F.expr(f"line_item_id div {LINES_AT_ONCE}"), sums={"order_total": "_amount"})
    orders = t.purchases.join(t.shoppers, "customer_id")
    return orders.join(items, "order_id").select(
        "order_id", "order_datetime", "order_status", "customer_id", "email_address",
        "full_name", F.col("order_total").cast(SUM_TYPE).alias("order_total"), "items")


CUSTOMER_ORDER_PRODUCTS_SQL = f"""
WITH {LINES_CTE},
named AS (SELECT l.*, g.product_name FROM lines l JOIN goods g USING (product_id)),
ordered AS (
  SELECT order_id, product_name, quantity * unit_price AS amount,
         row_number() OVER w AS pos,
         sum(length(product_name) + 2) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 2
           AS upto
  FROM named WINDOW w AS (PARTITION BY order_id ORDER BY line_item_id, product_id)),
agg AS (
  SELECT order_id, sum(amount)::DECIMAL(38,2) AS order_total, count(*) AS n, max(upto) AS total_len,
         coalesce(string_agg(CASE WHEN upto <= {ITEMS_LIMIT} THEN product_name END, ', ' ORDER BY pos), '')
           AS kept,
         count(CASE WHEN upto <= {ITEMS_LIMIT} THEN 1 END) AS n_kept
  FROM ordered GROUP BY order_id)
SELECT p.order_id, p.order_datetime, p.order_status, p.customer_id, c.email_address, c.full_name,
       a.order_total,
       CASE WHEN a.total_len <= {ITEMS_LIMIT} THEN a.kept
            ELSE a.kept || ', ...(' || CAST(a.n - a.n_kept AS VARCHAR) || ')' END AS items
FROM purchases p JOIN shoppers c USING (customer_id) JOIN agg a USING (order_id)
"""


# ------------------------------------------------------------- product_reviews

def review_rows(t: Tables, keep_unreviewed: bool) -> DataFrame:
    """One row per review element: ``product_id, product_name, review_index, rating, review``.

    With ``keep_unreviewed`` a product without reviews (empty or absent array,
    NULL or invalid document) keeps one row whose review columns are NULL.
    """
    accept_repeated_keys(t.spark)
    g = t.goods.select("product_id", "product_name",
                       reviews_array("product_details").alias("_reviews"))
    explode = F.posexplode_outer if keep_unreviewed else F.posexplode
    return (g.select("product_id", "product_name", explode("_reviews").alias("review_index", "_e"))
            .select("product_id", "product_name", F.col("review_index").cast("int"),
                    review_rating("_e").alias("rating"), review_text("_e").alias("review")))


def product_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every review with the mean rating of all reviews under the same product name."""
    reviews = review_rows(Tables(spark, sf_dir), keep_unreviewed=True)
    # Per-name sums are one row per name, joined back instead of a window
    # that would sort every review of a popular name in one task.
    per_name = reviews.groupBy("product_name").agg(
        F.sum("rating").alias("_sum"), F.count("rating").alias("_n"))
    avg = round_half_up_ratio(F.col("_sum"), F.col("_n"), 2).cast("double")
    return reviews.join(per_name, "product_name").select(
        "product_id", "product_name", "review_index", "rating", avg.alias("avg_rating"), "review")


# --------------------------------------------------------------- product_orders

def product_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Revenue and number of lines per product name and order status."""
    t = Tables(spark, sf_dir)
    lines = distinct_lines(t).join(t.purchases.select("order_id", "customer_id", "order_status"),
                                   "order_id")
    per_customer = lines.groupBy("customer_id", "product_id", "order_status").agg(
        money_sum(line_amount()).alias("_sales"), F.count(F.lit(1)).alias("_lines"))
    known = per_customer.join(t.shoppers.select("customer_id"), "customer_id", "left_semi")
    per_product = known.groupBy("product_id", "order_status").agg(
        F.sum("_sales").alias("_sales"), F.sum("_lines").alias("_lines"))
    return (per_product.join(t.goods.select("product_id", "product_name"), "product_id")
            .groupBy("product_name", "order_status")
            .agg(F.sum("_sales").cast(SUM_TYPE).alias("total_sales"),
                 F.sum("_lines").cast("long").alias("order_count")))


PRODUCT_ORDERS_SQL = f"""
WITH {LINES_CTE}
SELECT g.product_name, p.order_status,
       sum(l.quantity * l.unit_price)::DECIMAL(38,2) AS total_sales, count(*)::BIGINT AS order_count
FROM lines l JOIN purchases p USING (order_id) JOIN shoppers c ON c.customer_id = p.customer_id
     JOIN goods g ON g.product_id = l.product_id
GROUP BY g.product_name, p.order_status
"""


# ----------------------------------------------------------- store_sales_streak

def store_sales_streak(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Longest run of consecutive calendar days with at least one order, per store name."""
    t = Tables(spark, sf_dir)
    days = (t.purchases.select("store_id", F.unix_date(order_date()).alias("_day")).distinct()
            .join(t.shops.select("store_id", "store_name"), "store_id")
            .select("store_name", "_day").distinct())
    runs = consecutive_runs(days, ["store_name"], "_day")
    return runs.groupBy("store_name").agg(
        F.max("run_length").cast("long").alias("consecutive_days"),
        F.max("run_length").cast("long").alias("store_mx"))


STORE_SALES_STREAK_SQL = """
WITH d AS (SELECT DISTINCT s.store_name, CAST(p.order_datetime AS DATE) AS day
           FROM purchases p JOIN shops s USING (store_id)),
g AS (SELECT store_name, day - CAST(row_number() OVER (PARTITION BY store_name ORDER BY day) AS INTEGER)
               AS island FROM d),
r AS (SELECT store_name, count(*) AS len FROM g GROUP BY store_name, island)
SELECT store_name, max(len)::BIGINT AS consecutive_days, max(len)::BIGINT AS store_mx
FROM r GROUP BY store_name
"""


# -------------------------------------------------------- high_value_customers

def customer_month_revenue(t: Tables) -> DataFrame:
    """Revenue per customer and calendar month over lines whose order and product exist."""
    lines = distinct_lines(t).join(t.goods.select("product_id"), "product_id", "left_semi")
    per_order = order_totals(lines)
    return (t.purchases.select("order_id", "customer_id", month_index("order_datetime")
                               .alias("_month"))
            .join(per_order, "order_id")
            .groupBy("customer_id", "_month")
            .agg(F.sum("revenue").alias("month_total")))


def high_value_customers(spark: SparkSession, sf_dir: str, threshold: int = 100,
                         min_months: int = 3) -> DataFrame:
    """Runs of at least ``min_months`` consecutive calendar months whose revenue per
    customer is at least ``threshold``; one row per run."""
    monthly = customer_month_revenue(Tables(spark, sf_dir))
    qualifying = monthly.filter(F.col("month_total") >= F.lit(threshold))
    runs = consecutive_runs(qualifying, ["customer_id"], "_month",
                            [F.sum("month_total").cast(SUM_TYPE).alias("total_value")])
    first = F.make_date(F.floor(F.col("run_first") / 12).cast("int"),
                        (F.col("run_first") % 12 + 1).cast("int"), F.lit(1))
    return (runs.filter(F.col("run_length") >= min_months)
            .select("customer_id", first.alias("first_month"),
                    F.col("run_length").cast("long").alias("num_months"), "total_value"))


HIGH_VALUE_CUSTOMERS_SQL = f"""
WITH {LINES_CTE},
m AS (SELECT p.customer_id, year(p.order_datetime) * 12 + month(p.order_datetime) - 1 AS mi,
             sum(l.quantity * l.unit_price) AS total
      FROM lines l JOIN purchases p USING (order_id) JOIN goods g ON g.product_id = l.product_id
      GROUP BY 1, 2 HAVING sum(l.quantity * l.unit_price) >= 100),
g AS (SELECT *, mi - row_number() OVER (PARTITION BY customer_id ORDER BY mi) AS island FROM m)
SELECT customer_id, make_date(CAST(min(mi) // 12 AS INTEGER), CAST(min(mi) % 12 + 1 AS INTEGER), 1)
         AS first_month,
       count(*)::BIGINT AS num_months, sum(total)::DECIMAL(38,2) AS total_value
FROM g GROUP BY customer_id, island HAVING count(*) >= 3
"""


# --------------------------------------------------------- product_rating_stats

def product_rating_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rating statistics per product name, plus a TOTAL row over all reviews."""
    reviews = review_rows(Tables(spark, sf_dir), keep_unreviewed=False)
    hist = value_histogram(reviews, ["product_name"], "rating")
    total_hist = (hist.groupBy("rating").agg(F.sum("_n").alias("_n"))
                  .withColumn("product_name", F.lit("TOTAL")))
    stats = histogram_stats(hist.unionByName(total_hist), ["product_name"], "rating")
    return stats.select(
        "product_name",
        F.col("rows").cast("long").alias("number_of_reviews"),
        F.col("mean").alias("product_mean_rating"),
        F.col("median").alias("product_median_rating"),
        F.col("mode").cast("int").alias("product_mode_rating"),
        F.col("lowest").cast("int").alias("product_lowest_rating"),
        F.col("highest").cast("int").alias("product_highest_rating"))


# ----------------------------------------------------------- top products

def product_name_totals(t: Tables) -> DataFrame:
    """Lines and revenue per product name (lines summed per product id first)."""
    per_product = distinct_lines(t).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_lines"), money_sum(line_amount()).alias("_value"))
    return (per_product.join(t.goods.select("product_id", "product_name"), "product_id")
            .groupBy("product_name")
            .agg(F.sum("_lines").cast("long").alias("number_of_orders"),
                 F.sum("_value").cast(SUM_TYPE).alias("total_value")))


def top_products_by_volume(spark: SparkSession, sf_dir: str, k: int = 5) -> DataFrame:
    """The k product names with most lines, with their revenue rank among all names."""
    totals = product_name_totals(Tables(spark, sf_dir))
    return top_k_with_rank(totals, k, [F.desc("number_of_orders"), F.asc("product_name")],
                           "total_value", "revenue_rank",
                           ["product_name", "number_of_orders", "total_value"])


def top_products_by_value(spark: SparkSession, sf_dir: str, k: int = 5) -> DataFrame:
    """The k product names with most revenue, with their line-count rank among all names."""
    totals = product_name_totals(Tables(spark, sf_dir))
    return top_k_with_rank(totals, k, [F.desc("total_value"), F.asc("product_name")],
                           "number_of_orders", "order_count_rank",
                           ["product_name", "number_of_orders", "total_value"])


_NAME_TOTALS_SQL = f"""
WITH {LINES_CTE},
t AS (SELECT g.product_name, count(*)::BIGINT AS number_of_orders,
             sum(l.quantity * l.unit_price)::DECIMAL(38,2) AS total_value
      FROM lines l JOIN goods g USING (product_id) GROUP BY g.product_name)"""

TOP_PRODUCTS_BY_VOLUME_SQL = _NAME_TOTALS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY number_of_orders DESC, product_name) AS INTEGER) AS position,
       product_name, number_of_orders, total_value,
       CAST((SELECT count(*) FROM t t2 WHERE t2.total_value > t.total_value) + 1 AS INTEGER)
         AS revenue_rank
FROM t ORDER BY number_of_orders DESC, product_name LIMIT 5
"""

TOP_PRODUCTS_BY_VALUE_SQL = _NAME_TOTALS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY total_value DESC, product_name) AS INTEGER) AS position,
       product_name, number_of_orders, total_value,
       CAST((SELECT count(*) FROM t t2 WHERE t2.number_of_orders > t.number_of_orders) + 1 AS INTEGER)
         AS order_count_rank
FROM t ORDER BY total_value DESC, product_name LIMIT 5
"""


# ------------------------------------------------------------------ daily_sales

def daily_sales(spark: SparkSession, sf_dir: str, start: dt.date = dt.date(2018, 2, 4),
                days: int = 433) -> DataFrame:
    """Distinct orders with lines and revenue for each day of a fixed window; 0 on empty days."""
    t = Tables(spark, sf_dir)
    first = F.lit(start)
    # Bounds on the raw timestamp so the filter reaches the Parquet scan.
    begin_ts = F.lit(dt.datetime.combine(start, dt.time())).cast("timestamp_ntz")
    end_ts = F.lit(dt.datetime.combine(start + dt.timedelta(days=days), dt.time())).cast(
        "timestamp_ntz")
    orders = (t.purchases
              .filter((F.col("order_datetime") >= begin_ts) & (F.col("order_datetime") < end_ts))
              .select("order_id", order_date().alias("sale_day")))
    per_day = (orders.join(order_totals(distinct_lines(t)), "order_id")
               .groupBy("sale_day")
               .agg(F.count(F.lit(1)).alias("_orders"), F.sum("revenue").alias("_value")))
    spine = spark.range(days).select(F.date_add(first, F.col("id").cast("int")).alias("sale_day"))
    return spine.join(per_day, "sale_day", "left").select(
        "sale_day", dd_mon_yyyy("sale_day").alias("sale_date"),
        F.coalesce("_orders", F.lit(0)).cast("long").alias("number_of_orders"),
        F.coalesce("_value", F.lit(0)).cast(SUM_TYPE).alias("value_of_orders"))


DAILY_SALES_SQL = f"""
WITH {LINES_CTE},
per_order AS (SELECT order_id, sum(quantity * unit_price) AS revenue FROM lines GROUP BY order_id),
d AS (SELECT CAST(p.order_datetime AS DATE) AS sale_day, count(*) AS n, sum(r.revenue) AS v
      FROM purchases p JOIN per_order r USING (order_id) GROUP BY 1),
spine AS (SELECT CAST(DATE '2018-02-04' + CAST(i AS INTEGER) AS DATE) AS sale_day FROM range(433) t(i))
SELECT s.sale_day, upper(strftime(s.sale_day, '%d-%b-%Y')) AS sale_date,
       coalesce(d.n, 0)::BIGINT AS number_of_orders, coalesce(d.v, 0)::DECIMAL(38,2) AS value_of_orders
FROM spine s LEFT JOIN d USING (sale_day)
"""


# -------------------------------------------------------- monthly_sales_matrix

MONTH_COLUMNS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov",
                 "dec")


def monthly_sales_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Revenue with years as rows and the twelve months as columns (NULL for empty months)."""
    t = Tables(spark, sf_dir)
    per_order = order_totals(distinct_lines(t))
    monthly = (t.purchases.select("order_id", F.year("order_datetime").alias("order_year"),
                                  F.month("order_datetime").alias("_m"))
               .join(per_order, "order_id")
               .groupBy("order_year").pivot("_m", list(range(1, 13))).agg(F.sum("revenue")))
    return monthly.select(
        F.col("order_year").cast("int"),
        *[F.col(str(i + 1)).cast(SUM_TYPE).alias(f"{m}_value")
          for i, m in enumerate(MONTH_COLUMNS)])


MONTHLY_SALES_MATRIX_SQL = f"""
WITH {LINES_CTE},
x AS (SELECT year(p.order_datetime) AS y, month(p.order_datetime) AS m,
             l.quantity * l.unit_price AS amount
      FROM lines l JOIN purchases p USING (order_id))
SELECT CAST(y AS INTEGER) AS order_year,
""" + ",\n".join(
    f"       sum(CASE WHEN m = {i + 1} THEN amount END)::DECIMAL(38,2) AS {m}_value"
    for i, m in enumerate(MONTH_COLUMNS)) + "\nFROM x GROUP BY y\n"


# ------------------------------------------------------------ customer reports

def customer_lifetime_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per customer (all of them): first and last order, orders, orders with lines, revenue."""
    t = Tables(spark, sf_dir)
    orders = t.purchases.select("order_id", "customer_id", "order_datetime").join(
        order_totals(distinct_lines(t)), "order_id", "left")
    per_customer = orders.groupBy("customer_id").agg(
        F.min("order_datetime").alias("first_order_at"),
        F.max("order_datetime").alias("last_order_at"),
        F.count(F.lit(1)).alias("orders"),
        F.count("line_count").alias("orders_with_lines"),
        F.sum("revenue").alias("_revenue"))
    return t.shoppers.select("customer_id", "full_name").join(
        per_customer, "customer_id", "left").select(
        "customer_id", "full_name", "first_order_at", "last_order_at",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("orders_with_lines", F.lit(0)).cast("long").alias("orders_with_lines"),
        F.coalesce("_revenue", F.lit(0)).cast(SUM_TYPE).alias("revenue"))


CUSTOMER_LIFETIME_SUMMARY_SQL = f"""
WITH {LINES_CTE},
per_order AS (SELECT order_id, sum(quantity * unit_price) AS revenue FROM lines GROUP BY order_id),
pc AS (SELECT p.customer_id, min(order_datetime) AS f, max(order_datetime) AS l, count(*) AS n,
              count(r.order_id) AS nl, sum(r.revenue) AS v
       FROM purchases p LEFT JOIN per_order r USING (order_id) GROUP BY p.customer_id)
SELECT c.customer_id, c.full_name, pc.f AS first_order_at, pc.l AS last_order_at,
       coalesce(pc.n, 0)::BIGINT AS orders, coalesce(pc.nl, 0)::BIGINT AS orders_with_lines,
       coalesce(pc.v, 0)::DECIMAL(38,2) AS revenue
FROM shoppers c LEFT JOIN pc USING (customer_id)
"""


def customer_monthly_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Revenue and distinct orders per customer and calendar month with at least one line."""
    t = Tables(spark, sf_dir)
    return (t.purchases.select("order_id", "customer_id", month_start().alias("order_month"))
            .join(order_totals(distinct_lines(t)), "order_id")
            .groupBy("customer_id", "order_month")
            .agg(F.sum("revenue").cast(SUM_TYPE).alias("month_total"),
                 F.count(F.lit(1)).cast("long").alias("orders")))


CUSTOMER_MONTHLY_REVENUE_SQL = f"""
WITH {LINES_CTE}
SELECT p.customer_id, CAST(date_trunc('month', p.order_datetime) AS DATE) AS order_month,
       sum(l.quantity * l.unit_price)::DECIMAL(38,2) AS month_total,
       count(DISTINCT l.order_id)::BIGINT AS orders
FROM lines l JOIN purchases p USING (order_id) GROUP BY 1, 2
"""


# --------------------------------------------------------------- store reports

def store_daily_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders, orders with lines and revenue per store and day with at least one order."""
    t = Tables(spark, sf_dir)
    orders = (t.purchases.select("order_id", "store_id", order_date().alias("order_date"))
              .join(order_totals(distinct_lines(t)), "order_id", "left"))
    per_day = orders.groupBy("store_id", "order_date").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.count("line_count").cast("long").alias("orders_with_lines"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(SUM_TYPE).alias("revenue"))
    return per_day.join(t.shops.select("store_id", "store_name"), "store_id", "left").select(
        "store_id", "store_name", "order_date", "orders", "orders_with_lines", "revenue")


STORE_DAILY_SALES_SQL = f"""
WITH {LINES_CTE},
per_order AS (SELECT order_id, sum(quantity * unit_price) AS revenue FROM lines GROUP BY order_id),
d AS (SELECT p.store_id, CAST(p.order_datetime AS DATE) AS order_date, count(*)::BIGINT AS orders,
             count(r.order_id)::BIGINT AS orders_with_lines,
             coalesce(sum(r.revenue), 0)::DECIMAL(38,2) AS revenue
      FROM purchases p LEFT JOIN per_order r USING (order_id) GROUP BY 1, 2)
SELECT d.store_id, s.store_name, d.order_date, d.orders, d.orders_with_lines, d.revenue
FROM d LEFT JOIN shops s USING (store_id)
"""


def monthly_status_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct orders and revenue per month and order status, with the status's share
    of the month's revenue."""
    t = Tables(spark, sf_dir)
    grouped = (t.purchases.select("order_id", "order_status", month_start().alias("order_month"))
               .join(order_totals(distinct_lines(t)), "order_id")
               .groupBy("order_month", "order_status")
               .agg(F.count(F.lit(1)).cast("long").alias("orders"),
                    F.sum("revenue").cast(SUM_TYPE).alias("revenue")))
    month_total = grouped.groupBy("order_month").agg(F.sum("revenue").alias("_month"))
    share = F.when(F.col("_month") != 0, F.col("revenue").cast("double")
                   / F.col("_month").cast("double"))
    return grouped.join(month_total, "order_month").select(
        "order_month", "order_status", "orders", "revenue", share.alias("share"))


MONTHLY_STATUS_SALES_SQL = f"""
WITH {LINES_CTE},
g AS (SELECT CAST(date_trunc('month', p.order_datetime) AS DATE) AS order_month, p.order_status,
             count(DISTINCT l.order_id)::BIGINT AS orders,
             sum(l.quantity * l.unit_price)::DECIMAL(38,2) AS revenue
      FROM lines l JOIN purchases p USING (order_id) GROUP BY 1, 2)
SELECT order_month, order_status, orders, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY order_month) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY order_month) AS DOUBLE)
       END AS share
FROM g
"""


def store_shipment_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shipments, shipped lines and shipped quantity per store and shipment status."""
    t = Tables(spark, sf_dir)
    per_shipment = (distinct_lines(t).filter(F.col("shipment_id").isNotNull())
                    .groupBy("shipment_id")
                    .agg(F.count(F.lit(1)).alias("_lines"), F.sum("quantity").alias("_qty")))
    shipped = t.deliveries.select("shipment_id", "store_id", "shipment_status").join(
        per_shipment, "shipment_id", "left")
    grouped = shipped.groupBy("store_id", "shipment_status").agg(
        F.count(F.lit(1)).cast("long").alias("shipments"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("lines"),
        F.coalesce(F.sum("_qty"), F.lit(0)).cast("long").alias("quantity"))
    return grouped.join(t.shops.select("store_id", "store_name"), "store_id", "left").select(
        "store_id", "store_name", "shipment_status", "shipments", "lines", "quantity")


STORE_SHIPMENT_STATUS_SQL = f"""
WITH {LINES_CTE},
ps AS (SELECT shipment_id, count(*) AS n, sum(quantity) AS q FROM lines
       WHERE shipment_id IS NOT NULL GROUP BY shipment_id),
g AS (SELECT d.store_id, d.shipment_status, count(*)::BIGINT AS shipments,
             coalesce(sum(ps.n), 0)::BIGINT AS lines, coalesce(sum(ps.q), 0)::BIGINT AS quantity
      FROM deliveries d LEFT JOIN ps USING (shipment_id) GROUP BY 1, 2)
SELECT g.store_id, s.store_name, g.shipment_status, g.shipments, g.lines, g.quantity
FROM g LEFT JOIN shops s USING (store_id)
"""


def inventory_sell_through(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stock on hand per stocked (store, product) beside the units sold through that store."""
    t = Tables(spark, sf_dir)
    stock = t.stock_levels.groupBy("store_id", "product_id").agg(
        F.sum("product_inventory").cast("long").alias("stock"),
        F.count(F.lit(1)).cast("long").alias("stock_rows"))
    sold = (distinct_lines(t).select("order_id", "product_id", "quantity")
            .join(t.purchases.select("order_id", "store_id"), "order_id")
            .groupBy("store_id", "product_id").agg(F.sum("quantity").alias("_sold")))
    return stock.join(sold, ["store_id", "product_id"], "left").select(
        "store_id", "product_id", "stock", "stock_rows",
        F.coalesce("_sold", F.lit(0)).cast("long").alias("units_sold"))


INVENTORY_SELL_THROUGH_SQL = f"""
WITH {LINES_CTE},
st AS (SELECT store_id, product_id, sum(product_inventory)::BIGINT AS stock, count(*)::BIGINT AS stock_rows
       FROM stock_levels GROUP BY 1, 2),
so AS (SELECT p.store_id, l.product_id, sum(l.quantity) AS sold
       FROM lines l JOIN purchases p USING (order_id) GROUP BY 1, 2)
SELECT st.store_id, st.product_id, st.stock, st.stock_rows, coalesce(so.sold, 0)::BIGINT AS units_sold
FROM st LEFT JOIN so USING (store_id, product_id)
"""


# ----------------------------------------------------------- review_text_search

def review_text_search(spark: SparkSession, sf_dir: str, word: str = "tempa") -> DataFrame:
    """Reviews whose text contains ``word`` as a whole word, case-insensitively (Unicode)."""
    reviews = review_rows(Tables(spark, sf_dir), keep_unreviewed=False)
    pattern = r"(?iu)(?<!\p{L})\Q" + word + r"\E(?!\p{L})"
    return (reviews.filter(F.col("review").rlike(pattern))
            .select("product_id", "review_index", "rating", "review"))


# Reference SQL for the review reports: the reviews array of valid documents,
# one row per element with its 0-based index.
_REVIEWS_CTE = """
g AS (SELECT product_id, product_name,
             CASE WHEN json_valid(product_details) THEN json_extract(product_details, '$.reviews') END AS rv
      FROM goods),
arr AS (SELECT product_id, product_name,
               CASE WHEN json_type(rv) = 'ARRAY' THEN CAST(rv AS JSON[]) END AS a FROM g),
e AS (SELECT product_id, product_name, CAST(i - 1 AS INTEGER) AS review_index,
             TRY_CAST(json_extract_string(a[i], '$.rating') AS INTEGER) AS rating,
             json_extract_string(a[i], '$.review') AS review
      FROM arr, generate_series(1, len(a)) t(i) WHERE len(a) > 0)"""

PRODUCT_REVIEWS_SQL = f"""
WITH {_REVIEWS_CTE},
r AS (SELECT * FROM e
      UNION ALL
      SELECT product_id, product_name, NULL, NULL, NULL FROM arr WHERE a IS NULL OR len(a) = 0),
n AS (SELECT product_name, sum(rating) AS s, count(rating) AS c FROM r GROUP BY product_name)
SELECT r.product_id, r.product_name, r.review_index, r.rating,
       CASE WHEN n.c > 0 THEN CAST((n.s * 200 + n.c) // (2 * n.c) AS DOUBLE) / 100 END AS avg_rating,
       r.review
FROM r JOIN n USING (product_name)
"""

PRODUCT_RATING_STATS_SQL = f"""
WITH {_REVIEWS_CTE},
x AS (SELECT product_name, rating FROM e UNION ALL SELECT 'TOTAL', rating FROM e),
h AS (SELECT product_name, rating, count(*) AS n FROM x WHERE rating IS NOT NULL GROUP BY 1, 2),
m AS (SELECT product_name, rating AS mode_rating,
             row_number() OVER (PARTITION BY product_name ORDER BY n DESC, rating) AS k FROM h),
s AS (SELECT product_name, count(*)::BIGINT AS number_of_reviews, sum(rating) AS sm, count(rating) AS c,
             median(rating)::DOUBLE AS med, min(rating) AS lo, max(rating) AS hi
      FROM x GROUP BY product_name)
SELECT s.product_name, s.number_of_reviews,
       CASE WHEN s.c > 0 THEN CAST((s.sm * 200 + s.c) // (2 * s.c) AS DOUBLE) / 100 END,
       s.med, m.mode_rating, s.lo, s.hi
FROM s LEFT JOIN m ON m.product_name = s.product_name AND m.k = 1
"""

REVIEW_TEXT_SEARCH_SQL = f"""
WITH {_REVIEWS_CTE}
SELECT product_id, review_index, rating, review FROM e
WHERE regexp_matches(lower(review), '(^|[^[:alpha:]])tempa([^[:alpha:]]|$)')
"""


# -------------------------------------------------------- cohorts and growth

def customer_cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of each first-order month's customers who order again N months later.

    Orders are reduced to one row per customer and month before anything is
    joined, so a customer who orders very often weighs no more than one row
    per month.
    """
    t = Tables(spark, sf_dir)
    active = t.purchases.select("customer_id", month_index("order_datetime").alias("_m")).distinct()
    first = active.groupBy("customer_id").agg(F.min("_m").alias("_cohort"))
    cohort_size = first.groupBy("_cohort").agg(F.count(F.lit(1)).alias("cohort_customers"))
    counts = (active.join(first, "customer_id")
              .groupBy("_cohort", (F.col("_m") - F.col("_cohort")).alias("months_since_first"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    cohort_month = F.make_date(F.floor(F.col("_cohort") / 12).cast("int"),
                               (F.col("_cohort") % 12 + 1).cast("int"), F.lit(1))
    return counts.join(cohort_size, "_cohort").select(
        cohort_month.alias("cohort_month"), F.col("months_since_first").cast("int"),
        F.col("cohort_customers").cast("long"), F.col("active_customers").cast("long"),
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT customer_id, year(order_datetime) * 12 + month(order_datetime) - 1 AS m
           FROM purchases),
f AS (SELECT customer_id, min(m) AS cohort FROM a GROUP BY customer_id),
s AS (SELECT cohort, count(*) AS n FROM f GROUP BY cohort),
c AS (SELECT f.cohort, a.m - f.cohort AS k, count(*) AS active FROM a JOIN f USING (customer_id)
      GROUP BY 1, 2)
SELECT make_date(CAST(c.cohort // 12 AS INTEGER), CAST(c.cohort % 12 + 1 AS INTEGER), 1) AS cohort_month,
       CAST(c.k AS INTEGER) AS months_since_first, s.n::BIGINT AS cohort_customers,
       c.active::BIGINT AS active_customers, c.active / s.n AS retention
FROM c JOIN s USING (cohort)
"""


def store_month_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Revenue per store and month beside the previous month and the same month a year
    earlier, with the relative changes (NULL when the earlier month had no revenue)."""
    t = Tables(spark, sf_dir)
    monthly = (t.purchases.select("order_id", "store_id", month_index("order_datetime").alias("_m"))
               .join(order_totals(distinct_lines(t)), "order_id")
               .groupBy("store_id", "_m").agg(F.sum("revenue").alias("revenue")))

    def shifted(months: int, name: str) -> DataFrame:
        return monthly.select("store_id", (F.col("_m") + months).alias("_m"),
                              F.col("revenue").alias(name))

    joined = (monthly.join(shifted(1, "previous_month"), ["store_id", "_m"], "left")
              .join(shifted(12, "previous_year"), ["store_id", "_m"], "left"))

    def change(base: str):
        return F.when(F.col(base) != 0, (F.col("revenue") - F.col(base)).cast("double")
                      / F.col(base).cast("double"))

    month = F.make_date(F.floor(F.col("_m") / 12).cast("int"), (F.col("_m") % 12 + 1).cast("int"),
                        F.lit(1))
    return joined.select(
        "store_id", month.alias("order_month"), F.col("revenue").cast(SUM_TYPE),
        F.col("previous_month").cast(SUM_TYPE), F.col("previous_year").cast(SUM_TYPE),
        change("previous_month").alias("month_change"),
        change("previous_year").alias("year_change"))


STORE_MONTH_GROWTH_SQL = f"""
WITH {LINES_CTE},
r AS (SELECT p.store_id, year(p.order_datetime) * 12 + month(p.order_datetime) - 1 AS m,
             sum(l.quantity * l.unit_price) AS revenue
      FROM lines l JOIN purchases p USING (order_id) GROUP BY 1, 2)
SELECT r.store_id, make_date(CAST(r.m // 12 AS INTEGER), CAST(r.m % 12 + 1 AS INTEGER), 1) AS order_month,
       r.revenue::DECIMAL(38,2) AS revenue, pm.revenue::DECIMAL(38,2) AS previous_month,
       py.revenue::DECIMAL(38,2) AS previous_year,
       CASE WHEN pm.revenue <> 0 THEN CAST(r.revenue - pm.revenue AS DOUBLE) / CAST(pm.revenue AS DOUBLE) END
         AS month_change,
       CASE WHEN py.revenue <> 0 THEN CAST(r.revenue - py.revenue AS DOUBLE) / CAST(py.revenue AS DOUBLE) END
         AS year_change
FROM r LEFT JOIN r pm ON pm.store_id = r.store_id AND pm.m = r.m - 1
       LEFT JOIN r py ON py.store_id = r.store_id AND py.m = r.m - 12
"""


# ----------------------------------------------------------------- price audit

def product_price_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per product, the price paid on its order lines against the list price of the
    product version valid on the order date.

    Lines (exact repeats once) of known orders are reduced to one row per
    product, day and price paid before they meet the product versions, so a
    product sold on most lines still brings only one row per day and price to
    the validity-range join.  A line is priced when a version is valid on its
    order date and that version has a list price; ``list_value`` and
    ``paid_value`` cover priced lines only, and ``discount_share`` is the part
    of the list value not paid (NULL when the list value is 0).
    """
    t = Tables(spark, sf_dir)
    sold = (distinct_lines(t)
            .join(t.purchases.select("order_id", order_date().alias("order_date")), "order_id")
            .groupBy("product_id", "order_date", F.col("unit_price").alias("paid"))
            .agg(F.count(F.lit(1)).alias("_n"), F.sum("quantity").alias("_qty")))
    versions = history_from_snapshots(t.goods_snapshots, "product_id", PRODUCT_ATTRIBUTES).select(
        F.col("product_id").alias("_v_id"), F.col("unit_price").alias("list_price"),
        "start_date", "end_date")
    valid = ((sold["product_id"] == versions["_v_id"])
             & (F.col("start_date") <= F.col("order_date"))
             & (F.col("end_date").isNull() | (F.col("order_date") <= F.col("end_date"))))
    priced = sold.join(versions, valid, "left").withColumn(
        "_priced", F.col("list_price").isNotNull())

    def lines_where(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("_n")).otherwise(0)).cast("long")

    def value_of(price: str) -> Column:
        return money_sum(F.when(F.col("_priced"), line_amount("_qty", price)))

    totals = priced.groupBy("product_id").agg(
        F.sum("_n").cast("long").alias("lines"),
        lines_where(F.col("_priced")).alias("priced_lines"),
        lines_where(F.col("paid") < F.col("list_price")).alias("below_list_lines"),
        lines_where(F.col("paid") == F.col("list_price")).alias("at_list_lines"),
        lines_where(F.col("paid") > F.col("list_price")).alias("above_list_lines"),
        value_of("list_price").alias("list_value"),
        value_of("paid").alias("paid_value"))
    discount = F.col("list_value") - F.col("paid_value")
    return totals.select(
        "*", discount.cast(SUM_TYPE).alias("discount_value"),
        F.when(F.col("list_value") != 0,
               F.round(discount.cast("double") / F.col("list_value").cast("double"), 4))
        .alias("discount_share"))


PRODUCT_PRICE_DRIFT_SQL = f"""
WITH {LINES_CTE},
v AS ({PRODUCT_HISTORY_SQL}),
s AS (SELECT l.product_id, CAST(p.order_datetime AS DATE) AS d, l.unit_price AS paid, l.quantity
      FROM lines l JOIN purchases p USING (order_id)),
j AS (SELECT s.*, v.unit_price AS list_price, v.unit_price IS NOT NULL AS priced
      FROM s LEFT JOIN v ON v.product_id = s.product_id AND v.start_date <= s.d
                          AND (v.end_date IS NULL OR s.d <= v.end_date)),
a AS (SELECT product_id, count(*)::BIGINT AS lines,
             count(*) FILTER (WHERE priced)::BIGINT AS priced_lines,
             count(*) FILTER (WHERE paid < list_price)::BIGINT AS below_list_lines,
             count(*) FILTER (WHERE paid = list_price)::BIGINT AS at_list_lines,
             count(*) FILTER (WHERE paid > list_price)::BIGINT AS above_list_lines,
             sum(list_price * quantity) FILTER (WHERE priced)::DECIMAL(38,2) AS list_value,
             sum(paid * quantity) FILTER (WHERE priced)::DECIMAL(38,2) AS paid_value
      FROM j GROUP BY product_id)
SELECT *, (list_value - paid_value)::DECIMAL(38,2) AS discount_value,
       CASE WHEN list_value <> 0
            THEN round(CAST(list_value - paid_value AS DOUBLE) / CAST(list_value AS DOUBLE), 4) END
         AS discount_share
FROM a
"""
