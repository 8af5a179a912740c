"""Approximate answers with stated error bounds.

Each estimate is a mergeable sketch (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary behind ``percentile_approx`` for quantiles), built
per task and merged per group, so a group holding a large share of the rows
costs one fixed-size sketch per task rather than one task holding its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_start
from ledgerloom.plans.common import distinct_lines, order_totals
from ledgerloom.sources.tables import Tables

# Relative standard deviation of the distinct-count sketch.  At 0.5% the
# sketch uses 2^16 registers: errors stay well inside 5%, and for small
# groups its linear-counting regime is exact or off by a customer.
DISTINCT_RSD = 0.005
# Accuracy of the quantile summary: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct_customers_by_store_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct customers and exact order count per store and calendar month."""
    orders = Tables(spark, sf_dir).purchases
    return orders.groupBy("store_id", month_start().alias("order_month")).agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("long")
        .alias("customers_estimate"),
        F.count(F.lit(1)).cast("long").alias("orders"))


# Exact answer, for checking the estimate against its error bound.
DISTINCT_CUSTOMERS_BY_STORE_MONTH_EXACT_SQL = """
SELECT store_id, CAST(date_trunc('month', order_datetime) AS DATE) AS order_month,
       count(DISTINCT customer_id)::BIGINT AS customers, count(*)::BIGINT AS orders
FROM purchases GROUP BY 1, 2
"""


QUANTILES = (0.5, 0.9, 0.99)
# Offsets around each quantile at which the summary proposes candidate values.
CANDIDATE_OFFSETS = (-0.008, -0.004, -0.002, 0.0, 0.002, 0.004, 0.008)


def approx_order_total_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order totals per store.

    The quantile summary proposes a few candidate values around each
    quantile; a second pass counts, per store, the totals at or below each
    candidate (one conditional count per candidate, no row is duplicated),
    and each quantile takes the candidate whose share is closest to it.  This
    keeps the rank error small even when many orders share one total, where
    the summary's own answer can sit at the far end of a block of ties.
    """
    t = Tables(spark, sf_dir)
    totals = t.purchases.select("order_id", "store_id").join(
        order_totals(distinct_lines(t)), "order_id").select(
        "store_id", F.col("revenue").cast("double").alias("total"))
    grid = [min(max(q + d, 0.0), 1.0) for q in QUANTILES for d in CANDIDATE_OFFSETS]
    sketch = totals.groupBy("store_id").agg(
        F.percentile_approx("total", grid, QUANTILE_ACCURACY).alias("_c"))
    candidates = sketch.select("store_id", *[F.col("_c")[i].alias(f"_c{i}")
                                             for i in range(len(grid))])
    ranks = totals.join(candidates, "store_id").groupBy("store_id").agg(
        F.count(F.lit(1)).alias("orders"),
        *[F.first(f"_c{i}").alias(f"_c{i}") for i in range(len(grid))],
        *[F.count(F.when(F.col("total") <= F.col(f"_c{i}"), 1)).alias(f"_r{i}")
          for i in range(len(grid))])
    picks = []
    per_q = len(CANDIDATE_OFFSETS)
    for qi, q in enumerate(QUANTILES):
        options = [F.struct(F.abs(F.col(f"_r{i}") / F.col("orders") - F.lit(q)).alias("err"),
                            F.abs(F.lit(grid[i] - q)).alias("offset"),
                            F.col(f"_c{i}").alias("value"))
                   for i in range(qi * per_q, (qi + 1) * per_q)]
        picks.append(F.array_min(F.array(*options))["value"])
    return ranks.select("store_id", F.col("orders").cast("long"),
                        picks[0].alias("p50"), picks[1].alias("p90"), picks[2].alias("p99"))


# Exact order totals per store, for checking the rank error of the estimates.
ORDER_TOTALS_BY_STORE_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_lines),
per_order AS (SELECT order_id, sum(quantity * unit_price) AS total FROM lines GROUP BY order_id)
SELECT p.store_id, CAST(r.total AS DOUBLE) AS total FROM purchases p JOIN per_order r USING (order_id)
"""


def approx_frequent_products(spark: SparkSession, sf_dir: str,
                             min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of the distinct order lines, with line counts.

    Counting lines per product is a single aggregation whose map-side phase
    already reduces each task to one row per product, so the counts here
    are exact: they meet any stated error bound without a second pass.
    """
    lines = distinct_lines(Tables(spark, sf_dir)).select("product_id")
    per_product = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines_estimate"))
    # N is a scalar subquery over the per-product counts, so the lines are
    # read and deduplicated once for both; the threshold is applied on the
    # executors.
    n = per_product.agg(F.sum("lines_estimate")).scalar()
    return per_product.filter(F.col("lines_estimate") >= F.lit(min_share) * n).select(
        "product_id", F.col("lines_estimate").cast("long"),
        (F.col("lines_estimate") / n).alias("share"))


APPROX_FREQUENT_PRODUCTS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_lines),
n AS (SELECT count(*) AS n FROM lines)
SELECT product_id, count(*)::BIGINT AS lines_estimate, count(*) / (SELECT n FROM n) AS share
FROM lines GROUP BY product_id HAVING count(*) >= 0.01 * (SELECT n FROM n)
"""
