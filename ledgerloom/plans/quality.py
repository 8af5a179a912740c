"""Data-quality jobs: the operational schema's constraints as checks over whole tables.

Each check returns the violations (or their counts) instead of rejecting a
load, since Parquet enforces no constraint.  ``ingest_operational_tables``
and ``quarantine_order_lines`` also write the clean and rejected rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.reviews import accept_repeated_keys, is_valid_json
from ledgerloom.operators.checks import (domain_violations, duplicate_keys, id_text, orphans,
                                         require_rows, row_breaks_rules, rule_violation_counts)
from ledgerloom.operators.sinks import publish, read_latest, read_version
from ledgerloom.plans.common import left_join_known
from ledgerloom.session import input_folder
from ledgerloom.sources.schemas import (ALL_TABLES, OPERATIONAL_TABLES, ORDER_STATUSES,
                                        SCHEMAS, SHIPMENT_STATUSES, column_rules)
from ledgerloom.sources.tables import Tables
from ledgerloom.sources.text_records import BROKEN, parse_inserts, read_text_table


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# ------------------------------------------------------------ check_not_empty

def table_counts(t: Tables, names=ALL_TABLES) -> DataFrame:
    """``table_name, row_count, is_empty`` for each table (exact repeats counted)."""
    counts = _union([t.table(n).agg(F.count(F.lit(1)).alias("row_count"))
                    .select(F.lit(n).alias("table_name"), "row_count") for n in names])
    return counts.withColumn("is_empty", F.col("row_count") == 0)


def check_not_empty(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row count of every input table; raises ``EmptyInputError`` naming any empty one."""
    counts = table_counts(Tables(spark, sf_dir))
    require_rows({r["table_name"]: r["row_count"] for r in counts.collect()})
    return counts


CHECK_NOT_EMPTY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*)::BIGINT AS row_count, count(*) = 0 AS is_empty FROM {n}"
    for n in ALL_TABLES)


# ---------------------------------------------------------- check_primary_key

PRIMARY_KEYS = {
    "shops": ["store_id"], "goods": ["product_id"], "shoppers": ["customer_id"],
    "purchases": ["order_id"], "deliveries": ["shipment_id"],
    "order_lines": ["order_id", "line_item_id"], "stock_levels": ["inventory_id"],
}
# Tables whose NULL key means "to be assigned" rather than a violation.
KEY_ASSIGNED_LATER = {"stock_levels"}


def check_primary_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Key values held by more than one row, and NULL keys, per operational table."""
    t = Tables(spark, sf_dir)
    frames = []
    for table, key in PRIMARY_KEYS.items():
        df = t.table(table)
        frames.append(duplicate_keys(df, key).select(
            F.lit(table).alias("table_name"), id_text(key).alias("key_value"),
            F.lit("duplicate").alias("violation"), F.col("row_count").cast("long")))
        if table not in KEY_ASSIGNED_LATER:
            any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key])
            frames.append(df.agg(F.count(F.when(any_null, 1)).alias("row_count"))
                          .filter(F.col("row_count") > 0).select(
                F.lit(table).alias("table_name"), F.lit(None).cast("string").alias("key_value"),
                F.lit("null").alias("violation"), "row_count"))
    return _union(frames)


def _pk_sql(table: str, key: list[str], nulls: bool) -> str:
    text = " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in key)
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in key)
    any_null = " OR ".join(f"{c} IS NULL" for c in key)
    sql = (f"SELECT '{table}' AS table_name, {text} AS key_value, 'duplicate' AS violation, "
           f"count(*)::BIGINT AS row_count FROM {table} WHERE {not_null} "
           f"GROUP BY {', '.join(key)} HAVING count(*) > 1")
    if nulls:
        sql += (f"\nUNION ALL SELECT '{table}', NULL, 'null', count(*)::BIGINT FROM {table} "
                f"WHERE {any_null} HAVING count(*) > 0")
    return sql


CHECK_PRIMARY_KEY_SQL = "\nUNION ALL\n".join(
    _pk_sql(t, k, t not in KEY_ASSIGNED_LATER) for t, k in PRIMARY_KEYS.items())


# --------------------------------------------------------------- check_unique

UNIQUE_RULES = (
    ("shoppers", ["email_address"]),
    ("shops", ["store_name"]),
    ("order_lines", ["product_id", "order_id"]),
    ("stock_levels", ["store_id", "product_id"]),
)


def check_unique(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Values of the four unique constraints held by two or more rows (exact comparison)."""
    t = Tables(spark, sf_dir)
    return _union([
        duplicate_keys(t.table(table), cols).select(
            F.lit(f"{table}.{','.join(cols)}").alias("rule"), id_text(cols).alias("value"),
            F.col("row_count").cast("long"))
        for table, cols in UNIQUE_RULES])


def _unique_sql(table: str, cols: list[str]) -> str:
    text = " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in cols)
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    return (f"SELECT '{table}.{','.join(cols)}' AS rule, {text} AS value, "
            f"count(*)::BIGINT AS row_count FROM {table} WHERE {not_null} "
            f"GROUP BY {', '.join(cols)} HAVING count(*) > 1")


CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(_unique_sql(t, c) for t, c in UNIQUE_RULES)


# ----------------------------------------------------------- check_foreign_key

FOREIGN_KEYS = (
    ("purchases", "customer_id", "shoppers", "customer_id"),
    ("deliveries", "customer_id", "shoppers", "customer_id"),
    ("purchases", "store_id", "shops", "store_id"),
    ("deliveries", "store_id", "shops", "store_id"),
    ("stock_levels", "store_id", "shops", "store_id"),
    ("order_lines", "order_id", "purchases", "order_id"),
    ("order_lines", "shipment_id", "deliveries", "shipment_id"),
    ("order_lines", "product_id", "goods", "product_id"),
    ("stock_levels", "product_id", "goods", "product_id"),
)


def check_foreign_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Non-NULL references without a parent row, per reference and value."""
    t = Tables(spark, sf_dir)
    return _union([
        orphans(t.table(child), col, t.table(parent), pcol).select(
            F.lit(f"{child}.{col}").alias("rule"), F.col("missing_value").cast("long"),
            F.col("row_count").cast("long"))
        for child, col, parent, pcol in FOREIGN_KEYS])


CHECK_FOREIGN_KEY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}.{col}' AS rule, c.{col} AS missing_value, count(*)::BIGINT AS row_count "
    f"FROM {child} c WHERE c.{col} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col}) GROUP BY c.{col}"
    for child, col, parent, pcol in FOREIGN_KEYS)


# --------------------------------------------------------------- check_domain

def check_domain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order and shipment statuses outside their allowed lists, with their row counts."""
    t = Tables(spark, sf_dir)
    return _union([
        domain_violations(t.purchases, "order_status", ORDER_STATUSES).select(
            F.lit("purchases.order_status").alias("rule"), "bad_value",
            F.col("row_count").cast("long")),
        domain_violations(t.deliveries, "shipment_status", SHIPMENT_STATUSES).select(
            F.lit("deliveries.shipment_status").alias("rule"), "bad_value",
            F.col("row_count").cast("long")),
    ])


def _in_list(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


CHECK_DOMAIN_SQL = f"""
SELECT 'purchases.order_status' AS rule, order_status AS bad_value, count(*)::BIGINT AS row_count
FROM purchases WHERE order_status NOT IN ({_in_list(ORDER_STATUSES)}) GROUP BY order_status
UNION ALL
SELECT 'deliveries.shipment_status', shipment_status, count(*)::BIGINT
FROM deliveries WHERE shipment_status NOT IN ({_in_list(SHIPMENT_STATUSES)}) GROUP BY shipment_status
"""


# ------------------------------------------------------ check_row_rule, json

def check_row_rule(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stores with neither a web address nor a physical address."""
    return (Tables(spark, sf_dir).shops
            .filter(F.col("web_address").isNull() & F.col("physical_address").isNull())
            .select("store_id", "store_name"))


CHECK_ROW_RULE_SQL = """
SELECT store_id, store_name FROM shops WHERE web_address IS NULL AND physical_address IS NULL
"""


def check_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Products whose details are present but not one valid JSON document."""
    accept_repeated_keys(spark)
    return (Tables(spark, sf_dir).goods
            .filter(~is_valid_json("product_details"))
            .select("product_id", "product_name"))


CHECK_JSON_SQL = """
SELECT product_id, product_name FROM goods
WHERE product_details IS NOT NULL AND NOT json_valid(product_details)
"""


# -------------------------------------------------------------- check_columns

def check_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows breaking each declared NOT NULL or maximum-length rule, per table and column."""
    t = Tables(spark, sf_dir)
    return _union([rule_violation_counts(t.table(name), name, column_rules(name))
                   for name in OPERATIONAL_TABLES])


def _columns_sql() -> str:
    parts = []
    for name in OPERATIONAL_TABLES:
        for column, rule, limit in column_rules(name):
            cond = f"{column} IS NULL" if rule == "not_null" else f"length({column}) > {limit}"
            parts.append(f"SELECT '{name}' AS table_name, '{column}' AS column_name, "
                         f"'{rule}' AS rule, count(*)::BIGINT AS rows FROM {name} "
                         f"WHERE {cond} HAVING count(*) > 0")
    return "\nUNION ALL\n".join(parts)


CHECK_COLUMNS_SQL = _columns_sql()


# ---------------------------------------------------- quarantine_order_lines

def classify_order_lines(t: Tables) -> DataFrame:
    """One row per distinct order line with ``copies`` and the array ``reasons`` that
    quarantine it (excluding the repeat itself)."""
    lines = t.order_lines
    counted = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("copies"))
    orders = t.purchases.select("order_id", F.lit(True).alias("_has_order"))
    goods = t.goods.select("product_id", F.lit(True).alias("_has_product")).distinct()
    ships = t.deliveries.select("shipment_id", F.lit(True).alias("_has_shipment")).distinct()
    twice = (counted.groupBy("order_id", "product_id")
             .agg(F.count_distinct("line_item_id").alias("_ids"))
             .filter(F.col("_ids") >= 2)
             .select("order_id", "product_id", F.lit(True).alias("_twice")))
    marked = (left_join_known(counted, ships, "shipment_id")
              .join(orders.distinct(), "order_id", "left")
              .join(goods, "product_id", "left")
              .join(twice, ["order_id", "product_id"], "left"))
    reasons = F.filter(F.array(
        F.when(F.col("order_id").isNotNull() & F.col("_has_order").isNull(), F.lit("unknown_order")),
        F.when(F.col("product_id").isNotNull() & F.col("_has_product").isNull(),
               F.lit("unknown_product")),
        F.when(F.col("shipment_id").isNotNull() & F.col("_has_shipment").isNull(),
               F.lit("unknown_shipment")),
        F.when(F.col("_twice").isNotNull(), F.lit("product_twice_in_order")),
    ), lambda x: x.isNotNull())
    return marked.select(*lines.columns, "copies", reasons.alias("reasons"))


def quarantine_order_lines(spark: SparkSession, sf_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Split order lines into clean and quarantined rows, write both, count reasons.

    The clean table holds the first copy of each line without a reason; the
    quarantine table holds each quarantined line once with its number of
    copies and its reasons ('repeated_row' when it has extra copies).
    """
    t = Tables(spark, sf_dir)
    out = out_dir or input_folder(spark, "quarantine_order_lines", sf_dir)
    classified = classify_order_lines(t)
    with_repeat = classified.withColumn(
        "reasons", F.when(F.col("copies") > 1,
                          F.array_union(F.array(F.lit("repeated_row")), F.col("reasons")))
        .otherwise(F.col("reasons")))
    outcome = F.when(F.size("reasons") == 0, "clean").otherwise("quarantined")
    version = publish(with_repeat.withColumn("outcome", outcome), out, ["outcome"])
    written = read_version(spark, out, version)
    exploded = written.select(F.explode("reasons").alias("reason"), "copies")
    # A repeated row's extra copies carry 'repeated_row'; every copy carries the others.
    weight = F.when(F.col("reason") == "repeated_row", F.col("copies") - 1).otherwise(F.col("copies"))
    return exploded.groupBy("reason").agg(F.sum(weight).cast("long").alias("row_count"))


QUARANTINE_ORDER_LINES_SQL = """
WITH c AS (SELECT order_id, line_item_id, product_id, unit_price, quantity, shipment_id,
                  count(*) AS copies FROM order_lines GROUP BY ALL),
tw AS (SELECT order_id, product_id FROM c GROUP BY 1, 2 HAVING count(DISTINCT line_item_id) >= 2),
r AS (
  SELECT 'repeated_row' AS reason, copies - 1 AS n FROM c WHERE copies > 1
  UNION ALL SELECT 'unknown_order', copies FROM c WHERE order_id IS NOT NULL
      AND order_id NOT IN (SELECT order_id FROM purchases WHERE order_id IS NOT NULL)
  UNION ALL SELECT 'unknown_product', copies FROM c WHERE product_id IS NOT NULL
      AND product_id NOT IN (SELECT product_id FROM goods WHERE product_id IS NOT NULL)
  UNION ALL SELECT 'unknown_shipment', copies FROM c WHERE shipment_id IS NOT NULL
      AND shipment_id NOT IN (SELECT shipment_id FROM deliveries WHERE shipment_id IS NOT NULL)
  UNION ALL SELECT 'product_twice_in_order', copies FROM c JOIN tw USING (order_id, product_id))
SELECT reason, sum(n)::BIGINT AS row_count FROM r GROUP BY reason HAVING sum(n) > 0
"""


# ------------------------------------------------- ingest_operational_tables

def _ingest(tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Check every row against its table's column rules, write loaded and rejected rows (with
    the rules each broke) and report the counts.  Rows with a ``broken_record`` are rejected
    for that alone."""
    reports = []
    for name, rows in tables.items():
        broken = row_breaks_rules(column_rules(name))
        if BROKEN in rows.columns:
            broken = F.when(F.col(BROKEN).isNotNull(), F.array(F.lit(BROKEN))).otherwise(broken)
        checked = rows.withColumn("broken_rules", broken).withColumn(
            "outcome", F.when(F.size("broken_rules") == 0, "loaded").otherwise("rejected"))
        version = publish(checked, f"{out}/{name}", ["outcome"])
        written = read_version(rows.sparkSession, f"{out}/{name}", version)
        reports.append(written.groupBy().agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count(F.when(F.col("outcome") == "loaded", 1)).alias("rows_loaded"),
            F.count(F.when(F.col("outcome") == "rejected", 1)).alias("rows_rejected"),
        ).select(F.lit(name).alias("table_name"), "rows_read", "rows_loaded", "rows_rejected"))
    return _union(reports)


def ingest_operational_tables(spark: SparkSession, sf_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Load the seven operational tables under their declared schemas and column rules.

    Raises ``EmptyInputError`` when a table has no rows.
    """
    t = Tables(spark, sf_dir)
    require_rows({r["table_name"]: r["row_count"]
                  for r in table_counts(t, OPERATIONAL_TABLES).collect()})
    return _ingest({name: t.table(name) for name in OPERATIONAL_TABLES},
                   out_dir or input_folder(spark, "ingest", sf_dir))


def ingest_text_files(spark: SparkSession, folder: str, file_format: str,
                      out_dir: str | None = None) -> DataFrame:
    """Load the same tables from the CSV or JSON files ``<folder>/<table>.<format>``.

    Records that can't be read under the declared types are rejected with their text.
    """
    tables = {name: read_text_table(spark, f"{folder.rstrip('/')}/{name}.{file_format}", name, file_format)
              for name in OPERATIONAL_TABLES}
    require_rows({name: rows.limit(1).count() for name, rows in tables.items()})
    return _ingest(tables, out_dir or input_folder(spark, f"ingest_{file_format}", folder))


def load_insert_records(records: DataFrame, out: str) -> DataFrame:
    """Write the operational tables that a script's insert records hold, and return all rows read.

    One pass reads all tables, and one commit publishes them: a load that stops leaves none.
    Broken records lie beside the tables with their text.  ``loaded_table`` reads one table.
    """
    outcome = F.when(F.col(BROKEN).isNull(), "loaded").otherwise("broken")
    version = publish(parse_inserts(records).withColumn("outcome", outcome), out, ["outcome", "table_name"])
    return read_version(records.sparkSession, out, version).drop("outcome")


def loaded_table(spark: SparkSession, out: str, name: str) -> DataFrame:
    """One table as the newest load of insert records wrote it, from its own files only."""
    rows = read_latest(spark, out).filter((F.col("outcome") == "loaded") & (F.col("table_name") == name))
    return rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in SCHEMAS[name]])


def _ingest_sql() -> str:
    parts = []
    for name in OPERATIONAL_TABLES:
        conds = [f"{c} IS NULL" if r == "not_null" else f"coalesce(length({c}) > {lim}, FALSE)"
                 for c, r, lim in column_rules(name)]
        bad = " OR ".join(conds) or "FALSE"
        parts.append(f"SELECT '{name}' AS table_name, count(*)::BIGINT AS rows_read, "
                     f"count(*) FILTER (WHERE NOT ({bad}))::BIGINT AS rows_loaded, "
                     f"count(*) FILTER (WHERE {bad})::BIGINT AS rows_rejected FROM {name}")
    return "\nUNION ALL\n".join(parts)


INGEST_OPERATIONAL_TABLES_SQL = _ingest_sql()
