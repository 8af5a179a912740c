"""Who the customers are: accounts of one person, and scores of buying behaviour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import order_date
from ledgerloom.functions.money import money_sum
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.keys import sequential_keys
from ledgerloom.plans.common import distinct_lines, order_totals
from ledgerloom.session import checkpoint_root
from ledgerloom.sources.tables import Tables

GRADES = 5


# ------------------------------------------------------------- score_customers

def graded(df: DataFrame, key: str, measure: str, grades: int = GRADES) -> Column:
    """A grade from 1 to ``grades`` by the share of rows with a strictly lower ``measure``.

    The grade rises above the values at ``grades - 1`` places of the sorted
    table, so only these few values reach the driver and equal values get equal
    grades.  ``key`` spreads rows with equal values over the range partitions.
    """
    n = df.count()
    places = [-(-k * n // grades) for k in range(1, grades)]
    rows = (sequential_keys(df.select(measure, key), [measure, key], "_place")
            .filter(F.col("_place").isin(places)).collect())
    at = {r["_place"]: r[measure] for r in rows}
    kind = df.schema[measure].dataType
    grade = F.lit(1)
    for place in places:
        grade = grade + (F.col(measure) > F.lit(at.get(place)).cast(kind)).cast("int")
    return grade


def score_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every buying customer, scored from 1 to 5 by how recently, how often and for how much
    they bought, to tell loyal from lapsing customers."""
    t = Tables(spark, sf_dir)
    checkpoint_root(spark)
    customers = (t.purchases.select("order_id", "customer_id", order_date().alias("order_date"))
                 .join(order_totals(distinct_lines(t)).select("order_id", "revenue"), "order_id")
                 .groupBy("customer_id").agg(F.max("order_date").alias("last_order_date"),
                                             F.count(F.lit(1)).alias("orders"),
                                             money_sum("revenue").alias("revenue"))
                 .checkpoint())
    return customers.select(
        "*", graded(customers, "customer_id", "last_order_date").alias("recency_score"),
        graded(customers, "customer_id", "orders").alias("frequency_score"),
        graded(customers, "customer_id", "revenue").alias("revenue_score"))


SCORE_CUSTOMERS_SQL = """
WITH per_order AS (
  SELECT order_id, sum(quantity * unit_price) AS revenue
  FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id),
customers AS (
  SELECT customer_id, max(CAST(order_datetime AS DATE)) AS last_order_date, count(*) AS orders,
         sum(revenue)::DECIMAL(38,2) AS revenue
  FROM purchases JOIN per_order USING (order_id) GROUP BY customer_id)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS revenue_score
FROM customers
"""


# ----------------------------------------------------- merge_customer_accounts

def comparable(text: str) -> Column:
    """A text in lower case with single spaces between words; NULL if nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(F.col(text)), "[ \t\n]+", " ")), F.lit(""))


def _linked_by(accounts: DataFrame, shared: list[str]) -> DataFrame:
    """Link each account to the first one with the same values: a star, not all pairs."""
    named = accounts.dropna(subset=shared)
    first = named.groupBy(*shared).agg(F.min("customer_id").alias("a"))
    return named.join(first, shared).filter("a <> customer_id").select("a", F.col("customer_id").alias("b"))


def merge_customer_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The person behind each customer account and their number of accounts.

    Accounts belong together if they share an e-mail address, or a name and an
    address that both had shipments to, directly or through other accounts.
    """
    t = Tables(spark, sf_dir)
    accounts = t.shoppers.select("customer_id", comparable("email_address").alias("email"),
                                 comparable("full_name").alias("name"))
    addresses = t.deliveries.select("customer_id", comparable("delivery_address").alias("address")).distinct()
    links = _linked_by(accounts, ["email"]).union(
        _linked_by(accounts.join(addresses, "customer_id"), ["name", "address"]))
    people = connected_components(links)
    person = (t.shoppers.select("customer_id").join(people, F.col("customer_id") == F.col("id"), "left")
              .select("customer_id", F.coalesce("component", "customer_id").alias("person_id")))
    sizes = people.groupBy(F.col("component").alias("person_id")).agg(F.count(F.lit(1)).alias("accounts"))
    return person.join(sizes, "person_id", "left").select(
        "customer_id", "person_id", F.coalesce("accounts", F.lit(1)).cast("long").alias("accounts"))


MERGE_CUSTOMER_ACCOUNTS_SQL = r"""
WITH RECURSIVE accounts AS (
  SELECT customer_id, nullif(trim(regexp_replace(lower(email_address), '[ \t\n]+', ' ', 'g')), '') AS email,
         nullif(trim(regexp_replace(lower(full_name), '[ \t\n]+', ' ', 'g')), '') AS name
  FROM shoppers),
shipped AS (
  SELECT DISTINCT customer_id, name,
         nullif(trim(regexp_replace(lower(delivery_address), '[ \t\n]+', ' ', 'g')), '') AS address
  FROM accounts JOIN deliveries USING (customer_id)),
links AS (
  SELECT x.customer_id AS a, y.customer_id AS b FROM accounts x JOIN accounts y USING (email)
  UNION
  SELECT x.customer_id, y.customer_id FROM shipped x JOIN shipped y USING (name, address)),
reached AS (
  SELECT customer_id, customer_id AS other FROM shoppers
  UNION
  SELECT r.customer_id, l.b FROM reached r JOIN links l ON r.other = l.a)
SELECT customer_id, min(other) AS person_id, count(*) AS accounts FROM reached GROUP BY customer_id
"""
