"""ledgerloom: a retail data mart on Spark.

The package validates raw operational tables of a retail chain, loads them
into a star schema (calendar, surrogate keys, type 1 and type 2 slowly
changing dimensions, an order fact) and answers analytical questions over
them (subtotals, pivots, rankings, streaks, JSON review statistics and
cube-style measures).  Every job is a plain function from DataFrames (or a
folder of Parquet tables) to a DataFrame, built from DataFrame and Spark SQL
primitives so that Catalyst and adaptive execution plan it for the cluster.

Sub-packages:

* ``sources``    - declared schemas and readers for the operational tables.
* ``functions``  - column expressions (money, dates, JSON reviews, text).
* ``operators``  - reusable table operators (dedup, keys, runs, SCD, checks,
  sinks).
* ``plans``      - the jobs and reports themselves.
* ``streaming``  - Structured Streaming versions of the incremental loads.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
