"""Constraint checks that return the violating rows or their counts.

Parquet enforces no constraints, so each declared constraint of the
operational schema becomes a job over the whole table.  All of them are
aggregations with partial (map-side) combining, so a hot key or a large
group of repeated rows is reduced on each executor before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class EmptyInputError(RuntimeError):
    """An input table that must have rows has none."""


def id_text(cols: Sequence[str]) -> F.Column:
    """Key values in decimal text, joined by '|' (NULL parts as empty text)."""
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def rule_violation_counts(df: DataFrame, table: str,
                          rules: Sequence[tuple[str, str, int | None]]) -> DataFrame:
    """``table_name, column_name, rule, rows`` for each rule broken by at least one row.

    One pass over the table counts every rule at once.
    """
    if not rules:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, rule string, rows bigint")
    counts = []
    for column, rule, limit in rules:
        c = F.col(column)
        broken = c.isNull() if rule == "not_null" else F.length(c) > limit
        counts.append(F.count(F.when(broken, 1)).alias(f"{column}|{rule}"))
    wide = df.agg(*counts)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"),
                 F.col(f"`{column}|{rule}`").alias("rows"))
        for column, rule, _ in rules]))
    return (wide.select(stacked.alias("r"))
            .select(F.lit(table).alias("table_name"), "r.column_name", "r.rule", "r.rows")
            .filter(F.col("rows") > 0))


def row_breaks_rules(rules: Sequence[tuple[str, str, int | None]]) -> F.Column:
    """Array of ``column:rule`` texts a row breaks (empty when clean)."""
    parts = []
    for column, rule, limit in rules:
        c = F.col(column)
        broken = c.isNull() if rule == "not_null" else F.length(c) > limit
        parts.append(F.when(broken, F.lit(f"{column}:{rule}")))
    if not parts:
        return F.array().cast("array<string>")
    return F.filter(F.array(*parts), lambda x: x.isNotNull())


def duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Key values (all parts non-NULL) held by two or more rows: ``key_cols, row_count``."""
    present = df
    for c in key_cols:
        present = present.filter(F.col(c).isNotNull())
    return (present.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("row_count"))
            .filter(F.col("row_count") > 1))


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Non-NULL child values without a parent row: ``missing_value, row_count``."""
    counted = (child.filter(F.col(child_col).isNotNull())
               .groupBy(F.col(child_col).alias("missing_value"))
               .agg(F.count(F.lit(1)).alias("row_count")))
    keys = parent.select(F.col(parent_col).alias("missing_value")).distinct()
    return counted.join(keys, "missing_value", "left_anti")


def domain_violations(df: DataFrame, col: str, allowed: Sequence[str]) -> DataFrame:
    """Values outside an allowed list (exact comparison): ``bad_value, row_count``."""
    c = F.col(col)
    return (df.filter(c.isNotNull() & ~c.isin(*allowed))
            .groupBy(c.alias("bad_value")).agg(F.count(F.lit(1)).alias("row_count")))


def require_rows(counts: dict[str, int]) -> None:
    """Raise ``EmptyInputError`` naming every table without rows."""
    empty = [name for name, n in counts.items() if n == 0]
    if empty:
        raise EmptyInputError("empty input table(s): " + ", ".join(empty))
