"""Exact money and ratio expressions.

Money stays decimal end to end.  Means that must be rounded half up are
computed in integer arithmetic (``round_half_up_ratio``) so that no binary
floating point or intermediate rounding can move a value across a half.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUM_TYPE = "decimal(38,2)"


def line_amount(quantity: str | Column = "quantity",
                unit_price: str | Column = "unit_price") -> Column:
    """``unit_price * quantity`` as an exact ``decimal(21,2)``."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    return (p * q.cast("decimal(10,0)")).cast("decimal(21,2)")


def money_sum(col: str | Column) -> Column:
    """Sum of a money column as ``decimal(38,2)``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast(SUM_TYPE)


def round_half_up_ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` places.

    Both inputs must be integer valued.  The result is a decimal with
    ``scale`` places, NULL when the denominator is 0 or NULL.
    """
    factor = 10 ** scale
    num = numerator.cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    above, below = F.abs(num) * F.lit(2 * factor) + den, den * F.lit(2)
    whole = (above - above % below) / below  # exact, where a quotient is cut to six places
    rounded = F.signum(num).cast("decimal(38,0)") * whole.cast("decimal(38,0)")
    return F.when(den != 0, (rounded / F.lit(factor)).cast(f"decimal(38,{scale})"))


def mean_price_half_up(price: str | Column = "unit_price") -> tuple[Column, Column]:
    """Aggregates ``(cents_sum, count)`` for a mean price rounded half up to cents.

    Use with :func:`cents_mean`.
    """
    p = F.col(price) if isinstance(price, str) else price
    return (F.sum((p * 100).cast("long")).alias("_cents_sum"),
            F.count(p).alias("_cents_n"))


def cents_mean(cents_sum: str = "_cents_sum", count: str = "_cents_n") -> Column:
    """Mean of prices given their summed cents and count, half up, as ``decimal(10,2)``."""
    cents = round_half_up_ratio(F.col(cents_sum), F.col(count), 0)
    return (cents / F.lit(100)).cast("decimal(10,2)")
