"""Calendar expressions used by the reports, the calendar dimension and the cube."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def order_date(ts: str | Column = "order_datetime") -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_c(ts))


def month_start(ts: str | Column = "order_datetime") -> Column:
    """First day of the timestamp's (or date's) calendar month."""
    return F.trunc(F.to_date(_c(ts)), "MM")


def datekey(d: str | Column) -> Column:
    """The ``yyyymmdd`` integer of a date."""
    d = F.to_date(_c(d))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_index(d: str | Column) -> Column:
    """Months since year 0: consecutive calendar months differ by one."""
    d = _c(d)
    return F.year(d) * 12 + F.month(d) - 1


def dd_mon_yyyy(d: str | Column) -> Column:
    """Text ``DD-MON-YYYY`` with an upper-case English month abbreviation."""
    return F.upper(F.date_format(_c(d), "dd-MMM-yyyy"))


def calendar_columns(d: str | Column) -> dict[str, Column]:
    """The ten columns of the calendar dimension for a date column."""
    d = _c(d)
    return {
        "datekey": datekey(d),
        "date_value": d,
        "c_year": F.year(d),
        "c_qtr": F.quarter(d),
        "c_month": F.month(d),
        "day": F.dayofmonth(d),
        "start_of_month": F.trunc(d, "MM"),
        "end_of_month": F.last_day(d),
        "month_name": F.date_format(d, "MMMM"),
        "day_of_week_name": F.date_format(d, "EEEE"),
    }


MONTHS = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")
SCRIPT_TIME = (r"(?i)^to_(?:timestamp|date)\(\s*'\s*(\d{1,2})-(\w{3})-(\d{4})(?:\s+(\d{1,2})\.(\d{2})\.(\d{2}(?:\.\d{1,9})?))?\s*'\s*,"
               r"\s*'DD-MON-YYYY(?: HH24\.MI\.SS(?:\.FF)?)?'\s*\)$")


def script_timestamp(call: Column) -> Column:
    """The time in a call such as ``to_timestamp('04-FEB-2018 13.20.22.245676861','DD-MON-YYYY HH24.MI.SS.FF')``.

    Null for days that don't exist and for any other text.  Digits below microseconds are cut off.
    """
    def written(parts: Column) -> Column:
        day, month, year, hour, minute, second = (F.get(parts, F.lit(k)) for k in range(6))
        number = F.array_position(F.array(*map(F.lit, MONTHS)), F.upper(month))
        time = F.when(hour == "", "00:00:00").otherwise(F.concat_ws(":", F.lpad(hour, 2, "0"), minute, second))
        return F.concat(year, F.lit("-"), F.lpad(number.cast("string"), 2, "0"), F.lit("-"), F.lpad(day, 2, "0"), F.lit(" "), time)

    # One match gives all parts; taking each by a match of its own costs most of the time of reading a script.
    parts = F.split(F.regexp_replace(call, SCRIPT_TIME, "$1 $2 $3 $4 $5 $6"), " ")
    return F.when(F.rlike(call, F.lit(SCRIPT_TIME)), F.get(F.transform(F.array(parts), written), F.lit(0))).try_cast("timestamp_ntz")
