"""Water-year and calendar column expressions.

A water (forecast) year FY runs from Oct 1 of FY-1; daily sources are kept through Jul 21
of FY.  All dates are UTC calendar days.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FY_START_MONTH = 10
FY_END_MONTH, FY_END_DAY = 7, 21
GRID_EPOCH = "1900-01-01"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def water_year(day) -> Column:
    """FY of a date: the year, plus one for October to December."""
    d = col(day)
    return (F.year(d) + F.when(F.month(d) >= FY_START_MONTH, 1).otherwise(0)).cast("int")


def fy_start(fy) -> Column:
    """Oct 1 of FY-1."""
    return F.make_date(col(fy) - 1, F.lit(FY_START_MONTH), F.lit(1))


def fy_end(fy) -> Column:
    """Jul 21 of FY, the last day daily sources are kept."""
    return F.make_date(col(fy), F.lit(FY_END_MONTH), F.lit(FY_END_DAY))


def in_fy_window(day, fy) -> Column:
    d = col(day)
    return (d >= fy_start(fy)) & (d <= fy_end(fy))


def month_start(year, month) -> Column:
    return F.make_date(col(year), col(month), F.lit(1))


def utc_date(ts) -> Column:
    """Calendar day of a timestamp in UTC, independent of the session time zone."""
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"),
                                        col(ts).cast("timestamp_ntz")))


def days_since_epoch_to_date(days, epoch: str = GRID_EPOCH) -> Column:
    """Decode a CF-style ``days since <epoch>`` integer to a date (standard calendar)."""
    return F.date_add(F.lit(epoch).cast("date"), col(days).cast("int"))


def issue_window_start(issue_date) -> Column:
    """First day of the water year an issue date belongs to for grid and discharge look-ups:
    Oct 1 of year(issue_date) - 1."""
    return F.make_date(F.year(col(issue_date)) - 1, F.lit(FY_START_MONTH), F.lit(1))
