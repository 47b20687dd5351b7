"""Report calendar: Monday-to-Sunday weeks labelled by their Friday."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions._col import as_col


def week_monday(d) -> Column:
    """Monday on or before the date (or timestamp)."""
    return F.trunc(F.to_date(as_col(d)), "week")


def week_friday(d) -> Column:
    """Friday of the Monday-to-Sunday week holding the date; Sunday maps back."""
    return F.date_add(week_monday(d), 4)


def report_friday(d) -> Column:
    """Latest Friday on or before the date."""
    return F.next_day(F.date_sub(F.to_date(as_col(d)), 7), "FRI")


def iso_year(d) -> Column:
    """ISO-8601 year: the year of the Thursday of the date's week."""
    return F.year(F.date_add(week_monday(d), 3))


def month_start(d) -> Column:
    return F.trunc(F.to_date(as_col(d)), "month")


def on_or_after(ts, as_of, days: int) -> Column:
    """Rows at or after ``as_of`` minus ``days`` days, with no upper bound:
    the lookback a fetch of the last ``days`` days covers.  A literal
    ``as_of`` lets the filter reach the Parquet scan."""
    start = as_of if isinstance(as_of, Column) else F.lit(as_of)
    return as_col(ts) >= start - F.expr(f"INTERVAL {days} DAYS")
