"""Column expressions shared by the jobs.  All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from tarmac.functions.calendar import (
    iso_year,
    month_start,
    on_or_after,
    report_friday,
    week_friday,
    week_monday,
)
from tarmac.functions.numbers import decimal_comma, grouped_amount, unsigned_decimal
from tarmac.functions.text import first_param, host_of, mentions_any, squish, squish_lower, strip_all_space

__all__ = [
    "decimal_comma",
    "first_param",
    "grouped_amount",
    "host_of",
    "iso_year",
    "mentions_any",
    "month_start",
    "on_or_after",
    "report_friday",
    "squish",
    "squish_lower",
    "strip_all_space",
    "unsigned_decimal",
    "week_friday",
    "week_monday",
]
