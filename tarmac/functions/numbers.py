"""Numbers written as text, in the dialects the feeds use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions._col import as_col

# Plain unsigned decimal: digits with an optional dot fraction.
UNSIGNED_DECIMAL = r"^[0-9]+(\.[0-9]+)?$"
# Exchange amounts: digits, optional comma thousands groups, optional dot fraction.
GROUPED_AMOUNT = r"^([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]+)?$"


def unsigned_decimal(text) -> Column:
    """Text that is an unsigned decimal number as a double, else null."""
    t = as_col(text)
    return F.when(t.rlike(UNSIGNED_DECIMAL), t.try_cast("double"))


def decimal_comma(text) -> Column:
    """Official-rate dialect: trimmed, comma as the decimal mark."""
    t = F.regexp_replace(F.regexp_replace(as_col(text), r"(?U)^\s+|\s+$", ""), ",", ".")
    return unsigned_decimal(t)


def grouped_amount(text) -> Column:
    """Exchange dialect: spaces (also no-break) removed, comma groups thousands."""
    t = F.regexp_replace(as_col(text), r"[ \u00A0]", "")
    return F.when(t.rlike(GROUPED_AMOUNT), F.regexp_replace(t, ",", "").try_cast("double"))
