"""Text normalisation as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions._col import as_col


def squish(c) -> Column:
    """Trim white space (Unicode, including no-break spaces) and collapse inner runs to one space."""
    collapsed = F.regexp_replace(as_col(c), r"(?U)\s+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def squish_lower(c) -> Column:
    """``squish`` and lower-case: the usual key for names typed by hand."""
    return F.lower(squish(c))


def strip_all_space(c) -> Column:
    """Trim every kind of white space at both ends, keeping the inside as is."""
    return F.regexp_replace(as_col(c), r"(?U)^\s+|\s+$", "")


def host_of(url) -> Column:
    """Lower-cased host of a URL, null when the text is not a URL."""
    return F.lower(F.try_parse_url(as_col(url), F.lit("HOST")))


def first_param(params, key: str) -> Column:
    """Value of the first ``{key, value}`` entry with the given key, else null."""
    hits = F.filter(as_col(params), lambda p: p["key"] == F.lit(key))
    return F.get(hits, 0)["value"]


def mentions_any(text, words) -> Column:
    """Whether the lower-cased text contains any of ``words`` (lower case)."""
    low = F.lower(as_col(text))
    return F.exists(F.array(*[F.lit(w.lower()) for w in words]), lambda w: F.contains(low, w))
