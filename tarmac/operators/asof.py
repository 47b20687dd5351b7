"""As-of joins written as a union and a window.

Spark has no as-of join.  Joining on the equality keys and filtering on
time would pair every left row with every earlier right row of its key, so
instead both sides are stacked into one frame, sorted by time within the
keys, and each left row takes the last right row seen before it.

With a ``tolerance`` the sort also splits by time bucket: a right row is
copied into its own bucket and the next one, so a partition holds at most
two buckets of one key and a hot key no longer lands on a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _bucket(t, width: int):
    return F.floor(t / F.lit(width)).cast("long")


def asof_backward(
    left: DataFrame,
    right: DataFrame,
    by: list[str],
    left_time: str,
    right_time: str,
    right_cols: list[str],
    tolerance: int | None = None,
    tie_order=None,
    out: str = "match",
) -> DataFrame:
    """Attach to every ``left`` row, as struct ``out``, the right row with the
    greatest time at or before the left time (and within ``tolerance``).

    Times are numeric (epoch seconds, day numbers).  Right rows tied on time
    are sorted by ``tie_order`` (Columns over the right side, ascending) and
    the last of them wins.  The struct holds ``_t`` (the right time) and
    ``right_cols``; it is null when nothing matches.
    """
    tie_order = list(tie_order or [])
    lcols = left.columns
    keys = [F.col(c).alias(f"_k{i}") for i, c in enumerate(by)]
    ties = [o.alias(f"_tie{i}") for i, o in enumerate(tie_order)]
    r = right.select(
        *keys,
        F.col(right_time).cast("double").alias("_t"),
        F.lit(0).alias("_side"),
        F.struct(F.col(right_time).cast("double").alias("_t"), *[F.col(c) for c in right_cols]).alias("_right"),
        *ties,
    )
    l = left.select(
        *keys,
        F.col(left_time).cast("double").alias("_t"),
        F.lit(1).alias("_side"),
        F.lit(None).cast(r.schema["_right"].dataType).alias("_right"),
        *[F.lit(None).cast(r.schema[f"_tie{i}"].dataType).alias(f"_tie{i}") for i in range(len(ties))],
        F.struct(*[F.col(c) for c in lcols]).alias("_left"),
    )
    r = r.withColumn("_left", F.lit(None).cast(l.schema["_left"].dataType))
    part = [f"_k{i}" for i in range(len(by))]
    if tolerance is not None:
        l = l.withColumn("_b", _bucket(F.col("_t"), tolerance))
        b = _bucket(F.col("_t"), tolerance)
        r = r.withColumn("_b", F.explode(F.array(b, b + 1)))
        part.append("_b")
    stacked = l.unionByName(r)
    order = [F.col("_t"), F.col("_side")] + [F.col(f"_tie{i}").asc_nulls_first() for i in range(len(ties))]
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = stacked.withColumn("_m", F.last("_right", ignorenulls=True).over(w)).where(F.col("_side") == 1)
    match = F.col("_m")
    if tolerance is not None:
        match = F.when(F.col("_t") - F.col("_m")["_t"] <= tolerance, match)
    return found.select(*[F.col("_left")[c].alias(c) for c in lcols], match.alias(out))


def asof_forward(
    left: DataFrame,
    right: DataFrame,
    by: list[str],
    left_time: str,
    right_time: str,
    right_cols: list[str],
    horizon: int | None = None,
    tie_order=None,
    out: str = "match",
) -> DataFrame:
    """Attach to every ``left`` row the right row with the smallest time at or
    after the left time (no later than ``horizon`` after it, when given).
    Among right rows tied on time the last by ``tie_order`` wins."""
    nl = left.withColumn("_neg_lt", -F.col(left_time).cast("double"))
    nr = right.withColumn("_neg_rt", -F.col(right_time).cast("double"))
    joined = asof_backward(nl, nr, by, "_neg_lt", "_neg_rt", right_cols, horizon, tie_order, out)
    m = F.col(out)
    flipped = F.when(m.isNotNull(), F.struct((-m["_t"]).alias("_t"), *[m[c].alias(c) for c in right_cols]))
    return joined.drop("_neg_lt").withColumn(out, flipped)
