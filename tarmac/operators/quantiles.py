"""Exact quantiles of groups of any size.

Spark's ``percentile`` keeps all different values of a group in one task.
Here each group is cut into ranges of equal width and counted.  From the
counts follows which ranges hold the wanted positions, and only the values of
those ranges are ordered.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def same_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> F.Column:
    """Join condition on ``keys`` in which nulls are equal; ``right`` has them with a leading underscore."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[f"_{k}"]) for k in keys])


def exact_quantiles(rows: DataFrame, keys: list[str], value: str, shares: dict[str, float], width: float) -> DataFrame:
    """One row per group with a column for each of ``shares``, interpolated linearly.

    Of n sorted values, share p lies at position p x (n - 1), counted from 0.
    Null values are left out.  ``width`` is that of a range: the rows of a few
    ranges of each group must fit in one task, where equal values count as one row.
    """
    counted = rows.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    counted = counted.withColumn("range", F.floor(F.col("_value") / width))
    group = Window.partitionBy(*keys)
    ranges = counted.groupBy(*keys, "range").agg(F.sum("_n").alias("_in")).select(
        *keys, "range", "_in", (F.sum("_in").over(group.orderBy("range")) - F.col("_in")).alias("_before"), F.sum("_in").over(group).alias("_all"),
    )

    def place(p):
        return F.lit(p) * (F.col("_all") - 1)

    holds = [(F.floor(place(p)) < F.col("_before") + F.col("_in")) & (F.ceil(place(p)) >= F.col("_before")) for p in shares.values()]
    wanted = ranges.where(reduce(lambda a, b: a | b, holds)).select(*[F.col(k).alias(f"_{k}") for k in (*keys, "range")], "_before", "_all")
    found = counted.join(wanted, same_keys(counted, wanted, [*keys, "range"]))
    inside = Window.partitionBy(*keys, "range").orderBy("_value")
    placed = found.withColumn("_first", F.col("_before") + F.sum("_n").over(inside) - F.col("_n"))

    def at(position):
        return F.max(F.when((F.col("_first") <= position) & (position < F.col("_first") + F.col("_n")), F.col("_value")))

    ends = placed.groupBy(*keys).agg(F.max("_all").alias("_all"), *[
        c for name, p in shares.items() for c in (at(F.floor(place(p))).alias(f"_low_{name}"), at(F.ceil(place(p))).alias(f"_high_{name}"))
    ])
    return ends.select(*keys, *[
        (F.col(f"_low_{name}") + (F.col(f"_high_{name}") - F.col(f"_low_{name}")) * (place(p) - F.floor(place(p)))).alias(name) for name, p in shares.items()
    ])
