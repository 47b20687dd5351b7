"""Official rouble rates: parsing, calendar fill, cross rates and conversion.

The central bank publishes roubles per ``nominal`` units of each currency on
working days only, with the odd unreadable value.  ``daily_rates`` gives every
calendar day the latest rate published on or before it; the other jobs read
that filled table.  The rate table is a fixed-size dimension (a handful of
currencies times the calendar), so its as-of fill partitions by currency.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import decimal_comma
from tarmac.operators.asof import asof_backward


# Cross rates derived from rouble quotes: (pair, numerator code or None for 1,
# denominator code or None, decimal places).
CROSS_PAIRS = [
    ("USD-RUB", "USD", None, 4),
    ("USD-KZT", "USD", "KZT", 2),
    ("USD-UZS", "USD", "UZS", 2),
    ("USD-KGS", "USD", "KGS", 4),
    ("USD-TJS", "USD", "TJS", 3),
    ("KZT-RUB", None, "KZT", 2),
]


def _daynum(c):
    return F.datediff(c, F.lit("1970-01-01").cast("date"))


def parse_rates(fx: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Readable rates with ``rub_per_unit``, and the unreadable rows with a reason.

    Exact repeated rows count once.  When a day and currency still has
    several readable values, the latest published wins, then the larger.
    """
    value = decimal_comma("value_text")
    tagged = fx.withColumn("_value", value)
    rejects = tagged.where(F.col("_value").isNull()).drop("_value").withColumn(
        "reject_reason", F.lit("unreadable value_text")
    )
    valid = tagged.where(F.col("_value").isNotNull()).withColumn(
        "rub_per_unit", F.try_divide(F.col("_value"), F.col("nominal").cast("double"))
    )
    best = valid.groupBy("rate_date", "char_code").agg(
        F.max(F.struct("published_at", "rub_per_unit")).alias("_w")
    )
    rates = best.select("rate_date", "char_code", F.col("_w")["rub_per_unit"].alias("rub_per_unit"))
    return rates, rejects


def daily_rates(fx: DataFrame) -> DataFrame:
    """Every calendar day from a currency's first readable rate through the
    table's latest rate date, with the latest rate on or before that day."""
    rates, _ = parse_rates(fx)
    last_day = fx.select(F.max("rate_date")).scalar()
    firsts = rates.groupBy("char_code").agg(F.min("rate_date").alias("_first"))
    days = firsts.where(F.col("_first") <= last_day).select(
        "char_code", F.explode(F.sequence("_first", last_day)).alias("rate_day")
    )
    left = days.withColumn("_d", _daynum("rate_day"))
    right = rates.withColumn("_d", _daynum("rate_date"))
    matched = asof_backward(left, right, ["char_code"], "_d", "_d", ["rub_per_unit", "rate_date"], out="_m")
    return matched.select(
        "rate_day",
        "char_code",
        F.col("_m")["rub_per_unit"].alias("rub_per_unit"),
        F.col("_m")["rate_date"].alias("source_date"),
        (F.col("_m")["rate_date"] < F.col("rate_day")).alias("filled"),
    )


def cross_rates(daily: DataFrame, pairs=CROSS_PAIRS) -> DataFrame:
    """Cross rates per day from rouble quotes, each rounded half-even to its
    own precision; a pair is absent on a day when an input is missing or 0."""
    codes = sorted({c for _, a, b, _ in pairs for c in (a, b) if c})
    wide = daily.where(F.col("char_code").isin(codes)).groupBy("rate_day").agg(
        *[F.max(F.when(F.col("char_code") == c, F.col("rub_per_unit"))).alias(c) for c in codes]
    )
    entries = []
    for name, num, den, places in pairs:
        n = F.col(num) if num else F.lit(1.0)
        d = F.col(den) if den else F.lit(1.0)
        ok = F.lit(True)
        for c in (num, den):
            if c:
                ok = ok & F.col(c).isNotNull() & (F.col(c) != 0)
        rate = F.bround(n / F.when(d != 0, d), places)
        entries.append(F.struct(F.lit(name).alias("pair"), F.when(ok, rate).alias("rate")))
    return (
        wide.select("rate_day", F.explode(F.array(*entries)).alias("e"))
        .where(F.col("e")["rate"].isNotNull())
        .select("rate_day", F.col("e")["pair"].alias("pair"), F.col("e")["rate"].alias("rate"))
    )


def missing_dates(fx: DataFrame, as_of: dt.date) -> DataFrame:
    """Days each currency still needs a rate for: from the day after its last
    readable rate through ``as_of``; ``as_of`` alone when it has none."""
    rates, _ = parse_rates(fx)
    last = rates.groupBy("char_code").agg(F.max("rate_date").alias("_last"))
    codes = fx.select("char_code").distinct().join(last, "char_code", "left")
    end = F.lit(as_of)
    start = F.when(F.col("_last").isNull(), end).otherwise(F.date_add("_last", 1))
    return codes.where(start <= end).select("char_code", F.explode(F.sequence(start, end)).alias("missing_day"))


def convert_prices(board: DataFrame, daily: DataFrame, target: str = "USD") -> DataFrame:
    """Board prices in ``target`` currency through roubles, at each week's rate."""
    rate = daily.select(
        F.col("rate_day").alias("week_friday"), F.col("char_code").alias("currency"),
        F.col("rub_per_unit").alias("_rate"),
    )
    tgt = daily.where(F.col("char_code") == target).select(
        F.col("rate_day").alias("week_friday"), F.col("rub_per_unit").alias("_tgt")
    )
    joined = board.join(rate, ["week_friday", "currency"], "left").join(tgt, "week_friday", "left")
    rub = F.when(F.col("currency") == "RUB", F.col("price")).otherwise(F.col("price") * F.col("_rate"))
    return joined.select(
        "week_friday", "producer", "transport", "grade", "currency", "price",
        F.when(F.col("_tgt") != 0, rub / F.col("_tgt")).alias(f"price_{target.lower()}"),
    )


# Prices are compared in these units: currency, country whose exchange quotes in it, unit and its size.
PRICE_UNITS = [("KZT", "KZ", "thousand KZT", 1e3), ("UZS", "UZ", "million UZS", 1e6)]


def quarterly_prices(trades: DataFrame, daily: DataFrame, first_year: int = 2023, last_year: int = 2025) -> DataFrame:
    """Lowest, mean and highest road-bitumen price per country and month, with
    Russian prices converted to each neighbour's currency on the trade date."""
    day = F.col("trade_date")
    in_years = (day >= F.make_date(F.lit(first_year), F.lit(1), F.lit(1))) & (day < F.make_date(F.lit(last_year + 1), F.lit(1), F.lit(1)))
    rows = trades.where(in_years & F.col("grade").startswith("BND") & (F.col("price_avg") > 0)).select("trade_date", "currency", "price_avg")
    parts = []
    for currency, country, unit, size in PRICE_UNITS:
        own = rows.where(F.col("currency") == currency).select(F.lit(country).alias("country"), day, (F.col("price_avg") / size).alias("price"))
        rate = daily.where(F.col("char_code") == currency).select(F.col("rate_day").alias("trade_date"), "rub_per_unit")
        russian = rows.where(F.col("currency") == "RUB").join(rate, "trade_date").select(
            F.lit("RU").alias("country"), "trade_date", (F.try_divide("price_avg", "rub_per_unit") / size).alias("price")
        )
        parts.append(own.unionByName(russian).where(F.col("price").isNotNull()).withColumn("unit", F.lit(unit)))
    monthly = parts[0].unionByName(parts[1]).groupBy("country", F.year("trade_date").alias("year"), F.month("trade_date").alias("month"), "unit")
    stats = monthly.agg(F.create_map(F.lit("min"), F.min("price"), F.lit("mean"), F.avg("price"), F.lit("max"), F.max("price")).alias("_p"))
    return stats.select("country", "year", "month", F.explode("_p").alias("price_type", "price"), "unit").select("country", "year", "month", "price_type", "unit", "price")
