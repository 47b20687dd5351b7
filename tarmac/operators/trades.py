"""Exchange trades: ingest, the weekly price board and the series built on it.

Raw daily exchange summaries arrive from several feeds, with overlapping
loads, case and spacing variants and missing fields.  ``ingest_trades``
conforms them and keeps one row per (day, producer, grade); every price
series below starts from that table or from the weekly board.

A weekly series is identified by ``SERIES`` = (producer, transport, grade,
currency); transport may be null and is then a value of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.asof import asof_backward
from tarmac.functions import iso_year, month_start, report_friday, squish, week_friday, week_monday

SERIES = ["producer", "transport", "grade", "currency"]
BOARD_KEY = ["week_friday", *SERIES]
TRADE_COLUMNS = [
    "trade_id", "feed", "trade_date", "producer", "transport", "grade",
    "price_min", "price_max", "price_avg", "volume", "deal_count", "currency",
]


def _nonzero(c):
    return c.isNotNull() & (c != 0)


def _ratio_change(value, base):
    """value / base - 1, null when either is null or 0."""
    return F.when(_nonzero(value) & _nonzero(base), value / base - 1)


# ---------------------------------------------------------------- ingest


def split_valid_trades(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw trade rows into conformed valid rows and rejects with a reason.

    Valid rows need a trade date and a grade that is not empty or '-'.
    Producer and grade are trimmed with inner spaces collapsed, grade is
    upper-cased, transport trimmed and lower-cased.
    """
    grade = squish("grade")
    reason = (
        F.when(F.col("trade_date").isNull(), F.lit("missing trade_date"))
        .when(grade.isNull() | (grade == "") | (grade == "-"), F.lit("missing grade"))
    )
    tagged = raw.withColumn("reject_reason", reason)
    rejects = tagged.filter(F.col("reject_reason").isNotNull())
    valid = tagged.filter(F.col("reject_reason").isNull()).select(
        "trade_id", "feed", "trade_date",
        squish("producer").alias("producer"),
        F.lower(squish("transport")).alias("transport"),
        F.upper(grade).alias("grade"),
        "price_min", "price_max", "price_avg", "volume", "deal_count", "currency",
        *[c for c in ("loaded_at",) if c in raw.columns],
    )
    return valid, rejects


def first_per_key(valid: DataFrame, order=("trade_id",), keep=TRADE_COLUMNS) -> DataFrame:
    """One row per (trade_date, lower producer, grade): the first by ``order``.

    Transport is not in the key, so a second transport on the same day is
    dropped.  Written as a grouped ``min`` over a struct, which aggregates
    partially before the shuffle, so a producer holding a large share of the
    rows costs no more than any other.
    """
    order = list(order)
    rest = [c for c in keep if c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest]).alias("row")
    firsts = valid.groupBy("trade_date", F.lower("producer").alias("_pkey"), "grade").agg(
        F.min(packed).alias("row")
    )
    return firsts.select(*[F.col("row")[c].alias(c) for c in keep])


def append_trades(target: DataFrame, batch: DataFrame, order=("trade_id",)) -> tuple[DataFrame, DataFrame]:
    """Append a batch of conformed trade rows to the trade table.

    A batch row is new when no target row has its (trade_date, lower
    producer, grade); among new rows of one key the first by ``order``
    wins.  Returns ``(appended, table)``: the rows added and the table with
    them.  The anti join shuffles both sides on the key, so a hot producer
    is split by date and grade like any other key.
    """
    cols = target.columns
    firsts = first_per_key(batch, order, keep=cols)
    key = [F.col("trade_date"), F.lower("producer").alias("_pkey"), F.col("grade")]
    have = target.select(*key).distinct()
    appended = firsts.select("*", F.lower("producer").alias("_pkey")).join(
        have, ["trade_date", "_pkey", "grade"], "left_anti"
    ).select(*cols)
    return appended, target.unionByName(appended)


def conform_lots(lots: DataFrame, feed: str, currency: str) -> DataFrame:
    """Exchange JSON lots in the trade table's layout: the basis is the
    producer, the lot name the grade, the feed name the transport."""
    return lots.select(
        F.lit(None).cast("bigint").alias("trade_id"), F.lit(feed).alias("feed"), "trade_date",
        squish("producer").alias("producer"), F.lit(feed).alias("transport"), F.upper(squish("lot_name")).alias("grade"),
        "price_min", "price_max", "price_avg", "volume", "deal_count", F.lit(currency).alias("currency"),
    )


def ingest_trades(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Conformed trade table (one row per day, producer and grade) and rejects."""
    valid, rejects = split_valid_trades(raw)
    return first_per_key(valid), rejects


# ------------------------------------------------------------ price board


def weekly_vwap(trades: DataFrame, keys=SERIES) -> DataFrame:
    """Volume-weighted price per Friday-labelled week and ``keys``.

    price = sum(price x volume) / sum(volume); a null price adds nothing to
    the numerator but its volume stays in the divisor.  With no volume the
    plain mean of the prices is used.
    """
    p, v = F.col("price_avg"), F.col("volume")
    grouped = trades.withColumn("week_friday", week_friday("trade_date")).withColumn(
        "producer", F.lower("producer")
    )
    agg = grouped.groupBy("week_friday", *keys).agg(
        F.sum(F.when(p.isNotNull() & v.isNotNull(), p * v)).alias("_sum_pv"),
        F.sum(v).alias("volume"),
        F.avg(p).alias("_avg_p"),
        F.sum(F.when(p.isNotNull(), v)).alias("priced_volume"),
        F.count(F.lit(1)).alias("trades"),
    )
    price = F.when(
        F.col("volume").isNotNull() & (F.col("volume") != 0), F.col("_sum_pv") / F.col("volume")
    ).otherwise(F.col("_avg_p"))
    return agg.select("week_friday", *keys, price.alias("price"), "volume", "priced_volume", "trades")


def producer_geography(producers: DataFrame) -> DataFrame:
    """Producer dimension keyed by trimmed lower-cased name, first by producer_id."""
    row = F.struct("producer_id", "company", "cluster", "region", "country", "plant")
    return producers.groupBy(F.lower(F.trim("producer")).alias("producer")).agg(
        F.min(row).alias("d")
    ).select("producer", *[F.col("d")[c].alias(c) for c in ("company", "cluster", "region", "country", "plant")])


def price_board(trades: DataFrame, producers: DataFrame) -> DataFrame:
    """Weekly price board: VWAP per series and week with producer geography.

    The producer dimension is a few rows per producer; Catalyst broadcasts it
    when its size estimate is under the broadcast threshold and falls back to
    a shuffled join otherwise.
    """
    board = weekly_vwap(trades)
    geo = producer_geography(producers).select("producer", "company", "cluster", "region", "country")
    return board.join(geo, "producer", "left").select(
        "week_friday", "producer", "transport", "grade", "currency", "price", "volume",
        "priced_volume", "trades", "company", "cluster", "region", "country",
    )


# ---------------------------------------------------------- calendar & top


def report_calendar(raw: DataFrame) -> DataFrame:
    """Calendar attributes for every distinct trade date."""
    d = F.col("trade_date")
    return (
        raw.select("trade_date").where(d.isNotNull()).distinct().select(
            d,
            week_monday(d).alias("week_monday"),
            week_friday(d).alias("week_friday"),
            F.year(d).alias("calendar_year"),
            iso_year(d).alias("iso_year"),
            F.weekofyear(d).alias("iso_week"),
            report_friday(d).alias("report_friday"),
            month_start(week_monday(d)).alias("report_month"),
        )
    )


def latest_trades(trades: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest trade rows; rank 1 is newest.

    ``orderBy().limit()`` plans as a per-partition top-k merged on one task,
    so only ``n`` rows per partition move.
    """
    top = trades.orderBy(F.col("trade_date").desc(), F.col("trade_id").asc()).limit(n)
    w = Window.orderBy(F.col("trade_date").desc(), F.col("trade_id").asc())
    return top.select(
        F.row_number().over(w).alias("rank"),
        "trade_id", "trade_date", "producer", "transport", "grade", "price_avg", "volume",
    )


def period_price_stats(trades: DataFrame) -> DataFrame:
    """Monthly min, max and mean price per producer, grade and currency,
    plus an all-producer row (producer null) from the same scan."""
    priced = trades.where(F.col("price_avg").isNotNull()).select(
        month_start("trade_date").alias("month"), F.lower("producer").alias("producer"),
        "grade", "currency", "price_avg",
    )
    out = priced.groupingSets(
        [["month", "producer", "grade", "currency"], ["month", "grade", "currency"]],
        "month", "producer", "grade", "currency",
    ).agg(
        F.min("price_avg").alias("min_price"),
        F.max("price_avg").alias("max_price"),
        F.avg("price_avg").alias("mean_price"),
        F.count(F.lit(1)).alias("rows"),
    )
    return out.select("month", "producer", "grade", "currency", "min_price", "max_price", "mean_price", "rows")


# -------------------------------------------------------- board analytics


def price_spread(board: DataFrame) -> DataFrame:
    """Lowest and highest producer price per week, grade and currency."""
    priced = board.where(_nonzero(F.col("price")))
    agg = priced.groupBy("week_friday", "grade", "currency").agg(
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.min(F.struct("price", "producer"))["producer"].alias("min_producer"),
        F.min(F.struct((-F.col("price")).alias("neg"), "producer"))["producer"].alias("max_producer"),
        F.countDistinct("producer").alias("producers"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return agg.where(F.col("_rows") >= 2).select(
        "week_friday", "grade", "currency", "min_price", "max_price",
        (F.col("max_price") - F.col("min_price")).alias("spread"),
        "min_producer", "max_producer", "producers",
    )


def _latest_first(keys=SERIES):
    return Window.partitionBy(*keys).orderBy(F.col("week_friday").desc())


def last_periods(board: DataFrame, n: int = 6) -> DataFrame:
    """The ``n`` latest weeks of each series with a price and positive volume."""
    rows = board.where(_nonzero(F.col("price")) & (F.col("volume") > 0))
    ranked = rows.withColumn("rank", F.row_number().over(_latest_first()))
    return ranked.where(F.col("rank") <= n).select(*SERIES, "rank", "week_friday", "price", "volume")


def last_delta(board: DataFrame) -> DataFrame:
    """Price and volume change between a series' last two weeks, rounded first."""
    w = _latest_first()
    ranked = board.select(
        *SERIES, "week_friday", "price", "volume",
        F.row_number().over(w).alias("_rn"),
        F.lead("price").over(w).alias("_prev_price"),
        F.lead("volume").over(w).alias("_prev_volume"),
        F.count(F.lit(1)).over(Window.partitionBy(*SERIES)).alias("_n"),
    )
    latest = ranked.where((F.col("_rn") == 1) & (F.col("_n") >= 2))
    return latest.select(
        *SERIES, "week_friday",
        (F.bround("price", 0) - F.bround("_prev_price", 0)).alias("price_delta"),
        (F.bround("volume", 0) - F.bround("_prev_volume", 0)).alias("volume_delta"),
    )


def price_trend(board: DataFrame, value: str = "price", last: int = 6) -> DataFrame:
    """Direction, streak and size of the move over a series' last weeks.

    The last ``last`` rows are kept per series (a bounded array of at most
    six values), null and zero values dropped, then consecutive changes are
    read with higher-order functions.  A flat change extends a falling
    streak but ends a rising one.
    """
    ranked = board.withColumn("_rn", F.row_number().over(_latest_first())).where(F.col("_rn") <= last)
    kept = ranked.where(_nonzero(F.col(value)))
    series = kept.groupBy(*SERIES).agg(
        F.array_sort(F.collect_list(F.struct("week_friday", F.col(value).alias("v")))).alias("_pts")
    )
    vals = F.transform("_pts", lambda p: p["v"])
    n = F.size(vals)
    signs = F.transform(
        F.sequence(F.lit(1), n - 1), lambda i: F.signum(F.element_at(vals, i + 1) - F.element_at(vals, i))
    )
    back = F.reverse(signs)
    last_sign = F.element_at(signs, -1)

    def trailing(pred):
        flags = F.transform(back, pred)
        pos = F.array_position(flags, F.lit(False))
        return F.when(pos == 0, F.size(back)).otherwise(pos - 1)

    streak = (
        F.when(last_sign > 0, trailing(lambda s: s > 0))
        .when(last_sign < 0, trailing(lambda s: s <= 0))
        .otherwise(F.lit(1))
    )
    first_v, last_v = F.element_at(vals, 1), F.element_at(vals, -1)
    with_vals = series.where(F.size("_pts") >= 2)
    return with_vals.select(
        *SERIES,
        F.when(last_sign > 0, "up").when(last_sign < 0, "down").otherwise("flat").alias("direction"),
        streak.cast("int").alias("streak"),
        F.bround((last_v - first_v) / first_v * 100, 1).alias("pct"),
        F.bround(F.array_min(vals), 0).alias("min_price"),
        F.bround(F.array_max(vals), 0).alias("max_price"),
        F.bround(F.aggregate(vals, F.lit(0.0), lambda a, x: a + x) / n, 0).alias("mean_price"),
        n.cast("int").alias("points"),
    )


def trading_gap(board: DataFrame) -> DataFrame:
    """Idle weeks before a series' latest week, when that week traded."""
    traded = _nonzero(F.col("price"))
    with_latest = board.withColumn("_latest", F.max("week_friday").over(Window.partitionBy(*SERIES)))
    w = Window.partitionBy(*SERIES).orderBy("week_friday")
    prev = with_latest.where(traded).select(
        *SERIES, "week_friday", "_latest",
        F.lag("week_friday").over(w).alias("prev_week"),
        F.lag("price").over(w).alias("prev_price"),
    )
    hit = prev.where((F.col("week_friday") == F.col("_latest")) & F.col("prev_week").isNotNull())
    return hit.select(
        *SERIES,
        F.col("week_friday").alias("latest_week"),
        "prev_week",
        (F.datediff("week_friday", "prev_week") / 7 - 1).cast("int").alias("idle_weeks"),
        "prev_price",
    )


def period_changes(board: DataFrame, keep=()) -> DataFrame:
    """Each weekly price against last week, the year's first traded week and a
    year ago; ``keep`` names board columns to carry along (such as volume)."""
    keep = list(keep)
    day = F.datediff("week_friday", F.lit("1970-01-01").cast("date"))
    rows = board.withColumn("_day", day).withColumn("_year", F.year("week_friday"))
    by_day = Window.partitionBy(*SERIES).orderBy("_day")
    year_w = Window.partitionBy(*SERIES, "_year").orderBy("week_friday").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    price = F.col("price")
    out = rows.select(
        "week_friday", *SERIES, "price", *keep,
        F.first("price").over(by_day.rangeBetween(-7, -7)).alias("_wk"),
        F.first(F.when(_nonzero(price), price), ignorenulls=True).over(year_w).alias("_ytd"),
        F.first("price").over(by_day.rangeBetween(-364, -364)).alias("_yr"),
    )
    return out.select(
        "week_friday", *SERIES, "price",
        _ratio_change(price, F.col("_wk")).alias("wow_chg"),
        _ratio_change(price, F.col("_ytd")).alias("ytd_chg"),
        _ratio_change(price, F.col("_yr")).alias("yoy_chg"),
        *keep,
    )


def grade_family(grade) -> F.Column:
    g = F.upper(F.trim(grade))
    return (
        F.when(g.startswith("BND") | g.startswith("BNS") | g.startswith("BNK"), F.lit("BN"))
        .when(g.startswith("PMB"), F.lit("PMB"))
    )


def cumulative_volume(trades: DataFrame) -> DataFrame:
    """Year-to-date volume per grade family and overall at each week, against
    the same point of the previous year.

    The weekly aggregate is small (weeks x families), so the running sums
    and the as-of lookup a year back run on it rather than on raw rows.
    """
    fam = grade_family(F.col("grade"))
    families = F.when(fam.isNull(), F.array(F.lit("ALL"))).otherwise(F.array(fam, F.lit("ALL")))
    weekly = (
        trades.select(week_friday("trade_date").alias("week_friday"), "volume", F.explode(families).alias("family"))
        .groupBy("family", "week_friday")
        .agg(F.sum("volume").alias("week_volume"))
    )
    ytd_w = Window.partitionBy("family", F.year("week_friday")).orderBy("week_friday").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    epoch = F.lit("1970-01-01").cast("date")
    with_ytd = weekly.withColumn("ytd_volume", F.sum("week_volume").over(ytd_w)).withColumn(
        "_day", F.datediff("week_friday", epoch)
    )
    # The latest week of the previous year on or before week_friday - 364 days.
    prev_year_end = F.datediff(F.make_date(F.year("week_friday") - 1, F.lit(12), F.lit(31)), epoch)
    probes = with_ytd.withColumn("_probe", F.least(F.col("_day") - 364, prev_year_end))
    cands = with_ytd.select("family", "_day", F.col("week_friday").alias("_wk"), F.col("ytd_volume").alias("_ytd"))
    matched = asof_backward(probes, cands, ["family"], "_probe", "_day", ["_wk", "_ytd"], out="_prev")
    prev_ok = F.year(F.col("_prev")["_wk"]) == F.year("week_friday") - 1
    prev = F.when(prev_ok, F.col("_prev")["_ytd"])
    return matched.select(
        "family", "week_friday", "week_volume", "ytd_volume",
        prev.alias("prev_ytd_volume"),
        F.when(_nonzero(prev), F.col("ytd_volume") / prev - 1).alias("ytd_chg"),
    )


# Board layout shared by every price feed: week, feed name, geography,
# company, shipping point (producer), basis, price type (transport), grade,
# price and currency.
BOARD_LAYOUT = [
    "week_friday", "source", "country", "cluster", "region", "company", "shipping_point", "basis", "price_type",
    "grade", "price", "currency",
]
# Grade names in deal product text: plain bitumen grades (BND, BNK, BNS with a
# penetration range) and polymer-modified binder (PMB with a number).
DEAL_GRADE = r"(BN[DKS] [0-9]+/[0-9]+|PMB [0-9]+)"


def deal_quotes(deals: DataFrame, currency: str) -> DataFrame:
    """Deal rows as quotes: day, producer and grade read from the product
    text ("Road bitumen BND 70/100, Angara Bitum"), tonnes (kilograms
    converted) and price per tonne.  Rows need a deal time, a positive
    quantity in a known unit and a grade."""
    unit = F.lower(F.trim("unit"))
    tonnes = F.when(unit.isin("t", "tonne"), F.col("qty")).when(unit == "kg", F.col("qty") / 1000)
    grade = F.nullif(F.regexp_extract("product", DEAL_GRADE, 1), F.lit(""))
    producer = F.nullif(F.trim(F.regexp_extract("product", r",([^,]*)$", 1)), F.lit(""))
    rows = deals.select(
        F.to_date("deal_ts").alias("trade_date"), producer.alias("producer"), F.lit(None).cast("string").alias("transport"),
        grade.alias("grade"), F.lit(currency).alias("currency"), tonnes.alias("volume"),
        F.try_divide(F.col("amount"), tonnes).alias("price_avg"),
    )
    return rows.where(F.col("trade_date").isNotNull() & (F.col("volume") > 0) & F.col("grade").isNotNull())


def price_board_feeds(trades: DataFrame, deals: DataFrame, monitored: DataFrame, producers: DataFrame,
                      deal_currency: str = "UZS", monitored_currency: str = "KZT") -> DataFrame:
    """The weekly board over the exchange summaries, the deal list and the
    monitored producer prices, stacked in one layout with the feed named in
    ``source``; duplicates across feeds are kept.  The exchange feeds are
    aggregated to weeks before the union; monitored prices are quoted once a
    week, so each stands as it is.  Geography is joined once to the stacked
    weekly rows."""
    summaries = weekly_vwap(trades).withColumn("source", F.lit("exchange summary")).withColumn("basis", F.lit("exchange"))
    quotes = weekly_vwap(deal_quotes(deals, deal_currency)).withColumn("source", F.lit("exchange deals")).withColumn(
        "basis", F.lit("exchange")
    )
    plants = monitored.select(
        week_friday("trade_date").alias("week_friday"), F.lower(squish("producer")).alias("producer"), "transport", "grade", "price",
        F.lit(monitored_currency).alias("currency"), F.lit("monitoring").alias("source"), "basis",
    )
    layout = plants.columns
    weekly = summaries.select(*layout).unionByName(quotes.select(*layout)).unionByName(plants)
    geo = producer_geography(producers).select("producer", "company", "cluster", "region", "country")
    return weekly.join(geo, "producer", "left").select(
        "week_friday", "source", "country", "cluster", "region", "company",
        F.col("producer").alias("shipping_point"), "basis", F.col("transport").alias("price_type"),
        "grade", "price", "currency",
    )
