"""Rail shipments, tariffs and the delivered cost of plant bitumen.

Shipments name their destination in free text ("Republic of Kazakhstan",
"kz", "PRC"); ``destination_code`` maps them to ISO codes.  Tariff sheets list
destinations as free text too ("kz; KG", "TJ, UZ, KZ"); ``route_tariffs``
expands them to one rate per plant and code, the first listed row winning.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Destination aliases: code, substrings of the upper-cased name, exact codes.
COUNTRY_ALIASES = [
    ("KZ", ["KAZAKH"], ["KZ"]),
    ("UZ", ["UZBEK"], ["UZ"]),
    ("KG", ["KYRGYZ"], ["KG"]),
    ("TJ", ["TAJIK"], ["TJ"]),
    ("BY", ["BELARUS"], ["BY"]),
    ("RU", ["RUSSIA"], ["RU"]),
    ("CN", ["CHINA"], ["PRC", "CN"]),
]
TARIFF_CODES = ["KZ", "UZ", "KG", "TJ"]
# Delivered-cost destinations and their base cost in dollars per tonne.
DESTINATION_BASE = [("KZ", 100.0), ("UZ", 100.0), ("KG", 80.0)]
ANCHOR_PLANT = "Osprey refinery"


def destination_code(name) -> F.Column:
    n = F.upper(F.trim(name))
    expr = None
    for code, parts, exact in COUNTRY_ALIASES:
        cond = None
        for p in parts:
            c = n.contains(p)
            cond = c if cond is None else cond | c
        for e in exact:
            cond = cond | (n == e)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit("OTHER"))


def _month_index(d):
    return F.year(d) * 12 + F.month(d) - 1


def monthly_country_volume(shipments: DataFrame) -> DataFrame:
    """Rail volume per calendar month and destination country code."""
    return shipments.groupBy(
        F.trunc("ship_date", "month").alias("month"), destination_code(F.col("dest_country")).alias("country")
    ).agg(F.sum("volume_t").alias("volume_t"))


def _window_volumes(r):
    """The volumes of a report for month index ``r``, from rows of ``_m`` and ``volume_t``, and which rows count."""
    m, jan = F.col("_m"), r - r % 12
    windows = {
        "vol_month": m == r, "vol_prev_month": m == r - 1, "vol_prev_year": m == r - 12,
        "vol_ytd": (m >= jan) & (m <= r), "vol_prev_ytd": (m >= jan - 12) & (m <= r - 12),
    }
    sums = [F.coalesce(F.sum(F.when(w, F.col("volume_t"))), F.lit(0.0)).alias(name) for name, w in windows.items()]
    return reduce(lambda a, b: a | b, windows.values()), sums


VOLUMES = ["vol_month", "vol_prev_month", "vol_prev_year", "vol_ytd", "vol_prev_ytd"]


def _volume_changes():
    return [
        F.when(F.col("vol_prev_month") != 0, F.col("vol_month") / F.col("vol_prev_month") - 1).alias("month_chg"),
        F.when(F.col("vol_prev_ytd") != 0, F.col("vol_ytd") / F.col("vol_prev_ytd") - 1).alias("yoy_chg"),
    ]


def country_reports(shipments: DataFrame, dates: DataFrame) -> DataFrame:
    """The country and overall rows of ``rail_report`` for the month of every ``as_of`` in ``dates``.

    Shipments are summed to months first, so each date meets a few rows of every country.
    """
    monthly = shipments.groupBy(destination_code(F.col("dest_country")).alias("country"), _month_index(F.col("ship_date")).alias("_m")).agg(F.sum("volume_t").alias("volume_t"))
    asked = dates.select("as_of", _month_index(F.col("as_of")).alias("_r")).distinct()
    counts, sums = _window_volumes(F.col("_r"))
    near = monthly.withColumn("_year", F.explode(F.array(F.floor(F.col("_m") / 12), F.floor(F.col("_m") / 12) + 1)))
    rows = asked.withColumn("_year", F.floor(F.col("_r") / 12)).join(near, "_year").where(counts)
    totals = rows.groupingSets([["as_of", "country"], ["as_of"]], "as_of", "country").agg(*sums, F.grouping("country").alias("_all"))
    return totals.select("as_of", F.when(F.col("_all") == 1, "ALL").otherwise(F.col("country")).alias("country"), *VOLUMES, *_volume_changes())


def rail_report(shipments: DataFrame, report_month: dt.date) -> DataFrame:
    """Per destination country and plant: this month, last month, a year ago,
    year to date and the prior year to date, with country and overall totals.

    Only the 23 months the windows cover are read (the filter reaches the
    scan); one scan feeds all three grouping levels.
    """
    r = report_month.year * 12 + report_month.month - 1
    lo = dt.date(report_month.year - 1, 1, 1)
    nxt = report_month.year * 12 + report_month.month
    hi = dt.date(nxt // 12, nxt % 12 + 1, 1)
    m = _month_index(F.col("ship_date"))
    rows = shipments.where(
        (F.col("ship_date") >= F.lit(lo)) & (F.col("ship_date") < F.lit(hi))
    ).select(destination_code(F.col("dest_country")).alias("country"), "plant", m.alias("_m"), "volume_t")
    counts, sums = _window_volumes(r)
    agg = rows.where(counts).groupingSets(
        [["country", "plant"], ["country"], []], "country", "plant"
    ).agg(*sums, F.grouping_id().alias("_g"))
    return agg.select(
        F.when(F.col("_g") == 3, F.lit("ALL")).otherwise(F.col("country")).alias("country"),
        "plant", *VOLUMES, *_volume_changes(),
    )


def top_suppliers(report: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` plants with the largest monthly volume per country."""
    detail = report.where(F.col("plant").isNotNull() & (F.col("vol_month") > 0))
    w = Window.partitionBy("country").orderBy(F.col("vol_month").desc(), F.col("plant").asc())
    return detail.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "country", "rank", "plant", "vol_month"
    )


def route_tariffs(tariffs: DataFrame, codes=TARIFF_CODES) -> DataFrame:
    """One rate per (plant, destination code); the first listed row wins, even
    when a later one is cheaper."""
    plant = F.trim("plant")
    usable = tariffs.where(
        plant.isNotNull() & (plant != "") & F.col("rate_rub").isNotNull() & (F.col("rate_rub") != 0)
    )
    dest = F.upper(F.col("destinations"))
    named = F.filter(F.array(*[F.lit(c) for c in codes]), lambda c: F.instr(dest, c) > 0)
    rows = usable.select(
        F.lower(plant).alias("plant"), F.explode(named).alias("code"), "tariff_id", "rate_rub"
    )
    first = rows.groupBy("plant", "code").agg(F.min(F.struct("tariff_id", "rate_rub")).alias("_f"))
    return first.select("plant", "code", F.col("_f")["rate_rub"].alias("rate_rub"), F.col("_f")["tariff_id"].alias("tariff_id"))


def weighted_tariff(report: DataFrame, routes: DataFrame, codes=TARIFF_CODES) -> DataFrame:
    """Tariff per country weighted by the month's rail volume; a plant without
    a tariff counts as 0 and lowers the mean, and ``coverage`` says how much."""
    detail = report.where(F.col("plant").isNotNull() & F.col("country").isin(codes)).select(
        "country", F.lower(F.trim("plant")).alias("_plant"), "vol_month"
    )
    r = routes.select(F.col("plant").alias("_plant"), F.col("code").alias("country"), "rate_rub")
    joined = detail.join(r, ["_plant", "country"], "left")
    v = F.col("vol_month")
    agg = joined.groupBy("country").agg(
        F.sum(F.coalesce("rate_rub", F.lit(0.0)) * v).alias("_num"),
        F.sum(v).alias("volume"),
        F.sum(F.when(F.col("rate_rub").isNotNull(), v).otherwise(F.lit(0.0))).alias("_covered"),
    )
    return agg.select(
        "country",
        F.when((F.col("_num") > 0) & (F.col("volume") > 0), F.col("_num") / F.col("volume")).alias("weighted_tariff"),
        F.when(F.col("volume") != 0, F.col("_covered") / F.col("volume")).alias("coverage"),
        "volume",
    )


def regional_shipments(shipments: DataFrame, producers: DataFrame) -> DataFrame:
    """Yearly rail volume by shipper cluster and region with subtotals, the
    year's total and each row's share of it."""
    dim = producers.groupBy("company").agg(F.min(F.struct("producer_id", "cluster", "region")).alias("_d"))
    dim = dim.select(F.col("company").alias("_company"), F.col("_d")["cluster"].alias("cluster"), F.col("_d")["region"].alias("region"))
    rows = shipments.select(F.year("ship_date").alias("year"), F.trim("company").alias("_company"), "volume_t")
    joined = rows.join(dim, "_company", "left")
    agg = joined.groupingSets(
        [["year", "cluster", "region"], ["year", "cluster"], ["year"]], "year", "cluster", "region"
    ).agg(F.sum("volume_t").alias("volume"), F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, "region").when(F.col("_g") == 1, "cluster").otherwise("total")
    total = F.max(F.when(F.col("_g") == 3, F.col("volume"))).over(Window.partitionBy("year"))
    return agg.select(
        F.col("year").cast("int").alias("year"), level.alias("level"), "cluster", "region", "volume",
        F.when(total != 0, F.col("volume") / total).alias("share"),
    )


def plant_prices_usd(board: DataFrame, producers: DataFrame, daily: DataFrame,
                     grade: str = "BND 70/100", currency: str = "RUB", country: str = "RU") -> DataFrame:
    """Weekly dollar price per plant: mean of its producers' board prices."""
    geo = producers.where(F.col("country") == country).select(
        F.lower(F.trim("producer")).alias("producer"), F.col("plant")
    )
    rows = board.where(
        (F.col("currency") == currency) & (F.col("grade") == grade) & F.col("price").isNotNull() & (F.col("price") != 0)
    ).join(geo, "producer")
    usd = daily.where(F.col("char_code") == "USD").select(
        F.col("rate_day").alias("week_friday"), F.col("rub_per_unit").alias("usd")
    )
    weekly = rows.groupBy("plant", "week_friday").agg(F.avg("price").alias("_rub"))
    return weekly.join(usd, "week_friday", "left").select(
        "plant", "week_friday", "usd",
        F.when(F.col("usd") != 0, F.col("_rub") / F.col("usd")).alias("price_usd"),
    ).where(F.col("price_usd").isNotNull())


def delivered_cost(plant_prices: DataFrame, routes: DataFrame, anchor: str = ANCHOR_PLANT,
                   destinations=DESTINATION_BASE) -> DataFrame:
    """Weekly delivered dollar cost per plant and destination.

    The anchor plant costs its price plus the destination base.  Another
    plant adds the tariff difference to the anchor, converted at the week's
    rate, and needs the anchor's price and tariff and its own tariff.  The
    destination list is a parameter of a few rows, expanded with ``explode``.
    """
    dests = F.explode(F.array(*[F.struct(F.lit(c).alias("destination"), F.lit(b).alias("base")) for c, b in destinations]))
    rows = plant_prices.select("plant", "week_friday", "usd", "price_usd", dests.alias("_d")).select(
        "plant", "week_friday", "usd", "price_usd", "_d.destination", "_d.base",
        F.lower(F.trim("plant")).alias("_pkey"),
    )
    tariffs = routes.select(F.col("plant").alias("_pkey"), F.col("code").alias("destination"), F.col("rate_rub").alias("tariff"))
    rows = rows.join(tariffs, ["_pkey", "destination"], "left")
    is_anchor = F.col("_pkey") == F.lit(anchor.strip().lower())
    # The anchor's figures reach the week's other plants by a window, so the rows are computed once.
    anchor_row = F.max(F.when(is_anchor, F.struct("price_usd", "tariff"))).over(Window.partitionBy("week_friday", "destination"))
    joined = rows.withColumn("_anchor", anchor_row).withColumns(
        {"_a_price": F.col("_anchor.price_usd"), "_a_tariff": F.col("_anchor.tariff")}
    )
    other_cost = F.col("price_usd") + F.col("base") + (F.col("tariff") - F.col("_a_tariff")) / F.col("usd")
    other_ok = F.col("_a_price").isNotNull() & F.col("_a_tariff").isNotNull() & F.col("tariff").isNotNull()
    cost = F.when(is_anchor, F.col("price_usd") + F.col("base")).when(other_ok, other_cost)
    return joined.select(
        "week_friday", "destination", "plant", F.bround(cost, 0).alias("cost_usd"), is_anchor.alias("is_anchor")
    ).where(F.col("cost_usd").isNotNull())


def import_parity(delivered: DataFrame) -> DataFrame:
    """Each plant's delivered cost against the anchor's for the same week and destination."""
    anchor_cost = F.max(F.when(F.col("is_anchor"), F.col("cost_usd"))).over(Window.partitionBy("week_friday", "destination"))
    others = delivered.withColumn("anchor_cost_usd", anchor_cost).where(~F.col("is_anchor") & F.col("anchor_cost_usd").isNotNull())
    gap = F.col("cost_usd") - F.col("anchor_cost_usd")
    return others.select(
        "week_friday", "destination", "plant", "cost_usd", "anchor_cost_usd", gap.alias("gap_usd"),
        F.when(gap < 0, "import").when(gap > 0, "local").otherwise("equal").alias("cheaper"),
    )


def cheapest_routes(delivered: DataFrame, k: int = 4) -> DataFrame:
    """The ``k`` cheapest delivered sources per destination and week; ties put
    the anchor first, then plant."""
    w = Window.partitionBy("week_friday", "destination").orderBy(
        F.col("cost_usd").asc(), F.col("is_anchor").desc(), F.col("plant").asc()
    )
    return delivered.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "week_friday", "destination", "rank", "plant", "cost_usd", "is_anchor"
    )


# Leading characters of a roster key that a row's text is looked up by.
_PREFIX = 3


def _substrings(text, longest: int = _PREFIX):
    """Distinct substrings of 1 to ``longest`` characters of ``text``."""
    n = F.length(text)
    starts = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))
    def of_length(k):
        return lambda i: F.substring(text, i, k)

    parts = [F.transform(starts, of_length(k)) for k in range(1, longest + 1)]
    return F.array_distinct(F.filter(F.flatten(F.array(*parts)), lambda s: F.length(s) > 0))


def roster_match(roster: DataFrame, rows: DataFrame, seq: str, roster_key: str = "plant",
                 roster_company: str = "company", row_plant: str = "plant", row_company: str = "company",
                 prefix: int = 10, is_total: str | None = None, keep=()) -> DataFrame:
    """For each roster entry, the first row (by ``seq``) whose plant text
    contains the entry's key and whose company text contains the first
    ``prefix`` characters of the entry's company, both ignoring case and
    padding.  Total rows are skipped.  Unmatched entries stay, with
    ``matched`` false.

    Rows are first reduced to one per plant and company text, their earliest.
    A text that contains a key also contains the key's first three
    characters, so each of these meets only the entries whose key starts
    with one of its short substrings; the full containment is checked after.
    A blank key is contained in every text.
    """
    entries = roster.select(
        "*",
        F.lower(F.trim(F.col(roster_key))).alias("_rk"),
        F.lower(F.substring(F.trim(F.col(roster_company)), 1, prefix)).alias("_rc"),
        F.xxhash64(*[F.col(c) for c in roster.columns]).alias("_entry"),
    )
    cand = rows if is_total is None else rows.where(~F.coalesce(F.col(is_total), F.lit(False)))
    cand = cand.select(
        F.col(seq).alias("_seq"), F.col(row_plant).alias("_plant"), F.col(row_company).alias("_company"),
        *[F.col(c).alias(f"_k_{c}") for c in keep],
    ).groupBy("_plant", "_company").agg(F.min(F.struct("_seq", *[f"_k_{c}" for c in keep])).alias("_r")).select("_plant", "_company", "_r.*")
    hit = F.contains(F.lower(F.col("_plant")), F.col("_rk")) & F.contains(F.lower(F.col("_company")), F.col("_rc"))
    keys = entries.select("_entry", "_rk", "_rc")
    probes = cand.select("*", F.explode(F.array_append(_substrings(F.lower(F.col("_plant"))), F.lit(""))).alias("_probe"))
    starts = keys.select("*", F.substring("_rk", 1, _PREFIX).alias("_probe"))
    pairs = probes.join(starts, "_probe").where(hit).drop("_probe")
    first = pairs.groupBy("_entry").agg(
        F.min(F.struct("_seq", "_plant", "_company", *[f"_k_{c}" for c in keep])).alias("_m")
    )
    out = entries.join(first, "_entry", "left")
    return out.select(
        *roster.columns,
        F.col("_m._seq").alias(f"matched_{seq}"),
        F.col("_m._plant").alias("matched_plant"),
        F.col("_m._company").alias("matched_company"),
        *[F.col(f"_m._k_{c}").alias(f"matched_{c}") for c in keep],
        F.col("_m").isNotNull().alias("matched"),
    )
