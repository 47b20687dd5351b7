"""Small worked cases with hand-computed answers for the price series,
calendar, funnel and tracking rules."""

from __future__ import annotations

import datetime as dt

import pytest

from tarmac.operators import funnel as U
from tarmac.operators import trades as T
from tarmac.operators.tracking import flag_duplicate_events

D0 = dt.date(2026, 3, 6)  # a Friday
TRADE_SCHEMA = (
    "trade_id long, feed string, trade_date date, producer string, transport string, grade string, "
    "price_min double, price_max double, price_avg double, volume double, deal_count double, currency string"
)
BOARD_SCHEMA = "week_friday date, producer string, transport string, grade string, currency string, price double, volume double"


def _trades(spark, pairs):
    rows = [(i, "ets", D0, "p", "rail", "BND 70/100", None, None, p, v, 1.0, "RUB") for i, (p, v) in enumerate(pairs)]
    return spark.createDataFrame(rows, TRADE_SCHEMA)


@pytest.mark.parametrize("pairs, price", [
    ([(100.0, 10.0), (200.0, 30.0)], 175.0),
    ([(100.0, 0.0), (200.0, 0.0)], 150.0),
    ([(100.0, 10.0), (None, 10.0)], 50.0),
])
def test_weekly_weighted_price(spark, pairs, price):
    assert T.weekly_vwap(_trades(spark, pairs)).first()["price"] == price


def test_report_calendar_fridays(spark):
    raw = spark.createDataFrame([(dt.date(2026, 4, 16),), (dt.date(2026, 4, 19),)], "trade_date date")
    got = {r["trade_date"]: (r["week_friday"], r["report_friday"]) for r in T.report_calendar(raw).collect()}
    assert got[dt.date(2026, 4, 16)] == (dt.date(2026, 4, 17), dt.date(2026, 4, 10))
    assert got[dt.date(2026, 4, 19)] == (dt.date(2026, 4, 17), dt.date(2026, 4, 17))


def _board(spark, prices, volume=10.0):
    rows = [(D0 + dt.timedelta(weeks=i), "p", "rail", "BND 70/100", "RUB", p, volume) for i, p in enumerate(prices)]
    return spark.createDataFrame(rows, BOARD_SCHEMA)


@pytest.mark.parametrize("prices, expected", [
    ([100.0, 110.0, 110.0, 120.0], ("up", 1, 20.0)),
    ([120.0, 110.0, 110.0, 100.0], ("down", 3, -16.7)),
    ([120.0, 110.0, 110.0], ("flat", 1, -8.3)),
    ([0.0, None, 100.0], None),
])
def test_price_trend_cases(spark, prices, expected):
    rows = T.price_trend(_board(spark, prices)).collect()
    if expected is None:
        assert rows == []
    else:
        assert (rows[0]["direction"], rows[0]["streak"], rows[0]["pct"]) == expected


def test_trading_gap_after_idle_weeks(spark):
    row = T.trading_gap(_board(spark, [100.0, None, 0.0, 120.0])).first()
    assert row["idle_weeks"] == 2 and row["prev_price"] == 100.0


def test_last_delta_rounds_before_subtracting(spark):
    assert T.last_delta(_board(spark, [100.5, 101.5])).first()["price_delta"] == 2.0


def test_crm_funnel_stages(spark):
    statuses = ["in_progress"] * 30 + ["won"] * 10 + ["new"] * 40 + ["lost"] * 20
    leads = spark.createDataFrame([(i, "a.example.com", s) for i, s in enumerate(statuses)], "lead_id long, site string, status string")
    stages = sorted((r["stage"], r["count"], r["share"]) for r in U.crm_funnel(leads).collect())
    assert stages == [(1, 100, 1.0), (2, 40, 0.4), (3, 10, 0.1)]


def test_priority_attribution_prefers_signed_brand(spark):
    leads = spark.createDataFrame(
        [(1, ["A", "B"]), (2, ["C", "D"]), (3, [])],
        "lead_id long, sal_brands array<string>",
    ).selectExpr("lead_id", "timestamp'2025-01-01' AS created_at", "'x' AS channel", "'p' AS product",
                 "'r' AS region", "'c' AS country", "CAST(NULL AS timestamp) AS mql_at", "sal_brands")
    contracts = spark.createDataFrame([("B", dt.date(2025, 2, 1), 10.0)], "brand string, signed_on date, deal_value double")
    got = {r["lead_id"]: r["brand"] for r in U.priority_attribution(leads, contracts).collect()}
    assert got == {1: "B", 2: "C", 3: None}


def test_duplicate_events_chain_within_sixty_seconds(spark):
    t0 = dt.datetime(2026, 3, 2, 9)
    rows = [(i, t0 + dt.timedelta(seconds=s), "s1", "form_submit", [{"key": "form_id", "value": "f"}])
            for i, s in enumerate([0, 50, 110, 171])]
    events = spark.createDataFrame(rows, "event_id long, ts timestamp, session_id string, event_name string, "
                                         "params array<struct<key:string,value:string>>")
    flags = {r["event_id"]: r["is_duplicate"] for r in flag_duplicate_events(events).collect()}
    assert flags == {0: False, 1: True, 2: True, 3: False}


def test_cross_rates_from_rouble_quotes(spark):
    from tarmac.operators.fx import cross_rates

    day = dt.date(2026, 3, 2)
    daily = spark.createDataFrame([(day, "USD", 80.0), (day, "KZT", 0.16)], "rate_day date, char_code string, rub_per_unit double")
    got = {r["pair"]: r["rate"] for r in cross_rates(daily).collect()}
    assert got["USD-KZT"] == 500.0 and got["KZT-RUB"] == 6.25 and got["USD-RUB"] == 80.0


def test_first_listed_tariff_wins(spark):
    from tarmac.operators.rail import route_tariffs

    tariffs = spark.createDataFrame(
        [(1, "Kestrel works", "kz; UZ", 3000.0), (2, " KESTREL WORKS ", "KZ", 2000.0), (3, "Kestrel works", "KG", 0.0)],
        "tariff_id long, plant string, destinations string, rate_rub double",
    )
    got = {r["code"]: r["rate_rub"] for r in route_tariffs(tariffs).collect()}
    assert got == {"KZ": 3000.0, "UZ": 3000.0}


def test_rate_claims_within_two_percent(spark):
    from tarmac.operators.reports import verify_claims

    day = dt.date(2026, 3, 6)
    claims = spark.createDataFrame([(1, 0, day, "rub/usd", 214.0), (1, 1, day, "rub/usd", 215.0), (1, 2, day, "%", 3.4)],
                                   "doc_id long, pos int, as_of date, unit string, value double")
    fx = spark.createDataFrame([(day, "USD", 210.0)], "rate_day date, char_code string, rub_per_unit double")
    got = {r["pos"]: r["verdict"] for r in verify_claims(claims, fx).collect()}
    assert got == {0: "holds", 1: "fails", 2: "unchecked"}


def test_published_stage_rates(spark):
    # Stage counts of the published funnel: 8,930 leads, 3,282 MQL, 751 SAL, 111 signed.
    rows = spark.range(8930).selectExpr(
        "id AS lead_id", "timestamp'2025-01-01' AS created_at", "'c' AS channel", "'p' AS product", "'r' AS region",
        "'DE' AS country", "CAST(NULL AS string) AS brand", "id < 3282 AS is_mql", "id < 751 AS is_sal",
        "id < 111 AS is_signed", "CAST(CASE WHEN id < 111 THEN 1000 END AS decimal(28,2)) AS signed_value",
    )
    overall = U.funnel_conversion(rows).where("dim = 'all'").first()
    assert (overall["leads"], overall["mqls"], overall["sals"], overall["signed"]) == (8930, 3282, 751, 111)
    assert round(overall["mql_rate"] * 100, 2) == 36.75
    assert round(overall["sal_rate"] * 100, 2) == 22.88
    assert round(overall["signed_rate"] * 100, 2) == 14.78


def _scoped(spark, rows):
    return spark.createDataFrame(
        [("import", "KZ", "BN", y, m, v) for y, m, v in rows],
        "direction string, country string, product_group string, year int, month int, volume_kt double",
    )


def test_annual_and_period_volumes(spark):
    from tarmac.operators.flows import annual_volumes

    scoped = _scoped(spark, [(2025, 2, 10.0), (2025, 8, 30.0), (2026, 2, 15.0), (2026, 5, 99.0)])
    got = {r["year"]: (r["volume_year"], r["volume_period"], r["yoy_chg"]) for r in annual_volumes(scoped, 2026, 3).collect()}
    assert got == {2025: (40.0, 10.0, None), 2026: (15.0, 15.0, 0.5)}


def test_year_on_year_needs_exactly_the_year_before(spark):
    from tarmac.operators.flows import annual_volumes

    scoped = _scoped(spark, [(2022, 1, 10.0), (2023, 1, 15.0), (2025, 1, 20.0), (2026, 1, None)])
    got = {r["year"]: r["yoy_chg"] for r in annual_volumes(scoped, 2026, 12).collect()}
    assert got == {2022: None, 2023: 0.5, 2025: None, 2026: -1.0}


def test_delivered_cost_builds_on_the_anchor(spark):
    from tarmac.operators.rail import delivered_cost

    week = dt.date(2026, 3, 6)
    prices = spark.createDataFrame(
        [("Anchor", week, 80.0, 200.0), ("B plant", week, 80.0, 180.0), ("C plant", week, 80.0, 170.0)],
        "plant string, week_friday date, usd double, price_usd double",
    )
    routes = spark.createDataFrame([("anchor", "KZ", 2000.0), ("b plant", "KZ", 4000.0)], "plant string, code string, rate_rub double")
    got = {r["plant"]: r["cost_usd"] for r in delivered_cost(prices, routes, anchor="Anchor", destinations=[("KZ", 100.0)]).collect()}
    assert got == {"Anchor": 300.0, "B plant": 305.0}
    no_anchor_tariff = routes.where("plant <> 'anchor'")
    got = {r["plant"] for r in delivered_cost(prices, no_anchor_tariff, anchor="Anchor", destinations=[("KZ", 100.0)]).collect()}
    assert got == {"Anchor"}


def test_roster_match_by_contained_text(spark):
    from tarmac.operators.rail import roster_match

    roster = spark.createDataFrame(
        [("Heron refinery", 'JSC "Caspian Binder Works"'), ("Heron refinery", 'TOO "Tengiz Road Materials"'),
         ("Kestrel works", 'LLP "Northgate Bitum"'), ("Ab", "X Co"), ("Lapwing plant", "JSC Zarafshan"), (" ", "x co")],
        "plant string, company string",
    )
    rows = spark.createDataFrame(
        [(5, "  HERON REFINERY ", 'TOO "Tengiz Road Materials"'), (3, "Heron refinery", 'JSC "Caspian Binder Works"'),
         (1, "Heron refinery", 'TOO "Tengiz Road Materials" (branch)'), (7, "Kestrel works", 'LLP "Northgate Bitum"'),
         (2, "Slab plant", "x co"), (9, "Heron", 'JSC "Caspian Binder Works"')],
        "id long, plant string, company string",
    )
    got = {(r["plant"], r["company"]): (r["matched_id"], r["matched"])
           for r in roster_match(roster, rows, "id").collect()}
    assert got == {
        ("Heron refinery", 'JSC "Caspian Binder Works"'): (3, True),
        ("Heron refinery", 'TOO "Tengiz Road Materials"'): (1, True),
        ("Kestrel works", 'LLP "Northgate Bitum"'): (7, True),
        ("Ab", "X Co"): (2, True),
        ("Lapwing plant", "JSC Zarafshan"): (None, False),
        (" ", "x co"): (2, True),
    }


NEWS_SCHEMA = (
    "doc_id long, doc_kind string, series string, as_of date, query_tier int, title string, url string, "
    "body string, pub_date_text string, country string"
)


def test_cross_network_merges_into_paid_search(spark):
    stats = spark.createDataFrame(
        [("acc", "Paid Search", 10, 1.0), ("acc", "Cross-network", 5, 0.5), ("acc", "Direct", 12, 2.0)],
        "account_id string, channel string, clicks long, conversions double",
    )
    got = sorted((r["rank"], r["channel"], r["sessions"]) for r in U.channel_rollup(stats).collect())
    assert got == [(1, "Paid Search", 15), (2, "Direct", 12)]


def test_missing_tariff_counts_as_zero(spark):
    from tarmac.operators.rail import weighted_tariff

    report = spark.createDataFrame([("KZ", "Kestrel works", 10.0), ("KZ", "Falcon plant", 30.0)],
                                   "country string, plant string, vol_month double")
    routes = spark.createDataFrame([("kestrel works", "KZ", 1000.0)], "plant string, code string, rate_rub double")
    row = weighted_tariff(report, routes).first()
    assert (row["weighted_tariff"], row["coverage"], row["volume"]) == (250.0, 0.25, 40.0)


def test_tracked_leads_against_crm(spark):
    from pyspark.sql import functions as F

    from tarmac.operators.tracking import reconcile_conversions

    t = dt.datetime(2026, 3, 3, 10)
    events = spark.range(700).select(
        F.lit(t).alias("ts"), F.lit("generate_lead").alias("event_name"), F.lit("https://a.example.com/demo").alias("page_location")
    ).unionByName(spark.range(350).select(
        F.lit(t).alias("ts"), F.lit("generate_lead").alias("event_name"), F.lit("https://b.example.com/demo").alias("page_location")
    ))
    leads = spark.range(500).select(F.lit("a.example.com").alias("site"), F.lit(t).alias("created_at")).unionByName(
        spark.range(500).select(F.lit("b.example.com").alias("site"), F.lit(t).alias("created_at"))
    )
    got = {r["site"]: (r["duplicates"], r["missing"], r["review"]) for r in reconcile_conversions(events, leads).collect()}
    assert got == {"a.example.com": (200, 0, True), "b.example.com": (0, 150, True)}


def test_published_roas_and_mean_deal(spark):
    # The published totals: 111 signed deals worth 2,547,100 on a spend of 24,881.
    value_each = 2547100 / 111
    attributed = spark.range(8930).selectExpr(
        "id AS lead_id", "timestamp'2025-01-01' AS created_at", "'Paid Search' AS channel", "'p' AS product",
        "'r' AS region", "'DE' AS country", "CAST(NULL AS string) AS brand", "id < 3282 AS is_mql", "id < 751 AS is_sal",
        "id < 111 AS is_signed", f"CAST(CASE WHEN id < 111 THEN {value_each} END AS decimal(28,2)) AS signed_value",
    )
    stats = spark.createDataFrame([(24881.0, "Paid Search", "p", "r")], "cost double, channel string, product string, region string")
    econ = U.unit_economics(attributed, stats).where("dim = 'all'").first()
    assert round(econ["roas"], 1) == 102.4
    funnel = U.funnel_conversion(attributed).where("dim = 'all'").first()
    assert round(funnel["mean_value"]) == 22947
