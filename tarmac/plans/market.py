"""Queries over the exchange feeds: trades, the weekly board and its series."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import deals as D
from tarmac.operators import flows as W
from tarmac.operators import fx as X
from tarmac.operators import rail as R
from tarmac.operators import trades as T
from tarmac.plans import publish
from tarmac.session import new_subdir
from tarmac.sources import Tables


def _trades(tables: Tables) -> DataFrame:
    clean, _ = T.ingest_trades(tables.exchange_trades)
    return clean


def _board(tables: Tables) -> DataFrame:
    return T.price_board(_trades(tables), tables.producers)


def trade_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Conformed trade table: one row per day, producer and grade, written
    with its rejects and read back."""
    return publish.publish_trades(spark, root, new_subdir(spark, "trade-table"))[0]


def trade_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Raw trade rows that failed validation, with the reason."""
    _, rejects = T.ingest_trades(Tables(spark, root).exchange_trades)
    return rejects


def weekly_price_board(spark: SparkSession, root: str) -> DataFrame:
    """Volume-weighted weekly price per producer, transport, grade and
    currency, written partitioned by week and read back."""
    return publish.publish_price_board(spark, root, new_subdir(spark, "price-board"))


def report_calendar(spark: SparkSession, root: str) -> DataFrame:
    return T.report_calendar(Tables(spark, root).exchange_trades)


def latest_trades(spark: SparkSession, root: str) -> DataFrame:
    return T.latest_trades(_trades(Tables(spark, root)))


def period_price_stats(spark: SparkSession, root: str) -> DataFrame:
    return T.period_price_stats(_trades(Tables(spark, root)))


def price_spread(spark: SparkSession, root: str) -> DataFrame:
    return T.price_spread(_board(Tables(spark, root)))


def last_periods(spark: SparkSession, root: str) -> DataFrame:
    return T.last_periods(_board(Tables(spark, root)))


def last_delta(spark: SparkSession, root: str) -> DataFrame:
    return T.last_delta(_board(Tables(spark, root)))


def price_trend(spark: SparkSession, root: str) -> DataFrame:
    return T.price_trend(_board(Tables(spark, root)))


def trading_gap(spark: SparkSession, root: str) -> DataFrame:
    return T.trading_gap(_board(Tables(spark, root)))


def period_changes(spark: SparkSession, root: str) -> DataFrame:
    return T.period_changes(_board(Tables(spark, root)))


def cumulative_volume(spark: SparkSession, root: str) -> DataFrame:
    return T.cumulative_volume(_trades(Tables(spark, root)))


# ------------------------------------------------------------------ FX

FX_REPORT_DATE = _dt.date(2026, 1, 5)
RAIL_REPORT_MONTH = _dt.date(2025, 11, 1)
FLOW_YEAR, FLOW_MONTH = 2025, 6


def fx_daily_rates(spark: SparkSession, root: str) -> DataFrame:
    """Every calendar day with the latest official rouble rate on or before
    it, written with the unreadable rate rows and read back."""
    return publish.publish_fx(spark, root, new_subdir(spark, "fx-rates"))[0]


def fx_rejects(spark: SparkSession, root: str) -> DataFrame:
    return X.parse_rates(Tables(spark, root).fx_rates)[1]


def fx_cross_rates(spark: SparkSession, root: str) -> DataFrame:
    return X.cross_rates(X.daily_rates(Tables(spark, root).fx_rates))


def fx_missing_dates(spark: SparkSession, root: str) -> DataFrame:
    return X.missing_dates(Tables(spark, root).fx_rates, FX_REPORT_DATE)


def convert_prices(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return X.convert_prices(_board(t), X.daily_rates(t.fx_rates))


# ---------------------------------------------------------------- rail


def _rail_report(t: Tables) -> DataFrame:
    return R.rail_report(t.rail_shipments, RAIL_REPORT_MONTH)


def rail_monthly_report(spark: SparkSession, root: str) -> DataFrame:
    return _rail_report(Tables(spark, root))


def top_suppliers(spark: SparkSession, root: str) -> DataFrame:
    return R.top_suppliers(_rail_report(Tables(spark, root)))


def route_tariffs(spark: SparkSession, root: str) -> DataFrame:
    return R.route_tariffs(Tables(spark, root).rail_tariffs)


def weighted_tariff(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.weighted_tariff(_rail_report(t), R.route_tariffs(t.rail_tariffs))


def regional_shipments(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.regional_shipments(t.rail_shipments, t.producers)


def _delivered(t: Tables, board: DataFrame | None = None) -> DataFrame:
    prices = R.plant_prices_usd(board or _board(t), t.producers, X.daily_rates(t.fx_rates))
    return R.delivered_cost(prices, R.route_tariffs(t.rail_tariffs))


def delivered_cost(spark: SparkSession, root: str) -> DataFrame:
    return _delivered(Tables(spark, root))


def import_parity(spark: SparkSession, root: str) -> DataFrame:
    return R.import_parity(_delivered(Tables(spark, root)))


def cheapest_routes(spark: SparkSession, root: str) -> DataFrame:
    return R.cheapest_routes(_delivered(Tables(spark, root)))


# --------------------------------------------------------------- flows


def flow_conform(spark: SparkSession, root: str) -> DataFrame:
    """Current flow table, written partitioned by year with its rejects and read back."""
    return publish.publish_flows(spark, root, new_subdir(spark, "flow-table"))[0]


def flow_rejects(spark: SparkSession, root: str) -> DataFrame:
    return W.conform_flows(Tables(spark, root).trade_flows)[1]


def _scoped(t: Tables) -> DataFrame:
    return W.scoped_flows(t.trade_flows)


def annual_flow_report(spark: SparkSession, root: str) -> DataFrame:
    return W.annual_volumes(_scoped(Tables(spark, root)), FLOW_YEAR, FLOW_MONTH)


def monthly_pivot(spark: SparkSession, root: str) -> DataFrame:
    return W.monthly_pivot(_scoped(Tables(spark, root)), [FLOW_YEAR - 2, FLOW_YEAR - 1, FLOW_YEAR])


def volume_shares(spark: SparkSession, root: str) -> DataFrame:
    return W.volume_shares(_scoped(Tables(spark, root)), FLOW_YEAR, FLOW_MONTH)


def supply_balance(spark: SparkSession, root: str) -> DataFrame:
    return W.supply_balance(W.annual_volumes(_scoped(Tables(spark, root)), FLOW_YEAR, FLOW_MONTH))


def supplier_churn(spark: SparkSession, root: str) -> DataFrame:
    return W.supplier_churn(_scoped(Tables(spark, root)), FLOW_YEAR, FLOW_MONTH)


# --------------------------------------------------------------- deals


def _deals(t: Tables) -> DataFrame:
    return D.merge_deals(t.exchange_deals)


def deal_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Current deal table merged from every fetch of the deal list, written
    as a new version of a deal table and read back."""
    table, _ = publish.upsert_deal_table(spark, Tables(spark, root).exchange_deals, new_subdir(spark, "deal-table"))
    return table.select(*D.DEAL_COLUMNS)


def deal_unit_prices(spark: SparkSession, root: str) -> DataFrame:
    return D.unit_prices(_deals(Tables(spark, root)))


def deal_amount_parse(spark: SparkSession, root: str) -> DataFrame:
    return D.parse_amounts(Tables(spark, root).exchange_deals)


def deal_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return D.price_quantiles(D.unit_prices(_deals(Tables(spark, root)), extra=["contract_type"]))


def merge_change_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return D.change_summary(_deals(t), _trades(t))


# ------------------------------------------------------- report tables


def report_fact_table(spark: SparkSession, root: str) -> DataFrame:
    """Every figure the weekly reports quote, long, for every report Friday."""
    from tarmac.operators import reports as P

    t = Tables(spark, root)
    board = publish.written(_board(t), new_subdir(spark, "report-board"))  # every section reads it
    return P.report_fact_table(
        T.period_changes(board), X.daily_rates(t.fx_rates), R.monthly_country_volume(t.rail_shipments), _delivered(t, board)
    )


def display_table(spark: SparkSession, root: str) -> DataFrame:
    """The weekly board as presentation text."""
    from tarmac.operators import reports as P

    return P.display_table(T.period_changes(_board(Tables(spark, root)), keep=["volume"]))


def roster_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Each producer's first rail shipment row of the latest month, found by
    plant name and company prefix in the free-text shipment rows."""
    t = Tables(spark, root)
    ship = t.rail_shipments
    latest = ship.agg(F.max(F.trunc("ship_date", "month"))).first()[0]
    # A date range on the column itself, so the month filter reaches the scan.
    start = F.lit(latest).cast("date")
    month = ship.where((F.col("ship_date") >= start) & (F.col("ship_date") < F.add_months(start, 1)))
    roster = t.producers.select("producer", "plant", "company")
    return R.roster_match(roster, month, "shipment_id", keep=("ship_date", "volume_t"))


def price_board_feeds(spark: SparkSession, root: str) -> DataFrame:
    """The weekly board over the exchange summaries, the current deal list
    and the monitored prices, in one layout with each feed named."""
    t = Tables(spark, root)
    return T.price_board_feeds(_trades(t), _deals(t), price_workbooks(spark, root), t.producers)


def price_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Monitored producer prices of all workbooks, written with their rejects and read back."""
    return publish.publish_workbook_prices(Tables(spark, root).workbooks, new_subdir(spark, "workbook-prices"))[0]


def trade_append(spark: SparkSession, root: str) -> DataFrame:
    """The trade table that all loads of exchange trades give, each adding only what the table lacks."""
    return publish.append_trade_loads(Tables(spark, root).exchange_trades, new_subdir(spark, "trade-loads"))[0]


def deal_market_page(spark: SparkSession, root: str) -> DataFrame:
    """Weekly price, volume and deal count of the exchange that publishes single deals."""
    return D.market_page(_deals(Tables(spark, root)))


def quarterly_price_table(spark: SparkSession, root: str) -> DataFrame:
    """Monthly road-bitumen prices of Kazakhstan and Uzbekistan beside Russian ones in their currencies."""
    t = Tables(spark, root)
    return X.quarterly_prices(_trades(t), X.daily_rates(t.fx_rates))
