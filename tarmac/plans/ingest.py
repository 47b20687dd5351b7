"""Ingest queries: fetched payloads into typed rows.

Each reads the payloads of one feed and returns what its parser accepts.
``tarmac.plans.feeds`` keeps the same rows in tables, with the rejects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources import Tables
from tarmac.sources import payloads as P

KEEP = ("payload_id", "fetched_at")


def _payloads(spark: SparkSession, root: str, *feeds: str) -> DataFrame:
    return Tables(spark, root).feed_payloads.where(F.col("feed").isin(*feeds))


def ingest_deal_pages(spark: SparkSession, root: str) -> DataFrame:
    """Deals from fetched HTML pages of the deal table."""
    return P.parse_deal_pages(_payloads(spark, root, "deal_page"), "body", keep=KEEP)[0]


def ingest_trade_tables(spark: SparkSession, root: str) -> DataFrame:
    """Bitumen trade rows from the exchange's results pages."""
    return P.parse_trade_tables(_payloads(spark, root, "trade_page"), "body", keep=KEEP)[0]


def ingest_trade_json(spark: SparkSession, root: str) -> DataFrame:
    """Bitumen lots from the exchange's JSON results."""
    return P.parse_trade_json(_payloads(spark, root, "lot_json"), "body", keep=KEEP)[0]


def ingest_fx_xml(spark: SparkSession, root: str) -> DataFrame:
    """Roubles per unit for each date with all required currencies, from official rate documents."""
    return P.parse_fx_xml(_payloads(spark, root, "rate_xml"), "body", keep=KEEP)[0]


def ingest_search_results(spark: SparkSession, root: str) -> DataFrame:
    """News and offer items from search-service responses."""
    answers = _payloads(spark, root, "search_news", "search_offer").withColumns({"kind": F.replace("feed", F.lit("search_"), F.lit("")), "as_of": F.col("request_date")})
    return P.parse_search_results(answers, "body", keep=("payload_id", "series", "as_of", "country", "kind", "query_tier"))


def ingest_weather(spark: SparkSession, root: str) -> DataFrame:
    """Mean, lowest and highest temperature of each city and week, from the weather archive's pages.

    Of repeated fetches of the same page, the latest readable one counts.
    """
    week = ["country", "city", "date_from", "date_to"]
    found, _ = P.parse_weather_pages(_payloads(spark, root, "weather_page"), "body", keep=(*week, *KEEP))
    reading = F.struct("t_mean", "t_min", "t_max")
    return found.groupBy(*week).agg(F.max_by(reading, F.struct(*reversed(KEEP))).alias("r")).select(*week, "r.*")
