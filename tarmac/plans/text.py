"""Queries over news items, analyst notes, report sections and crawled pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import fx as X
from tarmac.operators import news as N
from tarmac.operators import reports as P
from tarmac.plans import publish
from tarmac.session import new_subdir
from tarmac.sources import Tables


def _kind(t: Tables, *kinds: str) -> DataFrame:
    return t.text_docs.where(F.col("doc_kind").isin(*kinds))


def _sections(t: Tables) -> DataFrame:
    return _kind(t, "report_section")


def news_dating(spark: SparkSession, root: str) -> DataFrame:
    items = _kind(Tables(spark, root), "news", "offer")
    return N.publication_date(items).select("doc_id", "series", "as_of", "pub_date", "source")


def news_recent(spark: SparkSession, root: str) -> DataFrame:
    items = _kind(Tables(spark, root), "news", "offer")
    return N.recent_items(N.publication_date(items)).select("doc_id", "series", "as_of", "pub_date")


def news_domain_filter(spark: SparkSession, root: str) -> DataFrame:
    items = _kind(Tables(spark, root), "news", "offer")
    return N.domain_filter(items).select("doc_id", "doc_kind", "country", "host")


def news_title_dedup(spark: SparkSession, root: str) -> DataFrame:
    return N.dedup_titles(_kind(Tables(spark, root), "news")).select("series", "as_of", "title_key", "doc_id", "duplicates")


def news_selection(spark: SparkSession, root: str) -> DataFrame:
    """The weekly news list per report, written per report date with each
    report's URL list and read back."""
    return publish.publish_news_selection(spark, root, new_subdir(spark, "news-selection"))


def news_annotate(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return N.annotate_news(_kind(t, "note"), _kind(t, "news"))


def report_digest(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    news = _kind(t, "news")
    return N.report_digest(N.select_news(news), news)


def claim_extraction(spark: SparkSession, root: str) -> DataFrame:
    return P.extract_claims(_sections(Tables(spark, root)))


def claim_verification(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return P.verify_claims(P.extract_claims(_sections(t)), X.daily_rates(t.fx_rates))


def repeated_phrases(spark: SparkSession, root: str) -> DataFrame:
    return P.repeated_phrases(_sections(Tables(spark, root)))


def style_violations(spark: SparkSession, root: str) -> DataFrame:
    return P.style_violations(_sections(Tables(spark, root)))


def latest_documents(spark: SparkSession, root: str) -> DataFrame:
    return P.latest_documents(_sections(Tables(spark, root)))


def clean_company_names(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    companies = t.producers.select(F.col("company").alias("raw")).unionByName(t.trade_flows.select(F.col("company").alias("raw")))
    regions = t.producers.select(F.col("region").alias("raw"))
    return P.clean_names(companies, regions)


def verdict_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Pass or fail per report from the figure and style checkers' verdicts."""
    t = Tables(spark, root)
    sections = _sections(t)
    verified = P.verify_claims(P.extract_claims(sections), X.daily_rates(t.fx_rates))
    verdicts = P.checker_verdicts(sections, verified, P.style_violations(sections))
    return P.verdict_rollup(verdicts)


def trader_offers(spark: SparkSession, root: str) -> DataFrame:
    """Traders' price offers per report and their premium over the exchange price, written per report date."""
    return publish.publish_trader_offers(spark, root, new_subdir(spark, "trader-offers"))


def report_fact_check(spark: SparkSession, root: str) -> DataFrame:
    """Every price, change, volume and rate in the written reports against the known figures of their date."""
    return publish.publish_fact_check(spark, root, new_subdir(spark, "fact-check"))[0]
