"""Queries over the marketing tables: CRM leads, contracts, ad statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import forecast as C
from tarmac.operators import funnel as U
from tarmac.operators import journeys as J
from tarmac.plans import publish
from tarmac.session import new_subdir
from tarmac.sources import Tables


def _attributed(t: Tables) -> DataFrame:
    return U.priority_attribution(t.leads, t.signed_contracts)


def priority_attribution(spark: SparkSession, root: str) -> DataFrame:
    """One row per lead with its attributed brand, stage flags and signed
    value, written as the attributed lead table and read back."""
    return publish.publish_attribution(spark, root, new_subdir(spark, "attributed-leads"))


def funnel_conversion(spark: SparkSession, root: str) -> DataFrame:
    return U.funnel_conversion(_attributed(Tables(spark, root)))


def unit_economics(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return U.unit_economics(_attributed(t), t.ad_stats)


def seasonality(spark: SparkSession, root: str) -> DataFrame:
    return U.seasonality(_attributed(Tables(spark, root)))


def attribution_audit(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return U.attribution_audit(t.leads, t.signed_contracts, _attributed(t))


def crm_funnel(spark: SparkSession, root: str) -> DataFrame:
    return U.crm_funnel(Tables(spark, root).leads)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    return U.source_mix(Tables(spark, root).leads)


def channel_rollup(spark: SparkSession, root: str) -> DataFrame:
    return U.channel_rollup(Tables(spark, root).ad_stats)


def scenario_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Monthly funnel forecast per segment and scenario for the latest year,
    built on the year before and compared with that year's actuals."""
    return C.scenario_forecast(_attributed(Tables(spark, root)))


def sales_cycle(spark: SparkSession, root: str) -> DataFrame:
    """How long leads take from first visit to lead, to qualification and to signature."""
    t = Tables(spark, root)
    return J.sales_cycle(J.stage_durations(_attributed(t), t.leads, t.lead_visitors, t.web_events, t.signed_contracts))


def conversion_history(spark: SparkSession, root: str) -> DataFrame:
    """Each lead with its source, and whether site analytics counted it once, repeatedly or never."""
    return publish.publish_conversion_history(spark, root, new_subdir(spark, "conversions"))[0]


def mql_events(spark: SparkSession, root: str) -> DataFrame:
    """Each lead's marketing qualification as an event for site analytics."""
    return publish.publish_mql_events(spark, root, new_subdir(spark, "mql-events"))
