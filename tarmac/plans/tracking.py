"""Queries for the tracking audit and the advertising jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import ads as A
from tarmac.operators import tracking as K
from tarmac.plans import publish
from tarmac.session import new_subdir
from tarmac.sources import Tables

TRACKING_CUTOVER = _dt.date(2024, 7, 1)


def duplicate_events(spark: SparkSession, root: str) -> DataFrame:
    return K.flag_duplicate_events(Tables(spark, root).web_events)


def engagement_metrics(spark: SparkSession, root: str) -> DataFrame:
    return K.engagement_metrics(Tables(spark, root).web_events)


def reconcile_conversions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return K.reconcile_conversions(t.web_events, t.leads)


def pre_post_compare(spark: SparkSession, root: str) -> DataFrame:
    return K.pre_post_compare(Tables(spark, root).web_events, TRACKING_CUTOVER)


def anomaly_onset(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return K.anomaly_onset(K.daily_tracking(t.web_events, t.leads), TRACKING_CUTOVER)


def event_integrity(spark: SparkSession, root: str) -> DataFrame:
    return K.event_integrity(Tables(spark, root).web_events)


def tracking_alerts(spark: SparkSession, root: str) -> DataFrame:
    return K.tracking_alerts(Tables(spark, root).web_events)


def _pages(t: Tables) -> DataFrame:
    return t.text_docs.where(F.col("doc_kind") == "page")


def tag_coverage(spark: SparkSession, root: str) -> DataFrame:
    return K.tag_coverage(_pages(Tables(spark, root)))


def weekly_visitors_approx(spark: SparkSession, root: str) -> DataFrame:
    return K.weekly_visitors_approx(Tables(spark, root).web_events)


def diagnose_drop(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return K.diagnose_drop(t.web_events, t.ad_stats)


def reconstruct_sessions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    pages = _pages(t)
    coverage = K.tag_coverage(pages).join(pages.select("doc_id", "as_of"), "doc_id")
    return K.reconstruct_sessions(t.web_events, coverage)


def keyword_actions(spark: SparkSession, root: str) -> DataFrame:
    return A.keyword_actions(Tables(spark, root).ad_stats)


def keyword_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return A.keyword_conflicts(Tables(spark, root).ad_stats)


def bid_adjustments(spark: SparkSession, root: str) -> DataFrame:
    return A.bid_adjustments(Tables(spark, root).ad_stats)


def score_alerts(spark: SparkSession, root: str) -> DataFrame:
    return A.score_alerts(Tables(spark, root).ad_stats)


def budget_pacing(spark: SparkSession, root: str) -> DataFrame:
    return A.budget_pacing(Tables(spark, root).ad_stats)


def offline_conversions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return A.offline_conversions(t.leads, t.web_events)


def audience_list(spark: SparkSession, root: str) -> DataFrame:
    return A.audience_list(Tables(spark, root).leads)


def touch_attribution(spark: SparkSession, root: str) -> DataFrame:
    return A.touch_attribution(Tables(spark, root).web_events)


def call_matching(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return A.call_matching(t.leads, t.web_events)


def asset_review(spark: SparkSession, root: str) -> DataFrame:
    return A.asset_review(Tables(spark, root).ad_stats)


def attribution_faults(spark: SparkSession, root: str) -> DataFrame:
    return K.attribution_faults(Tables(spark, root).web_events, TRACKING_CUTOVER)


def ad_change_plan(spark: SparkSession, root: str) -> DataFrame:
    """All changes proposed for the advertising accounts, written as a plan; nothing is applied."""
    stats = Tables(spark, root).ad_stats
    plan = A.change_plan(A.keyword_actions(stats), A.keyword_conflicts(stats), A.bid_adjustments(stats), A.budget_pacing(stats), A.score_alerts(stats))
    return publish.written(plan, new_subdir(spark, "ad-change-plan"))
