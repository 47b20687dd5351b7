"""Search-advertising jobs: keyword actions, bid modifiers, quality-score
alerts, budget pacing, offline conversion matching and audience lists.

Thresholds are arguments with working defaults; every job is a proposal
table, nothing is pushed to an ad platform.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import host_of, squish_lower, strip_all_space, week_monday
from tarmac.operators.asof import asof_backward


def _latest_day(stats: DataFrame):
    """The latest statistics date as a literal, so date filters built on it
    reach the Parquet scan (a scalar subquery would be applied after it)."""
    return F.lit(stats.agg(F.max("stat_date")).first()[0]).cast("date")


def _window(stats: DataFrame, days: int) -> DataFrame:
    last = _latest_day(stats)
    return stats.where(F.col("stat_date") >= F.date_sub(last, days - 1))


def keyword_actions(stats: DataFrame, days: int = 30, pause_clicks: int = 20, pause_cost: float = 50.0,
                    negative_clicks: int = 10, negative_cost: float = 20.0, add_conversions: float = 2.0) -> DataFrame:
    """Keywords to pause, negative terms per campaign and converting terms to
    add as exact keywords, from the last ``days`` of statistics."""
    rows = _window(stats, days).select(
        "account_id", "campaign", "ad_group", squish_lower("keyword").alias("kw"),
        squish_lower("search_term").alias("term"), "clicks", "cost", "conversions",
    )
    sums = [F.sum("clicks").cast("long").alias("clicks"), F.sum("cost").alias("cost"), F.sum("conversions").alias("conversions")]
    pause = rows.groupBy("account_id", "campaign", "ad_group", F.col("kw").alias("text")).agg(*sums).where(
        (F.col("clicks") >= pause_clicks) & (F.col("conversions") == 0) & (F.col("cost") > pause_cost)
    ).withColumn("action", F.lit("pause"))
    keywords = rows.select("account_id", "campaign", "ad_group", F.col("kw").alias("text")).distinct()
    add = rows.groupBy("account_id", "campaign", "ad_group", F.col("term").alias("text")).agg(*sums).where(
        F.col("conversions") >= add_conversions
    ).join(keywords, ["account_id", "campaign", "ad_group", "text"], "left_anti").withColumn("action", F.lit("add_exact"))
    negative = rows.groupBy("account_id", "campaign", F.col("term").alias("text")).agg(*sums).where(
        (F.col("clicks") >= negative_clicks) & (F.col("conversions") == 0) & (F.col("cost") >= negative_cost)
    ).join(add.select("account_id", "campaign", "text"), ["account_id", "campaign", "text"], "left_anti").select(
        "account_id", "campaign", F.lit(None).cast("string").alias("ad_group"), "text", "clicks", "cost",
        "conversions", F.lit("negative").alias("action"),
    )
    cols = ["account_id", "campaign", "ad_group", "text", "action", "clicks", "cost", "conversions"]
    return pause.select(*cols).unionByName(negative.select(*cols)).unionByName(add.select(*cols))


def keyword_conflicts(stats: DataFrame) -> DataFrame:
    """Normalised keywords that compete in more than one ad group of an account."""
    pairs = stats.select("account_id", squish_lower("keyword").alias("keyword"), "ad_group").distinct()
    agg = pairs.groupBy("account_id", "keyword").agg(
        F.count(F.lit(1)).alias("ad_groups"), F.array_sort(F.collect_list("ad_group")).alias("groups")
    )
    return agg.where(F.col("ad_groups") > 1)


def bid_adjustments(stats: DataFrame, min_clicks: int = 100, low: float = 0.5, high: float = 1.5) -> DataFrame:
    """Bid modifier per account for each hour and device: the segment's
    conversion rate over the account's, clamped and rounded."""
    dims = F.explode(F.array(
        F.struct(F.lit("hour").alias("dim"), F.col("hour").cast("string").alias("value")),
        F.struct(F.lit("device").alias("dim"), F.col("device").alias("value")),
    ))
    seg = stats.select("account_id", "clicks", "conversions", dims.alias("d")).groupBy(
        "account_id", F.col("d.dim").alias("dim"), F.col("d.value").alias("value")
    ).agg(F.sum("clicks").cast("long").alias("clicks"), F.sum("conversions").alias("conversions"))
    acct = Window.partitionBy("account_id", "dim")
    acct_rate = F.when(F.sum("clicks").over(acct) != 0, F.sum("conversions").over(acct) / F.sum("clicks").over(acct))
    seg_rate = F.when(F.col("clicks") != 0, F.col("conversions") / F.col("clicks"))
    out = seg.withColumn("seg_rate", seg_rate).withColumn("_acct", acct_rate)
    raw = F.bround(F.least(F.greatest(F.col("seg_rate") / F.col("_acct"), F.lit(low)), F.lit(high)), 2)
    keep = (F.col("clicks") < min_clicks) | F.col("_acct").isNull() | (F.col("_acct") == 0) | F.col("seg_rate").isNull()
    return out.select("account_id", "dim", "value", "clicks", "conversions", "seg_rate",
                      F.when(keep, F.lit(1.0)).otherwise(raw).alias("modifier"))


def score_alerts(stats: DataFrame, low: int = 4) -> DataFrame:
    """Weekly quality-score snapshot per keyword with low and falling flags."""
    key = ["account_id", "campaign", "ad_group", "keyword"]
    rows = stats.where(F.col("quality_score").isNotNull()).select(
        "account_id", "campaign", "ad_group", squish_lower("keyword").alias("keyword"),
        week_monday("stat_date").alias("week"), "stat_date", "stat_id", "quality_score",
    )
    weekly = rows.groupBy(*key, "week").agg(
        F.max(F.struct("stat_date", "stat_id", "quality_score"))["quality_score"].alias("score")
    )
    w = Window.partitionBy(*key).orderBy("week")
    prev = F.lag("score").over(w)
    return weekly.select(*key, "week", "score", prev.alias("prev_score")).select(
        *key, "week", "score", "prev_score", (F.col("score") <= low).alias("low"),
        (F.col("score") < F.col("prev_score")).alias("falling"),
    )


def budget_pacing(stats: DataFrame) -> DataFrame:
    """Month-to-date spend per campaign against its pro-rata budget on the
    latest statistics date."""
    as_of = _latest_day(stats)
    rows = stats.where((F.col("stat_date") >= F.trunc(as_of, "month")) & (F.col("stat_date") <= as_of))
    agg = rows.groupBy("account_id", "campaign").agg(F.sum("cost").alias("mtd_spend"), F.max("daily_budget").alias("_db"))
    to_date = F.col("_db") * F.dayofmonth(as_of)
    pace = F.when(to_date != 0, F.col("mtd_spend") / to_date)
    return agg.select(
        "account_id", "campaign", "mtd_spend", to_date.alias("budget_to_date"),
        (F.col("_db") * F.dayofmonth(F.last_day(as_of))).alias("monthly_budget"),
        pace.alias("pace"), (pace > 1).alias("over"),
    )


def offline_conversions(leads: DataFrame, events: DataFrame) -> DataFrame:
    """Match CRM leads to ad clicks by click id; clicks are aggregated per id
    before the join so a lead row is never multiplied."""
    clicks = events.where(F.exists("params", lambda p: p["key"] == "gclid")).select(
        "ts", F.explode("params").alias("p")
    ).where((F.col("p.key") == "gclid") & F.col("p.value").isNotNull() & (F.col("p.value") != "")).groupBy(
        F.col("p.value").alias("gclid")
    ).agg(F.min("ts").alias("click_ts"), F.count(F.lit(1)).alias("events"))
    with_id = leads.where(F.col("gclid").isNotNull()).select("lead_id", "gclid", "created_at")
    j = with_id.join(clicks, "gclid", "left")
    return j.select("lead_id", "gclid", "created_at", F.col("events").isNotNull().alias("matched"), "click_ts", "events")


def audience_list(leads: DataFrame) -> DataFrame:
    """Distinct lower-case hex SHA-256 of trimmed, lower-cased contact emails."""
    email = F.lower(strip_all_space("email"))
    return leads.select(email.alias("_e")).where(F.col("_e").isNotNull() & (F.col("_e") != "")).select(
        F.sha2(F.col("_e"), 256).alias("email_sha256")
    ).distinct()


def touch_channel(medium, source) -> F.Column:
    return (
        F.when(medium == "cpc", "paid").when(medium == "organic", "organic").when(medium == "email", "email")
        .when(medium == "referral", "referral").when((source == "(direct)") | (medium == "(none)"), "direct")
        .otherwise("other")
    )


def touch_attribution(events: DataFrame) -> DataFrame:
    """First-touch, last-touch and assisted conversions per channel.

    Each session start belongs to the next conversion of its user (at or
    after it); a running count of earlier conversions numbers the paths.
    The count runs in two levels so that a user with a huge share of the
    events (a monitoring bot) never sits on one task: conversions are
    counted per user and day, a window over those day rows gives each day's
    offset, and the order within a day is a window over (user, day).
    """
    rows = events.where(F.col("event_name").isin("session_start", "generate_lead")).select(
        "user_id", "ts", "event_id", "event_name", touch_channel(F.col("medium"), F.col("source")).alias("channel")
    ).distinct().withColumn("_day", F.to_date("ts"))
    is_conv = (F.col("event_name") == "generate_lead").cast("int")
    per_day = rows.groupBy("user_id", "_day").agg(F.sum(is_conv).alias("_n"))
    earlier_days = Window.partitionBy("user_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select("user_id", "_day", F.coalesce(F.sum("_n").over(earlier_days), F.lit(0)).alias("_off"))
    # Touches at the same time as a conversion belong to it, so they sort first.
    w = Window.partitionBy("user_id", "_day").orderBy("ts", F.col("event_name").desc(), "event_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    numbered = rows.join(offsets, ["user_id", "_day"]).withColumn(
        "_path", F.col("_off") + F.coalesce(F.sum(is_conv).over(w), F.lit(0))
    )
    touches = numbered.where(F.col("event_name") == "session_start")
    convs = numbered.where(F.col("event_name") == "generate_lead").select("user_id", "_path").distinct()
    paths = touches.join(convs, ["user_id", "_path"]).groupBy("user_id", "_path").agg(
        F.min(F.struct("ts", "event_id", "channel"))["channel"].alias("_first"),
        F.max(F.struct("ts", (-F.col("event_id")).alias("neg"), "channel"))["channel"].alias("_last"),
        F.collect_set("channel").alias("_channels"),
    )
    credits = paths.select(F.explode(F.array(
        F.struct(F.col("_first").alias("channel"), F.lit("first").alias("kind")),
        F.struct(F.col("_last").alias("channel"), F.lit("last").alias("kind")),
    )).alias("c")).select("c.*").unionByName(
        paths.select(F.explode(F.array_remove("_channels", F.col("_last"))).alias("channel"), F.lit("assist").alias("kind"))
    )
    return credits.groupBy("channel").agg(
        F.count_if(F.col("kind") == "first").alias("first_touch"),
        F.count_if(F.col("kind") == "last").alias("last_touch"),
        F.count_if(F.col("kind") == "assist").alias("assisted"),
    )


def call_matching(leads: DataFrame, events: DataFrame, minutes: int = 30) -> DataFrame:
    """Each call lead with the nearest earlier phone click on the same site
    within ``minutes``; ties go to the smaller event id."""
    calls = leads.where(F.col("channel") == "call").select("lead_id", "site", "created_at", F.unix_micros("created_at").alias("_t"))
    clicks = events.where(F.col("event_name") == "phone_click").select(
        host_of("page_location").alias("site"), F.unix_micros("ts").alias("_ct"),
        F.col("event_id").alias("click_event_id"), F.col("ts").alias("click_ts"),
    )
    matched = asof_backward(calls, clicks, ["site"], "_t", "_ct", ["click_event_id", "click_ts"],
                            tolerance=minutes * 60 * 1_000_000, tie_order=[-F.col("click_event_id")], out="_m")
    m = F.col("_m")
    return matched.select(
        "lead_id", "site", "created_at", m["click_event_id"].alias("click_event_id"), m["click_ts"].alias("click_ts"),
        F.floor((F.col("_t") - m["_t"]) / 1_000_000).cast("long").alias("gap_seconds"),
    )


# Character limits of responsive search ad text.
HEADLINE_CHARS = 30
DESCRIPTION_CHARS = 90


def asset_review(stats: DataFrame, days: int | None = None, min_impressions: int = 100, low_ctr_ratio: float = 0.5,
                 best_ctr_ratio: float = 1.5, low_score: int = 4) -> DataFrame:
    """Keyword assets rated against their ad group, with replacement copy
    for the low-rated ones.  With ``days``, only the last days count.

    An asset with fewer than ``min_impressions`` impressions is still
    ``learning``.  It is ``low`` when its click-through rate is under
    ``low_ctr_ratio`` times its ad group's or its latest quality score is at
    most ``low_score``, ``best`` at ``best_ctr_ratio`` times the group's,
    else ``good``.  For a low asset the replacement headline is the ad
    group's best converting search term, and the description names it with
    the product and region; either may break its character limit, which is
    flagged rather than cut, so a writer shortens it.
    """
    group = ["account_id", "campaign", "ad_group"]
    rows = (stats if days is None else _window(stats, days)).select(
        *group, squish_lower("keyword").alias("asset"), squish_lower("search_term").alias("term"),
        "product", "region", "stat_date", "stat_id", "quality_score", "impressions", "clicks", "conversions",
    )
    assets = rows.groupBy(*group, "asset").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
        F.sum("conversions").alias("conversions"),
        F.max_by("quality_score", F.when(F.col("quality_score").isNotNull(), F.struct("stat_date", "stat_id"))).alias("quality_score"),
        F.max_by(F.struct("product", "region"), F.struct("stat_date", "stat_id")).alias("_pr"),
    )
    g = Window.partitionBy(*group)
    group_ctr = F.try_divide(F.sum("clicks").over(g), F.sum("impressions").over(g))
    ctr = F.try_divide(F.col("clicks"), F.col("impressions"))
    rated = assets.withColumn("ctr", ctr).withColumn("group_ctr", group_ctr)
    rating = (
        F.when(F.col("impressions") < min_impressions, F.lit("learning"))
        .when((F.col("ctr") < F.col("group_ctr") * low_ctr_ratio) | (F.col("quality_score") <= low_score), F.lit("low"))
        .when(F.col("ctr") >= F.col("group_ctr") * best_ctr_ratio, F.lit("best"))
        .otherwise(F.lit("good"))
    )
    low = rated.withColumn("rating", rating).where(F.col("rating") == "low")
    terms = rows.groupBy(*group, "term").agg(F.sum("conversions").alias("_c"), F.sum("clicks").alias("_k"))
    best_term = terms.groupBy(*group).agg(
        F.max_by("term", F.struct("_c", "_k", "term")).alias("best_term")
    )
    out = low.join(best_term, group, "left")
    headline = F.initcap(F.col("best_term"))
    description = F.concat_ws(" ", F.col("_pr.product"), F.lit("for"), F.col("_pr.region"), F.lit("-"), headline)
    return out.select(
        *group, "asset", "impressions", "clicks", "conversions", "ctr", "group_ctr", "quality_score", "rating",
        headline.alias("headline"), F.length(headline).alias("headline_chars"),
        (F.length(headline) > HEADLINE_CHARS).alias("headline_over_limit"),
        description.alias("description"), F.length(description).alias("description_chars"),
        (F.length(description) > DESCRIPTION_CHARS).alias("description_over_limit"),
    )


def change_plan(actions: DataFrame, conflicts: DataFrame, bids: DataFrame, pacing: DataFrame, scores: DataFrame) -> DataFrame:
    """Every change that the advertising checks propose, in one list to review.

    Takes the results of ``keyword_actions``, ``keyword_conflicts``,
    ``bid_adjustments``, ``budget_pacing`` and ``score_alerts``.  Of the scores only
    each keyword's latest week counts, and none for a keyword that is to be paused.
    """
    def proposals(rows, kind, target, value):
        kept = [F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in ("campaign", "ad_group")]
        return rows.select("account_id", kind.alias("kind"), *kept, F.col(target).alias("target"), F.col(value).cast("double").alias("value"))

    keyword = ["account_id", "campaign", "ad_group", "keyword"]
    latest = scores.groupBy(*keyword).agg(F.max(F.struct("week", "score", "low", "falling")).alias("s")).select(*keyword, "s.*")
    paused = actions.where(F.col("action") == "pause").withColumnRenamed("text", "keyword").select(*keyword)
    weak = latest.where(F.col("low") | F.col("falling")).join(paused, keyword, "left_anti")
    parts = [
        proposals(actions, F.col("action"), "text", "cost"),
        proposals(conflicts, F.lit("conflict"), "keyword", "ad_groups"),
        proposals(bids.where(F.col("modifier") != 1), F.concat(F.lit("bid_"), "dim"), "value", "modifier"),
        proposals(pacing.where("over"), F.lit("over_budget"), "campaign", "pace"),
        proposals(weak, F.lit("quality_score"), "keyword", "score"),
    ]
    return reduce(DataFrame.unionByName, parts)
