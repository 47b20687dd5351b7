"""Tracking audit over the web event log and crawled pages.

The log holds double-fired tags (exact repeats), near repeats seconds
later under a new id, late arrivals, missing parameters and a monitoring
user sending a tenth of all events.  Sessions are one user's day, so
everything keyed by session stays small per key; site-level results are
aggregated from session-level rows, which combine partially before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import first_param, host_of, week_monday

NOT_SET = "(not set)"
# Required event parameters per event name.
REQUIRED_PARAMS = {
    "form_start": "form_id",
    "form_submit": "form_id",
    "generate_lead": "form_id",
    "form_error": "form_id",
    "scroll": "percent_scrolled",
    "page_view": "page_title",
}


def _rate(num, den):
    return F.when(den != 0, num / den)


def flag_duplicate_events(events: DataFrame, seconds: int = 60) -> DataFrame:
    """Mark an event as a duplicate when the previous event of the same session,
    name and form is at most ``seconds`` earlier (inclusive, chained)."""
    rows = events.select("event_id", "session_id", "event_name", first_param("params", "form_id").alias("form_id"), "ts")
    w = Window.partitionBy("session_id", "event_name", "form_id").orderBy("ts", "event_id")
    prev = F.lag("ts").over(w)
    gap = F.unix_micros("ts") - F.unix_micros(prev)
    return rows.withColumn("is_duplicate", F.coalesce(gap <= seconds * 1_000_000, F.lit(False)))


def _sessions(events: DataFrame) -> DataFrame:
    """One row per (site, week, session) with the flags the engagement rates need.

    Exact repeated rows share an event id, so "exactly one page view" is
    read as one distinct page-view id (its min equals its max).
    """
    name = F.col("event_name")
    # Exact repeats are one event; different events may share an id.
    pv_id = F.when(name == "page_view", F.col("event"))
    return events.select(
        host_of("page_location").alias("site"), week_monday("ts").alias("week"), "session_id", "user_id",
        "event_name", F.xxhash64(*events.columns).alias("event"),
    ).groupBy("site", "week", "session_id").agg(
        F.min("user_id").alias("user_id"),
        F.max(name == "form_start").alias("_start"),
        F.max(name == "form_submit").alias("_submit"),
        F.max(name == "form_error").alias("_error"),
        F.max(name == "generate_lead").alias("_lead"),
        F.min(pv_id).alias("_pv_lo"),
        F.max(pv_id).alias("_pv_hi"),
        F.max(~name.isin("page_view", "session_start")).alias("_other"),
    )


def engagement_metrics(events: DataFrame) -> DataFrame:
    """Weekly sessions, users and engagement rates per site."""
    s = _sessions(events)
    bounce = F.col("_pv_lo").isNotNull() & (F.col("_pv_lo") == F.col("_pv_hi")) & ~F.col("_other")
    per_site = s.groupBy("site", "week").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("_start").alias("_starts"),
        F.count_if("_submit").alias("_submits"),
        F.count_if("_error").alias("_errors"),
        F.count_if(bounce).alias("_bounces"),
    )
    users = events.select(
        host_of("page_location").alias("site"), week_monday("ts").alias("week"), "user_id",
        (F.col("event_name") == "generate_lead").alias("_lead"),
    ).groupBy("site", "week", "user_id").agg(F.max("_lead").alias("_lead")).groupBy("site", "week").agg(
        F.count(F.lit(1)).alias("users"), F.count_if("_lead").alias("_lead_users")
    )
    j = per_site.join(users, ["site", "week"], "left")
    return j.select(
        "site", "week", "sessions", "users",
        _rate(F.col("_lead_users"), F.col("users")).alias("lead_rate"),
        _rate(F.col("_starts"), F.col("sessions")).alias("form_start_rate"),
        _rate(F.col("_submits"), F.col("_starts")).alias("completion_rate"),
        _rate(F.col("_errors"), F.col("_starts")).alias("error_rate"),
        _rate(F.col("_bounces"), F.col("sessions")).alias("bounce_rate"),
    )


def reconcile_conversions(events: DataFrame, leads: DataFrame, review_gap: float = 0.10) -> DataFrame:
    """Weekly tracked lead events against CRM leads per site."""
    tracked = events.where(F.col("event_name") == "generate_lead").groupBy(
        host_of("page_location").alias("site"), week_monday("ts").alias("week")
    ).agg(F.count(F.lit(1)).alias("_t"))
    crm = leads.groupBy("site", week_monday("created_at").alias("week")).agg(F.count(F.lit(1)).alias("_c"))
    j = tracked.join(crm, ["site", "week"], "full_outer")
    t, c = F.coalesce("_t", F.lit(0)).cast("long"), F.coalesce("_c", F.lit(0)).cast("long")
    gap = F.when(c != 0, F.abs(t - c) / c)
    return j.select(
        "site", "week", t.alias("tracked"), c.alias("crm"),
        F.greatest(t - c, F.lit(0)).cast("long").alias("duplicates"),
        F.greatest(c - t, F.lit(0)).cast("long").alias("missing"),
        gap.alias("gap_share"),
        (F.coalesce(gap > review_gap, F.lit(False)) | ((c == 0) & (t > 0))).alias("review"),
    )


def url_section(url) -> F.Column:
    """First path segment of a URL (query string removed), '(root)' when empty."""
    seg = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*/([^/?]*)", 1)
    return F.when(seg == "", F.lit("(root)")).otherwise(seg)


def pre_post_compare(events: DataFrame, cutover) -> DataFrame:
    """Sessions and unattributed share per page section before and after a date."""
    pv = events.where(F.col("event_name") == "page_view").select(
        url_section(F.col("page_location")).alias("section"),
        F.when(F.to_date("ts") < F.lit(cutover), "before").otherwise("after").alias("period"),
        "session_id", (F.col("source") == NOT_SET).alias("_ns"),
    )
    per = pv.groupBy("section", "period", "session_id").agg(F.max("_ns").alias("_ns")).groupBy(
        "section", "period"
    ).agg(F.count(F.lit(1)).alias("sessions"), F.count_if("_ns").alias("_ns"))
    per = per.withColumn("not_set_share", F.col("_ns") / F.col("sessions"))
    sides = per.groupBy("section").agg(
        F.max(F.when(F.col("period") == "before", F.col("sessions"))).alias("_sb"),
        F.max(F.when(F.col("period") == "after", F.col("sessions"))).alias("_sa"),
        F.max(F.when(F.col("period") == "before", F.col("not_set_share"))).alias("_nb"),
        F.max(F.when(F.col("period") == "after", F.col("not_set_share"))).alias("_na"),
    )
    j = per.join(sides, "section")
    return j.select(
        "section", "period", "sessions", "not_set_share",
        F.when(F.col("_sb").isNotNull() & F.col("_sa").isNotNull() & (F.col("_sb") != 0), F.col("_sa") / F.col("_sb") - 1).alias("sessions_chg"),
        F.when(F.col("_sb").isNotNull() & F.col("_sa").isNotNull(), F.col("_na") - F.col("_nb")).alias("share_chg"),
    )


def event_integrity(events: DataFrame, required=REQUIRED_PARAMS) -> DataFrame:
    """Counts of events missing required parameters, sessions without a start
    or page view, and events before their session's first page view."""
    name = F.col("event_name")

    def has_value(key):
        return F.exists("params", lambda p: (p["key"] == F.lit(key)) & p["value"].isNotNull() & (p["value"] != ""))

    counts = events.agg(*[
        F.count_if((name == ev) & ~has_value(key)).alias(ev) for ev, key in required.items()
    ])
    missing_rows = counts.select(F.explode(F.array(*[
        F.struct(F.lit(ev).alias("subject"), F.col(ev).cast("long").alias("count")) for ev in required
    ])).alias("r")).select(
        F.lit("missing_param").alias("check"), F.col("r.subject").alias("subject"), F.col("r.count").alias("count")
    )
    # Sessions are grouped, not windowed: a long one is combined before the shuffle, and its join can be split.
    per_session = events.groupBy("session_id").agg(
        F.max(name == "session_start").alias("_start"), F.min("ts").alias("_first"),
        F.min(F.when(name == "page_view", F.col("ts"))).alias("_fpv"),
    )
    late = per_session.where(F.col("_first") < F.col("_fpv")).select("session_id", "_fpv")
    before = events.select("session_id", "ts").join(late, "session_id").where(F.col("ts") < F.col("_fpv"))
    totals = per_session.agg(
        F.count_if(~F.col("_start")).alias("session_no_start"),
        F.count_if(F.col("_fpv").isNull()).alias("session_no_page_view"),
    ).join(before.agg(F.count(F.lit(1)).alias("before_first_page_view")))
    session_rows = totals.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("count"))
        for c in ("session_no_start", "session_no_page_view", "before_first_page_view")
    ])).alias("r")).select(F.col("r.check").alias("check"), F.lit(None).cast("string").alias("subject"), F.col("r.count").alias("count"))
    return missing_rows.unionByName(session_rows)


def tracking_alerts(events: DataFrame, drop: float = 0.15, not_set_limit: float = 0.05) -> DataFrame:
    """Daily per-site alerts on a session drop against the same weekday last
    week and on unattributed traffic, over a full calendar."""
    rows = events.select(
        host_of("page_location").alias("site"), F.to_date("ts").alias("day"), "session_id",
        (F.col("source") == NOT_SET).alias("_ns"),
    )
    daily = rows.groupBy("site", "day", "session_id").agg(F.max("_ns").alias("_ns")).groupBy("site", "day").agg(
        F.count(F.lit(1)).alias("_s"), F.count_if("_ns").alias("_n")
    )
    lo = events.select(F.min(F.to_date("ts"))).scalar()
    hi = events.select(F.max(F.to_date("ts"))).scalar()
    calendar = rows.select("site").distinct().select("site", F.explode(F.sequence(lo, hi)).alias("day"))
    full = calendar.join(daily, ["site", "day"], "left").select(
        "site", "day", F.coalesce("_s", F.lit(0)).cast("long").alias("sessions"), F.coalesce("_n", F.lit(0)).alias("_n")
    )
    prev = full.select("site", F.date_add("day", 7).alias("day"), F.col("sessions").alias("prev_week_sessions"))
    j = full.join(prev, ["site", "day"], "left")
    share = _rate(F.col("_n"), F.col("sessions"))
    p = F.col("prev_week_sessions")
    return j.select(
        "site", "day", "sessions", "prev_week_sessions",
        F.coalesce(F.when(p != 0, F.col("sessions") < (1 - drop) * p), F.lit(False)).alias("drop_alert"),
        share.alias("not_set_share"),
        F.coalesce(share > not_set_limit, F.lit(False)).alias("not_set_alert"),
    )


def tag_coverage(pages: DataFrame) -> DataFrame:
    """Tag containers, hard-coded tags, consent default and noindex per crawled page."""
    body = F.lower(F.col("body"))
    containers = F.size(F.array_distinct(F.regexp_extract_all(body, F.lit(r"gtm-[a-z0-9]+"), 0)))
    hardcoded = F.instr(body, "gtag/js?id=g-") > 0
    scripts = F.regexp_extract_all(body, F.lit(r"(?s)<script\b[^>]*>.*?</script>"), 0)
    consent = F.exists(scripts, lambda s: (F.instr(s, "consent") > 0) & (F.instr(s, "default") > 0))
    metas = F.regexp_extract_all(body, F.lit(r"<meta\b[^>]*>"), 0)
    noindex = F.exists(metas, lambda m: m.rlike(r"name\s*=\s*[\"']?robots\b") & m.rlike(r"content\s*=\s*(\"[^\"]*noindex|'[^']*noindex|[^\s\"'>]*noindex)"))
    out = pages.select("doc_id", "url", containers.cast("int").alias("containers"), hardcoded.alias("hardcoded"),
                       consent.alias("consent_default"), noindex.alias("noindex"))
    c, h = F.col("containers"), F.col("hardcoded")
    issue = (
        F.when((c == 0) & ~h, "no_container")
        .when(c > 1, "several_containers")
        .when((c >= 1) & h, "container_and_hardcoded")
        .when(~F.col("consent_default"), "no_consent_default")
        .otherwise("ok")
    )
    return out.withColumn("issue", issue)


def weekly_visitors_approx(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per site and week (HyperLogLog++ sketch per
    group, merged across partitions) with exact event counts."""
    return events.groupBy(host_of("page_location").alias("site"), week_monday("ts").alias("week")).agg(
        F.approx_count_distinct("user_id", rsd).alias("users"), F.count(F.lit(1)).alias("events")
    )


# Advertising channels whose clicks come from searches.
SEARCH_CHANNELS = ["Paid Search", "Cross-network"]


def diagnose_drop(events: DataFrame, ad_stats: DataFrame, drop: float = 0.15, hold: float = 0.05) -> DataFrame:
    """Weekly tracked sessions against paid-search clicks: sessions down while
    clicks hold points at lost tracking, both down at lost traffic."""
    sessions = events.select(week_monday("ts").alias("week"), "session_id").groupBy("week").agg(
        F.countDistinct("session_id").alias("sessions")
    )
    clicks = ad_stats.where(F.col("channel").isin(SEARCH_CHANNELS)).groupBy(week_monday("stat_date").alias("week")).agg(F.sum("clicks").alias("search_clicks"))
    j = sessions.join(clicks, "week", "full_outer").select(
        "week", F.coalesce("sessions", F.lit(0)).alias("sessions"), F.coalesce("search_clicks", F.lit(0)).alias("search_clicks")
    )
    prev = j.select(F.date_add("week", 7).alias("week"), F.col("sessions").alias("_ps"), F.col("search_clicks").alias("_pc"))
    k = j.join(prev, "week", "left")
    s_chg = F.when(F.col("_ps") != 0, F.col("sessions") / F.col("_ps") - 1)
    c_chg = F.when(F.col("_pc") != 0, F.col("search_clicks") / F.col("_pc") - 1)
    diagnosis = (
        F.when(s_chg.isNull() | c_chg.isNull(), "no_baseline")
        .when((s_chg < -drop) & (c_chg >= -hold), "tracking_loss")
        .when((s_chg < -drop) & (c_chg < -hold), "traffic_loss")
        .otherwise("normal")
    )
    return k.select("week", "sessions", "search_clicks", s_chg.alias("sessions_chg"), c_chg.alias("clicks_chg"),
                    diagnosis.alias("diagnosis"))


def _page(url) -> F.Column:
    """A page's address without query, fragment and closing slash."""
    return F.regexp_replace(url, r"/*([?#].*)?$", "")


def reconstruct_sessions(events: DataFrame, coverage: DataFrame) -> DataFrame:
    """Daily sessions per site corrected for untagged pages.

    ``coverage`` is ``tag_coverage`` output with the crawl date (``as_of``).
    Loss is the share of a site's page views that belongs to untagged pages,
    those where a crawl found no container.  Views of a page that was never
    crawled count by the share of untagged pages in its section.  Dates from
    the first crawl that found an untagged page are marked affected.
    """
    untagged = F.col("issue").eqNullSafe("no_container")
    pages = coverage.groupBy(host_of("url").alias("site"), url_section(F.col("url")).alias("section"), _page(F.col("url")).alias("page")).agg(
        F.max(untagged.cast("double")).alias("_untagged"), F.min(F.when(untagged, F.col("as_of"))).alias("_since")
    )
    sections = pages.groupBy("site", "section").agg(F.avg("_untagged").alias("_share"), F.min("_since").alias("_section_since"))
    pv = events.where(F.col("event_name") == "page_view").groupBy(
        host_of("page_location").alias("site"), url_section(F.col("page_location")).alias("section"), _page(F.col("page_location")).alias("page")
    ).agg(F.count(F.lit(1)).alias("_views"))
    rated = pv.join(pages, ["site", "section", "page"], "left").join(sections, ["site", "section"], "left")
    weighted = rated.groupBy("site").agg(
        (F.sum(F.col("_views") * F.coalesce("_untagged", "_share", F.lit(0.0))) / F.sum("_views")).alias("loss"),
        F.min(F.when(F.col("_untagged").isNull(), F.col("_section_since")).otherwise(F.col("_since"))).alias("_since"),
    )
    daily = events.groupBy(host_of("page_location").alias("site"), F.to_date("ts").alias("day")).agg(
        F.countDistinct("session_id").alias("recorded")
    )
    j = daily.join(weighted, "site", "left")
    loss = F.coalesce("loss", F.lit(0.0))
    affected = F.coalesce((loss > 0) & (F.col("day") >= F.col("_since")), F.lit(False))
    return j.select(
        "site", "day", "recorded", F.when(affected, loss).otherwise(F.lit(0.0)).alias("loss"),
        F.when(affected, F.when(loss < 1, F.col("recorded") / (1 - loss))).otherwise(F.col("recorded").cast("double")).alias("estimated"),
        affected.alias("affected"),
    )


# How long a change may take, in days; one day is a sudden one.
ONSET_DAYS = (1, 7, 14, 21, 28)
# F statistic of the best fitting change from which it counts.  A steady series
# reaches about 12 in one of a hundred cases when every day may be the onset.
MIN_F = 12.0


def daily_tracking(events: DataFrame, leads: DataFrame) -> DataFrame:
    """``day, metric, value``: sessions, their unattributed share, tracked leads and leads in the CRM."""
    sessions = events.groupBy(F.to_date("ts").alias("day"), "session_id").agg(
        F.max(F.col("source") == NOT_SET).alias("_ns"), F.count_distinct(F.when(F.col("event_name") == "generate_lead", F.col("event_id"))).alias("_leads"))
    per_day = sessions.groupBy("day").agg(F.count("*").alias("sessions"), (F.count_if("_ns") / F.count("*")).alias("unattributed_share"), F.sum("_leads").alias("tracked_leads"))
    crm = leads.groupBy(F.to_date("created_at").alias("day")).agg(F.count("*").alias("crm_leads"))
    names = ["sessions", "unattributed_share", "tracked_leads", "crm_leads"]
    both = per_day.join(crm, "day", "full")
    values = F.explode(F.array(*(F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names)))
    return both.select("day", values.alias("v")).select("day", "v.*")


def anomaly_onset(daily: DataFrame, cutover, weeks: int = 8) -> DataFrame:
    """When each metric went off course around ``cutover``, and how fast.

    The days of ``weeks`` before and after it are fitted with every change
    from one level to another: from each day on, at once or evenly over a
    number of days.  The best fit gives the onset; it is gradual only if that
    explains clearly more than any sudden change.  Weekdays are evened out
    first.  A metric without a convincing change has a null onset.
    """
    day0, span = F.date_sub(F.lit(cutover).cast("date"), 7 * weeks), 14 * weeks
    near = daily.where(F.col("day").between(day0, F.date_add(day0, span - 1)) & F.col("value").isNotNull())
    weekday = F.avg("value").over(Window.partitionBy("metric", F.weekday("day")))  # a few days each
    level = F.avg("value").over(Window.partitionBy("metric"))
    points = near.select("metric", F.date_diff("day", day0).alias("t"), (F.col("value") - weekday + level).alias("y"))
    # Every day that leaves a week on both sides, with every length: some hundred shapes for each metric.
    shapes = F.explode(F.flatten(F.transform(F.sequence(F.lit(7), F.lit(span - 7)), lambda s: F.transform(
        F.array(*map(F.lit, ONSET_DAYS)), lambda n: F.struct(s.alias("start"), n.alias("days"))))))
    shaped = points.select("*", shapes.alias("shape"))
    x = F.least(F.greatest((F.col("t") - F.col("shape.start") + 1) / F.col("shape.days"), F.lit(0.0)), F.lit(1.0))
    fits = shaped.withColumn("x", x).groupBy("metric", "shape").agg(
        F.regr_r2("y", "x").alias("r2"), F.regr_intercept("y", "x").alias("before"), F.regr_slope("y", "x").alias("step"), F.count("*").alias("n"))
    fit = F.struct("r2", -F.col("shape.start"), "shape", "before", "step", "n")
    best = fits.where("r2 is not null").groupBy("metric").agg(F.max(F.when(F.col("shape.days") == 1, fit)).alias("sudden"), F.max(F.when(F.col("shape.days") > 1, fit)).alias("gradual"))
    chosen = F.when(1 - F.col("gradual.r2") < 0.9 * (1 - F.col("sudden.r2")), F.col("gradual")).otherwise(F.col("sudden"))
    found = daily.select("metric").distinct().join(best.select("metric", chosen.alias("f")), "metric", "left")
    real = F.col("f.r2") * (F.col("f.n") - 2) >= MIN_F * (1 - F.col("f.r2"))
    after = F.col("f.before") + F.col("f.step")
    return found.select(
        "metric", F.when(real, F.date_add(day0, F.col("f.shape.start"))).alias("onset"),
        F.when(real, F.when(F.col("f.shape.days") == 1, "sudden").otherwise("gradual")).alias("pace"), F.when(real, F.col("f.shape.days")).alias("days"),
        F.when(real, F.col("f.before")).alias("level_before"), F.when(real, after).alias("level_after"), F.when(real, F.try_divide(F.col("f.step"), F.col("f.before"))).alias("change"),
    )


def attribution_faults(events: DataFrame, cutover) -> DataFrame:
    """How often each tracking fault occurs in sessions without a known source
    and in the others, before and after ``cutover``."""
    name, ts = F.col("event_name"), F.col("ts")
    view = name == "page_view"
    no_text = F.trim(F.coalesce("page_referrer", F.lit(""))) == ""
    first_view = F.min(F.when(view, ts))
    sessions = events.groupBy("session_id").agg(
        F.when(F.min("ts") < F.lit(cutover).cast("timestamp"), "before").otherwise("after").alias("period"),
        F.max((F.col("source") == "(not set)") | (F.col("medium") == "(not set)")).alias("_lost"),
        (~F.max(name == "session_start")).alias("no_session_start"),
        (~F.max(view)).alias("no_page_view"),
        F.coalesce(F.min(F.when(~name.isin("page_view", "session_start"), ts)) < first_view, F.lit(False)).alias("event_before_page_view"),
        F.coalesce(F.min(F.when(view, no_text)), F.lit(False)).alias("no_referrer"),
        (F.count("geography") == 0).alias("no_region"),
    )
    faults = ["no_session_start", "no_page_view", "event_before_page_view", "no_referrer", "no_region"]
    lost = F.col("_lost")
    periods = sessions.groupBy("period").agg(
        F.count_if(lost).alias("_lost_all"), F.count_if(~lost).alias("_known_all"),
        *[F.struct(F.lit(f).alias("fault"), F.count_if(lost & F.col(f)).alias("unattributed"), F.count_if(~lost & F.col(f)).alias("attributed")).alias(f) for f in faults],
    )
    rows = periods.select("period", "_lost_all", "_known_all", F.explode(F.array(*faults)).alias("f")).select("*", "f.*")
    rows = rows.withColumn("share_unattributed", F.try_divide("unattributed", "_lost_all")).withColumn("share_attributed", F.try_divide("attributed", "_known_all"))
    return rows.select(
        "period", "fault", "unattributed", "attributed", "share_unattributed", "share_attributed",
        F.try_divide("share_unattributed", "share_attributed").alias("ratio"),
    )
