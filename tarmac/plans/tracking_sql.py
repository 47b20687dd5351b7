"""DuckDB statements of the tracking and advertising queries, used to test them."""

_HOST = r"lower(regexp_extract(page_location, '^[A-Za-z][A-Za-z0-9+.-]*://([^/:?#]+)', 1))"
_WEEK = "CAST(date_trunc('week', ts) AS DATE)"
_SECTION = (r"CASE WHEN regexp_extract(page_location, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*/([^/?]*)', 1) = '' "
            r"THEN '(root)' ELSE regexp_extract(page_location, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*/([^/?]*)', 1) END")
_NORM_KW = r"lower(trim(regexp_replace(keyword, '\s+', ' ', 'g')))"
_NORM_TERM = r"lower(trim(regexp_replace(search_term, '\s+', ' ', 'g')))"

DUPLICATE_EVENTS = r"""
WITH r AS (
  SELECT event_id, session_id, event_name, (list_filter(params, lambda p: p.key = 'form_id'))[1].value AS form_id, ts
  FROM web_events
)
SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY session_id, event_name, form_id ORDER BY ts, event_id))
                   <= 60000000, false) AS is_duplicate
FROM r
"""

ENGAGEMENT_METRICS = r"""
WITH e AS (
  SELECT DISTINCT """ + _HOST + " AS site, " + _WEEK + r""" AS week, session_id, event_name, e AS event, user_id FROM web_events e
),
s AS (
  SELECT site, week, session_id, bool_or(event_name = 'form_start') AS st, bool_or(event_name = 'form_submit') AS sb,
         bool_or(event_name = 'form_error') AS er,
         count(*) FILTER (WHERE event_name = 'page_view') = 1
           AND count(*) FILTER (WHERE event_name NOT IN ('page_view', 'session_start')) = 0 AS bounce
  FROM e GROUP BY 1, 2, 3
),
a AS (SELECT site, week, count(*) AS sessions, count(*) FILTER (WHERE st) AS starts, count(*) FILTER (WHERE sb) AS submits,
             count(*) FILTER (WHERE er) AS errors, count(*) FILTER (WHERE bounce) AS bounces FROM s GROUP BY 1, 2),
u AS (SELECT site, week, count(DISTINCT user_id) AS users,
             count(DISTINCT user_id) FILTER (WHERE event_name = 'generate_lead') AS lead_users FROM e GROUP BY 1, 2)
SELECT a.site, a.week, a.sessions, u.users,
       CASE WHEN u.users <> 0 THEN u.lead_users / u.users END AS lead_rate,
       CASE WHEN a.sessions <> 0 THEN a.starts / a.sessions END AS form_start_rate,
       CASE WHEN a.starts <> 0 THEN a.submits / a.starts END AS completion_rate,
       CASE WHEN a.starts <> 0 THEN a.errors / a.starts END AS error_rate,
       CASE WHEN a.sessions <> 0 THEN a.bounces / a.sessions END AS bounce_rate
FROM a JOIN u USING (site, week)
"""

RECONCILE_CONVERSIONS = r"""
WITH t AS (SELECT """ + _HOST + " AS site, " + _WEEK + r""" AS week, count(*) AS tracked
           FROM web_events WHERE event_name = 'generate_lead' GROUP BY 1, 2),
c AS (SELECT site, CAST(date_trunc('week', created_at) AS DATE) AS week, count(*) AS crm FROM leads GROUP BY 1, 2),
j AS (SELECT coalesce(t.site, c.site) AS site, coalesce(t.week, c.week) AS week,
             coalesce(t.tracked, 0) AS tracked, coalesce(c.crm, 0) AS crm
      FROM t FULL OUTER JOIN c ON t.site = c.site AND t.week = c.week)
SELECT site, week, tracked, crm, greatest(tracked - crm, 0) AS duplicates, greatest(crm - tracked, 0) AS missing,
       CASE WHEN crm <> 0 THEN abs(tracked - crm) / crm END AS gap_share,
       coalesce(CASE WHEN crm <> 0 THEN abs(tracked - crm) / crm END > 0.10, false) OR (crm = 0 AND tracked > 0) AS review
FROM j
"""

PRE_POST_COMPARE = r"""
WITH pv AS (
  SELECT """ + _SECTION + r""" AS section,
         CASE WHEN CAST(ts AS DATE) < DATE '2024-07-01' THEN 'before' ELSE 'after' END AS period,
         session_id, source = '(not set)' AS ns
  FROM web_events WHERE event_name = 'page_view'
),
s AS (SELECT section, period, session_id, bool_or(ns) AS ns FROM pv GROUP BY 1, 2, 3),
p AS (SELECT section, period, count(*) AS sessions, count(*) FILTER (WHERE ns) / count(*) AS not_set_share FROM s GROUP BY 1, 2),
b AS (SELECT * FROM p WHERE period = 'before'),
a AS (SELECT * FROM p WHERE period = 'after')
SELECT p.section, p.period, p.sessions, p.not_set_share,
       CASE WHEN b.sessions <> 0 AND a.sessions IS NOT NULL THEN a.sessions / b.sessions - 1 END AS sessions_chg,
       CASE WHEN b.section IS NOT NULL AND a.section IS NOT NULL THEN a.not_set_share - b.not_set_share END AS share_chg
FROM p LEFT JOIN b ON b.section = p.section LEFT JOIN a ON a.section = p.section
"""

_REQUIRED = [("form_start", "form_id"), ("form_submit", "form_id"), ("generate_lead", "form_id"),
             ("form_error", "form_id"), ("scroll", "percent_scrolled"), ("page_view", "page_title")]

EVENT_INTEGRITY = (
    "WITH s AS (SELECT session_id, bool_or(event_name = 'session_start') AS st, bool_or(event_name = 'page_view') AS pv,\n"
    "                  min(ts) FILTER (WHERE event_name = 'page_view') AS fpv FROM web_events GROUP BY 1)\n"
    + "\nUNION ALL\n".join(
        f"SELECT 'missing_param' AS \"check\", '{ev}' AS subject, count(*) FILTER (WHERE event_name = '{ev}' AND "
        f"len(list_filter(params, lambda p: p.key = '{key}' AND p.value IS NOT NULL AND p.value <> '')) = 0) AS count FROM web_events"
        for ev, key in _REQUIRED
    )
    + r"""
UNION ALL SELECT 'session_no_start', NULL, count(*) FILTER (WHERE NOT st) FROM s
UNION ALL SELECT 'session_no_page_view', NULL, count(*) FILTER (WHERE NOT pv) FROM s
UNION ALL SELECT 'before_first_page_view', NULL, count(*) FROM web_events e JOIN s USING (session_id) WHERE e.ts < s.fpv
"""
)

TRACKING_ALERTS = r"""
WITH r AS (SELECT """ + _HOST + r""" AS site, CAST(ts AS DATE) AS day, session_id, bool_or(source = '(not set)') AS ns
           FROM web_events GROUP BY 1, 2, 3),
d AS (SELECT site, day, count(*) AS s, count(*) FILTER (WHERE ns) AS n FROM r GROUP BY 1, 2),
b AS (SELECT min(CAST(ts AS DATE)) AS lo, max(CAST(ts AS DATE)) AS hi FROM web_events),
cal AS (SELECT x.site, CAST(unnest(generate_series(b.lo, b.hi, INTERVAL 1 DAY)) AS DATE) AS day
        FROM (SELECT DISTINCT site FROM r) x, b),
f AS (SELECT c.site, c.day, coalesce(d.s, 0) AS sessions, coalesce(d.n, 0) AS n FROM cal c LEFT JOIN d USING (site, day))
SELECT f.site, f.day, f.sessions, p.sessions AS prev_week_sessions,
       coalesce(CASE WHEN p.sessions <> 0 THEN f.sessions < 0.85 * p.sessions END, false) AS drop_alert,
       CASE WHEN f.sessions <> 0 THEN f.n / f.sessions END AS not_set_share,
       coalesce(CASE WHEN f.sessions <> 0 THEN f.n / f.sessions END > 0.05, false) AS not_set_alert
FROM f LEFT JOIN f p ON p.site = f.site AND p.day = CAST(f.day - 7 AS DATE)
"""

TAG_COVERAGE = r"""
WITH p AS (
  SELECT doc_id, url, lower(body) AS b FROM text_docs WHERE doc_kind = 'page'
),
f AS (
  SELECT doc_id, url,
         CAST(len(list_distinct(regexp_extract_all(b, 'gtm-[a-z0-9]+'))) AS INTEGER) AS containers,
         contains(b, 'gtag/js?id=g-') AS hardcoded,
         len(list_filter(regexp_extract_all(b, '(?s)<script\b[^>]*>(.*?)</script>', 1),
                         lambda s: contains(s, 'consent') AND contains(s, 'default'))) > 0 AS consent_default,
         len(list_filter(regexp_extract_all(b, '<meta\b[^>]*>'),
                         lambda m: regexp_matches(m, 'name\s*=\s*["'']?robots\b')
                          AND regexp_matches(m, 'content\s*=\s*["''][^"'']*noindex'))) > 0 AS noindex
  FROM p
)
SELECT *, CASE WHEN containers = 0 AND NOT hardcoded THEN 'no_container'
               WHEN containers > 1 THEN 'several_containers'
               WHEN containers >= 1 AND hardcoded THEN 'container_and_hardcoded'
               WHEN NOT consent_default THEN 'no_consent_default' ELSE 'ok' END AS issue
FROM f
"""

KEYWORD_ACTIONS = r"""
WITH w AS (
  SELECT account_id, campaign, ad_group, """ + _NORM_KW + " AS kw, " + _NORM_TERM + r""" AS term, clicks, cost, conversions
  FROM ad_stats WHERE stat_date >= (SELECT max(stat_date) FROM ad_stats) - 29
),
pause AS (
  SELECT account_id, campaign, ad_group, kw AS text, 'pause' AS action, CAST(sum(clicks) AS BIGINT) AS clicks,
         sum(cost) AS cost, sum(conversions) AS conversions
  FROM w GROUP BY 1, 2, 3, 4 HAVING sum(clicks) >= 20 AND sum(conversions) = 0 AND sum(cost) > 50
),
kws AS (SELECT DISTINCT account_id, campaign, ad_group, kw FROM w),
addx AS (
  SELECT account_id, campaign, ad_group, term AS text, 'add_exact' AS action, CAST(sum(clicks) AS BIGINT) AS clicks,
         sum(cost) AS cost, sum(conversions) AS conversions
  FROM w GROUP BY 1, 2, 3, 4 HAVING sum(conversions) >= 2
),
addx2 AS (SELECT * FROM addx a WHERE NOT EXISTS (
  SELECT 1 FROM kws k WHERE k.account_id = a.account_id AND k.campaign = a.campaign AND k.ad_group = a.ad_group AND k.kw = a.text)),
neg AS (
  SELECT account_id, campaign, CAST(NULL AS VARCHAR) AS ad_group, term AS text, 'negative' AS action,
         CAST(sum(clicks) AS BIGINT) AS clicks, sum(cost) AS cost, sum(conversions) AS conversions
  FROM w GROUP BY account_id, campaign, term HAVING sum(clicks) >= 10 AND sum(conversions) = 0 AND sum(cost) >= 20
),
neg2 AS (SELECT * FROM neg n WHERE NOT EXISTS (
  SELECT 1 FROM addx2 a WHERE a.account_id = n.account_id AND a.campaign = n.campaign AND a.text = n.text))
SELECT * FROM pause UNION ALL SELECT * FROM neg2 UNION ALL SELECT * FROM addx2
"""

KEYWORD_CONFLICTS = r"""
WITH p AS (SELECT DISTINCT account_id, """ + _NORM_KW + r""" AS keyword, ad_group FROM ad_stats)
SELECT account_id, keyword, count(*) AS ad_groups, list_sort(list(ad_group)) AS groups
FROM p GROUP BY 1, 2 HAVING count(*) > 1
"""

BID_ADJUSTMENTS = r"""
WITH seg AS (
  SELECT account_id, 'hour' AS dim, CAST(hour AS VARCHAR) AS value, clicks, conversions FROM ad_stats
  UNION ALL SELECT account_id, 'device', device, clicks, conversions FROM ad_stats
),
s AS (SELECT account_id, dim, value, CAST(sum(clicks) AS BIGINT) AS clicks, sum(conversions) AS conversions FROM seg GROUP BY 1, 2, 3),
a AS (
  SELECT *, CASE WHEN sum(clicks) OVER w <> 0 THEN sum(conversions) OVER w / sum(clicks) OVER w END AS acct,
         CASE WHEN clicks <> 0 THEN conversions / clicks END AS seg_rate
  FROM s WINDOW w AS (PARTITION BY account_id, dim)
)
SELECT account_id, dim, value, clicks, conversions, seg_rate,
       CASE WHEN clicks < 100 OR acct IS NULL OR acct = 0 OR seg_rate IS NULL THEN 1.0
            ELSE CAST(round_even(CAST(least(greatest(seg_rate / acct, 0.5), 1.5) AS DECIMAL(38, 12)), 2) AS DOUBLE) END AS modifier
FROM a
"""

SCORE_ALERTS = r"""
WITH r AS (
  SELECT account_id, campaign, ad_group, """ + _NORM_KW + r""" AS keyword, CAST(date_trunc('week', stat_date) AS DATE) AS week,
         stat_date, stat_id, quality_score
  FROM ad_stats WHERE quality_score IS NOT NULL
),
w AS (SELECT account_id, campaign, ad_group, keyword, week, arg_max(quality_score, (stat_date, stat_id)) AS score
      FROM r GROUP BY 1, 2, 3, 4, 5),
l AS (SELECT *, lag(score) OVER (PARTITION BY account_id, campaign, ad_group, keyword ORDER BY week) AS prev_score FROM w)
SELECT account_id, campaign, ad_group, keyword, week, score, prev_score, score <= 4 AS low, score < prev_score AS falling FROM l
"""

BUDGET_PACING = r"""
WITH a AS (SELECT max(stat_date) AS d FROM ad_stats),
r AS (SELECT account_id, campaign, sum(cost) AS mtd_spend, max(daily_budget) AS db
      FROM ad_stats, a WHERE stat_date >= date_trunc('month', a.d) AND stat_date <= a.d GROUP BY 1, 2)
SELECT account_id, campaign, mtd_spend, db * day(a.d) AS budget_to_date, db * day(last_day(a.d)) AS monthly_budget,
       CASE WHEN db * day(a.d) <> 0 THEN mtd_spend / (db * day(a.d)) END AS pace,
       CASE WHEN db * day(a.d) <> 0 THEN mtd_spend / (db * day(a.d)) END > 1 AS "over"
FROM r, a
"""

OFFLINE_CONVERSIONS = r"""
WITH x AS (SELECT ts, unnest(params) AS p FROM web_events),
c AS (SELECT p.value AS gclid, min(ts) AS click_ts, count(*) AS events FROM x
      WHERE p.key = 'gclid' AND p.value IS NOT NULL AND p.value <> '' GROUP BY 1)
SELECT l.lead_id, l.gclid, l.created_at, c.events IS NOT NULL AS matched, c.click_ts, c.events
FROM leads l LEFT JOIN c ON c.gclid = l.gclid WHERE l.gclid IS NOT NULL
"""

AUDIENCE_LIST = r"""
SELECT DISTINCT sha256(e) AS email_sha256 FROM (
  SELECT lower(regexp_replace(email, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS e FROM leads
) WHERE e IS NOT NULL AND e <> ''
"""

TOUCH_ATTRIBUTION = r"""
WITH r AS (
  SELECT DISTINCT user_id, ts, event_id, event_name,
         CASE WHEN medium = 'cpc' THEN 'paid' WHEN medium = 'organic' THEN 'organic' WHEN medium = 'email' THEN 'email'
              WHEN medium = 'referral' THEN 'referral' WHEN source = '(direct)' OR medium = '(none)' THEN 'direct'
              ELSE 'other' END AS channel
  FROM web_events WHERE event_name IN ('session_start', 'generate_lead')
),
n AS (SELECT *, coalesce(sum(CASE WHEN event_name = 'generate_lead' THEN 1 ELSE 0 END)
                         OVER (PARTITION BY user_id ORDER BY ts, event_name DESC, event_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS path FROM r),
t AS (SELECT * FROM n WHERE event_name = 'session_start'),
c AS (SELECT DISTINCT user_id, path FROM n WHERE event_name = 'generate_lead'),
p AS (SELECT t.user_id, t.path, arg_min(channel, (ts, event_id)) AS f, arg_max(channel, (ts, -event_id)) AS l,
             list_distinct(list(channel)) AS chans
      FROM t JOIN c USING (user_id, path) GROUP BY 1, 2),
cr AS (SELECT f AS channel, 'first' AS kind FROM p UNION ALL SELECT l, 'last' FROM p
       UNION ALL SELECT unnest(list_filter(chans, lambda x: x <> l)), 'assist' FROM p)
SELECT channel, count(*) FILTER (WHERE kind = 'first') AS first_touch, count(*) FILTER (WHERE kind = 'last') AS last_touch,
       count(*) FILTER (WHERE kind = 'assist') AS assisted
FROM cr GROUP BY 1
"""

CALL_MATCHING = r"""
WITH calls AS (SELECT lead_id, site, created_at FROM leads WHERE channel = 'call'),
clicks AS (SELECT """ + _HOST + r""" AS site, ts, event_id FROM web_events WHERE event_name = 'phone_click'),
m AS (
  SELECT c.lead_id, arg_max({'id': k.event_id, 'ts': k.ts}, (k.ts, -k.event_id)) AS best
  FROM calls c JOIN clicks k ON k.site = c.site AND k.ts <= c.created_at AND k.ts >= c.created_at - INTERVAL 30 MINUTE
  GROUP BY 1
)
SELECT c.lead_id, c.site, c.created_at, m.best.id AS click_event_id, m.best.ts AS click_ts,
       CAST(floor((epoch_us(c.created_at) - epoch_us(m.best.ts)) / 1000000) AS BIGINT) AS gap_seconds
FROM calls c LEFT JOIN m USING (lead_id)
"""

ASSET_REVIEW = r"""
WITH w AS (
  SELECT account_id, campaign, ad_group, """ + _NORM_KW + " AS asset, " + _NORM_TERM + r""" AS term,
         product, region, stat_date, stat_id, quality_score, impressions, clicks, conversions
  FROM ad_stats
),
a AS (
  SELECT account_id, campaign, ad_group, asset, sum(impressions) AS impressions, sum(clicks) AS clicks,
         sum(conversions) AS conversions,
         arg_max(quality_score, {'d': stat_date, 'i': stat_id}) FILTER (WHERE quality_score IS NOT NULL) AS quality_score,
         arg_max(product, {'d': stat_date, 'i': stat_id}) AS product,
         arg_max(region, {'d': stat_date, 'i': stat_id}) AS region
  FROM w GROUP BY 1, 2, 3, 4
),
r AS (
  SELECT *, CASE WHEN impressions <> 0 THEN clicks / impressions END AS ctr,
         CASE WHEN sum(impressions) OVER g <> 0 THEN sum(clicks) OVER g / sum(impressions) OVER g END AS group_ctr
  FROM a WINDOW g AS (PARTITION BY account_id, campaign, ad_group)
),
low AS (
  SELECT *, 'low' AS rating FROM r
  WHERE impressions >= 100 AND (ctr < group_ctr * 0.5 OR quality_score <= 4)
),
t AS (
  SELECT account_id, campaign, ad_group, term, sum(conversions) AS c, sum(clicks) AS k FROM w GROUP BY 1, 2, 3, 4
),
best AS (
  SELECT account_id, campaign, ad_group, arg_max(term, {'c': c, 'k': k, 't': term}) AS best_term FROM t GROUP BY 1, 2, 3
),
j AS (
  SELECT l.*, array_to_string(list_transform(string_split(lower(b.best_term), ' '),
                                             lambda x: upper(x[1]) || x[2:]), ' ') AS headline
  FROM low l LEFT JOIN best b USING (account_id, campaign, ad_group)
),
d AS (SELECT *, concat_ws(' ', product, 'for', region, '-', headline) AS description FROM j)
SELECT account_id, campaign, ad_group, asset, impressions, clicks, conversions, ctr, group_ctr, quality_score, rating,
       headline, length(headline) AS headline_chars, length(headline) > 30 AS headline_over_limit,
       description, length(description) AS description_chars, length(description) > 90 AS description_over_limit
FROM d
"""

ATTRIBUTION_FAULTS = r"""
WITH v AS (SELECT session_id, min(ts) AS first_view FROM web_events WHERE event_name = 'page_view' GROUP BY 1),
s AS (
  SELECT session_id, CASE WHEN min(ts) < TIMESTAMP '2024-07-01' THEN 'before' ELSE 'after' END AS period,
         bool_or(source = '(not set)' OR medium = '(not set)') AS lost,
         [NOT bool_or(event_name = 'session_start'), NOT bool_or(event_name = 'page_view'),
          coalesce(bool_or(event_name NOT IN ('page_view', 'session_start') AND ts < first_view), false),
          bool_or(event_name = 'page_view') AND NOT bool_or(event_name = 'page_view' AND trim(coalesce(page_referrer, '')) <> ''),
          NOT bool_or(geography IS NOT NULL)] AS f
  FROM web_events LEFT JOIN v USING (session_id) GROUP BY 1
),
r AS (
  SELECT period, lost, unnest(f) AS hit,
         unnest(['no_session_start', 'no_page_view', 'event_before_page_view', 'no_referrer', 'no_region']) AS fault FROM s
),
c AS (
  SELECT period, fault, count(*) FILTER (WHERE lost AND hit) AS unattributed, count(*) FILTER (WHERE NOT lost AND hit) AS attributed,
         nullif(count(*) FILTER (WHERE lost), 0) AS n_lost, nullif(count(*) FILTER (WHERE NOT lost), 0) AS n_known
  FROM r GROUP BY 1, 2
)
SELECT period, fault, unattributed, attributed, unattributed / n_lost AS share_unattributed, attributed / n_known AS share_attributed,
       (unattributed / n_lost) / nullif(attributed / n_known, 0) AS ratio
FROM c
"""

AD_CHANGE_PLAN = (
    "WITH act AS (" + KEYWORD_ACTIONS + "), con AS (" + KEYWORD_CONFLICTS + "), bid AS (" + BID_ADJUSTMENTS
    + "), pace AS (" + BUDGET_PACING + "), score AS (" + SCORE_ALERTS + r""")
SELECT account_id, action AS kind, campaign, ad_group, text AS target, CAST(cost AS DOUBLE) AS value FROM act
UNION ALL SELECT account_id, 'conflict', NULL, NULL, keyword, ad_groups FROM con
UNION ALL SELECT account_id, 'bid_' || dim, NULL, NULL, value, modifier FROM bid WHERE modifier <> 1
UNION ALL SELECT account_id, 'over_budget', campaign, NULL, campaign, pace FROM pace WHERE over
UNION ALL
SELECT account_id, 'quality_score', campaign, ad_group, keyword, score FROM (
  SELECT * FROM score QUALIFY row_number() OVER (PARTITION BY account_id, campaign, ad_group, keyword ORDER BY week DESC) = 1
) s WHERE (low OR falling) AND NOT EXISTS (
  SELECT 1 FROM act a WHERE a.action = 'pause' AND a.account_id = s.account_id AND a.campaign = s.campaign AND a.ad_group = s.ad_group AND a.text = s.keyword)
"""
)
