"""DuckDB statements of the funnel queries, used to test them."""

from tarmac.plans.experiments_sql import _ASSIGNED

_ATTRIBUTED = r"""
sb AS (SELECT brand, CAST(sum(deal_value) AS DECIMAL(28, 2)) AS v FROM signed_contracts GROUP BY 1),
lb AS (SELECT lead_id, unnest(sal_brands) AS b, generate_subscripts(sal_brands, 1) AS pos FROM leads),
pick AS (
  SELECT lb.lead_id, arg_min(lb.b, lb.pos) FILTER (WHERE sb.brand IS NOT NULL) AS signed_b,
         arg_min(lb.b, lb.pos) AS first_b
  FROM lb LEFT JOIN sb ON sb.brand = lb.b WHERE lb.b IS NOT NULL GROUP BY 1
),
pa AS (
  SELECT l.lead_id, l.created_at, l.channel, l.product, l.region, l.country,
         coalesce(p.signed_b, p.first_b) AS brand,
         l.mql_at IS NOT NULL AS is_mql,
         coalesce(len(l.sal_brands) > 0, false) AS is_sal,
         p.signed_b IS NOT NULL AS is_signed,
         s.v AS signed_value
  FROM leads l LEFT JOIN pick p USING (lead_id) LEFT JOIN sb s ON s.brand = p.signed_b
)
"""

PRIORITY_ATTRIBUTION = "WITH " + _ATTRIBUTED + "SELECT * FROM pa"

_DIMS = r"""
dims AS (
  SELECT 'all' AS dim, CAST(NULL AS VARCHAR) AS dim_value, * FROM pa
  UNION ALL SELECT 'channel', channel, * FROM pa
  UNION ALL SELECT 'product', product, * FROM pa
  UNION ALL SELECT 'region', region, * FROM pa
)
"""

FUNNEL_CONVERSION = "WITH " + _ATTRIBUTED + "," + _DIMS + r"""
SELECT dim, dim_value, count(*) AS leads, count(*) FILTER (WHERE is_mql) AS mqls,
       count(*) FILTER (WHERE is_sal) AS sals, count(*) FILTER (WHERE is_signed) AS signed,
       CASE WHEN count(*) <> 0 THEN count(*) FILTER (WHERE is_mql) / count(*) END AS mql_rate,
       CASE WHEN count(*) FILTER (WHERE is_mql) <> 0 THEN count(*) FILTER (WHERE is_sal) / count(*) FILTER (WHERE is_mql) END AS sal_rate,
       CASE WHEN count(*) FILTER (WHERE is_sal) <> 0 THEN count(*) FILTER (WHERE is_signed) / count(*) FILTER (WHERE is_sal) END AS signed_rate,
       CAST(coalesce(sum(signed_value), 0) AS DECIMAL(28, 2)) AS total_value,
       CASE WHEN count(*) FILTER (WHERE is_signed) <> 0
            THEN CAST(coalesce(sum(signed_value), 0) AS DOUBLE) / count(*) FILTER (WHERE is_signed) END AS mean_value
FROM dims GROUP BY 1, 2
"""

UNIT_ECONOMICS = "WITH " + _ATTRIBUTED + "," + _DIMS + r""",
spend_dims AS (
  SELECT 'all' AS dim, CAST(NULL AS VARCHAR) AS dim_value, cost FROM ad_stats
  UNION ALL SELECT 'channel', channel, cost FROM ad_stats
  UNION ALL SELECT 'product', product, cost FROM ad_stats
  UNION ALL SELECT 'region', region, cost FROM ad_stats
),
s AS (SELECT dim, dim_value, sum(cost) AS spend FROM spend_dims GROUP BY 1, 2),
l AS (SELECT dim, dim_value, count(*) AS leads, count(*) FILTER (WHERE is_signed) AS signed,
             sum(CAST(signed_value AS DOUBLE)) AS value FROM dims GROUP BY 1, 2),
j AS (
  SELECT coalesce(s.dim, l.dim) AS dim, CASE WHEN s.dim IS NOT NULL THEN s.dim_value ELSE l.dim_value END AS dim_value,
         coalesce(s.spend, 0) AS spend, coalesce(l.leads, 0) AS leads, coalesce(l.signed, 0) AS signed,
         coalesce(l.value, 0) AS value
  FROM s FULL OUTER JOIN l ON s.dim = l.dim AND s.dim_value IS NOT DISTINCT FROM l.dim_value
),
t AS (SELECT (SELECT spend FROM s WHERE dim = 'all') AS ts, (SELECT value FROM l WHERE dim = 'all') AS tv)
SELECT dim, dim_value, spend, leads, signed, value,
       CASE WHEN spend <> 0 THEN value / spend END AS roas,
       CASE WHEN leads <> 0 THEN spend / leads END AS cost_per_lead,
       CASE WHEN signed <> 0 THEN spend / signed END AS cost_per_signed,
       CASE WHEN ts <> 0 THEN spend / ts END AS spend_share,
       CASE WHEN tv <> 0 THEN value / tv END AS value_share
FROM j, t
"""

SEASONALITY = "WITH " + _ATTRIBUTED + r""",
m AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS leads,
             count(*) FILTER (WHERE is_mql) AS mqls, count(*) FILTER (WHERE is_signed) AS signed
      FROM pa GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m),
f AS (SELECT c.month, coalesce(m.leads, 0) AS leads, coalesce(m.mqls, 0) AS mqls, coalesce(m.signed, 0) AS signed
      FROM cal c LEFT JOIN m USING (month)),
y AS (SELECT year(month) AS yr, sum(leads) AS yl, sum(signed) AS ys FROM f GROUP BY 1)
SELECT f.month, f.leads, f.mqls, f.signed,
       CASE WHEN y.yl <> 0 THEN f.leads / y.yl END AS year_share,
       CASE WHEN p.leads <> 0 THEN f.leads / p.leads - 1 END AS mom_chg,
       CASE WHEN f.leads <> 0 THEN f.signed / f.leads END AS signed_rate,
       CASE WHEN y.yl <> 0 AND y.ys <> 0 AND f.leads <> 0 THEN (f.signed / f.leads) / (y.ys / y.yl) END AS rate_index
FROM f JOIN y ON y.yr = year(f.month)
LEFT JOIN f p ON p.month = CAST(f.month - INTERVAL 1 MONTH AS DATE)
"""

ATTRIBUTION_AUDIT = "WITH " + _ATTRIBUTED + r""",
fb AS (SELECT l.sal_brands, s.brand AS sbrand, s.v FROM leads l LEFT JOIN sb s ON s.brand = l.sal_brands[1])
SELECT (SELECT count(*) FILTER (WHERE len(list_distinct(sal_brands)) >= 2) FROM leads) AS multi_brand_leads,
       (SELECT count(DISTINCT brand) FROM signed_contracts) AS signed_brands,
       (SELECT count(*) FILTER (WHERE sbrand IS NOT NULL) FROM fb) AS signed_leads_first,
       (SELECT count(*) FILTER (WHERE is_signed) FROM pa) AS signed_leads_priority,
       (SELECT CAST(coalesce(sum(v), 0) AS DECIMAL(28, 2)) FROM fb) AS value_first,
       (SELECT CAST(coalesce(sum(signed_value), 0) AS DECIMAL(28, 2)) FROM pa) AS value_priority,
       (SELECT CAST(coalesce(sum(deal_value), 0) AS DECIMAL(28, 2)) FROM signed_contracts) AS value_by_brand
"""

CRM_FUNNEL = r"""
WITH a AS (
  SELECT site, count(*) AS n1,
         count(*) FILTER (WHERE lower(trim(status)) IN ('in_progress', 'won')) AS n2,
         count(*) FILTER (WHERE lower(trim(status)) = 'won') AS n3
  FROM leads GROUP BY 1
)
SELECT site, 1 AS stage, 'leads' AS stage_name, n1 AS count, n1 / n1 AS share FROM a
UNION ALL SELECT site, 2, 'in_progress_or_won', n2, n2 / n1 FROM a
UNION ALL SELECT site, 3, 'won', n3, n3 / n1 FROM a
"""

SOURCE_MIX = r"""
WITH l AS (
  SELECT site, lower(trim(status)) = 'won' AS won,
         CASE WHEN channel IN ('Paid Search', 'Cross-network', 'Paid Social', 'Display') THEN 'paid'
              WHEN channel IN ('Organic Search', 'Direct', 'Referral') THEN 'organic'
              WHEN channel = 'call' THEN 'call' ELSE 'other' END AS source
  FROM leads
),
sites AS (SELECT DISTINCT site FROM leads),
src AS (SELECT unnest(['paid', 'organic', 'call', 'other']) AS source),
c AS (
  SELECT s.site, x.source,
         (SELECT count(*) FROM l WHERE l.site = s.site AND l.source = x.source) AS leads,
         (SELECT count(*) FILTER (WHERE won) FROM l WHERE l.site = s.site AND l.source = x.source) AS won
  FROM sites s, src x
)
SELECT site, source, leads, CASE WHEN sum(leads) OVER w <> 0 THEN leads / sum(leads) OVER w END AS lead_share,
       won, CASE WHEN sum(won) OVER w <> 0 THEN won / sum(won) OVER w END AS won_share
FROM c WINDOW w AS (PARTITION BY site)
"""

CHANNEL_ROLLUP = r"""
WITH a AS (
  SELECT account_id, CASE WHEN channel = 'Cross-network' THEN 'Paid Search' ELSE channel END AS channel,
         CAST(sum(clicks) AS BIGINT) AS sessions, sum(conversions) AS conversions
  FROM ad_stats GROUP BY 1, 2
)
SELECT *, CAST(row_number() OVER (PARTITION BY account_id ORDER BY sessions DESC, channel) AS INTEGER) AS rank FROM a
"""

SALES_CYCLE = "WITH " + _ATTRIBUTED + "," + _DIMS + r""",
visit AS (SELECT v.lead_id, min(e.ts) AS ts FROM lead_visitors v JOIN web_events e USING (user_id) GROUP BY 1),
taken AS (
  SELECT lead_id, 'visit_to_lead' AS stage, epoch_us(l.created_at - v.ts) / 86400e6 AS days FROM leads l JOIN visit v USING (lead_id)
  UNION ALL SELECT lead_id, 'lead_to_mql', epoch_us(mql_at - created_at) / 86400e6 FROM leads
  UNION ALL SELECT lead_id, 'lead_to_signed', CAST(min(signed_on) - CAST(created_at AS DATE) AS DOUBLE)
    FROM pa JOIN signed_contracts USING (brand) WHERE signed_on >= CAST(created_at AS DATE) GROUP BY lead_id, created_at
)
SELECT dim, dim_value, stage, count(*) AS leads, quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days,
       avg(CAST(days <= 30 AS INTEGER)) AS share_30d
FROM dims JOIN taken USING (lead_id) WHERE days >= 0 GROUP BY 1, 2, 3
"""

CONVERSION_HISTORY = r"""
WITH ev AS (SELECT row_number() OVER () AS n, user_id, ts FROM web_events WHERE event_name = 'generate_lead'),
own AS (
  SELECT n, arg_min(lead_id, (abs(epoch_us(ts) - epoch_us(created_at)), created_at, lead_id)) AS lead_id
  FROM ev JOIN lead_visitors USING (user_id) JOIN leads USING (lead_id)
  WHERE abs(epoch_us(ts) - epoch_us(created_at)) <= 86400000000 GROUP BY 1
),
t AS (SELECT lead_id, count(*) AS c FROM own GROUP BY 1)
SELECT l.lead_id, site, created_at, channel, coalesce(c, 0) AS tracked,
       CASE WHEN v.lead_id IS NULL THEN 'no_visitor' WHEN c IS NULL THEN 'missing' WHEN c = 1 THEN 'counted' ELSE 'repeated' END AS status
FROM leads l LEFT JOIN lead_visitors v USING (lead_id) LEFT JOIN t USING (lead_id)
"""

MQL_EVENTS = "WITH " + _ASSIGNED + r""",
q AS (SELECT * FROM leads JOIN lead_visitors USING (lead_id) WHERE mql_at IS NOT NULL),
src AS (
  SELECT lead_id, source, medium FROM q JOIN web_events e USING (user_id) WHERE e.ts <= q.created_at
  QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY e.ts DESC, source, medium) = 1
),
x AS (
  SELECT lead_id, list(experiment_id || '=' || variant ORDER BY experiment_id || '=' || variant) AS l
  FROM q JOIN fa USING (user_id) WHERE assigned_at BETWEEN mql_at - INTERVAL 30 DAY AND mql_at GROUP BY 1
)
SELECT lead_id, user_id, 'mql_created' AS event_name, mql_at AS ts, product, source, medium, coalesce(l, []) AS experiments
FROM q LEFT JOIN src USING (lead_id) LEFT JOIN x USING (lead_id)
"""
