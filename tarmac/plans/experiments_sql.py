"""DuckDB statements of the experiment queries, used to test them."""


def _upper(x: str) -> str:
    """P(Z > |x|) with the same Abramowitz-Stegun polynomial the jobs use."""
    t = f"(1.0 / (1.0 + 0.2316419 * abs({x})))"
    poly = (f"({t} * (0.319381530 + {t} * (-0.356563782 + {t} * (1.781477937 + {t} * "
            f"(-1.821255978 + {t} * 1.330274429)))))")
    return f"(0.3989422804014327 * exp(-abs({x}) * abs({x}) / 2.0) * {poly})"


def _p2(z: str) -> str:
    return f"(2.0 * {_upper(z)})"


_ASSIGNED = r"""
fa AS (
  SELECT experiment_id, user_id, arg_min(variant, (ts, variant)) AS variant, min(ts) AS assigned_at,
         count(DISTINCT variant) > 1 AS saw_both, count(DISTINCT e) AS events,
         arg_min(device, (ts, device)) AS device
  FROM web_events e WHERE experiment_id IS NOT NULL AND variant IS NOT NULL GROUP BY 1, 2
),
cw AS (
  SELECT fa.*,
         (SELECT min(e.ts) FROM web_events e
           WHERE e.user_id = fa.user_id AND e.event_name = 'generate_lead'
             AND e.ts >= fa.assigned_at AND e.ts <= fa.assigned_at + INTERVAL 30 DAY) AS converted_at
  FROM fa
),
units AS (SELECT *, converted_at IS NOT NULL AS converted FROM cw WHERE NOT saw_both)
"""

FIRST_ASSIGNMENT = "WITH " + _ASSIGNED + """
SELECT experiment_id, user_id, variant, assigned_at, saw_both, events FROM fa
"""

CONVERSION_WINDOW = "WITH " + _ASSIGNED + """
SELECT experiment_id, user_id, variant, assigned_at, converted_at IS NOT NULL AS converted, converted_at,
       assigned_at + INTERVAL 30 DAY <= (SELECT max(ts) FROM web_events) AS final
FROM cw
"""

_STATS = """
  count(*) FILTER (WHERE variant = 'A') AS n_a, count(*) FILTER (WHERE variant = 'B') AS n_b,
  count(*) FILTER (WHERE variant = 'A' AND converted) AS conv_a,
  count(*) FILTER (WHERE variant = 'B' AND converted) AS conv_b
"""

_Z = ("CASE WHEN n_a > 0 AND n_b > 0 AND sqrt(pp * (1 - pp) * (1.0 / n_a + 1.0 / n_b)) > 0 "
      "THEN (conv_b / n_b - conv_a / n_a) / sqrt(pp * (1 - pp) * (1.0 / n_a + 1.0 / n_b)) END")

LIFT_TEST = "WITH " + _ASSIGNED + r""",
seg AS (SELECT experiment_id, 'all' AS segment, variant, converted FROM units
        UNION ALL SELECT experiment_id, 'device:' || device, variant, converted FROM units),
s AS (SELECT experiment_id, segment, """ + _STATS + r""" FROM seg GROUP BY 1, 2),
r AS (
  SELECT *, CASE WHEN n_a > 0 THEN conv_a / n_a END AS rate_a, CASE WHEN n_b > 0 THEN conv_b / n_b END AS rate_b,
         (conv_a + conv_b) / (n_a + n_b) AS pp FROM s
),
z AS (
  SELECT *, rate_b - rate_a AS abs_lift, """ + _Z + r""" AS z,
         sqrt(rate_a * (1 - rate_a) / n_a + rate_b * (1 - rate_b) / n_b) AS se_u FROM r
)
SELECT experiment_id, segment, n_a, n_b, conv_a, conv_b, rate_a, rate_b, abs_lift,
       CASE WHEN rate_a <> 0 THEN abs_lift / rate_a END AS rel_lift, z,
       CASE WHEN z IS NOT NULL THEN """ + _p2("z") + r""" END AS p_value,
       CASE WHEN n_a > 0 AND n_b > 0 AND se_u > 0 THEN abs_lift - 1.959964 * se_u END AS ci_low,
       CASE WHEN n_a > 0 AND n_b > 0 AND se_u > 0 THEN abs_lift + 1.959964 * se_u END AS ci_high
FROM z
"""

MQL_LIFT = LIFT_TEST[:LIFT_TEST.index("seg AS (")] + r"""
firsts AS (
  SELECT experiment_id, user_id, source, web_events.device, geography FROM web_events JOIN fa USING (experiment_id, user_id)
  WHERE web_events.variant IS NOT NULL AND ts = assigned_at
),
own AS (
  SELECT experiment_id, user_id, min(source) AS source, min(device) AS device, min(geography) AS geography FROM firsts GROUP BY 1, 2
),
closed AS (
  SELECT fa.experiment_id, fa.user_id, fa.variant, own.source, own.device AS own_device, own.geography,
         EXISTS (SELECT 1 FROM leads l JOIN lead_visitors v USING (lead_id) WHERE v.user_id = fa.user_id
                 AND l.mql_at >= fa.assigned_at AND l.mql_at <= fa.assigned_at + INTERVAL 30 DAY) AS converted,
         EXISTS (SELECT 1 FROM web_events w WHERE w.user_id = fa.user_id AND w.ts < fa.assigned_at) AS seen
  FROM fa JOIN own USING (experiment_id, user_id)
  WHERE NOT saw_both AND assigned_at + INTERVAL 30 DAY <= (SELECT max(ts) FROM web_events)
),
seg AS (
  SELECT experiment_id, unnest(['all', 'source:' || source, 'device:' || own_device, 'geography:' || geography,
                                CASE WHEN seen THEN 'visitor:returning' ELSE 'visitor:new' END]) AS segment, variant, converted
  FROM closed
),
s AS (SELECT experiment_id, segment, """ + _STATS + r""" FROM seg WHERE segment IS NOT NULL GROUP BY 1, 2),
""" + LIFT_TEST[LIFT_TEST.index("r AS ("):]

SRM_CHECK = "WITH " + _ASSIGNED + r""",
s AS (SELECT experiment_id, count(*) FILTER (WHERE variant = 'A') AS n_a, count(*) FILTER (WHERE variant = 'B') AS n_b,
             count(*) FILTER (WHERE saw_both) AS both_n, count(*) AS all_n FROM fa GROUP BY 1),
c AS (SELECT *, (n_a + n_b) / 2 AS e FROM s),
x AS (SELECT *, CASE WHEN e > 0 THEN ((n_a - e) ^ 2 + (n_b - e) ^ 2) / e END AS chi2 FROM c)
SELECT experiment_id, n_a, n_b, chi2, """ + _p2("sqrt(chi2)") + r""" AS p_value,
       CASE WHEN n_a + n_b > 0 THEN abs(n_a - n_b) / (n_a + n_b) END AS imbalance,
       CASE WHEN n_a + n_b > 0 THEN abs(n_a - n_b) / (n_a + n_b) END > 0.05 AS imbalanced,
       both_n / all_n AS both_share
FROM x
"""

_HOST = r"lower(regexp_extract(page_location, '^[A-Za-z][A-Za-z0-9+.-]*://([^/:?#]+)', 1))"

SAMPLE_PLAN = r"""
WITH a AS (SELECT CAST(max(ts) AS DATE) AS d FROM web_events),
b AS (
  SELECT """ + _HOST + r""" AS site, user_id,
         max(event_name = 'page_view') AS v, max(event_name = 'generate_lead') AS c
  FROM web_events, a
  WHERE CAST(ts AS DATE) BETWEEN a.d - 28 AND a.d - 1 AND event_name IN ('page_view', 'generate_lead')
  GROUP BY 1, 2
),
s AS (SELECT site, count(*) FILTER (WHERE v) AS visitors, count(*) FILTER (WHERE v AND c) AS converters
      FROM b GROUP BY 1 HAVING count(*) FILTER (WHERE v) > 0),
p AS (SELECT *, converters / visitors AS p1, converters / visitors * 1.15 AS p2 FROM s),
n AS (
  SELECT *, CASE WHEN p1 > 0 AND p1 < 1 THEN CAST(ceil(
           (1.959964 * sqrt(2 * ((p1 + p2) / 2) * (1 - (p1 + p2) / 2)) + 0.841621 * sqrt(p1 * (1 - p1) + p2 * (1 - p2))) ^ 2
           / (p2 - p1) ^ 2) AS BIGINT) END AS n_per_arm
  FROM p
)
SELECT site, visitors, converters, p1, n_per_arm,
       CASE WHEN n_per_arm IS NOT NULL THEN CAST(greatest(2, ceil(2 * n_per_arm / (visitors / 4))) AS INTEGER) END AS weeks,
       CASE WHEN n_per_arm IS NOT NULL THEN greatest(2, ceil(2 * n_per_arm / (visitors / 4))) > 6 END AS too_long
FROM n
"""

_STEP_NAMES = ["page_view", "click", "form_start", "form_submit", "generate_lead", "purchase"]


def _funnel_sql() -> str:
    parts = ["WITH " + _ASSIGNED + ",", "t0 AS (SELECT experiment_id, user_id, variant, assigned_at AS s0 FROM fa WHERE NOT saw_both),"]
    for i, name in enumerate(_STEP_NAMES, start=1):
        parts.append(
            f"t{i} AS (SELECT p.*, (SELECT min(e.ts) FROM web_events e WHERE e.user_id = p.user_id "
            f"AND e.event_name = '{name}' AND e.ts >= p.s{i - 1}) AS s{i} FROM t{i - 1} p),"
        )
    counts = ", ".join(f"count(s{i}) AS u{i}" for i in range(1, 7))
    parts.append(f"c AS (SELECT experiment_id, variant, count(*) AS u0, {counts} FROM t6 GROUP BY 1, 2),")
    rows = " UNION ALL ".join(
        f"SELECT experiment_id, variant, {i} AS step, '{n}' AS event_name, u{i} AS users, "
        f"CASE WHEN u{i - 1} <> 0 THEN u{i} / u{i - 1} END AS step_rate FROM c"
        for i, n in enumerate(_STEP_NAMES, start=1)
    )
    parts.append(f"l AS ({rows}),")
    parts.append(r"""
g AS (SELECT experiment_id, step, abs(max(step_rate) FILTER (WHERE variant = 'A') - max(step_rate) FILTER (WHERE variant = 'B')) AS gap
      FROM l WHERE step >= 2 GROUP BY 1, 2),
b AS (SELECT experiment_id, arg_min(step, (-gap, step)) AS best FROM g WHERE gap IS NOT NULL GROUP BY 1)
SELECT l.experiment_id, l.variant, CAST(l.step AS INTEGER) AS step, l.event_name, l.users, l.step_rate,
       coalesce(l.step = b.best, false) AS largest_gap
FROM l LEFT JOIN b USING (experiment_id)
""")
    return "\n".join(parts)


FUNNEL_DELTA = _funnel_sql()


def _lift(na: str, nb: str, ca: str, cb: str) -> str:
    na, nb, ca, cb = (f"coalesce({x}, 0)" for x in (na, nb, ca, cb))
    return (f"CASE WHEN {na} > 0 AND {nb} > 0 AND {ca} / {na} <> 0 "
            f"THEN ({cb} / {nb}) / ({ca} / {na}) - 1 END")


NOVELTY_CHECK = "WITH " + _ASSIGNED + r""",
st AS (SELECT experiment_id, min(assigned_at) AS s FROM units GROUP BY 1),
d AS (SELECT u.experiment_id, CAST(floor((epoch_us(u.assigned_at) - epoch_us(st.s)) / 86400000000) AS INTEGER) AS day,
             u.variant, u.converted FROM units u JOIN st USING (experiment_id)),
daily AS (SELECT experiment_id, day, variant, count(*) AS users, count(*) FILTER (WHERE converted) AS conv FROM d GROUP BY 1, 2, 3),
arms AS (
  SELECT experiment_id,
         sum(users) FILTER (WHERE day <= 6 AND variant = 'A') AS wua, sum(users) FILTER (WHERE day <= 6 AND variant = 'B') AS wub,
         sum(conv) FILTER (WHERE day <= 6 AND variant = 'A') AS wca, sum(conv) FILTER (WHERE day <= 6 AND variant = 'B') AS wcb,
         sum(users) FILTER (WHERE day > 6 AND variant = 'A') AS aua, sum(users) FILTER (WHERE day > 6 AND variant = 'B') AS aub,
         sum(conv) FILTER (WHERE day > 6 AND variant = 'A') AS aca, sum(conv) FILTER (WHERE day > 6 AND variant = 'B') AS acb
  FROM daily GROUP BY 1
),
f AS (SELECT experiment_id, """ + _lift("wua", "wub", "wca", "wcb") + " AS lift_week1, " + _lift("aua", "aub", "aca", "acb") + r""" AS lift_after FROM arms)
SELECT daily.experiment_id, day, variant, users, conv, lift_week1, lift_after,
       coalesce(lift_week1 - lift_after > 0.5, false) AS novelty
FROM daily LEFT JOIN f USING (experiment_id)
"""

INTERIM_LOOKS = "WITH " + _ASSIGNED + r""",
daily AS (SELECT experiment_id, CAST(assigned_at AS DATE) AS d, """ + _STATS + r""" FROM units GROUP BY 1, 2),
cum AS (SELECT experiment_id, d, sum(n_a) OVER w AS n_a, sum(n_b) OVER w AS n_b, sum(conv_a) OVER w AS conv_a,
               sum(conv_b) OVER w AS conv_b
        FROM daily WINDOW w AS (PARTITION BY experiment_id ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
looks AS (SELECT unnest([0.5, 0.75, 1.0]) AS look),
f AS (
  SELECT c.experiment_id, l.look, arg_min({'d': c.d, 'n_a': c.n_a, 'n_b': c.n_b, 'conv_a': c.conv_a, 'conv_b': c.conv_b}, c.d) AS s
  FROM cum c, looks l WHERE c.n_a >= l.look * 2000 AND c.n_b >= l.look * 2000 GROUP BY 1, 2
),
r AS (SELECT experiment_id, look, s.d AS look_day, CAST(s.n_a AS BIGINT) AS n_a, CAST(s.n_b AS BIGINT) AS n_b,
             CAST(s.conv_a AS BIGINT) AS conv_a, CAST(s.conv_b AS BIGINT) AS conv_b,
             (s.conv_a + s.conv_b) / (s.n_a + s.n_b) AS pp FROM f),
z AS (SELECT *, """ + _Z + r""" AS z FROM r)
SELECT experiment_id, CAST(look AS DOUBLE) AS look, look_day, n_a, n_b, conv_a, conv_b,
       CASE WHEN z IS NOT NULL THEN """ + _p2("z") + r""" END AS p_value, 0.05 / 3 AS alpha,
       CASE WHEN z IS NOT NULL THEN """ + _p2("z") + r""" END < 0.05 / 3 AS significant
FROM z
"""
