"""DuckDB statements of the news and report-text queries, used to test them."""

from tarmac.plans.market_sql import _COUNTRY, _FX_DAILY, PERIOD_CHANGES, TRADE_INGEST

_MONTHS = "['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec']"
_SHORT = r"^(\d{1,2})\s+([A-Za-z]{3})$"
_URL = r"/(\d{4})/(\d{2})/(\d{2})/"
_BODY = r"(\d{2})\.(\d{2})\.(\d{4})"


def _ymd(y: str, m: str, d: str) -> str:
    return f"CAST(try_strptime({y} || '-' || lpad({m}, 2, '0') || '-' || lpad({d}, 2, '0'), '%Y-%m-%d') AS DATE)"


_DATED = r"""
items AS (SELECT *, trim(pub_date_text) AS t FROM text_docs WHERE doc_kind IN ('news', 'offer')),
parts AS (
  SELECT *,
    CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(t, '%Y-%m-%d') AS DATE) END AS f_iso,
    CASE WHEN regexp_full_match(t, '\d{2}\.\d{2}\.\d{4}') THEN CAST(try_strptime(t, '%d.%m.%Y') AS DATE) END AS f_dot,
    CASE WHEN regexp_matches(t, '""" + _SHORT + "') AND list_position(" + _MONTHS + ", lower(regexp_extract(t, '" + _SHORT + r"""', 2))) > 0
         THEN """ + _ymd("CAST(year(as_of) AS VARCHAR)", "CAST(list_position(" + _MONTHS + ", lower(regexp_extract(t, '" + _SHORT + "', 2))) AS VARCHAR)", "regexp_extract(t, '" + _SHORT + "', 1)") + r""" END AS f_named,
    CASE WHEN regexp_matches(url, '""" + _URL + "') THEN " + _ymd("regexp_extract(url, '" + _URL + "', 1)", "regexp_extract(url, '" + _URL + "', 2)", "regexp_extract(url, '" + _URL + "', 3)") + r""" END AS f_url,
    CASE WHEN regexp_matches(body, '""" + _BODY + "') THEN " + _ymd("regexp_extract(body, '" + _BODY + "', 3)", "regexp_extract(body, '" + _BODY + "', 2)", "regexp_extract(body, '" + _BODY + "', 1)") + r""" END AS f_text
  FROM items
),
dated AS (
  SELECT *, coalesce(f_iso, f_dot, f_named, f_url, f_text) AS pub_date,
         CASE WHEN coalesce(f_iso, f_dot, f_named) IS NOT NULL THEN 'field' WHEN f_url IS NOT NULL THEN 'url'
              WHEN f_text IS NOT NULL THEN 'text' END AS source
  FROM parts
),
recent AS (
  SELECT * FROM (
    SELECT *, concat_ws(' ', coalesce(title, ''), coalesce(body, ''), coalesce(url, '')) AS txt FROM dated
  ) WHERE CASE WHEN pub_date IS NOT NULL THEN (as_of - pub_date) BETWEEN 0 AND 14
               ELSE contains(txt, CAST(year(as_of) AS VARCHAR))
                    AND NOT (year(as_of) - 2 >= 2020
                             AND len(list_filter(range(2020, year(as_of) - 1), lambda y: contains(txt, CAST(y AS VARCHAR)))) > 0)
          END
)
"""

NEWS_DATING = "WITH " + _DATED + "SELECT doc_id, series, as_of, pub_date, source FROM dated"

NEWS_RECENT = "WITH " + _DATED + "SELECT doc_id, series, as_of, pub_date FROM recent"

NEWS_DOMAIN_FILTER = r"""
WITH i AS (
  SELECT doc_id, doc_kind, country, lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/:?#]+)', 1)) AS host
  FROM text_docs WHERE doc_kind IN ('news', 'offer') AND url IS NOT NULL
)
SELECT * FROM i
WHERE host <> '' AND (
  (doc_kind = 'news' AND NOT (host = 'spam.example.biz' OR host LIKE '%.spam.example.biz'))
  OR (doc_kind = 'offer' AND (country IS DISTINCT FROM 'KZ' OR host = 'example.kz' OR host LIKE '%.example.kz')))
"""

_KEY = r"substring(lower(trim(regexp_replace(title, '\s+', ' ', 'g'))), 1, 60)"

NEWS_TITLE_DEDUP = r"""
SELECT series, as_of, """ + _KEY + r""" AS title_key, min(doc_id) AS doc_id, count(*) - 1 AS duplicates
FROM text_docs WHERE doc_kind = 'news' AND title IS NOT NULL GROUP BY 1, 2, 3
"""

_SELECTION = _DATED + r""",
rn AS (SELECT * FROM recent WHERE doc_kind = 'news'),
reports AS (SELECT DISTINCT series, as_of FROM text_docs WHERE doc_kind = 'news'),
prev AS (SELECT series, as_of, lag(as_of) OVER (PARTITION BY series ORDER BY as_of) AS prev_as_of FROM reports),
seen AS (SELECT DISTINCT series, as_of AS prev_as_of, url FROM text_docs WHERE doc_kind = 'news' AND url IS NOT NULL),
fresh AS (
  SELECT r.* FROM rn r JOIN prev p USING (series, as_of)
  WHERE NOT (p.prev_as_of IS NOT NULL AND r.as_of - p.prev_as_of < 4 AND EXISTS (
    SELECT 1 FROM seen s WHERE s.series = r.series AND s.prev_as_of = p.prev_as_of AND s.url = r.url))
),
win AS (SELECT min(doc_id) AS doc_id FROM fresh WHERE title IS NOT NULL GROUP BY series, as_of, """ + _KEY + r"""),
kept AS (SELECT * FROM fresh WHERE doc_id IN (SELECT doc_id FROM win)),
pt AS (SELECT series, as_of, query_tier, count(*) AS n FROM kept GROUP BY 1, 2, 3),
b AS (SELECT *, coalesce(sum(n) OVER (PARTITION BY series, as_of ORDER BY query_tier
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before_n FROM pt),
ch AS (SELECT series, as_of, query_tier FROM b WHERE query_tier = 1 OR before_n < 3),
selection AS (
  SELECT k.series, k.as_of, k.doc_id, k.query_tier,
         CAST(CASE WHEN k.query_tier = 1 AND NOT contains(lower(coalesce(k.title, '')), 'bitumen') THEN 2 ELSE k.query_tier END AS INTEGER) AS tier,
         k.pub_date, k.title, k.url
  FROM kept k JOIN ch USING (series, as_of, query_tier)
)
"""

NEWS_SELECTION = "WITH " + _SELECTION + "SELECT series, as_of, doc_id, query_tier, tier, pub_date FROM selection"

REPORT_DIGEST = "WITH " + _SELECTION + r""",
nl AS (SELECT *, row_number() OVER (PARTITION BY series, as_of ORDER BY tier, doc_id) AS n FROM selection)
SELECT series, as_of, CAST(count(*) AS INTEGER) AS items,
       string_agg(CAST(n AS VARCHAR) || '. ' || trim(title) || ' (' || coalesce(url, '') || ')', chr(10) ORDER BY n) AS digest
FROM nl WHERE n <= 15 GROUP BY 1, 2
"""

NEWS_ANNOTATE = r"""
WITH n AS (
  SELECT doc_id AS note_id, series, as_of,
         regexp_replace(regexp_replace(body, '^\s*```[A-Za-z]*\s*', ''), '\s*```\s*$', '') AS j
  FROM text_docs WHERE doc_kind = 'note'
),
p AS (
  SELECT note_id, series, as_of, lower(substring(j ->> '$.start', 1, 50)) AS k, j ->> '$.impact' AS impact
  FROM n WHERE json_valid(j)
),
q AS (SELECT * FROM p WHERE impact IS NOT NULL AND impact <> '')
SELECT q.note_id, q.series, q.as_of,
       (SELECT min(d.doc_id) FROM text_docs d WHERE d.doc_kind = 'news' AND d.series = q.series AND d.as_of = q.as_of
          AND contains(lower(d.title), q.k)) AS news_doc_id,
       q.impact
FROM q
"""

_CLAIM = r"[0-9]+(?: [0-9]{3})* tenge/t|[0-9]+(?:\.[0-9]+)? rub/usd|[0-9]+(?: [0-9]{3})* thousand tonnes|[+-]?[0-9]+(?:\.[0-9]+)?%"

_CLAIMS = r"""
claims0 AS (
  SELECT doc_id, series, as_of, section, unnest(regexp_extract_all(body, '""" + _CLAIM + r"""')) AS raw,
         generate_subscripts(regexp_extract_all(body, '""" + _CLAIM + r"""'), 1) AS pos
  FROM text_docs WHERE doc_kind = 'report_section'
),
claims AS (
  SELECT doc_id, CAST(pos AS INTEGER) AS pos, series, as_of, section,
         CASE WHEN suffix(raw, ' tenge/t') THEN 'tenge/t' WHEN suffix(raw, ' rub/usd') THEN 'rub/usd'
              WHEN suffix(raw, ' thousand tonnes') THEN 't' ELSE '%' END AS unit,
         CAST(replace(regexp_extract(raw, '^[+-]?[0-9][0-9 .]*[0-9]|^[+-]?[0-9]'), ' ', '') AS DOUBLE)
           * CASE WHEN suffix(raw, ' thousand tonnes') THEN 1000 ELSE 1 END AS value,
         raw
  FROM claims0
)
"""

CLAIM_EXTRACTION = "WITH " + _CLAIMS + "SELECT * FROM claims"

REPEATED_PHRASES = r"""
WITH s AS (SELECT series, as_of, regexp_extract_all(lower(body), '[\p{L}\p{N}]+') AS w FROM text_docs WHERE doc_kind = 'report_section'),
g AS (SELECT series, as_of, unnest(CASE WHEN len(w) >= 5
                                        THEN list_transform(range(1, len(w) - 3), lambda i: array_to_string(w[i:i + 4], ' '))
                                        ELSE [] END) AS gram FROM s),
c AS (SELECT series, as_of, gram, count(*) AS uses FROM g GROUP BY 1, 2, 3),
r AS (SELECT DISTINCT series, as_of FROM text_docs WHERE doc_kind = 'report_section'),
p AS (SELECT series, as_of, lag(as_of) OVER (PARTITION BY series ORDER BY as_of) AS prev FROM r)
SELECT c.series, c.as_of, c.gram, c.uses FROM c JOIN p USING (series, as_of)
WHERE EXISTS (SELECT 1 FROM c c2 WHERE c2.series = c.series AND c2.as_of = p.prev AND c2.gram = c.gram)
"""

STYLE_VIOLATIONS = r"""
WITH s AS (SELECT doc_id, body, lower(body) AS low FROM text_docs WHERE doc_kind = 'report_section'),
ph AS (SELECT unnest(['unprecedented', 'skyrocketed', 'it should be noted']) AS p),
banned AS (
  SELECT doc_id, 'banned' AS rule, p AS detail, CAST((length(low) - length(replace(low, p, ''))) / length(p) AS BIGINT) AS occurrences
  FROM s, ph
),
w AS (SELECT doc_id, regexp_extract_all(low, '[\p{L}\p{N}]+') AS w FROM s),
bg AS (SELECT doc_id, unnest(CASE WHEN len(w) >= 2 THEN list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1]) ELSE [] END) AS detail FROM w),
over AS (SELECT doc_id, 'overused' AS rule, detail, count(*) AS occurrences FROM bg GROUP BY 1, 3 HAVING count(*) > 2),
sent AS (
  SELECT doc_id, CAST(len(list_filter(string_split_regex(body, '[.!?](?:\s+|$)'), lambda x: trim(x) <> '')) AS BIGINT) AS n FROM s
)
SELECT * FROM banned WHERE occurrences > 0
UNION ALL SELECT * FROM over
UNION ALL SELECT doc_id, 'sentences', CAST(n AS VARCHAR), n FROM sent WHERE n < 2 OR n > 12
"""

LATEST_DOCUMENTS = r"""
WITH r AS (SELECT series, as_of, count(*) AS sections FROM text_docs WHERE doc_kind = 'report_section' GROUP BY 1, 2)
SELECT series, CAST(rk AS INTEGER) AS rank, as_of, sections FROM (
  SELECT *, row_number() OVER (PARTITION BY series ORDER BY as_of DESC) AS rk FROM r) WHERE rk <= 2
"""

CLEAN_COMPANY_NAMES = r"""
WITH c AS (
  SELECT DISTINCT raw FROM (SELECT company AS raw FROM producers UNION ALL SELECT company FROM trade_flows) WHERE raw IS NOT NULL
),
cc AS (
  SELECT raw, trim(regexp_replace(replace(regexp_replace(trim(raw), '(?i)^(LLP|JSC|OOO|AO|PAO|OAO|TOO|JV|LLC) ', ''), '"', ''),
                                  '\s+', ' ', 'g')) AS c0
  FROM c
),
r AS (SELECT DISTINCT region AS raw, trim(regexp_replace(region, '\s+', ' ', 'g')) AS t FROM producers WHERE region IS NOT NULL)
SELECT 'company' AS kind, raw, CASE WHEN c0 = '' THEN trim(raw) ELSE c0 END AS clean FROM cc
UNION ALL SELECT 'region', raw, upper(substring(t, 1, 1)) || lower(substring(t, 2)) FROM r
"""

CLAIM_VERIFICATION = "WITH " + _CLAIMS + "," + _FX_DAILY + r"""
SELECT c.doc_id, c.pos, c.unit, c.value, CASE WHEN c.unit = 'rub/usd' THEN d.rub_per_unit END AS fact,
       CASE WHEN c.unit = 'rub/usd' AND d.rub_per_unit <> 0 THEN abs(c.value - d.rub_per_unit) / d.rub_per_unit END AS rel_error,
       CASE WHEN c.unit <> 'rub/usd' OR d.rub_per_unit IS NULL OR d.rub_per_unit = 0 THEN 'unchecked'
            WHEN abs(c.value - d.rub_per_unit) / d.rub_per_unit <= 0.02 THEN 'holds' ELSE 'fails' END AS verdict
FROM claims c LEFT JOIN daily d ON d.rate_day = c.as_of AND d.char_code = 'USD' AND c.unit = 'rub/usd'
"""

TRADER_OFFERS = "WITH " + _DATED + ", hosts AS (" + NEWS_DOMAIN_FILTER + "), trades AS (" + TRADE_INGEST + r"""),
o AS (
  SELECT r.* FROM recent r JOIN hosts USING (doc_id) WHERE r.doc_kind = 'offer' AND trim(r.title) <> ''
  QUALIFY row_number() OVER (PARTITION BY r.series, r.as_of, """ + _KEY.replace("title", "r.title") + r""" ORDER BY doc_id) = 1
),
p AS (SELECT *, regexp_extract(body, '([0-9]+(?: [0-9]{3})*) tenge/t', 1) AS q FROM o),
x AS (
  SELECT date_trunc('week', trade_date) AS w, sum(price_avg * volume) / sum(volume) AS exchange_kzt
  FROM trades WHERE currency = 'KZT' AND price_avg > 0 AND volume > 0 GROUP BY 1
),
priced AS (SELECT *, CASE WHEN q <> '' THEN CAST(replace(q, ' ', '') AS DOUBLE) END AS price_kzt FROM p)
SELECT doc_id, series, as_of, country, price_kzt, exchange_kzt, price_kzt / exchange_kzt - 1 AS premium
FROM priced LEFT JOIN x ON x.w = date_trunc('week', as_of)
"""

REPORT_FACT_CHECK = "WITH " + _CLAIMS + "," + _FX_DAILY + ", chg AS (" + PERIOD_CHANGES + r"""),
ship AS (SELECT """ + _COUNTRY + r""" AS country, year(ship_date) * 12 + month(ship_date) - 1 AS m, volume_t AS v FROM rail_shipments),
monthly AS (SELECT country, m, sum(v) AS v FROM ship GROUP BY 1, 2 UNION ALL SELECT 'ALL', m, sum(v) FROM ship GROUP BY 2),
dates AS (SELECT DISTINCT as_of, year(as_of) * 12 + month(as_of) - 1 AS r, year(as_of) * 12 AS j FROM claims),
vol AS (
  SELECT as_of, country, sum(v) FILTER (WHERE m = r) AS a, sum(v) FILTER (WHERE m = r - 1) AS b, sum(v) FILTER (WHERE m = r - 12) AS c,
         sum(v) FILTER (WHERE m BETWEEN j AND r) AS d, sum(v) FILTER (WHERE m BETWEEN j - 12 AND r - 12) AS e
  FROM dates, monthly GROUP BY 1, 2
),
facts AS (
  SELECT 'rub/usd' AS unit, rate_day AS as_of, rub_per_unit AS fact FROM daily WHERE char_code = 'USD'
  UNION ALL SELECT 'tenge/t', week_friday, price FROM chg WHERE currency = 'KZT'
  UNION ALL SELECT '%', week_friday, 100 * unnest([wow_chg, ytd_chg, yoy_chg]) FROM chg
  UNION ALL SELECT 't', as_of, unnest([a, b, c, d, e]) FROM vol
  UNION ALL SELECT '%', as_of, 100 * (coalesce(a, 0) / nullif(b, 0) - 1) FROM vol
  UNION ALL SELECT '%', as_of, 100 * (coalesce(d, 0) / nullif(e, 0) - 1) FROM vol
),
best AS (
  SELECT doc_id, pos, min((abs(value - fact) / abs(fact), fact)) AS n FROM claims JOIN facts USING (unit, as_of) WHERE fact <> 0 GROUP BY 1, 2
)
SELECT doc_id, pos, series, as_of, unit, value, n[2] AS fact, n[1] AS rel_error,
       CASE WHEN n IS NULL THEN 'unchecked' WHEN n[1] <= 0.02 THEN 'holds' ELSE 'fails' END AS verdict
FROM claims LEFT JOIN best USING (doc_id, pos)
"""
