"""DuckDB statements of the market queries, used to test them.

Each constant computes the query of the same name over views named after
the tables.  Shared steps are written once and inlined as CTEs.
"""

TRADE_INGEST = r"""
WITH valid AS (
  SELECT trade_id, feed, trade_date,
         trim(regexp_replace(producer, '\s+', ' ', 'g')) AS producer,
         lower(trim(regexp_replace(transport, '\s+', ' ', 'g'))) AS transport,
         upper(trim(regexp_replace(grade, '\s+', ' ', 'g'))) AS grade,
         price_min, price_max, price_avg, volume, deal_count, currency
  FROM exchange_trades
  WHERE trade_date IS NOT NULL
    AND trim(regexp_replace(grade, '\s+', ' ', 'g')) NOT IN ('', '-')
)
SELECT trade_id, feed, trade_date, producer, transport, grade,
       price_min, price_max, price_avg, volume, deal_count, currency
FROM valid
QUALIFY row_number() OVER (PARTITION BY trade_date, lower(producer), grade ORDER BY trade_id) = 1
"""

_BOARD = r"""
trades AS ({trade_ingest}),
weekly AS (
  SELECT CAST(date_trunc('week', trade_date) + INTERVAL 4 DAY AS DATE) AS week_friday,
         lower(producer) AS producer, transport, grade, currency,
         sum(CASE WHEN price_avg IS NOT NULL AND volume IS NOT NULL THEN price_avg * volume END) AS sum_pv,
         sum(volume) AS volume,
         avg(price_avg) AS avg_p,
         sum(CASE WHEN price_avg IS NOT NULL THEN volume END) AS priced_volume,
         count(*) AS trades
  FROM trades
  GROUP BY 1, 2, 3, 4, 5
),
geo AS (
  SELECT lower(trim(producer)) AS producer,
         arg_min(company, producer_id) AS company, arg_min(cluster, producer_id) AS cluster,
         arg_min(region, producer_id) AS region, arg_min(country, producer_id) AS country,
         arg_min(plant, producer_id) AS plant
  FROM producers GROUP BY 1
),
board AS (
  SELECT w.week_friday, w.producer, w.transport, w.grade, w.currency,
         CASE WHEN w.volume IS NOT NULL AND w.volume <> 0 THEN w.sum_pv / w.volume ELSE w.avg_p END AS price,
         w.volume, w.priced_volume, w.trades, g.company, g.cluster, g.region, g.country
  FROM weekly w LEFT JOIN geo g ON g.producer = w.producer
)
""".replace("{trade_ingest}", TRADE_INGEST)

WEEKLY_PRICE_BOARD = "WITH " + _BOARD + "SELECT * FROM board"

REPORT_CALENDAR = r"""
SELECT trade_date,
       CAST(date_trunc('week', trade_date) AS DATE) AS week_monday,
       CAST(date_trunc('week', trade_date) + INTERVAL 4 DAY AS DATE) AS week_friday,
       CAST(year(trade_date) AS INTEGER) AS calendar_year,
       CAST(isoyear(trade_date) AS INTEGER) AS iso_year,
       CAST(weekofyear(trade_date) AS INTEGER) AS iso_week,
       CAST(trade_date - CAST((dayofweek(trade_date) + 2) % 7 AS INTEGER) AS DATE) AS report_friday,
       CAST(date_trunc('month', date_trunc('week', trade_date)) AS DATE) AS report_month
FROM (SELECT DISTINCT trade_date FROM exchange_trades WHERE trade_date IS NOT NULL)
"""

LATEST_TRADES = (
    "WITH t AS (" + TRADE_INGEST + ")\n"
    + r"""
SELECT CAST(row_number() OVER (ORDER BY trade_date DESC, trade_id) AS INTEGER) AS rank,
       trade_id, trade_date, producer, transport, grade, price_avg, volume
FROM t ORDER BY trade_date DESC, trade_id LIMIT 20
"""
)

PERIOD_PRICE_STATS = (
    "WITH t AS (" + TRADE_INGEST + ")\n"
    + r"""
SELECT CAST(date_trunc('month', trade_date) AS DATE) AS month, lower(producer) AS producer, grade, currency,
       min(price_avg) AS min_price, max(price_avg) AS max_price, avg(price_avg) AS mean_price, count(*) AS rows
FROM t WHERE price_avg IS NOT NULL
GROUP BY GROUPING SETS ((1, 2, 3, 4), (1, 3, 4))
"""
)

PRICE_SPREAD = "WITH " + _BOARD + r"""
SELECT week_friday, grade, currency, min(price) AS min_price, max(price) AS max_price,
       max(price) - min(price) AS spread,
       arg_min(producer, (price, producer)) AS min_producer,
       arg_min(producer, (-price, producer)) AS max_producer,
       count(DISTINCT producer) AS producers
FROM board WHERE price IS NOT NULL AND price <> 0
GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

LAST_PERIODS = "WITH " + _BOARD + r"""
SELECT producer, transport, grade, currency, CAST(rn AS INTEGER) AS rank, week_friday, price, volume
FROM (SELECT *, row_number() OVER (PARTITION BY producer, transport, grade, currency ORDER BY week_friday DESC) AS rn
      FROM board WHERE price IS NOT NULL AND price <> 0 AND volume > 0)
WHERE rn <= 6
"""

LAST_DELTA = "WITH " + _BOARD + r""",
r AS (SELECT *, row_number() OVER s AS rn, lead(price) OVER s AS pp, lead(volume) OVER s AS pv,
             count(*) OVER (PARTITION BY producer, transport, grade, currency) AS n
      FROM board
      WINDOW s AS (PARTITION BY producer, transport, grade, currency ORDER BY week_friday DESC))
SELECT producer, transport, grade, currency, week_friday,
       round_even(price, 0) - round_even(pp, 0) AS price_delta,
       round_even(volume, 0) - round_even(pv, 0) AS volume_delta
FROM r WHERE rn = 1 AND n >= 2
"""

TRADING_GAP = "WITH " + _BOARD + r""",
l AS (SELECT *, max(week_friday) OVER (PARTITION BY producer, transport, grade, currency) AS latest FROM board),
t AS (SELECT *, lag(week_friday) OVER s AS prev_week, lag(price) OVER s AS prev_price
      FROM l WHERE price IS NOT NULL AND price <> 0
      WINDOW s AS (PARTITION BY producer, transport, grade, currency ORDER BY week_friday))
SELECT producer, transport, grade, currency, week_friday AS latest_week, prev_week,
       CAST((week_friday - prev_week) / 7 - 1 AS INTEGER) AS idle_weeks, prev_price
FROM t WHERE week_friday = latest AND prev_week IS NOT NULL
"""

PERIOD_CHANGES = "WITH " + _BOARD + r""",
y AS (SELECT producer, transport, grade, currency, year(week_friday) AS yr,
             arg_min(price, week_friday) AS base
      FROM board WHERE price IS NOT NULL AND price <> 0 GROUP BY ALL)
SELECT b.week_friday, b.producer, b.transport, b.grade, b.currency, b.price,
       CASE WHEN b.price <> 0 AND w.price <> 0 THEN b.price / w.price - 1 END AS wow_chg,
       CASE WHEN b.price <> 0 AND y.base <> 0 THEN b.price / y.base - 1 END AS ytd_chg,
       CASE WHEN b.price <> 0 AND a.price <> 0 THEN b.price / a.price - 1 END AS yoy_chg
FROM board b
LEFT JOIN board w ON w.producer = b.producer AND w.transport IS NOT DISTINCT FROM b.transport
     AND w.grade = b.grade AND w.currency = b.currency AND w.week_friday = b.week_friday - 7
LEFT JOIN board a ON a.producer = b.producer AND a.transport IS NOT DISTINCT FROM b.transport
     AND a.grade = b.grade AND a.currency = b.currency AND a.week_friday = b.week_friday - 364
LEFT JOIN y ON y.producer = b.producer AND y.transport IS NOT DISTINCT FROM b.transport
     AND y.grade = b.grade AND y.currency = b.currency AND y.yr = year(b.week_friday)
"""

CUMULATIVE_VOLUME = (
    "WITH t AS (" + TRADE_INGEST + r"""),
f AS (
  SELECT CAST(date_trunc('week', trade_date) + INTERVAL 4 DAY AS DATE) AS week_friday, volume,
         CASE WHEN upper(trim(grade)) LIKE 'BND%' OR upper(trim(grade)) LIKE 'BNS%' OR upper(trim(grade)) LIKE 'BNK%' THEN 'BN'
              WHEN upper(trim(grade)) LIKE 'PMB%' THEN 'PMB' END AS fam
  FROM t
),
e AS (SELECT fam AS family, week_friday, volume FROM f WHERE fam IS NOT NULL
      UNION ALL SELECT 'ALL', week_friday, volume FROM f),
w AS (SELECT family, week_friday, sum(volume) AS week_volume FROM e GROUP BY 1, 2),
y AS (SELECT *, sum(week_volume) OVER (PARTITION BY family, year(week_friday) ORDER BY week_friday
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd_volume FROM w),
p AS (
  SELECT a.family, a.week_friday,
         (SELECT arg_max(b.ytd_volume, b.week_friday) FROM y b
           WHERE b.family = a.family AND year(b.week_friday) = year(a.week_friday) - 1
             AND b.week_friday <= a.week_friday - 364) AS prev_ytd_volume
  FROM y a
)
SELECT y.family, y.week_friday, y.week_volume, y.ytd_volume, p.prev_ytd_volume,
       CASE WHEN p.prev_ytd_volume <> 0 THEN y.ytd_volume / p.prev_ytd_volume - 1 END AS ytd_chg
FROM y JOIN p USING (family, week_friday)
"""
)

# ------------------------------------------------------------------ FX

_FX_VALID = r"""
fx_parsed AS (
  SELECT rate_date, char_code, nominal, published_at, replace(trim(value_text), ',', '.') AS t FROM fx_rates
),
fx_valid AS (
  SELECT rate_date, char_code, published_at, CAST(t AS DOUBLE) / nominal AS rub_per_unit
  FROM fx_parsed WHERE regexp_full_match(t, '[0-9]+(\.[0-9]+)?')
),
fx_best AS (
  SELECT rate_date, char_code, arg_max(rub_per_unit, (published_at, rub_per_unit)) AS rub_per_unit
  FROM fx_valid GROUP BY 1, 2
)
"""

_FX_DAILY = _FX_VALID + r""",
fx_first AS (SELECT char_code, min(rate_date) AS first_day FROM fx_best GROUP BY 1),
fx_days AS (
  SELECT f.char_code, CAST(unnest(generate_series(f.first_day, l.last_day, INTERVAL 1 DAY)) AS DATE) AS rate_day
  FROM fx_first f, (SELECT max(rate_date) AS last_day FROM fx_rates) l
  WHERE f.first_day <= l.last_day
),
daily AS (
  SELECT d.rate_day, d.char_code, b.rub_per_unit, b.rate_date AS source_date, b.rate_date < d.rate_day AS filled
  FROM fx_days d ASOF JOIN fx_best b ON d.char_code = b.char_code AND d.rate_day >= b.rate_date
)
"""

FX_DAILY_RATES = "WITH " + _FX_DAILY + "SELECT * FROM daily"


def _cross(pair: str, num: str | None, den: str | None, places: int) -> str:
    n = num or "1.0"
    d = den or "1.0"
    ok = " AND ".join(f"{c} IS NOT NULL AND {c} <> 0" for c in (num, den) if c)
    return (
        f"SELECT rate_day, '{pair}' AS pair, "
        f"CAST(round_even(CAST({n} / {d} AS DECIMAL(38, 12)), {places}) AS DOUBLE) AS rate FROM w WHERE {ok}"
    )


FX_CROSS_RATES = "WITH " + _FX_DAILY + r""",
w AS (
  SELECT rate_day,
         max(CASE WHEN char_code = 'USD' THEN rub_per_unit END) AS usd,
         max(CASE WHEN char_code = 'KZT' THEN rub_per_unit END) AS kzt,
         max(CASE WHEN char_code = 'UZS' THEN rub_per_unit END) AS uzs,
         max(CASE WHEN char_code = 'KGS' THEN rub_per_unit END) AS kgs,
         max(CASE WHEN char_code = 'TJS' THEN rub_per_unit END) AS tjs
  FROM daily GROUP BY 1
)
""" + "\nUNION ALL\n".join(
    _cross(*p)
    for p in [
        ("USD-RUB", "usd", None, 4),
        ("USD-KZT", "usd", "kzt", 2),
        ("USD-UZS", "usd", "uzs", 2),
        ("USD-KGS", "usd", "kgs", 4),
        ("USD-TJS", "usd", "tjs", 3),
        ("KZT-RUB", None, "kzt", 2),
    ]
)

FX_MISSING_DATES = "WITH " + _FX_VALID + r""",
last_rate AS (SELECT char_code, max(rate_date) AS l FROM fx_best GROUP BY 1),
codes AS (SELECT DISTINCT char_code FROM fx_rates),
starts AS (
  SELECT c.char_code, coalesce(CAST(r.l + 1 AS DATE), DATE '2026-01-05') AS s
  FROM codes c LEFT JOIN last_rate r USING (char_code)
)
SELECT char_code, CAST(unnest(generate_series(s, DATE '2026-01-05', INTERVAL 1 DAY)) AS DATE) AS missing_day
FROM starts WHERE s <= DATE '2026-01-05'
"""

CONVERT_PRICES = "WITH " + _BOARD + "," + _FX_DAILY + r"""
SELECT b.week_friday, b.producer, b.transport, b.grade, b.currency, b.price,
       CASE WHEN u.rub_per_unit <> 0 THEN
         (CASE WHEN b.currency = 'RUB' THEN b.price ELSE b.price * r.rub_per_unit END) / u.rub_per_unit END AS price_usd
FROM board b
LEFT JOIN daily r ON r.rate_day = b.week_friday AND r.char_code = b.currency
LEFT JOIN daily u ON u.rate_day = b.week_friday AND u.char_code = 'USD'
"""

# ---------------------------------------------------------------- rail

_COUNTRY = r"""CASE
  WHEN upper(trim(dest_country)) LIKE '%KAZAKH%' OR upper(trim(dest_country)) = 'KZ' THEN 'KZ'
  WHEN upper(trim(dest_country)) LIKE '%UZBEK%' OR upper(trim(dest_country)) = 'UZ' THEN 'UZ'
  WHEN upper(trim(dest_country)) LIKE '%KYRGYZ%' OR upper(trim(dest_country)) = 'KG' THEN 'KG'
  WHEN upper(trim(dest_country)) LIKE '%TAJIK%' OR upper(trim(dest_country)) = 'TJ' THEN 'TJ'
  WHEN upper(trim(dest_country)) LIKE '%BELARUS%' OR upper(trim(dest_country)) = 'BY' THEN 'BY'
  WHEN upper(trim(dest_country)) LIKE '%RUSSIA%' OR upper(trim(dest_country)) = 'RU' THEN 'RU'
  WHEN upper(trim(dest_country)) LIKE '%CHINA%' OR upper(trim(dest_country)) IN ('PRC', 'CN') THEN 'CN'
  ELSE 'OTHER' END"""

# Report month 2025-11 as a month index (year * 12 + month - 1) and its January.
_R, _J = 2025 * 12 + 10, 2025 * 12

_RAIL = (
    r"""
rail_rows AS (
  SELECT """ + _COUNTRY + r""" AS country, plant, year(ship_date) * 12 + month(ship_date) - 1 AS m, volume_t
  FROM rail_shipments
),
rail_in AS (
  SELECT * FROM rail_rows
  WHERE m = {R} OR m = {R} - 1 OR m BETWEEN {J} AND {R} OR m BETWEEN {J} - 12 AND {R} - 12
),
rail_agg AS (
  SELECT country, plant, GROUPING(country, plant) AS g,
         coalesce(sum(CASE WHEN m = {R} THEN volume_t END), 0) AS vol_month,
         coalesce(sum(CASE WHEN m = {R} - 1 THEN volume_t END), 0) AS vol_prev_month,
         coalesce(sum(CASE WHEN m = {R} - 12 THEN volume_t END), 0) AS vol_prev_year,
         coalesce(sum(CASE WHEN m BETWEEN {J} AND {R} THEN volume_t END), 0) AS vol_ytd,
         coalesce(sum(CASE WHEN m BETWEEN {J} - 12 AND {R} - 12 THEN volume_t END), 0) AS vol_prev_ytd
  FROM rail_in GROUP BY GROUPING SETS ((country, plant), (country), ())
),
rail AS (
  SELECT CASE WHEN g = 3 THEN 'ALL' ELSE country END AS country, plant,
         vol_month, vol_prev_month, vol_prev_year, vol_ytd, vol_prev_ytd,
         CASE WHEN vol_prev_month <> 0 THEN vol_month / vol_prev_month - 1 END AS month_chg,
         CASE WHEN vol_prev_ytd <> 0 THEN vol_ytd / vol_prev_ytd - 1 END AS yoy_chg
  FROM rail_agg
)
""".replace("{R}", str(_R)).replace("{J}", str(_J))
)

RAIL_MONTHLY_REPORT = "WITH " + _RAIL + "SELECT * FROM rail"

TOP_SUPPLIERS = "WITH " + _RAIL + r"""
SELECT country, CAST(rk AS INTEGER) AS rank, plant, vol_month FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY vol_month DESC, plant) AS rk
  FROM rail WHERE plant IS NOT NULL AND vol_month > 0) WHERE rk <= 5
"""

_ROUTES = r"""
routes AS (
  SELECT plant, code, arg_min(rate_rub, tariff_id) AS rate_rub, min(tariff_id) AS tariff_id
  FROM (
    SELECT lower(trim(t.plant)) AS plant, c.code, t.tariff_id, t.rate_rub
    FROM rail_tariffs t JOIN (SELECT unnest(['KZ', 'UZ', 'KG', 'TJ']) AS code) c
      ON contains(upper(t.destinations), c.code)
    WHERE trim(t.plant) <> '' AND t.rate_rub IS NOT NULL AND t.rate_rub <> 0
  ) GROUP BY 1, 2
)
"""

ROUTE_TARIFFS = "WITH " + _ROUTES + "SELECT * FROM routes"

WEIGHTED_TARIFF = "WITH " + _RAIL + "," + _ROUTES + r""",
d AS (SELECT country, lower(trim(plant)) AS p, vol_month FROM rail
      WHERE plant IS NOT NULL AND country IN ('KZ', 'UZ', 'KG', 'TJ')),
j AS (SELECT d.*, r.rate_rub FROM d LEFT JOIN routes r ON r.plant = d.p AND r.code = d.country)
SELECT country,
       CASE WHEN sum(coalesce(rate_rub, 0) * vol_month) > 0 AND sum(vol_month) > 0
            THEN sum(coalesce(rate_rub, 0) * vol_month) / sum(vol_month) END AS weighted_tariff,
       CASE WHEN sum(vol_month) <> 0
            THEN sum(CASE WHEN rate_rub IS NOT NULL THEN vol_month ELSE 0 END) / sum(vol_month) END AS coverage,
       sum(vol_month) AS volume
FROM j GROUP BY 1
"""

REGIONAL_SHIPMENTS = r"""
WITH dim AS (
  SELECT company, arg_min({'c': cluster, 'r': region}, producer_id) AS s FROM producers GROUP BY 1
),
j AS (
  SELECT year(ship_date) AS year, d.s.c AS cluster, d.s.r AS region, volume_t
  FROM rail_shipments r LEFT JOIN dim d ON d.company = trim(r.company)
),
g AS (
  SELECT year, cluster, region, sum(volume_t) AS volume, GROUPING(cluster, region) AS gid
  FROM j GROUP BY GROUPING SETS ((year, cluster, region), (year, cluster), (year))
)
SELECT CAST(year AS INTEGER) AS year,
       CASE gid WHEN 0 THEN 'region' WHEN 1 THEN 'cluster' ELSE 'total' END AS level,
       cluster, region, volume, CASE WHEN t <> 0 THEN volume / t END AS share
FROM (SELECT *, max(CASE WHEN gid = 3 THEN volume END) OVER (PARTITION BY year) AS t FROM g)
"""

_DELIVERED = _BOARD + "," + _FX_DAILY + "," + _ROUTES + r""",
usd AS (SELECT rate_day, rub_per_unit AS usd FROM daily WHERE char_code = 'USD'),
ru AS (SELECT lower(trim(producer)) AS producer, plant FROM producers WHERE country = 'RU'),
pp AS (
  SELECT g.plant, b.week_friday, avg(b.price) AS rub
  FROM board b JOIN ru g ON g.producer = b.producer
  WHERE b.currency = 'RUB' AND b.grade = 'BND 70/100' AND b.price IS NOT NULL AND b.price <> 0
  GROUP BY 1, 2
),
pu AS (
  SELECT pp.plant, pp.week_friday, u.usd, CASE WHEN u.usd <> 0 THEN pp.rub / u.usd END AS price_usd
  FROM pp LEFT JOIN usd u ON u.rate_day = pp.week_friday
),
dest AS (SELECT * FROM (VALUES ('KZ', 100.0), ('UZ', 100.0), ('KG', 80.0)) t(destination, base)),
r AS (
  SELECT p.plant, p.week_friday, p.usd, p.price_usd, d.destination, d.base, t.rate_rub AS tariff,
         lower(trim(p.plant)) = 'osprey refinery' AS is_anchor
  FROM pu p CROSS JOIN dest d
  LEFT JOIN routes t ON t.plant = lower(trim(p.plant)) AND t.code = d.destination
  WHERE p.price_usd IS NOT NULL
),
anc AS (SELECT week_friday, destination, price_usd AS a_price, tariff AS a_tariff FROM r WHERE is_anchor),
delivered AS (
  SELECT * FROM (
    SELECT r.week_friday, r.destination, r.plant,
           round_even(CASE WHEN r.is_anchor THEN r.price_usd + r.base
                           WHEN a.a_price IS NOT NULL AND a.a_tariff IS NOT NULL AND r.tariff IS NOT NULL
                           THEN r.price_usd + r.base + (r.tariff - a.a_tariff) / r.usd END, 0) AS cost_usd,
           r.is_anchor
    FROM r LEFT JOIN anc a USING (week_friday, destination)
  ) WHERE cost_usd IS NOT NULL
)
"""

DELIVERED_COST = "WITH " + _DELIVERED + "SELECT * FROM delivered"

IMPORT_PARITY = "WITH " + _DELIVERED + r"""
SELECT o.week_friday, o.destination, o.plant, o.cost_usd, a.cost_usd AS anchor_cost_usd,
       o.cost_usd - a.cost_usd AS gap_usd,
       CASE WHEN o.cost_usd - a.cost_usd < 0 THEN 'import' WHEN o.cost_usd - a.cost_usd > 0 THEN 'local' ELSE 'equal' END AS cheaper
FROM delivered o JOIN delivered a ON a.is_anchor AND a.week_friday = o.week_friday AND a.destination = o.destination
WHERE NOT o.is_anchor
"""

CHEAPEST_ROUTES = "WITH " + _DELIVERED + r"""
SELECT week_friday, destination, CAST(rk AS INTEGER) AS rank, plant, cost_usd, is_anchor FROM (
  SELECT *, row_number() OVER (PARTITION BY week_friday, destination ORDER BY cost_usd, is_anchor DESC, plant) AS rk
  FROM delivered) WHERE rk <= 4
"""

# --------------------------------------------------------------- flows

FLOW_CONFORM = r"""
WITH c AS (
  SELECT flow_id, upper(trim(reporter)) AS reporter, direction, month_key, upper(trim(origin)) AS origin,
         upper(trim(destination)) AS destination, trim(producer) AS producer, trim(company) AS company,
         upper(trim(kind)) AS kind, regexp_replace(hs_code, '[^0-9]', '', 'g') AS hs_code,
         volume_kt, revision, loaded_at
  FROM trade_flows WHERE volume_kt IS NOT NULL AND month_key % 100 BETWEEN 1 AND 12
)
SELECT flow_id, reporter, direction, month_key, origin, destination, producer, company, kind, hs_code, volume_kt, revision
FROM c
QUALIFY row_number() OVER (PARTITION BY reporter, direction, month_key, origin, destination, producer, company, kind, hs_code
                           ORDER BY revision DESC, loaded_at DESC, flow_id DESC) = 1
"""

_SCOPED = r"""
cur AS (
  SELECT * FROM trade_flows
  QUALIFY row_number() OVER (PARTITION BY reporter, direction, month_key, origin, destination, producer, company, kind, hs_code
                             ORDER BY revision DESC, loaded_at DESC, flow_id DESC) = 1
),
scoped AS (
  SELECT * FROM (
    SELECT direction, CASE WHEN direction = 'import' THEN destination ELSE origin END AS country,
           CASE WHEN upper(trim(kind)) LIKE 'BND%' OR upper(trim(kind)) LIKE 'BNS%' OR upper(trim(kind)) LIKE 'BNK%' THEN 'BN'
                WHEN upper(trim(kind)) LIKE 'PMB%' THEN 'PMB' END AS product_group,
           month_key // 100 AS year, month_key % 100 AS month, volume_kt, origin, destination, producer
    FROM cur) WHERE product_group IS NOT NULL
),
annual_base AS (
  SELECT direction, country, product_group, year,
         sum(CASE WHEN year < 2025 OR month BETWEEN 1 AND 6 THEN volume_kt END) AS volume_year,
         sum(CASE WHEN month BETWEEN 1 AND 6 THEN volume_kt END) AS volume_period
  FROM scoped WHERE year BETWEEN 2021 AND 2025 GROUP BY 1, 2, 3, 4
),
annual AS (
  SELECT a.direction, a.country, a.product_group, CAST(a.year AS INTEGER) AS year, a.volume_year, a.volume_period,
         CASE WHEN p.volume_period <> 0 THEN (coalesce(a.volume_period, 0) - p.volume_period) / p.volume_period END AS yoy_chg
  FROM annual_base a LEFT JOIN annual_base p
    ON p.direction = a.direction AND p.country IS NOT DISTINCT FROM a.country
   AND p.product_group = a.product_group AND p.year = a.year - 1
)
"""

ANNUAL_FLOW_REPORT = "WITH " + _SCOPED + "SELECT * FROM annual"

MONTHLY_PIVOT = "WITH " + _SCOPED + r"""
SELECT direction, country, product_group, CAST(month AS INTEGER) AS month,
       sum(CASE WHEN year = 2023 THEN volume_kt END) AS y2023,
       sum(CASE WHEN year = 2024 THEN volume_kt END) AS y2024,
       sum(CASE WHEN year = 2025 THEN volume_kt END) AS y2025
FROM scoped WHERE year IN (2023, 2024, 2025) AND month BETWEEN 1 AND 12
GROUP BY 1, 2, 3, 4
"""

VOLUME_SHARES = "WITH " + _SCOPED + r""",
rows AS (
  SELECT direction, country, product_group,
         CASE WHEN direction = 'production' THEN trim(producer) WHEN direction = 'import' THEN origin ELSE destination END AS member,
         year, volume_kt
  FROM scoped WHERE year IN (2024, 2025) AND month BETWEEN 1 AND 6
),
e AS (SELECT direction, country, product_group, member, year, volume_kt FROM rows
      UNION ALL SELECT direction, country, 'ALL', member, year, volume_kt FROM rows),
g AS (
  SELECT direction, country, product_group, member,
         coalesce(sum(CASE WHEN year = 2024 THEN volume_kt END), 0) AS vol_prev,
         coalesce(sum(CASE WHEN year = 2025 THEN volume_kt END), 0) AS vol_curr
  FROM e GROUP BY 1, 2, 3, 4 HAVING count(volume_kt) > 0
),
s AS (
  SELECT *, CASE WHEN sum(vol_prev) OVER w <> 0 THEN vol_prev / sum(vol_prev) OVER w END AS share_prev,
            CASE WHEN sum(vol_curr) OVER w <> 0 THEN vol_curr / sum(vol_curr) OVER w END AS share_curr
  FROM g WINDOW w AS (PARTITION BY direction, country, product_group)
)
SELECT *, share_curr - share_prev AS share_chg FROM s
"""

SUPPLY_BALANCE = "WITH " + _SCOPED + r""",
w AS (
  SELECT country, product_group, year,
         max(CASE WHEN direction = 'production' THEN volume_year END) AS production,
         max(CASE WHEN direction = 'import' THEN volume_year END) AS imports,
         max(CASE WHEN direction = 'export' THEN volume_year END) AS exports
  FROM annual GROUP BY 1, 2, 3
)
SELECT *, coalesce(production, 0) + coalesce(imports, 0) - coalesce(exports, 0) AS consumption,
       CASE WHEN production IS NOT NULL AND coalesce(production, 0) + coalesce(imports, 0) - coalesce(exports, 0) <> 0
            THEN production / (coalesce(production, 0) + coalesce(imports, 0) - coalesce(exports, 0)) END AS self_sufficiency
FROM w
"""

SUPPLIER_CHURN = "WITH " + _SCOPED + r""",
per AS (
  SELECT country, origin, sum(CASE WHEN year = 2024 THEN volume_kt END) AS prev,
         sum(CASE WHEN year = 2025 THEN volume_kt END) AS curr
  FROM scoped WHERE direction = 'import' AND year IN (2024, 2025) AND month BETWEEN 1 AND 6
  GROUP BY 1, 2
)
SELECT country,
       count(*) FILTER (WHERE curr > 0 AND NOT coalesce(prev > 0, false)) AS new_suppliers,
       count(*) FILTER (WHERE curr > 0 AND prev > 0) AS retained_suppliers,
       count(*) FILTER (WHERE prev > 0 AND NOT coalesce(curr > 0, false)) AS lost_suppliers,
       arg_min(origin, (-curr, origin)) FILTER (WHERE curr > 0) AS top_supplier,
       CASE WHEN sum(curr) <> 0 THEN arg_min(curr, (-curr, origin)) FILTER (WHERE curr > 0) / sum(curr) END AS top_share
FROM per GROUP BY 1
HAVING count(*) FILTER (WHERE curr > 0 OR prev > 0) > 0
"""

# --------------------------------------------------------------- deals

_DEALS = r"""
deal_rows AS (
  SELECT deal_no, fetched_at, deal_ts,
         CASE WHEN regexp_full_match(replace(trim(amount_text), ',', ''), '-?[0-9]+(\.[0-9]+)?')
              THEN CAST(replace(trim(amount_text), ',', '') AS DOUBLE) END AS amount,
         contract_no, product, qty, unit, contract_type, lower(trim(status)) AS status
  FROM exchange_deals
),
deal_seq AS (
  SELECT *, row_number() OVER (PARTITION BY deal_no ORDER BY fetched_at, status NULLS FIRST, deal_ts NULLS FIRST,
                               amount NULLS FIRST, qty NULLS FIRST, contract_no NULLS FIRST, product NULLS FIRST,
                               unit NULLS FIRST, contract_type NULLS FIRST) AS rn
  FROM deal_rows
),
deal_kept AS (
  SELECT *, lag(status) OVER (PARTITION BY deal_no ORDER BY rn) AS prev_status
  FROM deal_seq WHERE rn = 1 OR (deal_ts IS NOT NULL AND deal_ts >= fetched_at - INTERVAL 168 HOUR)
),
deals AS (
  SELECT deal_no,
         max(deal_ts) FILTER (WHERE rn = 1) AS deal_ts, max(amount) FILTER (WHERE rn = 1) AS amount,
         max(contract_no) FILTER (WHERE rn = 1) AS contract_no, max(product) FILTER (WHERE rn = 1) AS product,
         max(qty) FILTER (WHERE rn = 1) AS qty, max(unit) FILTER (WHERE rn = 1) AS unit,
         max(contract_type) FILTER (WHERE rn = 1) AS contract_type,
         arg_max(status, rn) AS status,
         max(fetched_at) FILTER (WHERE rn = 1) AS first_fetched_at,
         coalesce(max(fetched_at) FILTER (WHERE rn > 1 AND status IS DISTINCT FROM prev_status),
                  max(fetched_at) FILTER (WHERE rn = 1)) AS last_changed_at,
         CAST(count(*) FILTER (WHERE rn > 1 AND status IS DISTINCT FROM prev_status) AS INTEGER) AS changes
  FROM deal_kept GROUP BY 1
)
"""

DEAL_UPSERT = "WITH " + _DEALS + "SELECT * FROM deals"

DEAL_UNIT_PRICES = "WITH " + _DEALS + r"""
SELECT deal_no, deal_ts, status,
       CASE WHEN amount IS NULL OR qty IS NULL OR amount = 0 OR qty = 0 THEN 0.0 ELSE amount / qty END AS price_per_t,
       coalesce(lower(trim(unit)) IN ('tonne', 't'), false) AS is_tonnes
FROM deals
"""

DEAL_AMOUNT_PARSE = r"""
SELECT deal_no, fetched_at, amount_text,
       CASE WHEN regexp_full_match(replace(replace(trim(amount_text), ' ', ''), chr(160), ''),
                                   '([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]+)?')
            THEN CAST(replace(replace(replace(trim(amount_text), ' ', ''), chr(160), ''), ',', '') AS DOUBLE) END AS amount,
       amount IS NOT NULL AS ok
FROM exchange_deals
"""

MERGE_CHANGE_SUMMARY = "WITH " + _DEALS + ", t AS (" + TRADE_INGEST + r"""),
u AS (SELECT 'deals' AS feed, 1 AS a, changes AS u FROM deals UNION ALL SELECT feed, 1, 0 FROM t)
SELECT feed, CAST(sum(a) AS BIGINT) AS added, CAST(sum(u) AS BIGINT) AS updated FROM u GROUP BY ROLLUP (feed)
"""

REPORT_FACT_TABLE = r"""
WITH changes AS (""" + PERIOD_CHANGES + r"""),
fx AS (""" + FX_DAILY_RATES + r"""),
cost AS (""" + DELIVERED_COST + r"""),
weeks AS (SELECT DISTINCT week_friday AS as_of FROM changes),
rail AS (
  SELECT CAST(date_trunc('month', ship_date) AS DATE) AS month, """ + _COUNTRY + r""" AS country, sum(volume_t) AS volume_t
  FROM rail_shipments GROUP BY 1, 2
),
series AS (
  SELECT week_friday AS as_of, concat_ws(' | ', producer, coalesce(transport, '-'), grade, currency) AS entity, *
  FROM changes
)
SELECT w.as_of, 'FX' AS section, f.char_code AS entity, 'rub_per_unit' AS metric, f.rub_per_unit AS value, 'rub' AS unit
FROM fx f JOIN weeks w ON f.rate_day = w.as_of WHERE f.rub_per_unit IS NOT NULL
UNION ALL
SELECT as_of, 'PRICES', entity, 'price', price, currency || '/t' FROM series WHERE price IS NOT NULL
UNION ALL
SELECT as_of, 'TRENDS', entity, 'wow_chg', wow_chg, 'fraction' FROM series WHERE wow_chg IS NOT NULL
UNION ALL
SELECT as_of, 'TRENDS', entity, 'yoy_chg', yoy_chg, 'fraction' FROM series WHERE yoy_chg IS NOT NULL
UNION ALL
SELECT w.as_of, 'RAIL', r.country, 'volume_t', r.volume_t, 't'
FROM rail r JOIN weeks w ON r.month = CAST(date_trunc('month', w.as_of - INTERVAL 4 DAY) AS DATE) WHERE r.volume_t IS NOT NULL
UNION ALL
SELECT week_friday, 'DELIVERED', concat_ws(' -> ', plant, destination), 'cost_usd', cost_usd, 'usd/t' FROM cost
WHERE cost_usd IS NOT NULL
"""

ROSTER_SHIPMENTS = r"""
WITH m AS (
  SELECT * FROM rail_shipments
  WHERE date_trunc('month', ship_date) = (SELECT max(date_trunc('month', ship_date)) FROM rail_shipments)
),
hits AS (
  SELECT p.producer, p.plant, p.company,
         arg_min({'id': r.shipment_id, 'plant': r.plant, 'company': r.company, 'day': r.ship_date, 'vol': r.volume_t},
                 r.shipment_id) AS h
  FROM producers p JOIN m r
    ON contains(lower(r.plant), lower(trim(p.plant)))
   AND contains(lower(r.company), lower(left(trim(p.company), 10)))
  GROUP BY 1, 2, 3
)
SELECT p.producer, p.plant, p.company, h.h.id AS matched_shipment_id, h.h.plant AS matched_plant,
       h.h.company AS matched_company, h.h.day AS matched_ship_date, h.h.vol AS matched_volume_t,
       h.h IS NOT NULL AS matched
FROM producers p LEFT JOIN hits h ON h.producer = p.producer AND h.plant = p.plant AND h.company = p.company
"""

TRADE_REJECTS = r"""
SELECT *, CASE WHEN trade_date IS NULL THEN 'missing trade_date' ELSE 'missing grade' END AS reject_reason
FROM exchange_trades
WHERE trade_date IS NULL OR grade IS NULL OR trim(regexp_replace(grade, '\s+', ' ', 'g')) IN ('', '-')
"""

FX_REJECTS = r"""
SELECT *, 'unreadable value_text' AS reject_reason
FROM fx_rates
WHERE NOT regexp_full_match(replace(regexp_replace(value_text, '^\s+|\s+$', '', 'g'), ',', '.'), '[0-9]+(\.[0-9]+)?')
"""

FLOW_REJECTS = r"""
SELECT *, CASE WHEN volume_kt IS NULL THEN 'missing volume_kt' ELSE 'month outside 1..12' END AS reject_reason
FROM trade_flows
WHERE volume_kt IS NULL OR NOT (month_key % 100 BETWEEN 1 AND 12)
"""

TRADE_APPEND = r"""
SELECT trade_id, CAST(loaded_at AS DATE) AS load_day, feed, trade_date,
       trim(regexp_replace(producer, '\s+', ' ', 'g')) AS producer,
       lower(trim(regexp_replace(transport, '\s+', ' ', 'g'))) AS transport,
       upper(trim(regexp_replace(grade, '\s+', ' ', 'g'))) AS grade,
       price_min, price_max, price_avg, volume, deal_count, currency
FROM exchange_trades
WHERE trade_date IS NOT NULL AND trim(regexp_replace(grade, '\s+', ' ', 'g')) NOT IN ('', '-')
QUALIFY row_number() OVER (
  PARTITION BY trade_date, lower(trim(regexp_replace(producer, '\s+', ' ', 'g'))), upper(trim(regexp_replace(grade, '\s+', ' ', 'g')))
  ORDER BY CAST(loaded_at AS DATE), trade_id) = 1
"""

# The board of the two exchange feeds; workbooks can't be read here.
EXCHANGE_BOARDS = "WITH " + _DEALS + ", trades AS (" + TRADE_INGEST + r"""),
deal_quotes AS (
  SELECT *, CASE WHEN lower(trim(unit)) IN ('t', 'tonne') THEN qty WHEN lower(trim(unit)) = 'kg' THEN qty / 1000 END AS tonnes,
         nullif(regexp_extract(product, '(BN[DKS] [0-9]+/[0-9]+|PMB [0-9]+)', 1), '') AS g
  FROM deals
),
q AS (
  SELECT CAST(date_trunc('week', trade_date) + INTERVAL 4 DAY AS DATE) AS week_friday, 'exchange summary' AS source,
         lower(producer) AS producer, transport, grade, currency, price_avg, volume
  FROM trades
  UNION ALL
  SELECT CAST(date_trunc('week', CAST(deal_ts AS DATE)) + INTERVAL 4 DAY AS DATE), 'exchange deals',
         lower(nullif(trim(regexp_extract(product, ',([^,]*)$', 1)), '')), CAST(NULL AS VARCHAR), g, 'UZS',
         amount / tonnes, tonnes
  FROM deal_quotes WHERE deal_ts IS NOT NULL AND tonnes > 0 AND g IS NOT NULL
),
w AS (
  SELECT week_friday, source, producer, transport, grade, currency,
         CASE WHEN sum(volume) IS NOT NULL AND sum(volume) <> 0
              THEN sum(CASE WHEN price_avg IS NOT NULL AND volume IS NOT NULL THEN price_avg * volume END) / sum(volume)
              ELSE avg(price_avg) END AS price
  FROM q GROUP BY ALL
),
geo AS (
  SELECT lower(trim(producer)) AS producer, arg_min(company, producer_id) AS company, arg_min(cluster, producer_id) AS cluster,
         arg_min(region, producer_id) AS region, arg_min(country, producer_id) AS country
  FROM producers GROUP BY 1
)
SELECT w.week_friday, w.source, g.country, g.cluster, g.region, g.company, w.producer AS shipping_point,
       'exchange' AS basis, w.transport AS price_type, w.grade, w.price, w.currency
FROM w LEFT JOIN geo g ON g.producer = w.producer
"""

DEAL_MARKET_PAGE = "WITH " + _DEALS + r""",
r AS (
  SELECT CAST(date_trunc('week', deal_ts) AS DATE) + 4 AS wf, amount, coalesce(contains(upper(product), 'BND'), false) AS b,
         qty / CASE WHEN lower(trim(unit)) = 'kg' THEN 1000 ELSE 1 END AS t
  FROM deals WHERE deal_ts IS NOT NULL AND qty > 0 AND lower(trim(unit)) IN ('tonne', 't', 'kg')
),
w AS (
  SELECT wf, sum(amount) FILTER (WHERE b) / sum(t) FILTER (WHERE b AND amount IS NOT NULL) AS price,
         coalesce(sum(t) FILTER (WHERE b), 0) AS volume, count(*) FILTER (WHERE b) AS deals, sum(t) AS total FROM r GROUP BY 1
),
y AS (SELECT *, sum(volume) OVER s AS ytd_bnd, sum(total) OVER s AS ytd_all FROM w WINDOW s AS (PARTITION BY year(wf) ORDER BY wf))
SELECT wf AS week_friday, price, volume, deals, price / nullif((SELECT p.price FROM w p WHERE p.wf = y.wf - 7), 0) - 1 AS week_chg,
       price / nullif((SELECT arg_min(p.price, p.wf) FROM w p WHERE year(p.wf) = year(y.wf) AND p.price IS NOT NULL), 0) - 1 AS ytd_chg,
       ytd_bnd, ytd_all,
       (SELECT arg_max(p.ytd_bnd, p.wf) FROM y p WHERE year(p.wf) = year(y.wf) - 1 AND p.wf <= y.wf - 364) AS prev_ytd_bnd,
       (SELECT arg_max(p.ytd_all, p.wf) FROM y p WHERE year(p.wf) = year(y.wf) - 1 AND p.wf <= y.wf - 364) AS prev_ytd_all
FROM y
"""

QUARTERLY_PRICE_TABLE = "WITH " + _FX_DAILY + ", trades AS (" + TRADE_INGEST + r"""),
b AS (SELECT * FROM trades WHERE grade LIKE 'BND%' AND price_avg > 0 AND year(trade_date) BETWEEN 2023 AND 2025),
p AS (
  SELECT 'KZ' AS country, trade_date, 'thousand KZT' AS unit, price_avg / 1000 AS price FROM b WHERE currency = 'KZT'
  UNION ALL SELECT 'UZ', trade_date, 'million UZS', price_avg / 1000000 FROM b WHERE currency = 'UZS'
  UNION ALL SELECT 'RU', trade_date, CASE char_code WHEN 'KZT' THEN 'thousand KZT' ELSE 'million UZS' END,
                   price_avg / rub_per_unit / CASE char_code WHEN 'KZT' THEN 1000 ELSE 1000000 END
    FROM b JOIN daily ON rate_day = trade_date AND char_code IN ('KZT', 'UZS') WHERE currency = 'RUB' AND rub_per_unit <> 0
),
m AS (SELECT country, year(trade_date) AS year, month(trade_date) AS month, unit, min(price) AS lo, avg(price) AS mid, max(price) AS hi FROM p GROUP BY ALL)
SELECT country, year, month, unnest(['min', 'mean', 'max']) AS price_type, unit, unnest([lo, mid, hi]) AS price FROM m
"""
