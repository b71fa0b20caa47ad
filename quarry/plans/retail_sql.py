"""Reference SQL (DuckDB dialect, raw tables as views) stating what the retail jobs return.

Each constant is the whole answer of the job it is named after; the test suite runs both and
compares rows. They are written the straightforward way on purpose (self-joins, DISTINCT), as a
second derivation independent of the Spark plans.
"""


def _ww(d: str) -> str:
    """Sunday-based week of year, 1 January in week 1 (DuckDB's dayofweek counts Sunday as 0)."""
    return f"CAST((dayofyear({d}) + dayofweek(date_trunc('year', {d})) - 1) // 7 + 1 AS INTEGER)"


def _yw(d: str) -> str:
    return f"CAST(year({d}) * 100 + (dayofyear({d}) + dayofweek(date_trunc('year', {d})) - 1) // 7 + 1 AS INTEGER)"


WEEKLY_TRANSACTIONS_SQL = f"""
WITH days AS (SELECT DISTINCT date, store_nbr, transactions FROM store_traffic)
SELECT {_yw('date')} AS yyyyww, store_nbr, CAST(SUM(transactions) AS BIGINT) AS weekly_transactions
FROM days GROUP BY 1, 2
"""

WEEKLY_SALES_RETURNS_SQL = f"""
WITH lines AS (
  SELECT DISTINCT id, date, store_nbr, item_nbr, unit_sales, onpromotion
  FROM daily_sales WHERE unit_sales IS NOT NULL
), keyed AS (
  SELECT *, {_ww('date')} AS ww, {_yw('date')} AS yyyyww FROM lines
), s AS (
  SELECT yyyyww, ww, store_nbr, item_nbr, onpromotion, SUM(unit_sales) AS weekly_sales
  FROM keyed WHERE unit_sales >= 0 GROUP BY ALL
), r AS (
  SELECT yyyyww, store_nbr, item_nbr, onpromotion, SUM(unit_sales) AS weekly_returns
  FROM keyed WHERE unit_sales < 0 GROUP BY ALL
)
SELECT DISTINCT s.yyyyww, s.ww, s.store_nbr, s.item_nbr, s.onpromotion, s.weekly_sales, r.weekly_returns
FROM s LEFT JOIN r ON s.yyyyww = r.yyyyww AND s.store_nbr = r.store_nbr AND s.item_nbr = r.item_nbr
"""

WEEKLY_PRICE_STATS_SQL = f"""
WITH p AS (
  SELECT {_yw('date')} AS yyyyww, CASE WHEN isnan(dcoilwtico) THEN NULL ELSE dcoilwtico END AS price
  FROM oil_prices
), s AS (
  -- exact mean: prices as integers of 1e-10, rounded half away from zero to cents
  SELECT yyyyww, SUM(CAST(CAST(price AS DECIMAL(24, 10)) * 10000000000 AS HUGEINT)) AS q,
         CAST(count(price) AS HUGEINT) AS n, max(price) AS oil_weekly_max, min(price) AS oil_weekly_min
  FROM p GROUP BY yyyyww
)
SELECT yyyyww,
       CASE WHEN n > 0 THEN CAST(CAST(sign(q) * ((2 * abs(q) + n * 100000000) // (2 * n * 100000000)) AS DECIMAL(18, 0))
                                 * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(18, 2)) END AS oil_weekly_avg,
       oil_weekly_max, oil_weekly_min
FROM s
"""

_RULES = [
    ("national_ecuador_weekly_holidays", "Ecuador", "Holiday"),
    ("national_ecuador_weekly_additionals", "Ecuador", "Additional"),
    ("national_ecuador_weekly_events", "Ecuador", "Event"),
    ("national_ecuador_weekly_bridges", "Ecuador", "Bridge"),
    ("locale_ambato_weekly_holidays", "Ambato", "Holiday"),
    ("locale_quito_weekly_holidays", "Quito", "Holiday"),
    ("locale_quito_weekly_additionals", "Quito", "Additional"),
]
_HOLIDAY_COUNTERS = ",\n".join(
    f"  CAST(count(*) FILTER (WHERE NOT transferred AND locale_name = '{loc}' AND type = '{typ}') AS BIGINT) AS {name}"
    for name, loc, typ in _RULES
)

WEEKLY_HOLIDAY_COUNTS_SQL = f"""
WITH h AS (SELECT DISTINCT *, {_yw('date')} AS yyyyww FROM holidays_events)
SELECT yyyyww,
{_HOLIDAY_COUNTERS}
FROM h GROUP BY yyyyww
"""

_HOLIDAY_FILLED = ",\n".join(f"  COALESCE(h.{name}, 0) AS {name}" for name, _, _ in _RULES)

WEEKLY_FLAT_FILE_SQL = f"""
WITH sr AS ({WEEKLY_SALES_RETURNS_SQL}),
tx AS ({WEEKLY_TRANSACTIONS_SQL}),
h AS ({WEEKLY_HOLIDAY_COUNTS_SQL}),
o AS ({WEEKLY_PRICE_STATS_SQL})
SELECT sr.yyyyww, sr.ww, sr.store_nbr, sr.item_nbr, sr.onpromotion, sr.weekly_sales, sr.weekly_returns,
  p.family AS item_family, p.class AS item_class, p.perishable AS perishable_item,
  st.city, st.state, st.type AS store_type, st.cluster AS store_cluster,
  tx.weekly_transactions,
{_HOLIDAY_FILLED},
  o.oil_weekly_avg, o.oil_weekly_max, o.oil_weekly_min
FROM sr
LEFT JOIN products p ON p.item_nbr = sr.item_nbr
LEFT JOIN stores st ON st.store_nbr = sr.store_nbr
LEFT JOIN tx ON tx.yyyyww = sr.yyyyww AND tx.store_nbr = sr.store_nbr
LEFT JOIN h ON h.yyyyww = sr.yyyyww
LEFT JOIN o ON o.yyyyww = sr.yyyyww
"""

STORE_TOTALS_SQL = f"""
WITH tx AS ({WEEKLY_TRANSACTIONS_SQL}),
t AS (SELECT store_nbr, CAST(SUM(weekly_transactions) AS BIGINT) AS total_transactions FROM tx GROUP BY store_nbr)
SELECT t.store_nbr, t.total_transactions, s.city, s.type AS store_type, s.cluster AS store_cluster,
  CAST(row_number() OVER (ORDER BY t.total_transactions ASC NULLS LAST, t.store_nbr ASC) AS INTEGER) AS rank_asc
FROM t LEFT JOIN stores s ON s.store_nbr = t.store_nbr
"""

FAMILY_PROFILE_SQL = f"""
WITH flat AS ({WEEKLY_FLAT_FILE_SQL})
SELECT item_family, CAST(count(*) AS BIGINT) AS fact_rows, CAST(count(DISTINCT item_nbr) AS BIGINT) AS items
FROM flat GROUP BY item_family
"""

SEGMENT_EXPORT_SQL = f"""
WITH flat AS ({WEEKLY_FLAT_FILE_SQL})
SELECT yyyyww, ww, store_nbr, item_nbr, onpromotion, weekly_sales, weekly_returns, item_class, perishable_item,
  city, state, weekly_transactions,
  national_ecuador_weekly_holidays, national_ecuador_weekly_additionals, national_ecuador_weekly_events,
  national_ecuador_weekly_bridges, locale_ambato_weekly_holidays, locale_quito_weekly_holidays,
  locale_quito_weekly_additionals, oil_weekly_avg, oil_weekly_max, oil_weekly_min
FROM flat WHERE contains(upper(trim(item_family)), 'SEAFOOD')
"""

SALES_CALENDAR_SQL = f"""
SELECT date, {_ww('date')} AS ww, {_yw('date')} AS yyyyww, CAST(count(DISTINCT id) AS BIGINT) AS lines
FROM daily_sales GROUP BY date
"""

TOP_ITEMS_PER_STORE_SQL = """
WITH lines AS (SELECT DISTINCT id, store_nbr, item_nbr, unit_sales FROM daily_sales),
u AS (SELECT store_nbr, item_nbr, SUM(unit_sales) AS units FROM lines WHERE unit_sales >= 0 GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY store_nbr ORDER BY units DESC, item_nbr ASC) AS INTEGER) AS rank FROM u)
SELECT store_nbr, rank, item_nbr, units FROM r WHERE rank <= 10
"""

FAMILY_RETURN_SHARE_SQL = """
WITH lines AS (SELECT DISTINCT id, item_nbr, unit_sales FROM daily_sales WHERE unit_sales IS NOT NULL)
SELECT upper(trim(p.family)) AS family, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(*) FILTER (WHERE l.unit_sales < 0) AS BIGINT) AS return_lines,
  count(*) FILTER (WHERE l.unit_sales < 0) / count(*) AS return_share
FROM lines l LEFT JOIN products p ON p.item_nbr = l.item_nbr
GROUP BY 1
"""

UNITS_PER_TRANSACTION_SQL = f"""
WITH lines AS (SELECT DISTINCT id, date, store_nbr, unit_sales FROM daily_sales),
u AS (
  SELECT {_yw('date')} AS yyyyww, store_nbr,
         COALESCE(SUM(unit_sales) FILTER (WHERE unit_sales >= 0), 0.0) AS units
  FROM lines GROUP BY 1, 2
),
tx AS ({WEEKLY_TRANSACTIONS_SQL})
SELECT u.yyyyww, u.store_nbr, u.units, tx.weekly_transactions,
  CASE WHEN tx.weekly_transactions <> 0 THEN u.units / tx.weekly_transactions END AS ratio,
  CASE WHEN tx.weekly_transactions IS NULL THEN 'no_traffic' WHEN tx.weekly_transactions = 0 THEN 'zero_traffic' END AS reason
FROM u LEFT JOIN tx ON tx.yyyyww = u.yyyyww AND tx.store_nbr = u.store_nbr
"""

STORE_DIRECTORY_SQL = """
WITH labels(type, type_label) AS (
  VALUES ('A', 'Hypermarket'), ('B', 'Supermarket'), ('C', 'Neighbourhood'), ('D', 'Express'), ('E', 'Kiosk')
), lines AS (SELECT store_nbr, count(DISTINCT id) AS n FROM daily_sales GROUP BY store_nbr)
SELECT s.store_nbr, upper(trim(s.city)) AS city_clean, upper(trim(s.city)) || ', ' || s.state AS location,
  COALESCE(l.type_label, 'Unknown') AS type_label, CAST(COALESCE(n.n, 0) AS BIGINT) AS sale_lines
FROM stores s LEFT JOIN labels l ON l.type = s.type LEFT JOIN lines n ON n.store_nbr = s.store_nbr
"""

SALES_OUTLIER_MASK_SQL = """
WITH lines AS (SELECT DISTINCT id, date, store_nbr, item_nbr, unit_sales FROM daily_sales)
SELECT id, date, store_nbr, item_nbr,
  CASE WHEN NOT isnan(unit_sales) AND abs(unit_sales) <= 1000 THEN unit_sales END AS unit_sales_clean,
  unit_sales IS NOT NULL AND NOT (NOT isnan(unit_sales) AND abs(unit_sales) <= 1000) AS masked
FROM lines
"""

WEEKLY_PRICE_GAP_FILL_SQL = f"""
WITH w AS ({WEEKLY_PRICE_STATS_SQL}),
o AS (SELECT yyyyww, CAST(oil_weekly_avg AS DOUBLE) AS a FROM w),
f AS (
  SELECT o.yyyyww, o.a,
    (SELECT p.a FROM o p WHERE p.yyyyww < o.yyyyww AND p.a IS NOT NULL ORDER BY p.yyyyww DESC LIMIT 1) AS prev
  FROM o
)
SELECT yyyyww, COALESCE(a, prev) AS oil_weekly_avg_filled, (a IS NULL AND prev IS NOT NULL) AS was_filled FROM f
"""

DAILY_SALES_INGEST_SQL = """
WITH lines AS (SELECT DISTINCT * FROM daily_sales)
SELECT l.id, l.date, l.store_nbr, l.item_nbr, l.unit_sales, l.onpromotion, l.loaded_at
FROM lines l
WHERE l.unit_sales IS NOT NULL AND NOT isnan(l.unit_sales)
  AND l.store_nbr IN (SELECT store_nbr FROM stores)
  AND l.item_nbr IN (SELECT item_nbr FROM products)
"""

NAIVE_FORECAST_METRICS_SQL = f"""
WITH lines AS (SELECT DISTINCT id, date, store_nbr, item_nbr, unit_sales FROM daily_sales WHERE unit_sales IS NOT NULL),
u AS (
  SELECT {_yw('date')} AS yyyyww, store_nbr, item_nbr, SUM(unit_sales) FILTER (WHERE unit_sales >= 0) AS units
  FROM lines GROUP BY 1, 2, 3
),
k AS (
  SELECT *, CASE WHEN yyyyww % 100 > 1 THEN yyyyww - 1
                 ELSE {_yw("make_date(CAST(yyyyww // 100 - 1 AS BIGINT), 12, 31)")} END AS prev
  FROM u
),
p AS (
  SELECT k.yyyyww // 100 AS year, k.units, q.units AS predicted
  FROM k LEFT JOIN u q ON q.store_nbr = k.store_nbr AND q.item_nbr = k.item_nbr AND q.yyyyww = k.prev
),
v AS (SELECT *, (units IS NOT NULL AND predicted IS NOT NULL) AS ok FROM p),
m AS (
  SELECT year, count(*) AS n, count(*) FILTER (WHERE ok) AS n_valid,
    SUM(CASE WHEN ok THEN (units - predicted) ^ 2 END) AS sse,
    AVG(CASE WHEN ok THEN (ln(1 + predicted) - ln(1 + units)) ^ 2 END) AS msle,
    AVG(CASE WHEN ok THEN units END) AS mu
  FROM v GROUP BY year
),
d AS (
  SELECT v.year, SUM(CASE WHEN ok THEN (units - m.mu) ^ 2 END) AS sst,
         SUM(CASE WHEN ok THEN (predicted - m.mu) ^ 2 END) AS spread
  FROM v JOIN m ON m.year = v.year GROUP BY v.year
)
SELECT CAST(m.year AS INTEGER) AS year, CAST(n AS BIGINT) AS n, CAST(n_valid AS BIGINT) AS n_valid,
  CASE WHEN n_valid > 0 THEN sqrt(sse / n_valid) END AS rmse,
  CASE WHEN n_valid > 0 THEN sqrt(msle) END AS rmsle,
  CASE WHEN n_valid > 0 THEN msle END AS msle,
  CASE WHEN n_valid > 0 AND sst > 0 THEN 1 - sse / sst END AS r2,
  CASE WHEN n_valid > 0 AND spread > 0 THEN 1 - sse / spread END AS r2_pred_spread
FROM m JOIN d ON d.year = m.year
"""

WEEKLY_FAMILY_SALES_SQL = f"""
WITH lines AS (SELECT DISTINCT id, date, store_nbr, item_nbr, unit_sales FROM daily_sales)
SELECT {_yw('l.date')} AS yyyyww, l.store_nbr, upper(trim(p.family)) AS family,
  COALESCE(SUM(l.unit_sales) FILTER (WHERE l.unit_sales >= 0), 0.0) AS units_sold,
  COALESCE(SUM(l.unit_sales) FILTER (WHERE l.unit_sales < 0), 0.0) AS units_returned,
  CAST(count(*) AS BIGINT) AS lines
FROM lines l LEFT JOIN products p ON p.item_nbr = l.item_nbr
GROUP BY 1, 2, 3
"""

REFERENCE_SQL = {
    "weekly_family_sales": WEEKLY_FAMILY_SALES_SQL,
    "weekly_transactions": WEEKLY_TRANSACTIONS_SQL,
    "weekly_sales_returns": WEEKLY_SALES_RETURNS_SQL,
    "weekly_price_stats": WEEKLY_PRICE_STATS_SQL,
    "weekly_holiday_counts": WEEKLY_HOLIDAY_COUNTS_SQL,
    "weekly_flat_file": WEEKLY_FLAT_FILE_SQL,
    "store_totals": STORE_TOTALS_SQL,
    "family_profile": FAMILY_PROFILE_SQL,
    "segment_export": SEGMENT_EXPORT_SQL,
    "sales_calendar": SALES_CALENDAR_SQL,
    "top_items_per_store": TOP_ITEMS_PER_STORE_SQL,
    "family_return_share": FAMILY_RETURN_SHARE_SQL,
    "units_per_transaction": UNITS_PER_TRANSACTION_SQL,
    "store_directory": STORE_DIRECTORY_SQL,
    "sales_outlier_mask": SALES_OUTLIER_MASK_SQL,
    "weekly_price_gap_fill": WEEKLY_PRICE_GAP_FILL_SQL,
    "daily_sales_ingest": DAILY_SALES_INGEST_SQL,
    "naive_forecast_metrics": NAIVE_FORECAST_METRICS_SQL,
}
