"""Reference SQL (DuckDB dialect, raw tables as views) for the flat-file profiles."""

from quarry.plans.retail_sql import WEEKLY_FLAT_FILE_SQL

_FEATURES = [
    "ww", "item_class", "perishable_item", "store_cluster", "weekly_returns", "weekly_transactions",
    "national_ecuador_weekly_holidays", "national_ecuador_weekly_additionals", "national_ecuador_weekly_events",
    "national_ecuador_weekly_bridges", "locale_ambato_weekly_holidays", "locale_quito_weekly_holidays",
    "locale_quito_weekly_additionals", "oil_weekly_avg", "oil_weekly_max", "oil_weekly_min",
]
_NUMERIC = ["weekly_sales", *_FEATURES]
_ALL = [
    "yyyyww", "ww", "store_nbr", "item_nbr", "onpromotion", "weekly_sales", "weekly_returns", "item_family",
    "item_class", "perishable_item", "city", "state", "store_type", "store_cluster", "weekly_transactions",
    "national_ecuador_weekly_holidays", "national_ecuador_weekly_additionals", "national_ecuador_weekly_events",
    "national_ecuador_weekly_bridges", "locale_ambato_weekly_holidays", "locale_quito_weekly_holidays",
    "locale_quito_weekly_additionals", "oil_weekly_avg", "oil_weekly_max", "oil_weekly_min",
]

_LONG = f"""
  SELECT column_name, value FROM (
    SELECT {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _NUMERIC)} FROM ({WEEKLY_FLAT_FILE_SQL})
  ) UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(_NUMERIC)}))
"""

FLAT_FILE_DESCRIBE_SQL = f"""
WITH l AS ({_LONG})
SELECT column_name, CAST(count(value) AS BIGINT) AS n, avg(value) AS mean, stddev_samp(value) AS sd,
  min(value) AS min, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
  quantile_cont(value, 0.75) AS q3, max(value) AS max
FROM l GROUP BY column_name
"""

FLAT_FILE_OUTLIERS_SQL = f"""
WITH l AS ({_LONG}),
f AS (
  SELECT column_name, count(value) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM l GROUP BY column_name
)
SELECT f.column_name, CAST(f.n AS BIGINT) AS n, f.q1, f.q3, f.q1 - 1.5 * (f.q3 - f.q1) AS lower,
  f.q3 + 1.5 * (f.q3 - f.q1) AS upper,
  CAST(count(l.value) FILTER (WHERE l.value < f.q1 - 1.5 * (f.q3 - f.q1) OR l.value > f.q3 + 1.5 * (f.q3 - f.q1)) AS BIGINT) AS outliers,
  CASE WHEN f.n > 0 THEN count(l.value) FILTER (WHERE l.value < f.q1 - 1.5 * (f.q3 - f.q1) OR l.value > f.q3 + 1.5 * (f.q3 - f.q1)) / f.n END AS rate
FROM f JOIN l ON l.column_name = f.column_name
GROUP BY f.column_name, f.n, f.q1, f.q3
"""

_NULL_COUNTS = ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in _ALL)
_ANY_NULL = " OR ".join(f"{c} IS NULL" for c in _ALL)

FLAT_FILE_MISSINGNESS_SQL = f"""
WITH flat AS ({WEEKLY_FLAT_FILE_SQL}),
a AS (SELECT count(*) AS n_rows, count(*) FILTER (WHERE NOT ({_ANY_NULL})) AS complete_rows, {_NULL_COUNTS} FROM flat),
l AS (UNPIVOT a ON {", ".join(_ALL)} INTO NAME column_name VALUE nulls)
SELECT CAST(row_number() OVER (ORDER BY nulls DESC, column_name ASC) AS INTEGER) AS rank, column_name,
  CAST(nulls AS BIGINT) AS nulls, round_even(100.0 * nulls / n_rows, 1) AS pct, CAST(complete_rows AS BIGINT) AS complete_rows,
  round_even(100.0 * complete_rows / n_rows, 1) AS complete_pct
FROM l WHERE nulls > 0
"""

_NULL_CELLS = " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in _ALL)

FLAT_FILE_MISSING_ROWS_SQL = f"""
WITH flat AS ({WEEKLY_FLAT_FILE_SQL})
SELECT CAST({_NULL_CELLS} AS INTEGER) AS missing_cells, ({_NULL_CELLS}) / 25.0 AS missing_fraction,
  CAST(count(*) AS BIGINT) AS rows
FROM flat GROUP BY 1, 2
"""

FLAT_FILE_MISSING_FLAGS_SQL = f"""
WITH flat AS ({WEEKLY_FLAT_FILE_SQL})
SELECT yyyyww, store_nbr, item_nbr, onpromotion, weekly_returns,
  {", ".join(f"CAST({c} IS NULL AS INTEGER) AS {c}_missing" for c in _ALL)}
FROM flat
"""

DAILY_SALES_PROFILE_SQL = """
WITH c AS (
  SELECT count(*) AS n_rows,
    count(*) FILTER (WHERE id IS NULL) AS n_id, count(DISTINCT id) AS d_id,
    count(*) FILTER (WHERE date IS NULL) AS n_date, count(DISTINCT date) AS d_date,
    count(*) FILTER (WHERE store_nbr IS NULL) AS n_store, count(DISTINCT store_nbr) AS d_store,
    count(*) FILTER (WHERE item_nbr IS NULL) AS n_item, count(DISTINCT item_nbr) AS d_item,
    count(*) FILTER (WHERE unit_sales IS NULL) AS n_units, count(DISTINCT unit_sales) AS d_units,
    count(*) FILTER (WHERE onpromotion IS NULL) AS n_promo, count(DISTINCT onpromotion) AS d_promo,
    count(*) FILTER (WHERE loaded_at IS NULL) AS n_loaded, count(DISTINCT loaded_at) AS d_loaded
  FROM daily_sales
)
SELECT * FROM (
  SELECT 1 AS position, 'id' AS column_name, 'bigint' AS type, n_rows AS rows, n_id AS nulls, d_id AS distinct_values FROM c
  UNION ALL SELECT 2, 'date', 'date', n_rows, n_date, d_date FROM c
  UNION ALL SELECT 3, 'store_nbr', 'bigint', n_rows, n_store, d_store FROM c
  UNION ALL SELECT 4, 'item_nbr', 'bigint', n_rows, n_item, d_item FROM c
  UNION ALL SELECT 5, 'unit_sales', 'double', n_rows, n_units, d_units FROM c
  UNION ALL SELECT 6, 'onpromotion', 'boolean', n_rows, n_promo, d_promo FROM c
  UNION ALL SELECT 7, 'loaded_at', 'timestamp', n_rows, n_loaded, d_loaded FROM c
)
"""

REFERENCE_SQL = {
    "flat_file_describe": FLAT_FILE_DESCRIBE_SQL,
    "flat_file_outliers": FLAT_FILE_OUTLIERS_SQL,
    "flat_file_missingness": FLAT_FILE_MISSINGNESS_SQL,
    "flat_file_missing_rows": FLAT_FILE_MISSING_ROWS_SQL,
    "flat_file_missing_flags": FLAT_FILE_MISSING_FLAGS_SQL,
    "daily_sales_profile": DAILY_SALES_PROFILE_SQL,
}

_LEVEL_FEATURES = [c for c in _ALL if c not in ("yyyyww", "weekly_sales", "weekly_returns", "weekly_transactions") and not c.startswith("oil")]

SALES_BY_FEATURE_LEVEL_SQL = f"""
WITH flat AS (
  SELECT * REPLACE (
    CASE WHEN national_ecuador_weekly_additionals > 2 THEN 2 ELSE national_ecuador_weekly_additionals END AS national_ecuador_weekly_additionals,
    CASE WHEN national_ecuador_weekly_events > 3 THEN 3 ELSE national_ecuador_weekly_events END AS national_ecuador_weekly_events
  ), CASE WHEN yyyyww BETWEEN 201616 AND 201619 THEN 1 ELSE 0 END AS eq_impact FROM ({WEEKLY_FLAT_FILE_SQL})
), l AS ({" UNION ALL ".join(f"SELECT '{c}' AS feature, CAST({c} AS VARCHAR) AS level, ln(1 + weekly_sales) AS y FROM flat" for c in [*_LEVEL_FEATURES, "eq_impact"])})
SELECT feature, level, count(*) AS n, avg(y) AS mean, min(y) AS min, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.5) AS median,
  quantile_cont(y, 0.75) AS q3, max(y) AS max
FROM l GROUP BY feature, level
"""
