"""Jobs that compare stores with each other and with their own past."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import stores
from quarry.sources.tables import Tables


def store_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly units of each store beside the same weeks of the year before."""
    return stores.store_year_over_year(Tables(spark, tables_dir).daily_sales)


def store_range_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared and separate items of every two stores, to find stores alike enough to model together."""
    return stores.store_range_overlap(Tables(spark, tables_dir).daily_sales)


def weekly_bestseller_moves(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Best-selling items per store and week, with what entered, dropped out or changed place."""
    return stores.weekly_bestseller_moves(Tables(spark, tables_dir).daily_sales, k)


WEEKLY_BESTSELLER_MOVES_SQL = """
WITH days AS (
  SELECT DISTINCT id, store_nbr, item_nbr, unit_sales, year(date) AS y,
    (dayofyear(date) + dayofweek(date_trunc('year', date)) - 1) // 7 + 1 AS ww
  FROM daily_sales WHERE unit_sales > 0 AND NOT isnan(unit_sales)
), units AS (SELECT y, ww, store_nbr, item_nbr, round(sum(unit_sales), 3) AS units FROM days GROUP BY ALL
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY y, ww, store_nbr ORDER BY units DESC, item_nbr) AS place FROM units
), lists AS (SELECT y, ww, store_nbr, list(item_nbr ORDER BY place) AS best FROM placed WHERE place <= 10 GROUP BY ALL
), ends AS (
  SELECT y, (dayofyear(make_date(y, 12, 31)) + dayofweek(make_date(y, 1, 1)) - 1) // 7 + 1 AS last_ww
  FROM (SELECT DISTINCT unnest([y - 1, y]) AS y FROM lists)
), paired AS (
  SELECT a.*, coalesce(b.best, []) AS previous FROM lists a LEFT JOIN ends e ON e.y = a.y - 1
  LEFT JOIN lists b ON b.store_nbr = a.store_nbr
    AND ((a.ww > 1 AND b.y = a.y AND b.ww = a.ww - 1) OR (a.ww = 1 AND b.y = a.y - 1 AND b.ww = e.last_ww))
)
SELECT CAST(y * 100 + ww AS INTEGER) AS yyyyww, store_nbr, best AS bestsellers,
  list_transform(best, lambda x: CAST(nullif(list_position(previous, x), 0) AS INTEGER)) AS previous_places,
  list_filter(best, lambda x: NOT list_contains(previous, x)) AS entered,
  list_filter(previous, lambda x: NOT list_contains(best, x)) AS dropped
FROM paired
"""

STORE_YEAR_OVER_YEAR_SQL = """
WITH lines AS (
  SELECT DISTINCT id, store_nbr, year(date) AS year, unit_sales,
    (dayofyear(date) + dayofweek(date_trunc('year', date)) - 1) // 7 + 1 AS ww
  FROM daily_sales
), years AS (SELECT DISTINCT store_nbr, year FROM lines
), weekly AS (
  SELECT store_nbr, year, ww, round(sum(unit_sales), 3) AS units
  FROM lines WHERE unit_sales >= 0 AND NOT isnan(unit_sales) GROUP BY ALL
), paired AS (
  SELECT y.store_nbr, y.year, w.ww, a.units, b.units AS previous
  FROM years y CROSS JOIN (SELECT unnest(range(1, 55)) AS ww) w
  LEFT JOIN weekly a ON a.store_nbr = y.store_nbr AND a.year = y.year AND a.ww = w.ww
  LEFT JOIN weekly b ON b.store_nbr = y.store_nbr AND b.year = y.year - 1 AND b.ww = w.ww
)
SELECT store_nbr, CAST(year AS INTEGER) AS year, list(units ORDER BY ww) AS units, list(previous ORDER BY ww) AS previous_units,
  list(round(units - previous, 3) ORDER BY ww) AS change, list(units / nullif(previous, 0) ORDER BY ww) AS ratio,
  sum(units) FILTER (previous IS NOT NULL) / nullif(sum(previous) FILTER (units IS NOT NULL), 0) AS like_for_like
FROM paired GROUP BY store_nbr, year
"""

STORE_RANGE_OVERLAP_SQL = """
WITH sold AS (SELECT DISTINCT store_nbr, item_nbr FROM daily_sales WHERE unit_sales > 0 AND NOT isnan(unit_sales)
), stores AS (SELECT DISTINCT store_nbr FROM sold
), items AS (
  SELECT a.store_nbr AS store_a, b.store_nbr AS store_b, i.item_nbr,
    (a.store_nbr, i.item_nbr) IN (FROM sold) AS in_a, (b.store_nbr, i.item_nbr) IN (FROM sold) AS in_b
  FROM stores a JOIN stores b ON a.store_nbr < b.store_nbr CROSS JOIN (SELECT DISTINCT item_nbr FROM sold) i
)
SELECT store_a, store_b, coalesce(list(item_nbr ORDER BY item_nbr) FILTER (in_a AND in_b), []) AS shared,
  coalesce(list(item_nbr ORDER BY item_nbr) FILTER (in_a AND NOT in_b), []) AS only_a,
  coalesce(list(item_nbr ORDER BY item_nbr) FILTER (in_b AND NOT in_a), []) AS only_b,
  count(*) FILTER (in_a OR in_b) AS n_either, count(*) FILTER (in_a AND in_b) / count(*) FILTER (in_a OR in_b) AS overlap
FROM items GROUP BY store_a, store_b
"""
