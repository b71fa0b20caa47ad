"""Reference SQL (DuckDB dialect, raw tables as views) stating what the passenger jobs return."""


def _rate(select_key: str, key: str) -> str:
    return f"""
SELECT {select_key} AS {key}, CAST(count(*) AS BIGINT) AS n, CAST(sum(survived) AS BIGINT) AS survivors,
  sum(survived) / count(*) AS rate
FROM passengers GROUP BY 1
"""


_AGE_BAND = """CASE WHEN age IS NULL THEN '18-59' WHEN age < 6 THEN '0-5' WHEN age < 13 THEN '6-12'
  WHEN age < 18 THEN '13-17' WHEN age < 60 THEN '18-59' ELSE '60+' END"""
_TITLE = r"""CASE WHEN regexp_matches(name, '(^|[^\p{L}])Mrs([^\p{L}]|$)') THEN 'Mrs'
  WHEN regexp_matches(name, '(^|[^\p{L}])Mr([^\p{L}]|$)') THEN 'Mr'
  WHEN regexp_matches(name, '(^|[^\p{L}])Miss([^\p{L}]|$)') THEN 'Miss'
  WHEN regexp_matches(name, '(^|[^\p{L}])Master([^\p{L}]|$)') THEN 'Master' ELSE 'Other' END"""

SURVIVAL_BY_GROUP_SQL = """
SELECT 'all' AS grouping, NULL::VARCHAR AS sex, NULL::INTEGER AS pclass, CAST(count(*) AS BIGINT) AS n,
  CAST(sum(survived) AS BIGINT) AS survivors, sum(survived) / count(*) AS rate FROM passengers
UNION ALL
SELECT 'sex', sex, NULL, count(*), sum(survived), sum(survived) / count(*) FROM passengers GROUP BY sex
UNION ALL
SELECT 'pclass', NULL, pclass, count(*), sum(survived), sum(survived) / count(*) FROM passengers GROUP BY pclass
UNION ALL
SELECT 'sex_pclass', sex, pclass, count(*), sum(survived), sum(survived) / count(*) FROM passengers GROUP BY sex, pclass
"""

AGE_BAND_SURVIVAL_SQL = _rate(_AGE_BAND, "age_band")
TRAVEL_ALONE_SURVIVAL_SQL = _rate("CAST(sib_sp + parch = 0 AS INTEGER)", "travel_alone")
GRATIS_FARE_SURVIVAL_SQL = _rate("CAST(fare = 0 AS INTEGER)", "gratis")
TITLE_SURVIVAL_SQL = _rate(_TITLE, "title")

_FARE_GROUPS = """
  SELECT p.*, q.q1, q.q3,
    CASE WHEN p.fare > q.q3 THEN 'Overpaid' WHEN p.fare < q.q1 THEN 'Underpaid' ELSE 'Normal' END AS fare_group
  FROM passengers p JOIN (
    SELECT pclass, quantile_cont(fare, 0.25) AS q1, quantile_cont(fare, 0.75) AS q3 FROM passengers GROUP BY pclass
  ) q ON q.pclass = p.pclass
"""

FARE_GROUP_SURVIVAL_SQL = f"""
WITH g AS ({_FARE_GROUPS})
SELECT pclass, fare_group, q1, q3, CAST(count(*) AS BIGINT) AS n, CAST(sum(survived) AS BIGINT) AS survivors,
  sum(survived) / count(*) AS rate
FROM g GROUP BY pclass, fare_group, q1, q3
"""

SURVIVAL_COHORT_REPORT_SQL = f"""
WITH g AS ({_FARE_GROUPS}),
l AS (
  SELECT 'all' AS dimension, 'all' AS level, survived FROM g
  UNION ALL SELECT 'sex', sex, survived FROM g
  UNION ALL SELECT 'pclass', CAST(pclass AS VARCHAR), survived FROM g
  UNION ALL SELECT 'age_band', {_AGE_BAND}, survived FROM g
  UNION ALL SELECT 'travel_alone', CAST(CAST(sib_sp + parch = 0 AS INTEGER) AS VARCHAR), survived FROM g
  UNION ALL SELECT 'gratis', CAST(CAST(fare = 0 AS INTEGER) AS VARCHAR), survived FROM g
  UNION ALL SELECT 'title', {_TITLE}, survived FROM g
  UNION ALL SELECT 'pclass_fare_group', CAST(pclass AS VARCHAR) || '|' || fare_group, survived FROM g
)
SELECT dimension, level, CAST(count(*) AS BIGINT) AS n, CAST(sum(survived) AS BIGINT) AS survivors,
  sum(survived) / count(*) AS rate
FROM l GROUP BY dimension, level
"""

NAME_WORD_FREQUENCY_SQL = r"""
WITH w AS (
  SELECT unnest(string_split_regex(regexp_replace(name, '[!"#$%&''()*+,\-./:;<=>?@\[\\\]^_`{|}~]', '', 'g'), '\s+')) AS word
  FROM passengers
), c AS (SELECT word, count(*) AS quantity FROM w WHERE word <> '' GROUP BY word),
r AS (SELECT CAST(row_number() OVER (ORDER BY quantity DESC, word ASC) AS INTEGER) AS rank, word,
             CAST(quantity AS BIGINT) AS quantity FROM c)
SELECT * FROM r WHERE rank <= 20
"""

PASSENGER_AGE_HISTOGRAM_SQL = """
WITH s AS (SELECT min(age) AS lo, max(age) AS hi FROM passengers),
b AS (SELECT CAST(range + 1 AS INTEGER) AS bin FROM range(10)),
v AS (
  SELECT CAST(CASE WHEN s.hi > s.lo THEN least(floor((p.age - s.lo) / ((s.hi - s.lo) / 10.0)) + 1, 10) ELSE 1 END AS INTEGER) AS bin
  FROM passengers p, s WHERE p.age IS NOT NULL
),
c AS (SELECT bin, count(*) AS n FROM v GROUP BY bin)
SELECT b.bin, s.lo + (b.bin - 1) * (s.hi - s.lo) / 10.0 AS lower, s.lo + b.bin * (s.hi - s.lo) / 10.0 AS upper,
  CAST(COALESCE(c.n, 0) AS BIGINT) AS count
FROM b, s LEFT JOIN c ON c.bin = b.bin WHERE s.lo IS NOT NULL AND (s.hi > s.lo OR b.bin = 1)
"""

FARE_BOXPLOT_STATS_SQL = """
WITH q AS (
  SELECT pclass, count(fare) AS n, quantile_cont(fare, 0.25) AS q1, quantile_cont(fare, 0.5) AS median,
         quantile_cont(fare, 0.75) AS q3
  FROM passengers WHERE fare IS NOT NULL GROUP BY pclass
)
SELECT q.pclass, CAST(q.n AS BIGINT) AS n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
  min(p.fare) FILTER (WHERE p.fare >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
  max(p.fare) FILTER (WHERE p.fare <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
  CAST(count(*) FILTER (WHERE p.fare < q.q1 - 1.5 * (q.q3 - q.q1) OR p.fare > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT) AS outliers
FROM q JOIN passengers p ON p.pclass = q.pclass AND p.fare IS NOT NULL
GROUP BY q.pclass, q.n, q.q1, q.median, q.q3
"""

FARE_AGE_TREND_SQL = """
SELECT pclass, CAST(regr_count(fare, age) AS BIGINT) AS n,
  CASE WHEN regr_count(fare, age) >= 2 AND regr_sxx(fare, age) > 0 THEN regr_slope(fare, age) END AS slope,
  CASE WHEN regr_count(fare, age) >= 2 AND regr_sxx(fare, age) > 0 THEN regr_intercept(fare, age) END AS intercept,
  CASE WHEN regr_count(fare, age) >= 2 AND regr_sxx(fare, age) > 0 THEN regr_r2(fare, age) END AS r2
FROM passengers GROUP BY pclass
"""

PASSENGER_LEVEL_SUMMARY_SQL = """
WITH l AS (
  SELECT 'sex' AS attribute, sex AS level, survived FROM passengers
  UNION ALL SELECT 'pclass', CAST(pclass AS VARCHAR), survived FROM passengers
  UNION ALL SELECT 'embarked', embarked, survived FROM passengers
  UNION ALL SELECT 'sib_sp', CAST(sib_sp AS VARCHAR), survived FROM passengers
  UNION ALL SELECT 'parch', CAST(parch AS VARCHAR), survived FROM passengers
)
SELECT attribute, level, CAST(count(*) AS BIGINT) AS n, CAST(sum(survived) AS BIGINT) AS survivors,
  sum(survived) / count(*) AS rate, count(*) / (SELECT count(*) FROM passengers) AS share
FROM l GROUP BY attribute, level
"""

FARE_BY_AGE_MISSINGNESS_SQL = """
SELECT age IS NULL AS age_missing, CAST(count(fare) AS BIGINT) AS n, avg(fare) AS mean, stddev_samp(fare) AS sd,
  quantile_cont(fare, 0.25) AS q1, quantile_cont(fare, 0.5) AS median, quantile_cont(fare, 0.75) AS q3
FROM passengers GROUP BY 1
"""

PASSENGER_CODES_SQL = """
WITH s AS (SELECT sex, CAST(row_number() OVER (ORDER BY sex) AS INTEGER) AS c FROM (SELECT DISTINCT sex FROM passengers WHERE sex IS NOT NULL)),
e AS (SELECT embarked, CAST(row_number() OVER (ORDER BY embarked) AS INTEGER) AS c FROM (SELECT DISTINCT embarked FROM passengers WHERE embarked IS NOT NULL))
SELECT p.passenger_id, s.c AS sex_code, e.c AS embarked_code,
  CAST(CASE WHEN p.sib_sp > 3 THEN 3 ELSE p.sib_sp END AS INTEGER) AS sib_sp_capped,
  CASE WHEN p.cabin IS NOT NULL AND p.cabin <> '' THEN 1 ELSE 2 END AS cabin_level
FROM passengers p LEFT JOIN s ON s.sex = p.sex LEFT JOIN e ON e.embarked = p.embarked
"""

PASSENGER_ONE_HOT_SQL = """
SELECT passenger_id,
  CAST(sex = 'female' AS INTEGER) AS sex_female, CAST(sex = 'male' AS INTEGER) AS sex_male,
  CAST(pclass = 1 AS INTEGER) AS pclass_1, CAST(pclass = 2 AS INTEGER) AS pclass_2, CAST(pclass = 3 AS INTEGER) AS pclass_3,
  CAST(embarked = 'C' AS INTEGER) AS embarked_c, CAST(embarked = 'Q' AS INTEGER) AS embarked_q,
  CAST(embarked = 'S' AS INTEGER) AS embarked_s
FROM passengers
"""

FARE_MIN_MAX_SCALE_SQL = """
WITH b AS (SELECT min(fare) AS f0, max(fare) AS f1, min(age) AS a0, max(age) AS a1 FROM passengers)
SELECT passenger_id,
  CASE WHEN f1 > f0 THEN (fare - f0) / (f1 - f0) END AS fare_scaled,
  CASE WHEN a1 > a0 THEN (age - a0) / (a1 - a0) END AS age_scaled
FROM passengers, b
"""

AGE_DENSITY_BY_OUTCOME_SQL = """
WITH s AS (
  SELECT survived, count(age) AS n, stddev_samp(age) AS sd, min(age) AS lo, max(age) AS hi,
    0.9 * least(stddev_samp(age), (quantile_cont(age, 0.75) - quantile_cont(age, 0.25)) / 1.34) * pow(count(age), -0.2) AS bw
  FROM passengers WHERE age IS NOT NULL GROUP BY survived
), g AS (
  SELECT s.*, CAST(r.range AS INTEGER) AS grid_no,
    (s.lo - 3 * s.bw) + r.range * ((s.hi + 3 * s.bw) - (s.lo - 3 * s.bw)) / 511.0 AS x
  FROM s, range(512) r WHERE s.n >= 2 AND s.bw > 0
)
SELECT g.survived, g.grid_no, g.x,
  sum(exp(-0.5 * ((g.x - p.age) / g.bw) ^ 2) / 2.5066282746310002) / (g.n * g.bw) AS density, g.bw
FROM g JOIN passengers p ON p.survived = g.survived AND p.age IS NOT NULL
GROUP BY g.survived, g.grid_no, g.x, g.n, g.bw
"""

REFERENCE_SQL = {
    "survival_by_group": SURVIVAL_BY_GROUP_SQL,
    "age_band_survival": AGE_BAND_SURVIVAL_SQL,
    "travel_alone_survival": TRAVEL_ALONE_SURVIVAL_SQL,
    "gratis_fare_survival": GRATIS_FARE_SURVIVAL_SQL,
    "title_survival": TITLE_SURVIVAL_SQL,
    "fare_group_survival": FARE_GROUP_SURVIVAL_SQL,
    "survival_cohort_report": SURVIVAL_COHORT_REPORT_SQL,
    "name_word_frequency": NAME_WORD_FREQUENCY_SQL,
    "passenger_age_histogram": PASSENGER_AGE_HISTOGRAM_SQL,
    "fare_boxplot_stats": FARE_BOXPLOT_STATS_SQL,
    "fare_age_trend": FARE_AGE_TREND_SQL,
    "passenger_level_summary": PASSENGER_LEVEL_SUMMARY_SQL,
    "fare_by_age_missingness": FARE_BY_AGE_MISSINGNESS_SQL,
    "passenger_codes": PASSENGER_CODES_SQL,
    "passenger_one_hot": PASSENGER_ONE_HOT_SQL,
    "fare_min_max_scale": FARE_MIN_MAX_SCALE_SQL,
    "age_density_by_outcome": AGE_DENSITY_BY_OUTCOME_SQL,
}
