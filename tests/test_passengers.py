import pytest
from pyspark.sql import functions as F

from quarry.operators import cohorts as K
from quarry.operators import profiling as P
from quarry.operators.quantiles import quantiles
from quarry.plans import passengers as J
from quarry.plans import passengers_sql as Q
from tests.oracle import assert_same_rows

JOBS = [
    ("survival_by_group", J.survival_by_group, Q.SURVIVAL_BY_GROUP_SQL),
    ("age_band_survival", J.age_band_survival, Q.AGE_BAND_SURVIVAL_SQL),
    ("travel_alone_survival", J.travel_alone_survival, Q.TRAVEL_ALONE_SURVIVAL_SQL),
    ("gratis_fare_survival", J.gratis_fare_survival, Q.GRATIS_FARE_SURVIVAL_SQL),
    ("title_survival", J.title_survival, Q.TITLE_SURVIVAL_SQL),
    ("fare_group_survival", J.fare_group_survival, Q.FARE_GROUP_SURVIVAL_SQL),
    ("survival_cohort_report", J.survival_cohort_report, Q.SURVIVAL_COHORT_REPORT_SQL),
    ("name_word_frequency", J.name_word_frequency, Q.NAME_WORD_FREQUENCY_SQL),
    ("passenger_age_histogram", J.passenger_age_histogram, Q.PASSENGER_AGE_HISTOGRAM_SQL),
    ("fare_boxplot_stats", J.fare_boxplot_stats, Q.FARE_BOXPLOT_STATS_SQL),
    ("fare_age_trend", J.fare_age_trend, Q.FARE_AGE_TREND_SQL),
    ("passenger_level_summary", J.passenger_level_summary, Q.PASSENGER_LEVEL_SUMMARY_SQL),
    ("fare_by_age_missingness", J.fare_by_age_missingness, Q.FARE_BY_AGE_MISSINGNESS_SQL),
    ("passenger_codes", J.passenger_codes, Q.PASSENGER_CODES_SQL),
    ("passenger_one_hot", J.passenger_one_hot, Q.PASSENGER_ONE_HOT_SQL),
    ("fare_min_max_scale", J.fare_min_max_scale, Q.FARE_MIN_MAX_SCALE_SQL),
    ("age_density_by_outcome", J.age_density_by_outcome, Q.AGE_DENSITY_BY_OUTCOME_SQL),
]


@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_reference_sql(spark, sf_small, name, job, sql):
    assert_same_rows(job(spark, sf_small), sf_small, sql, rel=1e-6, abs_=1e-9)


@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_reference_sql_on_dirty_tables(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql, rel=1e-6, abs_=1e-9)


def test_quartile_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "x double")
    r = quantiles(df, "x", [0.25]).collect()[0]
    assert r.n == 4 and r.q25 == 1.75


def test_bracketed_quantiles_are_exact_for_large_groups(spark):
    import duckdb

    rows = [(i % 3, float((i * 7919) % 1013) / 7.0) for i in range(30_000)]
    df = spark.createDataFrame(rows, "g int, x double")
    got = {r.g: (r.q10, r.q50, r.q99) for r in quantiles(df, "x", [0.1, 0.5, 0.99], ["g"], small_group=0, accuracy=100).collect()}
    con = duckdb.connect()
    con.register("t", df.toPandas())
    exp = {r[0]: r[1:] for r in con.execute(
        "SELECT g, quantile_cont(x, 0.1), quantile_cont(x, 0.5), quantile_cont(x, 0.99) FROM t GROUP BY g").fetchall()}
    for g in exp:
        assert all(abs(a - b) < 1e-9 for a, b in zip(got[g], exp[g]))


def test_outlier_fences_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (100.0,), (None,)], "x double")
    r = P.outlier_report(df, ["x"]).collect()[0]
    assert (r.lower, r.upper, r.outliers, r.n) == (-10.0, 22.0, 1, 5)
    flags = [x.x_outlier for x in P.outlier_flags(df, ["x"]).orderBy(F.col("x").asc_nulls_last()).collect()]
    assert flags == [0, 0, 0, 0, 1, None]


def test_association_example(spark):
    rows = [("a", "x")] * 5 + [("b", "y")] * 5
    df = spark.createDataFrame([(a, b, "k") for a, b in rows], "a string, b string, c string")
    out = {(r.col_a, r.col_b): r for r in P.association_pairs(df, ["a", "b", "c"]).collect()}
    assert out[("a", "b")].chi2 == pytest.approx(10.0) and out[("a", "b")].v == pytest.approx(1.0)
    assert out[("a", "c")].chi2 is None and out[("a", "c")].v is None


def test_correlation_p_values_at_known_points(spark):
    from quarry.functions.stats import t_two_sided_p, chi2_upper_p

    r = spark.range(1).select(
        t_two_sided_p(F.lit(2.228138851986), F.lit(10.0)).alias("t"),
        chi2_upper_p(F.lit(3.841458820694), F.lit(1.0)).alias("c"),
    ).collect()[0]
    assert r.t == pytest.approx(0.05, abs=1e-9) and r.c == pytest.approx(0.05, abs=1e-9)


def test_title_is_a_whole_word(spark):
    # Names made up for the test.
    df = spark.createDataFrame([("Lee, Mrs. Ann",), ("Ng, Mr. Bo",), ("Mrsa Kay",), ("Xu, Miss. Li",)], "name string")
    got = [r[0] for r in df.select(K.title_of("name")).collect()]
    assert got == ["Mrs", "Mr", "Other", "Miss"]


def test_port_split_appends(spark, sf_tiny):
    from quarry.session import output_path
    from quarry.sources.sinks import read_csv
    from quarry.sources.tables import SCHEMAS, Tables

    J.passenger_port_split(spark, sf_tiny)
    J.passenger_port_split(spark, sf_tiny)
    root = output_path(spark, "exports", "passenger_port_split")
    s = read_csv(spark, f"{root}/bucket=S", SCHEMAS["passengers"])
    expected = Tables(spark, sf_tiny).passengers.filter("embarked = 'S'")
    assert s.count() == 2 * expected.count()
    assert s.distinct().exceptAll(expected).count() == 0
