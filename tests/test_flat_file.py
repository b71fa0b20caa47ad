import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import profiling as P
from quarry.operators import quantiles as quantile_operators
from quarry.plans import flat_file_analysis as A
from quarry.plans import flat_file_sql as Q
from quarry.plans import retail as R
from quarry.plans import retail_sql as RQ
from quarry.sources.tables import Tables
from tests.oracle import assert_same_rows, duck_rows

JOBS = [
    ("flat_file_describe", A.flat_file_describe, Q.FLAT_FILE_DESCRIBE_SQL),
    ("flat_file_outliers", A.flat_file_outliers, Q.FLAT_FILE_OUTLIERS_SQL),
    ("flat_file_missingness", A.flat_file_missingness, Q.FLAT_FILE_MISSINGNESS_SQL),
    ("flat_file_missing_rows", A.flat_file_missing_rows, Q.FLAT_FILE_MISSING_ROWS_SQL),
    ("flat_file_missing_flags", A.flat_file_missing_flags, Q.FLAT_FILE_MISSING_FLAGS_SQL),
    ("daily_sales_profile", R.daily_sales_profile, Q.DAILY_SALES_PROFILE_SQL),
    ("segment_export", A.segment_export, RQ.SEGMENT_EXPORT_SQL),
    ("daily_sales_ingest", R.daily_sales_ingest, RQ.DAILY_SALES_INGEST_SQL),
]


@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_reference_sql(spark, sf_small, name, job, sql):
    assert_same_rows(job(spark, sf_small), sf_small, sql, rel=1e-6, abs_=1e-9)


@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_reference_sql_on_dirty_tables(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql, rel=1e-6, abs_=1e-9)


def _flat_numpy(sf_dir):
    cols, rows = duck_rows(sf_dir, f"SELECT weekly_sales, {', '.join(f'CAST({c} AS DOUBLE)' for c in A.FEATURES)} FROM ({RQ.WEEKLY_FLAT_FILE_SQL})")
    return np.array([[np.nan if v is None else float(v) for v in r] for r in rows])


def test_correlations_match_numpy(spark, sf_small):
    data = _flat_numpy(sf_small)
    got = {(r.col_a, r.col_b): r for r in A.flat_file_correlations(spark, sf_small).collect()}
    names = A.NUMERIC
    assert len(got) == len(names) * (len(names) - 1) // 2
    for (a, b), r in got.items():
        x, y = data[:, names.index(a)], data[:, names.index(b)]
        ok = ~np.isnan(x) & ~np.isnan(y)
        assert r.n == ok.sum()
        if ok.sum() >= 3 and np.std(x[ok]) > 0 and np.std(y[ok]) > 0:
            expected = np.corrcoef(x[ok], y[ok])[0, 1]
            assert r.r == pytest.approx(round(expected, 3), abs=1e-9)
            assert 0.0 <= r.p <= 1.0
        else:
            assert r.r is None and r.p is None


def test_univariate_screen_matches_numpy(spark, sf_small):
    data = _flat_numpy(sf_small)
    y_all = np.log1p(data[:, 0])
    for r in A.univariate_screen(spark, sf_small).collect():
        x = data[:, 1 + A.FEATURES.index(r.feature)]
        ok = ~np.isnan(x) & ~np.isnan(y_all)
        assert r.n == ok.sum()
        if np.ptp(x[ok]) > 0:
            slope, intercept = np.polyfit(x[ok], y_all[ok], 1)
            assert r.slope == pytest.approx(slope, rel=1e-6, abs=1e-9)
            assert r.intercept == pytest.approx(intercept, rel=1e-6, abs=1e-9)
            assert r.significant == (r.p < 0.05)
        else:
            assert r.slope is None and r.significant is False


def test_collinear_prune_keeps_the_stronger_feature(spark):
    from quarry.plans.flat_file_analysis import prune_pairs

    r2 = spark.createDataFrame([("a", 0.5), ("b", 0.7), ("c", None), ("d", 0.7)], "feature string, r2 double")
    pairs = spark.createDataFrame([("a", "b"), ("a", "c"), ("b", "d")], "col_a string, col_b string")
    got = {r.feature: (r.kept, r.beaten_by) for r in prune_pairs(spark, pairs, r2, ["a", "b", "c", "d"]).collect()}
    assert got == {"a": (False, "b"), "b": (True, None), "c": (False, "a"), "d": (False, "b")}


def test_ingest_is_idempotent(spark, odd_dir):
    first = R.daily_sales_ingest(spark, odd_dir).count()
    q1 = spark.table("daily_sales_quarantine").count()
    assert R.daily_sales_ingest(spark, odd_dir).count() == first
    assert spark.table("daily_sales_quarantine").count() == q1


def test_quantiles_of_many_repeated_values_come_from_their_counts(spark, monkeypatch):
    """Ranking the rows themselves takes several passes, which only groups with very many different values need."""
    monkeypatch.setattr(quantile_operators, "_bracketed", lambda *_: pytest.fail("ranked rows"))
    rows = spark.range(4000).selectExpr("id % 2 AS g", "CASE WHEN id > 3 THEN CAST(id % 10 AS DOUBLE) END AS x")
    found = {r.g: (r.n, r.q25, r.q50) for r in quantile_operators.quantiles(rows, "x", [0.25, 0.5], ["g"], small_group=0, accuracy=100).collect()}
    assert found == {0: (1998, 2.0, 4.0), 1: (1998, 3.0, 5.0)}


def test_value_counts_of_columns_counted_together(spark):
    rows = spark.createDataFrame([(1.0, 5, None), (2.0, 5, math.nan), (2.0, 6, 0.5), (2.0, 6, 0.5)], "a double, b int, c double")
    expected = {("a", 1.0): 1, ("a", 2.0): 3, ("b", 5.0): 2, ("b", 6.0): 2, ("c", None): 2, ("c", 0.5): 2}
    for together in ([], [["a", "b"]], [["a", "b", "c"]]):
        assert {(r.column_name, r.value): r.rows for r in P.value_counts(rows, ["a", "b", "c"], together).collect()} == expected


@pytest.mark.parametrize("job,columns", [(A.flat_file_outliers, 17), (A.sales_by_feature_level, 19)], ids=["outliers", "levels"])
def test_quantiles_come_from_value_counts(spark, odd_dir, monkeypatch, job, columns):
    """Passing over all rows once more for every column takes far longer than building the flat file."""
    counts = []

    def quantiles(*args, counted, **named):
        counts.append(counted.agg(F.sum("rows")).first()[0])
        return quantile_operators.quantiles(*args, counted=counted, **named)

    for module in (A, P):
        monkeypatch.setattr(module, "quantiles", quantiles)
    job(spark, odd_dir).collect()
    assert counts == [columns * A.build_flat_file(Tables(spark, odd_dir)).count()]
