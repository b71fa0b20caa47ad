"""Store comparisons, the null clean-up of all tables, and loading a declared table."""

import datetime as dt

import pytest

from quarry.operators import stores as S
from quarry.plans import cleaning, college, college_sql, flat_file_analysis, flat_file_sql, passengers, stores
from quarry.sources.sinks import declare_table, insert_select
from quarry.sources.tables import SCHEMAS, table_path
from tests.oracle import assert_same_rows

JOBS = [
    (stores.store_year_over_year, stores.STORE_YEAR_OVER_YEAR_SQL),
    (stores.store_range_overlap, stores.STORE_RANGE_OVERLAP_SQL),
    (stores.weekly_bestseller_moves, stores.WEEKLY_BESTSELLER_MOVES_SQL),
    (flat_file_analysis.sales_by_feature_level, flat_file_sql.SALES_BY_FEATURE_LEVEL_SQL),
    (cleaning.raw_tables_null_cleanup, cleaning.RAW_TABLES_NULL_CLEANUP_SQL),
    (college.student_average_load, college_sql.STUDENT_AVERAGE_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
@pytest.mark.parametrize("tables", ["sf_small", "odd_dir"])
def test_job_matches_reference_sql(spark, request, job, sql, tables):
    tables_dir = request.getfixturevalue(tables)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


def test_cleaning_its_own_output_changes_nothing(spark, odd_dir):
    first = {tuple(r)[:2]: r for r in cleaning.raw_tables_null_cleanup(spark, odd_dir).collect()}
    folder = spark.table("clean_students").inputFiles()[0].rsplit("/", 2)[0]
    for r in cleaning.raw_tables_null_cleanup(spark, folder).collect():
        before = first[r.table_name, r.column_name]
        assert (r.rows, r.nulls_before, r.nulls_after) == (before.rows, before.nulls_after, before.nulls_after)
    for name in SCHEMAS:
        assert spark.table(f"clean_{name}").dtypes == spark.read.parquet(table_path(odd_dir, name)).dtypes
    assert any(r.nulls_after > r.nulls_before for r in first.values())


def test_loading_twice_gives_the_same_rows(spark, sf_tiny):
    once = sorted(college.student_average_load(spark, sf_tiny).collect())
    assert once == sorted(college.student_average_load(spark, sf_tiny).collect())
    assert spark.table("student_average").dtypes == [("studentid", "bigint"), ("avgdegree", "decimal(18,2)")]


def test_columns_go_in_by_position(spark):
    declare_table(spark, "two_columns", "a bigint, b decimal(5,1)")
    rows = spark.createDataFrame([(1, 2.25), (2, None)], "b int, a double")
    assert sorted(map(tuple, insert_select(rows, "two_columns").selectExpr("a", "cast(b as string)").collect())) == [(1, "2.3"), (2, None)]


SALES = "id long, date date, store_nbr long, item_nbr long, unit_sales double"


def test_weeks_beside_the_year_before(spark):
    days = [(2014, 4.0), (2015, 6.0), (2015, -1.0), (2015, None), (2017, 5.0)]
    lines = [(i, dt.date(year, 1, 1), 1, 1, units) for i, (year, units) in enumerate(days)]
    lines += [(9, dt.date(2015, 12, 31), 1, 1, 3.0), (10, dt.date(2016, 3, 1), 1, 1, -2.0)]
    found = {r.year: r for r in S.store_year_over_year(spark.createDataFrame(lines + lines, SALES)).collect()}
    assert found[2015].units[0] == 6.0 and found[2015].units[52] == 3.0 and found[2015].units[1:52] == [None] * 51
    assert found[2015].change == [2.0] + [None] * 53 and found[2015].ratio[0] == 1.5 and found[2015].like_for_like == 1.5
    assert found[2016].units == [None] * 54 and found[2016].previous_units == found[2015].units
    assert found[2017].like_for_like is None and found[2014].previous_units == [None] * 54


def test_every_two_stores_once(spark):
    day = dt.date(2015, 1, 1)
    sold = [(1, 7, 1.0), (1, 8, 2.0), (2, 8, 1.0), (2, 9, 1.0), (3, 5, 1.0), (4, 5, -1.0), (3, 6, float("nan")), (3, 7, 0.0)]
    lines = spark.createDataFrame([(i, day, *x) for i, x in enumerate(sold)], SALES)
    found = sorted(tuple(r) for r in S.store_range_overlap(lines).collect())
    assert found == [(1, 2, [8], [7], [9], 3, 1 / 3), (1, 3, [], [7, 8], [5], 3, 0.0), (2, 3, [], [8, 9], [5], 3, 0.0)]


def test_bestsellers_beside_the_week_before(spark):
    """Items 8, 5, 7 in the last week of 2015, then 7, 8, 9 in the first of 2016, and nothing comparable later."""
    weeks = [(dt.date(2015, 12, 31), (8, 5, 7)), (dt.date(2016, 1, 1), (7, 8, 9)), (dt.date(2016, 2, 1), (7,))]
    lines = [(day.toordinal() * 10 + i, day, 1, item, 9.0 - i) for day, items in weeks for i, item in enumerate(items)]
    found = [tuple(r)[2:] for r in S.weekly_bestseller_moves(spark.createDataFrame(lines, SALES)).orderBy("yyyyww").collect()]
    assert found == [([8, 5, 7], [None] * 3, [8, 5, 7], []), ([7, 8, 9], [3, 1, None], [9], [5]), ([7], [None], [7], [])]


def test_table_one_matches_the_passengers(spark, odd_dir):
    p = spark.read.parquet(f"{odd_dir}/passengers.parquet").distinct().toPandas()
    table = passengers.passenger_table_one(spark, odd_dir).toPandas().set_index(["variable", "survived"])
    for survived, group in p.groupby("survived"):
        age = table.loc[("age", survived)].iloc[0]
        assert (age["n"], age["missing"]) == (group["age"].count(), group["age"].isna().sum())
        assert [age["mean"], age["sd"], age["median"]] == pytest.approx([group["age"].mean(), group["age"].std(), group["age"].median()])
        sexes = table.loc[("sex", survived)].set_index("level")
        assert sexes["n"].to_dict() == group["sex"].value_counts().to_dict() and sexes["pct"].sum() == pytest.approx(100, abs=0.2)


def test_dummies_leave_out_the_rarest_level(spark, odd_dir):
    p = spark.read.parquet(f"{odd_dir}/passengers.parquet").distinct().toPandas()
    rows = passengers.passenger_dummies(spark, odd_dir).toPandas().set_index("passenger_id")
    for c in ("sex", "pclass", "embarked"):
        counts = p[c].value_counts()
        kept = sorted(f"{c}_{str(level).lower()}" for level in counts.index if level != min(counts.index, key=lambda x: (counts[x], x)))
        assert c not in rows and sorted(x for x in rows if x.startswith(f"{c}_")) == kept
        assert rows[kept].sum().to_dict() == {name: counts[next(x for x in counts.index if name == f"{c}_{str(x).lower()}")] for name in kept}
