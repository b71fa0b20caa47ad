import pytest
from pyspark.sql import functions as F

from quarry.functions.calendar import week_of_year, year_week
from quarry.operators import retail as R
from quarry.plans import retail as P
from quarry.plans import retail_sql as Q
from quarry.sources.tables import Tables
from tests.oracle import assert_same_rows

JOBS = [
    ("weekly_transactions", P.weekly_transactions, Q.WEEKLY_TRANSACTIONS_SQL),
    ("weekly_sales_returns", P.weekly_sales_returns, Q.WEEKLY_SALES_RETURNS_SQL),
    ("weekly_price_stats", P.weekly_price_stats, Q.WEEKLY_PRICE_STATS_SQL),
    ("weekly_holiday_counts", P.weekly_holiday_counts, Q.WEEKLY_HOLIDAY_COUNTS_SQL),
    ("weekly_flat_file", P.weekly_flat_file, Q.WEEKLY_FLAT_FILE_SQL),
    ("store_totals", P.store_totals, Q.STORE_TOTALS_SQL),
    ("family_profile", P.family_profile, Q.FAMILY_PROFILE_SQL),
    ("sales_calendar", P.sales_calendar, Q.SALES_CALENDAR_SQL),
    ("top_items_per_store", P.top_items_per_store, Q.TOP_ITEMS_PER_STORE_SQL),
    ("family_return_share", P.family_return_share, Q.FAMILY_RETURN_SHARE_SQL),
    ("units_per_transaction", P.units_per_transaction, Q.UNITS_PER_TRANSACTION_SQL),
    ("store_directory", P.store_directory, Q.STORE_DIRECTORY_SQL),
    ("sales_outlier_mask", P.sales_outlier_mask, Q.SALES_OUTLIER_MASK_SQL),
    ("weekly_price_gap_fill", P.weekly_price_gap_fill, Q.WEEKLY_PRICE_GAP_FILL_SQL),
    ("naive_forecast_metrics", P.naive_forecast_metrics, Q.NAIVE_FORECAST_METRICS_SQL),
    ("weekly_family_sales", P.weekly_family_sales, Q.WEEKLY_FAMILY_SALES_SQL),
]


@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_reference_sql(spark, sf_small, name, job, sql):
    assert_same_rows(job(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_reference_sql_on_dirty_tables(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_week_keys_follow_sunday_weeks(spark):
    days = ["2015-12-31", "2016-01-01", "2016-01-03", "2016-04-16", "2016-04-17", "2000-12-31"]
    df = spark.createDataFrame([(d,) for d in days], "d string").select(F.to_date("d").alias("d"))
    got = [r[0] for r in df.select(year_week("d")).collect()]
    assert got == [201553, 201601, 201602, 201616, 201617, 200054]
    assert [r[0] for r in df.select(week_of_year("d")).collect()] == [53, 1, 2, 16, 17, 54]


def test_week_keys_agree_with_a_day_counter(spark):
    df = spark.sql("SELECT explode(sequence(DATE'1990-01-01', DATE'2030-12-31')) AS d")
    # Count weeks directly: a new week starts on each Sunday after 1 January.
    counter = F.expr(
        "1 + size(filter(sequence(trunc(d, 'year'), d), x -> dayofweek(x) = 1 AND x > trunc(d, 'year')))"
    )
    bad = df.filter(week_of_year("d") != counter).count()
    assert bad == 0


def _sales(spark, rows):
    return spark.createDataFrame(
        rows, "id bigint, date date, store_nbr bigint, item_nbr bigint, unit_sales double, onpromotion boolean"
    )


def test_returns_attach_to_every_promotion_state(spark):
    import datetime as dt

    d = dt.date(2016, 4, 12)
    rows = [(1, d, 1, 9, 5.0, True), (2, d, 1, 9, 7.0, False), (3, d, 1, 9, -1.0, True),
            (4, d, 1, 9, -2.0, False), (4, d, 1, 9, -2.0, False)]
    out = R.weekly_sales_returns(_sales(spark, rows))
    assert out.count() == 4
    matched = R.weekly_sales_returns(_sales(spark, rows), match_promotion=True)
    assert sorted((r.onpromotion, r.weekly_returns) for r in matched.collect()) == [(False, -2.0), (True, -1.0)]


def test_week_with_only_returns_gives_no_row(spark):
    import datetime as dt

    rows = [(1, dt.date(2016, 4, 12), 1, 9, -3.0, None)]
    assert R.weekly_sales_returns(_sales(spark, rows)).count() == 0


def test_price_mean_keeps_prices_above_100(spark):
    import datetime as dt

    oil = spark.createDataFrame(
        [(dt.date(2016, 4, 11), 100.0), (dt.date(2016, 4, 12), 101.0), (dt.date(2016, 4, 13), None),
         (dt.date(2016, 5, 2), None)],
        "date date, dcoilwtico double",
    )
    got = {r.yyyyww: r.oil_weekly_avg for r in R.weekly_price_stats(oil).collect()}
    assert float(got[201616]) == 100.5 and got[201619] is None


@pytest.mark.parametrize("n,expected", [(1, [None, 10.0, 20.0, 20.0, 20.0]), (2, [None, 10.0, 20.0, 15.0, 15.0])])
def test_gap_fill_uses_observed_weeks_only(spark, n, expected):
    from decimal import Decimal

    weeks = spark.createDataFrame(
        [(201601, None), (201602, Decimal("10.00")), (201603, Decimal("20.00")), (201605, None), (201607, None)],
        "yyyyww int, oil_weekly_avg decimal(18,2)",
    )
    got = [r.oil_weekly_avg_filled for r in R.price_gap_fill(weeks, n).orderBy("yyyyww").collect()]
    assert got == expected


def test_approx_distinct_items_within_tolerance(spark, sf_small):
    from quarry.sources.tables import Tables

    sales = Tables(spark, sf_small).daily_sales
    approx = R.approx_weekly_distinct_items(sales)
    exact = (
        sales.select(year_week("date").alias("yyyyww"), "store_nbr",
                     F.when(F.col("unit_sales") > 0, F.col("item_nbr")).alias("i"))
        .groupBy("yyyyww", "store_nbr").agg(F.count_distinct("i").alias("exact"))
    )
    j = approx.join(exact, ["yyyyww", "store_nbr"], "full").collect()
    assert all(r.items_approx is not None and r.exact is not None for r in j)
    for r in j:
        if r.exact < 100:
            assert r.items_approx == r.exact
        else:
            assert abs(r.items_approx - r.exact) <= 0.15 * r.exact


def test_flat_file_plan_broadcasts_dimensions(spark, sf_small):
    from quarry.sources.tables import Tables

    plan = P.build_flat_file(Tables(spark, sf_small))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_profile_counts_the_values_of_one_column_at_a_time(spark, tmp_path):
    from quarry.plans.retail import daily_sales_profile
    from quarry.sources.tables import SCHEMAS

    lines = spark.range(6).selectExpr("id % 5 id", "date'2016-01-01' date", "id % 2 store_nbr", "id % 3 item_nbr", "if(id < 4, null, 1.5D) unit_sales",
                                      "cast(null as boolean) onpromotion", "timestamp'2016-01-02 00:00:00' loaded_at")
    lines.select(*SCHEMAS["daily_sales"].names).write.parquet(str(tmp_path / "daily_sales.parquet"))
    profile = daily_sales_profile(spark, str(tmp_path))
    found = {r.column_name: (r.rows, r.nulls, r.distinct_values) for r in profile.collect()}
    assert found == {"id": (6, 0, 5), "date": (6, 0, 1), "store_nbr": (6, 0, 2), "item_nbr": (6, 0, 3), "unit_sales": (6, 4, 1),
                     "onpromotion": (6, 6, 0), "loaded_at": (6, 0, 1)}
    assert "Expand" not in profile._jdf.queryExecution().executedPlan().toString()


def test_copies_are_looked_for_after_the_shuffle(spark, sf_tiny):
    """Before it, a task would hold every line of its input file."""
    plan = R.distinct_sale_lines(Tables(spark, sf_tiny).daily_sales)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan[plan.index("Exchange"):]
