"""Physical-plan checks: no Python evaluation in the jobs, pruned scans, checked broadcasts."""

import pytest

from quarry.plans import college, flat_file_analysis, passengers, retail
from quarry.sources.tables import Tables

JOBS = [
    retail.weekly_sales_returns, retail.top_items_per_store, retail.units_per_transaction,
    college.course_roster, college.teacher_ranking, college.contact_emails,
    passengers.survival_cohort_report, flat_file_analysis.flat_file_correlations,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_the_plan(spark, sf_tiny, job):
    plan = _plan(job(spark, sf_tiny))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf_tiny):
    plan = _plan(retail.top_items_per_store(spark, sf_tiny))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<id:bigint,store_nbr:bigint,item_nbr:bigint,unit_sales:double>" in scan


def test_filters_reach_the_scan(spark, sf_tiny):
    plan = _plan(retail.family_return_share(spark, sf_tiny))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "unit_sales" in line][0]
    assert "PushedFilters: [IsNotNull(unit_sales)]" in scan


def test_dimension_lookups_are_broadcast(spark, sf_tiny):
    plan = _plan(retail.build_flat_file(Tables(spark, sf_tiny)))
    assert plan.count("BroadcastHashJoin") >= 4


def test_weekly_roll_up_shuffles_twice(spark, sf_tiny):
    # One shuffle removes repeated sale lines by id, one combines the weekly partial sums; the
    # pairing of sales with returns adds none.
    plan = _plan(retail.weekly_sales_returns(spark, sf_tiny))
    assert plan.count("Exchange hashpartitioning") == 2


def test_roster_reads_enrolments_once(spark, sf_tiny):
    plan = _plan(college.course_roster(spark, sf_tiny))
    assert sum("enrolments.parquet" in line and "FileScan" in line for line in plan.splitlines()) == 1
