"""Teachers compared by common students, and passengers' chances of survival."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.rater_effects import adjusted_teacher_means
from quarry.plans import college, passengers
from quarry.sources.tables import table_path

GRADES = "student long, teacher long, degree double"


def by_least_squares(grades):
    """{teacher: (group, adjusted mean)} from one dense system with a column per student and teacher."""
    students, teachers = sorted({g[0] for g in grades}), sorted({g[1] for g in grades})
    group = {t: t for t in teachers}
    for _ in teachers:
        for s in students:
            mine = {t for x, t, _ in grades if x == s}
            low = min(group[t] for t in mine)
            group.update({t: low for t in mine})
    a = np.zeros((len(grades), len(students) + len(teachers)))
    for i, (s, t, _) in enumerate(grades):
        a[i, students.index(s)] = a[i, len(students) + teachers.index(t)] = 1
    effects = np.linalg.lstsq(a, np.array([g[2] for g in grades]), rcond=None)[0][len(students):]
    found = {}
    for t in teachers:
        inside = [(effects[teachers.index(u)], d) for _, u, d in grades if group[u] == group[t]]
        found[t] = (group[t], effects[teachers.index(t)] + np.mean([d - e for e, d in inside]))
    return found


@pytest.mark.parametrize("case", ["random", "chain", "alone", "example"])
def test_adjusted_means_equal_a_dense_solution(spark, case):
    rng = np.random.default_rng(3)
    grades = {
        "random": [(int(rng.integers(25)), int(rng.integers(12)) + 5 * (i % 3 == 0), float(rng.integers(101))) for i in range(90)],
        "chain": [(s, s + k, float(50 + 7 * s % 13 + k)) for s in range(15) for k in (0, 1)],
        "alone": [(1, 5, 70.0), (1, 5, 80.0), (2, 6, 60.0)],
        "example": [(1, 1, 90.0), (1, 2, 80.0), (2, 2, 60.0)],
    }[case]
    expected = by_least_squares(grades)
    found = {r.teacher_id: r for r in adjusted_teacher_means(spark.createDataFrame(grades, GRADES)).collect()}
    assert found.keys() == expected.keys()
    for t, (group, mean) in expected.items():
        assert found[t].group_id == group and found[t].adjusted_degree == pytest.approx(mean, abs=1e-7)
    if case == "example":
        assert [round(found[t].adjusted_degree, 3) for t in (1, 2)] == [83.333, 73.333]


def test_no_grades_give_no_teachers(spark):
    assert adjusted_teacher_means(spark.createDataFrame([], GRADES)).count() == 0


@pytest.mark.parametrize("tables", ["sf_tiny", "odd_dir"])
def test_effects_of_a_group_cancel_out(spark, request, tables):
    found = college.teacher_adjusted_ranking(spark, request.getfixturevalue(tables))
    sums = found.groupBy("group_id").agg(F.sum(F.expr("grades * (adjusted_degree - mean_degree)")).alias("off")).collect()
    assert sums and all(abs(r.off) < 1e-5 for r in sums)


def test_survival_chances_are_held_out_and_better_than_the_rate(spark, sf_small):
    rows = passengers.passenger_survival_model(spark, sf_small).toPandas()
    rate = rows.survived.mean()
    assert ((rows.survived - rows.probability) ** 2).mean() < 0.9 * ((rows.survived - rate) ** 2).mean()
    assert rows.fold.value_counts(normalize=True).between(0.15, 0.25).all() and rows.fold.nunique() == 5
    assert spark.table("passenger_survival_folds").count() == 5


def test_outcomes_of_a_fold_do_not_reach_its_chances(spark, sf_small, odd_dir, tmp_path):
    raw = spark.read.parquet(table_path(sf_small, "passengers"))
    fold = F.pmod(F.xxhash64("passenger_id"), F.lit(5)) + 1
    women = (F.col("sex") == "female").cast("int")
    found = []
    for name, outcome in (("women", women), ("changed", F.when(fold == 2, 1 - women).otherwise(women))):
        raw.withColumn("survived", outcome).write.parquet(table_path(str(tmp_path / name), "passengers"))
        found.append(passengers.passenger_survival_model(spark, str(tmp_path / name)).toPandas().set_index("passenger_id").sort_index())
    sex = raw.select("passenger_id", "sex").toPandas().set_index("passenger_id").sort_index().sex
    assert ((found[0].probability > 0.5) == (sex == "female")).all()
    second = found[0].fold == 2
    assert np.allclose(found[0].probability[second], found[1].probability[second], atol=1e-9)
    odd = passengers.passenger_survival_model(spark, odd_dir).toPandas()
    assert odd.probability.between(0, 1).all() and len(odd) == spark.read.parquet(table_path(odd_dir, "passengers")).count()
