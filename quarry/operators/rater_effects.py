"""Fair comparison of raters (teachers) who grade different, overlapping sets of students.

A grade is modelled as the level of its student plus an effect of its teacher. Eliminating the students
leaves one equation per teacher, solved by conjugate gradients. The vectors stay distributed tables;
each step reads the grades twice and brings four sums to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage

# The squared residual, relative to the first one, at which the effects count as found.
PRECISION = 1e-24


def centred(links: DataFrame, values: DataFrame, value: str) -> DataFrame:
    """(teacher, q): a teacher's values over all its grades, less the mean value of each grade's student."""
    own = links.join(values.select("teacher", value), "teacher")
    means = own.groupBy("student").agg((F.sum(F.col("n") * F.col(value)) / F.sum("n")).alias("mean"))
    return own.join(means, "student").groupBy("teacher").agg(F.sum(F.col("n") * (F.col(value) - F.col("mean"))).alias("q"))


def teacher_effects(links: DataFrame) -> DataFrame:
    """(teacher, effect) with the least squared error, up to one constant per group of linked teachers.

    ``links`` has (student, teacher, n, total), grades and their sum, of students with two teachers or more.
    """
    students = links.groupBy("student").agg(F.sum("n").alias("all_n"), F.sum("total").alias("all_total"))
    start = links.join(students, "student").groupBy("teacher").agg(
        F.sum(F.col("total") - F.col("n") * F.col("all_total") / F.col("all_n")).alias("r"),
        F.sum(F.col("n") - F.col("n") * F.col("n") / F.col("all_n")).alias("d"),
    )
    state = start.select("teacher", F.lit(0.0).alias("effect"), "r", "d", (F.col("r") / F.col("d")).alias("p"))
    first, steps = None, 0
    while True:
        state = cut_lineage(state.join(centred(links, state, "p"), "teacher"))
        r, d, p, q = (F.col(c) for c in "rdpq")
        now = state.agg(
            F.sum(r * r / d).alias("rr"), F.sum(p * q).alias("pq"), F.sum(r * q / d).alias("rq"),
            F.sum(q * q / d).alias("qq"), F.count(r).alias("teachers"),
        ).first()
        first = now.rr if first is None else first
        # In exact arithmetic there are at most as many steps as teachers.
        if not now.rr or now.rr <= PRECISION * first or now.pq <= 0 or steps > 2 * now.teachers:
            return state.select("teacher", "effect")
        step = now.rr / now.pq
        turn = max(0.0, now.rr - 2 * step * now.rq + step * step * now.qq) / now.rr
        left = r - step * q
        state = state.select("teacher", (F.col("effect") + step * p).alias("effect"), left.alias("r"), "d", (left / d + turn * p).alias("p"))
        steps += 1


def linked_groups(links: DataFrame) -> DataFrame:
    """(teacher, group): the smallest teacher that can be reached through common students."""
    groups = links.select("teacher", F.col("teacher").alias("group")).distinct()
    while True:
        lowest = links.join(groups, "teacher").groupBy("student").agg(F.min("group").alias("lowest"))
        near = cut_lineage(links.join(lowest, "student").groupBy("teacher").agg(F.min("lowest").alias("near")))
        # A group's smallest teacher may itself have moved on; following it shortens long chains.
        ahead = near.select(F.col("teacher").alias("near"), F.col("near").alias("ahead"))
        moved = near.join(ahead, "near").join(groups, "teacher").select("teacher", F.least("near", "ahead").alias("new"), "group")
        moved = cut_lineage(moved)
        groups = moved.select("teacher", F.col("new").alias("group"))
        if moved.filter("new != group").isEmpty():
            return groups


def adjusted_teacher_means(grades: DataFrame) -> DataFrame:
    """Mean grade per teacher, plain and adjusted for which students the teacher has.

    ``grades`` has (student, teacher, degree). Adjusted means compare within a group of teachers linked by
    common students; the effects of a group cancel out over all its grades.
    """
    cells = cut_lineage(grades.groupBy("student", "teacher").agg(F.count("degree").alias("n"), F.sum("degree").alias("total")))
    shared = cells.groupBy("student").agg(F.count("teacher").alias("teachers")).filter("teachers > 1").select("student")
    links = cut_lineage(cells.join(shared, "student", "left_semi"))
    teachers = cells.groupBy("teacher").agg(F.sum("n").alias("grades"), F.sum("total").alias("total"))
    found = teachers.join(teacher_effects(links), "teacher", "left").join(linked_groups(links), "teacher", "left")
    found = cut_lineage(found.fillna(0.0, ["effect"]).withColumn("group", F.coalesce("group", "teacher")))
    level = (F.sum("total") - F.sum(F.col("grades") * F.col("effect"))) / F.sum("grades")
    return found.join(found.groupBy("group").agg(level.alias("level")), "group").select(
        F.col("teacher").alias("teacher_id"), F.col("group").alias("group_id"), "grades",
        (F.col("total") / F.col("grades")).alias("mean_degree"), (F.col("level") + F.col("effect")).alias("adjusted_degree"),
    )
