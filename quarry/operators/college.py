"""Enrolment reports over students, teachers, departments, courses and enrolments.

``enrolments`` is the fact table (it grows with the college); courses, teachers and students grow
with it too, so lookups use checked broadcasts that fall back to shuffle joins. Distinct-student
counts are ``count(DISTINCT ...)`` aggregates, which Spark plans as a two-level aggregation: a
popular course is combined map-side before its rows meet in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.relational import rank_rows_distributed, sized_broadcast

# The four departments reported side by side in the wide transcript: (department name, column).
TRANSCRIPT_DEPARTMENTS: tuple[tuple[str, str], ...] = (
    ("English", "english_avg"),
    ("Science", "science_avg"),
    ("Arts", "arts_avg"),
    ("Sport", "sport_avg"),
)


def pct(part: Column, whole: Column, scale: int = 2) -> Column:
    """``100 * part / whole`` rounded half away from zero."""
    return F.round(F.lit(100.0) * part / whole, scale)


def exact_mean(c: str | Column, scale: int) -> Column:
    """Mean in decimal arithmetic, rounded half away from zero to ``scale`` places."""
    col = F.col(c) if isinstance(c, str) else c
    return F.round(F.avg(col.cast("decimal(20,6)")), scale).cast(f"decimal(18,{scale})")


def course_departments(courses: DataFrame, departments: DataFrame) -> DataFrame:
    """course_id, course_name, teacher_id and department_name (NULL when no department matches)."""
    depts = departments.select("department_id", "department_name")
    return courses.join(sized_broadcast(depts), "department_id", "left").select(
        "course_id", "course_name", "teacher_id", "department_name"
    )


def enrolments_by_department(
    enrolments: DataFrame, courses: DataFrame, departments: DataFrame, distinct: bool = False
) -> DataFrame:
    """Enrolment rows with the course's name, teacher and department (NULL when unmatched).

    ``distinct=True`` first collapses identical enrolment rows, which matters for means but not
    for distinct-student counts.
    """
    cd = course_departments(courses, departments)
    rows = enrolments.distinct() if distinct else enrolments
    return rows.join(sized_broadcast(cd), "course_id", "left")


def normalised_gender(c: str | Column = "gender") -> Column:
    """Gender trimmed and upper-cased; NULL and empty become NULL."""
    g = F.upper(F.trim(F.col(c) if isinstance(c, str) else c))
    return F.when(g != F.lit(""), g)


def students_per_department(ed: DataFrame) -> DataFrame:
    return ed.groupBy("department_name").agg(F.count_distinct("student_id").alias("n_students"))


def course_enrolment_with_total(ed: DataFrame, department: str = "English") -> DataFrame:
    """Distinct students per course of ``department`` plus the department's distinct total.

    The total counts distinct students across the department, not the sum of the course counts, and is
    there (as 0) for a department without enrolments too.
    """
    rows = ed.filter(F.col("department_name") == F.lit(department))
    students = F.count_distinct("student_id").alias("n_students")
    courses = rows.groupBy("course_id").agg(F.first("course_name").alias("course_name"), students)
    total = rows.agg(students).select(
        F.lit(None).cast("bigint").alias("course_id"), F.lit(None).cast("string").alias("course_name"),
        F.lit(True).alias("is_total"), "n_students",
    )
    return courses.select("course_id", "course_name", F.lit(False).alias("is_total"), "n_students").unionByName(total)


def class_size_bands(ed: DataFrame, department: str = "Science", threshold: int = 22) -> DataFrame:
    """Number of small (< threshold) and big classes of one department, by distinct students."""
    sizes = (
        ed.filter(F.col("department_name") == F.lit(department))
        .groupBy("course_id")
        .agg(F.count_distinct("student_id").alias("size"))
    )
    category = F.when(F.col("size") >= threshold, F.lit("Big Class")).otherwise(F.lit("Small Class"))
    return sizes.groupBy(category.alias("category")).agg(F.count(F.lit(1)).alias("classes"))


def students_per_gender(students: DataFrame) -> DataFrame:
    return students.groupBy(normalised_gender().alias("gender")).agg(
        F.count_distinct("student_id").alias("n_students")
    )


def gender_skewed_courses(
    enrolments: DataFrame, courses: DataFrame, students: DataFrame, lo: float = 30, hi: float = 70
) -> DataFrame:
    """Courses with both genders whose female share lies strictly outside ``[lo, hi]`` percent."""
    g = students.select("student_id", normalised_gender().alias("g"))
    e = enrolments.select("course_id", "student_id").join(sized_broadcast(g), "student_id", "left")
    counts = e.groupBy("course_id").agg(
        F.count_distinct(F.when(F.col("g") == "F", F.col("student_id"))).alias("f"),
        F.count_distinct(F.when(F.col("g") == "M", F.col("student_id"))).alias("m"),
    )
    share = F.lit(100.0) * F.col("f") / (F.col("f") + F.col("m"))
    skewed = counts.filter((F.col("f") > 0) & (F.col("m") > 0) & ((share < lo) | (share > hi)))
    names = courses.select("course_id", "course_name")
    return skewed.join(sized_broadcast(names), "course_id", "left").select(
        "course_id",
        "course_name",
        "f",
        "m",
        F.round(share, 2).alias("female_pct"),
        F.when(F.col("f") > F.col("m"), F.lit("F")).otherwise(F.lit("M")).alias("majority"),
    )


def grade_share(ed: DataFrame, qualifies: Column, count_name: str) -> DataFrame:
    """Per named department: distinct students, distinct qualifying students and their percent."""
    out = ed.groupBy("department_name").agg(
        F.count_distinct("student_id").alias("n_students"),
        F.count_distinct(F.when(qualifies, F.col("student_id"))).alias(count_name),
    )
    out = out.filter(F.col("department_name").isNotNull() & (F.col(count_name) > 0))
    return out.select("department_name", "n_students", count_name, pct(F.col(count_name), F.col("n_students")).alias("pct"))


def teacher_ranking(teachers: DataFrame, courses: DataFrame, enrolments: DataFrame, top: int | None = None) -> DataFrame:
    """Every teacher with the mean grade over their courses' enrolments, ranked descending.

    Means are aggregated per teacher before meeting the teacher table, so the join is one row
    per teacher. The full ranking is numbered without a single-task window
    (``rank_rows_distributed``); with ``top`` only the first ``top`` positions are produced,
    through a distributed top-N.
    """
    per_teacher = (
        enrolments.distinct()
        .join(sized_broadcast(courses.select("course_id", "teacher_id")), "course_id")
        .groupBy("teacher_id")
        .agg(exact_mean("degree", 1).alias("avg_degree"))
    )
    joined = teachers.select("teacher_id", "first_name", "last_name").join(per_teacher, "teacher_id", "left")
    order = [F.col("avg_degree").desc_nulls_last(), F.col("teacher_id").asc()]
    if top is not None:
        joined = joined.orderBy(*order).limit(max(top, 0))
        w = Window.orderBy(*order)
        return joined.select(
            F.row_number().over(w).cast("int").alias("rank"), "teacher_id", "first_name", "last_name", "avg_degree"
        )
    ranked = rank_rows_distributed(joined, order)
    return ranked.select("rank", "teacher_id", "first_name", "last_name", "avg_degree")


def course_roster(
    enrolments: DataFrame, courses: DataFrame, departments: DataFrame, teachers: DataFrame
) -> DataFrame:
    """Department, course, teacher and distinct students, keeping the orphans of every side.

    Semantically a chain of full outer joins enrolments-courses-departments-teachers grouped by
    the six attributes. Because ``course_id`` is unique in courses, every course is its own group,
    so enrolments are first reduced to one distinct-student count per known course (plus one count
    for all enrolments of unknown courses); the full outer joins then run on dimension-sized rows.
    """
    known = courses.select("course_id", F.lit(True).alias("_known"))
    counted = (
        enrolments.select("course_id", "student_id")
        .join(sized_broadcast(known), "course_id", "left")
        .groupBy(F.when(F.col("_known"), F.col("course_id")).alias("cid"))
        .agg(F.count_distinct("student_id").alias("n"))
    )
    c = courses.select("course_id", "course_name", F.col("department_id").alias("c_dept"), F.col("teacher_id").alias("c_teacher"))
    d = departments.select("department_id", "department_name")
    t = teachers.select("teacher_id", "first_name", "last_name")
    dims = c.join(d, c.c_dept == d.department_id, "full")
    dims = dims.join(t, dims.c_teacher == t.teacher_id, "full")
    keys = ["department_name", "course_id", "course_name", "teacher_id", "first_name", "last_name"]
    # The count of enrolments of unknown courses has a NULL key, so it matches no course and comes
    # out of the full join as one row with every attribute NULL.
    rows = dims.join(counted, dims.course_id == counted.cid, "full")
    return rows.groupBy(*keys).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_students"))


def student_transcript_long(
    students: DataFrame, enrolments: DataFrame, courses: DataFrame, departments: DataFrame
) -> DataFrame:
    """Per student and department: courses, mean grade there and the mean of all their grades.

    One aggregation per (student, department) keeps exact decimal sums and counts; the overall
    mean is then summed from those few rows per student instead of re-reading the enrolments.
    """
    ed = enrolments_by_department(enrolments, courses, departments, distinct=True)
    grade = F.col("degree").cast("decimal(20,6)")
    per_dept = ed.groupBy("student_id", "department_name").agg(
        F.count_distinct("course_id").alias("n_courses"),
        F.sum(grade).alias("_sum"),
        F.count(grade).alias("_cnt"),
    )
    student = Window.partitionBy("student_id")
    total, count = F.sum("_sum").over(student), F.sum("_cnt").over(student)
    per_dept = per_dept.select(
        "student_id",
        "department_name",
        "n_courses",
        F.round(F.col("_sum") / F.col("_cnt"), 2).cast("decimal(18,2)").alias("dept_avg"),
        F.round(total / count, 2).cast("decimal(18,2)").alias("overall_avg"),
    )
    s = students.select("student_id", "first_name", "last_name")
    out = s.join(per_dept, "student_id", "left")
    return out.select(
        "student_id",
        "first_name",
        "last_name",
        "department_name",
        F.coalesce("n_courses", F.lit(0)).cast("bigint").alias("n_courses"),
        "dept_avg",
        "overall_avg",
    )


def student_transcript_wide(
    ed: DataFrame, departments: Sequence[tuple[str, str]] = TRANSCRIPT_DEPARTMENTS
) -> DataFrame:
    """Per student: courses taken, a mean per department, and the mean of those means."""
    cols = [
        F.avg(F.when(F.col("department_name") == F.lit(name), F.col("degree"))).alias(out)
        for name, out in departments
    ]
    wide = ed.groupBy("student_id").agg(F.count_distinct("course_id").alias("n_courses"), *cols)
    means = F.array_compact(F.array(*[F.col(out) for _, out in departments]))
    overall = F.when(
        F.size(means) > 0, F.aggregate(means, F.lit(0.0), lambda acc, x: acc + x) / F.size(means)
    )
    return wide.withColumn("overall_avg", overall)


def student_grade_arrays(enrolments: DataFrame) -> DataFrame:
    """Each student's non-null grades as a sorted array with summaries, top three and a curve."""
    e = enrolments.distinct().filter(F.col("degree").isNotNull())
    g = e.groupBy("student_id").agg(F.sort_array(F.collect_list("degree")).alias("grades"))
    total = F.aggregate("grades", F.lit(0.0), lambda acc, x: acc + x)
    return g.select(
        "student_id",
        "grades",
        F.size("grades").alias("n"),
        total.alias("total"),
        F.array_min("grades").alias("low"),
        F.array_max("grades").alias("high"),
        (total / F.size("grades")).alias("mean"),
        F.slice(F.reverse("grades"), 1, 3).alias("top3"),
        F.transform("grades", lambda x: F.least(x + F.lit(5.0), F.lit(100.0))).alias("curved"),
    )


def student_department_sets(ed: DataFrame, department_names: Sequence[str]) -> DataFrame:
    """Per student: departments taken, departments not yet taken, and the set sizes."""
    taken = ed.groupBy("student_id").agg(
        F.array_sort(F.collect_set("department_name")).alias("taken")
    )
    every = F.array(*[F.lit(n) for n in sorted(set(department_names))]) if department_names else F.array().cast("array<string>")
    missing = F.array_sort(F.array_except(every, F.col("taken")))
    return taken.select(
        "student_id",
        "taken",
        missing.alias("missing"),
        F.size("taken").alias("n_taken"),
        F.size(missing).alias("n_missing"),
    )


def validate_enrolments(enrolments: DataFrame, students: DataFrame, courses: DataFrame) -> DataFrame:
    """Distinct enrolment rows with a ``reason`` (NULL when valid) from the first failed check."""
    known_students = students.select("student_id").distinct().withColumn("_s", F.lit(True))
    known_courses = courses.select("course_id").distinct().withColumn("_c", F.lit(True))
    rows = enrolments.distinct()
    rows = rows.join(sized_broadcast(known_students), "student_id", "left")
    rows = rows.join(sized_broadcast(known_courses), "course_id", "left")
    d = F.col("degree")
    bad_degree = d.isNotNull() & (F.isnan(d) | (d < 0) | (d > 100))
    reason = (
        F.when(F.col("_s").isNull(), F.lit("unknown_student"))
        .when(F.col("_c").isNull(), F.lit("unknown_course"))
        .when(bad_degree, F.lit("bad_degree"))
    )
    return rows.select("course_id", "student_id", "degree", reason.alias("reason"))


def student_averages(enrolments: DataFrame) -> DataFrame:
    """Mean grade per student over all courses; repeated rows count once, and unknown grades don't count."""
    known = F.when(~F.isnan("degree"), F.col("degree"))
    rows = enrolments.select("course_id", "student_id", known.alias("degree")).distinct()
    return rows.groupBy("student_id").agg(F.round(F.avg("degree"), 2).alias("mean_grade"))
