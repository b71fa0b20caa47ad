"""College enrolment reports. Each job is ``f(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import text as X
from quarry.operators import college as C
from quarry.operators.levels import distinct_levels
from quarry.operators.rater_effects import adjusted_teacher_means
from quarry.sources.files import load_college_tables
from quarry.sources.sinks import create_view, declare_table, insert_select, write_table
from quarry.sources.tables import Tables


def _ed(t: Tables, distinct: bool = False) -> DataFrame:
    return C.enrolments_by_department(t.enrolments, t.courses, t.departments, distinct=distinct)


def students_per_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct students per department (NULL department for unknown courses)."""
    return C.students_per_department(_ed(Tables(spark, tables_dir)))


def course_enrolment_with_total(spark: SparkSession, tables_dir: str, department: str = "English") -> DataFrame:
    """Distinct students per course of one department plus the department total."""
    return C.course_enrolment_with_total(_ed(Tables(spark, tables_dir)), department)


def class_size_bands(
    spark: SparkSession, tables_dir: str, department: str = "Science", threshold: int = 22
) -> DataFrame:
    """Small and big classes of one department."""
    return C.class_size_bands(_ed(Tables(spark, tables_dir)), department, threshold)


def students_per_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct students per normalised gender."""
    return C.students_per_gender(Tables(spark, tables_dir).students)


def gender_skewed_courses(spark: SparkSession, tables_dir: str, lo: float = 30, hi: float = 70) -> DataFrame:
    """Courses whose female share lies outside the band, with the majority gender."""
    t = Tables(spark, tables_dir)
    return C.gender_skewed_courses(t.enrolments, t.courses, t.students, lo, hi)


def high_grade_share(spark: SparkSession, tables_dir: str, above: float = 80) -> DataFrame:
    """Per department, students with any grade above ``above`` and their percent."""
    return C.grade_share(_ed(Tables(spark, tables_dir)), F.col("degree") > F.lit(above), "n_high")


def low_grade_share(spark: SparkSession, tables_dir: str, below: float = 60) -> DataFrame:
    """Per department, students with any grade below ``below`` and their percent."""
    return C.grade_share(_ed(Tables(spark, tables_dir)), F.col("degree") < F.lit(below), "n_low")


def teacher_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All teachers ranked by the mean grade in their courses."""
    t = Tables(spark, tables_dir)
    return C.teacher_ranking(t.teachers, t.courses, t.enrolments)


def teacher_ranking_page(spark: SparkSession, tables_dir: str, start: int = 0, stop: int = 20) -> DataFrame:
    """Positions ``[start, stop)`` of the teacher ranking.

    Only the first ``stop`` teachers of the order are needed, so they are taken with a distributed
    top-N and numbered afterwards.
    """
    t = Tables(spark, tables_dir)
    ranking = C.teacher_ranking(t.teachers, t.courses, t.enrolments, top=stop)
    return ranking.filter((F.col("rank") > start) & (F.col("rank") <= stop))


def course_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department, course, teacher and distinct students with the orphans of every side."""
    t = Tables(spark, tables_dir)
    return C.course_roster(t.enrolments, t.courses, t.departments, t.teachers)


def student_transcript_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per student and department: courses, department mean and overall mean."""
    t = Tables(spark, tables_dir)
    return C.student_transcript_long(t.students, t.enrolments, t.courses, t.departments)


def student_transcript_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per student: courses and a mean per department side by side."""
    return C.student_transcript_wide(_ed(Tables(spark, tables_dir), distinct=True))


def student_grade_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each student's grades as a sorted array with summaries."""
    return C.student_grade_arrays(Tables(spark, tables_dir).enrolments)


def student_department_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departments taken and not yet taken by each student."""
    t = Tables(spark, tables_dir)
    names = distinct_levels(t.departments, "department_name")
    return C.student_department_sets(_ed(t), names)


def enrolment_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated enrolments; invalid rows go to ``enrolments_quarantine`` with a reason."""
    t = Tables(spark, tables_dir)
    checked = C.validate_enrolments(t.enrolments, t.students, t.courses)
    write_table(checked.filter(F.col("reason").isNotNull()), "enrolments_quarantine")
    clean = write_table(checked.filter(F.col("reason").isNull()).drop("reason"), "enrolments_clean")
    return clean


def student_average_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill the typed table ``student_average`` with every student's mean grade; a rerun replaces its rows."""
    declare_table(spark, "student_average", "studentid bigint, avgdegree decimal(18,2)")
    return insert_select(C.student_averages(Tables(spark, tables_dir).enrolments), "student_average")


# The ten standing reports rebuilt by ``college_reports_refresh``.
STANDING_REPORTS = (
    "students_per_department",
    "course_enrolment_with_total",
    "class_size_bands",
    "students_per_gender",
    "gender_skewed_courses",
    "high_grade_share",
    "low_grade_share",
    "teacher_ranking",
    "course_roster",
    "student_transcript_long",
)


def college_reports_refresh(spark: SparkSession, tables_dir: str, jdbc_url: str | None = None) -> DataFrame:
    """Load the five college tables (from a database when ``jdbc_url`` is given) and rebuild the
    ten standing reports as tables, replacing the old ones.

    Returns one row per report with the number of rows written. The roster and the long
    transcript are also exposed as the views ``course_roster_view`` and ``student_transcript_view``.
    """
    t = load_college_tables(spark, tables_dir, jdbc_url)
    ed = C.enrolments_by_department(t["enrolments"], t["courses"], t["departments"])
    reports = {
        "students_per_department": C.students_per_department(ed),
        "course_enrolment_with_total": C.course_enrolment_with_total(ed),
        "class_size_bands": C.class_size_bands(ed),
        "students_per_gender": C.students_per_gender(t["students"]),
        "gender_skewed_courses": C.gender_skewed_courses(t["enrolments"], t["courses"], t["students"]),
        "high_grade_share": C.grade_share(ed, F.col("degree") > F.lit(80), "n_high"),
        "low_grade_share": C.grade_share(ed, F.col("degree") < F.lit(60), "n_low"),
        "teacher_ranking": C.teacher_ranking(t["teachers"], t["courses"], t["enrolments"]),
        "course_roster": C.course_roster(t["enrolments"], t["courses"], t["departments"], t["teachers"]),
        "student_transcript_long": C.student_transcript_long(
            t["students"], t["enrolments"], t["courses"], t["departments"]
        ),
    }
    counts = []
    for name in STANDING_REPORTS:
        stored = write_table(reports[name], name)
        counts.append((name, stored.count()))
        if name == "course_roster":
            create_view(stored, "course_roster_view")
        if name == "student_transcript_long":
            create_view(stored, "student_transcript_view")
    return spark.createDataFrame(counts, "report string, rows bigint")


def contact_matches(spark: SparkSession, tables_dir: str, pattern: str) -> DataFrame:
    students = Tables(spark, tables_dir).students
    return X.regex_matches(students, "student_id", "contact", pattern)


def contact_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail-like strings in students' contact text."""
    return contact_matches(spark, tables_dir, X.EMAIL_PATTERN)


def contact_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phone numbers shaped (dd)-ddd-dd-dd in students' contact text."""
    return contact_matches(spark, tables_dir, X.PHONE_PATTERN)


def contact_titled_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names preceded by Mr or Mrs in students' contact text."""
    return contact_matches(spark, tables_dir, X.TITLED_NAME_PATTERN)


def contact_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web addresses ending in com or org in students' contact text."""
    return contact_matches(spark, tables_dir, X.URL_PATTERN)


def contact_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students' contact text split into lines."""
    return X.split_lines(Tables(spark, tables_dir).students, "student_id", "contact")


def student_name_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """String features of student names."""
    return X.name_features(Tables(spark, tables_dir).students)


def teacher_adjusted_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teachers' mean grades, plain and adjusted for how strong their students are."""
    tables = Tables(spark, tables_dir)
    known = tables.enrolments.filter(F.abs("degree") < float("inf")).distinct()
    courses = tables.courses.filter("teacher_id is not null").select("course_id", "teacher_id").distinct()
    grades = known.join(courses, "course_id").select(F.col("student_id").alias("student"), F.col("teacher_id").alias("teacher"), "degree")
    return adjusted_teacher_means(grades)
