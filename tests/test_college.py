import pytest
from pyspark.sql import functions as F

from quarry.functions import text as X
from quarry.operators import college as C
from quarry.plans import college as P
from quarry.plans import college_sql as Q
from tests.oracle import assert_same_rows

JOBS = [
    ("students_per_department", P.students_per_department, Q.STUDENTS_PER_DEPARTMENT_SQL),
    ("course_enrolment_with_total", P.course_enrolment_with_total, Q.COURSE_ENROLMENT_WITH_TOTAL_SQL),
    ("class_size_bands", P.class_size_bands, Q.CLASS_SIZE_BANDS_SQL),
    ("students_per_gender", P.students_per_gender, Q.STUDENTS_PER_GENDER_SQL),
    ("gender_skewed_courses", P.gender_skewed_courses, Q.GENDER_SKEWED_COURSES_SQL),
    ("high_grade_share", P.high_grade_share, Q.HIGH_GRADE_SHARE_SQL),
    ("low_grade_share", P.low_grade_share, Q.LOW_GRADE_SHARE_SQL),
    ("teacher_ranking", P.teacher_ranking, Q.TEACHER_RANKING_SQL),
    ("teacher_ranking_page", P.teacher_ranking_page, Q.TEACHER_RANKING_PAGE_SQL),
    ("course_roster", P.course_roster, Q.COURSE_ROSTER_SQL),
    ("student_transcript_long", P.student_transcript_long, Q.STUDENT_TRANSCRIPT_LONG_SQL),
    ("student_transcript_wide", P.student_transcript_wide, Q.STUDENT_TRANSCRIPT_WIDE_SQL),
    ("student_grade_arrays", P.student_grade_arrays, Q.STUDENT_GRADE_ARRAYS_SQL),
    ("student_department_sets", P.student_department_sets, Q.STUDENT_DEPARTMENT_SETS_SQL),
    ("contact_emails", P.contact_emails, Q.CONTACT_EMAILS_SQL),
    ("contact_phones", P.contact_phones, Q.CONTACT_PHONES_SQL),
    ("contact_titled_names", P.contact_titled_names, Q.CONTACT_TITLED_NAMES_SQL),
    ("contact_urls", P.contact_urls, Q.CONTACT_URLS_SQL),
    ("contact_lines", P.contact_lines, Q.CONTACT_LINES_SQL),
    ("student_name_features", P.student_name_features, Q.STUDENT_NAME_FEATURES_SQL),
    ("enrolment_validation", P.enrolment_validation, Q.ENROLMENT_VALIDATION_SQL),
]


@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_reference_sql(spark, sf_small, name, job, sql):
    assert_same_rows(job(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_reference_sql_on_dirty_tables(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_reports_refresh_writes_every_report(spark, sf_small):
    out = {r.report: r.rows for r in P.college_reports_refresh(spark, sf_small).collect()}
    assert set(out) == set(P.STANDING_REPORTS)
    assert out["course_roster"] == P.course_roster(spark, sf_small).count()
    assert spark.table("course_roster").count() == out["course_roster"]
    assert spark.table("student_transcript_view").count() == out["student_transcript_long"]
    again = {r.report: r.rows for r in P.college_reports_refresh(spark, sf_small).collect()}
    assert again == out


def test_validation_partitions_distinct_rows(spark, odd_dir):
    from quarry.sources.tables import Tables

    t = Tables(spark, odd_dir)
    kept = P.enrolment_validation(spark, odd_dir).count()
    quarantined = spark.table("enrolments_quarantine")
    assert quarantined.filter(F.col("reason").isNull()).count() == 0
    assert kept + quarantined.count() == t.enrolments.distinct().count()


def test_transcript_examples(spark):
    # English 60 and 80, Arts 100: long overall 80, wide overall 85.
    enrol = spark.createDataFrame([(1, 7, 60.0), (2, 7, 80.0), (3, 7, 100.0)], "course_id bigint, student_id bigint, degree double")
    courses = spark.createDataFrame([(1, "a", 1, 1), (2, "b", 1, 1), (3, "c", 3, 1)],
                                    "course_id bigint, course_name string, department_id bigint, teacher_id bigint")
    depts = spark.createDataFrame([(1, "English"), (3, "Arts")], "department_id bigint, department_name string")
    students = spark.createDataFrame([(7, "Ann", "Lee"), (8, "Bo", "Ng")], "student_id bigint, first_name string, last_name string")
    long = C.student_transcript_long(students, enrol, courses, depts).collect()
    assert {float(r.overall_avg) for r in long if r.student_id == 7} == {80.0}
    assert [r.n_courses for r in long if r.student_id == 8] == [0]
    wide = C.student_transcript_wide(C.enrolments_by_department(enrol, courses, depts, True)).collect()[0]
    assert (wide.english_avg, wide.arts_avg, wide.overall_avg) == (70.0, 100.0, 85.0)


def test_thresholds_are_strict(spark):
    enrol = spark.createDataFrame([(1, s, 80.0) for s in range(22)] + [(2, 100, 60.0)],
                                  "course_id bigint, student_id bigint, degree double")
    courses = spark.createDataFrame([(1, "a", 2, 1), (2, "b", 2, 1)],
                                    "course_id bigint, course_name string, department_id bigint, teacher_id bigint")
    depts = spark.createDataFrame([(2, "Science")], "department_id bigint, department_name string")
    ed = C.enrolments_by_department(enrol, courses, depts)
    bands = {r.category: r.classes for r in C.class_size_bands(ed).collect()}
    assert bands == {"Big Class": 1, "Small Class": 1}
    assert C.grade_share(ed, F.col("degree") > 80, "n_high").count() == 0
    assert C.grade_share(ed, F.col("degree") < 60, "n_low").count() == 0


def test_patterns_follow_python_semantics(spark):
    # Contact lines made up for the test.
    rows = [(1, "Mrs. Ana Díaz, ana.diaz@mail.example.com\n(05)-123-45-67 | +1 (743) 555-3824"),
            (2, "Mr Bo Ng\r\nhttp://www.site.org/x https://abc.com"), (3, "NULL"), (4, None), (5, "")]
    df = spark.createDataFrame(rows, "student_id bigint, contact string")
    got = lambda p: [(r.student_id, r.match) for r in X.regex_matches(df, "student_id", "contact", p).collect()]
    assert got(X.EMAIL_PATTERN) == [(1, "diaz@mail.example")]
    assert got(X.PHONE_PATTERN) == [(1, "(05)-123-45-67")]
    assert got(X.TITLED_NAME_PATTERN) == [(1, "Mrs. Ana D"), (2, "Mr Bo Ng")]
    assert got(X.URL_PATTERN) == [(2, "http://www.site.org"), (2, "https://abc.com")]
    lines = X.split_lines(df, "student_id", "contact").filter("student_id = 2").collect()
    assert [r.line for r in lines] == ["Mr Bo Ng", "http://www.site.org/x https://abc.com"]


def test_trailing_break_does_not_open_a_line(spark):
    df = spark.createDataFrame([(1, "a\n\nb\n"), (2, "x\n\n")], "id bigint, t string")
    got = [(r.id, r.line_no, r.line) for r in X.split_lines(df, "id", "t").orderBy("id", "line_no").collect()]
    assert got == [(1, 1, "a"), (1, 2, ""), (1, 3, "b"), (2, 1, "x"), (2, 2, "")]


def test_department_without_enrolments_has_a_total_row(spark):
    from quarry.operators.college import course_enrolment_with_total

    enrolled = spark.createDataFrame([("Arts", 1, "Painting", 7)], "department_name string, course_id long, course_name string, student_id long")
    assert [tuple(r) for r in course_enrolment_with_total(enrolled, "Music").collect()] == [(None, None, True, 0)]
