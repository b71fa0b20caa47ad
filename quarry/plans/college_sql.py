"""Reference SQL (DuckDB dialect, raw tables as views) stating what the college jobs return."""

_ED = """
  SELECT e.course_id, e.student_id, e.degree, c.course_name, c.teacher_id, d.department_name
  FROM enrolments e
  LEFT JOIN courses c ON c.course_id = e.course_id
  LEFT JOIN departments d ON d.department_id = c.department_id
"""

_ED_DISTINCT = _ED.replace("FROM enrolments e", "FROM (SELECT DISTINCT * FROM enrolments) e")


def _round_exact(expr: str, places: int) -> str:
    """Round half away from zero on the decimal value (not on its binary approximation)."""
    return f"round(CAST({expr} AS DECIMAL(38, 10)), {places})"


STUDENTS_PER_DEPARTMENT_SQL = f"""
WITH ed AS ({_ED})
SELECT department_name, CAST(count(DISTINCT student_id) AS BIGINT) AS n_students FROM ed GROUP BY 1
"""

COURSE_ENROLMENT_WITH_TOTAL_SQL = f"""
WITH ed AS ({_ED}), x AS (SELECT * FROM ed WHERE department_name = 'English')
SELECT course_id, course_name, false AS is_total, CAST(count(DISTINCT student_id) AS BIGINT) AS n_students
FROM x GROUP BY course_id, course_name
UNION ALL
SELECT NULL, NULL, true, CAST(count(DISTINCT student_id) AS BIGINT) FROM x
"""

CLASS_SIZE_BANDS_SQL = f"""
WITH ed AS ({_ED}),
s AS (SELECT course_id, count(DISTINCT student_id) AS size FROM ed WHERE department_name = 'Science' GROUP BY 1)
SELECT CASE WHEN size >= 22 THEN 'Big Class' ELSE 'Small Class' END AS category, CAST(count(*) AS BIGINT) AS classes
FROM s GROUP BY 1
"""

STUDENTS_PER_GENDER_SQL = """
SELECT CASE WHEN upper(trim(gender)) = '' THEN NULL ELSE upper(trim(gender)) END AS gender,
       CAST(count(DISTINCT student_id) AS BIGINT) AS n_students
FROM students GROUP BY 1
"""

GENDER_SKEWED_COURSES_SQL = """
WITH g AS (SELECT student_id, upper(trim(gender)) AS g FROM students),
c AS (
  SELECT e.course_id,
         count(DISTINCT CASE WHEN g.g = 'F' THEN e.student_id END) AS f,
         count(DISTINCT CASE WHEN g.g = 'M' THEN e.student_id END) AS m
  FROM enrolments e LEFT JOIN g ON g.student_id = e.student_id GROUP BY e.course_id
)
SELECT c.course_id, k.course_name, CAST(f AS BIGINT) AS f, CAST(m AS BIGINT) AS m,
  CAST(round(CAST(100.0 * f / (f + m) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS female_pct,
  CASE WHEN f > m THEN 'F' ELSE 'M' END AS majority
FROM c LEFT JOIN courses k ON k.course_id = c.course_id
WHERE f > 0 AND m > 0 AND (100.0 * f / (f + m) < 30 OR 100.0 * f / (f + m) > 70)
"""


def _grade_share(cond: str, name: str) -> str:
    return f"""
WITH ed AS ({_ED}),
a AS (
  SELECT department_name, count(DISTINCT student_id) AS n_students,
         count(DISTINCT CASE WHEN {cond} THEN student_id END) AS {name}
  FROM ed GROUP BY 1
)
SELECT department_name, CAST(n_students AS BIGINT) AS n_students, CAST({name} AS BIGINT) AS {name},
  CAST(round(CAST(100.0 * {name} / n_students AS DECIMAL(38, 10)), 2) AS DOUBLE) AS pct
FROM a WHERE department_name IS NOT NULL AND {name} > 0
"""


HIGH_GRADE_SHARE_SQL = _grade_share("degree > 80", "n_high")
LOW_GRADE_SHARE_SQL = _grade_share("degree < 60", "n_low")

TEACHER_RANKING_SQL = """
WITH e AS (SELECT DISTINCT * FROM enrolments),
a AS (
  SELECT c.teacher_id, sum(CAST(e.degree AS DECIMAL(20, 6))) AS s, count(e.degree) AS n
  FROM e JOIN courses c ON c.course_id = e.course_id GROUP BY c.teacher_id
),
t AS (
  SELECT t.teacher_id, t.first_name, t.last_name,
    CAST(CASE WHEN a.n > 0 THEN round(CAST(a.s / a.n AS DECIMAL(38, 10)), 1) END AS DECIMAL(18, 1)) AS avg_degree
  FROM teachers t LEFT JOIN a ON a.teacher_id = t.teacher_id
)
SELECT CAST(row_number() OVER (ORDER BY avg_degree DESC NULLS LAST, teacher_id ASC) AS INTEGER) AS rank,
  teacher_id, first_name, last_name, avg_degree
FROM t
"""

TEACHER_RANKING_PAGE_SQL = f"SELECT * FROM ({TEACHER_RANKING_SQL}) WHERE rank > 0 AND rank <= 20"

COURSE_ROSTER_SQL = """
SELECT d.department_name, c.course_id, c.course_name, t.teacher_id, t.first_name, t.last_name,
  CAST(count(DISTINCT e.student_id) AS BIGINT) AS n_students
FROM enrolments e
FULL OUTER JOIN courses c ON e.course_id = c.course_id
FULL OUTER JOIN departments d ON c.department_id = d.department_id
FULL OUTER JOIN teachers t ON c.teacher_id = t.teacher_id
GROUP BY 1, 2, 3, 4, 5, 6
"""

STUDENT_TRANSCRIPT_LONG_SQL = f"""
WITH ed AS ({_ED_DISTINCT}),
o AS (SELECT student_id, sum(CAST(degree AS DECIMAL(20, 6))) AS s, count(degree) AS n FROM ed GROUP BY 1),
p AS (
  SELECT student_id, department_name, count(DISTINCT course_id) AS n_courses,
         sum(CAST(degree AS DECIMAL(20, 6))) AS s, count(degree) AS n
  FROM ed GROUP BY 1, 2
)
SELECT st.student_id, st.first_name, st.last_name, p.department_name,
  CAST(COALESCE(p.n_courses, 0) AS BIGINT) AS n_courses,
  CAST(CASE WHEN p.n > 0 THEN round(CAST(p.s / p.n AS DECIMAL(38, 10)), 2) END AS DECIMAL(18, 2)) AS dept_avg,
  CAST(CASE WHEN o.n > 0 THEN round(CAST(o.s / o.n AS DECIMAL(38, 10)), 2) END AS DECIMAL(18, 2)) AS overall_avg
FROM students st LEFT JOIN p ON p.student_id = st.student_id LEFT JOIN o ON o.student_id = st.student_id
"""

STUDENT_TRANSCRIPT_WIDE_SQL = f"""
WITH ed AS ({_ED_DISTINCT}),
w AS (
  SELECT student_id, CAST(count(DISTINCT course_id) AS BIGINT) AS n_courses,
    avg(CASE WHEN department_name = 'English' THEN degree END) AS english_avg,
    avg(CASE WHEN department_name = 'Science' THEN degree END) AS science_avg,
    avg(CASE WHEN department_name = 'Arts' THEN degree END) AS arts_avg,
    avg(CASE WHEN department_name = 'Sport' THEN degree END) AS sport_avg
  FROM ed GROUP BY 1
)
SELECT *, (COALESCE(english_avg, 0) + COALESCE(science_avg, 0) + COALESCE(arts_avg, 0) + COALESCE(sport_avg, 0))
  / NULLIF((english_avg IS NOT NULL)::INT + (science_avg IS NOT NULL)::INT + (arts_avg IS NOT NULL)::INT
           + (sport_avg IS NOT NULL)::INT, 0) AS overall_avg
FROM w
"""

STUDENT_GRADE_ARRAYS_SQL = """
WITH e AS (SELECT DISTINCT * FROM enrolments WHERE degree IS NOT NULL),
g AS (SELECT student_id, list_sort(list(degree)) AS grades FROM e GROUP BY 1)
SELECT student_id, grades, CAST(len(grades) AS INTEGER) AS n, list_sum(grades) AS total,
  list_min(grades) AS low, list_max(grades) AS high, list_sum(grades) / len(grades) AS mean,
  list_reverse(grades)[1:3] AS top3, list_transform(grades, lambda x: least(x + 5.0, 100.0)) AS curved
FROM g
"""

STUDENT_DEPARTMENT_SETS_SQL = f"""
WITH ed AS ({_ED}),
every AS (SELECT list_sort(list(DISTINCT department_name)) AS names FROM departments),
t AS (SELECT student_id, list_sort(list(DISTINCT department_name) FILTER (WHERE department_name IS NOT NULL)) AS taken FROM ed GROUP BY 1)
SELECT student_id, COALESCE(taken, []) AS taken,
  list_sort(list_filter(every.names, lambda x: NOT list_contains(COALESCE(taken, []), x))) AS missing,
  CAST(len(COALESCE(taken, [])) AS INTEGER) AS n_taken,
  CAST(len(list_filter(every.names, lambda x: NOT list_contains(COALESCE(taken, []), x))) AS INTEGER) AS n_missing
FROM t, every
"""


def _matches(pattern: str) -> str:
    return f"""
WITH m AS (
  SELECT student_id, regexp_extract_all(contact, '{pattern}') AS ms FROM students
  WHERE contact IS NOT NULL AND contact <> '' AND contact <> 'NULL'
)
SELECT student_id, CAST(generate_subscripts(ms, 1) AS INTEGER) AS match_no, unnest(ms) AS match FROM m
"""


CONTACT_EMAILS_SQL = _matches(r"\w+@\w+.\w+")
CONTACT_PHONES_SQL = _matches(r"\W\d{2}\W.\d{3}.\d{2}.\d{2}")
CONTACT_TITLED_NAMES_SQL = _matches(r"(Mr|Mrs)\.?\s[A-Z]\w*\s[A-Z]\w*")
CONTACT_URLS_SQL = _matches(r"https?://(\w+.)?\w+.(com|org)")

CONTACT_LINES_SQL = r"""
WITH l AS (
  SELECT student_id, string_split_regex(regexp_replace(contact, '\r?\n\z', ''), '\r?\n') AS ls
  FROM students WHERE contact IS NOT NULL AND contact <> ''
)
SELECT student_id, CAST(generate_subscripts(ls, 1) AS INTEGER) AS line_no, unnest(ls) AS line,
  CAST(length(unnest(ls)) AS INTEGER) AS n_chars
FROM l
"""

STUDENT_NAME_FEATURES_SQL = """
SELECT student_id, first_name || ' ' || last_name AS full_name,
  CAST(length(first_name || ' ' || last_name) AS INTEGER) AS n_chars,
  upper(first_name || ' ' || last_name) AS upper_name,
  left(first_name, 1) || left(last_name, 1) AS initials,
  CAST(len(regexp_extract_all(first_name || ' ' || last_name, '[aA]')) AS INTEGER) AS a_count,
  lower(left(first_name, 1)) = lower(left(last_name, 1)) AS starts_like_end
FROM students
"""

ENROLMENT_VALIDATION_SQL = """
SELECT DISTINCT e.course_id, e.student_id, e.degree FROM enrolments e
WHERE e.student_id IN (SELECT student_id FROM students)
  AND e.course_id IN (SELECT course_id FROM courses)
  AND (e.degree IS NULL OR (NOT isnan(e.degree) AND e.degree >= 0 AND e.degree <= 100))
"""

STUDENT_AVERAGE_LOAD_SQL = """
WITH e AS (SELECT DISTINCT course_id, student_id, CASE WHEN NOT isnan(degree) THEN degree END AS degree FROM enrolments)
SELECT student_id AS studentid, CAST(round(avg(degree), 2) AS DECIMAL(18, 2)) AS avgdegree FROM e GROUP BY student_id
"""

REFERENCE_SQL = {
    "students_per_department": STUDENTS_PER_DEPARTMENT_SQL,
    "course_enrolment_with_total": COURSE_ENROLMENT_WITH_TOTAL_SQL,
    "class_size_bands": CLASS_SIZE_BANDS_SQL,
    "students_per_gender": STUDENTS_PER_GENDER_SQL,
    "gender_skewed_courses": GENDER_SKEWED_COURSES_SQL,
    "high_grade_share": HIGH_GRADE_SHARE_SQL,
    "low_grade_share": LOW_GRADE_SHARE_SQL,
    "teacher_ranking": TEACHER_RANKING_SQL,
    "teacher_ranking_page": TEACHER_RANKING_PAGE_SQL,
    "course_roster": COURSE_ROSTER_SQL,
    "student_transcript_long": STUDENT_TRANSCRIPT_LONG_SQL,
    "student_transcript_wide": STUDENT_TRANSCRIPT_WIDE_SQL,
    "student_grade_arrays": STUDENT_GRADE_ARRAYS_SQL,
    "student_department_sets": STUDENT_DEPARTMENT_SETS_SQL,
    "contact_emails": CONTACT_EMAILS_SQL,
    "contact_phones": CONTACT_PHONES_SQL,
    "contact_titled_names": CONTACT_TITLED_NAMES_SQL,
    "contact_urls": CONTACT_URLS_SQL,
    "contact_lines": CONTACT_LINES_SQL,
    "student_name_features": STUDENT_NAME_FEATURES_SQL,
    "student_average_load": STUDENT_AVERAGE_LOAD_SQL,
    "enrolment_validation": ENROLMENT_VALIDATION_SQL,
}
