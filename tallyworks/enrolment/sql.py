"""DuckDB reference queries that tests use to check the enrolment reports against plain joins."""

_COLUMNS = "student_id, full_name, programme, study_year, course_id, course_name"

STUDENTS_WITH_ELECTIVES = (
    f"SELECT {_COLUMNS} FROM students LEFT JOIN electives USING (student_id)"
)

ELECTIVES_WITH_STUDENTS = (
    f"SELECT {_COLUMNS} FROM students RIGHT JOIN electives USING (student_id)"
)

ENROLMENT_FULL_JOIN = (
    f"SELECT {_COLUMNS} FROM students FULL JOIN electives USING (student_id)"
)

ENROLMENT_INNER_JOIN = f"""
SELECT {_COLUMNS}, electives.student_id AS elective_student_id FROM students JOIN electives USING (student_id)
"""

COURSE_ENROLMENT_COUNTS = """
SELECT course_id, count(DISTINCT nullif(students.student_id, '')) AS students,
       count(DISTINCT nullif(electives.student_id, '')) FILTER (students.student_id IS NULL) AS unknown_ids
FROM electives LEFT JOIN students ON students.student_id = electives.student_id GROUP BY course_id
"""
