"""Tests for salary metrics and enrolment joins, on datasets small enough to verify by hand."""

import pytest
from pyspark.sql.functions import lit, nullif

from tallyworks.enrolment import lists
from tallyworks.sources.schemas import ELECTIVES, EMPLOYEES, STUDENTS
from tallyworks.staff import salaries
from tests.support import assert_same_rows, create_table_df

ANA = ("Ana", 1990, "Arts", "Ops", 100.0)
BO = ("Bo", 1990, "", "Ops", 100.0)
CY = ("Cy", 1985, "Arts", "Ops", 150.0)
DI = ("Di", 1990, "Arts", "Sales", 50.0)


def test_only_last_row_among_tied_salaries_has_nonzero_gap(spark, either_scale):
    assert_same_rows(
        salaries.salary_report(spark, [BO, CY, ANA, DI, BO]),
        [
            (*ANA, 2, 3, 100.0, 0.0),
            (*BO, 2, 3, 100.0, 0.0),
            (*BO, 2, 3, 100.0, 50.0),
            (*CY, 1, 1, 100.0, 0.0),
            (*DI, 1, 1, 100.0, 0.0),
        ],
    )


def test_salary_metrics_are_unchanged_when_sector_exceeds_task_row_limit(
    spark, either_scale
):
    report = salaries.salary_report(
        spark, create_table_df(spark, EMPLOYEES, [ANA, BO, CY] * 10 + [DI])
    )
    zero_gap_rows = (
        [(*ANA, 11, 20, 0.0)] * 10
        + [(*BO, 11, 20, 0.0)] * 9
        + [(*CY, 1, 10, 0.0)] * 10
        + [(*DI, 1, 1, 0.0)]
    )
    assert_same_rows(
        report.drop("faculty_avg_salary"), [(*BO, 11, 20, 50.0), *zero_gap_rows]
    )


def test_salary_report_rejects_null_salary(spark):
    employees = create_table_df(spark, EMPLOYEES, [ANA, CY]).withColumn(
        "salary", nullif("salary", lit(150.0))
    )
    with pytest.raises(Exception, match="employees.salary must not be null"):
        salaries.salary_report(spark, employees).collect()


def test_join_matches_empty_ids_but_not_whitespace_padded_ids(spark):
    students = create_table_df(
        spark, STUDENTS, [("Ana", "", "P", 1), ("Bo", "1/23", "P", 2)]
    )
    electives = create_table_df(
        spark, ELECTIVES, [(7, "Logic", ""), (8, "Art", "1/23 ")]
    )
    joined = lists.full_join_enrolments(students, electives).select(
        "student_id", "full_name", "course_id"
    )
    assert_same_rows(joined, [("", "Ana", 7), ("1/23", "Bo", None), ("1/23 ", None, 8)])
