"""Enrolment queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.enrolment import lists
from tallyworks.sources.schemas import ELECTIVES, STUDENTS
from tallyworks.sources.tables import read_table


def _read_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, STUDENTS), read_table(spark, data_dir, ELECTIVES)


def students_with_electives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all students with their electives, if any."""
    return lists.students_with_electives(*_read_tables(spark, data_dir))


def electives_with_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all elective enrolments with the matching student, if any."""
    return lists.electives_with_students(*_read_tables(spark, data_dir))


def enrolment_both_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full outer join of students and electives."""
    return lists.full_join_enrolments(*_read_tables(spark, data_dir))


def enrolment_matched_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inner join of students and electives, keeping the join key from both sides."""
    students, electives = _read_tables(spark, data_dir)
    elective_key = "elective_student_id"
    return lists.inner_join_enrolments(
        students, electives.withColumnRenamed("student_id", elective_key), elective_key
    )


def course_enrolment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the known and unknown students enrolled in each course."""
    return lists.course_enrolment_counts(*_read_tables(spark, data_dir))
