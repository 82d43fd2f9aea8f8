"""Enrolment reports that join students to their electives on ``student_id``.

Ids must match exactly, and duplicate keys fan out. The empty string is a valid join key. As the
placeholder for courses with no enrolments, it is the most likely source of skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from tallyworks.operators.joins import salted_join, build_aggregate_lookup
from tallyworks.plans.lineage import materialize_if_needed

STUDENT_KEY = "student_id"


def students_with_electives(students: DataFrame, electives: DataFrame) -> DataFrame:
    """Left join students to electives, keeping students with no electives."""
    return salted_join(students, electives, [STUDENT_KEY], "left")


def electives_with_students(students: DataFrame, electives: DataFrame) -> DataFrame:
    """Right join students to electives, keeping electives with no matching student."""
    return salted_join(students, electives, [STUDENT_KEY], "right")


def full_join_enrolments(students: DataFrame, electives: DataFrame) -> DataFrame:
    """Full outer join students and electives, keeping unmatched rows from both sides."""
    return salted_join(students, electives, [STUDENT_KEY], "full")


def inner_join_enrolments(
    students: DataFrame, electives: DataFrame, elective_key: str
) -> DataFrame:
    """Inner join students to electives whose student id column is ``elective_key``, keeping both keys."""
    return salted_join(
        students, electives.withColumn(STUDENT_KEY, col(elective_key)), [STUDENT_KEY]
    )


def course_enrolment_counts(students: DataFrame, electives: DataFrame) -> DataFrame:
    """Count the distinct matched (``students``) and unmatched (``unknown_ids``) student ids per course.

    The empty-string placeholder is excluded from both, so a course with no enrolments reports zero for each.
    """
    enrolments = materialize_if_needed(
        electives.select("course_id", STUDENT_KEY).distinct()
    )
    joined = build_aggregate_lookup(
        students, [STUDENT_KEY], lit(True).alias("known")
    ).attach(enrolments)
    has_student_id = col(STUDENT_KEY) != ""
    return joined.groupBy("course_id").agg(
        count_if(has_student_id & col("known")).alias("students"),
        count_if(has_student_id & col("known").isNull()).alias("unknown_ids"),
    )
