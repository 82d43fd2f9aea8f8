"""Salary queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.sources.schemas import EMPLOYEES
from tallyworks.sources.tables import read_table, create_validated_dataframe
from tallyworks.staff import salaries


def _read_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EMPLOYEES)


def checked_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees validated against the declared schema. Any null fails the query."""
    return create_validated_dataframe(
        spark, _read_employees(spark, data_dir), EMPLOYEES
    )


def salary_rank_in_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank employees by salary within their sector."""
    return salaries.with_salary_rank(_read_employees(spark, data_dir))


def birth_year_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee with the headcount for their sector and birth year."""
    return salaries.with_birth_year_peers(_read_employees(spark, data_dir))


def faculty_average_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee with the average salary for their faculty."""
    return salaries.with_faculty_average(_read_employees(spark, data_dir))


def salary_gap_to_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each employee's gap to the next salary in their sector, in ascending order."""
    return salaries.with_salary_gap(_read_employees(spark, data_dir))


def sector_salary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headcount and the minimum, median and maximum salary per sector."""
    return salaries.sector_salary_summary(_read_employees(spark, data_dir))


def salary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate rows against the schema and compute all four salary metrics for each employee."""
    return salaries.salary_report(spark, _read_employees(spark, data_dir))
