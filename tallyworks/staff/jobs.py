"""End-to-end job that builds the salary report from employee CSV files."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.sources.csv_files import CsvOptions, read_csv
from tallyworks.sources.schemas import EMPLOYEES
from tallyworks.staff import salaries


def salary_report(
    spark: SparkSession, path: str, csv_options: CsvOptions = None
) -> DataFrame:
    """Compute each employee's salary rank, peer count, faculty average and gap to the next salary.

    An empty field or a malformed number fails the job. Empty strings must be written as a pair of quotes.
    """
    return salaries.salary_report(spark, read_csv(spark, path, EMPLOYEES, csv_options))
