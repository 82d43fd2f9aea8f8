"""Salary metrics that compare each employee with their colleagues.

Sectors that fit in one task use plain window functions after a single shuffle. For larger sectors (hot keys),
metrics are computed per salary level (distinct salary) or group and joined back to the employees.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from tallyworks.operators.copies import repeat_rows
from tallyworks.operators.joins import HotKeys, Lookup, build_aggregate_lookup
from tallyworks.operators.ordered import (
    SlicedOrder,
    with_lag,
    with_quantile_band,
    with_running_totals,
)
from tallyworks.plans.lineage import materialize_if_needed
from tallyworks.sources.schemas import EMPLOYEES
from tallyworks.sources.tables import create_validated_dataframe

# Sort columns that break ties between employees with the same salary.
TIE_BREAK_COLUMNS = ("full_name", "birth_year", "faculty")

_SALARY_LEVEL_KEY = ("sector", "salary")
_SALARY_DESC_ORDER = SlicedOrder(
    keys=["sector"], slice_column="band", columns=["salary"], descending=True
)


def with_salary_rank(employees: DataFrame) -> DataFrame:
    """Add ``salary_rank``: 1 plus the number of employees in the sector with a higher salary."""
    return HotKeys(employees, ["sector"]).treat_apart(
        employees, _rank_by_window, _rank_by_levels
    )


def with_salary_gap(employees: DataFrame) -> DataFrame:
    """Add ``salary_gap``: the gap to the next salary in the sector in ascending order, or 0 for the top earner.

    Among tied employees, only the last in ``TIE_BREAK_COLUMNS`` order gets the gap. If that row has
    duplicates, only one of them does.
    """
    return HotKeys(employees, ["sector"]).treat_apart(
        employees, _gap_by_window, _gap_by_levels
    )


def with_birth_year_peers(employees: DataFrame) -> DataFrame:
    """Add ``peers``: the headcount for the employee's sector and birth year, including the employee."""
    return _build_peer_count_lookup(employees).attach(employees)


def with_faculty_average(employees: DataFrame) -> DataFrame:
    """Add ``faculty_avg_salary``: the average salary of all employees who graduated from the same faculty."""
    return _build_faculty_average_lookup(employees).attach(employees)


def salary_report(
    spark: SparkSession, data: DataFrame | Iterable[Sequence]
) -> DataFrame:
    """Compute all four metrics for each employee. A null or a type mismatch raises an error."""
    employees = create_validated_dataframe(spark, data, EMPLOYEES)
    report_df = HotKeys(employees, ["sector"]).treat_apart(
        employees, _sector_metrics_by_window, _sector_metrics_by_levels
    )
    metric_columns = "salary_rank", "peers", "faculty_avg_salary", "salary_gap"
    return (
        _build_faculty_average_lookup(employees)
        .attach(report_df)
        .select(*EMPLOYEES.columns, *metric_columns)
    )


def sector_salary_summary(employees: DataFrame) -> DataFrame:
    """Compute the headcount and the minimum, exact median and maximum salary per sector."""
    levels_df = with_running_totals(
        _aggregate_salary_levels(employees),
        _SALARY_DESC_ORDER,
        {"people": col("earners")},
    )
    # The median falls either within one salary level or between two, in which case they are averaged.
    is_median = (col("people_overall") / 2).between(
        col("people_so_far") - col("earners"), col("people_so_far")
    )
    return levels_df.groupBy("sector").agg(
        F.sum("earners").alias("people"),
        F.min("salary").alias("min_salary"),
        avg(when(is_median, col("salary"))).alias("median_salary"),
        F.max("salary").alias("max_salary"),
    )


def _build_peer_count_lookup(employees: DataFrame) -> Lookup:
    return build_aggregate_lookup(
        employees, ["sector", "birth_year"], count("*").alias("peers")
    )


def _build_faculty_average_lookup(employees: DataFrame) -> Lookup:
    return build_aggregate_lookup(
        employees, ["faculty"], avg("salary").alias("faculty_avg_salary")
    )


def _rank_by_window(employees: DataFrame) -> DataFrame:
    return employees.withColumn(
        "salary_rank",
        F.rank().over(Window.partitionBy("sector").orderBy(desc("salary"))),
    )


def _gap_by_window(employees: DataFrame) -> DataFrame:
    salary_gap = lead("salary").over(
        Window.partitionBy("sector").orderBy("salary", *TIE_BREAK_COLUMNS)
    ) - col("salary")
    return employees.withColumn("salary_gap", coalesce(salary_gap, lit(0.0)))


def _sector_metrics_by_window(employees: DataFrame) -> DataFrame:
    peer_count = count("*").over(Window.partitionBy("sector", "birth_year"))
    return _gap_by_window(_rank_by_window(employees)).withColumn("peers", peer_count)


def _rank_by_levels(employees: DataFrame) -> DataFrame:
    return Lookup(
        _with_rank(_aggregate_salary_levels(employees)).select(
            *_SALARY_LEVEL_KEY, "salary_rank"
        ),
        _SALARY_LEVEL_KEY,
    ).attach(employees)


def _gap_by_levels(employees: DataFrame) -> DataFrame:
    return _with_level_metrics(employees, _levels_with_last_earner(employees))


def _sector_metrics_by_levels(employees: DataFrame) -> DataFrame:
    levels_df = _with_rank(materialize_if_needed(_levels_with_last_earner(employees)))
    return _build_peer_count_lookup(employees).attach(
        _with_level_metrics(employees, levels_df, "salary_rank")
    )


def _aggregate_salary_levels(employees: DataFrame) -> DataFrame:
    """Aggregate to one row per sector and salary, with the employee count in ``earners``."""
    return (
        with_quantile_band(employees, "salary", "band")
        .groupBy(*_SALARY_LEVEL_KEY, "band")
        .agg(count("*").alias("earners"))
    )


def _build_employee_sort_key(employees: DataFrame) -> Column:
    return struct(
        *TIE_BREAK_COLUMNS,
        *(name for name in employees.columns if name not in TIE_BREAK_COLUMNS)
    )


def _levels_with_last_earner(employees: DataFrame) -> DataFrame:
    """Return each salary level with its ``last`` row in ``TIE_BREAK_COLUMNS`` order and that row's count (``copies``)."""
    banded_df = with_quantile_band(employees, "salary", "band")
    row_counts_df = banded_df.groupBy(
        *_SALARY_LEVEL_KEY, "band", _build_employee_sort_key(employees).alias("last")
    ).agg(count("*").alias("copies"))
    return row_counts_df.groupBy(*_SALARY_LEVEL_KEY, "band").agg(
        F.sum("copies").alias("earners"),
        F.max("last").alias("last"),
        max_by("copies", "last").alias("copies"),
    )


def _with_rank(levels_df: DataFrame) -> DataFrame:
    running_totals_df = with_running_totals(
        levels_df, _SALARY_DESC_ORDER, {"people": col("earners")}
    )
    rank = col("people_so_far") - col("earners") + 1
    return running_totals_df.select(
        *levels_df.columns, rank.cast("int").alias("salary_rank")
    )


def _with_level_metrics(
    employees: DataFrame, levels_df: DataFrame, *metric_columns: str
) -> DataFrame:
    """Add ``salary_gap`` and the salary level's ``metric_columns`` to each employee.

    Each level's last employee is rebuilt from ``levels_df`` so that only one copy of a duplicated row gets the gap.
    """
    level_lookup = Lookup(
        with_lag(levels_df, _SALARY_DESC_ORDER, {"next_salary": "salary"}).drop(
            "band", "earners"
        ),
        _SALARY_LEVEL_KEY,
    )
    other_earners_df = level_lookup.attach(employees).filter(
        _build_employee_sort_key(employees) != col("last")
    )
    salary_gap = when(col("copy") == 1, col("next_salary") - col("salary"))
    last_earners_df = repeat_rows(level_lookup.table, col("copies"), "copy")
    return other_earners_df.select(
        *employees.columns, *metric_columns, lit(0.0).alias("salary_gap")
    ).unionByName(
        last_earners_df.select(
            "last.*",
            *metric_columns,
            coalesce(salary_gap, lit(0.0)).alias("salary_gap")
        )
    )
