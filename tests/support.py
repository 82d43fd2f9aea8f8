"""Test helpers for building small inputs and comparing results."""

import csv
import io
import math
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks import settings
from tallyworks.sources.schemas import Table
from tallyworks.sources.tables import get_table_path

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


@contextmanager
def shrunken_limits(spark):
    """Temporarily lower size thresholds so that small tables exercise the code paths for large, skewed data."""
    overrides = {
        settings.SMALL_INPUT_BYTES: "-1",
        settings.BROADCAST_BYTES: "0",
        settings.TASK_ROWS: "7",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in overrides:
            spark.conf.unset(key)


def create_arrow_table(table: Table, rows) -> pa.Table:
    """Create an Arrow table from dicts or tuples of leading column values. Missing columns are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))


def create_table_df(spark, table: Table, rows) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows), table.schema)


def create_df(spark, rows, schema_ddl: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema, using Arrow to avoid starting Python workers."""
    return create_table_df(
        spark, Table("rows", StructType.fromDDL(schema_ddl), ()), rows
    )


def write_table(data_dir, table: Table, rows) -> None:
    pq.write_table(create_arrow_table(table, rows), get_table_path(data_dir, table))


def read_records(data_dir, table: Table) -> list[dict]:
    return pq.read_table(get_table_path(data_dir, table)).to_pylist()


def number_lines(lines, first_id=1, file_name="lines.txt") -> list[tuple]:
    """Return (line_id, file_name, line) rows for a raw-line table."""
    return [(line_id, file_name, line) for line_id, line in enumerate(lines, first_id)]


def csv_line(fields) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


def write_lines(path: Path, lines) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_rows_in_file_order(output_dir: Path) -> list[dict]:
    return [
        row
        for path in sorted(output_dir.glob("part-*"))
        for row in pq.read_table(path).to_pylist()
    ]


def parse_iso_date(text: str | None) -> date | None:
    try:
        parsed = date.fromisoformat(text or "")
    except ValueError:
        return None
    return parsed if parsed.isoformat() == text else None


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def run_sql(data_dir, sql: str):
    """Run DuckDB SQL over the Parquet tables in `data_dir` and return the result's dtypes and rows."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in sql:
            connection.read_parquet(str(path)).create_view(path.stem)
    result = connection.execute(sql)
    dtypes = [
        (name, _SPARK_TYPES.get(str(dtype), str(dtype).lower()))
        for name, dtype, *_ in result.description
    ]
    return dtypes, result.fetchall()


def assert_same_rows(actual, expected) -> None:
    """Assert that two multisets of rows are equal within floating-point tolerance, ignoring order."""
    actual = (
        collect_tuples(actual)
        if isinstance(actual, DataFrame)
        else [tuple(row) for row in actual]
    )
    expected = (
        collect_tuples(expected)
        if isinstance(expected, DataFrame)
        else [tuple(row) for row in expected]
    )
    if Counter(actual) == Counter(expected):
        return
    assert len(actual) == len(expected), _format_row_diff(actual, expected)
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(left) == len(right) and all(
            map(_close, left, right)
        ), _format_row_diff(actual, expected)


def assert_matches_sql(df: DataFrame, data_dir, sql: str) -> None:
    expected_dtypes, expected_rows = run_sql(data_dir, sql)
    assert (
        df.dtypes == expected_dtypes
    ), f"columns {df.dtypes}, expected {expected_dtypes}"
    assert_same_rows(df, expected_rows)


def _close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _format_row_diff(actual: list, expected: list) -> str:
    unexpected = Counter(actual) - Counter(expected)
    missing = Counter(expected) - Counter(actual)
    return f"unexpected rows {list(unexpected)[:5]}, missing rows {list(missing)[:5]}"
