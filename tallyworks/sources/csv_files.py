"""Read and write CSV files with a header row and RFC 4180 quoting.

Columns are matched case-insensitively by header, so files may use any column order and include extra columns.
Every reader accepts additional Spark CSV options, such as ``sep`` or ``encoding``.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from tallyworks.sources.outputs import create_overwrite_writer
from tallyworks.sources.schemas import TEXT, Table

CsvOptions = Mapping[str, str | bool] | None

# Spark escapes quotes with a backslash unless configured to double them.
RFC_4180 = {"quote": '"', "escape": '"'}

# Fail on a header mismatch instead of loading data into the wrong columns.
STRICT_HEADER_OPTIONS = {**RFC_4180, "header": True, "enforceSchema": False}

# Allows line breaks in values, but makes files non-splittable.
MULTILINE_OPTIONS = {"multiLine": True}

# Distinguishes a quoted empty string from an empty field by using a Unicode noncharacter as the null sentinel.
KEEP_EMPTY_STRING_OPTIONS = {"nullValue": "\uffff"}

# Read options for a lossless round trip with ``write_csv``.
LOSSLESS_OPTIONS = {**MULTILINE_OPTIONS, **KEEP_EMPTY_STRING_OPTIONS}


def read_csv_strings(
    spark: SparkSession, path: str, table: Table, options: CsvOptions = None
) -> DataFrame:
    """Read a table's columns as strings, without trimming or casting.

    Empty and missing fields are null, extra fields are ignored and blank lines are skipped.
    """
    return _rename_from_csv_headers(_create_reader(spark, options).csv(path), table)


def read_csv(
    spark: SparkSession, path: str, table: Table, options: CsvOptions = None
) -> DataFrame:
    """Read a table with its declared schema in one pass. Malformed numbers become null.

    If the table has no nullable columns, a quoted empty field is read as an empty string.
    """
    if not any(field.nullable for field in table.schema):
        options = {**KEEP_EMPTY_STRING_OPTIONS, **(options or {})}
    return cast_to_schema(read_csv_strings(spark, path, table, options), table)


def infer_csv_schema(
    spark: SparkSession, path: str, options: CsvOptions = None
) -> StructType:
    """Infer the schema from every value in every file. A single ``4+`` makes a column a string."""
    return _create_reader(spark, options).csv(path, inferSchema=True).schema


def read_csv_inferred(
    spark: SparkSession, path: str, table: Table, options: CsvOptions = None
) -> DataFrame:
    """Read a table with an inferred schema, at the cost of a second pass.

    Columns declared as strings stay strings even if every value looks numeric, because
    reading ``007`` as a number would drop its leading zeros.
    """
    string_headers = {
        header.lower()
        for header, field in zip(table.headings, table.schema)
        if field.dataType == TEXT
    }
    fields = [
        StructField(field.name, TEXT) if field.name.lower() in string_headers else field
        for field in infer_csv_schema(spark, path, options)
    ]
    return _rename_from_csv_headers(
        _create_reader(spark, options).csv(path, StructType(fields)), table
    )


def cast_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Cast a table's columns to their declared types. Values that cannot be cast become null."""
    return df.select(
        [
            col(field.name).try_cast(field.dataType).alias(field.name)
            for field in table.schema
        ]
    )


def rename_to_csv_headers(df: DataFrame, table: Table) -> DataFrame:
    """Select a table's columns in file order and rename them to their CSV headers."""
    return df.select(table.columns).withColumnsRenamed(
        dict(zip(table.columns, table.headings))
    )


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a directory of CSV files, each with a header, overwriting the output of an earlier run.

    Surrounding whitespace is preserved and nulls are written as empty fields. ``single_file`` coalesces
    to one partition, so use it only for small reports.
    """
    writer = create_overwrite_writer(df.coalesce(1) if single_file else df, path)
    writer.csv(
        path,
        header=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **RFC_4180,
    )


def _create_reader(spark: SparkSession, options: CsvOptions) -> DataFrameReader:
    return spark.read.options(**{**STRICT_HEADER_OPTIONS, **(options or {})})


def _rename_from_csv_headers(df: DataFrame, table: Table) -> DataFrame:
    actual_headers = {header.lower() for header in df.columns}
    missing = [
        header for header in table.headings if header.lower() not in actual_headers
    ]
    if missing:
        raise ValueError(
            f"The {table.name} files lack the headings {missing}; they have {df.columns}"
        )
    return df.select(
        [
            df[f"`{header}`"].alias(name)
            for header, name in zip(table.headings, table.columns)
        ]
    )
