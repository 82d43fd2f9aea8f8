"""Parse CSV records from raw lines, for loads that must account for every input line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_csv, lit, octet_length, replace, when

from tallyworks.functions.parsing import parse_unsigned_integer
from tallyworks.sources.csv_files import RFC_4180
from tallyworks.sources.schemas import TEXT, Table

LINE_COLUMNS = ("line_id", "file_name", "line")

# Matches one quoted or unquoted field. Possessive quantifiers prevent a stack overflow on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def has_field_count(line: Column, count: int) -> Column:
    """Return whether a line consists of exactly ``count`` fields with valid quoting."""
    comma_count = octet_length(line) - octet_length(replace(line, lit(",")))
    pattern = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{count - 1}}}\z"
    return when(line.contains('"'), line.rlike(pattern)).otherwise(
        comma_count == count - 1
    )


def split_fields(lines: DataFrame, table: Table) -> DataFrame:
    """Add a table's columns as strings, parsed from ``line`` by position. Empty and missing fields are null."""
    record = from_csv("line", table.text_schema.toDDL(), RFC_4180)
    return lines.withColumn("_record", record).select(*lines.columns, "_record.*")


def cast_unsigned_numbers(records: DataFrame, table: Table) -> DataFrame:
    """Cast a table's numeric columns from strings. Values that are not all digits become null."""
    numeric_fields = [field for field in table.schema if field.dataType != TEXT]
    return records.withColumns(
        {
            field.name: parse_unsigned_integer(col(field.name), field.dataType)
            for field in numeric_fields
        }
    )


def parse_records(lines: DataFrame, table: Table, header_prefix: str) -> DataFrame:
    """Parse each non-empty, non-header line into typed columns and add a ``well_formed`` flag.

    A line is well formed if it has exactly the table's number of fields. Otherwise the table's columns are null.
    """
    line = col("line")
    records = lines.filter((line != "") & ~line.startswith(header_prefix))
    parsed = split_fields(
        records.withColumn("well_formed", has_field_count(line, len(table.columns))),
        table,
    )
    validated = parsed.withColumns(
        {name: when(col("well_formed"), col(name)) for name in table.columns}
    )
    return cast_unsigned_numbers(validated, table)
