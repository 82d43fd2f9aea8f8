"""Helpers to read Parquet tables and validate input rows using declared schemas."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, raise_error

from tallyworks.sources.schemas import Table


def get_table_path(data_dir: str, table: Table) -> str:
    """Return the path of a table's Parquet file or directory within ``data_dir``."""
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from ``data_dir``. The explicit schema avoids a schema inference job."""
    return spark.read.schema(table.schema).parquet(get_table_path(data_dir, table))


def create_validated_dataframe(
    spark: SparkSession, data: DataFrame | Iterable[Sequence], table: Table
) -> DataFrame:
    """Enforce the table's schema on ``data``, raising on type mismatches and nulls in non-nullable columns.

    Python rows are validated eagerly. For a DataFrame, types are validated eagerly and nulls at
    execution time, which avoids an extra pass over the data.
    """
    if not isinstance(data, DataFrame):
        return spark.createDataFrame(list(data), table.schema, verifySchema=True)

    actual_types = dict(data.dtypes)
    columns = []
    for field in table.schema:
        name = field.name
        expected_type = field.dataType.simpleString()
        if actual_types.get(name) != expected_type:
            raise TypeError(
                f"{table.name}.{name} must be {expected_type}, but is {actual_types.get(name, 'missing')}"
            )
        null_error = raise_error(f"{table.name}.{name} must not be null")
        columns.append(
            col(name) if field.nullable else coalesce(name, null_error).alias(name)
        )
    return data.select(columns)
