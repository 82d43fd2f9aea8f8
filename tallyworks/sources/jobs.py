"""Job that imports raw files into the directory of Parquet tables that all queries can read."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tallyworks.sources.csv_files import CsvOptions, read_csv
from tallyworks.sources.outputs import create_overwrite_writer
from tallyworks.sources.schemas import TABLES
from tallyworks.sources.tables import (
    read_table,
    create_validated_dataframe,
    get_table_path,
)
from tallyworks.sources.text_files import read_numbered_lines

_TABLES_BY_NAME = {table.name: table for table in TABLES}


def import_table(
    spark: SparkSession,
    name: Literal[*_TABLES_BY_NAME],
    path: str,
    data_dir: str,
    csv_options: CsvOptions = None,
) -> DataFrame:
    """Import CSV files, or text files for a raw-line table, as a Parquet table in the data directory."""
    table = _TABLES_BY_NAME[name]
    if "line" in table.columns:
        source_df = read_numbered_lines(spark, path)
    else:
        source_df = read_csv(spark, path, table, csv_options)
    target_path = get_table_path(data_dir, table)
    create_overwrite_writer(
        create_validated_dataframe(spark, source_df, table), target_path
    ).parquet(target_path)
    return read_table(spark, data_dir, table)
