"""Streaming file sources with declared schemas."""

from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tallyworks.sources.csv_files import STRICT_HEADER_OPTIONS, cast_to_schema
from tallyworks.sources.filesystem import Folder
from tallyworks.sources.schemas import TEXT, Table

FileFormat = Literal["parquet", "csv", "text"]

# Limit the micro-batch size so that a backlog is processed and checkpointed incrementally.
DEFAULT_FILES_PER_BATCH = 1000


def stream_files(
    spark: SparkSession,
    path: str,
    table: Table,
    file_format: FileFormat = "parquet",
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Stream rows from existing and newly arriving files in a directory, oldest file first.

    ``csv`` files must have the table's headers in order, and malformed numbers become null. ``text``
    files produce a single ``line`` column. Files must appear atomically, for example by being moved in.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    if Folder(spark, path).is_file():
        # The file source only accepts a directory or a glob, so convert a single file's path to a glob.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"

    if file_format == "parquet":
        return reader.schema(table.schema).parquet(path)
    if file_format == "csv":
        header_schema = StructType(
            [StructField(header, TEXT) for header in table.headings]
        )
        raw_df = reader.options(**STRICT_HEADER_OPTIONS).schema(header_schema).csv(path)
        return cast_to_schema(raw_df.toDF(*table.columns), table)
    if file_format == "text":
        return reader.text(path).toDF("line")
    raise ValueError(
        f"Unknown file format {file_format!r}; expected one of {get_args(FileFormat)}"
    )
