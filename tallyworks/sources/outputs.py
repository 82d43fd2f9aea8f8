"""Idempotent writes: a rerun overwrites or completes the previous output without adding duplicates."""

import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyworks.plans.unions import union_all
from tallyworks.sources.filesystem import Folder

# Commit marker, written after the data. A directory without it may be incomplete and is rewritten.
COMPLETE_MARKER = "_COMPLETE"

# Name prefixes of a write's data files, markers and staging directories. Checksum files add a leading dot.
_SPARK_FILE_PREFIXES = (
    "part-",
    "_SUCCESS",
    COMPLETE_MARKER,
    "_temporary",
    "spark-staging-",
    "__magic",
)


@dataclass(frozen=True)
class LoadResult:
    """DataFrames over a load's stored output: the target ``table`` and the ``quarantine`` of invalid lines."""

    table: DataFrame
    quarantine: DataFrame


def generate_run_id() -> str:
    """Generate a unique run ID that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"


def create_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising ``FileExistsError`` if ``path`` holds anything but Spark output.

    Overwriting clears the whole directory, so a mistyped path could otherwise destroy unrelated data.
    """
    folder = Folder(df.sparkSession, path)
    if folder.is_file() or not all(
        name.removeprefix(".").startswith(_SPARK_FILE_PREFIXES)
        for name in folder.names()
    ):
        raise FileExistsError(
            f"{path} holds something other than the output of an earlier run"
        )
    return df.write.mode("overwrite")


def write_reports(
    reports: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write each report to a Parquet directory named after it and return DataFrames over the written data.

    Reading part files in name order preserves a report's row order. Reports are written concurrently so
    that the small final stages of one do not leave the cluster idle.
    """

    def write_report(name: str) -> DataFrame:
        report_df = reports[name]
        path = f"{output_dir}/{name}"
        create_overwrite_writer(report_df, path).parquet(path)
        return report_df.sparkSession.read.schema(report_df.schema).parquet(path)

    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(report_df.sparkSession)(write_report), name
            )
            for name, report_df in reports.items()
        }
        return {name: future.result() for name, future in futures.items()}


def union_reports(
    reports: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Union the reports, tagging each row with its ``report`` name and filling missing ``columns`` with null."""
    tagged_dfs = [
        report_df.withColumn("report", lit(name)) for name, report_df in reports.items()
    ]
    return union_all(tagged_dfs).select("report", *columns)


def append_missing(df: DataFrame, path: str, id_column: str) -> DataFrame:
    """Append rows whose unique ID is not yet in the Parquet table, and return the full table.

    Only existing IDs within the incoming ID range are read, so with increasing IDs the anti join skips
    files from earlier loads. Each run writes to its own ``load`` partition: in a shared directory, Spark
    would also commit the completed tasks of a killed run, duplicating their rows.
    """
    spark = df.sparkSession

    def read_target() -> DataFrame:
        return spark.read.schema(df.schema).parquet(path).select(df.columns)

    missing_df = df
    if Folder(spark, path).exists():
        min_id, max_id = df.agg(F.min(id_column), F.max(id_column)).first()
        missing_df = df.join(
            read_target().filter(col(id_column).between(min_id, max_id)),
            id_column,
            "left_anti",
        )
    missing_df.select(df.columns).write.parquet(f"{path}/load={generate_run_id()}")
    return read_target()
