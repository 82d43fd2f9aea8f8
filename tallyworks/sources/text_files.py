"""Text file readers that return one row per line, preserving empty lines and surrounding whitespace."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    monotonically_increasing_id,
    struct,
)

from tallyworks.plans.lineage import materialize


def read_lines(
    spark: SparkSession, path: str | list[str], line_end: str | None = None
) -> DataFrame:
    """Read ``line`` and ``file_name``, with a ``position`` that sorts by file and then by line order.

    The position is a struct of the file path, block offset, sequence number within the block and file
    modification time, so it requires no shuffle and large files are still split across tasks.
    If ``line_end`` is not set, LF, CR and CRLF are all treated as line separators.
    """
    position = struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("serial"),
        col("_metadata.file_modification_time").alias("modified"),
    )
    return spark.read.text(path, lineSep=line_end).select(
        position.alias("position"), "_metadata.file_name", col("value").alias("line")
    )


def read_numbered_lines(
    spark: SparkSession,
    path: str | list[str],
    first_line_id: int = 1,
    line_end: str | None = None,
    oldest_first: bool = False,
) -> DataFrame:
    """Read ``line_id``, ``file_name`` and ``line``, assigning consecutive IDs across files in name order.

    With ``oldest_first``, files are ordered by modification time. Ties are broken by path length and then
    by path, so ``day9`` comes before ``day10``.
    """
    lines_df = materialize(
        read_lines(spark, path, line_end).select("position.*", "file_name", "line")
    )
    blocks_df = lines_df.groupBy("file", "modified", "block").agg(
        count("*").alias("size"), F.max("serial").alias("last")
    )
    file_order = ["modified", length("file"), "file"] if oldest_first else ["file"]
    # This unpartitioned window stays small: it has only one row per input split.
    last_line_id = F.sum("size").over(Window.orderBy(*file_order, "block")) + (
        first_line_id - 1
    )
    offsets_df = blocks_df.select(
        "file", "block", (last_line_id - col("last")).alias("shift")
    )
    return lines_df.join(offsets_df, ["file", "block"]).select(
        (col("serial") + col("shift")).alias("line_id"), "file_name", "line"
    )
