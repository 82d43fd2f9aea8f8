"""End-to-end streaming jobs that read incoming files and write state and output to a destination directory.

Without ``every``, a job processes all available files and exits, which suits scheduled runs. With a trigger
interval such as ``1 minute``, it runs until stopped.
"""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tallyworks.sources.csv_files import read_csv
from tallyworks.sources.schemas import (
    GOALSCORERS,
    MATCH_RESULTS,
    NOTE_LINES,
    PURCHASES,
    VEHICLE_LINES,
)
from tallyworks.streaming import goals, monthly, totals
from tallyworks.streaming.inputs import (
    DEFAULT_FILES_PER_BATCH,
    FileFormat,
    stream_files,
)
from tallyworks.streaming.sinks import Destination

# Single-input streams, as report name -> (job function, source table, default file format).
_STREAMING_JOBS = {
    "goal-difference": (totals.track_goal_difference, MATCH_RESULTS, "csv"),
    "unbeaten-periods": (totals.track_unbeaten_periods, MATCH_RESULTS, "csv"),
    "monthly-totals": (monthly.track_monthly_totals, MATCH_RESULTS, "csv"),
    "closed-months": (monthly.publish_closed_months, MATCH_RESULTS, "csv"),
    "gender-spend-gap": (totals.track_gender_spend_gap, PURCHASES, "csv"),
    "model-share": (totals.track_model_share, VEHICLE_LINES, "text"),
    "word-counts": (totals.track_word_counts, NOTE_LINES, "text"),
}


def follow(
    spark: SparkSession,
    report: Literal[*_STREAMING_JOBS],
    source_dir: str,
    folder: str,
    every: str | None = None,
    file_format: FileFormat | None = None,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Keep one report up to date as files arrive."""
    start_stream, table, default_format = _STREAMING_JOBS[report]
    source_df = stream_files(
        spark, source_dir, table, file_format or default_format, files_per_batch
    )
    return start_stream(source_df, Destination(folder, every)).finish()


def follow_hat_tricks(
    spark: SparkSession,
    goals_dir: str,
    results_path: str,
    folder: str,
    every: str | None = None,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Append an alert for each hat-trick at the Euro finals as goal CSV files arrive."""
    goals_df = stream_files(spark, goals_dir, GOALSCORERS, "csv", files_per_batch)
    matches_df = read_csv(spark, results_path, MATCH_RESULTS)
    return goals.alert_hat_tricks(
        goals_df, matches_df, Destination(folder, every)
    ).finish()


def follow_goals_with_matches(
    spark: SparkSession,
    goals_dir: str,
    results_dir: str,
    folder: str,
    every: str | None = None,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Append each goal joined with its tournament and host as goal and result CSV files arrive."""
    goals_df = stream_files(spark, goals_dir, GOALSCORERS, "csv", files_per_batch)
    results_df = stream_files(spark, results_dir, MATCH_RESULTS, "csv", files_per_batch)
    return goals.join_goals_with_matches(
        goals_df, results_df, Destination(folder, every)
    ).finish()
