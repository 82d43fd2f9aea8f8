"""Streaming queries over a directory of Parquet tables. Each processes all available data in a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.lineage import create_scratch_dir
from tallyworks.sources.schemas import (
    GOALSCORERS,
    MATCH_RESULTS,
    NOTE_LINES,
    PURCHASES,
    VEHICLE_LINES,
    Table,
)
from tallyworks.sources.tables import read_table, get_table_path
from tallyworks.streaming import goals, monthly, totals
from tallyworks.streaming.inputs import stream_files
from tallyworks.streaming.sinks import Destination


def _read_stream(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return stream_files(spark, get_table_path(data_dir, table), table)


def _create_scratch_destination(spark: SparkSession) -> Destination:
    return Destination(create_scratch_dir(spark))


def stream_goal_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's goal difference against each opponent."""
    return totals.track_goal_difference(
        _read_stream(spark, data_dir, MATCH_RESULTS), _create_scratch_destination(spark)
    ).finish()


def stream_unbeaten_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's latest defeat and longest period between defeats since 1980."""
    return totals.track_unbeaten_periods(
        _read_stream(spark, data_dir, MATCH_RESULTS), _create_scratch_destination(spark)
    ).finish()


def stream_model_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default model's share in each county from raw registration lines."""
    return totals.track_model_share(
        _read_stream(spark, data_dir, VEHICLE_LINES), _create_scratch_destination(spark)
    ).finish()


def stream_gender_spend_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spending gap between single men and single women."""
    return totals.track_gender_spend_gap(
        _read_stream(spark, data_dir, PURCHASES), _create_scratch_destination(spark)
    ).finish()


def stream_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word."""
    return totals.track_word_counts(
        _read_stream(spark, data_dir, NOTE_LINES), _create_scratch_destination(spark)
    ).finish()


def stream_hat_trick_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per hat-trick at the continental finals."""
    matches = read_table(spark, data_dir, MATCH_RESULTS)
    return goals.alert_hat_tricks(
        _read_stream(spark, data_dir, GOALSCORERS),
        matches,
        _create_scratch_destination(spark),
    ).finish()


def stream_goals_with_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each goal with its match's tournament and host by joining the two streams."""
    goal_stream = _read_stream(spark, data_dir, GOALSCORERS)
    result_stream = _read_stream(spark, data_dir, MATCH_RESULTS)
    return goals.join_goals_with_matches(
        goal_stream, result_stream, _create_scratch_destination(spark)
    ).finish()


def stream_monthly_tournament_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match and goal totals by month and tournament."""
    return monthly.track_monthly_totals(
        _read_stream(spark, data_dir, MATCH_RESULTS), _create_scratch_destination(spark)
    ).finish()


def stream_closed_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for months whose 90-day grace period for late results has passed."""
    return monthly.publish_closed_months(
        _read_stream(spark, data_dir, MATCH_RESULTS), _create_scratch_destination(spark)
    ).finish()
