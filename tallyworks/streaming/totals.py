"""Streaming aggregations. Each reuses the logic of its batch report to keep the two consistent.

Rows are partially aggregated within each task before reaching the state store, so hot keys do not cause
skew. There is no watermark because late rows must always be counted; the state holds one row per key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, sort_array

from tallyworks.football.records import pairing_totals
from tallyworks.football.spells import DEFAULT_SINCE, get_defeats
from tallyworks.functions.measures import longest_gap
from tallyworks.retail.spending import (
    GAP_COLUMNS,
    SEGMENT_COLUMNS,
    average_spend_by_gender,
)
from tallyworks.streaming.sinks import Destination, RunningStream, upsert_stream
from tallyworks.text.vocabulary import word_counts
from tallyworks.vehicles.exports import parse_text_records
from tallyworks.vehicles.reports import DEFAULT_MODEL, county_shares


def track_goal_difference(
    results: DataFrame, destination: Destination
) -> RunningStream:
    """Maintain each team's match count and goal difference against each opponent."""
    return upsert_stream(pairing_totals(results), ["team", "opponent"], destination)


def track_unbeaten_periods(
    results: DataFrame, destination: Destination, since: str = DEFAULT_SINCE
) -> RunningStream:
    """Maintain each team's defeat count, latest defeat and longest period between consecutive defeats.

    A late-arriving defeat can split any earlier period, so the state holds each team's set of defeat
    dates. Its size is bounded by the number of calendar days, regardless of how many results arrive.
    """
    longest_period = longest_gap(sort_array(collect_set("loss_date")))
    periods = (
        get_defeats(results, since)
        .groupBy("team")
        .agg(
            count("*").alias("defeats"),
            F.max("loss_date").alias("last_loss_date"),
            longest_period.alias("longest"),
        )
        .withColumns(
            {
                "longest_period_days": col("longest.days"),
                "period_end_date": col("longest.end_date"),
            }
        )
        .drop("longest")
    )
    return upsert_stream(periods, ["team"], destination)


def track_model_share(
    lines: DataFrame, destination: Destination, model: str = DEFAULT_MODEL
) -> RunningStream:
    """Maintain a model's share in each county that meets the minimum size, from raw registration lines."""
    return upsert_stream(
        county_shares(parse_text_records(lines), model), ["county"], destination
    )


def track_gender_spend_gap(
    purchases: DataFrame, destination: Destination
) -> RunningStream:
    """Track the spending gap between single men and single women in each segment."""
    return upsert_stream(
        average_spend_by_gender(purchases).select(*GAP_COLUMNS),
        SEGMENT_COLUMNS,
        destination,
    )


def track_word_counts(lines: DataFrame, destination: Destination) -> RunningStream:
    """Maintain a running count of each word."""
    return upsert_stream(word_counts(lines), ["word"], destination)
