"""Unbeaten streaks, measured in days between defeats or in consecutive matches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, desc, lag, lower, when

from tallyworks.football.matches import (
    WORLD_CUP_FINALS,
    filter_completed_matches,
    filter_valid_dates,
    is_loss,
    build_appearance_struct,
    explode_team_appearances,
    get_distinct_teams,
    is_win,
)
from tallyworks.operators.copies import split_duplicates
from tallyworks.operators.joins import HotKeys, Lookup
from tallyworks.operators.leaders import get_first_per_group
from tallyworks.operators.ordered import SlicedOrder, with_lag

DEFAULT_SINCE = "1980-01-01"

_LAG_COLUMNS = {"prev_lost_to": "lost_to", "prev_loss_date": "loss_date"}


def get_defeats(matches: DataFrame, since: str | None = None) -> DataFrame:
    """Return ``team``, ``lost_to`` and ``loss_date`` for each defeat with a valid date and a non-null losing team."""
    home_score = col("home_score")
    away_score = col("away_score")
    loser = when(
        home_score < away_score, build_appearance_struct("home", "away")
    ).otherwise(build_appearance_struct("away", "home"))
    return (
        filter_valid_dates(matches.filter(home_score != away_score), since)
        .select(
            loser["team"].alias("team"),
            loser["opponent"].alias("lost_to"),
            col("match_date").alias("loss_date"),
        )
        .dropna(subset="team")
    )


def get_participants(
    matches: DataFrame, tournament: str = WORLD_CUP_FINALS.include
) -> DataFrame:
    """Return each ``team`` that has played in ``tournament``, using a case-insensitive exact name match."""
    return get_distinct_teams(matches.filter(lower("tournament") == tournament.lower()))


def get_participant_defeats(
    matches: DataFrame,
    since: str = DEFAULT_SINCE,
    tournament: str = WORLD_CUP_FINALS.include,
) -> DataFrame:
    """Return defeats in any tournament on or after ``since`` for teams that have ever played in ``tournament``."""
    return Lookup(get_participants(matches, tournament), ["team"]).known(
        get_defeats(matches, since)
    )


def with_previous_defeat(losses: DataFrame) -> DataFrame:
    """Add each team's previous defeat and the elapsed ``period_days``, both null for its first defeat.

    Defeats on the same date are ordered by opponent. Only hot keys (teams with too many rows for one
    task) need more than one shuffle.
    """
    lagged = HotKeys(losses, ["team"]).treat_apart(
        losses, _lag_defeats_by_team, _lag_defeats_by_day
    )
    return lagged.withColumn("period_days", datediff("loss_date", "prev_loss_date"))


def _lag_defeats_by_team(losses: DataFrame) -> DataFrame:
    team_window = Window.partitionBy("team").orderBy("loss_date", "lost_to")
    return losses.withColumns(
        {
            lag_col: lag(source_col).over(team_window)
            for lag_col, source_col in _LAG_COLUMNS.items()
        }
    )


def _lag_defeats_by_day(losses: DataFrame) -> DataFrame:
    """Add the lag columns, sorting each day separately.

    Duplicates skip the sort: each follows an identical row, so its lag values equal its own values.
    """
    distinct, duplicates = split_duplicates(losses)
    daily_order = SlicedOrder(
        keys=["team"], slice_column="loss_date", columns=["lost_to"]
    )
    lagged_duplicates = duplicates.withColumns(
        {lag_col: col(source_col) for lag_col, source_col in _LAG_COLUMNS.items()}
    )
    return with_lag(distinct, daily_order, _LAG_COLUMNS).unionByName(lagged_duplicates)


def defeat_gaps(matches: DataFrame) -> DataFrame:
    """Return each defeat with the team's previous defeat and the number of days between them."""
    return with_previous_defeat(get_defeats(matches))


def longest_unbeaten_periods(
    matches: DataFrame,
    since: str = DEFAULT_SINCE,
    tournament: str = WORLD_CUP_FINALS.include,
    limit: int = 20,
) -> DataFrame:
    """Return the longest periods between consecutive defeats from ``since`` onward, longest then most recent first.

    Only teams that have played in ``tournament`` are included, even if they did so before ``since``.
    """
    return (
        with_previous_defeat(get_participant_defeats(matches, since, tournament))
        .filter(col("period_days").isNotNull())
        .orderBy(
            desc("period_days"), desc("loss_date"), "team", "lost_to", "prev_lost_to"
        )
        .limit(limit)
    )


def unbeaten_match_runs(matches: DataFrame) -> DataFrame:
    """Return each team's longest unbeaten run and whether it is ongoing. Ties go to the most recent run.

    Defeats are ordered last within a day, so a day with a defeat belongs to the run it ends. This lets
    the windows run over one row per team and day, so partition size is bounded by the date range.
    """
    daily_totals = (
        explode_team_appearances(filter_valid_dates(filter_completed_matches(matches)))
        .groupBy("team", "match_date")
        .agg(
            count_if(~is_loss()).alias("unbeaten"),
            count_if(is_win()).alias("wins"),
            count_if(is_loss()).alias("losses"),
        )
    )
    prior_loss_count = F.sum("losses").over(
        Window.partitionBy("team").orderBy("match_date")
    ) - col("losses")
    unbeaten_date = when(col("unbeaten") > 0, col("match_date"))
    runs = (
        daily_totals.withColumn("run", prior_loss_count)
        .groupBy("team", "run")
        .agg(
            F.sum("unbeaten").alias("run_length"),
            F.sum("wins").alias("wins"),
            F.min(unbeaten_date).alias("first_date"),
            F.max(unbeaten_date).alias("last_date"),
            (F.sum("losses") == 0).alias("ongoing"),
        )
        .filter(col("run_length") > 0)
    )
    return get_first_per_group(runs, ["team"], [desc("run_length"), desc("run")]).drop(
        "run"
    )
