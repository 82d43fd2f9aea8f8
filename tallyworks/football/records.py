"""Team statistics: head-to-head records, tournament standings, home advantage and recent form."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    lag,
    lit,
    unix_date,
    year,
)

from tallyworks.football.matches import (
    DEFAULT_TEAM,
    filter_valid_teams,
    filter_completed_matches,
    filter_valid_dates,
    is_draw,
    goal_difference,
    is_loss,
    points,
    explode_team_appearances,
    get_team_results,
    is_win,
)
from tallyworks.operators.joins import build_aggregate_lookup
from tallyworks.operators.leaders import get_extreme_rows_with_ties
from tallyworks.operators.ordered import SlicedOrder, with_rank
from tallyworks.plans.lineage import materialize_if_needed


def goal_difference_by_opponent(
    matches: DataFrame, team: str = DEFAULT_TEAM
) -> DataFrame:
    """Sum a team's goal difference against each opponent across home and away matches."""
    return (
        get_team_results(matches, team)
        .groupBy("opponent")
        .agg(F.sum(goal_difference()).alias("goal_diff"))
    )


def best_and_worst_opponents(matches: DataFrame, team: str = DEFAULT_TEAM) -> DataFrame:
    """Return the opponents against which a team has its ``best`` and ``worst`` total goal difference, with ties."""
    return get_extreme_rows_with_ties(
        goal_difference_by_opponent(matches, team), "goal_diff", "best", "worst"
    )


def pairing_totals(matches: DataFrame) -> DataFrame:
    """Aggregate match count and goal difference per team and opponent. Each pairing appears in both directions."""
    return (
        explode_team_appearances(filter_valid_teams(matches))
        .groupBy("team", "opponent")
        .agg(count("*").alias("played"), F.sum(goal_difference()).alias("goal_diff"))
    )


def head_to_head_records(matches: DataFrame) -> DataFrame:
    """Return each team's record against every opponent, flagging its best and worst by goal difference."""
    records = materialize_if_needed(
        explode_team_appearances(filter_valid_teams(matches))
        .groupBy("team", "opponent")
        .agg(
            count("*").alias("played"),
            count_if(is_win()).alias("wins"),
            count_if(is_draw()).alias("draws"),
            count_if(is_loss()).alias("losses"),
            F.sum(goal_difference()).alias("goal_diff"),
        )
    )
    goal_diff = col("goal_diff")
    bounds = F.max(goal_diff).alias("best"), F.min(goal_diff).alias("worst")
    return (
        build_aggregate_lookup(records, ["team"], *bounds)
        .attach(records)
        .select(
            *records.columns,
            (goal_diff == col("best")).alias("is_best"),
            (goal_diff == col("worst")).alias("is_worst"),
        )
    )


def tournament_standings(matches: DataFrame) -> DataFrame:
    """Rank teams within each tournament and year by points, then goal difference, then goals scored."""
    totals = materialize_if_needed(
        explode_team_appearances(
            filter_valid_dates(filter_completed_matches(matches)), "tournament"
        )
        .groupBy("tournament", year("match_date").alias("match_year"), "team")
        .agg(
            count("*").alias("played"),
            F.sum(points()).alias("points"),
            F.sum("goals_for").alias("goals_for"),
            F.sum("goals_against").alias("goals_against"),
        )
    )
    order = SlicedOrder(
        keys=["tournament", "match_year"],
        slice_column="points",
        columns=["points", "goal_diff", "goals_for"],
        descending=True,
    )
    ranked = with_rank(
        totals.withColumn("goal_diff", col("goals_for") - col("goals_against")),
        order,
        "place",
    )
    return ranked.select(*totals.columns, col("place").cast("int"))


def home_advantage(matches: DataFrame) -> DataFrame:
    """Aggregate home team results per tournament, split by whether the home team was the host country."""
    margin = col("home_score").cast("bigint") - col("away_score")
    return (
        filter_completed_matches(matches)
        .groupBy("tournament", (col("country") == col("home_team")).alias("is_host"))
        .agg(
            count("*").alias("played"),
            count_if(margin > 0).alias("home_wins"),
            count_if(margin == 0).alias("draws"),
            count_if(margin < 0).alias("away_wins"),
            avg(margin).alias("avg_margin"),
        )
    )


def team_recent_form(matches: DataFrame, lookback_days: int = 365) -> DataFrame:
    """Compute rolling totals over the preceding ``lookback_days``, plus rest days, per team and match date.

    The windows run over one row per team and day, so even the largest partition is bounded by the date range.
    """
    daily_totals = (
        explode_team_appearances(filter_valid_dates(filter_completed_matches(matches)))
        .groupBy("team", unix_date("match_date").alias("day"))
        .agg(
            count("*").alias("played"),
            F.sum(points()).alias("points"),
            F.sum(goal_difference()).alias("goal_diff"),
        )
    )
    team_window = Window.partitionBy("team").orderBy("day")
    rolling_sums = [
        coalesce(
            F.sum(metric).over(team_window.rangeBetween(-lookback_days, -1)), lit(0)
        ).alias(f"recent_{metric}")
        for metric in ("played", "points", "goal_diff")
    ]
    rest_days = col("day") - lag("day").over(team_window)
    return daily_totals.select(
        "team",
        date_from_unix_date("day").alias("match_date"),
        *rolling_sums,
        rest_days.alias("rest_days"),
    )
