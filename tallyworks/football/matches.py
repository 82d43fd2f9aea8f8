"""Match result filters, transformations and column expressions shared by the football analyses."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    struct,
    to_date,
    when,
)

from tallyworks.functions.measures import coalesce_to_zero
from tallyworks.functions.parsing import iso_date
from tallyworks.functions.strings import contains_except

# Composite join key identifying a match in the results and goals tables. It is not unique in either.
MATCH_KEY = ("match_date", "home_team", "away_team")

DEFAULT_TEAM = "Serbia"


@dataclass(frozen=True)
class Competition:
    """Case-insensitive filter for tournament names that contain ``include`` but not ``exclude``."""

    include: str
    exclude: str | None = "qualification"

    def matches_in(self, matches: DataFrame) -> DataFrame:
        """Return the matches that belong to this competition."""
        return matches.filter(
            contains_except(col("tournament"), self.include, self.exclude)
        )


WORLD_CUP_FINALS = Competition("fifa world cup")
EURO_FINALS = Competition("uefa euro")


def parse_match_dates(df: DataFrame) -> DataFrame:
    """Parse ``match_date`` as a date. Values that are not valid ``yyyy-MM-dd`` dates become null."""
    if dict(df.dtypes)["match_date"] == "date":
        return df
    return df.withColumn("match_date", iso_date(col("match_date")))


def filter_valid_dates(df: DataFrame, since: str | None = None) -> DataFrame:
    """Keep rows with a valid date, on or after ``since`` if provided."""
    date = col("match_date")
    if since is not None:
        # Valid ISO strings sort chronologically, so filter on the raw column to allow predicate pushdown.
        df = df.filter(
            date >= to_date(lit(since)).cast(df.schema["match_date"].dataType)
        )
    return parse_match_dates(df).filter(date.isNotNull())


def has_match_key() -> Column:
    """Return whether the date and both teams are non-null."""
    return (
        col("match_date").isNotNull()
        & col("home_team").isNotNull()
        & col("away_team").isNotNull()
    )


def filter_valid_teams(matches: DataFrame) -> DataFrame:
    """Keep matches whose home and away teams are non-null and different."""
    return matches.filter(col("home_team") != col("away_team"))


def filter_completed_matches(matches: DataFrame) -> DataFrame:
    """Keep matches with valid teams and non-null home and away scores."""
    return filter_valid_teams(matches).filter(
        col("home_score").isNotNull() & col("away_score").isNotNull()
    )


def build_appearance_struct(team_side: str, opponent_side: str) -> Column:
    """Build a struct of team, opponent, goals for and goals against from the ``home`` or ``away`` perspective."""
    return struct(
        col(f"{team_side}_team").alias("team"),
        col(f"{opponent_side}_team").alias("opponent"),
        col(f"{team_side}_score").alias("goals_for"),
        col(f"{opponent_side}_score").alias("goals_against"),
    )


def explode_team_appearances(matches: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each match into one row per team in a single scan, passing ``extra_cols`` through."""
    appearances = array(
        build_appearance_struct("home", "away"), build_appearance_struct("away", "home")
    )
    return parse_match_dates(matches).select(
        "match_date", inline(appearances), *extra_cols
    )


def get_team_results(matches: DataFrame, team: str = DEFAULT_TEAM) -> DataFrame:
    """Return a team's results from its perspective. A row listing it on both sides counts once, as a home match."""
    is_home = col("home_team") == team
    is_away = col("away_team") == team
    appearance = when(is_home, build_appearance_struct("home", "away")).otherwise(
        build_appearance_struct("away", "home")
    )
    return (
        parse_match_dates(matches.filter(is_home | is_away))
        .withColumn("side", appearance)
        .select("match_date", "side.*")
    )


def get_distinct_teams(matches: DataFrame) -> DataFrame:
    """Return the distinct non-null home and away teams in a ``team`` column."""
    return (
        matches.select(explode(array("home_team", "away_team")).alias("team"))
        .dropna()
        .distinct()
    )


def goal_difference() -> Column:
    """Return an appearance's goals for minus goals against, treating null scores as 0."""
    return coalesce_to_zero(col("goals_for")) - coalesce_to_zero(col("goals_against"))


def is_win() -> Column:
    """Return whether an appearance is a win, or null if either score is null."""
    return col("goals_for") > col("goals_against")


def is_draw() -> Column:
    """Return whether an appearance is a draw, or null if either score is null."""
    return col("goals_for") == col("goals_against")


def is_loss() -> Column:
    """Return whether an appearance is a loss, or null if either score is null."""
    return col("goals_for") < col("goals_against")


def points() -> Column:
    """Return an appearance's league points: 3 for a win, 1 for a draw and 0 otherwise."""
    return when(is_win(), 3).when(is_draw(), 1).otherwise(0)
