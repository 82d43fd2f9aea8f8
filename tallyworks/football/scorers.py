"""Goalscorer statistics: goals per match, hat-tricks, top scorers and career totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    dense_rank,
    desc,
    rank,
    sort_array,
    year,
)

from tallyworks.football.matches import (
    EURO_FINALS,
    MATCH_KEY,
    WORLD_CUP_FINALS,
    Competition,
    filter_valid_dates,
    has_match_key,
    parse_match_dates,
)
from tallyworks.functions.measures import longest_gap
from tallyworks.functions.parsing import flag_is_unset
from tallyworks.operators.joins import HotKeys
from tallyworks.operators.leaders import get_top_n_per_group
from tallyworks.plans.lineage import materialize_if_needed

HAT_TRICK_GOALS = 3

# Composite key that identifies a scorer within a match.
SCORER_MATCH_KEY = (*MATCH_KEY, "team", "scorer")


def filter_credited_goals(goals: DataFrame) -> DataFrame:
    """Exclude own goals, keeping rows whose ``own_goal`` flag is null, false or 0."""
    return parse_match_dates(goals.filter(flag_is_unset(col("own_goal")))).select(
        *SCORER_MATCH_KEY
    )


def count_goals_by_scorer_and_match(goals: DataFrame) -> DataFrame:
    """Count credited ``goals`` per scorer and match."""
    return (
        filter_credited_goals(goals)
        .groupBy(*SCORER_MATCH_KEY)
        .agg(count("*").alias("goals"))
    )


def select_match_metadata(matches: DataFrame) -> DataFrame:
    """Select the match key, tournament and host country of each result row."""
    return parse_match_dates(matches).select(*MATCH_KEY, "tournament", "country")


def filter_by_competition(
    competition: Competition, goals: DataFrame, matches: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the goals scored on a competition's match dates, and the competition's matches.

    Finals last a few weeks every few years, so this drops most goals before the shuffle. Unlike the
    matches, the distinct dates are always small enough to broadcast: there is at most one row per day.
    """
    competition_matches = materialize_if_needed(
        select_match_metadata(competition.matches_in(matches))
    )
    match_dates = broadcast(competition_matches.select("match_date").distinct())
    return (
        parse_match_dates(goals).join(match_dates, "match_date", "left_semi"),
        competition_matches,
    )


def scorer_goals_per_match(goals: DataFrame, matches: DataFrame) -> DataFrame:
    """Count goals per scorer and match, adding the match's tournament and host country.

    Goals are aggregated before the join, so a duplicate result produces a duplicate output row.
    Joining first would double-count the goals and report false hat-tricks.
    """
    results = select_match_metadata(matches).filter(has_match_key())
    # Salt skewed join keys: goal counts have one row per scorer and match, but a result can have
    # any number of duplicates.
    hot_keys = HotKeys(results, MATCH_KEY, "piece")
    joined = hot_keys.replicate(count_goals_by_scorer_and_match(goals)).join(
        hot_keys.split(results), [*MATCH_KEY, "piece"]
    )
    return joined.drop("piece")


def hat_tricks(
    goals: DataFrame,
    matches: DataFrame,
    competition: Competition = EURO_FINALS,
    min_goals: int = HAT_TRICK_GOALS,
) -> DataFrame:
    """Return scorers with at least ``min_goals`` in one match of a competition, ordered by date and scorer."""
    goal_counts = scorer_goals_per_match(
        *filter_by_competition(competition, goals, matches)
    )
    return goal_counts.filter(col("goals") >= min_goals).orderBy("match_date", "scorer")


def scorer_totals(goals: DataFrame, matches: DataFrame) -> DataFrame:
    """Count goals per year, tournament, host country, scorer and team.

    A goal counts once for every result row of its match. Both sides are aggregated before the join
    and their counts multiplied, so duplicate rows do not cause join fan-out.
    """
    result_counts = (
        select_match_metadata(matches)
        .groupBy(*MATCH_KEY, "tournament", "country")
        .count()
    )
    return (
        count_goals_by_scorer_and_match(goals)
        .join(result_counts, list(MATCH_KEY))
        .groupBy(
            year("match_date").alias("match_year"),
            "tournament",
            "country",
            "scorer",
            "team",
        )
        .agg(F.sum(col("goals") * col("count")).alias("goals"))
    )


def top_scorers(
    goals: DataFrame,
    matches: DataFrame,
    competition: Competition = WORLD_CUP_FINALS,
    min_year: int = 1990,
    top_n: int = 2,
    keep_ties: bool = False,
) -> DataFrame:
    """Return the top scorers of each edition of a competition, ordered by year, goals descending and scorer.

    An edition is a tournament in one calendar year. Totals are grouped by host country, so a co-hosted
    edition splits a scorer's total. Ties are broken by name, or share a rank if ``keep_ties`` is set.
    """
    totals = scorer_totals(
        *filter_by_competition(
            competition,
            goals,
            filter_valid_dates(matches, since=f"{min_year:04d}-01-01"),
        )
    )
    order = [desc("goals")] if keep_ties else [desc("goals"), asc("scorer")]
    return (
        get_top_n_per_group(
            totals,
            ["tournament", "match_year"],
            order,
            top_n,
            dense_rank,
            "scorer_rank",
        )
        .select(
            "scorer",
            "team",
            "goals",
            "scorer_rank",
            "match_year",
            "tournament",
            "country",
        )
        .orderBy(top_scorers_order())
    )


def top_scorers_order() -> list[Column | str]:
    """Return the sort order of the top scorers report. The last three columns are only tiebreakers."""
    return ["match_year", desc("goals"), "scorer", "tournament", "country", "team"]


def top_scorers_across_hosts(
    goals: DataFrame,
    matches: DataFrame,
    competition: Competition = WORLD_CUP_FINALS,
    top_n: int = 2,
) -> DataFrame:
    """Return the top scorers of each edition by overall goal total, with ties sharing a rank.

    Unlike ``top_scorers``, this sums goals across host countries and deduplicates result rows.
    """
    candidate_goals, competition_matches = filter_by_competition(
        competition, goals, matches
    )
    totals = (
        count_goals_by_scorer_and_match(candidate_goals)
        .join(competition_matches.drop("country").distinct(), list(MATCH_KEY))
        .groupBy("tournament", year("match_date").alias("match_year"), "scorer", "team")
        .agg(F.sum("goals").alias("goals"))
    )
    return get_top_n_per_group(
        totals,
        ["tournament", "match_year"],
        [desc("goals")],
        top_n,
        rank,
        "scorer_rank",
    )


def scorer_careers(goals: DataFrame) -> DataFrame:
    """Aggregate career statistics per team and scorer.

    Includes goals, scoring matches, hat-tricks, first and last goal dates, and the longest gap between goals.
    """
    # The collected set holds at most one entry per day, so it stays bounded regardless of the goal count.
    scoring_dates = sort_array(collect_set("match_date"))
    return (
        count_goals_by_scorer_and_match(
            filter_valid_dates(goals).filter(col("scorer").isNotNull())
        )
        .groupBy("team", "scorer")
        .agg(
            F.sum("goals").alias("goals"),
            count("*").alias("scoring_matches"),
            count_if(col("goals") >= HAT_TRICK_GOALS).alias("hat_tricks"),
            F.min("match_date").alias("first_goal_date"),
            F.max("match_date").alias("last_goal_date"),
            longest_gap(scoring_dates)["days"].alias("longest_drought_days"),
        )
    )
