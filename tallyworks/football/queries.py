"""Entry points that run the football queries with default parameters on a directory of Parquet tables.

Jobs that write output use a new scratch directory and return the data they wrote.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyworks.football import (
    deliveries,
    matches,
    network,
    outcome_model,
    quality,
    ratings,
    records,
    scorers,
    spells,
)
from tallyworks.football.backfill import ScorerTotalsTable
from tallyworks.football.summaries import (
    estimate_scorers_from_summaries,
    write_yearly_summaries,
)
from tallyworks.plans.lineage import create_scratch_dir
from tallyworks.sources.schemas import GOALSCORERS, MATCH_RESULTS, RESULT_LINES
from tallyworks.sources.tables import read_table


def _read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MATCH_RESULTS)


def _goals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, GOALSCORERS)


def results_with_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all results with ``match_date`` parsed as a date."""
    return matches.parse_match_dates(_read_results(spark, data_dir))


def recent_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results since 1980."""
    return matches.filter_valid_dates(
        _read_results(spark, data_dir), spells.DEFAULT_SINCE
    )


def completed_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results that have two distinct teams and both scores."""
    return matches.filter_completed_matches(_read_results(spark, data_dir))


def continental_finals_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UEFA Euro results, excluding qualifiers."""
    return matches.EURO_FINALS.matches_in(_read_results(spark, data_dir))


def team_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default team's results from that team's perspective."""
    return matches.get_team_results(_read_results(spark, data_dir))


def teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct teams across the home and away columns."""
    return matches.get_distinct_teams(_read_results(spark, data_dir))


def team_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each match into one row per team."""
    return matches.explode_team_appearances(_read_results(spark, data_dir))


def goal_difference_by_opponent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default team's total goal difference against each opponent."""
    return records.goal_difference_by_opponent(_read_results(spark, data_dir))


def best_and_worst_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the opponents against which the default team has its best and worst goal difference."""
    return records.best_and_worst_opponents(_read_results(spark, data_dir))


def pairing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count and goal difference per team and opponent."""
    return records.pairing_totals(_read_results(spark, data_dir))


def head_to_head_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's record against every opponent it has played."""
    return records.head_to_head_records(_read_results(spark, data_dir))


def tournament_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standings for each tournament and year."""
    return records.tournament_standings(_read_results(spark, data_dir))


def home_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return home team statistics per tournament, split by home and neutral venues."""
    return records.home_advantage(_read_results(spark, data_dir))


def team_recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's form over the 365 days before each of its match dates."""
    return records.team_recent_form(_read_results(spark, data_dir))


def match_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match key, tournament and host country of each result."""
    return scorers.select_match_metadata(_read_results(spark, data_dir))


def credited_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all goals except own goals."""
    return scorers.filter_credited_goals(_goals(spark, data_dir))


def performances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count goals per scorer and match, including matches with no result row."""
    return scorers.count_goals_by_scorer_and_match(_goals(spark, data_dir))


def scorer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each scorer's goals per year, tournament and host country."""
    return scorers.scorer_totals(
        _goals(spark, data_dir), _read_results(spark, data_dir)
    )


def scorer_goals_per_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count goals per scorer and match, adding the tournament and host country."""
    return scorers.scorer_goals_per_match(
        _goals(spark, data_dir), _read_results(spark, data_dir)
    )


def hat_tricks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every hat-trick scored at the UEFA Euro finals."""
    return scorers.hat_tricks(_goals(spark, data_dir), _read_results(spark, data_dir))


def top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two scorers of each World Cup since 1990, breaking ties by name."""
    return scorers.top_scorers(_goals(spark, data_dir), _read_results(spark, data_dir))


def top_scorers_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all scorers with the two highest goal totals of each World Cup since 1990."""
    return scorers.top_scorers(
        _goals(spark, data_dir), _read_results(spark, data_dir), keep_ties=True
    )


def top_scorers_across_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top scorers of each World Cup, summing goals across host countries."""
    return scorers.top_scorers_across_hosts(
        _goals(spark, data_dir), _read_results(spark, data_dir)
    )


def scorer_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return career statistics for each scorer."""
    return scorers.scorer_careers(_goals(spark, data_dir))


def goal_result_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the recorded goals with the score of each match."""
    return quality.reconcile_goals_with_results(
        _goals(spark, data_dir), _read_results(spark, data_dir)
    )


def conflicting_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches that have conflicting result rows."""
    return quality.find_conflicting_results(_read_results(spark, data_dir))


def team_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each team name variant to its most common spelling."""
    return quality.find_team_name_variants(_read_results(spark, data_dir))


def defeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every defeat with a valid date and a non-null losing team."""
    return spells.get_defeats(_read_results(spark, data_dir))


def world_finalists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teams that have played in the World Cup finals."""
    return spells.get_participants(_read_results(spark, data_dir))


def finalist_defeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the defeats since 1980 of teams that have ever played in the World Cup finals."""
    return spells.get_participant_defeats(_read_results(spark, data_dir))


def defeat_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each defeat with the team's previous defeat."""
    return spells.defeat_gaps(_read_results(spark, data_dir))


def longest_unbeaten_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 longest periods between defeats since 1980 among World Cup participants."""
    return spells.longest_unbeaten_periods(_read_results(spark, data_dir))


def unbeaten_match_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's longest unbeaten run, measured in matches."""
    return spells.unbeaten_match_runs(_read_results(spark, data_dir))


def opponent_adjusted_goal_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's goal difference per match, adjusted for opponent strength."""
    return ratings.opponent_adjusted_goal_difference(_read_results(spark, data_dir))


def team_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's PageRank score on the loser-to-winner graph."""
    return ratings.team_pagerank(_read_results(spark, data_dir))


def team_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's Elo rating per year."""
    return ratings.team_elo_ratings(_read_results(spark, data_dir))


def win_chain_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest path in the win graph from the default team to every other team."""
    return network.win_chain_distance(_read_results(spark, data_dir))


def connected_team_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the graph of teams linked by matches."""
    return network.connected_team_groups(_read_results(spark, data_dir))


def match_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict outcome probabilities for matches from 2015 onward and report the test loss metrics."""
    return outcome_model.match_outcome_model(_read_results(spark, data_dir)).reported(
        "match_outcomes"
    )


def approx_scorers_from_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write yearly summaries and use them to estimate scorer counts per year, per decade and overall."""
    path = f"{create_scratch_dir(spark)}/summaries"
    write_yearly_summaries(_goals(spark, data_dir), path)
    return estimate_scorers_from_summaries(spark, path)


def scorer_totals_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all scorer totals into a table partitioned by year and return its contents."""
    path = f"{create_scratch_dir(spark)}/scorer_totals"
    table = ScorerTotalsTable(
        _goals(spark, data_dir), _read_results(spark, data_dir), path
    )
    table.backfill()
    return table.read()


def match_results_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw result lines, then read back the accepted and quarantined rows with their status."""
    scratch_dir = create_scratch_dir(spark)
    lines = read_table(spark, data_dir, RESULT_LINES)
    load_result = deliveries.load_match_results(
        lines, f"{scratch_dir}/matches", f"{scratch_dir}/quarantine"
    )
    columns = ["line_id", "status", *MATCH_RESULTS.columns]
    accepted = load_result.table.withColumn("status", lit("loaded"))
    return accepted.select(columns).unionByName(load_result.quarantine.select(columns))


def match_results_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw result lines into the match table and return the updated table."""
    scratch_dir = create_scratch_dir(spark)
    table = deliveries.get_or_create_match_table(
        _read_results(spark, data_dir), f"{scratch_dir}/matches"
    )
    lines = read_table(spark, data_dir, RESULT_LINES)
    return deliveries.upsert_match_results(
        table, lines, f"{scratch_dir}/quarantine"
    ).table
