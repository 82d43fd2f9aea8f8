"""End-to-end football reporting and ingestion jobs that read results and goals from CSV files."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyworks.football import deliveries, records, scorers, spells
from tallyworks.football.backfill import ScorerTotalsTable
from tallyworks.football.matches import (
    EURO_FINALS,
    DEFAULT_TEAM,
    WORLD_CUP_FINALS,
    Competition,
)
from tallyworks.plans.lineage import checkpoint
from tallyworks.sources.csv_files import CsvOptions, read_csv, write_csv
from tallyworks.sources.ledger import IngestionLedger
from tallyworks.sources.schemas import GOALSCORERS, MATCH_RESULTS


def best_and_worst_opponents(
    spark: SparkSession,
    results_path: str,
    team: str = DEFAULT_TEAM,
    csv_options: CsvOptions = None,
) -> DataFrame:
    """Find the opponents against which a team has its best and worst total goal difference."""
    return records.best_and_worst_opponents(
        read_csv(spark, results_path, MATCH_RESULTS, csv_options), team
    )


def longest_unbeaten_periods(
    spark: SparkSession,
    results_path: str,
    since: str = spells.DEFAULT_SINCE,
    eligible: str = WORLD_CUP_FINALS.include,
    limit: int = 20,
    csv_options: CsvOptions = None,
) -> DataFrame:
    """Find the longest periods between two defeats for teams that have played in the ``eligible`` tournament."""
    matches = read_csv(spark, results_path, MATCH_RESULTS, csv_options)
    return spells.longest_unbeaten_periods(matches, since, eligible, limit)


def hat_tricks(
    spark: SparkSession,
    goals_path: str,
    results_path: str,
    tournament: str = EURO_FINALS.include,
    csv_options: CsvOptions = None,
) -> DataFrame:
    """List all hat-tricks scored in a tournament, excluding qualifiers."""
    goals, matches = _read_goals_and_matches(
        spark, goals_path, results_path, csv_options
    )
    return scorers.hat_tricks(goals, matches, Competition(tournament))


def top_scorers(
    spark: SparkSession,
    goals_path: str,
    results_path: str,
    output_dir: str,
    tournament: str = WORLD_CUP_FINALS.include,
    min_year: int = 1990,
    places: int = 2,
    keep_ties: bool = False,
    csv_options: CsvOptions = None,
) -> DataFrame:
    """Write the top scorers for each edition of a tournament's finals to a single CSV file and return them."""
    goals, matches = _read_goals_and_matches(
        spark, goals_path, results_path, csv_options
    )
    ranked = scorers.top_scorers(
        goals, matches, Competition(tournament), min_year, places, keep_ties
    )
    # A few rows per edition fit in one partition. Sort it, since merging partitions does not guarantee row order.
    report = checkpoint(
        ranked.repartition(1).sortWithinPartitions(scorers.top_scorers_order())
    )
    write_csv(report, output_dir, single_file=True)
    return report


def backfill_scorer_totals(
    spark: SparkSession,
    goals_path: str,
    results_path: str,
    table_path: str,
    rebuild_years: Sequence[int] = (),
    csv_options: CsvOptions = None,
) -> DataFrame:
    """Backfill missing years in the scorer totals table and rebuild any explicitly requested years."""
    table = ScorerTotalsTable(
        *_read_goals_and_matches(spark, goals_path, results_path, csv_options),
        table_path
    )
    table.rebuild(rebuild_years)
    table.backfill()
    return table.read()


def load_results(
    spark: SparkSession, deliveries_path: str, table_path: str, quarantine_path: str
) -> DataFrame:
    """Incrementally load new result files into the match table, oldest first."""
    load = partial(
        deliveries.load_match_results,
        table_path=table_path,
        quarantine_path=quarantine_path,
    )
    return (
        IngestionLedger(spark, table_path).load_new_files(deliveries_path, load).table
    )


def upsert_results(
    spark: SparkSession,
    results_path: str,
    deliveries_path: str,
    table_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Upsert new result files into the match table, initializing it from ``results_path`` on the first run."""
    table = deliveries.get_or_create_match_table(
        read_csv(spark, results_path, MATCH_RESULTS), table_path
    )
    upsert = partial(
        deliveries.upsert_match_results, table, quarantine_path=quarantine_path
    )
    return (
        IngestionLedger(spark, table_path).load_new_files(deliveries_path, upsert).table
    )


def _read_goals_and_matches(
    spark: SparkSession, goals_path: str, results_path: str, csv_options: CsvOptions
) -> tuple[DataFrame, DataFrame]:
    goals = read_csv(spark, goals_path, GOALSCORERS, csv_options)
    return goals, read_csv(spark, results_path, MATCH_RESULTS, csv_options)
