"""Ingest raw match results and merge them into the match table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tallyworks.football.matches import MATCH_KEY, has_match_key, parse_match_dates
from tallyworks.operators.merge import UpsertTable
from tallyworks.plans.lineage import cached
from tallyworks.sources.csv_lines import LINE_COLUMNS, parse_records
from tallyworks.sources.outputs import LoadResult, append_missing
from tallyworks.sources.schemas import MATCH_RESULTS

HEADER_PREFIX = "date,home_team,"


def parse_result_lines(lines: DataFrame) -> DataFrame:
    """Parse raw lines into typed records with a validation ``status``, skipping empty lines and headers.

    The status is ``bad_shape`` unless the line has exactly seven fields, ``no_key`` if it lacks a valid date
    or either team, and ``loaded`` otherwise. An unparseable score becomes null without rejecting the record.
    """
    records = parse_match_dates(parse_records(lines, MATCH_RESULTS, HEADER_PREFIX))
    status = (
        when(~col("well_formed"), "bad_shape")
        .when(~has_match_key(), "no_key")
        .otherwise("loaded")
    )
    return records.select(*LINE_COLUMNS, status.alias("status"), *MATCH_RESULTS.columns)


def load_match_results(
    lines: DataFrame, table_path: str, quarantine_path: str
) -> LoadResult:
    """Append valid records to the match table and quarantine rejected lines unchanged.

    The load is idempotent on ``line_id``, so a rerun or restart appends only the missing rows.
    """
    with cached(parse_result_lines(lines)) as parsed:
        valid, rejected = _split_valid_and_rejected(parsed)
        return LoadResult(
            append_missing(valid, table_path, "line_id"),
            append_missing(rejected, quarantine_path, "line_id"),
        )


def get_or_create_match_table(matches: DataFrame, path: str) -> UpsertTable:
    """Open the match table at ``path``, initializing it from ``matches`` if it does not exist.

    The table is partitioned by year, so upserting recent results does not rewrite older partitions.
    """
    return UpsertTable(
        parse_match_dates(matches).select(MATCH_RESULTS.columns),
        path,
        MATCH_KEY,
        "year(match_date)",
    )


def upsert_match_results(
    table: UpsertTable, lines: DataFrame, quarantine_path: str
) -> LoadResult:
    """Upsert incoming lines into the match table. The latest line per match key replaces all rows with that key."""
    with cached(parse_result_lines(lines)) as parsed:
        valid, rejected = _split_valid_and_rejected(parsed)
        quarantine = append_missing(rejected, quarantine_path, "line_id")
        table.merge(valid)
    return LoadResult(table.read(), quarantine)


def _split_valid_and_rejected(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_valid = col("status") == "loaded"
    return parsed.filter(is_valid).select(
        *MATCH_RESULTS.columns, "line_id"
    ), parsed.filter(~is_valid)
