"""Tests for idempotency and failure recovery of loads, upserts and backfills. Malformed lines are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from tallyworks.football import deliveries, sql
from tallyworks.football.backfill import ScorerTotalsTable
from tallyworks.sources.filesystem import Folder
from tallyworks.sources.schemas import GOALSCORERS, MATCH_RESULTS, RESULT_LINES
from tallyworks.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_table_df,
    number_lines,
)


def test_load_writes_each_line_exactly_once_and_quarantines_invalid_lines_unchanged(
    spark, tmp_path, stop_once
):
    header = ",".join(MATCH_RESULTS.headings)
    valid = '2001-02-03,A,B,2 aet,1,"Cup, B",'
    no_key = "NA,A,B,1,1,Cup,Land"
    malformed = '2001-02-03,"A,B,1,1,Cup,Land'
    lines_df = create_table_df(
        spark, RESULT_LINES, number_lines([header, valid, "", no_key, malformed, valid])
    )
    paths = str(tmp_path / "table"), str(tmp_path / "quarantine")
    with stop_once(deliveries, "append_missing", at_call=2):
        deliveries.load_match_results(lines_df.filter("line_id < 5"), *paths)
    deliveries.load_match_results(lines_df, *paths)
    result = deliveries.load_match_results(lines_df, *paths)

    expected_match = (date(2001, 2, 3), "A", "B", None, 1, "Cup, B", None)
    assert_same_rows(result.table, [(*expected_match, 2), (*expected_match, 6)])
    quarantined_df = result.quarantine.select("line_id", "line", "status")
    assert_same_rows(
        quarantined_df, [(4, no_key, "no_key"), (5, malformed, "bad_shape")]
    )


def test_upsert_handles_overlapping_out_of_order_and_retried_batches(
    spark, odd_dir, tmp_path, stop_once
):
    lines_df = read_table(spark, odd_dir, RESULT_LINES)

    def upsert_batch(condition):
        table = deliveries.get_or_create_match_table(
            read_table(spark, odd_dir, MATCH_RESULTS), str(tmp_path / "table")
        )
        return deliveries.upsert_match_results(
            table, lines_df.filter(condition), str(tmp_path / "quarantine")
        )

    upsert_batch("line_id > 120")
    with stop_once(Folder, "publish_text"):
        upsert_batch("line_id <= 150")
    result = upsert_batch("line_id <= 150")
    assert_matches_sql(result.table, odd_dir, sql.MATCH_RESULTS_UPSERT)
    rejected_query = (
        f"SELECT line_id FROM ({sql.MATCH_RESULTS_LOAD}) WHERE status <> 'loaded'"
    )
    assert_matches_sql(result.quarantine.select("line_id"), odd_dir, rejected_query)


class TestScorerTotalsTable:
    @pytest.fixture
    def open_table(self, spark, odd_dir, tmp_path):
        goals_df = read_table(spark, odd_dir, GOALSCORERS)
        matches_df = read_table(spark, odd_dir, MATCH_RESULTS)
        return lambda keep="true": ScorerTotalsTable(
            goals_df.filter(keep), matches_df, str(tmp_path)
        )

    def test_resumed_backfill_builds_only_incomplete_partitions(
        self, open_table, odd_dir, stop_once
    ):
        with stop_once(Folder, "touch", at_call=4):
            open_table().backfill(years_per_step=2)
        assert open_table().backfill() == [2014, 2016]
        assert open_table().backfill() == []
        assert_matches_sql(open_table().read(), odd_dir, sql.SCORER_TOTALS)

    def test_rebuild_overwrites_only_requested_partitions_even_with_empty_results(
        self, open_table, tmp_path
    ):
        open_table().backfill()
        before = open_table().read().collect()
        untouched_files = set(tmp_path.glob("match_year=2*/*"))
        corrected_table = open_table(
            keep=(col("scorer") == "Bo") & col("match_date").startswith("1980")
        )
        corrected_table.rebuild([1980, 1990])
        expected = [
            row
            for row in before
            if row.match_year != 1990 and (row.match_year != 1980 or row.scorer == "Bo")
        ]
        assert_same_rows(corrected_table.read(), expected)
        assert set(tmp_path.glob("match_year=2*/*")) == untouched_files
        assert corrected_table.missing_years() == []
