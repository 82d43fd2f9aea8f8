"""Tests for streaming jobs with incremental input and injected failures."""

from datetime import date
from itertools import count

import pyarrow.parquet as pq
import pytest

from tallyworks.football import sql as football_sql
from tallyworks.retail import sql as retail_sql
from tallyworks.sources.filesystem import Folder
from tallyworks.sources.logs import BatchLog
from tallyworks.sources.schemas import (
    GOALSCORERS,
    MATCH_RESULTS,
    NOTE_LINES,
    PURCHASES,
    VEHICLE_LINES,
)
from tallyworks.sources.snapshots import SnapshotTable
from tallyworks.streaming import goals, monthly, sinks, sql, totals
from tallyworks.streaming.inputs import stream_files
from tallyworks.streaming.sinks import Destination
from tallyworks.streaming.tables import CurrentTable
from tallyworks.text import sql as text_sql
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    create_table_df,
    read_records,
    create_df,
    collect_tuples,
)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture
def destination(tmp_path):
    return Destination(str(tmp_path / "stream"), parts=3)


class StreamInputFolder:
    """A streaming source directory that receives a table's rows one Parquet file at a time."""

    def __init__(self, spark, parent_dir, table):
        self._spark = spark
        self._table = table
        self._numbers = count()
        self._folder = parent_dir / table.name
        self._folder.mkdir()

    def deliver(self, rows):
        pq.write_table(
            create_arrow_table(self._table, rows),
            self._folder / f"{next(self._numbers)}.parquet",
        )

    def stream(self, files_per_batch=1):
        return stream_files(
            self._spark, str(self._folder), self._table, files_per_batch=files_per_batch
        )


@pytest.mark.parametrize(
    "track, table, expected",
    [
        (totals.track_goal_difference, MATCH_RESULTS, football_sql.PAIRING_TOTALS),
        (totals.track_unbeaten_periods, MATCH_RESULTS, sql.UNBEATEN_PERIODS),
        (monthly.track_monthly_totals, MATCH_RESULTS, sql.MONTHLY_TOURNAMENT_TOTALS),
        (totals.track_model_share, VEHICLE_LINES, sql.MODEL_SHARE_FROM_LINES),
        (totals.track_gender_spend_gap, PURCHASES, retail_sql.GENDER_SPEND_GAP),
        (totals.track_word_counts, NOTE_LINES, text_sql.WORD_COUNTS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_replaying_a_written_batch_is_idempotent(
    spark, odd_dir, tmp_path, destination, stop_once, track, table, expected
):
    source = StreamInputFolder(spark, tmp_path, table)
    rows = read_records(odd_dir, table)
    source.deliver(rows[0::3])
    source.deliver(rows[1::3])
    with stop_once(SnapshotTable, "replace_parts", at_call=2, after=True):
        track(source.stream(), destination).finish()
    source.deliver(rows[2::3])
    assert_matches_sql(track(source.stream(), destination).finish(), odd_dir, expected)


def test_late_arriving_defeat_splits_longest_unbeaten_period(
    spark, tmp_path, destination
):
    source = StreamInputFolder(spark, tmp_path, MATCH_RESULTS)

    def process_defeats(*days):
        source.deliver([(f"2000-01-{day:02}", "A", "B", 0, 1) for day in days])
        return collect_tuples(
            totals.track_unbeaten_periods(source.stream(), destination).finish()
        )

    assert process_defeats(1, 21) == [
        ("A", 2, date(2000, 1, 21), 20, date(2000, 1, 21))
    ]
    assert process_defeats(15) == [("A", 3, date(2000, 1, 21), 14, date(2000, 1, 15))]


def test_hat_trick_alert_is_emitted_exactly_once_on_third_goal(
    spark, tmp_path, destination, stop_once, either_scale
):
    final = ("2004-07-04", "A", "B")
    friendly = ("2004-08-01", "A", "B")
    matches_df = create_table_df(
        spark,
        MATCH_RESULTS,
        [(*final, 6, 0, "UEFA Euro")] * 2 + [(*friendly, 6, 0, "Friendly")],
    )
    source = StreamInputFolder(spark, tmp_path, GOALSCORERS)

    def process_goals(*own_goal_flags):
        source.deliver(
            [
                (*match, "A", None, flag)
                for match in (final, friendly)
                for flag in own_goal_flags
            ]
        )
        return collect_tuples(
            goals.alert_hat_tricks(source.stream(), matches_df, destination).finish()
        )

    assert process_goals("FALSE", "0", "TRUE") == []
    with stop_once(BatchLog, "append", after=True):
        process_goals(None)
    assert spark.read.parquet(f"{destination.folder}/alerts").count() == 1
    assert process_goals("FALSE", "FALSE", "FALSE") == [
        (date(2004, 7, 4), "A", "B", "A", None)
    ]


def test_goals_and_results_join_exactly_once_in_any_arrival_order(
    spark, odd_dir, tmp_path, destination, stop_once
):
    goal_source = StreamInputFolder(spark, tmp_path, GOALSCORERS)
    result_source = StreamInputFolder(spark, tmp_path, MATCH_RESULTS)
    goal_rows = read_records(odd_dir, GOALSCORERS)
    result_rows = read_records(odd_dir, MATCH_RESULTS)

    def run_join():
        return goals.join_goals_with_matches(
            goal_source.stream(), result_source.stream(), destination
        ).finish()

    goal_source.deliver(goal_rows[0::3])
    run_join()
    goal_source.deliver(goal_rows[1::3])
    result_source.deliver(result_rows[0::2])
    with stop_once(Folder, "touch"):
        run_join()
    goal_source.deliver(goal_rows[2::3])
    result_source.deliver(result_rows[1::2])
    assert_matches_sql(run_join(), odd_dir, sql.GOALS_WITH_MATCHES)


def test_stream_join_processes_only_new_rows_in_each_batch(
    spark, tmp_path, destination
):
    goal_source = StreamInputFolder(spark, tmp_path, GOALSCORERS)
    result_source = StreamInputFolder(spark, tmp_path, MATCH_RESULTS)
    for batch_id in range(30):
        goal_source.deliver([(f"{1990 + batch_id}-01-01", "A", "B", "A", "Bo")])
        result_source.deliver([(f"{2019 - batch_id}-01-01", "A", "B")])
    job = goals.join_goals_with_matches(
        goal_source.stream(), result_source.stream(), destination, spread=2
    )
    assert job.finish().count() == 30
    progress = job.query.recentProgress
    assert [
        (batch.numInputRows, batch.stateOperators[0].numRowsUpdated)
        for batch in progress
    ] == [(2, 3)] * 30


def test_many_goals_in_one_match_use_one_state_row(spark, tmp_path, destination):
    goal_source = StreamInputFolder(spark, tmp_path, GOALSCORERS)
    result_source = StreamInputFolder(spark, tmp_path, MATCH_RESULTS)
    team_scorer_pairs = [
        ("A", "Bo"),
        ("A", None),
        (None, "Bo"),
        (None, None),
        ("A", "Bo"),
    ] * 400
    goal_source.deliver([("2000-01-01", "A", "B", *pair) for pair in team_scorer_pairs])
    result_source.deliver([("2000-01-01", "A", "B")])
    job = goals.join_goals_with_matches(
        goal_source.stream(), result_source.stream(), destination
    )
    assert_same_rows(
        job.finish(),
        [(date(2000, 1, 1), "A", "B", *pair, None, None) for pair in team_scorer_pairs],
    )
    # The second state row holds the match result.
    assert job.query.lastProgress.stateOperators[0].numRowsUpdated == 2


def test_monthly_totals_keep_one_rocksdb_state_row_per_distinct_result(
    spark, tmp_path, destination
):
    source = StreamInputFolder(spark, tmp_path, MATCH_RESULTS)
    source.deliver(
        [("2000-01-01", "A", "B"), ("2000-01-01", "A", "B"), ("2000-01-02", "A", "B")]
    )
    job = monthly.track_monthly_totals(source.stream(), destination)
    job.finish()
    (state,) = job.query.lastProgress.stateOperators
    assert state.numRowsTotal == 2 and any(
        name.startswith("rocksdb") for name in state.customMetrics
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def make_result_rows(*match_dates):
    return [(match_date, "A", "B", 2, None, "Cup") for match_date in match_dates]


def test_month_is_published_once_and_late_results_are_quarantined(
    spark, tmp_path, destination, stop_once
):
    source = StreamInputFolder(spark, tmp_path, MATCH_RESULTS)

    def process_results(*match_dates):
        source.deliver(make_result_rows(*match_dates))
        return monthly.publish_closed_months(
            source.stream(), destination, wait_days=10
        ).finish()

    # The 2020 row simulates a mistyped year and is also duplicated.
    assert process_results(
        "2000-01-05", "2000-02-09", "2000-02-10", "2020-01-07", "2020-01-07", "NA"
    ).isEmpty()
    with stop_once(Folder, "touch", at_call=4):
        process_results("2000-01-05", "2000-01-20", "2000-02-11")
    published_df = process_results("2000-01-25", "2000-06-01", "2000-06-02")

    assert_same_rows(
        published_df, [(date(2000, 1, 1), "Cup", 2, 4), (date(2000, 2, 1), "Cup", 3, 6)]
    )
    quarantined_df = spark.read.parquet(f"{destination.folder}/set_aside").select(
        "raw_date", "reason"
    )
    assert_same_rows(quarantined_df, [("NA", "no_date"), ("2000-01-25", "late")])
    open_months_df = spark.read.parquet(f"{destination.folder}/open_months/batch=2")
    assert_same_rows(
        open_months_df.select("match_date"),
        [(date(2000, 6, 1),), (date(2000, 6, 2),), (date(2020, 1, 7),)],
    )


def test_closed_month_totals_match_sql_when_input_spans_many_files(
    spark, sample_dir, tmp_path, destination
):
    source = StreamInputFolder(spark, tmp_path, MATCH_RESULTS)
    rows = read_records(sample_dir, MATCH_RESULTS)
    for offset in range(1500):
        source.deliver(rows[offset::1500])
    job = monthly.publish_closed_months(
        source.stream(files_per_batch=1000), destination
    )
    assert_matches_sql(job.finish(), sample_dir, sql.CLOSED_MONTH_TOTALS)
    assert job.query.lastProgress.batchId == 1


def test_months_close_after_each_run_with_trigger_interval(
    spark, tmp_path, monkeypatch
):
    source = StreamInputFolder(spark, tmp_path, MATCH_RESULTS)
    sleep_calls = []

    def fake_sleep(seconds):
        if sleep_calls:
            raise InterruptedError
        sleep_calls.append(seconds)
        source.deliver(make_result_rows("2000-06-01", "2000-06-02"))

    source.deliver(make_result_rows("2000-01-05"))
    job = monthly.publish_closed_months(
        source.stream(), Destination(str(tmp_path / "stream"), every="2 minutes")
    )
    monkeypatch.setattr(sinks, "sleep", fake_sleep)
    with pytest.raises(InterruptedError):
        job.finish()
    assert sleep_calls == [120] and collect_tuples(job.read()) == [
        (date(2000, 1, 1), "Cup", 1, 2)
    ]


def test_batch_log_read_excludes_uncommitted_batches(spark, tmp_path, stop_once):
    log = BatchLog(spark, str(tmp_path), spark.range(0).schema)
    log.append(spark.range(2), 0)
    with stop_once(Folder, "touch"):
        log.append(spark.range(2, 4), 1)
    assert_same_rows(log.read(), spark.range(2))


@pytest.mark.parametrize(
    "additive, changed", [(False, [(1, 30), (2, None)]), (True, [(1, 51), (2, 2)])]
)
def test_small_changes_are_merged_on_read_until_compaction_threshold(
    spark, tmp_path, additive, changed
):
    base_df = spark.range(50_000, numPartitions=1).selectExpr(
        "id AS key", "id AS value"
    )
    table = Destination(str(tmp_path)).current(base_df, ["key"], additive)
    batches = [
        base_df,
        *(
            create_df(spark, rows, "key long, value long")
            for rows in ([(1, 20)], [(1, 30), (2, None)])
        ),
    ]

    def apply_and_read_state(batch_id, batch_df):
        table.apply(batch_df, batch_id)
        current_df = (
            CurrentTable(spark, str(tmp_path))
            .read()
            .filter("key IN (1, 2)")
            .orderBy("key")
        )
        return SnapshotTable(
            spark, str(tmp_path / "snapshot")
        ).batch_id, collect_tuples(current_df)

    for batch_id, batch_df in enumerate(batches):
        table.apply(batch_df, batch_id)
    assert apply_and_read_state(2, batches[2]) == (0, changed)
    assert apply_and_read_state(3, base_df.filter("key > 2")) == (3, changed)


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    source = StreamInputFolder(spark, tmp_path, NOTE_LINES)
    source.deliver([(1, "note.txt", "to be or not to be")])
    job = totals.track_word_counts(
        source.stream(), Destination(str(tmp_path / "stream"), every="1 second")
    )
    try:
        job.query.processAllAvailable()
        assert job.query.isActive
        assert_same_rows(job.read(), [("to", 2), ("be", 2), ("or", 1), ("not", 1)])
    finally:
        job.query.stop()
