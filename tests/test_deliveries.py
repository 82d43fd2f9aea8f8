"""Test incremental file ingestion jobs across multiple runs. All input files are synthetic."""

import os
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyworks.football import jobs as football_jobs
from tallyworks.sources import ledger
from tallyworks.sources.ledger import IngestionLedger
from tallyworks.sources.schemas import MATCH_RESULTS, VEHICLES
from tallyworks.sources.tables import get_table_path
from tallyworks.vehicles import jobs as vehicle_jobs
from tests.support import csv_line, write_lines, write_table


@dataclass
class IngestionHarness:
    """Run an ingestion job on files that each hold a new version of the same match or vehicle and a malformed line."""

    spark: SparkSession
    folder: Path
    job: str

    def deliver(self, relative_path: str, version: int) -> None:
        table = MATCH_RESULTS
        row = ("2004-06-01", "A", "B", version, 0, "Cup", "")
        if "vehicles" in self.job:
            table = VEHICLES
            row = map(
                {"dol_vehicle_id": 1, "model_year": version}.get, VEHICLES.columns
            )
        write_lines(
            self.folder / relative_path,
            [csv_line(table.headings), csv_line(row), f"broken {version}"],
        )

    def versions_after_run(self, input_dir: str) -> list[int]:
        paths = [str(self.folder / name) for name in (input_dir, "table", "quarantine")]
        if self.job == "upsert_vehicles":
            write_table(self.folder, VEHICLES, [])
            paths.insert(0, get_table_path(self.folder, VEHICLES))
        elif self.job == "upsert_results":
            paths.insert(
                0,
                write_lines(
                    self.folder / "stock.csv", [csv_line(MATCH_RESULTS.headings)]
                ),
            )
        jobs, version_col = (
            (vehicle_jobs, "model_year")
            if "vehicles" in self.job
            else (football_jobs, "home_score")
        )
        return [
            row[version_col]
            for row in getattr(jobs, self.job)(self.spark, *paths)
            .orderBy("line_id")
            .collect()
        ]

    def assert_taken_in(self, input_dir: str, versions: list[int]) -> None:
        assert self.versions_after_run(input_dir) == (
            versions[-1:] if "upsert" in self.job else versions
        )
        quarantine_df = self.spark.read.parquet(
            str(self.folder / "quarantine")
        ).orderBy("line_id")
        assert [row.line for row in quarantine_df.collect()] == [
            f"broken {version}" for version in versions
        ]


@pytest.mark.parametrize(
    "job", ["load_results", "upsert_results", "load_vehicles", "upsert_vehicles"]
)
def test_reads_each_file_exactly_once_regardless_of_name_or_directory(
    spark, tmp_path, monkeypatch, job
):
    harness = IngestionHarness(spark, tmp_path, job)
    files_read = []
    original_read = ledger.read_numbered_lines

    def read_spy(session, paths, *args, **kwargs):
        files_read.extend(Path(path).name for path in paths)
        return original_read(session, paths, *args, **kwargs)

    monkeypatch.setattr(ledger, "read_numbered_lines", read_spy)
    harness.deliver("inbox/day9.csv", 9)
    harness.assert_taken_in("inbox", [9])
    harness.deliver("inbox/day10.csv", 10)
    harness.assert_taken_in("inbox", [9, 10])
    (tmp_path / "inbox").rename(tmp_path / "archive")
    harness.deliver("inbox/day11.csv", 11)
    harness.assert_taken_in("inbox", [9, 10, 11])
    harness.deliver("elsewhere/day9.csv", 12)
    harness.assert_taken_in("elsewhere", [9, 10, 11, 12])
    harness.assert_taken_in("inbox", [9, 10, 11, 12])
    assert files_read == ["day9.csv", "day10.csv", "day11.csv", "day9.csv"]


def test_interrupted_run_resumes_with_original_ids_before_ingesting_new_files(
    spark, tmp_path, stop_once
):
    harness = IngestionHarness(spark, tmp_path, "load_results")
    harness.deliver("inbox/m.csv", 1)
    with stop_once(IngestionLedger, "_write", at_call=2):
        harness.versions_after_run("inbox")
    harness.deliver("inbox/a.csv", 2)
    harness.assert_taken_in("inbox", [1, 2])


def test_orders_files_in_run_by_mtime_then_natural_sort(spark, tmp_path):
    harness = IngestionHarness(spark, tmp_path, "load_results")
    for name, version, mtime in [
        ("z [old] 5%.csv", 1, 100),
        ("day9.csv", 2, 200),
        ("day10.csv", 3, 200),
    ]:
        harness.deliver(f"inbox/{name}", version)
        os.utime(tmp_path / "inbox" / name, (mtime, mtime))
    harness.assert_taken_in("inbox", [1, 2, 3])
