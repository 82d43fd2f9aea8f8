"""End-to-end tests of the CLI jobs. All input files, including malformed values, are synthetic."""

from datetime import date

import pytest

from tallyworks import cli
from tallyworks.plans.lineage import get_shared_dir
from tallyworks.sources.schemas import EMPLOYEES, GOALSCORERS, MATCH_RESULTS, VEHICLES
from tallyworks.sources.tables import get_table_path
from tests.support import assert_same_rows, csv_line, write_lines, write_table

RESULTS = [
    ("2002-06-01", "Serbia", "A", 10, 9, "FIFA World Cup", "Host"),
    ("2004-06-01", "A", "B", 0, 3, "UEFA Euro", "Host"),
    ("31/12/2004", "B", "Serbia", 2, "NA", "Friendly", "B"),
]
GOALS = [
    *[
        ("2002-06-01", "Serbia", "A", "Serbia", scorer, "FALSE")
        for scorer in ("Bo", "Ana", "Bo", "Cy")
    ],
    *[("2004-06-01", "A", "B", "B", "Di", flag) for flag in ("false", "0", "", "TRUE")],
    ("NA", "A", "B", "B", "Di", "FALSE"),
]


def make_vehicle_row(vehicle_id, city):
    return [
        {"dol_vehicle_id": vehicle_id, "city": city}.get(column)
        for column in VEHICLES.columns
    ]


@pytest.fixture
def csv_file(tmp_path):
    return lambda name, table, rows: write_lines(
        tmp_path / name, map(csv_line, [table.headings, *rows])
    )


@pytest.fixture
def results(csv_file):
    return csv_file("results/all.csv", MATCH_RESULTS, RESULTS)


@pytest.fixture
def goals(csv_file):
    return csv_file("goals/all.csv", GOALSCORERS, GOALS)


@pytest.fixture
def run(spark, tmp_path):
    def run_command(*args):
        cli.main([*map(str, args), "--to-parquet", str(tmp_path / "result")], spark)
        return spark.read.parquet(str(tmp_path / "result"))

    return run_command


def test_prints_best_and_worst_opponents(spark, results, capsys):
    cli.main(["best-and-worst-opponents", results], spark)
    output = capsys.readouterr().out.replace(" ", "")
    assert "|best|A|1|" in output and "|worst|B|-2|" in output


def test_passes_options_to_report_and_csv_reader(run, tmp_path):
    lines = [";".join(map(str, row)) for row in [MATCH_RESULTS.headings, *RESULTS]]
    path = write_lines(tmp_path / "results.csv", lines)
    opponents_df = run(
        "best-and-worst-opponents", path, "--team", "B", "--csv-options", "sep=;"
    )
    assert_same_rows(opponents_df, [("best", "A", 3), ("worst", "Serbia", 2)])


def test_hat_tricks(run, goals, results):
    expected_row = (date(2004, 6, 1), "A", "B", "B", "Di", 3, "UEFA Euro", "Host")
    assert_same_rows(run("hat-tricks", goals, results), [expected_row])


def test_unbeaten_periods_compare_scores_numerically(run, results):
    expected_row = ("A", "B", date(2004, 6, 1), "Serbia", date(2002, 6, 1), 731)
    assert_same_rows(run("longest-unbeaten-periods", results), [expected_row])


def test_top_scorers_writes_single_file_and_overwrites_on_rerun(
    run, goals, results, tmp_path
):
    assert (
        run("top-scorers", goals, results, tmp_path / "saved", "--keep-ties").count()
        == 3
    )
    run("top-scorers", goals, results, tmp_path / "saved")
    (output_file,) = (tmp_path / "saved").glob("*.csv")
    assert output_file.read_text().splitlines() == [
        "scorer,team,goals,scorer_rank,match_year,tournament,country",
        "Bo,Serbia,2,1,2002,FIFA World Cup,Host",
        "Ana,Serbia,1,2,2002,FIFA World Cup,Host",
    ]


def test_backfill_also_builds_years_not_listed_for_rebuild(
    run, goals, results, tmp_path
):
    totals_df = run(
        "backfill-scorer-totals",
        goals,
        results,
        tmp_path / "totals",
        "--rebuild-years",
        2004,
    )
    assert_same_rows(
        totals_df.groupBy("match_year").sum("goals"), [(2002, 4), (2004, 3)]
    )


def test_incrementally_loads_and_upserts_result_files(run, csv_file, results, tmp_path):
    input_dir = tmp_path / "deliveries"
    quarantine_dir = tmp_path / "rejects"
    for i, score in enumerate([4, 5]):
        csv_file(
            f"deliveries/{i}.csv",
            MATCH_RESULTS,
            [("2004-06-01", "A", "B", 0, score, "UEFA Euro", "")],
        )
        loaded_df = run("load-results", input_dir, tmp_path / "loaded", quarantine_dir)
    assert_same_rows(loaded_df.select("away_score"), [(4,), (5,)])
    merged_df = run(
        "upsert-results", results, input_dir, tmp_path / "merged", quarantine_dir
    )
    assert_same_rows(merged_df.select("away_score"), [(9,), (5,), (None,)])


def test_loads_upserts_and_exports_vehicles(run, csv_file, tmp_path):
    initial_path = csv_file(
        "first.csv", VEHICLES, [make_vehicle_row(1, "Ash"), make_vehicle_row(2, "Elm")]
    )
    updates_path = csv_file(
        "later.csv", VEHICLES, [make_vehicle_row(2, "Fir"), make_vehicle_row(3, "Yew")]
    )
    run("load-vehicles", initial_path, tmp_path / "stock", tmp_path / "rejects")
    merged_df = run(
        "upsert-vehicles",
        tmp_path / "stock",
        updates_path,
        tmp_path / "registry",
        tmp_path / "unusable",
    )
    assert_same_rows(
        merged_df.select("dol_vehicle_id", "city"), [(1, "Ash"), (2, "Fir"), (3, "Yew")]
    )
    exported_df = run(
        "export-vehicles", tmp_path / "stock", tmp_path / "export", "--single-file"
    )
    assert_same_rows(
        exported_df, [make_vehicle_row(1, "Ash"), make_vehicle_row(2, "Elm")]
    )


def test_builds_history_and_catchments_from_vehicle_table(run, csv_file, tmp_path):
    vehicles = [
        {"dol_vehicle_id": n, "city": "Ash", "vehicle_location": f"POINT (0 0.{n})"}
        for n in (1, 2)
    ]
    write_table(tmp_path, VEHICLES, vehicles)
    base_path = get_table_path(tmp_path, VEHICLES)
    updates_path = csv_file("later.csv", VEHICLES, [make_vehicle_row(2, "Fir")])
    history_df = run(
        "extend-vehicle-history",
        base_path,
        updates_path,
        tmp_path / "history",
        tmp_path / "rejects",
    )
    assert_same_rows(
        history_df.select("dol_vehicle_id", "stay_no", "city"),
        [(1, 1, "Ash"), (2, 1, "Ash"), (2, 2, "Fir")],
    )
    catchments_df = run(
        "vehicle-catchments", base_path, tmp_path / "out", "--distance-km", 12
    )
    assert_same_rows(catchments_df.select("nearby_vehicles"), [(2,), (2,)])


def test_salary_report(run, tmp_path):
    path = write_lines(
        tmp_path / "staff.csv", [",".join(EMPLOYEES.headings), 'Ana,1990,"",Ops,100']
    )
    assert_same_rows(
        run("salary-report", path), [("Ana", 1990, "", "Ops", 100.0, 1, 1, 100.0, 0.0)]
    )


def test_streaming_jobs_read_csv_and_text_directories(run, goals, results, tmp_path):
    write_lines(tmp_path / "notes" / "note.txt", ["a b a ", ""])
    counts_df = run("follow", "word-counts", tmp_path / "notes", tmp_path / "words")
    assert_same_rows(counts_df, [("a", 2), ("b", 1), ("", 1)])
    assert (
        run(
            "follow-hat-tricks", tmp_path / "goals", results, tmp_path / "alerts"
        ).count()
        == 1
    )
    assert (
        run(
            "follow-goals-with-matches", goals, tmp_path / "results", tmp_path / "pairs"
        ).count()
        == 7
    )


def test_imported_files_can_be_queried(run, tmp_path):
    tables_dir = tmp_path / "data"
    lines_by_table = {
        "students": ["full_name,student_id,programme,study_year", "Ana,1/23,P,2"],
        "electives": ["course_id,course_name,student_id", "7,Logic,1/23", '8,Art,""'],
        "note_lines": ["first", "", "Java last"],
    }
    for table, lines in lines_by_table.items():
        run("import-table", table, write_lines(tmp_path / table, lines), tables_dir)
    electives_df = run("query", "electives_with_students", tables_dir).select(
        "student_id", "full_name", "course_id"
    )
    assert_same_rows(electives_df, [("1/23", "Ana", 7), ("", None, 8)])
    assert_same_rows(
        run("query", "lines_containing_term", tables_dir),
        [(3, "note_lines", "Java last")],
    )


def test_model_query_runs_by_name_and_logs_and_writes_report(
    spark, run, odd_dir, caplog
):
    assert (
        "predicted_range" in run("query", "electric_range_imputation", odd_dir).columns
    )
    assert "baseline_error" in caplog.text
    assert (
        "baseline_error"
        in spark.read.parquet(f"{get_shared_dir(spark)}/reports/electric_range").columns
    )


def test_rejects_unknown_query_before_starting_spark(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "no_such_query", "data"])
    assert "invalid choice" in capsys.readouterr().err
