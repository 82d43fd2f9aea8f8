"""Tests for vehicle reports, exports and the range model. The malformed lines are synthetic."""

import math
from collections import defaultdict
from statistics import fmean

import pyarrow.parquet as pq
from pyspark.sql.functions import col, when

from tallyworks.sources.filesystem import Folder
from tallyworks.sources.schemas import VEHICLE_LINES, VEHICLES
from tallyworks.sources.tables import read_table
from tallyworks.vehicles import exports, jobs, reports, sql
from tallyworks.vehicles.range_model import electric_range_imputation
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    csv_line,
    create_table_df,
    number_lines,
    read_records,
    read_rows_in_file_order,
    collect_tuples,
    write_lines,
)


def test_raw_lines_match_any_field_and_short_lines_have_null_city(spark):
    lines_df = create_table_df(
        spark,
        VEHICLE_LINES,
        number_lines(
            ["1BMW,Hill,Ash,,,,VOLTA", "1BMW,Hill,Ash", "BMW,Hill", "x,y,Elm"]
        ),
    )
    assert collect_tuples(reports.top_cities_from_raw_lines(lines_df)) == [
        ("Ash", 2),
        (None, 1),
    ]
    assert reports.cities_by_make(exports.parse_text_records(lines_df)).isEmpty()


def test_county_with_only_null_years_is_neither_newest_nor_oldest(spark):
    vehicles_df = create_table_df(
        spark, VEHICLES, [{"county": "Hill", "model_year": 2020}, {"county": "Vale"}]
    )
    assert collect_tuples(reports.newest_and_oldest_county(vehicles_df)) == [
        ("newest", "Hill", 2020),
        ("oldest", "Hill", 2020),
    ]


def test_model_share_requires_more_than_ten_vehicles_and_counts_null_models(spark):
    rows = [{"county": "Ten", "model": "MODEL 3"}] * 10 + [{"county": "Eleven"}] * 10
    vehicles_df = create_table_df(
        spark, VEHICLES, [*rows, {"county": "Eleven", "model": "MODEL 3"}]
    )
    assert collect_tuples(reports.model_share_by_county(vehicles_df)) == [
        ("Eleven", 11, 1, 1 / 11 * 100)
    ]


def test_null_model_year_is_counted_but_excluded_from_average_age(spark):
    vehicles_df = create_table_df(
        spark, VEHICLES, [{"model": "I", "model_year": 2026}, {"model": "I"}]
    )
    assert collect_tuples(reports.model_average_age(vehicles_df, as_of_year=2025)) == [
        (None, "I", 2, -1.0)
    ]


def test_reports_match_for_preaggregated_and_raw_rows(spark):
    base_row = {"county": "Hill", "city": "Ash", "make": "BMW", "model": "MODEL 3"}
    rows = (
        [base_row | {"model_year": 2020}] * 9
        + [base_row | {"model_year": 2010}, base_row, {"county": "Hill"}]
        + [{}] * 11
    )
    vehicles_df = create_table_df(spark, VEHICLES, rows)
    counts_df = vehicles_df.groupBy(vehicles_df.columns).count()
    for report in (
        reports.cities_by_make,
        reports.county_model_years,
        reports.county_shares,
    ):
        assert_same_rows(report(counts_df, weight="count"), report(vehicles_df))
    ages_df = reports.model_average_age(counts_df, as_of_year=2025, weight="count")
    assert collect_tuples(ages_df) == [
        (None, None, 12, None),
        ("BMW", "MODEL 3", 11, 6.0),
    ]


def test_job_reads_raw_files_and_writes_sorted_reports(spark, odd_dir, tmp_path):
    path = write_lines(
        tmp_path / "export.csv",
        [row["line"] for row in read_records(odd_dir, VEHICLE_LINES)],
    )
    assert_matches_sql(
        exports.read_export_as_text(spark, path), odd_dir, sql.REGISTRATIONS_AS_TEXT
    )
    summary_df = jobs.vehicle_reports(
        spark, path, str(tmp_path / "out"), as_of_year=2025
    )
    assert_matches_sql(summary_df, odd_dir, sql.VEHICLE_REPORTS)
    for report, sort_column, descending in [
        ("raw_city", "vehicles", True),
        ("city", "vehicles", True),
        ("share", "share_pct", True),
        ("age", "avg_age", False),
    ]:
        values = [
            row[sort_column]
            for row in read_rows_in_file_order(tmp_path / "out" / report)
            if row[sort_column] is not None
        ]
        assert len(values) > 1 and values == sorted(values, reverse=descending)


def test_line_with_malformed_quotes_parses_to_one_row(spark, tmp_path):
    lines = [
        ",".join(VEHICLES.headings),
        '1A,"Hill,Ash',
        '1B,"Hill"side,Ash',
        "1C,Hill,Ash",
    ]
    file_df = exports.read_export_as_text(
        spark, write_lines(tmp_path / "export.csv", lines)
    )
    table_df = exports.parse_text_records(
        create_table_df(spark, VEHICLE_LINES, number_lines(lines))
    )
    for records_df in (file_df, table_df):
        assert_same_rows(records_df.select("vin_prefix"), [("1A",), ("1B",), ("1C",)])


def test_skips_only_headers_and_empty_or_space_only_lines(spark, tmp_path):
    header = ",".join(VEHICLES.headings)
    lines = [
        header,
        "\t",
        "VIN (1-10)",
        '"VIN (1-10)",King,X',
        "",
        "  ",
        header,
        "1A,Hi\rll,Ash",
    ]
    expected = [
        ("\t", None),
        ("VIN (1-10)", None),
        ("VIN (1-10)", "King"),
        ("1A", "Hi\rll"),
    ]
    file_df = exports.read_export_as_text(
        spark, write_lines(tmp_path / "export.csv", lines), line_end="\n"
    )
    for records_df in (
        file_df,
        exports.parse_text_records(
            create_table_df(spark, VEHICLE_LINES, number_lines(lines))
        ),
    ):
        assert_same_rows(records_df.select("vin_prefix", "county"), expected)


def test_export_preserves_line_breaks_and_overwrites_previous_output(spark, tmp_path):
    vehicles_df = create_table_df(
        spark, VEHICLES, [{"city": ' "Ash",\r\nUpper\n', "model_year": -1}, {}, {}]
    )
    exports.write_export(vehicles_df.union(vehicles_df), str(tmp_path))
    assert_same_rows(exports.write_export(vehicles_df, str(tmp_path)), vehicles_df)
    assert all(
        file.read_text().startswith(exports.HEADER_PREFIX)
        for file in tmp_path.glob("*.csv")
    )


def test_rerun_loads_or_quarantines_each_record_exactly_once(spark, odd_dir, tmp_path):
    lines_df = read_table(spark, odd_dir, VEHICLE_LINES)
    for _ in range(2):
        result = exports.load_export(
            lines_df, str(tmp_path / "table"), str(tmp_path / "quarantine")
        )
    assert_matches_sql(result.table, odd_dir, sql.VEHICLE_EXPORT_LOAD)
    rejected_df = lines_df.join(result.table, "line_id", "left_anti").filter(
        "line != '' AND line NOT LIKE 'VIN (%'"
    )
    assert_same_rows(result.quarantine.drop("status"), rejected_df)


def test_incremental_upsert_is_idempotent_and_recovers_from_failure(
    spark, odd_dir, tmp_path, stop_once
):
    lines_df = read_table(spark, odd_dir, VEHICLE_LINES)

    def run_upsert(condition):
        registry = exports.open_or_create_registry(
            read_table(spark, odd_dir, VEHICLES), str(tmp_path / "registry"), parts=3
        )
        return exports.upsert_registry(
            registry, lines_df.filter(condition), str(tmp_path / "quarantine")
        ).table

    with stop_once(Folder, "publish_text"):
        run_upsert("line_id < 200")
    run_upsert("line_id < 200")
    merged_df = run_upsert("line_id > 100")
    assert merged_df.columns == [*VEHICLES.columns, "line_id"]
    actual_df = merged_df.select(
        "dol_vehicle_id", "county", "city", "model_year", "make", "model", "line_id"
    )
    assert_matches_sql(actual_df, odd_dir, sql.VEHICLE_REGISTRY_UPSERT)


def test_small_upsert_writes_only_changed_rows(spark, tmp_path):
    initial_rows = [
        {"dol_vehicle_id": vehicle_id, "vin_prefix": f"V{vehicle_id}"}
        for vehicle_id in range(30_000)
    ]
    registry = exports.open_or_create_registry(
        create_table_df(spark, VEHICLES, initial_rows), str(tmp_path / "registry")
    )
    existing_files = set(tmp_path.rglob("part-*"))
    updates = number_lines(
        csv_line(map((row | {"city": "Ash"}).get, VEHICLES.columns))
        for row in initial_rows[::300]
    )
    merged_df = exports.upsert_registry(
        registry,
        create_table_df(spark, VEHICLE_LINES, updates),
        str(tmp_path / "quarantine"),
    ).table
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in set(tmp_path.rglob("part-*")) - existing_files
        )
        == 100
    )
    assert_same_rows(merged_df.groupBy("city").count(), [("Ash", 100), (None, 29_900)])


def assign_split(vehicle: dict) -> str:
    if (vehicle["electric_range"] or 0) <= 0:
        return "missing"
    return (
        "test"
        if vehicle["dol_vehicle_id"] is not None and vehicle["dol_vehicle_id"] % 5 == 0
        else "train"
    )


def test_range_model_predicts_for_every_vehicle_and_beats_mean_baseline(
    spark, data_dir
):
    evaluation = electric_range_imputation(read_table(spark, data_dir, VEHICLES))
    rows = evaluation.result.collect()
    input_columns = evaluation.result.columns[:5]
    expected = [
        (*(vehicle[name] for name in input_columns), assign_split(vehicle))
        for vehicle in read_records(data_dir, VEHICLES)
    ]
    assert_same_rows([row[:6] for row in rows], expected)
    assert all(0 <= row.predicted_range < math.inf for row in rows)

    rows_by_split = defaultdict(list)
    for row in rows:
        rows_by_split[row.row_role].append(row)
    if len(rows_by_split["test"]) >= 500:
        train_mean = fmean(row.electric_range for row in rows_by_split["train"])
        model_mae = fmean(
            abs(row.electric_range - row.predicted_range)
            for row in rows_by_split["test"]
        )
        baseline_mae = fmean(
            abs(row.electric_range - train_mean) for row in rows_by_split["test"]
        )
        assert model_mae < 0.15 * baseline_mae
        assert_same_rows(
            evaluation.report, [(len(rows_by_split["test"]), model_mae, baseline_mae)]
        )


def test_holdout_labels_do_not_leak_into_model(spark, odd_dir):
    vehicles_df = read_table(spark, odd_dir, VEHICLES)
    factor = when(col("dol_vehicle_id") % 5 == 0, 9).otherwise(1)
    perturbed_df = vehicles_df.withColumn(
        "electric_range", col("electric_range") * factor
    )
    assert_same_rows(
        *(
            electric_range_imputation(df).result.drop("electric_range")
            for df in (vehicles_df, perturbed_df)
        )
    )
