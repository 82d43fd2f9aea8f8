"""Tests for readers, writers and snapshot tables. The malformed lines and files are synthetic."""

import csv
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, desc, lit

from tallyworks.sources import csv_files
from tallyworks.sources.csv_lines import has_field_count, split_fields
from tallyworks.sources.filesystem import Folder
from tallyworks.sources.outputs import append_missing, write_reports
from tallyworks.sources.schemas import (
    EMPLOYEES,
    GOALSCORERS,
    MATCH_RESULTS,
    PURCHASES,
    RESULT_LINES,
)
from tallyworks.sources.snapshots import SnapshotTable
from tallyworks.sources.tables import create_validated_dataframe
from tallyworks.sources.text_files import read_numbered_lines
from tests.support import (
    assert_same_rows,
    csv_line,
    create_table_df,
    number_lines,
    create_df,
    read_rows_in_file_order,
    collect_tuples,
)

EDGE_CASE_STRINGS = [
    "a,b",
    'say "hi"',
    '"',
    " padded ",
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    "#hash",
    "Čačak",
    "\t",
]


def test_read_csv_resolves_columns_by_header_and_nulls_invalid_numbers(spark, tmp_path):
    file = tmp_path / "results.csv"
    file.write_text(
        "Date,home_team,away_team,home_score,away_score,tournament,city,country,neutral\n"
        '2001-02-03,A,B,10,NA,"Cup, ""B""",Town,Land,FALSE\n'
        "\n"
        "soon,A\n"
    )
    assert collect_tuples(csv_files.read_csv(spark, str(file), MATCH_RESULTS)) == [
        ("2001-02-03", "A", "B", 10, None, 'Cup, "B"', "Land"),
        ("soon", "A", None, None, None, None, None),
    ]


def test_read_csv_error_names_missing_column(spark, tmp_path):
    (tmp_path / "goals.csv").write_text("date,home_team,away_team,team,scorer\n")
    with pytest.raises(ValueError, match="own_goal"):
        csv_files.read_csv(spark, str(tmp_path), GOALSCORERS)


def test_read_csv_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "date,home_team,away_team,team,scorer,own_goal\n1,2,3,4,5,6\n"
    )
    (tmp_path / "b.csv").write_text(
        "date,away_team,home_team,team,scorer,own_goal\n1,2,3,4,5,6\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        csv_files.read_csv(spark, str(tmp_path), GOALSCORERS).collect()


def test_edge_case_strings_round_trip_after_overwrite(spark, tmp_path):
    rows = [(text,) * 6 for text in [*EDGE_CASE_STRINGS, "", None]] + [
        GOALSCORERS.headings
    ]
    path = str(tmp_path / "goals")
    for num_partitions in (5, 2):
        goals = create_table_df(spark, GOALSCORERS, rows).repartition(num_partitions)
        csv_files.write_csv(csv_files.rename_to_csv_headers(goals, GOALSCORERS), path)
    assert_same_rows(
        csv_files.read_csv(spark, path, GOALSCORERS, csv_files.LOSSLESS_OPTIONS), rows
    )


def test_schema_inference_uses_all_files_and_preserves_leading_zeros(spark, tmp_path):
    header = ",".join(PURCHASES.headings)
    (tmp_path / "a.csv").write_text(f"{header}\n1,007,F,55+,2,A,1,0,3,10\n")
    (tmp_path / "b.csv").write_text(f"{header}\n5000000000,8,M,55+,2,A,4+,0,3,10.5\n")
    schema = csv_files.infer_csv_schema(spark, str(tmp_path))
    assert schema["Stay_In_Current_City_Years"].dataType.simpleString() == "string"
    purchases = csv_files.read_csv_inferred(spark, str(tmp_path), PURCHASES).select(
        "user_id", "product_id", "purchase"
    )
    assert [dtype for _, dtype in purchases.dtypes] == ["bigint", "string", "double"]
    assert_same_rows(purchases, [(1, "007", 10.0), (5_000_000_000, "8", 10.5)])


@pytest.mark.parametrize("name", ["thesis.txt", ".profile", "_notes"])
def test_write_csv_refuses_to_overwrite_non_spark_files(spark, tmp_path, name):
    existing_file = tmp_path / name
    existing_file.write_text("keep me")
    for path in (tmp_path, existing_file):
        with pytest.raises(FileExistsError):
            csv_files.write_csv(spark.range(1), str(path))
    assert existing_file.read_text() == "keep me"


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text(' ,"\\#\taé', max_size=5), min_size=2, max_size=9),
        min_size=20,
        max_size=40,
    )
)
def test_split_fields_parses_csv_module_output(spark, records):
    lines = create_table_df(spark, RESULT_LINES, number_lines(map(csv_line, records)))
    parsed = split_fields(lines, MATCH_RESULTS).select(
        has_field_count(col("line"), 7), *MATCH_RESULTS.columns
    )
    expected = [
        (len(fields) == 7, *[field or None for field in (fields + [""] * 7)[:7]])
        for fields in records
    ]
    assert_same_rows(parsed, expected)


def test_has_field_count_rejects_malformed_quoting_and_accepts_large_fields(spark):
    lines = ['a,"b', 'a,b"c', 'a,"b"c', 'a, "b"', "a," + '"' + 'x""' * 100_000 + '"']
    result = create_table_df(spark, RESULT_LINES, number_lines(lines)).select(
        has_field_count(col("line"), 2)
    )
    assert collect_tuples(result) == [(False,)] * 4 + [(True,)]


def test_line_numbers_are_consecutive_across_files_and_partitions(spark, tmp_path):
    files = {
        "a.txt": ["first ", "", "  "],
        "b.txt": [f"line {number}" for number in range(300)],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        result = read_numbered_lines(spark, str(tmp_path), first_line_id=10)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_same_rows(
        result,
        number_lines(files["a.txt"], 10, "a.txt")
        + number_lines(files["b.txt"], 13, "b.txt"),
    )


@pytest.mark.parametrize(
    "row", [("Ana", None, "Arts", "Ops", 1.0), ("Ana", "1990", "Arts", "Ops", 1.0)]
)
def test_validation_rejects_python_rows_with_nulls_or_wrong_types(spark, row):
    with pytest.raises((TypeError, ValueError), match="birth_year"):
        create_validated_dataframe(spark, [row], EMPLOYEES)


def test_validation_rejects_dataframe_with_nulls_or_wrong_types(spark):
    employees = create_validated_dataframe(
        spark, [("Ana", 1990, "", "Ops", 1.0)], EMPLOYEES
    )
    with pytest.raises(TypeError, match="salary must be double"):
        create_validated_dataframe(
            spark, employees.withColumn("salary", lit("1")), EMPLOYEES
        )
    with pytest.raises(PySparkException, match="faculty must not be null"):
        create_validated_dataframe(
            spark, employees.replace("", None), EMPLOYEES
        ).collect()


def test_append_adds_only_missing_rows(spark, tmp_path):
    path = str(tmp_path / "table")
    for start, end in [(0, 0), (0, 4), (2, 6), (0, 0)]:
        result = append_missing(spark.range(start, end), path, "id")
    assert_same_rows(result, spark.range(6))


def test_append_does_not_commit_task_output_from_killed_job(spark, tmp_path):
    append_missing(spark.range(4, numPartitions=1), str(tmp_path), "id")
    # Move the file back to the staging directory that holds task output until the job commits.
    (part_file,) = tmp_path.rglob("part-*")
    staging_dir = (
        part_file.parent / "_temporary" / "0" / "task_200001010000_0001_m_000000"
    )
    staging_dir.mkdir(parents=True)
    part_file.rename(staging_dir / part_file.name)
    assert_same_rows(
        append_missing(spark.range(4), str(tmp_path), "id"), spark.range(4)
    )


def test_write_reports_preserves_sort_order(spark, tmp_path):
    write_reports(
        {"down": spark.range(50).orderBy(desc("id")), "up": spark.range(3)},
        str(tmp_path),
    )
    assert read_rows_in_file_order(tmp_path / "down") == [
        {"id": number} for number in reversed(range(50))
    ]


def test_single_file_is_written_only_when_requested(spark, tmp_path):
    for single_file, expected_file_count in [(False, 4), (True, 1)]:
        csv_files.write_csv(spark.range(8, numPartitions=4), str(tmp_path), single_file)
        headers = [
            next(csv.reader(file.read_text().splitlines()))
            for file in tmp_path.glob("*.csv")
        ]
        assert headers == [["id"]] * expected_file_count


class TestSnapshotTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        table = SnapshotTable(spark, str(tmp_path), part_rule="year")
        table.replace_parts(self.rows(spark, (2000, "a"), (2001, "b"), (None, "c")))
        return table

    @staticmethod
    def rows(spark, *rows):
        return create_df(spark, rows, "year int, value string")

    def test_update_rewrites_only_affected_partitions_and_keeps_old_snapshot_readable(
        self, spark, table
    ):
        old_snapshot = table.read()
        reopened = SnapshotTable(spark, table.path, part_rule="a rule that is not used")
        reopened.replace_parts(self.rows(spark, (2001, "new"), (None, "unknown")))
        assert_same_rows(
            reopened.read(), [(2000, "a"), (2001, "new"), (None, "unknown")]
        )
        assert_same_rows(old_snapshot, [(2000, "a"), (2001, "b"), (None, "c")])
        assert (
            len(set(old_snapshot.inputFiles()) & set(reopened.read().inputFiles())) == 1
        )
        superseded = [Path(folder).name for folder in reopened.superseded_folders()]
        assert superseded == ["table_part=2001", "table_part=none"]

    def test_failure_before_manifest_commit_leaves_table_unchanged(
        self, spark, table, stop_once
    ):
        with stop_once(Folder, "publish_text"):
            table.replace_parts(self.rows(spark, (2000, "lost")))
        assert_same_rows(
            SnapshotTable(spark, table.path).read(),
            [(2000, "a"), (2001, "b"), (None, "c")],
        )

    def test_stale_writer_fails_instead_of_overwriting_concurrent_update(
        self, spark, table
    ):
        SnapshotTable(spark, table.path).replace_parts(
            self.rows(spark, (2000, "first"))
        )
        with pytest.raises(FileExistsError):
            table.replace_parts(self.rows(spark, (2001, "second")))
