"""Read, write and load registration exports, and upsert them into the registry."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, max_by, trim, when

from tallyworks.operators.merge import UpsertTable
from tallyworks.plans.lineage import cached
from tallyworks.sources.csv_files import (
    MULTILINE_OPTIONS,
    read_csv,
    rename_to_csv_headers,
    write_csv,
)
from tallyworks.sources.csv_lines import LINE_COLUMNS, parse_records, split_fields
from tallyworks.sources.outputs import LoadResult, append_missing
from tallyworks.sources.schemas import VEHICLES
from tallyworks.sources.snapshots import build_hash_partition_expr
from tallyworks.sources.text_files import read_lines

HEADER_PREFIX = f"{VEHICLES.headings[0]},"


def read_export_as_text(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read CSV exports with ``parse_text_records``, using the table's column names instead of the CSV headers."""
    return parse_text_records(read_lines(spark, path, line_end))


def parse_text_records(lines: DataFrame) -> DataFrame:
    """Parse raw CSV lines permissively into string columns, skipping headers and lines containing only spaces.

    Lines are filtered before parsing. Spark's file reader would also drop a line containing a single tab, and
    could not distinguish a header from a record that starts with the same value in quotes.
    """
    line = col("line")
    data_lines = lines.filter((trim(line) != "") & ~line.startswith(HEADER_PREFIX))
    return split_fields(data_lines, VEHICLES).select(VEHICLES.columns)


def write_export(
    vehicles: DataFrame, path: str, single_file: bool = False
) -> DataFrame:
    """Overwrite the CSV export at ``path`` and read it back. Empty strings become null; other values are preserved."""
    write_csv(rename_to_csv_headers(vehicles, VEHICLES), path, single_file)
    return read_csv(vehicles.sparkSession, path, VEHICLES, MULTILINE_OPTIONS)


def load_export(lines: DataFrame, table_path: str, quarantine_path: str) -> LoadResult:
    """Append lines with exactly 17 fields to a vehicle table and quarantine the rest unchanged.

    The load is idempotent on ``line_id``: a rerun or restart appends only the missing rows.
    """
    with cached(parse_records(lines, VEHICLES, HEADER_PREFIX)) as parsed:
        valid, rejected = split_valid_and_quarantined(parsed, col("well_formed"))
        return LoadResult(
            append_missing(valid, table_path, "line_id"),
            append_missing(rejected, quarantine_path, "line_id"),
        )


def open_or_create_registry(
    vehicles: DataFrame, path: str, parts: int = 16
) -> UpsertTable:
    """Open the registry at ``path``, initializing it from ``vehicles`` if it does not exist."""
    keys = ["dol_vehicle_id"]
    return UpsertTable(
        vehicles.select(VEHICLES.columns),
        path,
        keys,
        build_hash_partition_expr(keys, parts),
    )


def upsert_registry(
    registry: UpsertTable, lines: DataFrame, quarantine_path: str
) -> LoadResult:
    """Upsert an export into the registry. The latest line for each vehicle ID replaces all rows with that ID."""
    with cached(parse_records(lines, VEHICLES, HEADER_PREFIX)) as parsed:
        valid, rejected = split_valid_and_quarantined(
            parsed, col("dol_vehicle_id").isNotNull()
        )
        quarantine = append_missing(rejected, quarantine_path, "line_id")
        registry.merge(valid)
    return LoadResult(registry.read(), quarantine)


def county_moves(vehicles: DataFrame, lines: DataFrame) -> DataFrame:
    """Count the vehicles an export would move between each pair of non-null counties, in descending order."""
    records_by_vehicle = parse_records(lines, VEHICLES, HEADER_PREFIX).groupBy(
        "dol_vehicle_id"
    )
    latest_counties = records_by_vehicle.agg(
        max_by("county", "line_id").alias("to_county")
    )
    return (
        vehicles.select("dol_vehicle_id", col("county").alias("from_county"))
        .distinct()
        .join(latest_counties, "dol_vehicle_id")
        .filter(col("from_county") != col("to_county"))
        .groupBy("from_county", "to_county")
        .agg(count("*").alias("vehicles"))
        .orderBy(desc("vehicles"), "from_county", "to_county")
    )


def split_valid_and_quarantined(
    parsed: DataFrame, is_valid: Column
) -> tuple[DataFrame, DataFrame]:
    """Split into valid typed records and rejected raw lines, with the rejection reason in ``status``."""
    reason = when(col("well_formed"), "no_key").otherwise("bad_shape")
    return (
        parsed.filter(is_valid).select("line_id", *VEHICLES.columns),
        parsed.filter(~is_valid).select(*LINE_COLUMNS, reason.alias("status")),
    )
