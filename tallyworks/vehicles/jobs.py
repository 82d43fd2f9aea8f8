"""End-to-end jobs for vehicle reports, loads and exports, given input and output paths."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyworks.plans.lineage import cached
from tallyworks.sources.csv_lines import cast_unsigned_numbers
from tallyworks.sources.ledger import IngestionLedger
from tallyworks.sources.outputs import write_reports, union_reports
from tallyworks.sources.schemas import VEHICLES
from tallyworks.sources.text_files import read_lines
from tallyworks.vehicles import catchment, exports, history, reports

# Maps each report's columns to the overview's name, detail and figure columns.
_OVERVIEW_COLUMNS = {
    "raw_city": {"city": "name", "vehicles": "figure"},
    "city": {"city": "name", "vehicles": "figure"},
    "newest": {"county": "name", "avg_model_year": "figure"},
    "oldest": {"county": "name", "avg_model_year": "figure"},
    "share": {"county": "name", "share_pct": "figure"},
    "top_share": {"county": "name", "share_pct": "figure"},
    "age": {"make": "name", "model": "detail", "avg_age": "figure"},
}


def vehicle_reports(
    spark: SparkSession,
    path: str,
    output_dir: str,
    make: str = reports.DEFAULT_MAKE,
    model: str = reports.DEFAULT_MODEL,
    as_of_year: int | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Write each report to its own directory under ``output_dir`` and return a combined overview.

    The files are parsed as CSV once for all reports, and scanned once more as raw lines. Only the counts by
    location, model and year are cached across reports, not the individual registrations.
    """
    records = cast_unsigned_numbers(
        exports.read_export_as_text(spark, path, line_end), VEHICLES
    )
    vehicle_counts = records.groupBy(
        "county", "city", "model_year", "make", "model"
    ).count()
    with cached(vehicle_counts) as vehicles:
        county_extremes = reports.newest_and_oldest_county(vehicles, weight="count")
        reports_by_name = {
            "raw_city": reports.top_cities_from_raw_lines(
                read_lines(spark, path, line_end), make
            ),
            "city": reports.cities_by_make(vehicles, make, weight="count"),
            "newest": county_extremes.filter(col("extreme") == "newest"),
            "oldest": county_extremes.filter(col("extreme") == "oldest"),
            "share": reports.model_share_by_county(vehicles, model, weight="count"),
            "top_share": reports.top_county_by_model_share(
                vehicles, model, weight="count"
            ),
            "age": reports.model_average_age(vehicles, as_of_year, weight="count"),
        }
        written_reports = write_reports(reports_by_name, output_dir)
    overview = {
        name: report.withColumnsRenamed(_OVERVIEW_COLUMNS[name])
        for name, report in written_reports.items()
    }
    return union_reports(overview, ["name", "detail", "figure"])


def load_vehicles(
    spark: SparkSession, exports_path: str, table_path: str, quarantine_path: str
) -> DataFrame:
    """Incrementally load new export files into a vehicle table, oldest first."""
    load_fn = partial(
        exports.load_export, table_path=table_path, quarantine_path=quarantine_path
    )
    return (
        IngestionLedger(spark, table_path).load_new_files(exports_path, load_fn).table
    )


def upsert_vehicles(
    spark: SparkSession,
    stock_path: str,
    exports_path: str,
    registry_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Upsert new export files into the registry, initializing it from a Parquet snapshot on the first run."""
    registry = exports.open_or_create_registry(
        spark.read.schema(VEHICLES.schema).parquet(stock_path), registry_path
    )
    upsert_fn = partial(
        exports.upsert_registry, registry, quarantine_path=quarantine_path
    )
    return (
        IngestionLedger(spark, registry_path)
        .load_new_files(exports_path, upsert_fn)
        .table
    )


def extend_vehicle_history(
    spark: SparkSession,
    stock_path: str,
    exports_path: str,
    history_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Add moves from new export files to the history, initializing it from a Parquet snapshot on the first run."""
    history_table = history.open_or_create_history(
        spark.read.schema(VEHICLES.schema).parquet(stock_path), history_path
    )
    extend_fn = partial(
        history.extend_history, history_table, quarantine_path=quarantine_path
    )
    return (
        IngestionLedger(spark, history_path)
        .load_new_files(exports_path, extend_fn)
        .table
    )


def vehicle_catchments(
    spark: SparkSession,
    table_path: str,
    output_dir: str,
    distance_km: float = catchment.DEFAULT_DISTANCE_KM,
) -> DataFrame:
    """Write the nearby vehicle count for each location in a Parquet table, overwriting any previous output."""
    vehicles = spark.read.schema(VEHICLES.schema).parquet(table_path)
    return catchment.store_catchments(vehicles, output_dir, distance_km).table


def export_vehicles(
    spark: SparkSession, table_path: str, output_dir: str, single_file: bool = False
) -> DataFrame:
    """Export a Parquet table of vehicles to a CSV directory, overwriting any previous export."""
    vehicles = spark.read.schema(VEHICLES.schema).parquet(table_path)
    return exports.write_export(vehicles, output_dir, single_file)
