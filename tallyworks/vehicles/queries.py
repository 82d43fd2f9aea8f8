"""Vehicle queries that run with default settings on a directory of Parquet tables.

Jobs that write output use a new scratch directory and return the written data.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.profile import profile_columns
from tallyworks.plans.lineage import create_scratch_dir
from tallyworks.sources.csv_lines import cast_unsigned_numbers
from tallyworks.sources.schemas import VEHICLE_LINES, VEHICLES
from tallyworks.sources.tables import read_table
from tallyworks.vehicles import catchment, exports, history, range_model, reports

# Compute ages relative to a fixed year so that reports are reproducible.
REPORT_YEAR = 2025


def _read_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, VEHICLES)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, VEHICLE_LINES)


def typed_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw export lines permissively, casting malformed numbers to null."""
    return cast_unsigned_numbers(
        exports.parse_text_records(_lines(spark, data_dir)), VEHICLES
    )


def raw_line_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the third comma-separated field of each raw line as the city."""
    return reports.with_raw_city(_lines(spark, data_dir)).select("line_id", "city")


def registrations_of_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registrations of the default make."""
    return reports.registrations_of_make(_read_vehicles(spark, data_dir))


def county_model_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean model year per county."""
    return reports.county_model_years(_read_vehicles(spark, data_dir))


def vehicle_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registration with the vehicle's age as of the report year."""
    return reports.with_age(_read_vehicles(spark, data_dir), REPORT_YEAR)


def top_cities_from_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five cities by number of raw lines containing the default make."""
    return reports.top_cities_from_raw_lines(_lines(spark, data_dir))


def cities_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registrations of the default make per city."""
    return reports.cities_by_make(_read_vehicles(spark, data_dir))


def newest_and_oldest_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counties with the highest and lowest mean model year."""
    return reports.newest_and_oldest_county(_read_vehicles(spark, data_dir))


def model_share_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default model's share in each county with more than ten vehicles."""
    return reports.model_share_by_county(_read_vehicles(spark, data_dir))


def top_county_by_model_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the county where the default model has its highest share."""
    return reports.top_county_by_model_share(_read_vehicles(spark, data_dir))


def model_average_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vehicle count and mean age per make and model as of the report year."""
    return reports.model_average_age(_read_vehicles(spark, data_dir), REPORT_YEAR)


def leading_models_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most registered make and model in each county."""
    return reports.leading_models_by_county(_read_vehicles(spark, data_dir))


def make_growth_by_model_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market share and growth per make and model year."""
    return reports.make_growth_by_model_year(_read_vehicles(spark, data_dir))


def vehicle_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count, distinct count and most frequent value of each column."""
    return profile_columns(_read_vehicles(spark, data_dir))


def electric_range_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the electric range for each registration and report the test set errors."""
    return range_model.electric_range_imputation(
        _read_vehicles(spark, data_dir)
    ).reported("electric_range")


def vehicles_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the registrations to a CSV directory and read them back."""
    return exports.write_export(
        _read_vehicles(spark, data_dir), f"{create_scratch_dir(spark)}/export"
    )


def vehicle_export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the vehicle table from the raw export lines."""
    scratch_dir = create_scratch_dir(spark)
    return exports.load_export(
        _lines(spark, data_dir), f"{scratch_dir}/vehicles", f"{scratch_dir}/quarantine"
    ).table


def vehicle_county_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the moves between counties that upserting the export would record."""
    return exports.county_moves(
        _read_vehicles(spark, data_dir), _lines(spark, data_dir)
    )


def vehicle_registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export into the registry and return each vehicle's location and model details."""
    scratch_dir = create_scratch_dir(spark)
    registry = exports.open_or_create_registry(
        _read_vehicles(spark, data_dir), f"{scratch_dir}/registry"
    )
    merged_df = exports.upsert_registry(
        registry, _lines(spark, data_dir), f"{scratch_dir}/quarantine"
    ).table
    return merged_df.select(
        "dol_vehicle_id", "county", "city", "model_year", "make", "model", "line_id"
    )


def vehicle_registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each vehicle's county and city history (SCD Type 2) from the registry and the export."""
    scratch_dir = create_scratch_dir(spark)
    history_table = history.open_or_create_history(
        _read_vehicles(spark, data_dir), f"{scratch_dir}/history"
    )
    return history.extend_history(
        history_table, _lines(spark, data_dir), f"{scratch_dir}/quarantine"
    ).table


def vehicle_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vehicles at each registered location and within 5 km of it."""
    return catchment.store_catchments(
        _read_vehicles(spark, data_dir), create_scratch_dir(spark)
    ).table
