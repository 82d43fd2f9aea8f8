"""Count the vehicles registered within a radius of each location, regardless of city and county boundaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, regexp_extract

from tallyworks.operators.nearby import with_nearby_weight
from tallyworks.sources.outputs import LoadResult, write_reports

DEFAULT_DISTANCE_KM = 5.0

_NUMBER_PATTERN = r"(-?[0-9]++(?:\.[0-9]++)?)"
_POINT_PATTERN = rf"\APOINT \({_NUMBER_PATTERN} {_NUMBER_PATTERN}\)\z"


def with_coordinates(vehicles: DataFrame) -> DataFrame:
    """Add ``longitude``, ``latitude`` and ``located``, which flags a well-formed ``POINT (x y)`` within valid bounds."""
    longitude, latitude = (
        regexp_extract("vehicle_location", _POINT_PATTERN, group).try_cast("double")
        for group in (1, 2)
    )
    parsed = vehicles.withColumns({"longitude": longitude, "latitude": latitude})
    in_bounds = (F.abs("longitude") <= 180) & (F.abs("latitude") <= 90)
    return parsed.withColumn("located", coalesce(in_bounds, lit(False)))


def compute_catchments(
    vehicles: DataFrame, distance_km: float = DEFAULT_DISTANCE_KM
) -> DataFrame:
    """Count the ``vehicles`` at each valid location and all ``nearby_vehicles`` within ``distance_km``.

    Locations are grouped by their exact text. Duplicate rows are included in the counts.
    """
    location_counts = vehicles.groupBy("vehicle_location").agg(
        count("*").alias("weight")
    )
    locations = (
        with_coordinates(location_counts)
        .filter("located")
        .select("vehicle_location", "longitude", "latitude", "weight")
    )
    catchments = with_nearby_weight(
        locations.withColumnRenamed("vehicle_location", "name"), distance_km
    )
    return catchments.toDF(
        "vehicle_location", "longitude", "latitude", "vehicles", "nearby_vehicles"
    )


def store_catchments(
    vehicles: DataFrame, output_dir: str, distance_km: float = DEFAULT_DISTANCE_KM
) -> LoadResult:
    """Overwrite the ``catchments`` and ``unlocated`` (rows without a valid location) tables in ``output_dir``."""
    unlocated = (
        with_coordinates(vehicles).filter(~col("located")).select(vehicles.columns)
    )
    written_reports = write_reports(
        {
            "catchments": compute_catchments(vehicles, distance_km),
            "unlocated": unlocated,
        },
        output_dir,
    )
    return LoadResult(written_reports["catchments"], written_reports["unlocated"])
