"""Reports on vehicle registrations by location, model and age. All string comparisons are exact.

Reports with a ``weight`` argument also accept pre-aggregated rows; ``weight`` names their count column.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit

from tallyworks.functions.measures import age_in_years, mean, percentage, row_count
from tallyworks.functions.strings import get_comma_separated_field
from tallyworks.operators.leaders import get_extreme_rows, get_max_rows_per_group
from tallyworks.sources.schemas import VEHICLES

DEFAULT_MAKE = "BMW"
DEFAULT_MODEL = "MODEL 3"

# A county needs more registrations than this for its shares to be meaningful.
SMALL_COUNTY_THRESHOLD = 10


def with_raw_city(lines: DataFrame) -> DataFrame:
    """Add ``city`` by splitting each raw line on commas. A quoted comma in an earlier field shifts the result."""
    return lines.withColumn(
        "city", get_comma_separated_field(col("line"), VEHICLES.columns.index("city"))
    )


def top_cities_from_raw_lines(
    lines: DataFrame, term: str = DEFAULT_MAKE, limit: int = 5
) -> DataFrame:
    """Return the top cities by number of raw lines containing ``term`` in any field.

    This is an approximation that skips CSV parsing; use ``cities_by_make`` for exact counts.
    """
    return _count_vehicles_by_city(
        with_raw_city(lines.filter(col("line").contains(term)))
    ).limit(limit)


def registrations_of_make(vehicles: DataFrame, make: str = DEFAULT_MAKE) -> DataFrame:
    """Return the registrations that exactly match ``make``."""
    return vehicles.filter(col("make") == make)


def cities_by_make(
    vehicles: DataFrame, make: str = DEFAULT_MAKE, weight: str | None = None
) -> DataFrame:
    """Count registrations of ``make`` per city, sorted by descending count."""
    return _count_vehicles_by_city(registrations_of_make(vehicles, make), weight)


def county_model_years(vehicles: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute the mean model year per county, ignoring null years."""
    return vehicles.groupBy("county").agg(
        mean("model_year", weight).alias("avg_model_year")
    )


def newest_and_oldest_county(
    vehicles: DataFrame, weight: str | None = None
) -> DataFrame:
    """Return one county with the highest mean model year (``newest``) and one with the lowest (``oldest``)."""
    return get_extreme_rows(
        county_model_years(vehicles, weight),
        "avg_model_year",
        "county",
        "newest",
        "oldest",
    )


def county_shares(
    vehicles: DataFrame,
    model: str = DEFAULT_MODEL,
    more_than: int = SMALL_COUNTY_THRESHOLD,
    weight: str | None = None,
) -> DataFrame:
    """Compute a model's share in each county with over ``more_than`` vehicles. Unsorted to support streaming."""
    return (
        vehicles.groupBy("county")
        .agg(
            row_count(weight).alias("vehicles"),
            row_count(weight, col("model") == model).alias("model_vehicles"),
        )
        .filter(col("vehicles") > more_than)
        .withColumn("share_pct", percentage(col("model_vehicles"), col("vehicles")))
    )


def model_share_by_county(
    vehicles: DataFrame,
    model: str = DEFAULT_MODEL,
    more_than: int = SMALL_COUNTY_THRESHOLD,
    weight: str | None = None,
) -> DataFrame:
    """Compute a model's share in each county with over ``more_than`` vehicles, sorted by descending share."""
    return county_shares(vehicles, model, more_than, weight).orderBy(
        desc("share_pct"), "county"
    )


def top_county_by_model_share(
    vehicles: DataFrame,
    model: str = DEFAULT_MODEL,
    more_than: int = SMALL_COUNTY_THRESHOLD,
    weight: str | None = None,
) -> DataFrame:
    """Return the single county where a model has its highest share."""
    return (
        model_share_by_county(vehicles, model, more_than, weight)
        .limit(1)
        .select("county", "share_pct")
    )


def with_age(vehicles: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Add each vehicle's ``age`` in years, which is negative for future model years."""
    return vehicles.withColumn("age", age_in_years(col("model_year"), as_of_year))


def model_average_age(
    vehicles: DataFrame, as_of_year: int | None = None, weight: str | None = None
) -> DataFrame:
    """Compute the vehicle count and mean age per make and model, sorted by ascending age.

    ``as_of_year`` defaults to the current year. Vehicles with a null model year are counted but
    excluded from the mean.
    """
    return (
        with_age(vehicles, as_of_year)
        .groupBy("make", "model")
        .agg(row_count(weight).alias("vehicles"), mean("age", weight).alias("avg_age"))
        .orderBy("avg_age", "make", "model")
    )


def leading_models_by_county(
    vehicles: DataFrame, more_than: int = SMALL_COUNTY_THRESHOLD
) -> DataFrame:
    """Return the most registered make and model per county with its share, including ties.

    Only counties with over ``more_than`` vehicles are included.
    """
    # Aggregating first limits each window partition to one row per model, regardless of county size.
    counts_df = (
        vehicles.groupBy("county", "make", "model")
        .agg(count("*").alias("model_vehicles"))
        .withColumn(
            "vehicles", F.sum("model_vehicles").over(Window.partitionBy("county"))
        )
        .filter(col("vehicles") > more_than)
    )
    share = percentage(col("model_vehicles"), col("vehicles"))
    return get_max_rows_per_group(counts_df, ["county"], "model_vehicles").select(
        "county",
        "make",
        "model",
        "vehicles",
        "model_vehicles",
        share.alias("share_pct"),
    )


def make_growth_by_model_year(vehicles: DataFrame) -> DataFrame:
    """Compute the registration count, market share and year-over-year growth per make and model year."""
    counts_df = (
        vehicles.filter(col("model_year").isNotNull())
        .groupBy("make", "model_year")
        .agg(count("*").alias("vehicles"))
    )
    prev_year_window = (
        Window.partitionBy("make")
        .orderBy(col("model_year").cast("bigint"))
        .rangeBetween(-1, -1)
    )
    year_total = F.sum("vehicles").over(Window.partitionBy("model_year"))
    return (
        counts_df.withColumn("share_pct", percentage(col("vehicles"), year_total))
        .withColumn(
            "prev_vehicles", coalesce(F.sum("vehicles").over(prev_year_window), lit(0))
        )
        .withColumn(
            "growth_pct",
            percentage(col("vehicles") - col("prev_vehicles"), col("prev_vehicles")),
        )
    )


def _count_vehicles_by_city(
    vehicles: DataFrame, weight: str | None = None
) -> DataFrame:
    return (
        vehicles.groupBy("city")
        .agg(row_count(weight).alias("vehicles"))
        .orderBy(desc("vehicles"), "city")
    )
