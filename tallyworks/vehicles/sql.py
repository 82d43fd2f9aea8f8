"""Reference DuckDB SQL that the tests use to verify the vehicle query results."""

from tallyworks.sources.schemas import BIGINT, TEXT, VEHICLES
from tallyworks.sources.sql import build_split_fields_query, build_unsigned_cast_expr

RAW_LINE_CITIES = (
    "SELECT line_id, string_split(line, ',')[3] AS city FROM vehicle_lines"
)

TOP_CITIES_FROM_RAW_LINES = """
SELECT string_split(line, ',')[3] AS city, count(*) AS vehicles
FROM vehicle_lines WHERE contains(line, 'BMW') GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST LIMIT 5
"""

REGISTRATIONS_OF_MAKE = "SELECT * FROM vehicles WHERE make = 'BMW'"

CITIES_BY_MAKE = (
    "SELECT city, count(*) AS vehicles FROM vehicles WHERE make = 'BMW' GROUP BY city"
)

COUNTY_MODEL_YEARS = (
    "SELECT county, avg(model_year) AS avg_model_year FROM vehicles GROUP BY county"
)

NEWEST_AND_OLDEST_COUNTY = f"""
WITH known AS ({COUNTY_MODEL_YEARS} HAVING count(model_year) > 0)
(SELECT 'newest' AS extreme, * FROM known ORDER BY avg_model_year DESC, county NULLS FIRST LIMIT 1)
UNION ALL
(SELECT 'oldest', * FROM known ORDER BY avg_model_year, county NULLS FIRST LIMIT 1)
"""

MODEL_SHARE_BY_COUNTY = """
SELECT county, count(*) AS vehicles, count(*) FILTER (model = 'MODEL 3') AS model_vehicles,
       model_vehicles / count(*) * 100 AS share_pct
FROM vehicles GROUP BY county HAVING count(*) > 10
"""

TOP_COUNTY_BY_MODEL_SHARE = f"""
SELECT county, share_pct FROM ({MODEL_SHARE_BY_COUNTY}) ORDER BY share_pct DESC, county NULLS FIRST LIMIT 1
"""

VEHICLE_AGES = "SELECT *, 2025 - model_year::BIGINT AS age FROM vehicles"

MODEL_AVERAGE_AGE = """
SELECT make, model, count(*) AS vehicles, avg(2025 - model_year) AS avg_age FROM vehicles GROUP BY ALL
"""

LEADING_MODELS_BY_COUNTY = """
WITH counts AS (
    SELECT county, make, model, sum(count(*)) OVER (PARTITION BY county)::BIGINT AS vehicles,
           count(*) AS model_vehicles
    FROM vehicles GROUP BY county, make, model)
SELECT *, model_vehicles / vehicles * 100 AS share_pct FROM counts WHERE vehicles > 10
QUALIFY model_vehicles = max(model_vehicles) OVER (PARTITION BY county)
"""

MAKE_GROWTH_BY_MODEL_YEAR = """
WITH counts AS (SELECT make, model_year, count(*) AS n FROM vehicles WHERE model_year IS NOT NULL GROUP BY ALL)
SELECT this.make, this.model_year, this.n AS vehicles,
       this.n / sum(this.n) OVER (PARTITION BY this.model_year) * 100 AS share_pct,
       coalesce(prev.n, 0) AS prev_vehicles, (this.n - prev.n) / prev.n * 100 AS growth_pct
FROM counts AS this
LEFT JOIN counts AS prev ON prev.make IS NOT DISTINCT FROM this.make AND prev.model_year = this.model_year - 1
"""

VEHICLE_COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
           count(value) AS distinct_count,
           first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
           coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
    FROM (SELECT {column}::VARCHAR AS value, count(*) AS n FROM vehicles GROUP BY 1)
    """ for column in VEHICLES.columns)

_EXPORTED_COLUMNS = ", ".join(
    (
        f"nullif({field.name}, '') AS {field.name}"
        if field.dataType == TEXT
        else field.name
    )
    for field in VEHICLES.schema
)

VEHICLES_CSV_EXPORT = f"SELECT {_EXPORTED_COLUMNS} FROM vehicles"

_TEXT_FIELDS = ", ".join(
    f"f[{position}] AS {name}" for position, name in enumerate(VEHICLES.columns, 1)
)

_TYPED_COLUMNS = ", ".join(
    (
        field.name
        if field.dataType == TEXT
        else f"{build_unsigned_cast_expr(field.name, 'BIGINT' if field.dataType == BIGINT else 'INTEGER')} AS {field.name}"
    )
    for field in VEHICLES.schema
)

_RECORD_LINES = f"({build_split_fields_query('vehicle_lines')}) WHERE NOT starts_with(line, 'VIN (1-10),')"

REGISTRATIONS_AS_TEXT = (
    f"SELECT {_TEXT_FIELDS} FROM {_RECORD_LINES} AND trim(line, ' ') <> ''"
)

VEHICLE_EXPORT_LOAD = f"""
SELECT line_id, {_TYPED_COLUMNS}
FROM (SELECT line_id, {_TEXT_FIELDS} FROM {_RECORD_LINES} AND well_quoted AND len(f) = 17)
"""

VEHICLE_REGISTRY_UPSERT = f"""
WITH winners AS (
    SELECT * FROM ({VEHICLE_EXPORT_LOAD}) WHERE dol_vehicle_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY dol_vehicle_id))
SELECT dol_vehicle_id, county, city, model_year, make, model, line_id FROM winners
UNION ALL
SELECT dol_vehicle_id, county, city, model_year, make, model, NULL
FROM vehicles ANTI JOIN winners USING (dol_vehicle_id)
"""

VEHICLE_REGISTRY_HISTORY = f"""
WITH records AS (
    SELECT dol_vehicle_id, county, city, line_id FROM ({VEHICLE_EXPORT_LOAD})
    UNION ALL
    SELECT dol_vehicle_id, county, city, NULL FROM vehicles
    QUALIFY row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY county NULLS FIRST, city NULLS FIRST) = 1),
moves AS (
    SELECT * FROM records WHERE dol_vehicle_id IS NOT NULL
    WINDOW earlier AS (PARTITION BY dol_vehicle_id ORDER BY line_id NULLS FIRST)
    QUALIFY row_number() OVER earlier = 1
        OR county IS DISTINCT FROM lag(county) OVER earlier OR city IS DISTINCT FROM lag(city) OVER earlier)
SELECT dol_vehicle_id, (row_number() OVER stays)::INTEGER AS stay_no, county, city, line_id AS from_line_id,
       lead(line_id) OVER stays AS to_line_id
FROM moves WINDOW stays AS (PARTITION BY dol_vehicle_id ORDER BY line_id NULLS FIRST)
"""

VEHICLE_CATCHMENTS = r"""
WITH counted AS (
    SELECT vehicle_location, regexp_extract_all(vehicle_location, '[-0-9.]+') AS numbers, count(*) AS vehicles
    FROM vehicles WHERE regexp_full_match(vehicle_location, 'POINT \(-?[0-9]+(\.[0-9]+)? -?[0-9]+(\.[0-9]+)?\)')
    GROUP BY vehicle_location),
places AS (
    SELECT vehicle_location, try_cast(numbers[1] AS DOUBLE) AS longitude, try_cast(numbers[2] AS DOUBLE) AS latitude,
           vehicles
    FROM counted WHERE abs(longitude) <= 180 AND abs(latitude) <= 90)
SELECT a.*, sum(b.vehicles)::BIGINT AS nearby_vehicles
FROM places a JOIN places b ON b.latitude BETWEEN a.latitude - 0.05 AND a.latitude + 0.05
WHERE pow(sin(radians(a.latitude - b.latitude) / 2), 2) + cos(radians(a.latitude)) * cos(radians(b.latitude))
      * pow(sin(radians(a.longitude - b.longitude) / 2), 2) <= pow(sin(5 / 6371 / 2), 2)
GROUP BY ALL
"""

VEHICLE_COUNTY_MOVES = f"""
SELECT stock.county AS from_county, merged.county AS to_county, count(DISTINCT dol_vehicle_id) AS vehicles
FROM vehicles AS stock JOIN ({VEHICLE_REGISTRY_UPSERT}) AS merged USING (dol_vehicle_id)
WHERE line_id IS NOT NULL AND stock.county <> merged.county GROUP BY ALL
"""

TYPED_REGISTRATIONS = f"SELECT {_TYPED_COLUMNS} FROM ({REGISTRATIONS_AS_TEXT})"

# CTE that shadows the vehicles table so a query can run on the raw lines instead.
VEHICLES_FROM_LINES = f"WITH vehicles AS ({TYPED_REGISTRATIONS})"

VEHICLE_REPORTS = f"""{VEHICLES_FROM_LINES}
SELECT 'raw_city' AS report, city AS name, NULL::VARCHAR AS detail, vehicles::DOUBLE AS figure
FROM ({TOP_CITIES_FROM_RAW_LINES})
UNION ALL SELECT 'city', city, NULL, vehicles FROM ({CITIES_BY_MAKE})
UNION ALL SELECT extreme, county, NULL, avg_model_year FROM ({NEWEST_AND_OLDEST_COUNTY})
UNION ALL SELECT 'share', county, NULL, share_pct FROM ({MODEL_SHARE_BY_COUNTY})
UNION ALL SELECT 'top_share', county, NULL, share_pct FROM ({TOP_COUNTY_BY_MODEL_SHARE})
UNION ALL SELECT 'age', make, model, avg_age FROM ({MODEL_AVERAGE_AGE})
"""
