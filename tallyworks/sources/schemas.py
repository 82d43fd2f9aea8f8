"""Table definitions: column names, data types and CSV headers."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()


@dataclass(frozen=True)
class Table:
    """A table's name, its schema and the CSV header of each column, in file order."""

    name: str
    schema: StructType
    headings: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        """The column names, in file order."""
        return self.schema.fieldNames()

    @property
    def text_schema(self) -> StructType:
        """The schema with every column as a string, as read from a raw file before casting."""
        return StructType([StructField(column, TEXT) for column in self.columns])


def _define_table(
    name: str, *columns: tuple[str, DataType, str], nullable: bool = True
) -> Table:
    schema = StructType(
        [StructField(column, data_type, nullable) for column, data_type, _ in columns]
    )
    return Table(name, schema, tuple(header for _, _, header in columns))


def _define_non_nullable_table(name: str, **columns: DataType) -> Table:
    """Define a table with non-nullable columns whose CSV headers match the column names."""
    return _define_table(
        name,
        *((column, data_type, column) for column, data_type in columns.items()),
        nullable=False
    )


MATCH_RESULTS = _define_table(
    "match_results",
    ("match_date", TEXT, "date"),
    ("home_team", TEXT, "home_team"),
    ("away_team", TEXT, "away_team"),
    ("home_score", INT, "home_score"),
    ("away_score", INT, "away_score"),
    ("tournament", TEXT, "tournament"),
    ("country", TEXT, "country"),
)

GOALSCORERS = _define_table(
    "goalscorers",
    ("match_date", TEXT, "date"),
    ("home_team", TEXT, "home_team"),
    ("away_team", TEXT, "away_team"),
    ("team", TEXT, "team"),
    ("scorer", TEXT, "scorer"),
    ("own_goal", TEXT, "own_goal"),
)

VEHICLES = _define_table(
    "vehicles",
    ("vin_prefix", TEXT, "VIN (1-10)"),
    ("county", TEXT, "County"),
    ("city", TEXT, "City"),
    ("state_code", TEXT, "State"),
    ("postal_code", INT, "Postal Code"),
    ("model_year", INT, "Model Year"),
    ("make", TEXT, "Make"),
    ("model", TEXT, "Model"),
    ("electric_vehicle_type", TEXT, "Electric Vehicle Type"),
    ("cafv_eligibility", TEXT, "Clean Alternative Fuel Vehicle (CAFV) Eligibility"),
    ("electric_range", INT, "Electric Range"),
    ("base_msrp", INT, "Base MSRP"),
    ("legislative_district", INT, "Legislative District"),
    ("dol_vehicle_id", BIGINT, "DOL Vehicle ID"),
    ("vehicle_location", TEXT, "Vehicle Location"),
    ("electric_utility", TEXT, "Electric Utility"),
    ("census_tract", BIGINT, "2020 Census Tract"),
)

PURCHASES = _define_table(
    "purchases",
    ("user_id", BIGINT, "User_ID"),
    ("product_id", TEXT, "Product_ID"),
    ("gender", TEXT, "Gender"),
    ("age", TEXT, "Age"),
    ("occupation", INT, "Occupation"),
    ("city_category", TEXT, "City_Category"),
    ("stay_in_current_city_years", TEXT, "Stay_In_Current_City_Years"),
    ("marital_status", INT, "Marital_Status"),
    ("product_category", INT, "Product_Category"),
    ("purchase", INT, "Purchase"),
)

# Raw files, one row per line. ``line_id`` is unique and increases in file order.
RESULT_LINES = _define_non_nullable_table(
    "result_lines", line_id=BIGINT, file_name=TEXT, line=TEXT
)
VEHICLE_LINES = _define_non_nullable_table(
    "vehicle_lines", line_id=BIGINT, file_name=TEXT, line=TEXT
)
NOTE_LINES = _define_non_nullable_table(
    "note_lines", line_id=BIGINT, file_name=TEXT, line=TEXT
)

EMPLOYEES = _define_non_nullable_table(
    "employees",
    full_name=TEXT,
    birth_year=INT,
    faculty=TEXT,
    sector=TEXT,
    salary=DOUBLE,
)
STUDENTS = _define_non_nullable_table(
    "students", full_name=TEXT, student_id=TEXT, programme=TEXT, study_year=INT
)
ELECTIVES = _define_non_nullable_table(
    "electives", course_id=BIGINT, course_name=TEXT, student_id=TEXT
)

TABLES = (
    MATCH_RESULTS,
    GOALSCORERS,
    VEHICLES,
    PURCHASES,
    RESULT_LINES,
    VEHICLE_LINES,
    NOTE_LINES,
    EMPLOYEES,
    STUDENTS,
    ELECTIVES,
)
