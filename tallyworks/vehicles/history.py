"""SCD Type 2 history of each vehicle's registered location, updated incrementally from exports.

A stay is a run of consecutive records for a vehicle in the same county and city. It is valid from
``from_line_id`` (null for the initial snapshot) until ``to_line_id``, the line that opens the next stay.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from tallyworks import settings
from tallyworks.operators.joins import Lookup
from tallyworks.operators.merge import UpsertTable
from tallyworks.operators.ordered import SlicedOrder, with_lag, with_running_totals
from tallyworks.plans.lineage import cached, materialize
from tallyworks.sources.csv_lines import parse_records
from tallyworks.sources.outputs import LoadResult, append_missing
from tallyworks.sources.schemas import VEHICLES
from tallyworks.sources.snapshots import build_hash_partition_expr
from tallyworks.vehicles.exports import HEADER_PREFIX, split_valid_and_quarantined

VEHICLE_ID_COLUMN = "dol_vehicle_id"
STAY_KEY = [VEHICLE_ID_COLUMN, "stay_no"]

_LINE_ORDER = SlicedOrder(
    keys=[VEHICLE_ID_COLUMN], slice_column="stretch", columns=["line_id"]
)


def open_or_create_history(
    vehicles: DataFrame, path: str, parts: int = 16
) -> UpsertTable:
    """Open the history at ``path``, or create it with one stay per vehicle ID in the county and city that sort first."""
    locations = (
        vehicles.dropna(subset=VEHICLE_ID_COLUMN)
        .groupBy(VEHICLE_ID_COLUMN)
        .agg(F.min(struct("county", "city")).alias("place"))
    )
    null_bounds = [
        lit(None).cast("bigint").alias(name) for name in ("from_line_id", "to_line_id")
    ]
    initial_stays = locations.select(
        VEHICLE_ID_COLUMN, lit(1).alias("stay_no"), "place.*", *null_bounds
    )
    return UpsertTable(
        initial_stays,
        path,
        STAY_KEY,
        build_hash_partition_expr([VEHICLE_ID_COLUMN], parts),
    )


def extend_history(
    history: UpsertTable, lines: DataFrame, quarantine_path: str
) -> LoadResult:
    """Close and open stays based on an export's valid lines, and quarantine the rest.

    Exports must arrive in order. Lines preceding a vehicle's open stay are treated as already applied, so
    reruns and restarts are idempotent. Only newly closed or opened stays are written.
    """
    with cached(parse_records(lines, VEHICLES, HEADER_PREFIX)) as parsed:
        valid, rejected = split_valid_and_quarantined(
            parsed, col(VEHICLE_ID_COLUMN).isNotNull()
        )
        quarantine = append_missing(rejected, quarantine_path, "line_id")
        records = materialize(
            valid.select(
                VEHICLE_ID_COLUMN, "line_id", struct("county", "city").alias("place")
            )
        )

    exported_ids = Lookup(
        records.select(VEHICLE_ID_COLUMN).distinct(), [VEHICLE_ID_COLUMN]
    )
    open_stays = materialize(
        exported_ids.known(history.read().filter(col("to_line_id").isNull()))
    )
    open_stays = open_stays.drop("to_line_id", "line_id")
    new_stays = materialize(_detect_new_stays(records, open_stays))

    stay_ends = new_stays.select(
        VEHICLE_ID_COLUMN,
        (col("stay_no") - 1).alias("stay_no"),
        col("from_line_id").alias("to_line_id"),
    )
    changed_stays = open_stays.join(stay_ends, STAY_KEY).unionByName(
        new_stays.join(stay_ends, STAY_KEY, "left")
    )
    history.merge(
        changed_stays.withColumn("line_id", coalesce("to_line_id", "from_line_id"))
    )
    return LoadResult(history.read().drop("line_id"), quarantine)


def _detect_new_stays(records: DataFrame, open_stays: DataFrame) -> DataFrame:
    """Return a new stay for each record whose location differs from the vehicle's previous location.

    Records are sorted within ``line_id`` ranges to limit skew from hot vehicle IDs.
    """
    current_locations = open_stays.select(
        *STAY_KEY, "from_line_id", struct("county", "city").alias("current")
    )
    new_records = (
        Lookup(current_locations, [VEHICLE_ID_COLUMN], stored=True)
        .attach(records)
        .filter(col("from_line_id").isNull() | (col("line_id") > col("from_line_id")))
        .withColumn(
            "stretch",
            expr(f"line_id div {settings.get_task_rows(records.sparkSession)}"),
        )
    )
    lagged = with_lag(new_records, _LINE_ORDER, {"before": "place"})
    moves = materialize(
        lagged.filter(~col("place").eqNullSafe(coalesce("before", "current")))
    )
    numbered_moves = with_running_totals(moves, _LINE_ORDER, {"moves": lit(1)})
    stay_no = (
        (coalesce("stay_no", lit(0)) + col("moves_so_far")).cast("int").alias("stay_no")
    )
    return numbered_moves.select(
        VEHICLE_ID_COLUMN, stay_no, "place.*", col("line_id").alias("from_line_id")
    )
