"""Tests for vehicle catchments and location history."""

import random

import pytest

from tallyworks.operators.nearby import with_nearby_weight
from tallyworks.sources.filesystem import Folder
from tallyworks.sources.schemas import VEHICLE_LINES, VEHICLES
from tallyworks.sources.tables import read_table
from tallyworks.vehicles import catchment, history, sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    csv_line,
    create_table_df,
    number_lines,
    create_df,
    write_table,
)


def create_locations_df(spark, locations):
    return create_table_df(
        spark, VEHICLES, [{"vehicle_location": location} for location in locations]
    )


def create_vehicle_lines_df(spark, *records):
    rows = (
        dict(zip(["dol_vehicle_id", "county", "city"], record)) for record in records
    )
    return create_table_df(
        spark,
        VEHICLE_LINES,
        number_lines(csv_line(map(row.get, VEHICLES.columns)) for row in rows),
    )


def test_catchment_radius_crosses_pole_and_antimeridian(spark):
    """A great-circle distance of 5 km corresponds to 0.044966 degrees."""
    nearby_counts = {
        "POINT (0 0)": 3,
        "POINT (0.0 -0)": 3,
        "POINT (0.04496 0)": 3,
        "POINT (0 -0.04497)": 1,
        "POINT (179.99 10)": 2,
        "POINT (-180 10)": 2,
        "POINT (20 89.98)": 2,
        "POINT (-160 89.98)": 2,
    }
    actual_df = catchment.compute_catchments(
        create_locations_df(spark, [*nearby_counts] * 2)
    ).drop("longitude", "latitude")
    assert_same_rows(
        actual_df,
        [(location, 2, 2 * count) for location, count in nearby_counts.items()],
    )


def test_invalid_locations_are_quarantined_and_rerun_overwrites_output(spark, tmp_path):
    invalid_locations = [
        None,
        "POINT EMPTY",
        "point (1 2)",
        "POINT (1 2)\n",
        "POINT (1. 2)",
        "POINT (181 2)",
        "POINT (1 -90.1)",
    ]
    catchment.store_catchments(
        create_locations_df(spark, ["POINT (5 5)"]), str(tmp_path)
    )
    result = catchment.store_catchments(
        create_locations_df(spark, [*invalid_locations, "POINT (-1.5 2)"]),
        str(tmp_path),
    )
    assert_same_rows(result.table, [("POINT (-1.5 2)", -1.5, 2.0, 1, 1)])
    assert_same_rows(result.quarantine, create_locations_df(spark, invalid_locations))


@pytest.mark.parametrize("tile_points", [3, 64])
def test_dense_cluster_counts_match_brute_force(spark, tmp_path, tile_points):
    rng = random.Random(0)
    points = {
        (round(rng.gauss(20, stddev), 6), round(rng.gauss(45, stddev), 6))
        for stddev in [0.0001, 0.03] * 300
    }
    location_rows = [(f"POINT ({x} {y})", x, y, 1) for x, y in points]
    write_table(
        tmp_path, VEHICLES, [{"vehicle_location": row[0]} for row in location_rows]
    )
    locations_df = create_df(
        spark,
        location_rows,
        "name string, longitude double, latitude double, weight bigint",
    )
    nearby_df = with_nearby_weight(locations_df, 5, tile_points)
    actual_df = nearby_df.toDF(
        "vehicle_location", "longitude", "latitude", "vehicles", "nearby_vehicles"
    )
    assert_matches_sql(actual_df, tmp_path, sql.VEHICLE_CATCHMENTS)


def test_return_to_previous_location_adds_version_and_comparison_is_null_safe(
    spark, tmp_path
):
    initial_rows = [
        {"dol_vehicle_id": 1, "county": "Hill", "city": city} for city in ("Ash", None)
    ] + [{"county": "Hill"}]
    lines_df = create_vehicle_lines_df(
        spark,
        (1, "Hill"),
        (1, "Vale"),
        (2,),
        (1, "Vale"),
        (None, "Vale"),
        (1, "Hill"),
        (2,),
    )
    history_table = history.open_or_create_history(
        create_table_df(spark, VEHICLES, initial_rows), str(tmp_path / "history")
    )
    result = history.extend_history(
        history_table, lines_df, str(tmp_path / "quarantine")
    )
    assert_same_rows(
        result.table.drop("city"),
        [
            (1, 1, "Hill", None, 2),
            (1, 2, "Vale", 2, 6),
            (1, 3, "Hill", 6, None),
            (2, 1, None, 3, None),
        ],
    )
    assert_same_rows(result.quarantine.select("line_id", "status"), [(5, "no_key")])


def test_incremental_history_load_is_idempotent_and_recovers_from_failure(
    spark, odd_dir, tmp_path, stop_once
):
    lines_df = read_table(spark, odd_dir, VEHICLE_LINES)

    def load_history(condition):
        history_table = history.open_or_create_history(
            read_table(spark, odd_dir, VEHICLES), str(tmp_path / "history"), parts=3
        )
        return history.extend_history(
            history_table, lines_df.filter(condition), str(tmp_path / "quarantine")
        ).table

    load_history("line_id < 200")
    with stop_once(Folder, "publish_text"):
        load_history("line_id > 100")
    assert_matches_sql(load_history("true"), odd_dir, sql.VEHICLE_REGISTRY_HISTORY)
