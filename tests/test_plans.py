"""Tests for lineage truncation and the physical plan properties required at cluster scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import count

from tallyworks import settings
from tallyworks.football import queries as football
from tallyworks.operators.graph import Network
from tallyworks.plans.lineage import (
    cached,
    checkpoint,
    materialize,
    materialize_if_needed,
    get_shared_dir,
)
from tallyworks.plans.sizing import is_small_input
from tallyworks.retail import queries as retail
from tallyworks.retail import recommendations
from tallyworks.sources.schemas import MATCH_RESULTS
from tallyworks.staff import queries as staff
from tallyworks.text import queries as text
from tallyworks.vehicles import queries as vehicles
from tests.support import get_physical_plan


def get_final_plan(df) -> str:
    """Execute the query and return the final AQE plan tree, without the initial plan or operator details."""
    df.collect()
    return re.split(r"== Initial Plan ==|\n\n", get_physical_plan(df))[0]


def test_intermediate_results_are_written_to_shared_dir(spark):
    shared_dir = get_shared_dir(spark).removeprefix("file:")
    assert all(shared_dir in file for file in materialize(spark.range(3)).inputFiles())
    assert checkpoint(spark.range(3)).count() == 3
    assert shared_dir in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_only_large_inputs_are_materialized(spark):
    small_df = spark.range(10)
    large_df = spark.range(5_000_000).agg(count("*").alias("rows"))
    assert is_small_input(small_df) and materialize_if_needed(small_df) is small_df
    assert not is_small_input(large_df) and materialize_if_needed(large_df).inputFiles()


def test_temporary_defaults_preserve_caller_config_and_are_unset_on_exit(spark):
    defaults = {settings.TASK_ROWS: "5", "spark.sql.shuffle.partitions": "999"}
    with settings.unless_set(spark, defaults):
        with settings.unless_set(spark, defaults):
            assert settings.get_shuffle_partitions(spark) == 8
        assert settings.get_task_rows(spark) == 5
    assert spark.conf.get(settings.TASK_ROWS, None) is None


def test_cached_unpersists_on_exception(spark):
    df = spark.range(5)
    with pytest.raises(ZeroDivisionError), cached(df):
        assert df.storageLevel.useDisk
        raise ZeroDivisionError
    assert not df.storageLevel.useDisk


@pytest.mark.parametrize(
    "query, pushed, columns",
    [
        (vehicles.cities_by_make, "EqualTo(make,BMW)", {"city", "make"}),
        (
            text.lines_containing_term,
            "StringContains(line,Java)",
            {"line_id", "file_name", "line"},
        ),
        (
            football.goal_difference_by_opponent,
            "Or(EqualTo(home_team,Serbia),EqualTo(away_team,Serbia))",
            {"home_team", "away_team", "home_score", "away_score"},
        ),
        (
            football.recent_results,
            "GreaterThanOrEqual(match_date,1980-01-01)",
            set(MATCH_RESULTS.columns),
        ),
        (
            retail.gender_spend_gap,
            "EqualTo(marital_status,0)",
            {"gender", "age", "city_category", "marital_status", "purchase"},
        ),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, odd_dir, query, pushed, columns
):
    plan = get_physical_plan(query(spark, odd_dir))
    assert pushed in plan
    assert (
        set(re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]))
        == columns
    )


@pytest.mark.parametrize(
    "query",
    [
        football.team_appearances,
        football.defeat_gaps,
        retail.customer_profiles,
        retail.top_segments_per_known_product,
        text.term_line_counts,
        text.word_count_lookup,
        vehicles.newest_and_oldest_county,
        vehicles.vehicle_column_profile,
    ],
)
def test_input_is_scanned_once(spark, odd_dir, query):
    assert get_final_plan(query(spark, odd_dir)).count("Scan parquet") == 1


@pytest.mark.parametrize(
    "query",
    [
        football.top_scorers,
        retail.top_products_by_demographic,
        retail.top_product_single_winner,
    ],
)
def test_top_n_applies_partial_limit_before_shuffle(spark, odd_dir, query):
    assert re.search(
        r"(rank|row_number)\(.*\), \d+, Partial",
        get_physical_plan(query(spark, odd_dir)),
    )


@pytest.mark.parametrize(
    "query", [staff.birth_year_peers, staff.faculty_average_salary]
)
def test_group_aggregates_avoid_window_functions(spark, odd_dir, query):
    assert "Window" not in get_physical_plan(query(spark, odd_dir))


@pytest.mark.parametrize(
    "query",
    [football.defeat_gaps, staff.salary_rank_in_sector, staff.salary_gap_to_next],
)
def test_groups_that_fit_in_one_task_shuffle_once(spark, odd_dir, query):
    assert get_final_plan(query(spark, odd_dir)).count("Exchange") == 1


def test_salary_report_does_not_materialize_employees(spark, odd_dir, either_scale):
    materialized_files = [
        file
        for file in staff.salary_report(spark, odd_dir).inputFiles()
        if "employees.parquet" not in file
    ]
    assert not any(
        "full_name" in spark.read.parquet(file).columns for file in materialized_files
    )


def test_recommend_shuffle_size_is_bounded_by_input_rows(spark, monkeypatch):
    shuffle_row_counts = []

    def materialize_spy(df):
        shuffle_row_counts.extend(
            map(
                float,
                re.findall(r"ShuffleQueryStage.*rowCount=([^)]+)", get_final_plan(df)),
            )
        )
        return materialize(df)

    monkeypatch.setattr(recommendations, "materialize", materialize_spy)
    basket_items = materialize(
        spark.range(5000)
        .selectExpr("id % 500 basket", "pmod(xxhash64(id), 200) item")
        .distinct()
    )
    assert (
        recommendations.recommend(
            basket_items, recommendations.rank_items_by_popularity(basket_items), 3
        ).count()
        == 1500
    )
    assert max(shuffle_row_counts) <= 5000


def get_operators_outside_caches(df) -> list[str]:
    """Execute the query and return the lines of its final plan, excluding subplans under InMemoryTableScan."""
    df.collect()
    lines, cache_depth = [], None
    for line in (
        df._jdf.queryExecution()
        .executedPlan()
        .finalPhysicalPlan()
        .toString()
        .splitlines()
    ):
        depth = len(line) - len(line.lstrip(" :+-"))
        if cache_depth is None or depth <= cache_depth:
            lines.append(line[depth:])
            cache_depth = depth if "InMemoryTableScan" in line else None
    return lines


@pytest.mark.parametrize("source", ["id", "if(id % 3 = 0, 0, id)"], ids=["even", "hot"])
def test_large_graph_iteration_shuffles_and_sorts_only_nodes(spark, at_scale, source):
    edges = spark.range(90).selectExpr(f"{source} AS source", "id AS target")
    nodes = spark.range(90).toDF("node")
    with Network(edges, nodes) as network:
        messages = network.send(nodes)
        plan = "\n".join(get_operators_outside_caches(messages))
        assert messages.count() == 90
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count("Sort [") == 1
