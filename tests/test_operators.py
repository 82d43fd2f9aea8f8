"""Test the join, ranking and ordering operators against their native Spark equivalents."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_distinct,
    desc,
    lag,
    lit,
    rank,
    spark_partition_id,
    when,
)

from tallyworks import settings
from tallyworks.operators.copies import repeat_rows, split_duplicates
from tallyworks.operators.joins import HotKeys, Lookup, salted_join
from tallyworks.operators.leaders import (
    get_extreme_rows,
    get_extreme_rows_with_ties,
    get_max_rows_per_group,
    get_max_rows_by_join,
)
from tallyworks.operators.ordered import (
    SlicedOrder,
    with_row_number,
    with_lag,
    with_quantile_band,
    with_rank,
    with_running_totals,
)
from tests.support import assert_same_rows, get_physical_plan, create_df, collect_tuples


@pytest.fixture
def skewed_sides(spark):
    """Return join inputs with hot keys on the left, right and both sides, plus unmatched and null hot keys."""
    left_keys = (
        ["left"] * 40
        + ["right"] * 2
        + ["both"] * 20
        + ["only left"] * 30
        + [None] * 30
        + ["a", "b", ""]
    )
    right_keys = (
        ["left"] * 2
        + ["right"] * 40
        + ["both"] * 20
        + ["only right"] * 30
        + [None] * 30
        + ["b", "c", ""]
    )
    return (
        create_df(
            spark,
            [(key, i % 3) for i, key in enumerate(left_keys)],
            "key string, x int",
        ),
        create_df(
            spark, [(key, i) for i, key in enumerate(right_keys)], "key string, y int"
        ),
    )


@pytest.fixture
def scores(spark):
    rng = random.Random(3)
    values = [None, -0.0, 0.0, float("inf"), 5.0, 5.0, 5.0, *map(float, range(-20, 20))]
    rows = [
        (rng.choice(["hot", "hot", "cold", None]), rng.choice(values), i)
        for i in range(200)
    ]
    return with_quantile_band(
        create_df(spark, rows, "team string, score double, id int"), "score", "band"
    )


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_salted_join_matches_native_join(at_scale, skewed_sides, how):
    left_df, right_df = skewed_sides
    assert_same_rows(
        salted_join(left_df, right_df, ["key"], how), left_df.join(right_df, "key", how)
    )


def test_salts_hot_key_with_identical_rows(spark, at_scale):
    df = spark.range(0, 600, numPartitions=12).select(
        when(col("id") % 3 == 0, -1).otherwise(col("id"))
    )
    df = df.toDF("key")
    bucket_sizes_df = HotKeys(df, ["key"]).split(df).groupBy("key", "_piece").count()
    assert bucket_sizes_df.agg(F.max("count")).first()[0] <= 60
    assert bucket_sizes_df.filter("key >= 0 AND _piece != 0").isEmpty()


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_salts_every_hot_key_when_many_keys_are_hot(spark, at_scale, broadcast_bytes):
    spark.conf.set(settings.BROADCAST_BYTES, broadcast_bytes)
    df = spark.range(1200 * 40).withColumn("key", col("id") % 1200)
    keys_df = spark.range(1200).toDF("key")
    salt_counts_df = (
        HotKeys(df, ["key"])
        .split(df)
        .groupBy("key")
        .agg(count_distinct("_piece").alias("pieces"))
    )
    assert salt_counts_df.filter("pieces > 1").count() == 1200
    assert salted_join(df, keys_df, ["key"], "full").count() == 1200 * 40


def test_applies_separate_transforms_to_hot_and_regular_keys(at_scale, skewed_sides):
    left_df, _ = skewed_sides
    regular_fn, hot_fn = (
        lambda df, name=name: df.select("key", lit(name).alias("plan"))
        for name in ("usual", "hot")
    )
    result_df = HotKeys(left_df, ["key"]).treat_apart(left_df, regular_fn, hot_fn)
    assert_same_rows(
        result_df,
        [
            (key, "usual" if key in ("a", "b", "", "right") else "hot")
            for key, _ in collect_tuples(left_df)
        ],
    )


def test_lookup_join_is_null_safe(spark, either_scale):
    lookup = Lookup(
        create_df(spark, [("a", 1), (None, 2)], "key string, value int"), ["key"]
    )
    df = create_df(spark, [("a",)] * 20 + [(None,)] * 20 + [("b",)] * 20, "name string")
    assert_same_rows(
        lookup.attach(df, on=["name"]), [("a", 1), (None, 2), ("b", None)] * 20
    )
    assert_same_rows(lookup.known(df, on=["name"]), [("a",), (None,)] * 20)
    assert_same_rows(lookup.unknown(df, on=["name"]), [("b",)] * 20)


def test_lookup_rejects_mismatched_join_key_type(spark):
    with pytest.raises(TypeError):
        Lookup(spark.range(3), ["id"]).known(create_df(spark, [(1,)], "id int"))


def test_lookup_is_broadcast_only_when_measured_size_is_within_threshold(
    spark, at_scale
):
    spark.conf.set(settings.BROADCAST_BYTES, "50000")
    df = spark.range(100)

    def get_join_plan(text_length):
        return get_physical_plan(
            Lookup(df.withColumn("text", lit("x" * text_length)), ["id"]).attach(df)
        )

    assert "BroadcastHashJoin" in get_join_plan(10)
    assert "Broadcast" not in get_join_plan(1000)


@pytest.mark.parametrize("descending", [False, True])
def test_sliced_operators_match_native_window_functions(
    either_scale, scores, descending
):
    direction = desc if descending else asc
    score_window = Window.partitionBy("team").orderBy(direction("score"))
    order = SlicedOrder(["team"], "band", ["score"], descending)
    assert_same_rows(
        with_rank(scores, order, "rank"), scores.select("*", rank().over(score_window))
    )
    assert_same_rows(
        with_running_totals(scores, order, {"ids": col("id")}),
        scores.select(
            "*",
            F.sum("id").over(score_window),
            F.sum("id").over(Window.partitionBy("team")),
        ),
    )
    assert_same_rows(
        with_lag(
            scores,
            SlicedOrder(["team"], "band", ["score", "id"], descending),
            {"before": "id"},
        ),
        scores.select(
            "*",
            lag("id").over(score_window.orderBy(direction("score"), direction("id"))),
        ),
    )


def test_quantile_bands_split_tightly_clustered_values(spark):
    values_df = spark.range(5000).select((1000 + col("id") * 1e-6).alias("value"))
    band_sizes_df = (
        with_quantile_band(values_df, "value", "band").groupBy("band").count()
    )
    assert band_sizes_df.agg(F.max("count")).first()[0] < 5000 / 16


def test_row_numbers_are_consecutive_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered_df = with_row_number(spark.range(500), [desc("id")], "position")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_same_rows(numbered_df, [(i, 500 - i) for i in range(500)])


def test_repeated_rows_are_numbered_and_distributed_across_partitions(spark, at_scale):
    repeated_df = repeat_rows(
        create_df(spark, [(0,), (1,), (100,)], "times int"), col("times"), "copy"
    )
    assert_same_rows(
        repeated_df, [(1, 1)] + [(100, copy_number) for copy_number in range(1, 101)]
    )
    assert repeated_df.select(spark_partition_id()).distinct().count() > 4


def test_split_duplicates_preserves_all_rows(spark):
    distinct_df, duplicates_df = split_duplicates(
        create_df(spark, [("a",), (None,), (None,), (None,)], "name string")
    )
    assert_same_rows(distinct_df, [("a",), (None,)])
    assert_same_rows(duplicates_df, [(None,), (None,)])


def test_max_rows_keep_ties_and_only_join_variant_drops_null_keys(spark):
    counts_df = create_df(
        spark, [("a", 2), ("a", 2), ("a", 1), (None, 7)], "key string, n int"
    )
    assert_same_rows(
        get_max_rows_per_group(counts_df, ["key"], "n"), [("a", 2), ("a", 2), (None, 7)]
    )
    assert_same_rows(
        get_max_rows_by_join(counts_df, ["key"], "n"), [("a", 2), ("a", 2)]
    )


def test_extreme_rows_keep_ties_or_break_them_by_name(spark):
    values_df = create_df(
        spark, [("b", 1), ("a", 1), ("c", None)], "name string, n int"
    )
    expected_with_ties = [
        (label, name, 1) for label in ("high", "low") for name in "ab"
    ]
    assert_same_rows(
        get_extreme_rows_with_ties(values_df, "n", "high", "low"), expected_with_ties
    )
    assert collect_tuples(get_extreme_rows(values_df, "n", "name", "high", "low")) == [
        ("high", "a", 1),
        ("low", "a", 1),
    ]
