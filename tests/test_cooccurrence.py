"""Test top-k item co-occurrences against a brute-force count of all pairs in each basket."""

import random
import tracemalloc
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql.functions import col, lit

from tallyworks.operators.cooccurrence import get_top_cooccurrences
from tallyworks.operators.giant_baskets import GiantBaskets
from tests.support import assert_same_rows, create_df, collect_tuples


def reference_cooccurrences(baskets, limit):
    pair_counts = defaultdict(Counter)
    for items in baskets:
        for item, partner in permutations(items, 2):
            pair_counts[item][partner] += 1
    return [
        (item, partner, counts[partner], rank)
        for item, counts in pair_counts.items()
        for rank, partner in enumerate(
            sorted(counts, key=lambda other: (-counts[other], other))[:limit], 1
        )
    ]


@pytest.mark.parametrize("giants", [0, 3, 13, 70])
def test_cooccurrences_are_exact_with_hot_items_and_giant_baskets(
    spark, at_scale, giants
):
    rng = random.Random(giants)
    baskets = [{0, *rng.sample(range(60), rng.randrange(5))} for _ in range(70)] + [
        {500}
    ]
    baskets += [
        set(rng.sample(range(120), rng.randrange(20, 70))) for _ in range(giants)
    ]
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    baskets_df = create_df(spark, rows, "basket bigint, item bigint")
    assert_same_rows(
        get_top_cooccurrences(baskets_df, 4), reference_cooccurrences(baskets, 4)
    )


def test_avoids_pair_explosion_for_basket_containing_all_items(spark):
    """Enumerating this basket's 10^10 pairs would take too long for the test to finish."""
    all_items_df = spark.range(100_000).select(
        lit(0).cast("bigint").alias("basket"), col("id").alias("item")
    )
    cooccurrences_df = get_top_cooccurrences(
        all_items_df.union(create_df(spark, [(1, 7), (1, 900)], "b bigint, i bigint")),
        2,
    )
    result_df = cooccurrences_df.filter(col("item").isin(0, 7)).orderBy("item", "place")
    assert collect_tuples(result_df) == [
        (0, 1, 1, 1),
        (0, 2, 1, 2),
        (7, 900, 2, 1),
        (7, 0, 1, 2),
    ]


def test_avoids_pair_explosion_for_many_giant_baskets(spark):
    """Basket b contains 20,000 consecutive items starting at 100 * b, for 2 * 10^10 pairs in total."""
    baskets_df = spark.range(50 * 20_000).selectExpr(
        "id % 50 AS basket", "id % 50 * 100 + id div 50 AS item"
    )
    result_df = (
        get_top_cooccurrences(baskets_df, 1)
        .filter(col("item").isin(0, 250, 10_000))
        .orderBy("item")
    )
    assert collect_tuples(result_df) == [
        (0, 1, 1, 1),
        (250, 200, 3, 1),
        (10_000, 4900, 50, 1),
    ]


def test_pairwise_fallback_for_giant_baskets_matches_reference(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(GiantBaskets, "cheaper_than", lambda *_: False)
    baskets = [range(30), range(20, 50), [1, 49]]
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    assert_same_rows(
        get_top_cooccurrences(create_df(spark, rows, "basket bigint, item bigint"), 4),
        reference_cooccurrences(baskets, 4),
    )


@pytest.mark.parametrize(
    "codes", [(0, 1, 255), (0, 255, 256), (7, 2**24, 2**63 - 1), (-(2**63), -1, 5)]
)
def test_supports_item_ids_across_full_bigint_range(spark, codes):
    baskets = [codes, codes[1:]]
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    assert_same_rows(
        get_top_cooccurrences(create_df(spark, rows, "basket bigint, item bigint"), 2),
        reference_cooccurrences(baskets, 2),
    )


def test_peak_memory_is_bounded_for_hot_items(spark, tmp_path, monkeypatch):
    """Each of the 20 items has two million co-occurrences, which would take 16 MB as a single array."""

    def record_peak_memory():
        (tmp_path / str(tracemalloc.get_traced_memory()[1])).touch()
        tracemalloc.stop()

    def traced_apply_in_arrow(grouped, func, schema):
        def wrapper(key, rows):
            tracemalloc.start()
            result = func(key, rows)
            record_peak_memory()
            return result

        return original_apply(grouped, wrapper, schema)

    def traced_map_in_arrow(df, func, schema):
        def wrapper(batches):
            tracemalloc.start()
            yield from func(batches)
            record_peak_memory()

        return original_map(df, wrapper, schema)

    baskets_df = spark.range(20 * 100_000).selectExpr(
        "id div 20 AS basket", "id % 20 AS item"
    )
    original_apply = type(baskets_df.groupBy()).applyInArrow
    original_map = type(baskets_df).mapInArrow
    monkeypatch.setattr(
        type(baskets_df.groupBy()), "applyInArrow", traced_apply_in_arrow
    )
    monkeypatch.setattr(type(baskets_df), "mapInArrow", traced_map_in_arrow)
    assert_same_rows(
        get_top_cooccurrences(baskets_df, 1),
        [(item, int(item == 0), 100_000, 1) for item in range(20)],
    )
    assert max(int(peak_file.name) for peak_file in tmp_path.iterdir()) < 50_000_000
