"""Tests for source mixing: target sizes, exponentially tilted sampling rates and rounding to copy counts."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from tallyworks.llm import queries
from tallyworks.llm.mixing import assign_cyclic_weights, plan_mix
from tallyworks.llm.texts import word_count
from tests.llm.support import (
    create_documents_df,
    generate_prose,
    read_corpus_records,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, create_df, collect_tuples


def create_token_counts_df(spark, rows):
    return create_df(spark, rows, "doc_id bigint, source string, tokens bigint")


def assign_mix(docs, weights, **options):
    weights_df = create_df(
        docs.sparkSession, weights.items(), "source string, weight double"
    )
    return plan_mix(docs, col("tokens"), weights_df, **options).assign(
        docs, col("tokens")
    )


def group_by_source(df):
    groups = defaultdict(list)
    for row in df.collect():
        groups[row.source].append(row)
    return groups


def test_assigns_cyclic_weights_in_code_point_order_with_nulls_last(spark):
    docs = create_token_counts_df(
        spark, [(0, source, 1) for source in ["😀", None, "a", "Ａ", "B", "a"]]
    )
    assert dict(collect_tuples(assign_cyclic_weights(docs, (3, 1, 2)))) == {
        "B": 3,
        "a": 1,
        "Ａ": 2,
        "😀": 3,
        None: 1,
    }


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    sizes = {
        "tiny": 10,
        "small": 200,
        "large": 500,
        None: 190,
        "blank": 0,
        "unwanted": 100,
    }
    docs = create_token_counts_df(
        spark, [(n, source, size) for n, (source, size) in enumerate(sizes.items())]
    )
    mixed_df = assign_mix(
        docs, {"tiny": 9, "small": 2, "large": 3, None: 1, "blank": 5}, share=1.5
    )
    targets = dict(collect_tuples(mixed_df.select("source", "target")))
    assert targets == pytest.approx(
        {"tiny": 20, "small": 400, "large": 810, None: 270, "blank": 0, "unwanted": 0}
    )


def test_tilted_rates_meet_targets_and_rounding_is_independent_of_partitioning(
    spark, either_scale
):
    rng = random.Random(0)
    sources = ["hot"] * 900 + ["up"] * 200 + ["nearly full"] * 100
    docs = create_token_counts_df(
        spark,
        [
            (n, source, int(rng.lognormvariate(4, 1)) + 1)
            for n, source in enumerate(sources)
        ],
    )
    weights = {"hot": 1, "up": 1.3, "nearly full": 0.7}
    mixed_df = assign_mix(docs, weights, max_copies=3)
    for rows in group_by_source(mixed_df).values():
        target = rows[0].target
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            target, rel=2e-4
        )
        assert (
            abs(sum(row.copies * row.size for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) for row in rows
        )
        tilts = [math.log(row.rate) / row.size for row in rows if row.rate < 3]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
    assert Counter(
        collect_tuples(assign_mix(docs.repartition(5), weights, max_copies=3))
    ) == Counter(collect_tuples(mixed_df))


def test_report_meets_targets_computed_by_bisection(spark, sample_dir):
    sizes = Counter()
    for doc in read_corpus_records(sample_dir, "documents"):
        sizes[doc["source"]] += len(split_words(doc["text"]))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted(sizes))
    }
    low, high = 0.0, 2.0 * sizes.total()
    for _ in range(100):
        scale = (low + high) / 2
        targets = {
            source: min(scale * weights[source], 2 * sizes[source]) for source in sizes
        }
        low, high = (
            (scale, high)
            if sum(targets.values()) < 1.5 * sizes.total()
            else (low, scale)
        )
    for source, rows in group_by_source(queries.source_mix(spark, sample_dir)).items():
        assert sum(row.size for row in rows) == rows[0].source_size == sizes[source]
        assert rows[0].target == pytest.approx(targets[source], rel=1e-12)
        assert (
            abs(sum(row.taken for row in rows) - targets[source])
            <= max(row.size for row in rows) / 2
        )
        assert sum(row.taken for row in rows) == pytest.approx(
            targets[source], rel=0.05
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    nonblank_rows = [
        (1, "one two", None, "a"),
        (1, "one two", None, "a"),
        (None, generate_prose(0, 100_000), None, None),
    ]
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [*nonblank_rows, (2, None, None, "a"), (3, " ", None, "b")]
        )
    )
    sampled_df = plan_mix(
        docs, word_count("text"), assign_cyclic_weights(docs, [1]), share=2
    ).draw(docs, word_count("text"))
    assert sampled_df.columns == docs.columns
    assert_same_rows(
        sampled_df,
        with_conflicting_columns(create_documents_df(spark, nonblank_rows * 2)),
    )


def test_handles_empty_input(spark):
    docs = create_documents_df(spark, [])
    assert (
        queries.plan_standard_mix(docs).draw(docs, word_count("text")).collect() == []
    )
