"""Tests for exact top-k inner product search against a brute-force reference."""

import math
import random

import pytest

from tallyworks.llm import queries, sql
from tallyworks.llm.top_k import quantize_embeddings, find_top_inner_products
from tests.llm.support import assert_matches_corpus_sql, with_conflicting_columns
from tests.support import assert_same_rows, create_df


def create_quantized_vectors_df(spark, rows):
    return quantize_embeddings(
        with_conflicting_columns(
            create_df(spark, rows, "vec_id bigint, embedding array<double>")
        )
    )


def test_nearest_embeddings_matches_sql(spark, sample_dir):
    assert_matches_corpus_sql(
        queries.nearest_embeddings(spark, sample_dir),
        sample_dir,
        sql.NEAREST_EMBEDDINGS,
    )


@pytest.mark.parametrize("block_rows", [3, 1000])
def test_sparse_vectors_with_ties_match_brute_force_for_any_block_size(
    spark, block_rows
):
    rng = random.Random(1)
    weights = {
        vec_id: rng.choices([0, 0, 0, 1, -1, 2], k=rng.randint(0, 6))
        for vec_id in range(-10, 40)
    }
    vectors_df = create_quantized_vectors_df(
        spark,
        [(vec_id, [weight / 256 for weight in row]) for vec_id, row in weights.items()],
    )
    expected = []
    for query_id in range(-10, 40, 5):
        scores = {
            vec_id: sum(a * b for a, b in zip(weights[query_id], row))
            for vec_id, row in weights.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:4]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    assert_same_rows(
        find_top_inner_products(
            vectors_df.filter("vec_id % 5 = 0"), vectors_df, 4, block_rows, block_rows
        ),
        expected,
    )


def test_handles_invalid_and_duplicate_rows(spark):
    invalid_rows = [
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan, 1.0]),
        (8, [-math.inf, 1.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = create_quantized_vectors_df(
        spark,
        [(0, [1.0, 0.0])] * 2
        + [(1, [-0.001, 1.0])] * 2
        + [(2, [0.001, 9.0])]
        + invalid_rows,
    )
    hits_df = find_top_inner_products(
        vectors_df.filter("vec_id IN (0, 5, 7)"), vectors_df, 5
    )
    assert_same_rows(hits_df, [(0, 1, 2, 0), (0, 2, 1, -256), (0, 3, 1, -256)])


def test_large_scores_are_exact_and_potential_overflow_raises(spark):
    weight = 2**31 + 1
    vectors_df = create_quantized_vectors_df(
        spark, [(vec_id, [weight / 256]) for vec_id in (0, 1)]
    )
    assert find_top_inner_products(vectors_df, vectors_df, 1).first().score == weight**2
    vectors_df = create_quantized_vectors_df(
        spark, [(vec_id, [weight / 256] * 2) for vec_id in (0, 1)]
    )
    with pytest.raises(Exception, match="may not fit 64 bits"):
        find_top_inner_products(vectors_df, vectors_df, 1).collect()


def test_empty_input_or_self_match_returns_no_hits(spark):
    single_row_df = create_quantized_vectors_df(spark, [(0, [1.0] * 100_000)])
    empty_df = create_quantized_vectors_df(spark, [])
    for queries_df, candidates_df in [
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ]:
        assert find_top_inner_products(queries_df, candidates_df, 5).collect() == []
