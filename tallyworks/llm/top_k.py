"""Exact top-k inner product search with term-at-a-time scoring.

Queries and candidates are partitioned into blocks, and each pair of blocks is processed independently, so
neither side has to fit in memory. Within a pair, the candidates are indexed as posting lists. Each query
term scatter-adds its weighted postings into a dense score array, and a partial sort selects the local top k.
Results are then merged and ranked across blocks. No pruning or approximation is used.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from tallyworks import settings
from tallyworks.llm.batches import flatten_list_array

_VECTOR_COLUMNS = ["vec_id", "terms", "weights"]
_CELL_KEY = ["query_block", "candidate_block"]
_HIT_COLUMNS = ["query_id", "query_hash", "vec_id", "score"]


def quantize_embeddings(
    embeddings: DataFrame, scale: int = 256, vector_col: str = "embedding"
) -> DataFrame:
    """Quantize embeddings with ``floor(scale * x)`` into sparse rows of ``vec_id``, ``terms`` and ``weights``.

    Zero weights are omitted. Rows with a null id, a null vector, or a null, NaN or infinite component are
    dropped. Shorter vectors are treated as zero-padded.
    """
    components = col(vector_col).cast("array<double>")
    is_finite = forall(components, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    entries = transform(
        components,
        lambda x, term: struct(term.alias("term"), floor(scale * x).alias("weight")),
    )
    nonzero_entries = F.filter(entries, lambda entry: entry["weight"] != 0).alias(
        "entries"
    )
    valid_vectors = embeddings.filter(col("vec_id").isNotNull() & is_finite).select(
        col("vec_id").cast("bigint"), nonzero_entries
    )
    return valid_vectors.select(
        "vec_id",
        col("entries.term").alias("terms"),
        col("entries.weight").alias("weights"),
    )


def find_top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_block_rows: int = 4096,
    candidate_block_rows: int = 8192,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must be sparse integer vectors without nulls, as produced by ``quantize_embeddings``.
    Candidates with the query's own id are excluded. Those that share no terms with the query score 0 and
    are still ranked, and ties are broken by the smaller id. Duplicate candidates are ranked separately,
    while queries are deduplicated. The search fails if a score could overflow int64.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    # Re-alias the columns to avoid ambiguous references when both sides come from the same table.
    queries, candidates = (
        df.select(_VECTOR_COLUMNS).toDF(*_VECTOR_COLUMNS)
        for df in (queries, candidates)
    )
    n_query_blocks = max(math.ceil(queries.count() / query_block_rows), 1)
    n_candidate_blocks = max(math.ceil(candidates.count() / candidate_block_rows), 1)
    n_partitions = settings.get_shuffle_partitions(queries.sparkSession)

    blocked_queries = queries.distinct().withColumn(
        "query_hash", xxhash64(*_VECTOR_COLUMNS)
    )
    blocked_queries = blocked_queries.withColumns(
        dict(
            zip(
                _CELL_KEY,
                [
                    pmod("query_hash", n_query_blocks),
                    _explode_block_ids(n_candidate_blocks),
                ],
            )
        )
    )
    # Salt the hash with the partition id, which spreads duplicate rows and is stable across task retries.
    candidate_block = pmod(
        xxhash64(*_VECTOR_COLUMNS, spark_partition_id()), n_candidate_blocks
    )
    blocked_candidates = candidates.withColumn(
        "candidate_block", candidate_block
    ).withColumn("query_block", _explode_block_ids(n_query_blocks))

    left, right = (
        df.repartition(n_partitions, *_CELL_KEY).groupBy(*_CELL_KEY)
        for df in (blocked_queries, blocked_candidates)
    )
    hit_schema = ", ".join(f"{name} bigint" for name in _HIT_COLUMNS)
    hits = left.cogroup(right).applyInArrow(
        lambda query_table, candidate_table: _search_cell(
            query_table, candidate_table, k
        ),
        hit_schema,
    )

    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        desc("score"), "vec_id"
    )
    ranked = hits.select(
        "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(col("rank") <= k)


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0).cast("bigint"), lit(n_blocks - 1).cast("bigint")))


def _search_cell(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    # Sort by id so that row position breaks ties and rows with a query's own id are contiguous.
    candidates = candidates.sort_by("vec_id")
    ids = candidates["vec_id"].to_numpy()
    postings = _build_inverted_index(candidates)
    max_abs_weights = {
        term: max(int(weights.max()), -int(weights.min()))
        for term, (_, weights) in postings.items()
    }
    hits = []
    for query in queries.to_pylist():
        entries = [
            (term, weight)
            for term, weight in zip(query["terms"], query["weights"])
            if term in postings
        ]
        if (
            sum(abs(weight) * max_abs_weights[term] for term, weight in entries)
            > np.iinfo(np.int64).max
        ):
            raise OverflowError(
                f"The scores of query {query['vec_id']} may not fit 64 bits"
            )
        scores = np.zeros(len(ids), dtype=np.int64)
        for term, weight in entries:
            row_indices, weights = postings[term]
            np.add.at(scores, row_indices, weight * weights)
        eligible_indices = np.flatnonzero(ids != query["vec_id"])
        top_indices = eligible_indices[_top_k_indices(scores[eligible_indices], k)]
        hits += [
            (query["vec_id"], query["query_hash"], *hit)
            for hit in zip(ids[top_indices], scores[top_indices])
        ]
    return pa.table(
        list(np.array(hits, dtype=np.int64).reshape(-1, len(_HIT_COLUMNS)).T),
        _HIT_COLUMNS,
    )


def _build_inverted_index(
    vectors: pa.Table,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each term to its posting list of row indices and weights."""
    terms, offsets = flatten_list_array(vectors["terms"].combine_chunks())
    term_order = np.argsort(terms, kind="stable")
    row_indices = np.repeat(np.arange(len(vectors)), np.diff(offsets))[term_order]
    weights = flatten_list_array(vectors["weights"].combine_chunks())[0].astype(
        np.int64
    )[term_order]
    unique_terms, starts = np.unique(terms[term_order], return_index=True)
    posting_ranges = pairwise([*starts, len(terms)])
    return {
        term: (row_indices[start:end], weights[start:end])
        for term, (start, end) in zip(unique_terms.tolist(), posting_ranges)
    }


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, unsorted. Ties at the cutoff are broken by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    kth_score = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > kth_score), np.flatnonzero(scores == kth_score)]
    )[:k]
