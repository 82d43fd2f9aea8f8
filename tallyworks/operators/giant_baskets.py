"""Bitset encoding for baskets too large to expand into item pairs.

Each item has a bitset (``pattern``) with one bit per giant basket, stored in as many 64-bit words as needed.
Intersecting two items' bitsets gives the giant baskets they share, and items with the same bitset are compared
against the others only once.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    transform,
    try_element_at,
)

from tallyworks import settings
from tallyworks.operators.joins import Lookup
from tallyworks.operators.leaders import get_top_n_per_group
from tallyworks.operators.ordered import with_row_number
from tallyworks.plans.lineage import materialize

_WORD_BITS = 64
# Approximate number of bitset words that can be compared in the time it takes to count one item pair.
_WORDS_PER_PAIR = 32


class GiantBaskets:
    """Encodes membership of ``baskets`` as bitsets (``patterns``) to find each item's top ``limit`` partners."""

    def __init__(self, basket_items: DataFrame, baskets: DataFrame, limit: int):
        self.baskets = Lookup(
            with_row_number(baskets, ["basket"], "bit"), ["basket"], stored=True
        )
        self.words = math.ceil(self.baskets.table.count() / _WORD_BITS)
        self.patterns = Lookup(
            materialize(self._patterns_in(basket_items)), ["item"], stored=True
        )
        # Only the smallest item ids per bitset can win a tie. Keep one extra because self-pairs are excluded.
        self._places = limit + 1
        self._smallest = materialize(
            get_top_n_per_group(
                self.patterns.table, ["pattern"], ["item"], self._places
            )
        )
        self._wanted, self._offered = self._smallest.agg(
            count_if(col("place") == 1), count("*")
        ).first()

    def cheaper_than(self, num_pairs: float) -> bool:
        """Return whether comparing bitsets is cheaper than counting ``num_pairs`` pairs.

        This holds unless the baskets barely overlap.
        """
        return self._wanted * self._offered * self.words <= _WORDS_PER_PAIR * num_pairs

    def candidates(self) -> DataFrame:
        """Return all (``item``, ``partner``, ``giants``) rows that could make the top N on giant baskets alone."""
        spark = self._smallest.sparkSession
        block_keys = ["wanted_block", "offered_block"]
        candidates_per_block = math.ceil(settings.get_task_rows(spark) / 8)
        num_query_blocks = math.ceil(
            self._wanted / (16 * math.isqrt(candidates_per_block))
        )
        num_candidate_blocks = math.ceil(self._offered / candidates_per_block)
        queries = self._smallest.filter(col("place") == 1).select(
            _hash_to_block("item", num_query_blocks),
            _explode_block_ids(num_candidate_blocks),
            "pattern",
        )
        candidates = self._smallest.select(
            _explode_block_ids(num_query_blocks),
            _hash_to_block("item", num_candidate_blocks),
            "pattern",
            "item",
        )
        left, right = (
            df.toDF(*block_keys, *df.columns[2:])
            .repartition(settings.get_shuffle_partitions(spark), *block_keys)
            .groupBy(*block_keys)
            for df in (queries, candidates)
        )
        schema = "pattern array<bigint>, partner bigint, giants bigint"
        overlaps = left.cogroup(right).applyInArrow(
            _make_overlap_finder(self._places, self.words), schema
        )
        top_overlaps = get_top_n_per_group(
            overlaps, ["pattern"], [desc("giants"), "partner"], self._places
        )
        partner_lists = top_overlaps.groupBy("pattern").agg(
            collect_list(struct("partner", "giants")).alias("best")
        )
        partners = (
            Lookup(partner_lists, ["pattern"])
            .attach(self.patterns.table)
            .select("item", inline("best"))
        )
        return partners.filter(col("item") != col("partner"))

    def _patterns_in(self, basket_items: DataFrame) -> DataFrame:
        item_words = (
            self.baskets.attach(basket_items)
            .dropna(subset="bit")
            .groupBy("item", expr(f"int((bit - 1) div {_WORD_BITS})").alias("word"))
            .agg(
                expr(f"bit_or(shiftleft(1L, int((bit - 1) % {_WORD_BITS})))").alias(
                    "bits"
                )
            )
            .groupBy("item")
            .agg(map_from_entries(collect_list(struct("word", "bits"))).alias("words"))
        )
        word_indices = sequence(lit(0), lit(self.words - 1))
        bitset = transform(
            word_indices, lambda index: coalesce(try_element_at("words", index), lit(0))
        )
        return item_words.select("item", bitset.alias("pattern"))


def _hash_to_block(column: str, num_blocks: int) -> Column:
    return pmod(F.hash(column), lit(num_blocks))


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


def _make_overlap_finder(limit: int, num_words: int) -> Callable:
    # The closure is serialized with the task, so executors do not need this package installed.
    def find_overlaps(queries, candidates):
        candidates = candidates.sort_by("item")
        query_bitsets, candidate_bitsets = (
            table["pattern"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .view(np.uint64)
            .reshape(-1, num_words)
            for table in (queries, candidates)
        )
        candidates_by_word = np.ascontiguousarray(candidate_bitsets.T)
        matches = []
        for query_index, bitset in enumerate(query_bitsets):
            shared = np.bitwise_count(candidates_by_word & bitset[:, None]).sum(
                0, dtype=np.min_scalar_type(_WORD_BITS * num_words)
            )
            for _ in range(min(limit, len(shared))):
                # argmax returns the first maximum, so ties go to the smallest item id.
                best_index = shared.argmax()
                matches.append((query_index, best_index, shared[best_index]))
                shared[best_index] = 0
        query_index, best_index, giant_counts = (
            np.array(matches, dtype=np.int64).reshape(-1, 3).T
        )
        overlaps = {
            "pattern": queries["pattern"].take(query_index),
            "partner": candidates["item"].take(best_index),
            "giants": giant_counts,
        }
        return pa.table(overlaps).filter(giant_counts > 0)

    return find_overlaps
