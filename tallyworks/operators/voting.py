"""Top-N new items per basket, scored by item-to-item votes without shuffling a row per vote.

Baskets are partitioned into blocks of bounded size. Each block receives an item's vote list once, regardless
of how many of its baskets contain the item, and emits only the top items per basket. Baskets too large for
one task fall back to a join and aggregation.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tallyworks import settings
from tallyworks.functions.packing import (
    pack_numbers,
    compute_packed_width,
    make_unpacker,
)
from tallyworks.operators.joins import HotKeys, salted_join
from tallyworks.operators.leaders import get_top_n_per_group
from tallyworks.plans.sizing import compute_num_partitions
from tallyworks.plans.unions import union_all

# Approximate number of votes per item. The batch size is divided by this to allow for the fan-out.
_VOTES_PER_ITEM = 10
# Approximate memory footprint of a basket item with its vote list and results, measured in narrow rows.
_ROWS_PER_ITEM = 4


def get_top_voted_items(
    basket_items: DataFrame, votes: DataFrame, limit: int
) -> DataFrame:
    """Return the ``limit`` most voted items not already in each ``basket``, as ``place`` (rank) and ``item``.

    Ties go to the smaller item. ``basket_items`` holds distinct, non-null pairs of ``basket`` and bigint ``item``.
    ``votes`` holds the integer ``votes`` from an ``item`` to a ``partner``, with only a few partners per item.
    Both inputs are read several times, so they should be scans.
    """
    spark = basket_items.sparkSession
    num_blocks = compute_num_partitions(spark, _ROWS_PER_ITEM * basket_items.count())
    widths = {name: compute_packed_width(votes, name) for name in ("partner", "votes")}
    packed_votes = (
        votes.repartition(num_blocks, "item")
        .groupBy("item")
        .agg(sort_array(collect_list(struct("votes", "partner"))).alias("ballot"))
        .select(
            "item",
            *(
                pack_numbers(col("ballot")[name], width).alias(name)
                for name, width in widths.items()
            ),
        )
    )
    count_votes = _make_vote_counter(
        limit,
        *widths.values(),
        run_rows=max(settings.get_task_rows(spark) // _VOTES_PER_ITEM, 1),
    )

    def rank_in_blocks(df: DataFrame) -> DataFrame:
        blocked_df = df.select(
            pmod(xxhash64("basket"), lit(num_blocks)).cast("int").alias("block"),
            "basket",
            "item",
        )
        block_items = (
            blocked_df.select("block", "item")
            .repartition(num_blocks, "item")
            .distinct()
        )
        left, right = (
            side.toDF(*side.columns)
            .repartitionById(num_blocks, "block")
            .groupBy("block")
            for side in (
                blocked_df,
                block_items.join(packed_votes.hint("merge"), "item"),
            )
        )
        output_schema = f"basket {dict(df.dtypes)['basket']}, place int, item bigint"
        return left.cogroup(right).applyInArrow(count_votes, output_schema)

    def rank_by_join(df: DataFrame) -> DataFrame:
        basket_votes = salted_join(df, votes, ["item"]).select(
            "basket", col("partner").alias("item"), "votes"
        )
        candidates = (
            union_all([basket_votes, df.withColumn("owned", lit(1))])
            .groupBy("basket", "item")
            .agg(*(F.sum(name).alias(name) for name in ("votes", "owned")))
            .filter(col("owned").isNull())
        )
        return get_top_n_per_group(
            candidates, ["basket"], [desc("votes"), "item"], limit
        ).select("basket", "place", "item")

    return HotKeys(basket_items, ["basket"]).treat_apart(
        basket_items, rank_in_blocks, rank_by_join
    )


def _make_vote_counter(
    limit: int, partner_width: int, vote_width: int, run_rows: int
) -> Callable:
    unpack_partners = make_unpacker(partner_width)
    unpack_votes = make_unpacker(vote_width)

    # Closures are serialized with the task, so executors do not need this package installed.
    def rank_batch(basket_codes, owned_items, packed_votes):
        partners, lengths = unpack_partners(packed_votes["partner"].combine_chunks())
        votes, _ = unpack_votes(packed_votes["votes"].combine_chunks())
        items, item_index = np.unique(
            np.concatenate([owned_items, partners]), return_inverse=True
        )
        pair_keys = (
            np.concatenate([basket_codes, np.repeat(basket_codes, lengths)])
            * len(items)
            + item_index
        )
        pair_keys, pair_index = np.unique(pair_keys, return_inverse=True)
        totals = np.zeros_like(pair_keys)
        np.add.at(totals, pair_index[len(owned_items) :], votes)
        pair_keys, totals = (
            np.delete(values, pair_index[: len(owned_items)])
            for values in (pair_keys, totals)
        )
        pair_baskets, pair_items = np.divmod(pair_keys, len(items))
        ranks = np.arange(1, len(pair_baskets) + 1) - np.searchsorted(
            pair_baskets, pair_baskets
        )
        # The sort is stable, so items with equal totals stay in ascending order.
        top_indices = np.lexsort((-totals, pair_baskets))[ranks <= limit]
        return (
            pair_baskets[top_indices],
            ranks[ranks <= limit].astype(np.int32),
            items[pair_items[top_indices]],
        )

    def count_votes(basket_items, packed_votes):
        basket_items, packed_votes = (
            basket_items.sort_by("basket"),
            packed_votes.combine_chunks(),
        )
        encoded_baskets = basket_items["basket"].combine_chunks().dictionary_encode()
        basket_codes = encoded_baskets.indices.to_numpy().astype(np.int64)
        items = basket_items["item"].to_numpy()
        vote_index = pc.index_in(
            basket_items["item"], packed_votes["item"].combine_chunks()
        )
        # Align batches to basket boundaries so that no basket is split.
        batch_starts = np.unique(
            np.searchsorted(basket_codes, basket_codes[::run_rows])
        )
        batches = (
            slice(*bounds) for bounds in pairwise([*batch_starts, len(basket_codes)])
        )
        results = [
            rank_batch(
                basket_codes[batch], items[batch], packed_votes.take(vote_index[batch])
            )
            for batch in batches
        ]
        result_baskets, ranks, top_items = map(np.concatenate, zip(*results))
        return pa.table(
            {
                "basket": encoded_baskets.dictionary.take(result_baskets),
                "place": ranks,
                "item": top_items,
            }
        )

    return count_votes
