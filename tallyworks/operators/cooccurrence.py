"""Exact top-N item co-occurrence by shared baskets, without generating a row for every pair.

Each item is joined to its baskets, encoded as packed item lists. A task processes items in sorted order, counts
their partners one small chunk of lists at a time and emits only each item's top N, so it holds at most one
chunk and one item's counts in memory. Two kinds of skew are handled separately:

- A hot item is salted across several tasks, and the partial counts are summed afterwards.
- Giant baskets, however many, are encoded as per-item bitsets instead of expanded into pairs (``giant_baskets``).
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    collect_list,
    desc,
    flatten,
    inline,
    lit,
    struct,
    when,
)

from tallyworks import settings
from tallyworks.functions.packing import (
    pack_numbers,
    compute_packed_width,
    make_unpacker,
)
from tallyworks.operators.giant_baskets import GiantBaskets
from tallyworks.operators.joins import HotKeys
from tallyworks.operators.leaders import get_top_n_per_group
from tallyworks.plans.lineage import materialize
from tallyworks.plans.sizing import compute_num_partitions

# A list element is much cheaper to process than a row.
_CELLS_PER_ROW = 20
# Each split of a hot item emits all its counts, so its size is this multiple of the usual split size.
_SPLIT_FACTOR = 5


def get_top_cooccurrences(basket_items: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` partners of each ``item`` by ``shared`` basket count, with the rank in ``place``.

    Ties go to the smaller partner id. ``basket_items`` holds distinct (``basket``, ``item``) pairs with bigint
    item ids. It is read several times, so it should be a plain scan.
    """
    basket_sizes = (
        basket_items.groupBy("basket").count().withColumn("cells", F.pow("count", 2))
    )
    is_giant = F.col("cells") > _CELLS_PER_ROW * settings.get_task_rows(
        basket_items.sparkSession
    )
    agg_exprs = (
        F.sum("count"),
        F.sum("cells"),
        F.sum(when(is_giant, F.col("cells"))).alias("giant"),
    )
    num_rows, num_pairs, num_giant_pairs = (
        basket_sizes.agg(*agg_exprs).fillna(0).first()
    )

    giant_baskets = (
        GiantBaskets(
            basket_items, basket_sizes.filter(is_giant).select("basket"), limit
        )
        if num_giant_pairs
        else None
    )
    if giant_baskets and giant_baskets.cheaper_than(num_giant_pairs):
        regular_items = materialize(
            giant_baskets.patterns.attach(giant_baskets.baskets.unknown(basket_items))
        )
        counts = _count_cooccurrences(
            regular_items,
            num_rows + (num_pairs - num_giant_pairs) / _CELLS_PER_ROW,
            limit,
            giant_baskets.words,
        )
        counts = counts.unionByName(
            giant_baskets.candidates().withColumn("shared", lit(0))
        )
    else:
        counts = _count_cooccurrences(
            basket_items, num_rows + num_pairs / _CELLS_PER_ROW, limit, words=0
        )

    totals = counts.groupBy("item", "partner").agg(
        (F.sum("shared") + F.max("giants")).alias("shared")
    )
    return get_top_n_per_group(totals, ["item"], [desc("shared"), "partner"], limit)


def _count_cooccurrences(
    basket_items: DataFrame, cost_in_rows: float, limit: int, words: int
) -> DataFrame:
    """Count co-occurrences. If ``words`` > 0, ``pattern`` holds each item's giant-basket bitset of that length."""
    spark = basket_items.sparkSession
    num_partitions = compute_num_partitions(spark, cost_in_rows)
    byte_width = compute_packed_width(basket_items, "item")
    task_rows = settings.get_task_rows(spark)
    counter = _make_cooccurrence_counter(
        limit, byte_width, words, run_cells=max(task_rows // (1 + words), 1)
    )
    return (
        HotKeys(basket_items, ["item"], "piece", _SPLIT_FACTOR * task_rows)
        .split(_join_basket_items(basket_items, num_partitions, byte_width, words))
        .repartition(num_partitions, "item", "piece")
        .sortWithinPartitions("item")
        .mapInArrow(
            counter, "item bigint, partner bigint, shared bigint, giants bigint"
        )
    )


def _join_basket_items(
    basket_items: DataFrame, num_partitions: int, byte_width: int, words: int
) -> DataFrame:
    """Join each ``item`` to the packed ``partners`` of each of its baskets, or of each split of a very large one."""
    entry_cols = {"item": F.col("item").cast("bigint")}
    list_cols = {"partners": pack_numbers(F.col("entries.item"), byte_width)}
    if words:
        entry_cols["pattern"] = coalesce(
            "pattern", array_repeat(lit(0).cast("bigint"), words)
        )
        list_cols["patterns"] = flatten("entries.pattern")
    hot_baskets = HotKeys(basket_items, ["basket"], "stretch")

    def collect_entries(df: DataFrame, *keys: str) -> DataFrame:
        entries = collect_list(struct(*entry_cols)).alias("entries")
        return (
            df.repartition(num_partitions, *keys)
            .groupBy(*keys)
            .agg(entries)
            .withColumns(list_cols)
        )

    def join_unsalted(df: DataFrame) -> DataFrame:
        return collect_entries(df, "basket").select(inline("entries"), *list_cols)

    def join_salted(df: DataFrame) -> DataFrame:
        basket_splits = collect_entries(
            hot_baskets.split(df), "basket", "stretch"
        ).hint("merge")
        return (
            hot_baskets.replicate(df)
            .join(basket_splits, ["basket", "stretch"])
            .select(*entry_cols, *list_cols)
        )

    return hot_baskets.treat_apart(
        basket_items.dropna(subset="basket").withColumns(entry_cols),
        join_unsalted,
        join_salted,
    )


def _make_cooccurrence_counter(
    limit: int, byte_width: int, words: int, run_cells: int
) -> Callable:
    """Build the ``mapInArrow`` function that counts each item's partners.

    Counts are held in matrices with rows item, partner, shared, giants and piece, sorted by item and partner.
    """
    unpack = make_unpacker(byte_width)

    # Closures are serialized with the task, so executors do not need this package installed.
    def iter_chunks(batches):
        for batch in batches:
            chunk_ids = np.cumsum(pc.binary_length(batch["partners"]).to_numpy()) // (
                byte_width * run_cells
            )
            for start, end in pairwise(
                [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(batch)]
            ):
                yield batch.slice(start, end - start)

    def count_chunk(chunk):
        partners, lengths = unpack(chunk["partners"])
        _, first_rows, item_index = np.unique(
            chunk["item"].to_numpy(), return_index=True, return_inverse=True
        )
        unique_partners, partner_index = np.unique(partners, return_inverse=True)
        pair_keys = (
            np.repeat(first_rows[item_index], lengths) * len(unique_partners)
            + partner_index
        )
        pair_keys, shared = np.unique(pair_keys, return_counts=True)
        row, col = np.divmod(pair_keys, len(unique_partners))
        giant_counts = np.zeros_like(shared)
        if words:
            item_bitsets, entry_bitsets = (
                chunk[name].flatten().to_numpy().reshape(-1, words)
                for name in ("pattern", "patterns")
            )
            partner_bitsets = np.empty((len(unique_partners), words), np.int64)
            partner_bitsets[partner_index] = entry_bitsets
            giant_counts = np.bitwise_count(
                (item_bitsets[row] & partner_bitsets[col]).view(np.uint64)
            ).sum(1, dtype=np.int64)
        return np.stack(
            [
                chunk["item"].to_numpy()[row],
                unique_partners[col],
                shared,
                giant_counts,
                chunk["piece"].to_numpy()[row],
            ]
        )

    def merge_counts(counts, new_counts):
        positions = np.searchsorted(counts[1], new_counts[1])
        is_matched = counts[1].take(positions, mode="clip") == new_counts[1]
        counts[2, positions[is_matched]] += new_counts[2, is_matched]
        return np.insert(
            counts, positions[~is_matched], new_counts[:, ~is_matched], axis=1
        )

    def emit_top_partners(counts):
        item, partner, shared, giant_counts, salt = counts
        indices = np.flatnonzero(item != partner)
        # The sort is stable, so partners with equal totals stay in ascending order.
        indices = indices[
            np.lexsort((-(shared + giant_counts)[indices], item[indices]))
        ]
        indices = indices[
            (
                np.arange(len(indices)) - np.searchsorted(item[indices], item[indices])
                < limit
            )
            | (salt[indices] > 0)
        ]
        for start in range(0, len(indices), run_cells):
            columns = counts[:4, indices[start : start + run_cells]]
            yield pa.record_batch(
                list(columns), ["item", "partner", "shared", "giants"]
            )

    def count_partners(batches):
        pending = None
        for counts in map(count_chunk, iter_chunks(batches)):
            if pending is not None:
                pending_end = np.searchsorted(counts[0], pending[0, 0], side="right")
                pending = merge_counts(pending, counts[:, :pending_end])
                counts = counts[:, pending_end:]
                if not counts.size:
                    continue
                yield from emit_top_partners(pending)
            completed, pending = np.hsplit(
                counts, [np.searchsorted(counts[0], counts[0, -1])]
            )
            yield from emit_top_partners(completed)
        if pending is not None:
            yield from emit_top_partners(pending)

    return count_partners
