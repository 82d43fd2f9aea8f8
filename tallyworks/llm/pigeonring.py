"""Connect 64-bit fingerprints within a small Hamming distance, using the pigeonring principle.

The bits are split into ``m`` segments arranged in a ring. If two fingerprints differ in at most ``d`` bits,
there is a starting segment from which every chain of ``n`` consecutive segments has at most ``n * d / m``
differing bits (Qin and Xiao, "Pigeonring", 2018). With ``m = d + 1``, the first segment matches exactly, the
first two differ in at most one bit, the first three in at most two, and so on.

The chain prefix provides the bucket keys, so most pairs are never compared. The rest of the chain prunes the
candidate pairs in each bucket before the full Hamming distance check. There are no false negatives.
"""

from collections.abc import Iterator
from itertools import accumulate, combinations, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyworks.llm.batches import flatten_list_array, map_slices
from tallyworks.operators.graph import connected_components
from tallyworks.operators.joins import Lookup, build_aggregate_lookup
from tallyworks.plans.lineage import materialize

BITS = 64
TILE_ROWS = 512

# Longer chains give wider keys, but more of them: at distance 4, from 10 keys of 19 bits to 210 keys of 38 bits.
_KEY_CHAIN_LENGTHS = (2, 3, 4, 5)
_RANDOM_COLLISION_BUCKET_ROWS = 16
_BUCKET_KEY = ["mask", "key"]


class Ring:
    """Segment and chain bit masks for a given maximum Hamming distance."""

    def __init__(self, max_distance: int):
        if not 0 <= max_distance < BITS // 2:
            raise ValueError(f"max_distance must be between 0 and {BITS // 2 - 1}")
        self.max_distance = max_distance
        self.segments = max_distance + 1
        boundaries = [
            BITS * half // (2 * self.segments) for half in range(2 * self.segments + 1)
        ]
        self._halves = [
            (1 << end) - (1 << start) for start, end in pairwise(boundaries)
        ]
        chains = [
            list(accumulate(self._halves_from(start)))[1::2]
            for start in range(self.segments)
        ]
        self._chain_masks = np.array(chains, dtype=np.uint64).T

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of ``length`` segments."""
        return length * self.max_distance // self.segments

    def keys(self, length: int) -> list[tuple[int, int]]:
        """Return (start segment, mask) pairs such that near-duplicate fingerprints match under at least one mask.

        Each mask covers a chain of ``length`` segments, excluding one half segment per allowed differing bit.
        Every combination of exclusions that also keeps the chain's prefixes within budget is generated.
        """
        exclusions = [
            excluded
            for excluded in combinations(range(2 * length), self.budget(length))
            if all(
                num_diffs <= self.budget(half // 2 + 1)
                for num_diffs, half in enumerate(excluded, 1)
            )
        ]
        return [
            (
                start,
                sum(
                    self._halves_from(start)[half]
                    for half in range(2 * length)
                    if half not in excluded
                ),
            )
            for start in range(self.segments)
            for excluded in exclusions
        ]

    def key_length_for(self, num_fingerprints: int) -> int:
        """Return the shortest chain length whose keys are wide enough to limit random bucket collisions."""
        lengths = [min(length, self.segments) for length in _KEY_CHAIN_LENGTHS]
        key_bits = {
            length: BITS * (length - self.budget(length) / 2) / self.segments
            for length in lengths
        }
        return next(
            (
                n
                for n in lengths
                if num_fingerprints <= _RANDOM_COLLISION_BUCKET_ROWS * 2 ** key_bits[n]
            ),
            lengths[-1],
        )

    def near(self, differences: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indices of XORed pairs within ``max_distance`` whose chains from ``starts`` stay within budget."""
        candidates = np.arange(len(differences))
        for length in range(2, self.segments):
            chain_diffs = (
                differences[candidates]
                & self._chain_masks[length - 1][starts[candidates]]
            )
            candidates = candidates[
                np.bitwise_count(chain_diffs) <= self.budget(length)
            ]
        return candidates[
            np.bitwise_count(differences[candidates]) <= self.max_distance
        ]

    def _halves_from(self, start: int) -> list[int]:
        return self._halves[2 * start :] + self._halves[: 2 * start]


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    key_length: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return (``source``, ``target``) edges with the same connected components as the near-duplicate graph.

    ``fingerprints`` must be materialized and hold distinct ``fingerprint`` values. A dense cluster has far
    more near-duplicate pairs than members, so each bucket emits only a spanning forest. Buckets larger than
    ``tile_rows`` are split into tiles. Intra-tile edges connect almost all of a dense cluster, so only the
    remaining (non-core) members need cross-tile comparisons. If there are many of those, the bucket is
    processed recursively with keys from a longer chain, which split it further. Neither tiling nor
    ``key_length`` affects connectivity.
    """
    ring = Ring(max_distance)
    key_length = key_length or ring.key_length_for(fingerprints.count())
    starts, masks = zip(*ring.keys(key_length))
    signed_masks = np.array(masks, dtype=np.uint64).view(np.int64).tolist()
    keys = transform(
        lit(signed_masks), lambda mask: col("fingerprint").bitwiseAND(mask)
    )
    bucketed = fingerprints.select("fingerprint", posexplode(keys).alias("mask", "key"))

    def generate_edges(cells: pa.RecordBatch) -> Iterator[dict]:
        members, offsets = flatten_list_array(cells["members"])
        roots = _find_component_roots(
            ring,
            members.view(np.uint64),
            offsets,
            np.take(starts, cells["mask"].to_numpy()),
        )
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield {"source": members[roots[non_roots]], "target": members[non_roots]}

    def find_edges_within_cells(cell_assignments: DataFrame) -> DataFrame:
        cells = cell_assignments.groupBy(*_BUCKET_KEY, "cell").agg(
            sort_array(collect_list("fingerprint")).alias("members")
        )
        candidate_cells = cells.filter(size("members") > 1).select("mask", "members")
        return map_slices(
            generate_edges, candidate_cells, "source bigint, target bigint"
        )

    tile_counts = bucketed.groupBy(*_BUCKET_KEY).agg(
        ceil(F.count("*") / tile_rows).alias("tiles")
    )
    skewed_buckets = Lookup(
        materialize(tile_counts.filter(col("tiles") > 1)), _BUCKET_KEY, stored=True
    )
    intra_tile_edges = find_edges_within_cells(
        skewed_buckets.attach(bucketed).withColumn("cell", _assign_tile(col("tiles")))
    )
    if skewed_buckets.table.isEmpty():
        return intra_tile_edges
    components = Lookup(connected_components(intra_tile_edges), ["node"], stored=True)
    component_edges = components.table.select(
        col("component").alias("source"), col("node").alias("target")
    )
    edges = component_edges.filter(col("source") != col("target"))
    labelled = components.attach(skewed_buckets.known(bucketed), on=["fingerprint"])
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", "fingerprint"))
    )
    cores = _find_bucket_cores(labelled, tile_rows)
    members = cores.attach(labelled)

    if key_length < min(_KEY_CHAIN_LENGTHS[-1], ring.segments):
        # Each member is replicated once per non-core tile or once per longer key; choose whichever yields fewer rows.
        needs_rebucketing = col("stray_tiles") > len(ring.keys(key_length + 1))
        if not cores.table.filter(needs_rebucketing).isEmpty():
            to_rebucket = materialize(
                members.filter(needs_rebucketing).select("fingerprint").distinct()
            )
            edges = edges.unionByName(
                find_spanning_edges(
                    to_rebucket, max_distance, key_length + 1, tile_rows
                )
            )
            members = members.filter(~needs_rebucketing)
    return edges.unionByName(
        find_edges_within_cells(_cells_for_strays(members, tile_rows))
    )


def _assign_tile(num_tiles: Column) -> Column:
    """Hash each fingerprint to a tile, salted by mask so it is grouped with different members in each skewed bucket."""
    return pmod(xxhash64("mask", "fingerprint"), num_tiles)


def _find_bucket_cores(labelled: DataFrame, tile_rows: int) -> Lookup:
    """Return each bucket's largest component so far (``core``) and the tile count for the rest (``stray_tiles``)."""
    component_sizes = labelled.groupBy(*_BUCKET_KEY, "component").agg(
        F.count("*").alias("rows")
    )
    non_core_tiles = ceil((F.sum("rows") - F.max("rows")) / tile_rows).alias(
        "stray_tiles"
    )
    return build_aggregate_lookup(
        component_sizes,
        _BUCKET_KEY,
        F.max(struct("rows", "component")).alias("core"),
        non_core_tiles,
    )


def _cells_for_strays(members: DataFrame, tile_rows: int) -> DataFrame:
    """Assign members to cells (tile pairs) so that each non-core member is compared with its entire bucket.

    Core members are already connected, so pairs of core tiles are skipped.
    """
    # Non-core tiles are numbered first, followed by core tiles.
    non_core_tiles = col("stray_tiles")
    core_tiles = ceil(col("core.rows") / tile_rows)
    is_non_core = col("component") != col("core.component")
    tile_id = when(is_non_core, _assign_tile(non_core_tiles)).otherwise(
        non_core_tiles + _assign_tile(core_tiles)
    )
    num_candidate_tiles = when(is_non_core, non_core_tiles + core_tiles).otherwise(
        non_core_tiles
    )
    other_tile_ids = array_remove(
        sequence(lit(0).cast("bigint"), num_candidate_tiles - 1), tile_id
    )
    paired = members.filter(non_core_tiles > 0).withColumn(
        "other", explode(other_tile_ids)
    )
    return paired.withColumn(
        "cell", struct(least(tile_id, "other"), greatest(tile_id, "other"))
    )


def _find_component_roots(
    ring: Ring,
    members: np.ndarray,
    offsets: np.ndarray,
    cell_start_segments: np.ndarray,
) -> np.ndarray:
    """Return the lowest index connected to each member in its cell, using union-find vectorized across cells."""
    cell_ends = np.repeat(offsets[1:], np.diff(offsets))
    start_segments = np.repeat(cell_start_segments, np.diff(offsets))
    roots = np.arange(len(members))
    active = np.arange(len(members))
    for gap in count(1):
        active = active[active + gap < cell_ends[active]]
        if not len(active):
            return roots
        candidates = active[roots[active] != roots[active + gap]]
        to_merge = candidates[
            ring.near(
                members[candidates] ^ members[candidates + gap],
                start_segments[candidates],
            )
        ]
        while len(to_merge):
            left_roots = roots[to_merge]
            right_roots = roots[to_merge + gap]
            np.minimum.at(
                roots,
                np.maximum(left_roots, right_roots),
                np.minimum(left_roots, right_roots),
            )
            while (roots != (next_roots := roots[roots])).any():
                roots = next_roots
            to_merge = to_merge[roots[to_merge] != roots[to_merge + gap]]
