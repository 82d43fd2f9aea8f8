"""Iterative graph algorithms over a DataFrame of edges from ``source`` to ``target``.

Nodes and edges stay distributed throughout. Lineage is truncated by checkpointing to shared storage,
so losing an executor costs at most a few iterations.
"""

from collections.abc import Callable
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    try_divide,
    xxhash64,
)

from tallyworks import settings
from tallyworks.operators.joins import HotKeys, Lookup
from tallyworks.plans.lineage import checkpoint, materialize
from tallyworks.plans.sizing import measure_hash_table_bytes

_EDGE_COLUMNS = ("source", "target")
_STEPS_PER_COMPACTION = 8
_MIN_NODE_BYTES_PER_PARTITION = 100_000


class Network:
    """Context manager that partitions and caches edges once, so each iteration moves only one row per node.

    If ``nodes`` is small enough to broadcast, edges are partitioned by target and per-target sums need no
    shuffle; the broadcast limit then also bounds a target's neighbour count. Otherwise edges are partitioned
    by source, with hot sources salted, and node values are shuffled to match.
    """

    def __init__(self, edges: DataFrame, nodes: DataFrame):
        spark = edges.sparkSession
        node_bytes = measure_hash_table_bytes(nodes)
        self._broadcast = node_bytes <= settings.broadcast_bytes(spark)
        self._hot = None if self._broadcast else HotKeys(edges, ["source"])
        self._join_keys = (
            ["source", self._hot.piece_column] if self._hot else ["source"]
        )

        num_partitions = settings.get_shuffle_partitions(spark)
        if self._broadcast:
            # Each partition adds overhead to every iteration, so use fewer for a small graph.
            partitioned_edges = edges.repartition(
                min(2 + node_bytes // _MIN_NODE_BYTES_PER_PARTITION, num_partitions),
                "target",
            )
        else:
            partitioned_edges = (
                self._hot.split(edges) if self._hot else edges
            ).repartition(num_partitions, *self._join_keys)
        self._links = partitioned_edges.sortWithinPartitions(self._join_keys)

    def __enter__(self) -> "Network":
        self._links.persist().write.format("noop").mode("append").save()
        return self

    def __exit__(self, *_) -> None:
        self._links.unpersist()

    def send(self, node_values: DataFrame) -> DataFrame:
        """Join each edge to the ``node_values`` row whose ``node`` is the edge's source.

        ``node_values`` must have at most one row per node and be about as wide as the ``nodes`` used for sizing.
        """
        source_values = node_values.withColumnRenamed("node", "source")
        if self._hot:
            source_values = self._hot.replicate(source_values)
        hinted_values = (
            broadcast(source_values) if self._broadcast else source_values.hint("merge")
        )
        return self._links.join(hinted_values, self._join_keys)


def pagerank(edges: DataFrame, damping: float, num_iterations: int) -> DataFrame:
    """Return the ``score`` of each ``node`` after a fixed number of PageRank iterations over weighted edges.

    Every node must be the target of some edge; an edge of ``weight`` 0 satisfies this without propagating any
    score. A dangling node (no outgoing weight) distributes its score uniformly across all nodes.
    """
    edges = materialize(edges)
    endpoints = edges.select(col("source").alias("node"), "weight").union(
        edges.select("target", lit(0))
    )
    nodes = materialize(
        endpoints.groupBy("node").agg(F.sum("weight").alias("outgoing"))
    )
    uniform_prob = 1 / max(nodes.count(), 1)
    transition_prob = coalesce(try_divide("weight", "outgoing"), lit(0.0)).alias(
        "share"
    )
    transitions = (
        Lookup(nodes, ["node"], stored=True)
        .attach(edges, on=["source"])
        .select(*_EDGE_COLUMNS, transition_prob)
    )

    scores = nodes.select("node", lit(uniform_prob).alias("score"))
    inflow = F.sum(col("share") * col("score")).alias("inflow")
    with Network(transitions, scores) as network:
        for _ in range(num_iterations):
            contributions = checkpoint(
                network.send(scores).groupBy(col("target").alias("node")).agg(inflow)
            )
            # Scores sum to 1, so any mass not propagated along an edge belongs to dangling nodes.
            dangling_mass = 1 - contributions.agg(F.sum("inflow")).scalar()
            score = (1 - damping) * uniform_prob + damping * (
                col("inflow") + dangling_mass * uniform_prob
            )
            scores = contributions.select("node", score.alias("score"))
    return scores


def shortest_paths(edges: DataFrame, start_node: str) -> DataFrame:
    """Return every ``node`` reachable from ``start_node``, with its ``distance`` and ``parent``.

    The parent is the smallest predecessor one hop closer. Each breadth-first search step expands only the
    current frontier. ``edges`` is read once per step, so it should be a plain scan.
    """
    visited = frontier = edges.sparkSession.range(1, numPartitions=1).select(
        lit(start_node).alias("node"),
        lit(0).alias("distance"),
        lit(None).cast("string").alias("parent"),
    )
    for distance in count(1):
        neighbours = (
            Lookup(frontier, ["node"], stored=True)
            .known(edges, on=["source"])
            .groupBy(col("target").alias("node"))
            .agg(lit(distance).alias("distance"), F.min("source").alias("parent"))
        )
        frontier = materialize(neighbours.join(visited, "node", "left_anti"))
        if frontier.isEmpty():
            return visited
        visited = visited.unionByName(frontier)
        if distance % _STEPS_PER_COMPACTION == 0:
            # At this depth the search is in its long tail, so prune edges into visited nodes to avoid rescanning them.
            visited = materialize(visited)
            edges = materialize(
                Lookup(visited, ["node"], stored=True).unknown(edges, on=["target"])
            )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its connected ``component``.

    Edges are treated as undirected; use a self-loop to include an isolated node. In each iteration, every
    task finds the local components of its edges, every node is contracted into the lowest-hash representative
    found for it by any task, and edges within contracted nodes are dropped. Rehashing each iteration removes a
    constant fraction of the nodes regardless of their ids, so even a long chain takes only a logarithmic
    number of iterations (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    node_type = dict(edges.dtypes)["source"]
    find_components = _make_component_finder(settings.get_task_rows(edges.sparkSession))
    remaining_edges = materialize(_to_undirected_edges(edges))
    contractions = []
    while not contractions or not remaining_edges.isEmpty():
        hashed_edges = remaining_edges.withColumns(
            {
                f"{endpoint}_hash": xxhash64(lit(len(contractions)), endpoint)
                for endpoint in _EDGE_COLUMNS
            }
        )
        candidates = hashed_edges.mapInArrow(
            find_components, f"node {node_type}, merged {node_type}, hash bigint"
        )
        representatives = materialize(
            candidates.groupBy("node").agg(min_by("merged", "hash").alias("merged"))
        )
        contractions.append(Lookup(representatives, ["node"], stored=True))
        joined_edges = contractions[-1].attach_each(
            remaining_edges, {"source_": ["source"], "target_": ["target"]}
        )
        contracted_edges = joined_edges.select(
            col("source_merged").alias("source"), col("target_merged").alias("target")
        )
        remaining_edges = materialize(
            _to_undirected_edges(
                contracted_edges.filter(col("source") != col("target"))
            )
        )

    # Resolve contractions in reverse order so that each join is no larger than the graph at that iteration.
    labels = contractions.pop()
    while contractions:
        joined_labels = labels.attach(
            contractions.pop().table, on=["merged"], prefix="next_"
        )
        labels = Lookup(
            joined_labels.select(
                "node", coalesce("next_merged", "merged").alias("merged")
            ),
            ["node"],
        )
    return labels.table.withColumnRenamed("merged", "component")


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        least(*_EDGE_COLUMNS).alias("source"), greatest(*_EDGE_COLUMNS).alias("target")
    ).distinct()


def _make_component_finder(chunk_rows: int) -> Callable:
    # Closures are serialized with the task, so executors do not need this package installed.
    def find_local_components(edges):
        endpoints = pa.chunked_array(
            edges["source"].chunks + edges["target"].chunks
        ).combine_chunks()
        nodes = endpoints.dictionary_encode()
        hashes = np.empty(len(nodes.dictionary), dtype=np.int64)
        hashes[nodes.indices] = np.concatenate(
            [edges["source_hash"], edges["target_hash"]]
        )
        hash_order = np.argsort(hashes)
        source, target = np.argsort(hash_order)[nodes.indices].reshape(2, -1)

        # Vectorized union-find: attach each edge's higher root to its lower root, then apply path compression.
        root = np.arange(len(hash_order))
        while (root[source] != root[target]).any():
            np.minimum.at(
                root,
                np.maximum(root[source], root[target]),
                np.minimum(root[source], root[target]),
            )
            while (root != root[root]).any():
                root = root[root]
        root_indices = hash_order[root]
        return pa.record_batch(
            {
                "node": nodes.dictionary.take(hash_order),
                "merged": nodes.dictionary.take(root_indices),
                "hash": hashes[root_indices],
            }
        )

    def find_components(batches):
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_rows:
                yield find_local_components(pa.Table.from_batches(chunk))
                chunk = []
        if chunk:
            yield find_local_components(pa.Table.from_batches(chunk))

    return find_components
