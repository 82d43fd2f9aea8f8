"""Semi-supervised bootstrapping on a bipartite graph of patterns and the instances they match.

A pattern is trusted if nearly all of its instances are trusted and share one kind. Its remaining instances
then become trusted and support more patterns in the next iteration (based on Agichtein and Gravano,
"Snowball", 2000). Edges are deduplicated, so a value gets one vote however many documents contain it.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from tallyworks.operators.joins import Lookup
from tallyworks.plans.lineage import materialize

# Decimal sums are order-independent, which keeps results deterministic for patterns at the threshold.
_CONFIDENCE = "decimal(7, 6)"


@dataclass(frozen=True)
class BootstrapResult:
    """DataFrames of the trusted ``pattern`` and ``instance`` values, each with its ``kind`` and ``confidence``."""

    patterns: DataFrame
    instances: DataFrame


@dataclass(frozen=True)
class Bootstrap:
    """Pattern learner with a confidence threshold and a maximum number of iterations (``generations``).

    A pattern's confidence is ``sum(instance confidences) / (instance count + 1)``. At a threshold of 0.8, it
    needs four seeds, plus four more for each unlabeled instance it matches. An instance inherits the
    confidence of its best pattern, so confidence decays with distance from the seeds.
    """

    min_confidence: float = 0.8
    generations: int = 4

    def __post_init__(self):
        if not 0.5 < self.min_confidence < 1 or self.generations < 1:
            raise ValueError(
                "min_confidence must lie between 0.5 and 1, and generations must be at least 1"
            )

    def learn(self, edges: DataFrame, seeds: DataFrame) -> BootstrapResult:
        """Propagate labels from ``seeds`` (``instance``, ``kind``) along ``edges`` (``pattern``, ``instance``)."""
        edges = self._promising(
            materialize(edges.select("pattern", "instance").distinct())
        )
        seeds = seeds.select(
            "instance", "kind", lit(1).cast(_CONFIDENCE).alias("confidence")
        ).dropna()
        instances = _select_most_confident(seeds)
        for _ in range(self.generations):
            patterns = materialize(self._trusted_patterns(edges, instances))
            matches = (
                Lookup(patterns, ["pattern"], stored=True)
                .attach(edges)
                .dropna(subset="kind")
            )
            previous = instances
            instances = _select_most_confident(
                instances.unionByName(matches.select(instances.columns))
            )
            if _total_confidence(instances) == _total_confidence(previous):
                break
        return BootstrapResult(patterns, instances)

    def _promising(self, edges: DataFrame) -> DataFrame:
        """Prune edges whose pattern has too few instances to reach the threshold. Most patterns have only one."""
        instance_counts = edges.groupBy("pattern").agg(count("*").alias("instances"))
        eligible_patterns = instance_counts.filter(
            col("instances") / (col("instances") + 1) >= self.min_confidence
        )
        return materialize(
            Lookup(eligible_patterns, ["pattern"])
            .attach(edges)
            .dropna(subset="instances")
        )

    def _trusted_patterns(self, edges: DataFrame, instances: DataFrame) -> DataFrame:
        votes = (
            Lookup(instances, ["instance"], stored=True)
            .attach(edges)
            .dropna(subset="kind")
        )
        confidence = (
            (F.sum("confidence") / (F.max("instances") + 1))
            .cast(_CONFIDENCE)
            .alias("confidence")
        )
        return (
            votes.groupBy("pattern", "kind")
            .agg(confidence)
            .filter(col("confidence") >= self.min_confidence)
        )


def _select_most_confident(candidates: DataFrame) -> DataFrame:
    best = candidates.groupBy("instance").agg(
        F.max(struct("confidence", "kind")).alias("best")
    )
    return materialize(best.select("instance", "best.kind", "best.confidence"))


def _total_confidence(instances: DataFrame):
    return instances.agg(F.sum("confidence")).first()[0]
