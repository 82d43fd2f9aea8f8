"""Exact and approximate word counts. Lines are split on spaces and words are compared without normalization."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    spark_partition_id,
    when,
)

from tallyworks import settings
from tallyworks.functions.strings import words
from tallyworks.text.lines import DEFAULT_TERM


@dataclass(frozen=True)
class WordLookup:
    """A filter that matches a ``word``, an exact number of ``occurrences``, or either if both are given."""

    word: str | None = None
    occurrences: int | None = None

    def selects(self) -> Column:
        """Return the predicate to apply to word count rows."""
        return col("word").eqNullSafe(self.word) | col("occurrences").eqNullSafe(
            self.occurrences
        )


DEFAULT_LOOKUPS = {
    "by_word": WordLookup(word=DEFAULT_TERM),
    "by_count": WordLookup(occurrences=3),
    "either": WordLookup(word=DEFAULT_TERM, occurrences=2),
}

# With this many counters per 1/share, a frequent-items sketch has an error below a quarter of that share.
_COUNTERS_PER_SHARE = 16


def word_occurrences(lines: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode each line into one row per ``word``, retaining ``passthrough_columns``."""
    return lines.select(*passthrough_columns, explode(words(col("line"))).alias("word"))


def word_counts(lines: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each word in a batch or streaming DataFrame of lines."""
    return word_occurrences(lines).groupBy("word").agg(count("*").alias("occurrences"))


def word_count_lookup(
    lines: DataFrame, lookups: Mapping[str, WordLookup] = DEFAULT_LOOKUPS
) -> DataFrame:
    """Return the word counts that match each named lookup. Counts are computed once for all lookups."""
    matched_lookups = array(
        *(when(lookup.selects(), name) for name, lookup in lookups.items())
    )
    labelled = word_counts(lines).select(
        explode(matched_lookups).alias("lookup"), "word", "occurrences"
    )
    return labelled.filter(col("lookup").isNotNull())


def approx_frequent_words(lines: DataFrame, share: float = 0.001) -> DataFrame:
    """Return the words that make up at least ``share`` of the text, with approximate counts.

    Words below half that share are never returned, and the count error is at most half that share of all
    words. Each task keeps a fixed-size sketch instead of its full vocabulary. Sketches are merged in two
    stages so that no single task receives one from every input split.
    """
    num_counters = math.ceil(_COUNTERS_PER_SHARE / share)
    top_k = math.ceil(2 / share)
    num_buckets = math.isqrt(settings.get_shuffle_partitions(lines.sparkSession)) * 8
    merged_sketch = (
        word_occurrences(
            lines.withColumn("tier", spark_partition_id() % num_buckets), "tier"
        )
        .groupBy("tier")
        .agg(
            expr(f"approx_top_k_accumulate(word, {num_counters}) AS sketch"),
            count("*").alias("total"),
        )
        # Spark fails when combining zero sketches. Grouping by a constant avoids this: empty input yields no groups.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            F.sum("total").alias("total"),
        )
    )
    estimates = merged_sketch.select(
        expr(f"inline(approx_top_k_estimate(sketch, {top_k}))"), "total"
    )
    return estimates.filter(col("count") >= col("total") * (0.75 * share)).select(
        col("item").alias("word"), col("count").alias("occurrences")
    )
