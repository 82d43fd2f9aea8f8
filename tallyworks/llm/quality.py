"""Filter documents by quality using two fixed rules, then an isolation forest over text statistics.

The forest learns the distribution of typical documents, so it needs no per-statistic thresholds. The labels
only calibrate the anomaly score threshold.
"""

import operator
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, lit, pmod, xxhash64

from tallyworks.llm.batches import map_arrays
from tallyworks.llm.isolation_forest import IsolationForest
from tallyworks.llm.rows import wrap_rows_in_struct
from tallyworks.llm.texts import WHITE_SPACE, encode_utf8
from tallyworks.operators.joins import Lookup
from tallyworks.plans.lineage import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW_WORDS = 5

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
    "n_marks",
    "n_mark_words",
    "n_doubled_words",
)

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = string.ascii_uppercase.encode()
_PUNCTUATION = string.punctuation.encode()
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

# Smooth ratios with pseudo-counts of plain prose so that short texts do not look anomalous by chance.
_PRIOR_WORDS, _PRIOR_CHARS = 20, 100
_SCORE_LEVELS = 1000


def compute_rule_statistics(text: bytes) -> tuple[int, ...]:
    """Compute the ``STATISTICS`` for one UTF-8 encoded text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    one_byte_per_char = text.translate(None, WHITE_SPACE + _CONTINUATION_BYTES)

    def count_chars(charset: bytes) -> int:
        return len(one_byte_per_char) - len(one_byte_per_char.translate(None, charset))

    return (
        len(words),
        len(one_byte_per_char),
        count_chars(_SYMBOLS),
        len(lines) - len(set(lines)),
        _count_words_in_repeated_windows(words),
        count_chars(_CAPITALS),
        count_chars(_PUNCTUATION),
        len(words) - len(text.translate(None, _PUNCTUATION).split()),
        sum(map(operator.eq, words, words[1:])),
    )


def _count_words_in_repeated_windows(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(REPEAT_WINDOW_WORDS))))
    if len(set(ngrams)) == len(ngrams):
        return 0
    ngram_counts = Counter(ngrams)
    is_repeated = [ngram_counts[ngram] > 1 for ngram in ngrams]
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(REPEAT_WINDOW_WORDS))))


def with_rule_statistics(docs: DataFrame) -> DataFrame:
    """Add or overwrite the ``STATISTICS`` columns, computed over the full ``text``, and ``base_failed``.

    - ``word_chars``: code points in words; ``n_symbols``: characters in ``#*$%&|<>``; ``n_capitals``: A to Z.
    - ``n_marks``: ASCII punctuation characters; ``n_mark_words``: punctuation-only words.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once.
    - ``n_doubled_words``: words identical to the previous word.
    - ``base_failed``: fewer than 10 words, or more than 20% of words in repeated 5-grams.

    Null text is treated as empty: all statistics are 0 and ``base_failed`` is true.
    """
    return _with_quality_metrics(docs, forest=None)


def _with_quality_metrics(docs: DataFrame, forest: IsolationForest | None) -> DataFrame:
    """Add statistics and optional anomaly scores in one UDF, since each extra UDF would occupy another Python worker."""
    field_types = dict.fromkeys(STATISTICS, "bigint") | (
        {"anomaly_score": "double"} if forest else {}
    )

    def compute_metrics(texts: pa.Array) -> pa.Array:
        counts = np.array(
            [compute_rule_statistics(text) for text in texts.to_pylist()],
            dtype=np.int64,
        )
        scores = [forest.scores(_compute_ratio_features(counts))] if forest else []
        return pa.StructArray.from_arrays([*counts.T, *scores], list(field_types))

    fields_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in field_types.items()
    )
    # Store the intermediate struct under an output column name to avoid overwriting any other input column.
    with_metrics = docs.withColumn(
        "n_words",
        map_arrays(compute_metrics, encode_utf8("text"), f"struct<{fields_ddl}>"),
    )
    with_metrics = with_metrics.withColumns(
        {name: col("n_words")[name] for name in field_types}
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return with_metrics.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
    )


def _compute_ratio_features(statistics: np.ndarray) -> np.ndarray:
    """Build the feature matrix for the isolation forest.

    Repeated passages are excluded: they have a fixed threshold, and below it they are common in good texts.
    """
    counts = dict(zip(STATISTICS, statistics.reshape(-1, len(STATISTICS)).T))
    words = counts["n_words"] + _PRIOR_WORDS
    chars = counts["word_chars"] + _PRIOR_CHARS
    per_word_ratios = [
        counts[name] / words
        for name in ("n_symbols", "n_mark_words", "n_doubled_words")
    ]
    return np.column_stack(
        [
            chars / words,
            *per_word_ratios,
            counts["n_capitals"] / chars,
            counts["n_marks"] / chars,
        ]
    )


def _anomaly_score(forest: IsolationForest) -> Column:
    def score_batch(statistics: pa.Array) -> pa.Array:
        return pa.array(
            forest.scores(_compute_ratio_features(statistics.flatten().to_numpy()))
        )

    return map_arrays(score_batch, array(*STATISTICS), "double")


@dataclass(frozen=True)
class QualityModel:
    """A fitted isolation forest and the maximum anomaly score allowed for a document."""

    forest: IsolationForest
    threshold: float

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add the ``with_rule_statistics`` columns, ``anomaly_score`` and ``kept``, without a shuffle.

        Results depend only on the text, so duplicate rows get the same result. The threshold is inclusive.
        Length alone never makes a document anomalous. Empty input yields no rows.
        """
        scored = _with_quality_metrics(docs, self.forest)
        return scored.withColumn(
            "kept", ~col("base_failed") & (col("anomaly_score") <= self.threshold)
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the documents that pass the quality filter, preserving the input schema."""
        return (
            self.judge(wrap_rows_in_struct(docs, "text")).filter("kept").select("row.*")
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 8192,
    trees: int = 200,
    tree_rows: int = 256,
    seed: int = 0,
) -> QualityModel:
    """Fit the forest on at most ``sample_rows`` labelled documents and calibrate its threshold on the full labelled set.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Labels with a null in either column are
    ignored, and conflicting labels resolve to good. Documents that fail the fixed rules are excluded. Unless
    both classes remain, the model rejects only documents that fail those rules.
    """
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    doc_labels = (
        labels.select(doc_id, "quality")
        .dropna()
        .groupBy("doc_id")
        .agg((F.max("quality") > 0).alias("good"))
    )
    labelled = (
        Lookup(doc_labels, ["doc_id"])
        .attach(docs.select(doc_id, "text"))
        .dropna(subset="good")
    )
    doc_stats = materialize(
        with_rule_statistics(labelled).filter(~col("base_failed")).drop("text")
    )

    forest = IsolationForest(
        _sample_ratio_features(doc_stats, sample_rows, seed), trees, tree_rows, seed
    )
    binned_scores = doc_stats.select(
        "good", ceil(_anomaly_score(forest) * _SCORE_LEVELS).alias("level")
    )
    histogram = np.zeros((2, _SCORE_LEVELS + 1), dtype=np.int64)
    for is_good, level, doc_count in (
        binned_scores.groupBy("good", "level").count().collect()
    ):
        histogram[int(is_good), level] = doc_count
    return QualityModel(forest, _find_best_threshold(*histogram) / _SCORE_LEVELS)


def _sample_ratio_features(
    doc_stats: DataFrame, sample_rows: int, seed: int
) -> np.ndarray:
    """Return features for the rows with the lowest hashes, so the sample is independent of input partitioning."""
    sample_key = pmod(
        xxhash64(lit(seed), "doc_id", *STATISTICS), lit(max(doc_stats.count(), 1))
    )
    sample = (
        doc_stats.filter(sample_key < sample_rows)
        .orderBy(sample_key, *STATISTICS)
        .limit(sample_rows)
        .select(*STATISTICS)
    )
    return _compute_ratio_features(np.array(sample.collect()))


def _find_best_threshold(bad_counts: np.ndarray, good_counts: np.ndarray) -> int:
    """Return the score level with the fewest misclassifications, taking the middle level in case of a tie."""
    if not bad_counts.any() or not good_counts.any():
        return _SCORE_LEVELS
    misclassified = np.cumsum(bad_counts) + good_counts.sum() - np.cumsum(good_counts)
    best_levels = np.flatnonzero(misclassified == misclassified.min())
    return int(best_levels[len(best_levels) // 2])
