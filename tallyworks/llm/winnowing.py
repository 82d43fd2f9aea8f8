"""Seed selection for repeated passage detection, using a sparse set of word n-grams shared by any two copies.

In each window of ``min_words`` words, the ``seed_words``-gram with the lowest hash is selected as the anchor
(Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Selection depends only on the words in the window, so
identical windows have the same anchor at the same offset, and adjacent windows usually share an anchor.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, last, struct, when
from xxhash import xxh3_64_intdigest

from tallyworks import settings
from tallyworks.llm.batches import lengths_to_offsets, map_slices
from tallyworks.operators.joins import Lookup
from tallyworks.operators.ordered import with_quantile_band
from tallyworks.plans.lineage import materialize

_LOCATION_SCHEMA = "doc_id bigint, text_hash bigint, position int"
_LOCATION_SORT_COLUMNS = ["doc_id", "text_hash", "position"]
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_HOT_ANCHOR_SAMPLE_SIZE = 100


@dataclass(frozen=True)
class WinnowingConfig:
    """Minimum length of a repeated passage and length of the anchors used to detect it, both in words."""

    min_words: int = 13
    seed_words: int = 5

    def __post_init__(self):
        if not 0 < self.seed_words <= self.min_words:
            raise ValueError("seed_words must be between 1 and min_words")

    @property
    def reach(self) -> int:
        """Maximum number of words a window can extend beyond its anchor on either side."""
        return self.min_words - self.seed_words

    def anchors(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash, text index and word offset of each anchor in ``texts``."""
        hashes_per_text = [
            np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
            for text in texts
        ]
        offsets = lengths_to_offsets(list(map(len, hashes_per_text)))
        word_hashes = np.concatenate(
            [*hashes_per_text, np.zeros(self.min_words, dtype=np.uint64)]
        )
        ngram_hashes = word_hashes
        for length in range(1, self.seed_words):
            ngram_hashes = ngram_hashes[:-1] * _HASH_MULTIPLIER + word_hashes[length:]

        window_starts = np.flatnonzero(
            np.arange(offsets[-1]) + self.min_words
            <= np.repeat(offsets[1:], np.diff(offsets))
        )
        is_anchor = np.zeros(len(ngram_hashes), dtype=bool)
        is_anchor[
            window_starts
            + _sliding_argmin_offsets(ngram_hashes, self.reach)[window_starts]
        ] = True
        anchor_indices = np.flatnonzero(is_anchor)
        text_indices = np.searchsorted(offsets, anchor_indices, side="right") - 1
        return (
            ngram_hashes[anchor_indices].view(np.int64),
            text_indices,
            (anchor_indices - offsets[text_indices]).astype(np.int32),
        )


def pair_seeds(texts: DataFrame, config: WinnowingConfig) -> DataFrame:
    """Self-join ``texts`` (``doc_id``, ``text_hash``, binary ``text``) on anchors, with linear output size.

    Each anchor occurrence gets at most one ``partner``: the previous occurrence, if it has a smaller document
    id. A thousand copies therefore form a chain instead of half a million pairs, and no document becomes a hot
    join key. ``crowded`` flags anchors that may have more occurrences to compare against. Occurrences with
    no partner and no flag are dropped. An anchor too frequent for one task is sorted in bands of document
    ids, which does not affect the pairing.
    """

    def find_seeds(batch: pa.RecordBatch) -> Iterator[dict]:
        yield _pair_within_slice(batch, *config.anchors(batch["text"].to_pylist()))

    schema = f"anchor bigint, band double, {_LOCATION_SCHEMA}, partner struct<{_LOCATION_SCHEMA}>, crowded boolean"
    seeds = map_slices(find_seeds, with_quantile_band(texts, "doc_id", "band"), schema)
    flagged_seeds = Lookup(
        _find_hot_anchors(texts, config), ["anchor"], stored=True
    ).attach(seeds)
    # Few seeds have a partner. Materializing those releases the full seed shuffle before the text shuffle starts.
    paired_seeds = materialize(
        _pair_within_band(
            flagged_seeds.withColumn("band", when(col("is_hot"), col("band")))
        )
    )
    partner = when(col("partner.doc_id") < col("doc_id"), col("partner")).alias(
        "partner"
    )
    return _pair_across_bands(paired_seeds).select(
        *_LOCATION_SORT_COLUMNS, partner, "crowded"
    )


def _sliding_argmin_offsets(values: np.ndarray, max_offset: int) -> np.ndarray:
    """Return the offset of the first minimum in each sliding window. Avoids argmin, which would copy every window."""
    minima = values[: len(values) - max_offset].copy()
    offsets = np.zeros(len(minima), dtype=np.int32)
    for offset in range(1, max_offset + 1):
        shifted = values[offset : offset + len(minima)]
        np.putmask(offsets, shifted < minima, offset)
        np.minimum(minima, shifted, out=minima)
    return offsets


def _find_hot_anchors(texts: DataFrame, config: WinnowingConfig) -> DataFrame:
    """Estimate which anchors are too frequent for one task. Sampling affects only partitioning, not results."""

    def find_anchors(batch: pa.RecordBatch) -> Iterator[dict]:
        yield {"anchor": config.anchors(batch["text"].to_pylist())[0]}

    task_rows = settings.get_task_rows(texts.sparkSession)
    fraction = min(1.0, _HOT_ANCHOR_SAMPLE_SIZE / task_rows)
    sampled_anchors = map_slices(
        find_anchors, texts.select("text").sample(fraction, seed=0), "anchor bigint"
    )
    flagged_anchors = sampled_anchors.groupBy("anchor").agg(
        (count("*") > task_rows * fraction).alias("is_hot")
    )
    return materialize(flagged_anchors.filter("is_hot"))


def _pair_within_band(seeds: DataFrame) -> DataFrame:
    """Pair each seed with the previous occurrence of its anchor in the same band.

    Only hot anchors have a ``band``. The first seed of a band stores the band's last location in ``opens``
    so that the next band can link to it.
    """
    ordered_window = Window.partitionBy("anchor", "band").orderBy(
        *_LOCATION_SORT_COLUMNS
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    location = struct(*_LOCATION_SORT_COLUMNS)
    is_hot = col("band").isNotNull()
    spans_documents = F.min("doc_id").over(full_window) < F.max("doc_id").over(
        full_window
    )
    is_crowded = (
        is_hot
        | F.max("crowded").over(full_window)
        | ((count("*").over(full_window) > 2) & spans_documents)
    )
    prev_location = coalesce("partner", lag(location).over(ordered_window))
    last_location = struct(
        *(last(name).over(full_window).alias(name) for name in _LOCATION_SORT_COLUMNS)
    ).alias("last")
    band_boundary = when(
        is_hot & prev_location.isNull(), struct("anchor", "band", last_location)
    )
    paired_seeds = seeds.select(
        *_LOCATION_SORT_COLUMNS,
        prev_location.alias("partner"),
        is_crowded.alias("crowded"),
        band_boundary.alias("opens"),
    )
    return paired_seeds.filter((col("partner.doc_id") < col("doc_id")) | col("crowded"))


def _pair_across_bands(paired_seeds: DataFrame) -> DataFrame:
    """Pair each band's first seed with the previous band's last. The window has one row per band of a hot anchor."""
    prev_location = lag("opens.last").over(
        Window.partitionBy("opens.anchor").orderBy("opens.band")
    )
    first_seeds = paired_seeds.filter(col("opens").isNotNull()).withColumn(
        "partner", prev_location
    )
    return paired_seeds.filter(col("opens").isNull()).unionByName(first_seeds)


def _pair_within_slice(
    batch: pa.RecordBatch,
    anchors: np.ndarray,
    text_indices: np.ndarray,
    positions: np.ndarray,
) -> dict:
    """Pair seeds map-side. Only each anchor's first document in the slice is left to pair after the shuffle."""
    doc_ids = batch["doc_id"].to_numpy()[text_indices]
    order = np.lexsort((doc_ids, anchors))
    anchors, doc_ids = anchors[order], doc_ids[order]
    locations = {
        "doc_id": doc_ids,
        "text_hash": batch["text_hash"].to_numpy()[text_indices[order]],
        "position": positions[order],
    }

    is_new_anchor, is_new_document = np.ones((2, len(order)), dtype=bool)
    is_new_anchor[1:] = anchors[1:] != anchors[:-1]
    is_new_document[1:] = is_new_anchor[1:] | (doc_ids[1:] != doc_ids[:-1])
    document_start = np.maximum.accumulate(
        np.where(is_new_document, np.arange(len(order)), 0)
    )
    is_paired = ~is_new_anchor[document_start]
    partners = [values[document_start - 1] for values in locations.values()]
    return locations | {
        # Salt the paired seeds so that a hot anchor's shuffle key receives only one document per slice.
        "anchor": np.where(
            is_paired, anchors ^ locations["text_hash"] ^ doc_ids, anchors
        ),
        "band": batch["band"].to_numpy()[text_indices[order]],
        "partner": pa.StructArray.from_arrays(
            partners, list(locations), mask=pa.array(~is_paired)
        ),
        "crowded": np.isin(anchors, anchors[is_paired]),
    }
