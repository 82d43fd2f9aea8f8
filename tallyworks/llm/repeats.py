"""Substring deduplication using seed-and-extend: remove passages that also occur in an earlier document.

1. Join documents on winnowed anchors, pairing each occurrence with one partner (see ``winnowing``).
2. Chain nearby seeds on the same diagonal and extract the partner's words around each chain.
3. Extend each seed in both directions against that excerpt, keeping maximal matches of at least ``min_words``.
4. Compare the unmatched ("open") windows around frequent ("crowded") anchors by 128-bit digest. This covers
   the case where the partner shares only the anchor while a third document shares the whole passage.

The last step makes the result exact without generating all pairs of an anchor's occurrences.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import compress, count
from operator import ne

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    struct,
    when,
)
from xxhash import xxh3_128_digest

from tallyworks.llm.batches import (
    lengths_to_offsets,
    map_arrays,
    map_rows,
    map_slices,
    map_values,
)
from tallyworks.llm.rows import with_lookup_columns
from tallyworks.llm.texts import text_hash, encode_utf8
from tallyworks.llm.winnowing import WinnowingConfig, pair_seeds
from tallyworks.operators.joins import Lookup
from tallyworks.plans.lineage import materialize

_TEXT_KEY = ["doc_id", "text_hash"]
_KEY_SCHEMA = "doc_id bigint, text_hash bigint"
_DIAGONAL_KEY = ["partner", *_TEXT_KEY, "shift"]
_CHAIN_SCHEMA = (
    "struct<seeds array<int>, crowded array<int>, start int, excerpt binary>"
)
_SPANS_SCHEMA = "array<struct<start int, end int>>"
_WORD_AND_SPACE = re.compile(rb"\S+\s*")


def find_repeated_spans(
    docs: DataFrame, winnowing: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Return the maximal runs of repeated words as ``spans``, keyed by ``doc_id`` and ``text_hash``.

    A word is repeated if it is in a window of ``min_words`` words that also occurs in a document with a
    smaller id. Words are compared exactly, and spans are zero-based word ranges ``[start, end)``. Texts
    without repeats are omitted. Rows with the same id do not match each other, and null ids are ignored.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"), text_hash(), encode_utf8("text").alias("text")
    ).dropna(subset="doc_id")
    seeds = pair_seeds(texts, winnowing)

    # Seeds without a partner fall back to their own text's join key.
    join_keys = [coalesce(f"partner.{name}", name).alias(name) for name in _TEXT_KEY]
    shift = (col("partner.position") - col("position")).alias("shift")
    requests = seeds.select(
        *join_keys, struct(*_TEXT_KEY, "position", shift, "crowded").alias("item")
    )
    chains = map_slices(
        partial(_extract_excerpts, winnowing),
        _join_items_to_texts(requests, texts),
        f"{_KEY_SCHEMA}, item {_CHAIN_SCHEMA}",
    )

    extended_schema = f"{_KEY_SCHEMA}, matches {_SPANS_SCHEMA}, open_windows array<struct<start int, digest binary>>"
    extended = materialize(
        map_rows(
            partial(_extend_seeds, winnowing),
            _join_items_to_texts(chains, texts),
            extended_schema,
        )
    )
    matches = extended.select(*_TEXT_KEY, inline("matches"))
    all_matches = matches.unionByName(
        _shared_open_windows(extended, winnowing.min_words)
    )
    spans_by_text = all_matches.groupBy(*_TEXT_KEY).agg(
        collect_set(array("start", "end")).alias("spans")
    )
    return spans_by_text.withColumn(
        "spans", map_arrays(_merge_spans, col("spans"), _SPANS_SCHEMA)
    )


def remove_repeated_spans(
    docs: DataFrame, winnowing: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Remove the spans reported by ``find_repeated_spans`` from each ``text``.

    Adds or replaces the columns ``removed`` (the spans) and ``n_removed`` (their total word count).
    Repeats may be of any length and are detected on the input, not on the text left after removal. Each word
    is removed with its trailing whitespace. All rows are kept, even if their text becomes empty. Null texts
    and texts without repeats are unchanged, and empty input returns no rows.
    """
    spans_lookup = Lookup(
        materialize(find_repeated_spans(docs, winnowing)), _TEXT_KEY, stored=True
    )
    text_with_spans = struct(
        when(col("spans").isNotNull(), encode_utf8("text")).alias("text"), "spans"
    )
    removed = coalesce("spans", array().cast(_SPANS_SCHEMA))
    output_columns = {
        "text": coalesce(
            map_values(_remove_spans, text_with_spans, "binary").cast("string"), "text"
        ),
        "removed": removed,
        "n_removed": aggregate(
            removed,
            lit(0).cast("bigint"),
            lambda acc, span: acc + span.end - span.start,
        ),
    }
    return with_lookup_columns(
        docs,
        [col("doc_id").cast("bigint"), text_hash(), "text"],
        spans_lookup,
        output_columns,
    )


def _join_items_to_texts(items: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each text to its distinct ``items``, whose count scales with text length rather than duplicate count."""
    return texts.join(
        items.groupBy(*_TEXT_KEY).agg(collect_set("item").alias("items")), _TEXT_KEY
    )


def _extract_excerpts(
    winnowing: WinnowingConfig, partners: pa.RecordBatch
) -> Iterator[dict]:
    """Extract the partner's words around each seed chain, with positions relative to the requesting text."""
    seeds, chain_offsets = _chain_seeds(
        partners["items"], winnowing.min_words + winnowing.reach
    )
    positions = seeds["position"].to_numpy()
    first_seeds = seeds.take(chain_offsets[:-1])
    shifts = first_seeds["shift"].fill_null(0).to_numpy()
    starts = np.maximum(
        positions[chain_offsets[:-1]] - winnowing.reach, np.maximum(-shifts, 0)
    )
    ends = np.where(
        first_seeds["shift"].is_valid(),
        positions[chain_offsets[1:] - 1] + winnowing.min_words,
        starts,
    )

    @lru_cache(maxsize=1)
    def get_partner_words(partner: int) -> list[bytes]:
        return partners["text"][partner].as_py().split()

    def filter_positions(mask: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.asarray(mask))[chain_offsets],
            seeds["position"].filter(mask),
        )

    excerpt_ranges = zip(
        first_seeds["partner"].to_pylist(), starts + shifts, ends + shifts
    )
    excerpts = [
        b" ".join(get_partner_words(partner)[start:end]) if start < end else b""
        for partner, start, end in excerpt_ranges
    ]
    chains = {
        "seeds": filter_positions(seeds["shift"].is_valid()),
        "crowded": filter_positions(seeds["crowded"]),
        "start": starts,
        "excerpt": excerpts,
    }
    yield {name: first_seeds[name] for name in _TEXT_KEY} | {
        "item": pa.record_batch(chains).to_struct_array()
    }


def _chain_seeds(items: pa.Array, max_gap: int) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the flattened seeds, sorted by diagonal and position, and the offsets that delimit their chains."""
    seeds = pa.RecordBatch.from_struct_array(items.flatten()).append_column(
        "partner", pa.array(_get_parent_indices(items))
    )
    seeds = seeds.sort_by(
        [(name, "ascending") for name in [*_DIAGONAL_KEY, "position"]]
    )
    is_boundary = np.diff(seeds["position"]) > max_gap
    for name in _DIAGONAL_KEY:
        is_boundary |= np.diff(seeds[name].fill_null(0)) != 0
    return seeds, np.flatnonzero(np.r_[True, is_boundary, True])


def _get_parent_indices(list_array: pa.Array) -> np.ndarray:
    """Return the parent list index of each flattened element."""
    return np.repeat(np.arange(len(list_array)), list_array.value_lengths())


def _extend_seeds(winnowing: WinnowingConfig, row: dict) -> Iterator[tuple]:
    """Yield a text's matches with its partners, plus the windows at frequent anchors that no match contains."""
    words = row["text"].split()
    window_size = winnowing.min_words
    matches = [
        match
        for chain in row["items"]
        for match in _find_maximal_matches(words, chain, window_size)
    ]
    is_unmatched = np.zeros(len(words) - window_size + 1, dtype=bool)
    for seed in (seed for chain in row["items"] for seed in chain["crowded"]):
        is_unmatched[max(seed - winnowing.reach, 0) : seed + 1] = True
    for start, end in matches:
        is_unmatched[start : end - window_size + 1] = False
    starts = np.flatnonzero(is_unmatched).tolist()
    unmatched_windows = [
        (start, xxh3_128_digest(b" ".join(words[start : start + window_size])))
        for start in starts
    ]
    yield row["doc_id"], row["text_hash"], matches, unmatched_windows


def _find_maximal_matches(
    words: list[bytes], chain: dict, min_words: int
) -> Iterator[tuple[int, int]]:
    offset = chain["start"]
    partner_words = chain["excerpt"].split()
    doc_words = words[offset : offset + len(partner_words)]
    end = 0
    # Extend each seed to the nearest mismatch on either side.
    mismatches = [
        -1,
        *compress(count(), map(ne, doc_words, partner_words)),
        len(doc_words),
    ]
    for seed in chain["seeds"]:
        if seed - offset < end:
            continue
        next_index = bisect_left(mismatches, seed - offset)
        start = mismatches[next_index - 1] + 1
        end = mismatches[next_index]
        if end - start >= min_words:
            yield offset + start, offset + end


def _shared_open_windows(extended: DataFrame, min_words: int) -> DataFrame:
    """Return the unmatched windows that also occur in an earlier document.

    A window's first occurrence is always among the unmatched windows.
    """
    windows = extended.select(*_TEXT_KEY, inline("open_windows"))
    doc_id_ranges = windows.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    shared_digests = Lookup(
        doc_id_ranges.filter(col("first") < col("last")).drop("last"), ["digest"]
    )
    duplicate_windows = shared_digests.attach(windows).filter(
        col("first") < col("doc_id")
    )
    return duplicate_windows.select(
        *_TEXT_KEY, "start", (col("start") + min_words).alias("end")
    )


def _merge_spans(spans: pa.Array) -> pa.Array:
    """Sort each list of spans and merge those that are adjacent or overlapping."""
    # Store the list index in the high bits of each position so that a single sort handles all lists.
    packed_positions = spans.flatten().flatten().to_numpy().reshape(-1, 2).T + (
        _get_parent_indices(spans) << 32
    )
    starts, ends = np.sort(packed_positions)
    has_gap = starts[1:] > ends[:-1]
    starts = starts[np.r_[True, has_gap]]
    ends = ends[np.r_[has_gap, True]]
    merged = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts >> 32, np.arange(len(spans) + 1)), merged
    )


def _remove_spans(row: dict) -> bytes | None:
    if row["spans"] is None:
        return None
    words = _WORD_AND_SPACE.findall(row["text"])
    for span in row["spans"]:
        words[span["start"] : span["end"]] = [b""] * (span["end"] - span["start"])
    return b"".join(words)
