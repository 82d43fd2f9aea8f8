"""Simple-8b integer compression: pack as many values into each 64-bit word as their bit width allows.

The top four bits of a word select the layout of the other 60 (Anh and Moffat, "Index compression using
64-bit words", 2010). Values of ``2**60 - 1`` or more are written as an escape marker and two 32-bit halves.

A stream is an array of unsigned 64-bit words::

    value count | values per block | block offsets and end offset | encoded words

Blocks are word-aligned, so each can be decoded independently and encoding is vectorized across blocks.
"""

import numpy as np

from tallyworks.llm.batches import lengths_to_offsets

BLOCK_VALUES = 1024

# Values per word and bits per value, indexed by selector. The first two selectors encode runs of zeros.
_COUNTS = (240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
_WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

_DATA_BITS = 60
_ESCAPE = (1 << _DATA_BITS) - 1
_HALF_BITS = 32
_HEADER_WORDS = 2


def pack(values: np.ndarray, block_size: int = BLOCK_VALUES) -> np.ndarray:
    """Encode integers as a Simple-8b stream. Negative values are reinterpreted as unsigned 64-bit integers."""
    block_bounds = np.append(np.arange(0, len(values), block_size), len(values))
    escaped, block_bounds = _escape(values.astype(np.uint64), block_bounds)
    selectors = _find_densest_selectors(escaped, block_bounds)
    starts = _find_word_starts(selectors, block_bounds)

    word_selectors = selectors[starts]
    words = np.empty(len(starts), dtype=np.uint64)
    for selector in np.flatnonzero(np.bincount(word_selectors)).tolist():
        word_indices = np.flatnonzero(word_selectors == selector)
        value_starts = starts[word_indices]
        packed = np.full(len(word_indices), selector << _DATA_BITS, dtype=np.uint64)
        for slot in range(_COUNTS[selector]):
            packed |= escaped[slot:][value_starts] << (slot * _WIDTHS[selector])
        words[word_indices] = packed
    header = np.append([len(values), block_size], np.searchsorted(starts, block_bounds))
    return np.concatenate([header.astype(np.uint64), words])


def unpack(stream: np.ndarray, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Return the unsigned values ``[start:stop]`` of a stream, decoding only the blocks that contain them."""
    n_values, block_size, offsets, words = _parse_stream(stream)
    start, stop, _ = slice(start, stop).indices(n_values)
    first_block, offset_in_block = divmod(start, block_size)
    words = words[offsets[first_block] : offsets[-(-stop // block_size)]]

    selectors = (words >> _DATA_BITS).astype(np.uint8)
    value_offsets = lengths_to_offsets(np.take(_COUNTS, selectors))
    escaped = np.empty(value_offsets[-1], dtype=np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_indices = np.flatnonzero(selectors == selector)
        width = _WIDTHS[selector]
        value_starts = value_offsets[word_indices]
        packed = words[word_indices]
        for slot in range(_COUNTS[selector]):
            escaped[slot:][value_starts] = (packed >> (slot * width)) & (
                (1 << width) - 1
            )
    return _unescape(escaped)[offset_in_block : offset_in_block + max(stop - start, 0)]


def split_streams(words: np.ndarray) -> list[np.ndarray]:
    """Split concatenated streams into individual streams."""
    streams = []
    while len(words):
        _, _, offsets, payload = _parse_stream(words)
        size = _HEADER_WORDS + len(offsets) + len(payload)
        streams.append(words[:size])
        words = words[size:]
    return streams


def _parse_stream(stream: np.ndarray) -> tuple[int, int, np.ndarray, np.ndarray]:
    n_values, block_size = stream[:_HEADER_WORDS].tolist()
    payload_start = _HEADER_WORDS + -(-n_values // block_size) + 1
    offsets = stream[_HEADER_WORDS:payload_start].astype(np.int64)
    return (
        n_values,
        block_size,
        offsets,
        stream[payload_start : payload_start + offsets[-1]],
    )


def _escape(
    values: np.ndarray, block_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    overflow_indices = np.flatnonzero(values >= _ESCAPE)
    if not len(overflow_indices):
        return values, block_bounds
    halves = np.column_stack(
        np.divmod(values[overflow_indices], 1 << _HALF_BITS)
    ).ravel()
    escaped = np.insert(
        np.minimum(values, _ESCAPE), np.repeat(overflow_indices + 1, 2), halves
    )
    return escaped, block_bounds + 2 * np.searchsorted(overflow_indices, block_bounds)


def _unescape(escaped: np.ndarray) -> np.ndarray:
    marker_indices = np.flatnonzero(escaped == _ESCAPE)
    if not len(marker_indices):
        return escaped
    escaped[marker_indices] = (
        escaped[marker_indices + 1] << _HALF_BITS | escaped[marker_indices + 2]
    )
    return np.delete(escaped, np.concatenate([marker_indices + 1, marker_indices + 2]))


def _find_densest_selectors(values: np.ndarray, block_bounds: np.ndarray) -> np.ndarray:
    """For each start position, find the selector that packs the most values without crossing a block boundary."""
    selectors = np.full(len(values), len(_COUNTS), dtype=np.uint8)
    continues_block = np.ones(len(values), dtype=bool)
    continues_block[block_bounds[:-1]] = False
    # If a selector fits, all sparser ones fit too, so counting the selectors that fit gives the densest.
    for count, width in zip(reversed(_COUNTS), reversed(_WIDTHS)):
        fits = values < (1 << width)
        if count > 1:
            rest_fits = _sliding_window_all((fits & continues_block)[1:], count - 1)
            fits = fits[: len(rest_fits)] & rest_fits
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors


def _sliding_window_all(flags: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the logical AND of each sliding window of ``window_size`` flags by repeated doubling."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        flags = flags[:-step] & flags[step:]
        current_size = current_size + step
    return flags


def _find_word_starts(selectors: np.ndarray, block_bounds: np.ndarray) -> np.ndarray:
    """Return the index of each word's first value, advancing all blocks by one word per iteration."""
    is_start = np.zeros(len(selectors), dtype=bool)
    counts = np.array(_COUNTS)
    positions = block_bounds[:-1]
    ends = block_bounds[1:]
    while len(positions):
        is_start[positions] = True
        positions = positions + counts[selectors[positions]]
        is_active = positions < ends
        positions = positions[is_active]
        ends = ends[is_active]
    return np.flatnonzero(is_start)
