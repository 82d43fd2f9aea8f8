"""Byte-level BPE tokenizer that loads a ranks file and uses a segment tree to select each merge.

A piece starts as one token per byte. The tree stores the rank of the pair starting at each byte
position, so its root is the leftmost pair with the lowest rank. Each merge updates three leaves,
so encoding a piece of ``n`` bytes takes ``O(n log n)`` even if it is a single very long word.
"""

import base64
from collections.abc import Callable, Mapping
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyworks.llm.batches import map_arrays, broadcast_function
from tallyworks.llm.texts import encode_utf8
from tallyworks.llm.tokenizing import SPLIT_PATTERN, CachedChunkEncoder, is_single_word

_NO_MERGE = 1 << 31


def load_ranks(path: str) -> dict[bytes, int]:
    """Load a file with one base64 token and its rank (also its id) per line. All 256 bytes must have a token."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} lacks a token for some byte, so it cannot encode every text"
        )
    return ranks


class RankSegmentTree:
    """Segment tree that tracks the minimum rank and its leftmost position."""

    def __init__(self, ranks: list[int]):
        self._size = len(ranks)
        # Store rank * size + position, so a single comparison also breaks ties by leftmost position.
        self._nodes = nodes = [0] * self._size + [
            rank * self._size + position for position, rank in enumerate(ranks)
        ]
        for node in range(self._size - 1, 0, -1):
            left, right = nodes[2 * node], nodes[2 * node + 1]
            nodes[node] = left if left < right else right

    def lowest(self) -> tuple[int, int]:
        """Return the minimum rank and its leftmost position."""
        return divmod(self._nodes[1], self._size)

    def update(self, position: int, rank: int) -> None:
        """Set the rank at ``position`` and update its ancestors, stopping at the first unchanged node."""
        nodes = self._nodes
        node = self._size + position
        value = rank * self._size + position
        while node and nodes[node] != value:
            nodes[node] = value
            if nodes[node ^ 1] < value:
                value = nodes[node ^ 1]
            node >>= 1


def encode_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode one match of the split pattern as token ids. Pieces already in the vocabulary skip merging."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    # Track the current tokens as a doubly linked list of their start positions.
    next_start = list(range(1, size + 1))
    prev_start = list(range(-1, size))

    def get_pair_rank(start: int) -> int:
        right_start = next_start[start]
        return (
            ranks.get(piece[start : next_start[right_start]], _NO_MERGE)
            if right_start < size
            else _NO_MERGE
        )

    tree = RankSegmentTree(
        [ranks.get(piece[start : start + 2], _NO_MERGE) for start in range(size - 1)]
        + [_NO_MERGE]
    )
    rank, start = tree.lowest()
    while rank != _NO_MERGE:
        removed_start = next_start[start]
        next_start[start] = next_start[removed_start]
        prev_start[next_start[start]] = start
        tree.update(removed_start, _NO_MERGE)
        tree.update(start, get_pair_rank(start))
        if start:
            tree.update(prev_start[start], get_pair_rank(prev_start[start]))
        rank, start = tree.lowest()

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_start[start]]])
        start = next_start[start]
    return ids


def build_cached_encoder(ranks: Mapping[bytes, int]) -> CachedChunkEncoder:
    """Build a caching encoder that tokenizes arrays of texts using ``ranks``."""
    split_regex = regex.compile(SPLIT_PATTERN)

    def encode_chunk(chunk: str) -> list[int]:
        if is_single_word(chunk):
            return encode_piece(chunk.encode(), ranks)
        return [
            token_id
            for piece in split_regex.findall(chunk)
            for token_id in encode_piece(piece.encode(), ranks)
        ]

    return CachedChunkEncoder(encode_chunk)


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    text_col: str = "text",
    ids_col: str = "ids",
) -> DataFrame:
    """Tokenize ``text_col`` into ``ids_col``, replacing that column if it exists. Does not shuffle.

    Null or empty text produces no ids. Special tokens are not recognized and are encoded as ordinary text.
    All rows are preserved, including duplicates, and empty input gives empty output. No other column is
    read, and there is no limit on text length.
    """
    return docs.withColumn(
        ids_col,
        map_arrays(
            broadcast_function(docs.sparkSession, build_cached_encoder(ranks)),
            encode_utf8(text_col),
            "array<int>",
        ),
    )


def decode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    ids_col: str = "ids",
    decoded_col: str = "decoded",
) -> DataFrame:
    """Decode the token ids in ``ids_col`` into ``decoded_col``, replacing that column if it exists.

    The result is binary because a token sequence may end in the middle of a character. It is empty for an
    empty list, and null if the list is null or contains a null or out-of-vocabulary id.
    """
    return docs.withColumn(
        decoded_col,
        map_arrays(
            broadcast_function(docs.sparkSession, _make_decoder(ranks)),
            docs[ids_col],
            "binary",
        ),
    )


def encode_and_decode(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Combine ``encode`` and ``decode`` in one UDF, so the ids cross the Python/JVM boundary only once."""
    encoder = build_cached_encoder(ranks)
    decoder = _make_decoder(ranks)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encoder(texts)
        return pa.StructArray.from_arrays([ids, decoder(ids)], ["ids", "decoded"])

    result = map_arrays(
        broadcast_function(docs.sparkSession, round_trip),
        encode_utf8("text"),
        "struct<ids array<int>, decoded binary>",
    )
    return docs.withColumn("ids", result).withColumns(
        {name: col("ids")[name] for name in ("ids", "decoded")}
    )


def _make_decoder(ranks: Mapping[bytes, int]) -> Callable[[pa.Array], pa.Array]:
    id_to_token = {rank: token for token, rank in ranks.items()}
    return partial(
        _join_tokens,
        pa.array(map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()),
    )


def _join_tokens(tokens: pa.Array, lists: pa.Array) -> pa.Array:
    ids = lists.flatten()
    token_bytes = tokens.take(
        pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens))), ids, None
        )
    )
    offsets = pc.subtract(lists.offsets, lists.offsets[0])
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, token_bytes, mask=lists.is_null()), b""
    )
