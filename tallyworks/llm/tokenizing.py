"""Byte-level tokenization with a cache that avoids re-encoding repeated words.

Byte-level tokenizers pre-tokenize with ``SPLIT_PATTERN`` and never merge across its matches. There is always
a match boundary before the last whitespace character preceding a word, and between a letter or digit and
the punctuation that follows it. Texts can therefore be split at those points with vectorized operations,
and previously seen chunks need only a cache lookup.
"""

import json
import os
import string
from collections.abc import Callable, Sequence
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyworks.llm.batches import (
    lengths_to_offsets,
    build_binary_array,
    flatten_binary_array,
)
from tallyworks.llm.texts import WHITE_SPACE

# Pre-tokenization pattern for byte-level vocabularies: contractions, letters, digits, punctuation, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_PUNCTUATION = string.punctuation.encode()
_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()

_MEMO_CHUNKS = 600_000
_MAX_CACHED_CHUNK_BYTES = 48
_ID_BYTES = 4


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


class CachedChunkEncoder:
    """Encode an array of texts as lists of token ids, calling ``encode_chunk`` only on cache misses.

    Texts are not split before a word or punctuation mark that starts with a byte in ``uncut``. A full cache
    evicts its newer half, which holds the rarer chunks. Eviction affects performance but never the output.
    """

    def __init__(
        self, encode_chunk: Callable[[str], Sequence[int]], uncut: bytes = b""
    ):
        self._encode_chunk = encode_chunk
        self._is_space = _build_byte_mask(WHITE_SPACE)
        self._is_alphanumeric = _build_byte_mask(_ALPHANUMERIC)
        self._opens_word = ~_build_byte_mask(
            WHITE_SPACE + _UNICODE_SPACE_LEAD_BYTES + uncut
        )
        self._opens_mark = _build_byte_mask(_PUNCTUATION) & ~_build_byte_mask(uncut)
        self._known: dict[bytes, bytes] = {}

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = flatten_binary_array(texts)
        split_offsets = self._cuts(data, text_offsets)
        chunks = build_binary_array(data, split_offsets).dictionary_encode()
        packed, chunk_offsets = flatten_binary_array(
            self._packed_ids(chunks.dictionary.to_pylist()).take(chunks.indices)
        )
        id_offsets = (
            chunk_offsets[np.searchsorted(split_offsets, text_offsets)] // _ID_BYTES
        )
        return pa.ListArray.from_arrays(
            pa.array(id_offsets, pa.int32()), packed.view(np.int32)
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        space_candidates = np.flatnonzero(data[:-1] <= ord(" "))
        is_boundary[space_candidates] = (
            self._is_space[data[space_candidates]]
            & self._opens_word[data[space_candidates + 1]]
        )
        # Do not split on whitespace in a text's last byte: the following word belongs to the next text.
        is_boundary[text_offsets - 1] = False
        before_punctuation = np.flatnonzero(self._opens_mark[data[1:]])
        is_boundary[before_punctuation + 1] = self._is_alphanumeric[
            data[before_punctuation]
        ]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _packed_ids(self, chunks: list[bytes]) -> pa.Array:
        if len(self._known) > _MEMO_CHUNKS:
            self._known = dict(islice(self._known.items(), _MEMO_CHUNKS // 2))
        packed = list(map(self._known.get, chunks))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        encoded = [
            self._encode_chunk(chunks[index].decode(errors="replace"))
            for index in cache_misses
        ]
        id_buffer = np.fromiter(chain.from_iterable(encoded), np.int32).view(np.uint8)
        for index, ids in zip(
            cache_misses,
            build_binary_array(
                id_buffer, _ID_BYTES * lengths_to_offsets(list(map(len, encoded)))
            ).to_pylist(),
        ):
            packed[index] = ids
            if len(chunks[index]) <= _MAX_CACHED_CHUNK_BYTES:
                self._known[chunks[index]] = ids
        return pa.array(packed, pa.large_binary())


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def is_single_word(chunk: str) -> bool:
    """Return whether a chunk is all letters after an optional space, and thus a single ``SPLIT_PATTERN`` match."""
    return chunk.removeprefix(" ").isalpha()


def load_cached_encoder(tokenizer_path: str) -> CachedChunkEncoder:
    """Load a ``tokenizers`` file as a cached encoder that adds no special tokens.

    Texts are split into chunks only for plain byte-level tokenizers; other tokenizers receive whole texts.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    if not _is_plain_byte_level(json.loads(tokenizer_json)):
        return CachedChunkEncoder(encode_text, uncut=bytes(range(256)))

    # The model maps printable bytes to themselves, and the rest to consecutive code points starting at 256.
    alphabet = set(map(ord, ByteLevel.alphabet()))
    byte_to_unicode = dict(
        zip(sorted(range(256), key=lambda byte: byte not in alphabet), sorted(alphabet))
    )

    def encode_chunk(chunk: str) -> list[int]:
        if not is_single_word(chunk):
            return encode_text(chunk)
        # Fast path: a single word needs no pre-tokenization or offset tracking, which dominate tokenizer time.
        return [
            token.id
            for token in tokenizer.model.tokenize(
                chunk.encode().decode("latin-1").translate(byte_to_unicode)
            )
        ]

    added_tokens = [
        token.content.encode()
        for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return CachedChunkEncoder(
        encode_chunk,
        bytes(
            {token[0] for token in added_tokens}
            | set(b"".join(added_tokens)) & set(_PUNCTUATION)
        ),
    )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(
            token["rstrip"] or token["single_word"] or token["content"].isalpha()
            for token in added_tokens
        )
        and not any(
            char.isspace() for token in added_tokens for char in token["content"]
        )
    )
