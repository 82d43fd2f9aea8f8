"""Near-duplicate detection with SimHash: similar texts have fingerprints with a small Hamming distance.

Texts are scanned once, reducing each document to its id, text hash and fingerprint. Exact duplicates
collapse to one fingerprint, so linking them costs no more than linking a single document.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, struct
from xxhash import xxh64_intdigest

from tallyworks.llm.batches import map_values
from tallyworks.llm.pigeonring import BITS, find_spanning_edges
from tallyworks.llm.rows import wrap_rows_in_struct
from tallyworks.llm.texts import text_hash, encode_utf8
from tallyworks.operators.graph import connected_components
from tallyworks.operators.joins import Lookup
from tallyworks.plans.lineage import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 32_768


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a signed integer with the bits that are set in more than half of the text's XXH64 shingle hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than
    ``shingle_words`` is treated as a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
    bit_counts = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the ``simhash`` of a text column, returning 0 for null."""
    return map_values(
        partial(simhash, shingle_words=shingle_words), encode_utf8(text), "bigint"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``is_first`` for each input row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is the
    smallest id in the connected component, or null if all its ids are null. ``is_first`` marks the canonical
    document with that id, including its duplicate rows. Ties on id are broken by the lower text hash.

    Null, empty and blank texts have fingerprint 0 and are linked like any other. Long texts are not
    truncated, other columns are ignored, and empty input returns no rows.
    """
    fingerprinted = materialize(
        docs.select(
            "doc_id",
            text_hash(),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    fingerprint_stats = materialize(
        fingerprinted.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("rows")
        )
    )

    components = connected_components(
        find_spanning_edges(fingerprint_stats.select("fingerprint"), max_distance)
    )
    labelled = fingerprint_stats.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    # Most groups are singletons, which need no lookup entry.
    duplicates = labelled.filter(col("component").isNotNull() | (col("rows") > 1))
    duplicates = materialize(
        duplicates.select(
            "fingerprint", "first", coalesce("component", "fingerprint").alias("group")
        )
    )
    canonical_by_fingerprint = Lookup(
        duplicates.groupBy("group").agg(F.min("first").alias("first")), ["group"]
    ).attach(duplicates.drop("first"))

    canonical_key = coalesce("first", sort_key)
    grouped = Lookup(canonical_by_fingerprint.drop("group"), ["fingerprint"]).attach(
        fingerprinted
    )
    return grouped.select(
        *fingerprinted.columns,
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one canonical row per group from ``find_near_duplicate_groups``, preserving the input columns.

    Among rows with the same id and text, an arbitrary one is kept.
    """
    canonical_docs = find_near_duplicate_groups(
        docs, shingle_words, max_distance
    ).filter("is_first")
    canonical_keys = canonical_docs.select(
        concat_ws(" ", "text_hash", "doc_id").alias("key")
    )
    keyed_docs = wrap_rows_in_struct(
        docs, concat_ws(" ", text_hash(), "doc_id").alias("key")
    )
    # Rows are deduplicated map-side before the shuffle. A single non-null key lets the join reuse that shuffle.
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )
