"""Text helpers shared by all operators: word boundaries, UTF-8 encoding and text hashing."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, encode, lit, regexp_count, xxhash64

# Words are delimited by ASCII whitespace only, matching ``bytes.split``.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8, returning empty bytes for null."""
    return encode(coalesce(text, lit("")), "UTF-8")


def word_count(text: Column | str) -> Column:
    """Count the words in a text column, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(WORD_PATTERN)).cast("bigint")


def text_hash(text: Column | str = "text") -> Column:
    """Return a hash that, combined with ``doc_id``, identifies a text even when ids are duplicated or null."""
    return xxhash64(text).alias("text_hash")
