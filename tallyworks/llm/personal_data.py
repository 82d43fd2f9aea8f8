"""Detect and mask personal data (PII), including types that no fixed rule covers.

Fixed rules match email addresses, IP addresses, card numbers and international phone numbers. These matches
seed the bootstrapping: their surrounding words become lexical patterns, such as ``call me at <*>``. Patterns
that are reliable across the corpus then detect other values in the same slot, such as local phone numbers,
mistyped card numbers and usernames.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from tallyworks.llm.batches import map_values
from tallyworks.llm.bootstrap import Bootstrap
from tallyworks.llm.identifiers import (
    PII_TYPES,
    find_candidate_spans,
    extract_lexical_patterns,
    find_rule_spans,
)
from tallyworks.llm.rows import with_lookup_columns
from tallyworks.llm.texts import text_hash, encode_utf8
from tallyworks.operators.joins import Lookup
from tallyworks.plans.lineage import materialize

DISCOVERED_PII_TYPE = "identifier"

_TEXT_KEY = ["doc_id", "text_hash"]
_MENTIONS_SCHEMA = "array<struct<kind string, start int, end int, instance string, patterns array<string>>>"
_PII_INDICATOR_BYTES = b"0123456789@"


class PersonalDataDetector:
    """Detect PII using rules and learned patterns. The constructor scans every text once and learns the patterns.

    ``seeds`` is an optional DataFrame of known entities, with ``instance`` (the exact text) and ``kind``.
    Null text is treated as empty. Duplicate rows get the same spans and do not increase pattern confidence.
    Only ``doc_id`` (nullable) and ``text`` are read. Texts are never truncated, and empty input yields
    empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        seeds: DataFrame | None = None,
        bootstrap: Bootstrap = Bootstrap(),
    ):
        self._docs = docs
        mentions = map_values(_mentions, encode_utf8("text"), _MENTIONS_SCHEMA).alias(
            "mentions"
        )
        self._rows = materialize(docs.select("doc_id", text_hash(), mentions))
        self._mentions = self._rows.select(*_TEXT_KEY, inline("mentions"))

        seed_instances = self._mentions.select("instance", "kind")
        seed_instances = (
            seed_instances
            if seeds is None
            else seed_instances.unionByName(seeds.select("instance", "kind"))
        )
        self.learned = bootstrap.learn(
            self._mentions.withColumn("pattern", explode("patterns")), seed_instances
        )

    def spans(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``), with spans sorted by start, then kind.

        Offsets are in code points and ``end`` is exclusive. Rule-based spans keep their own kind, and spans of
        different kinds may overlap. Every occurrence of a learned identifier in the corpus has kind ``identifier``.
        """
        return self._found.attach(self._rows).select(
            "doc_id", coalesce("spans", array()).alias("spans")
        )

    def masked(self) -> DataFrame:
        """Return the documents with each span replaced by a placeholder for its kind, such as ``<EMAIL>``.

        Overlapping spans are merged into one placeholder with the first span's kind. Everything else is unchanged.
        """
        mask_input = struct(
            when(col("spans").isNotNull(), encode_utf8("text")).alias("text"), "spans"
        )
        masked_text = coalesce(map_values(_mask_spans, mask_input, "string"), "text")
        return with_lookup_columns(
            self._docs,
            ["doc_id", text_hash(), "text"],
            self._found,
            {"text": masked_text},
        )

    @cached_property
    def _found(self) -> Lookup:
        accepted_instances = Lookup(
            self.learned.instances.select("instance"), ["instance"], stored=True
        )
        kind = coalesce("kind", lit(DISCOVERED_PII_TYPE)).alias("kind")
        sortable_span = struct(
            "start",
            array_position(lit([*PII_TYPES, DISCOVERED_PII_TYPE]), kind),
            kind,
            "end",
        )
        spans = transform(sort_array(collect_set(sortable_span)), _as_span).alias(
            "spans"
        )
        spans_by_doc = (
            accepted_instances.known(self._mentions.drop("patterns"))
            .groupBy(*_TEXT_KEY)
            .agg(spans)
        )
        return Lookup(materialize(spans_by_doc), _TEXT_KEY, stored=True)


def _as_span(mention: Column) -> Column:
    return struct(*(mention[name].alias(name) for name in ("kind", "start", "end")))


def _mentions(encoded: bytes) -> list[tuple]:
    if len(encoded.translate(None, _PII_INDICATOR_BYTES)) == len(encoded):
        return []
    text = encoded.decode(errors="replace")
    rule_spans = find_rule_spans(text)
    spans = [*rule_spans, *find_candidate_spans(text, rule_spans)]
    return [
        (*span, text[span.start : span.end], extract_lexical_patterns(text, span))
        for span in spans
    ]


def _mask_spans(row: dict) -> str | None:
    if row["spans"] is None:
        return None
    text = row["text"].decode(errors="replace")
    parts = []
    position = 0
    for span in row["spans"]:
        if span["start"] >= position:
            parts += [text[position : span["start"]], f"<{span['kind'].upper()}>"]
        position = max(position, span["end"])
    return "".join([*parts, text[position:]])
