"""Queries that run each corpus operator with its production settings over a full table in a data directory.

Each query returns a report with one compact row per document, page or search result. Texts, ids and spans are
summarised as counts and digests, so that runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    ifnull,
    length,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sha2,
    size,
    transform,
)

from tallyworks.llm import byte_bpe
from tallyworks.llm.identifiers import PII_TYPES
from tallyworks.llm.main_text import extract_main_text
from tallyworks.llm.mixing import MixPlan, assign_cyclic_weights, plan_mix
from tallyworks.llm.personal_data import DISCOVERED_PII_TYPE, PersonalDataDetector
from tallyworks.llm.quality import fit_quality_model
from tallyworks.llm.repeats import remove_repeated_spans
from tallyworks.llm.simhash import find_near_duplicate_groups
from tallyworks.llm.tables import read_corpus_table
from tallyworks.llm.texts import WORD_PATTERN, word_count
from tallyworks.llm.token_shards import read_token_shards, write_token_shards
from tallyworks.llm.tokenizing import resolve_tokenizer_path, load_cached_encoder
from tallyworks.llm.top_k import quantize_embeddings, find_top_inner_products
from tallyworks.plans.lineage import create_scratch_dir

SHARD_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def load_multilingual_ranks() -> dict[bytes, int]:
    """Load the multilingual byte-level BPE vocabulary from ``TOKENIZER_DIR``."""
    return byte_bpe.load_ranks(resolve_tokenizer_path(MULTILINGUAL_RANKS))


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 150% of the total word count, with at most two copies of each document.

    Source weights cycle through 3, 1, 2 in source name order.
    """
    return plan_mix(
        docs,
        word_count("text"),
        assign_cyclic_weights(docs, (3, 1, 2)),
        share=1.5,
        max_copies=2,
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the fixed rules and the isolation forest."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels")
    ).judge(docs)
    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select(
        "doc_id", *stat_columns, "base_failed", "kept", "anomaly_score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th vector, return the top 5 other vectors in the table by integer inner product."""
    vectors = quantize_embeddings(read_corpus_table(spark, data_dir, "embeddings"))
    return find_top_inner_products(
        vectors.filter(col("vec_id") % 50 == 0), vectors, k=5
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, a digest of its rule-based spans, and all spans as a string."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    doc_spans = PersonalDataDetector(
        read_corpus_table(spark, data_dir, "documents")
    ).spans()
    rule_spans = F.filter("spans", lambda span: span.kind != DISCOVERED_PII_TYPE)
    return doc_spans.select(
        "doc_id",
        *map(count_spans, PII_TYPES),
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(DISCOVERED_PII_TYPE),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to Simple-8b shards with end-of-document id 0, then read them back and summarise them."""
    shard_dir = create_scratch_dir(spark)
    encode = load_cached_encoder(resolve_tokenizer_path(SHARD_TOKENIZER))
    write_token_shards(
        read_corpus_table(spark, data_dir, "documents"), encode, shard_dir, end_id=0
    )
    return read_token_shards(spark, shard_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count under ``plan_standard_mix``, with its source's size and target."""
    docs = read_corpus_table(spark, data_dir, "documents")
    assigned = plan_standard_mix(docs).assign(docs, word_count("text"))
    sampled_words = (col("copies") * col("size")).alias("taken")
    return assigned.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning the token count and digests of the token ids and decoded text."""
    round_tripped = byte_bpe.encode_and_decode(
        read_corpus_table(spark, data_dir, "documents"), load_multilingual_ranks()
    )
    return round_tripped.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13+ words found in an earlier document; return word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents")
    )
    remaining_words = deduplicated.select(
        "doc_id",
        "n_removed",
        regexp_extract_all(ifnull("text", lit("")), lit(WORD_PATTERN), 0),
    )
    return remaining_words.toDF("doc_id", "n_removed", "words").select(
        "doc_id",
        (size("words") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("words", " "), 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component of near-duplicates."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
