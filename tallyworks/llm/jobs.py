"""End-to-end jobs that run the corpus operators on Parquet tables and produce their full outputs."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.llm import byte_bpe, simhash
from tallyworks.llm.bootstrap import Bootstrap
from tallyworks.llm.main_text import extract_main_text
from tallyworks.llm.mixing import plan_mix
from tallyworks.llm.personal_data import PersonalDataDetector
from tallyworks.llm.quality import fit_quality_model
from tallyworks.llm.repeats import remove_repeated_spans
from tallyworks.llm.separator_scan import count_document_tokens
from tallyworks.llm.texts import word_count
from tallyworks.llm.token_shards import read_token_shards, write_token_shards
from tallyworks.llm.tokenizing import load_cached_encoder
from tallyworks.llm.top_k import quantize_embeddings, find_top_inner_products
from tallyworks.llm.winnowing import WinnowingConfig


def extract_pages(spark: SparkSession, pages_path: str) -> DataFrame:
    """Extract the main text of each page and drop the html column."""
    return extract_main_text(spark.read.parquet(pages_path)).drop("html")


def filter_quality(
    spark: SparkSession, documents_path: str, labels_path: str
) -> DataFrame:
    """Filter documents using quality rules calibrated on a table of (doc_id, quality) labels."""
    docs = spark.read.parquet(documents_path)
    return fit_quality_model(docs, spark.read.parquet(labels_path)).keep(docs)


def drop_near_duplicates(
    spark: SparkSession,
    documents_path: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate documents, keeping one from each group of exact or near duplicates."""
    return simhash.drop_near_duplicates(
        spark.read.parquet(documents_path), shingle_words, max_distance
    )


def remove_repeated_passages(
    spark: SparkSession,
    documents_path: str,
    min_words: int = WinnowingConfig.min_words,
    seed_words: int = WinnowingConfig.seed_words,
) -> DataFrame:
    """Remove passages that also appear in a document with a smaller id."""
    return remove_repeated_spans(
        spark.read.parquet(documents_path), WinnowingConfig(min_words, seed_words)
    )


def mask_personal_data(
    spark: SparkSession,
    documents_path: str,
    seeds_path: str | None = None,
    min_confidence: float = Bootstrap.min_confidence,
) -> DataFrame:
    """Mask PII with placeholders. An optional (instance, kind) table seeds the detector with known entities."""
    seeds = spark.read.parquet(seeds_path) if seeds_path else None
    return PersonalDataDetector(
        spark.read.parquet(documents_path), seeds, Bootstrap(min_confidence)
    ).masked()


def mix_sources(
    spark: SparkSession,
    documents_path: str,
    weights_path: str,
    share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Upsample and downsample documents so that word counts per source follow a (source, weight) table."""
    docs = spark.read.parquet(documents_path)
    num_words = word_count("text")
    return plan_mix(
        docs, num_words, spark.read.parquet(weights_path), share, max_copies, seed
    ).draw(docs, num_words)


def encode_documents(
    spark: SparkSession, documents_path: str, ranks_file: str
) -> DataFrame:
    """Add token ids to each document using a byte-level BPE ranks file."""
    return byte_bpe.encode(
        spark.read.parquet(documents_path), byte_bpe.load_ranks(ranks_file)
    )


def write_shards(
    spark: SparkSession,
    documents_path: str,
    tokenizer_file: str,
    folder: str,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize the documents into Simple-8b shards in a new directory and return each document's location."""
    write_token_shards(
        spark.read.parquet(documents_path),
        load_cached_encoder(tokenizer_file),
        folder,
        end_id,
    )
    return read_token_shards(spark, folder).drop("ids")


def count_tokens(
    spark: SparkSession, path: str, separator: int, id_type: str = "<u2"
) -> DataFrame:
    """Return the location and token count of each document in flat token files."""
    return count_document_tokens(spark, path, separator, id_type)


def search_embeddings(
    spark: SparkSession, queries_path: str, embeddings_path: str, k: int = 5
) -> DataFrame:
    """Find the top-k embeddings by inner product for each query vector, excluding the query's own id."""
    queries, candidates = (
        quantize_embeddings(spark.read.parquet(path))
        for path in (queries_path, embeddings_path)
    )
    return find_top_inner_products(queries, candidates, k)
