"""Corpus preprocessing pipeline: filter, deduplicate, mask PII, mix sources and tokenize.

Each stage consumes the full output of the previous one. Results are materialized as Parquet under
``spark.checkpoint.dir``, so losing an executor never triggers recomputation of an earlier stage.

Every stage processes full texts, treats null text as empty and accepts nulls in any other column. All but the
last pass extra columns through, regardless of their names. Empty input produces an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from tallyworks.llm import byte_bpe
from tallyworks.llm.personal_data import PersonalDataDetector
from tallyworks.llm.quality import fit_quality_model
from tallyworks.llm.queries import load_multilingual_ranks, plan_standard_mix
from tallyworks.llm.simhash import drop_near_duplicates
from tallyworks.llm.tables import read_corpus_table
from tallyworks.llm.texts import encode_utf8, word_count
from tallyworks.plans.lineage import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality thresholds (including null or empty text) or the isolation forest."""
    return fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels")).keep(
        docs
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates using SimHash, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``<EMAIL>`` and recompute ``n_chars``. No rows are dropped."""
    return (
        PersonalDataDetector(docs)
        .masked()
        .withColumn("n_chars", length("text").cast("bigint"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to meet the target source mix. Copies keep their id."""
    return plan_standard_mix(docs).draw(docs, word_count("text"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether its ids decode to the original text. Null text yields no ids."""
    return byte_bpe.encode_and_decode(docs, load_multilingual_ranks()).select(
        "doc_id",
        "lang",
        "source",
        size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        (col("decoded") == encode_utf8("text")).alias("decodes_to_text"),
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("personal_data", mask_personal_data),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_documents),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the documents in ``sf_dir`` and return the final stage's output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
