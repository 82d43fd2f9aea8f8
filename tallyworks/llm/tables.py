"""Read corpus tables from a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html). Each may have additional columns.
"""

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of a corpus table stored as a Parquet file or directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")
