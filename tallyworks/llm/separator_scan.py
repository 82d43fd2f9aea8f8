"""Count tokens per document in flat, unindexed token files where a separator id ends each document.

Files are split into fixed-size blocks so that many tasks can read one large file. Scanning a block finds
where its documents end, but not where the first one starts. That offset comes from a prefix scan over one
summary row per block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    get,
    least,
    lit,
    posexplode,
    sequence,
)

from tallyworks import settings
from tallyworks.llm.batches import map_slices
from tallyworks.llm.binary_files import read_range
from tallyworks.plans.lineage import materialize

BLOCK_TOKENS = 1 << 22

_BLOCK_KEY = ["file", "first"]


def count_document_tokens(
    spark: SparkSession,
    path: str,
    separator_id: int,
    id_type: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document in the token files at ``path``, reading ids as NumPy dtype ``id_type``.

    Columns: ``file``, ``doc_index`` (zero-based per file), ``start`` (token offset in the file), ``n_tokens``
    (excluding the separator) and ``terminated``. Two consecutive separators delimit an empty document. Tokens
    after a file's last separator form an unterminated document. Trailing bytes shorter than one id are
    ignored, and an empty file or directory yields no rows. A document may span any number of blocks.
    """
    blocks = _plan_blocks(spark, path, np.dtype(id_type).itemsize, block_tokens)
    scanned_blocks = materialize(
        _find_document_ends(blocks, separator_id, np.dtype(id_type))
    )

    preceding_window = (
        Window.partitionBy("file")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_prefixes = scanned_blocks.select(
        *_BLOCK_KEY,
        coalesce(F.sum("n_ends").over(preceding_window), lit(0)).alias("docs_before"),
        coalesce(F.max("last_end").over(preceding_window), lit(-1)).alias("end_before"),
    )
    start = coalesce(get("ends", col("index") - 1), "end_before") + 1
    return (
        scanned_blocks.join(block_prefixes, _BLOCK_KEY)
        .select("*", posexplode("ends").alias("index", "end"))
        .select(
            "file",
            (col("docs_before") + col("index")).alias("doc_index"),
            start.alias("start"),
            (col("end") - start).alias("n_tokens"),
            (col("end") < col("file_tokens")).alias("terminated"),
        )
    )


def _plan_blocks(
    spark: SparkSession, path: str, id_bytes: int, block_tokens: int
) -> DataFrame:
    # The binaryFile source only lists files as long as the content column is not selected.
    file_listing = spark.read.format("binaryFile").load(path)
    files = file_listing.select(
        col("path").alias("file"), expr(f"length div {id_bytes}").alias("file_tokens")
    )
    block_starts = sequence(
        lit(0).cast("bigint"), col("file_tokens") - 1, lit(block_tokens).cast("bigint")
    )
    return (
        files.filter(col("file_tokens") > 0)
        .withColumn("first", explode(block_starts))
        .withColumn(
            "tokens", least(lit(block_tokens), col("file_tokens") - col("first"))
        )
        # Rows are tiny but expensive to process, so set the partition count explicitly to prevent AQE coalescing.
        .repartition(settings.get_shuffle_partitions(spark), *_BLOCK_KEY)
    )


def _find_document_ends(
    blocks: DataFrame, separator_id: int, id_type: np.dtype
) -> DataFrame:
    """Find each block's document ends as token offsets in its file. EOF ends an unterminated last document."""

    def scan_blocks(batch: pa.RecordBatch) -> Iterator[dict]:
        for block in batch.to_pylist():
            start, n_tokens = block["first"], block["tokens"]
            ids = np.frombuffer(
                read_range(
                    block["file"], start * id_type.itemsize, n_tokens * id_type.itemsize
                ),
                id_type,
            )
            ends = start + np.flatnonzero(ids == separator_id)
            if start + n_tokens == block["file_tokens"] and ids[-1] != separator_id:
                ends = np.append(ends, block["file_tokens"])
            result = block | {
                "n_ends": len(ends),
                "last_end": ends[-1] if len(ends) else None,
                "ends": ends,
            }
            yield {name: [value] for name, value in result.items()}

    schema = "file string, file_tokens bigint, first bigint, n_ends bigint, last_end bigint, ends array<bigint>"
    return map_slices(scan_blocks, blocks, schema)
