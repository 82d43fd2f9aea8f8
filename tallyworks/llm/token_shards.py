"""Read and write token ids as binary shards compressed with Simple-8b.

Each task writes one ``.s8b`` file, and reading the files in name order yields documents in ``doc_id`` order.
A file consists of little-endian 64-bit words grouped into frames of a few megabytes. Each frame holds three
Simple-8b streams: delta-encoded document ids, document lengths and token ids. Frames are self-delimiting,
so a training job needs only ``simple8b`` to read a file.

The ``_frames`` Parquet index in the same directory records each frame's location and global token offset.
It is written last, so it also serves as a completion marker. Readers use it to partition their work.
"""

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from tallyworks import settings
from tallyworks.llm.batches import (
    lengths_to_offsets,
    build_binary_array,
    flatten_list_array,
    map_slices,
    broadcast_function,
    slices,
)
from tallyworks.llm.binary_files import published, read_range
from tallyworks.llm.simple8b import pack, split_streams, unpack
from tallyworks.llm.texts import encode_utf8
from tallyworks.operators.ordered import SlicedOrder, with_running_totals
from tallyworks.plans.lineage import materialize
from tallyworks.sources.filesystem import Folder

_FRAME_INDEX_PATH = "_frames/table"
_FRAME_INDEX_SCHEMA = "shard string, offset bigint, size bigint, n_tokens bigint"
_WORD, _ID = np.dtype("<u8"), np.dtype("<u4")


def write_token_shards(
    docs: DataFrame, encode: Callable[[pa.Array], pa.Array], shard_dir: str, end_id: int
) -> None:
    """Write each document's token ids, followed by ``end_id``, to a new or empty directory on shared storage.

    ``encode`` maps an array of UTF-8 texts to lists of token ids, as ``CachedChunkEncoder`` does. It runs after
    the sort because texts are smaller to shuffle than their token ids.

    All rows are written, ordered by ``doc_id`` (nulls last) and then by text hash. Null texts are treated as
    empty, a very long text gets its own frame, and other columns are ignored. Empty input produces a
    directory with no shards, which reads back as an empty table.
    """
    if Folder(docs.sparkSession, shard_dir).names():
        raise FileExistsError(f"{shard_dir} is not empty")
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    sorted_docs = docs.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    encode = broadcast_function(docs.sparkSession, encode)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_slices = chain.from_iterable(map(slices, batches))
        frames = (
            _encode_frame(batch["doc_id"], encode(batch["text"]), end_id)
            for batch in batch_slices
        )
        if (first_frame := next(frames, None)) is None:
            return
        shard = f"tokens-{TaskContext.get().partitionId():07d}.s8b"
        index_rows = []
        with published(f"{shard_dir}/{shard}") as file:
            for words, n_tokens in chain([first_frame], frames):
                index_rows.append(
                    {
                        "shard": shard,
                        "offset": file.tell(),
                        "size": words.nbytes,
                        "n_tokens": n_tokens,
                    }
                )
                file.write(words)
        yield pa.RecordBatch.from_pylist(index_rows)

    texts = sorted_docs.select(
        col("doc_id").cast("bigint"), encode_utf8("text").alias("text")
    )
    frame_index = materialize(texts.mapInArrow(write_shard, _FRAME_INDEX_SCHEMA))
    running_totals = with_running_totals(
        frame_index, SlicedOrder([], "shard", ["offset"]), {"ids": col("n_tokens")}
    )
    start = (col("ids_so_far") - col("n_tokens")).alias("start")
    running_totals.select(*frame_index.columns, start).write.parquet(
        f"{shard_dir}/{_FRAME_INDEX_PATH}"
    )


def read_token_shards(spark: SparkSession, shard_dir: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers, including the end-of-document id.
    """

    def read_frames(frames: pa.RecordBatch) -> Iterator[dict]:
        for frame in frames.to_pylist():
            frame_bytes = read_range(
                f"{shard_dir}/{frame['shard']}", frame["offset"], frame["size"]
            )
            if len(frame_bytes) != frame["size"]:
                raise OSError(
                    f"{shard_dir}/{frame['shard']} is shorter than when it was written"
                )
            yield _decode_frame(np.frombuffer(frame_bytes, _WORD), frame["start"])

    frame_index = spark.read.schema(f"{_FRAME_INDEX_SCHEMA}, start bigint").parquet(
        f"{shard_dir}/{_FRAME_INDEX_PATH}"
    )
    partitioned_index = frame_index.repartition(
        settings.get_shuffle_partitions(spark), "shard", "offset"
    )
    return map_slices(
        read_frames,
        partitioned_index,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _encode_frame(
    doc_ids: pa.Array, token_id_lists: pa.Array, end_id: int
) -> tuple[np.ndarray, int]:
    token_ids, offsets = flatten_list_array(token_id_lists)
    terminated_ids = np.insert(token_ids.astype(_ID), offsets[1:], end_id)
    # Null document ids are omitted. They sort last, so the decoder restores them by padding with nulls.
    doc_id_deltas = np.diff(doc_ids.drop_null().to_numpy(), prepend=0)
    return np.concatenate(
        [pack(doc_id_deltas), pack(np.diff(offsets) + 1), pack(terminated_ids)],
        dtype=_WORD,
    ), len(terminated_ids)


def _decode_frame(words: np.ndarray, start: int) -> dict:
    doc_id_deltas, lengths, token_ids = map(unpack, split_streams(words))
    offsets = lengths_to_offsets(lengths)
    null_doc_ids = pa.nulls(len(lengths) - len(doc_id_deltas), pa.int64())
    return {
        "doc_id": pa.concat_arrays(
            [pa.array(np.cumsum(doc_id_deltas).view(np.int64)), null_doc_ids]
        ),
        "start": start + offsets[:-1],
        "n_tokens": np.diff(offsets),
        "ids": build_binary_array(
            token_ids.astype(_ID).view(np.uint8), _ID.itemsize * offsets
        ),
    }
