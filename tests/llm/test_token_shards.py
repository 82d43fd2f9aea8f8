"""Tests for Simple-8b encoding and token shard round trips."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyworks.llm import queries
from tallyworks.llm.binary_files import published
from tallyworks.llm.simple8b import pack, split_streams, unpack
from tallyworks.llm.token_shards import read_token_shards, write_token_shards
from tallyworks.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import (
    create_documents_df,
    read_corpus_records,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

NUMBERS = st.one_of(
    st.integers(0, 64).flatmap(lambda bits: st.integers(0, 2**bits - 1)),
    st.just(2**60 - 1),
)
RUNS = st.lists(st.tuples(NUMBERS, st.sampled_from([1, 2, 7, 61, 250])), max_size=12)


def ids_as_written(texts):
    return pa.array(
        [list(map(int, text.split())) for text in texts.to_pylist()],
        pa.list_(pa.int64()),
    )


@settings(max_examples=300, deadline=None)
@given(
    RUNS, st.sampled_from([1, 5, 240, 1024]), st.integers(0, 700), st.integers(0, 700)
)
def test_pack_unpack_round_trips_values_and_slices(runs, block_values, start, stop):
    values = [value for value, run_length in runs for _ in range(run_length)]
    stream = pack(np.array(values, dtype=np.uint64), block_values)
    assert unpack(stream).tolist() == values
    assert unpack(stream, start, stop).tolist() == values[start:stop]


def test_pack_uses_densest_encoding_for_each_word():
    stream = pack(
        np.array(
            [0] * 240 + [1] * 60 + [1, 2, 3, 2**15 - 1] + [2**64 - 1], dtype=np.uint64
        )
    )
    assert stream.tolist() == [
        *(305, 1024, 0, 6),
        0,
        2 << 60 | 2**60 - 1,
        12 << 60 | (2**15 - 1) << 45 | 3 << 30 | 2 << 15 | 1,
        *(2**64 - 1, 15 << 60 | 2**32 - 1, 15 << 60 | 2**32 - 1),
    ]


def test_stored_token_ids_match_whole_text_encoding(spark, sample_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.SHARD_TOKENIZER))
    expected = []
    start = 0
    for doc in sorted(
        read_corpus_records(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    ):
        ids = [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 0]
        expected.append(
            (doc["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        )
        start += len(ids)
    assert_same_rows(queries.stored_token_ids(spark, sample_dir), expected)


@pytest.fixture
def many_shards(spark, at_scale):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_edge_case_rows_round_trip_in_order_via_reader_and_raw_files(
    spark, many_shards, tmp_path
):
    expected = [
        (-(2**63), [0, 0]),
        (-1, []),
        (3, [2**32 - 1]),
        (3, [2**32 - 1]),
        (4, list(range(400_000))),
    ]
    expected += [(doc_id, [doc_id] * (doc_id % 5)) for doc_id in range(10, 150)] + [
        (2**63 - 1, [1]),
        (None, [8]),
    ]
    rows = [
        (doc_id, " ".join(map(str, ids)) or None) for doc_id, ids in reversed(expected)
    ]
    write_token_shards(
        with_conflicting_columns(create_documents_df(spark, rows)),
        ids_as_written,
        str(tmp_path),
        end_id=7,
    )

    stored_rows = read_token_shards(spark, str(tmp_path)).orderBy("start").collect()
    flat_ids = []
    for row, (doc_id, ids) in zip(stored_rows, expected, strict=True):
        assert (row.doc_id, row.start, row.n_tokens) == (
            doc_id,
            len(flat_ids),
            len(ids) + 1,
        )
        assert np.frombuffer(row.ids, "<u4").tolist() == [*ids, 7]
        flat_ids += [*ids, 7]
    shards = sorted(tmp_path.glob("*.s8b"))
    id_streams = [
        stream
        for shard in shards
        for stream in split_streams(np.fromfile(shard, "<u8"))[2::3]
    ]
    assert (
        1 < len(shards) < len(id_streams)
        and np.concatenate([*map(unpack, id_streams)]).tolist() == flat_ids
    )


def test_empty_input_round_trips_and_overwrite_raises(spark, tmp_path):
    args = create_documents_df(spark, []), ids_as_written, str(tmp_path / "new"), 0
    write_token_shards(*args)
    assert read_token_shards(spark, str(tmp_path / "new")).collect() == []
    with pytest.raises(FileExistsError):
        write_token_shards(*args)


def test_file_write_is_atomic_and_idempotent_across_task_retries(tmp_path):
    with pytest.raises(InterruptedError), published(str(tmp_path / "shard")) as file:
        file.write(b"ha")
        raise InterruptedError
    assert not (tmp_path / "shard").exists()
    for _ in range(2):
        with published(f"file:{tmp_path}/shard") as file:
            file.write(b"half and half")
    assert [file.read_bytes() for file in tmp_path.glob("[!.]*")] == [b"half and half"]


def test_reading_truncated_shard_raises(spark, tmp_path):
    write_token_shards(
        create_documents_df(spark, [(1, "1 2 3")]),
        ids_as_written,
        str(tmp_path),
        end_id=0,
    )
    (shard,) = tmp_path.glob("*.s8b")
    shard.write_bytes(shard.read_bytes()[:-8])
    with pytest.raises(Exception, match="shorter than when it was written"):
        read_token_shards(spark, str(tmp_path)).collect()
