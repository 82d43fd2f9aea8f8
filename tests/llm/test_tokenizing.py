"""Tests comparing byte-level BPE with tiktoken, and chunked encoding with whole-text encoding."""

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyworks.llm import byte_bpe, queries, tokenizing
from tallyworks.llm.byte_bpe import (
    RankSegmentTree,
    encode_piece,
    load_ranks,
    build_cached_encoder,
)
from tallyworks.llm.tokenizing import (
    SPLIT_PATTERN,
    resolve_tokenizer_path,
    load_cached_encoder,
)
from tests.llm.support import (
    create_documents_df,
    generate_prose,
    read_corpus_records,
    sha256,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_tuples

FRAGMENTS = [*" \n\t\r\x0b\x1c\x00\x85\u00a0\u2003\u3000'.,<|", "  "]
FRAGMENTS += ["s", "ll", "the", "é", "字", "😀", "42", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
    min_size=1,
    max_size=4,
)


@pytest.fixture(scope="module")
def ranks():
    return queries.load_multilingual_ranks()


@pytest.fixture(scope="module")
def library_ids(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizer_and_memo(request):
    return Tokenizer.from_file(
        resolve_tokenizer_path(request.param)
    ), load_cached_encoder(resolve_tokenizer_path(request.param))


@given(
    st.lists(st.integers(0, 4), min_size=1, max_size=20),
    st.lists(st.tuples(st.integers(0), st.integers(0, 4))),
)
def test_segment_tree_returns_leftmost_minimum_after_updates(values, updates):
    tree = RankSegmentTree(values)
    for position, rank in updates:
        values[position % len(values)] = rank
        tree.update(position % len(values), rank)
    assert tree.lowest() == (min(values), values.index(min(values)))


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    toy_ranks = {b"a": 0, b"b": 1, b"ab": 2, b"aa": 3, b"bbb": 4}
    assert [
        encode_piece(piece, toy_ranks) for piece in (b"aaa", b"aab", b"bbb", b"bbbb")
    ] == [[3, 0], [0, 2], [4], [1] * 4]


@settings(max_examples=500, deadline=None)
@given(texts=TEXTS)
def test_encoding_matches_tiktoken(ranks, library_ids, texts):
    assert build_cached_encoder(ranks)(
        pa.array(texts, pa.binary())
    ).to_pylist() == list(map(library_ids, texts))


@settings(max_examples=500, deadline=None)
@given(texts=TEXTS)
def test_chunked_encoding_matches_whole_text_encoding(tokenizer_and_memo, texts):
    tokenizer, cached_encoder = tokenizer_and_memo
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert cached_encoder(pa.array(texts, pa.binary())).to_pylist() == expected


def test_full_cache_does_not_change_token_ids(ranks, library_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_CHUNKS", 10)
    cached_encoder = build_cached_encoder(ranks)
    for text in [generate_prose(0, 50), generate_prose(1, 50), generate_prose(0, 50)]:
        assert cached_encoder(pa.array([text], pa.binary())).to_pylist() == [
            library_ids(text)
        ]


def test_byte_bpe_round_trip_matches_tiktoken_and_restores_text(
    spark, sample_dir, library_ids
):
    expected = []
    for doc in read_corpus_records(sample_dir, "documents"):
        ids = library_ids(doc["text"] or "")
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                sha256(",".join(map(str, ids))),
                sha256(doc["text"] or ""),
            )
        )
    assert_same_rows(queries.byte_bpe_round_trip(spark, sample_dir), expected)


def test_handles_edge_case_rows_with_conflicting_columns(spark, ranks, library_ids):
    texts = [
        None,
        "",
        "twice",
        "twice",
        "ab" * 50_000,
        " " * 20_000,
        generate_prose(0, 100_000),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in texts])
    )
    expected = [
        (library_ids(text or ""), (text or "").encode(), "my row") for text in texts
    ]
    for decoded_df in (
        byte_bpe.decode(byte_bpe.encode(docs_df, ranks), ranks),
        byte_bpe.encode_and_decode(docs_df, ranks),
    ):
        assert collect_tuples(decoded_df.select("ids", "decoded", "row")) == expected
    assert (
        byte_bpe.encode_and_decode(create_documents_df(spark, []), ranks).collect()
        == []
    )


def test_out_of_vocabulary_ids_decode_to_null(spark, ranks):
    id_lists = [None, [], [ranks[b"\xc3"]], [0, None], [-1], [len(ranks)]]
    decoded_df = byte_bpe.decode(
        create_df(spark, [(ids,) for ids in id_lists], "ids array<int>"), ranks
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        None,
        b"",
        b"\xc3",
        None,
        None,
        None,
    ]


def test_load_ranks_rejects_vocabulary_with_missing_bytes(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="lacks a token"):
        load_ranks(str(tmp_path / "ranks"))
