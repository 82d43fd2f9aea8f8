"""Tests for detecting document boundaries in flat token files."""

import numpy as np
import pytest

from tallyworks.llm.separator_scan import count_document_tokens
from tests.support import assert_same_rows

SEPARATOR_ID = 9


def run_scan(spark, input_dir, **options):
    rows = count_document_tokens(
        spark, str(input_dir), SEPARATOR_ID, **options
    ).collect()
    return [(row.file.rpartition("/")[2], *row[1:]) for row in rows]


def reference_scan(file_name, ids):
    documents, start = [], 0
    for position, token in enumerate(ids):
        if token == SEPARATOR_ID:
            documents.append((file_name, len(documents), start, position - start, True))
            start = position + 1
    return documents + [(file_name, len(documents), start, len(ids) - start, False)] * (
        start < len(ids)
    )


@pytest.mark.parametrize(
    "block_tokens, id_type", [(1, "<u2"), (7, "<u4"), (64, ">u2"), (10_000, "<u2")]
)
def test_matches_sequential_scan_for_any_block_size(
    spark, tmp_path, block_tokens, id_type
):
    files = {
        "random.bin": np.random.default_rng(0).integers(0, 12, 500).tolist(),
        "one long 100%.bin": [1] * 300 + [SEPARATOR_ID],
        "empty_documents.bin": [SEPARATOR_ID] * 15,
        "same_again.bin": [SEPARATOR_ID] * 15,
        "unterminated.bin": [SEPARATOR_ID << 8, 0, 1, 2],
        "nothing.bin": [],
    }
    for file_name, ids in files.items():
        np.array(ids, dtype=id_type).tofile(tmp_path / file_name)
    expected = [
        row
        for file_name, ids in files.items()
        for row in reference_scan(file_name, ids)
    ]
    assert_same_rows(
        run_scan(spark, tmp_path, id_type=id_type, block_tokens=block_tokens), expected
    )


def test_ignores_truncated_trailing_token_id(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(
        np.array([5, SEPARATOR_ID, 5], "<u2").tobytes() + b"\x09"
    )
    (tmp_path / "stub.bin").write_bytes(b"\x09")
    assert_same_rows(
        run_scan(spark, tmp_path),
        [("cut.bin", 0, 0, 1, True), ("cut.bin", 1, 2, 1, False)],
    )


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert run_scan(spark, tmp_path) == []
