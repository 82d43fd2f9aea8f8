"""End-to-end CLI tests that chain the corpus jobs together. All test data is synthetic."""

from itertools import count

import numpy as np
import pytest

from tallyworks import cli
from tallyworks.llm import queries
from tallyworks.llm.__main__ import COMMANDS
from tallyworks.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import generate_prose
from tests.support import assert_same_rows, create_df


@pytest.fixture
def paths(tmp_path):
    return (str(tmp_path / str(index)) for index in count())


@pytest.fixture
def table(spark, paths):
    def write_table(rows, schema):
        create_df(spark, rows, schema).write.parquet(path := next(paths))
        return path

    return write_table


@pytest.fixture
def run(spark, paths):
    def run_command(*args):
        cli.main(
            [*map(str, args), "--to-parquet", path := next(paths)], spark, COMMANDS
        )
        return path

    return run_command


def test_converts_pages_to_token_shards(spark, table, run, paths):
    article = generate_prose(1, 40)
    other_article = generate_prose(2, 40)
    boilerplate = generate_prose(3, 15)
    texts = [
        f"{article} {boilerplate}",
        f"{article} {boilerplate}",
        f"{boilerplate} {other_article} me@example.org",
        "Too short",
    ]
    rows = [
        (doc_id, "web", f"<nav>Home</nav><p>{text}")
        for doc_id, text in enumerate(texts)
    ]
    docs_path = run(
        "extract-pages", table(rows, "doc_id bigint, source string, html string")
    )
    docs_path = run(
        "filter-quality", docs_path, table([], "doc_id bigint, quality int")
    )
    for command in (
        "drop-near-duplicates",
        "remove-repeated-passages",
        "mask-personal-data",
    ):
        docs_path = run(command, docs_path)
    docs_path = run(
        "mix-sources",
        docs_path,
        table([("web", 1)], "source string, weight int"),
        "--share",
        2,
    )
    assert_same_rows(
        spark.read.parquet(docs_path).select("doc_id", "text"),
        [(0, texts[0]), (2, f"{other_article} <EMAIL>")] * 2,
    )

    encoded_df = spark.read.parquet(
        run(
            "encode-documents",
            docs_path,
            resolve_tokenizer_path("byte_bpe_50k.tiktoken"),
        )
    )
    sharded_df = spark.read.parquet(
        run(
            "write-shards",
            docs_path,
            resolve_tokenizer_path(queries.SHARD_TOKENIZER),
            next(paths),
        )
    )
    assert_same_rows(
        sharded_df.select("doc_id", "n_tokens"),
        encoded_df.selectExpr("doc_id", "size(ids) + 1"),
    )


def test_counts_tokens_and_searches_embeddings(spark, table, run, paths):
    np.array([4, 4, 0, 4], "<u4").tofile(tokens_path := next(paths))
    counts_df = spark.read.parquet(
        run("count-tokens", tokens_path, 0, "--id-type", "<u4")
    )
    assert_same_rows(counts_df.select("n_tokens"), [(2,), (1,)])
    embeddings_path = table(
        [(1, [1.0]), (2, [0.5])], "vec_id bigint, embedding array<float>"
    )
    neighbors_df = spark.read.parquet(
        run("search-embeddings", embeddings_path, embeddings_path)
    )
    assert_same_rows(neighbors_df, [(1, 1, 2, 256 * 128), (2, 1, 1, 256 * 128)])
