"""End-to-end tests for the five-stage corpus pipeline. All texts and addresses are synthetic."""

import corpus_pipeline
from tallyworks.llm import byte_bpe, queries
from tallyworks.llm.identifiers import find_rule_spans
from tallyworks.llm.tables import read_corpus_table
from tallyworks.plans.lineage import materialize
from tests.llm.support import (
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import create_df


def write_data_folder(spark, data_dir, rows):
    with_conflicting_columns(create_documents_df(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_df(spark, [], "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, sample_dir):
    stage_dfs = [read_corpus_table(spark, sample_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, deduped, masked, mixed, encoded = (df.collect() for df in stage_dfs)

    def count_words(rows):
        return sum(len(split_words(row.text)) for row in rows)

    assert 0.8 * len(raw) < len(filtered) < len(raw)
    assert (
        0.85 * len(filtered)
        < len(deduped)
        == len({row.text for row in deduped})
        == len(masked)
        < len(filtered)
    )
    assert any(find_rule_spans(row.text) for row in deduped) and not any(
        find_rule_spans(row.text) for row in masked
    )
    assert abs(count_words(mixed) / count_words(masked) - 1.5) < 0.02
    assert sorted(row.doc_id for row in encoded) == sorted(row.doc_id for row in mixed)
    assert all(row.decodes_to_text for row in encoded)


def test_handles_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    short_text = generate_prose(1, 40)
    long_text = generate_prose(2, 50_000)
    rows = [(1, f"{short_text} a@example.org", None, "a", None)] * 2 + [
        (None, long_text),
        (2, None),
        (3, ""),
        (4, "la " * 99),
    ]
    encoded_df = corpus_pipeline.run_pipeline(
        spark, write_data_folder(spark, tmp_path, rows)
    )
    decoded = byte_bpe.decode(encoded_df, queries.load_multilingual_ranks()).collect()
    assert {(row.doc_id, row.decoded.decode()) for row in decoded} == {
        (1, f"{short_text} <EMAIL>"),
        (None, long_text),
    }


def test_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(
            spark, write_data_folder(spark, tmp_path, [])
        ).collect()
        == []
    )
