"""Tests for PII detection rules and the patterns bootstrapped from them. All addresses and numbers are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm import queries
from tallyworks.llm.bootstrap import Bootstrap
from tallyworks.llm.identifiers import PII_TYPES, find_candidate_spans, find_rule_spans
from tallyworks.llm.personal_data import PersonalDataDetector
from tests.llm.support import (
    create_documents_df,
    generate_prose,
    read_corpus_records,
    sha256,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_tuples


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text):
    weighted_digits = "".join(
        str(digit * (1 + index % 2))
        for index, digit in enumerate(reversed(extract_digits(text)))
    )
    return sum(extract_digits(weighted_digits)) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 14 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: (span[1], PII_TYPES.index(span[0])))


def mask_texts(spark, texts, **options):
    masked_df = PersonalDataDetector(
        create_documents_df(spark, enumerate(texts)), **options
    ).masked()
    return [row.text for row in masked_df.orderBy("doc_id").collect()]


FRAGMENTS = [
    *"@.+-_( )é\n٣",
    "a",
    "b.c",
    "@x.y",
    "1",
    "0255",
    "256",
    "1.2.3",
    "4111111111111111",
    "+1 555 010 9999",
]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_rule_spans_match_reference_regexes(text):
    assert find_rule_spans(text) == reference_spans(text)


@pytest.mark.parametrize("unit", ["a", "7", "1.", "a@", "@a.b", "+1 ", "1-", "a."])
def test_scans_long_repetitive_text_in_linear_time(unit):
    text = unit * 200_000 + "\n\nme@example.org"
    rule_spans = find_rule_spans(text)
    assert rule_spans[-1] == ("email", len(text) - 14, len(text))
    assert all(
        span.end - span.start <= 128 for span in find_candidate_spans(text, rule_spans)
    )


def test_report_includes_reference_spans_and_ignores_documents_without_candidates(
    spark, sample_dir
):
    texts = {
        doc["doc_id"]: doc["text"] or ""
        for doc in read_corpus_records(sample_dir, "documents")
    }
    report = queries.personal_data_spans(spark, sample_dir).collect()
    assert len(report) == len(texts)
    for row in report:
        expected = reference_spans(texts[row.doc_id])
        serialized = [":".join(map(str, span)) for span in expected]
        assert row.base_sha256 == sha256(",".join(serialized)) and set(
            serialized
        ) <= set(row.spans.split(","))
        assert [row[f"n_{pii_type}"] for pii_type in PII_TYPES] == [
            sum(span[0] == pii_type for span in expected) for pii_type in PII_TYPES
        ]
        assert re.search("[0-9]{3}|@", texts[row.doc_id]) or not row.n_identifier


def test_only_reliable_patterns_detect_new_identifiers(spark, either_scale):
    seed_texts = [
        f"{generate_prose(n, 3)} ring me on +44 20 7946 0{n:03d} {generate_prose(-n, 3)}"
        for n in range(1, 13)
    ]
    ambiguous_texts = [f"it was ref{n:04d}" for n in range(20)] + [
        f"it was +44 20 7946 0{n:03d}" for n in range(1, 13)
    ]
    unseen_texts = [
        "Ring me on (020) 7946-0999, Zoë",
        "😀 (020) 7946-0999",
        "it was 2024-01-05",
    ]
    masked_texts = mask_texts(spark, [*unseen_texts, *seed_texts, *ambiguous_texts])
    assert masked_texts[:3] == [
        "Ring me on <IDENTIFIER>, Zoë",
        "😀 <IDENTIFIER>",
        "it was 2024-01-05",
    ]


@pytest.mark.parametrize(
    "generations, last", [(1, "signed by zoe1987"), (2, "signed by <IDENTIFIER>")]
)
def test_learned_identifiers_seed_next_generation_of_patterns(spark, generations, last):
    seed_texts = [
        f"{generate_prose(n, 2)} write to a{n}@example.org {generate_prose(-n, 2)}"
        for n in range(1, 400)
    ]
    username_texts = [
        f"{prefix} user_{n} {generate_prose(n, 2)}"
        for n in range(10, 24)
        for prefix in ("write to", "signed by")
    ]
    masked_texts = mask_texts(
        spark,
        [*seed_texts, *username_texts, "signed by zoe1987"],
        bootstrap=Bootstrap(generations=generations),
    )
    assert masked_texts[-1] == last and "<IDENTIFIER>" in masked_texts[-2]


def test_detects_phone_number_by_shape_when_adjacent_digits_prevent_rule_match(spark):
    seed_texts = [
        f"{generate_prose(n, 2)} +1 (202) 555-01{n:02d} {generate_prose(n + 50, 2)}"
        for n in range(10)
    ]
    assert (
        mask_texts(spark, ["+1 (202) 555-0199 1234567 items", *seed_texts])[0]
        == "<IDENTIFIER> 1234567 items"
    )


def test_learns_new_pii_type_from_custom_seeds(spark):
    seeds_df = create_df(
        spark,
        [(f"P{n}7301", "patient") for n in range(9)],
        "instance string, kind string",
    )
    detector = PersonalDataDetector(
        create_documents_df(spark, [(n, f"patient no P{n}7301") for n in range(10)]),
        seeds_df,
    )
    assert ("patient no <*>", "patient") in collect_tuples(
        detector.learned.patterns.select("pattern", "kind")
    )
    assert {row.text for row in detector.masked().collect()} == {
        "patient no <IDENTIFIER>"
    }


def test_counts_duplicate_seed_once(spark):
    assert (
        mask_texts(spark, ["write to user_99"] + ["write to a@example.org"] * 50)[0]
        == "write to user_99"
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, either_scale):
    long_text = generate_prose(0, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "é 10.0.0.1@example.org!"),
        (3, "10.0.0.1"),
        (None, f"{long_text} a@b.c"),
    ] * 2
    expected = [
        (1, None),
        (2, ""),
        (3, "é <EMAIL>!"),
        (3, "<IP>"),
        (None, f"{long_text} <EMAIL>"),
    ] * 2
    detector = PersonalDataDetector(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert_same_rows(
        detector.masked(),
        with_conflicting_columns(create_documents_df(spark, expected)),
    )
    assert sorted(len(row.spans) for row in detector.spans().collect()) == [
        0,
        0,
        0,
        0,
        1,
        1,
        1,
        1,
        2,
        2,
    ]


def test_handles_empty_input(spark):
    detector = PersonalDataDetector(create_documents_df(spark, []))
    assert detector.spans().collect() == detector.masked().collect() == []
