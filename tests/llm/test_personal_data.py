"""Tests for detecting and redacting plain and obfuscated PII. All addresses and numbers are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.personal_data import (
    PII_KINDS,
    find_personal_data,
    redact,
    find_pii_spans,
)
from tests.llm.brute_force import find_plain_pii_spans
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, query_sample_rows
from tests.support import assert_rows_equal, assert_tables_equal, get_sample_data_folder

TEXT_FRAGMENTS = [
    *"a@.-+ (0\n😀",
    "1.2",
    "255",
    "256",
    "007",
    "4111",
    "1111",
    "555-01",
    "b.c",
    " dot ",
    "[at]",
    "one",
    "\u200b",
]


@settings(max_examples=1000, deadline=None, database=None)
@given(text=st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join))
def test_plain_spans_match_reference_patterns(text):
    spans = find_pii_spans(text)
    assert [span[:3] for span in spans if not span[3]] == find_plain_pii_spans(text)
    assert all(0 <= start < end <= len(text) for _, start, end, _ in spans)


@pytest.mark.parametrize(
    "text",
    [
        "a@b.c_d@e.f@g.h x@@y.z a@b@c.d",
        "1.2.3.4.5.6.7.8 256.1.1.1.1 0001.2.3.4",
        "4111 1111 1111 1111, 4111-1111-1111-1112, 1 4111111111111111",
        "+1 (536) 555-0362 +12345 +1234567890123456",
    ],
)
def test_invalid_matches_are_dropped_without_rescanning(text):
    assert (
        [span[:3] for span in find_pii_spans(text)] == find_plain_pii_spans(text) != []
    )


@pytest.mark.parametrize(
    "kind, disguise",
    [
        ("email", "jane [at] example [dot] org"),
        ("email", "jane dot doe at example dot org"),
        ("email", "jane(AT)example.org"),
        ("email", "jane＠ｅxample．org"),
        ("email", "jane@еxample.оrg"),
        ("email", "ja\u200bne@\u200bexample.org"),
        ("ip", "one nine two dot zero dot 2 dot seven"),
        ("ip", "192[.]0[.]2[.]7"),
        ("card", "four one one one 1111 ①①①① ١١١١"),
        ("phone", "plus one (five three six) 555‑036 two"),
    ],
)
def test_obfuscated_spans_use_original_text_offsets(kind, disguise):
    prefix = "😀\u200b nine [dot] lives; "
    assert find_pii_spans(f"{prefix}{disguise}; two\u200b") == [
        (kind, len(prefix), len(prefix + disguise), True)
    ]


def test_ordinary_prose_has_no_false_positives():
    assert (
        find_pii_spans(
            "Meet at nine at example.org, one dot at a time. Someone phoned at 4.30 plus two."
        )
        == []
    )


def test_long_character_runs_avoid_quadratic_runtime():
    assert (
        find_pii_spans(
            "a" * 300_000
            + " "
            + "1" * 300_000
            + ".2.3.4 "
            + "a@" * 100_000
            + " +1"
            + "(" * 100_000
        )
        == []
    )


def test_detects_and_redacts_pii_in_edge_case_rows(spark):
    rows = [
        (None, "Write to jоhn@example.org or 192.0.2.7!"),
        (8, "x " * 50_000 + "a@b.c"),
    ]
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS + rows)
    counts_df = find_personal_data(docs_df).selectExpr("doc_id", "size(spans)")
    assert_rows_equal(
        counts_df, [*[(row[0], 0) for row in EDGE_CASE_ROWS], (None, 3), (8, 1)]
    )
    redacted_rows = [
        (None, "Write to [EMAIL] or [IP]!"),
        (8, "x " * 50_000 + "[EMAIL]"),
    ]
    assert_tables_equal(
        redact(docs_df), make_documents_df(spark, EDGE_CASE_ROWS + redacted_rows)
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(find_personal_data(make_documents_df(spark, [])), [])


def test_sample_documents_match_reference_patterns(spark):
    def build_expected_row(doc_id, text):
        spans = find_plain_pii_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PII_KINDS]
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    expected = [build_expected_row(*row) for row in query_sample_rows(size="sf0.01")]
    assert_rows_equal(
        queries.personal_data_counts(spark, get_sample_data_folder("sf0.01")), expected
    )
