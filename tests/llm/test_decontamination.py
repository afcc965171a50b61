"""Test that the q-gram filter matches brute-force alignment of every passage with every text."""

import random
import re

import pytest

from tallyhouse.llm import decontamination, queries
from tallyhouse.llm.decontamination import (
    ContaminationRule,
    PassageIndex,
    decontaminate,
    find_contamination,
)
from tests.llm.brute_force import edit_distance
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    query_sample_rows,
)
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    get_sample_data_folder,
    collect_sorted_rows,
    table,
)

# Synthetic benchmark items.
QUESTION = "How many apples does the farmer have left, if she sells seven of her twelve and eats two more?"
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, None),
    (3, ""),
    (4, "Yes."),
    (None, generate_text(40, 6)),
    (6, generate_text(41, 200)),
]


def make_benchmark_df(spark, rows=BENCHMARK_ITEMS):
    return table(spark, "item_id long, text string", rows)


def apply_random_edits(rng, text, n_edits):
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "q", "q" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize("hits_at_once", [1 << 20, 5])
def test_matches_and_edit_distances_equal_brute_force(monkeypatch, hits_at_once):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", hits_at_once)
    rng, rule = random.Random(2), ContaminationRule()
    passages = [
        rule.passages(generate_text(seed, 30)[:length])[0]
        for seed, length in enumerate([25, 40, 64, 64])
    ]
    passages.append("ab" * 32)
    texts = [
        generate_text(n, n % 4)
        + apply_random_edits(rng, rng.choice(passages), rng.randrange(10))
        + generate_text(-n, n % 3)
        for n in range(150)
    ]
    results = PassageIndex(list(enumerate(passages)), rule).search(texts)
    for text, matches in zip(texts, results):
        distances = [
            edit_distance(passage, re.sub(" +", " ", text), anywhere=True)
            for passage in passages
        ]
        expected = {
            n: edits
            for n, edits in enumerate(distances)
            if edits <= rule.edit_budget(len(passages[n]))
        }
        assert {match["item_id"]: match["edits"] for match in matches} == expected
    assert 50 < sum(map(bool, results)) < 120


def test_finds_passage_with_worst_case_edit_spacing():
    passage = ContaminationRule().passages(generate_text(7, 30))[0]
    edited = "".join(
        "q" if pos % 8 == 7 and pos < 48 else char for pos, char in enumerate(passage)
    )
    assert (
        PassageIndex([(1, passage)], ContaminationRule()).search([edited])[0][0][
            "edits"
        ]
        == 6
    )


def test_does_not_match_across_document_boundaries():
    passage = ContaminationRule().passages(QUESTION)[0]
    assert PassageIndex([(1, passage)], ContaminationRule()).search(
        [passage[:32], passage[32:]]
    ) == [[], []]


def test_reports_source_offsets_for_reformatted_item(spark):
    reformatted = QUESTION.upper().replace(" ", " \n ").replace("SEVEN", "SEVN")
    text = f"😀 ...  {reformatted} Three."
    (match,) = (
        find_contamination(
            make_documents_df(spark, [(1, text)]), make_benchmark_df(spark)
        )
        .first()
        .matches
    )
    assert (
        match.item_id,
        match.passages,
        match.edits,
        text[match.start : match.end],
    ) == (1, 3, 1, reformatted[:-1])


@pytest.mark.parametrize("block_passages", [32768, 30])
def test_removes_only_contaminated_rows(spark, block_passages):
    excerpt = generate_text(41, 200)[500:600]
    contaminated = [
        (20, generate_text(1, 30_000) + QUESTION),
        (21, excerpt),
        (21, excerpt),
        (None, generate_text(40, 6)),
    ]
    docs = make_documents_df(spark, EDGE_CASE_ROWS + contaminated)
    rule = ContaminationRule(block_passages=block_passages)
    assert_tables_equal(
        decontaminate(docs, make_benchmark_df(spark), rule),
        make_documents_df(spark, EDGE_CASE_ROWS),
    )
    expected_flags = [
        (row[0], row in contaminated) for row in EDGE_CASE_ROWS + contaminated
    ]
    assert_rows_equal(
        find_contamination(docs, make_benchmark_df(spark), rule).drop("matches"),
        expected_flags,
    )


def test_handles_empty_inputs(spark):
    assert_rows_equal(
        find_contamination(make_documents_df(spark, []), make_benchmark_df(spark)), []
    )
    assert collect_sorted_rows(
        find_contamination(
            make_documents_df(spark, [(1, QUESTION)]), make_benchmark_df(spark, [])
        )
    ) == [(1, False, [])]


def test_flags_sample_documents_containing_benchmark_items(spark):
    reference_sql = "SELECT doc_id, bool_or(contains(d.text, b.text)) FROM documents d, benchmark b GROUP BY doc_id"
    expected = query_sample_rows(reference_sql, "sf0.01")
    assert any(flag for _, flag in expected)
    assert_rows_equal(
        queries.benchmark_leaks(spark, get_sample_data_folder("sf0.01")).drop(
            "matches"
        ),
        expected,
    )
