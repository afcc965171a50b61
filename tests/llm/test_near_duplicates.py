"""Test near-duplicate grouping against a brute-force comparison of all pairs."""

import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import near_duplicates as module
from tallyhouse.llm import queries, sql
from tallyhouse.llm.minhash import CirculantMinHash, compute_parity_bitmap
from tallyhouse.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.brute_force import expected_near_duplicate_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    query_sample_rows,
    words,
)
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    get_sample_data_folder,
    run_duckdb_sql,
    table,
)


def make_edge_case_texts():
    """Generate near-threshold variants, a transitive chain, a shared passage, threshold ties and very short texts."""
    rng = random.Random(5)
    base_words = words(10, 150)
    chain_words = words(11, 400)
    tie_words = words(12, 24)
    variants = [
        [
            generate_text(rng.randrange(50), 1) if rng.random() < rate else word
            for word in base_words
        ]
        for rate in [0.005, 0.01, 0.02, 0.04] * 25
    ]
    chain = [chain_words[start : start + 100] for start in range(0, 300, 7)]
    shared_prefix = [
        words(13, 80) + words(100 + n, rng.randint(3, 20)) for n in range(60)
    ]
    ties = [tie_words, tie_words[:21], tie_words[4:]]
    short_texts = [
        "One two",
        "one\tTWO\n",
        "one two three",
        "É",
        "é",
        "a a a a a a",
        "a a a a a",
    ]
    texts = [*map(" ".join, variants + chain + shared_prefix + ties), *short_texts]
    return dict(zip(rng.sample(range(100, 1000), len(texts)), texts))


def test_groups_match_brute_force(spark, any_scale):
    rows = [*make_edge_case_texts().items(), *EDGE_CASE_ROWS]
    expected = expected_near_duplicate_rows(
        {row[0]: row[1] for row in rows if row[0] is not None}, Fraction(85, 100)
    )
    assert_rows_equal(
        find_near_duplicates(make_documents_df(spark, rows), 0.85), expected
    )


def test_finds_all_near_duplicates_with_single_lsh_bucket(spark, monkeypatch):
    monkeypatch.setattr(
        CirculantMinHash,
        "for_threshold",
        lambda *_: CirculantMinHash(bands=1, rows=1, slot_bits=0),
    )
    monkeypatch.setattr(module, "_TILE_NODES", 4)
    texts = make_edge_case_texts()
    assert_rows_equal(
        find_near_duplicates(make_documents_df(spark, texts.items())),
        expected_near_duplicate_rows(texts, Fraction(4, 5)),
    )


def count_prefix_pairs(spark, nodes):
    rows = [(*node, compute_parity_bitmap(np.array(node[2]))) for node in nodes]
    shingle_sets = table(
        spark, "node long, label long, shingles array<long>, parities array<long>", rows
    )
    return module._find_prefix_filter_pairs(shingle_sets, Fraction(4, 5)).count()


def test_prefix_filter_skips_shared_passages_and_already_grouped_nodes(spark):
    passage = list(range(-70, 0))
    dissimilar_nodes = [
        (n, n, passage + list(range(30 * n, 30 * n + 30))) for n in range(300)
    ]
    grouped_nodes = [
        (1000 + n, 1000, [*range(20_000, 20_100), 30_000 + n]) for n in range(300)
    ]
    assert count_prefix_pairs(spark, dissimilar_nodes + grouped_nodes) == 0


def test_variants_of_missing_original_yield_few_candidate_pairs(spark):
    rng = random.Random(6)
    variants = [
        (n, n, rng.sample(range(100), 89) + rng.sample(range(1000, 10**9), 11))
        for n in range(1000)
    ]
    assert count_prefix_pairs(spark, variants) < 10


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = make_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            (8, "short"),
            (8, generate_text(8, 30)),
            (9, generate_text(1, 30_001)),
        ],
    )
    is_duplicate = F.col("doc_id").isin(9, 2**62) | F.col("text").eqNullSafe("short")
    assert_tables_equal(
        drop_near_duplicates(docs), docs.filter(~is_duplicate).distinct()
    )


def test_empty_input_returns_no_groups(spark):
    assert_rows_equal(find_near_duplicates(make_documents_df(spark, [])), [])


def test_sample_documents_match_brute_force(spark):
    expected = expected_near_duplicate_rows(
        dict(query_sample_rows()), Fraction(85, 100)
    )
    groups = queries.near_duplicate_groups(spark, get_sample_data_folder("sf0.001"))
    assert_rows_equal(groups, expected)
    assert_tables_equal(
        groups,
        run_duckdb_sql(
            get_sample_data_folder("sf0.001"), sql.NEAR_DUPLICATE_GROUPS_SQL
        ),
    )


def test_signature_values_are_minima_under_shifted_permutations():
    minhash = CirculantMinHash(bands=4, rows=5, slot_bits=4)
    slots = [0, 3, 15]
    rng = np.random.default_rng(minhash.seed)
    initial_permutation = rng.permutation(16)
    ranks = rng.permutation(16)
    expected = [
        np.roll(ranks, -shift)[initial_permutation[slots]].min() for shift in range(20)
    ]
    assert (
        minhash.signature(np.array(slots, np.uint64) << np.uint64(60)).tolist()
        == expected
    )


def test_signature_agreement_estimates_jaccard_similarity():
    hashes = np.random.default_rng(3).integers(2**64, size=3000, dtype=np.uint64)
    minhash = CirculantMinHash(400)
    agreement = np.mean(
        minhash.signature(hashes[:2400]) == minhash.signature(hashes[600:])
    )
    assert agreement == pytest.approx(0.6, abs=0.04)
