"""Tests that sequence packing preserves all tokens, respects the capacity and needs little padding."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import packing, patterns, queries
from tests.llm.brute_force import pack_token_ids, encode_text
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, query_sample_rows
from tests.support import assert_rows_equal, get_sample_data_folder, table


def expected_pieces(rows, capacity):
    for doc_id, text, *_ in rows:
        ids = encode_text(text)
        ends = list(range(len(ids), 0, -capacity))[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece, start, end - start, pack_token_ids(ids[start:end])


def check_sequence_lengths(packed_df, capacity):
    """Assert that each sequence's pieces are contiguous and within capacity, and return the sequence lengths."""
    lengths = Counter()
    for row in sorted(packed_df.select("sequence_id", "offset", "length").collect()):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


def get_planned_sequence_lengths(histogram):
    assigned_counts = np.zeros_like(histogram)
    lengths = defaultdict(int)
    for run in patterns.plan_runs(histogram):
        assert run.pieces_before == assigned_counts[run.size]
        assigned_counts[run.size] += run.each * run.sequences
        for sequence_id in range(
            run.first_sequence, run.first_sequence + run.sequences
        ):
            lengths[sequence_id] += run.each * run.size
    assert assigned_counts.tolist() == histogram.tolist()
    return list(lengths.values())


@settings(max_examples=200, deadline=None, database=None)
@given(counts=st.lists(st.sampled_from([0, 0, 1, 2, 7, 90]), min_size=1, max_size=24))
def test_plan_assigns_all_pieces_within_capacity(counts):
    assert max(get_planned_sequence_lengths(np.array([0, *counts])), default=0) <= len(
        counts
    )


def test_pattern_packing_beats_best_fit_decreasing():
    # Best-fit decreasing pairs up the length-4 pieces and needs 50 + 67 sequences.
    assert (
        get_planned_sequence_lengths(np.bincount([4] * 100 + [3] * 200, minlength=11))
        == [10] * 100
    )


@pytest.mark.parametrize("scale", [100, 10**9])
def test_repeat_counts_solve_non_negative_least_squares(scale):
    histogram = np.array([0, *np.random.default_rng(1).integers(0, scale, 60)])
    candidates = patterns.enumerate_exact_fit_patterns(histogram)
    matrix = np.stack(
        [np.bincount(pattern, minlength=61)[1:] for pattern in candidates], axis=1
    )
    repeat_counts = patterns.fit_repeat_counts(candidates, histogram)
    negative_gradient = matrix.T @ (histogram[1:] - matrix @ repeat_counts)
    assert repeat_counts.min() >= 0 and negative_gradient.max() <= max(
        0.25, 1e-7 * scale
    )
    assert np.abs(negative_gradient[repeat_counts > 0]).max() < 1e-8 * scale


def test_edge_case_documents_round_trip_through_sequences(spark, any_scale):
    packed_df = packing.pack_sequences(
        packing.tokenize_and_split(make_documents_df(spark, EDGE_CASE_ROWS), 64), 64
    )
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"), expected_pieces(EDGE_CASE_ROWS, 64)
    )
    check_sequence_lengths(packed_df, 64)
    sequences_by_id = {
        row.sequence_id: row for row in packing.sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences_by_id[piece.sequence_id]
        assert (
            sequence.ids[4 * piece.offset : 4 * (piece.offset + piece.length)]
            == piece.ids
        )
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_document_at_exact_capacity_is_not_split(spark):
    pieces_df = packing.tokenize_and_split(
        make_documents_df(spark, [(1, "a b c"), (2, "a b c d")]), capacity=4
    )
    assert_rows_equal(pieces_df.drop("ids"), [(1, 0, 0, 4), (2, 0, 0, 1), (2, 1, 1, 4)])


def test_large_capacity_uses_quantized_lengths_and_preserves_extra_columns(spark):
    rows = [
        (n, 0, length, "mine", -1)
        for n, length in enumerate([3001, 2999, 1500, 1500, 1, 2, 700, 2290])
    ]
    packed_df = packing.pack_sequences(
        table(
            spark, "doc_id long, piece int, length long, size string, offset int", rows
        ),
        3001,
    )
    assert len(check_sequence_lengths(packed_df, 3001)) == 4
    assert_rows_equal(
        packed_df.select("doc_id", "size"), [(n, "mine") for n in range(len(rows))]
    )


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack_sequences(
            table(
                spark,
                "doc_id long, piece int, length long",
                [(1, 0, 9), (2, 0, None), (3, 0, 8)],
            ),
            8,
        )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(
        packing.pack_sequences(
            packing.tokenize_and_split(make_documents_df(spark, []))
        ),
        [],
    )


def test_sample_documents_are_packed_efficiently(spark):
    packed_df = queries.packed_pieces(spark, get_sample_data_folder("sf0.01"))
    expected = [
        (*row[:4], zlib.crc32(row[4]))
        for row in expected_pieces(query_sample_rows(size="sf0.01"), 1024)
    ]
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    assert np.mean(check_sequence_lengths(packed_df, 1024)) > 0.995 * 1024
