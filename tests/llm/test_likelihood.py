"""Test token counts against brute force, and the network's normalisation and held-out likelihood."""

import numpy as np
import pytest

from tallyhouse.llm import likelihood, queries
from tallyhouse.llm.bilinear import LogBilinear
from tests.llm.brute_force import is_in_fold, expected_unigram_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    query_sample_rows,
)
from tests.support import assert_rows_equal, get_sample_data_folder


def predict_distribution(network, history, vocab_size):
    return np.exp(
        network.log_probabilities(
            np.tile(np.array(history)[:, None], vocab_size), np.arange(vocab_size)
        )
    )


def test_noise_contrastive_training_recovers_known_distribution():
    rng, vocab_size = np.random.default_rng(0), 30
    histories = rng.integers(vocab_size, size=(2, 400_000))
    tokens = np.where(rng.random(histories.shape[1]) < 0.7, histories[1] % 5, 29)
    network = LogBilinear(np.bincount(tokens) + 1, context=2)
    network.train(histories, tokens, rng)
    predicted = predict_distribution(network, [4, 13], vocab_size)
    assert predicted.sum() == pytest.approx(1, abs=1e-5)
    assert predicted[[3, 29]] == pytest.approx([0.7, 0.3], abs=0.05)


def test_edge_case_counts_are_exact_for_frequent_and_rare_words(spark, any_scale):
    rows = [*EDGE_CASE_ROWS, (8, "NEVER seen before " + generate_text(9, 50))]
    scored = likelihood.score(
        make_documents_df(spark, rows),
        likelihood.fit(make_documents_df(spark, EDGE_CASE_ROWS), n_frequent=40),
    )
    assert_rows_equal(
        scored.drop("score"),
        expected_unigram_rows(
            [row[:2] for row in rows], [row[1] for row in EDGE_CASE_ROWS]
        ),
    )
    assert all(-np.inf < row.score < 0 for row in scored.collect())


def test_word_probabilities_sum_to_one(spark):
    model = likelihood.fit(
        make_documents_df(spark, [(1, "a a a b b c d d"), (2, "a b e")]),
        n_frequent=2,
        context=1,
    )
    scores = likelihood.score(
        make_documents_df(spark, enumerate(["", *"abcde", "unseen"])), model
    ).orderBy("doc_id")
    # A one-word text is scored as the word followed by EOS, so divide out the EOS probability.
    eos_probs = [
        1,
        *[
            predict_distribution(model.network, [token], 4)[0]
            for token in (2, 3, 1, 1, 1, 1)
        ],
    ]
    assert sum(
        10**row.score / eos_prob for row, eos_prob in zip(scores.collect(), eos_probs)
    ) == pytest.approx(1, abs=1e-5)


def test_model_fit_on_empty_input_has_no_known_tokens(spark):
    model = likelihood.fit(make_documents_df(spark, []))
    assert_rows_equal(likelihood.score(make_documents_df(spark, []), model), [])
    assert_rows_equal(
        likelihood.score(make_documents_df(spark, [(1, "a b")]), model).drop("score"),
        [(1, 3, 0, 0, 0.0)],
    )


def test_model_beats_unigram_baseline_on_held_out_documents(spark):
    docs = query_sample_rows(size="sf0.01")
    scored = queries.likelihood_scores(spark, get_sample_data_folder("sf0.01"))
    train_texts = [text for doc_id, text in docs if not is_in_fold(doc_id, 2, 7)]
    assert_rows_equal(
        scored.drop("held_out", "score"), expected_unigram_rows(docs, train_texts)
    )
    rows = scored.collect()
    assert all(row.held_out == is_in_fold(row.doc_id, 2, 7) for row in rows)
    held_out = [row for row in rows if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.15 * sum(
        row.n_tokens for row in held_out
    )
