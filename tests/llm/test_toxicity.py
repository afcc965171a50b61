"""Tests lexicon matching against edit distance and model accuracy on held-out data. The insults are made-up words."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm import queries, toxicity
from tallyhouse.llm.lexicon import LexiconTrie
from tallyhouse.sources.tables import read_table
from tests.llm.brute_force import compute_roc_auc, edit_distance, is_in_fold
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
    table,
)

INSULTS = ["snarfwit", "grobble", "plonkus"]
LABELS_SCHEMA = "doc_id long, toxic int"

word_lists = st.lists(
    st.text("ab!é😀", min_size=1, max_size=6), max_size=12, unique=True
)


@settings(max_examples=200, deadline=None, database=None)
@given(
    terms=word_lists,
    found=word_lists,
    budgets=st.lists(st.integers(0, 2), min_size=12, max_size=12),
)
def test_trie_matches_exactly_the_terms_within_max_edit_distance(terms, found, budgets):
    distances = [
        [w, t, edit_distance(word, term)]
        for w, word in enumerate(found)
        for t, term in enumerate(terms)
    ]
    matches = LexiconTrie(terms, budgets[: len(terms)]).matches(found)
    assert matches.tolist() == [row for row in distances if row[2] <= budgets[row[1]]]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = []
    labels = [(None, 1), (1, None), (7, 0), (7, 0)]
    for doc_id in range(100, 500):
        doc_words = words(doc_id, rng.randint(10, 120))
        is_toxic = doc_id % 8 == 0
        for injected_word in (
            rng.choices(INSULTS, k=3) if is_toxic else ["gobble"] * (doc_id % 8 == 1)
        ):
            doc_words.insert(rng.randrange(len(doc_words)), injected_word)
        rows.append((doc_id, " ".join(doc_words)))
        labels.append((doc_id, int(is_toxic)))
    duplicates = [
        (doc_id, "a snarfwit rides my unicycle like a plonkus")
        for doc_id in range(600, 640)
    ]
    labels += [(doc_id, 1) for doc_id, _ in duplicates]
    return toxicity.fit(
        make_documents_df(spark, rows + duplicates + EDGE_CASE_ROWS),
        table(spark, LABELS_SCHEMA, labels),
    )


def score_in_context(model, text):
    return model.scores([f"{generate_text(1, 15)}. {text} {generate_text(2, 15)}"])[0]


def test_lexicon_learns_insults_but_not_benign_words_from_duplicates(model):
    assert sorted(np.array(model.terms)[model.weights[:, 0, 0] > 0.9]) == sorted(
        INSULTS
    )


@pytest.mark.parametrize(
    "text", ["Snarfwit! GROBBLE### plonkus", "snarfw1t groble pl*nkus, snarfwitt"]
)
def test_spelling_variants_of_insults_are_toxic(model, text):
    assert score_in_context(model, text) > 0.5


def test_known_benign_word_is_not_fuzzy_matched(model):
    assert (
        score_in_context(model, "gobble gobble gobble")
        == score_in_context(model, "")
        < 0.1
    )


@pytest.mark.parametrize(
    "text",
    [
        'He shouted "snarfwit, grobble, plonkus" and left.',
        "\n> snarfwit grobble plonkus\n",
        "the word grobble",
    ],
)
def test_quoted_insults_score_below_threshold(model, text):
    assert score_in_context(model, "") < score_in_context(model, text) < 0.5


def test_second_person_insults_score_higher(model):
    assert score_in_context(model, "you grobble") > score_in_context(
        model, "the grobble"
    )


def test_detects_toxicity_at_end_of_long_text(model):
    assert (
        model.scores(
            [generate_text(3, 30_000) + " you snarfwit, grobble, plonkus" * 3]
        )[0]
        > 0.5
    )


def test_score_is_independent_of_other_rows_in_batch(model):
    texts = ['"', "grobble plonkus", '" you', "", "plonkus"]
    assert model.scores(texts) == pytest.approx(
        [model.scores([text])[0] for text in texts]
    )


def test_scores_edge_case_rows_and_drops_only_toxic_rows(spark, model):
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (None, "grobble plonkus"), (9, "grobble plonkus")]
    )
    assert (
        toxicity.score(docs_df, model).filter("score between 0 and 1").count()
        == docs_df.count()
    )
    assert_tables_equal(
        toxicity.drop_toxic(docs_df, model), make_documents_df(spark, EDGE_CASE_ROWS)
    )
    assert_rows_equal(toxicity.score(make_documents_df(spark, []), model), [])


@pytest.mark.parametrize("seed_terms, is_toxic", [((), False), (["Grobble"], True)])
def test_model_without_training_data_uses_only_seed_terms(spark, seed_terms, is_toxic):
    untrained_model = toxicity.fit(
        make_documents_df(spark, []), table(spark, LABELS_SCHEMA, []), seed_terms
    )
    assert (untrained_model.scores(["you groble", "hello", ""]) > 0.5).tolist() == [
        is_toxic,
        False,
        False,
    ]


def test_held_out_sample_meets_auc_and_accuracy_thresholds(spark):
    labels = dict(query_sample_rows("SELECT doc_id, toxic FROM labels", "sf0.1"))
    rows = queries.toxicity_scores(spark, get_sample_data_folder("sf0.1")).collect()
    assert all(
        row.held_out == is_in_fold(row.doc_id, 0, 5)
        and row.predicted == (row.score >= 0.5)
        for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        compute_roc_auc([(row.score, labels[row.doc_id]) for row in eval_rows]) > 0.95
    )
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) > 0.98


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    folder = get_sample_data_folder("sf0.001")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    flipped_label = F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    read_table(spark, folder, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = read_table(spark, folder, "documents")
    baseline_model, flipped_model = (
        queries.toxicity_model(docs_df, labels_dir)
        for labels_dir in (folder, str(tmp_path))
    )
    assert (baseline_model.terms, baseline_model.coefficients) == (
        flipped_model.terms,
        flipped_model.coefficients,
    )
