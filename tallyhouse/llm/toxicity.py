"""Toxicity scoring based on a learned lexicon, fuzzy matching and the context of each match.

Spark counts every word in the labelled documents, and the words that indicate toxicity form the lexicon. Quoted or
mentioned terms contribute to a separate feature from direct abuse. A logistic regression combines the features.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import zero_if_null
from tallyhouse.llm.lexicon import LexiconTrie
from tallyhouse.llm.texts import (
    MEGABYTE,
    to_code_points,
    normalize_code_points,
    map_slices,
    lengths_to_offsets,
    make_text_udf,
    sanitize_text,
)
from tallyhouse.operators.joins import Lookup
from tallyhouse.workspace import materialize_to_parquet

FEATURES = ("abuse", "peak", "density", "quoted")

_SLICE_BYTES = 2 * MEGABYTE
_MAX_TERM_LENGTH = 40
# Priors: the expected number of toxic terms, their relative frequency in clean text, their misspelling rate, and
# the intercept and coefficients of FEATURES with their variance.
_EXPECTED_TERMS = 200
_CLEAN_RARITY = 0.05
_MISSPELT_SHARE = 0.02
_PRIOR_COEFFICIENTS = (-3.5, 2.0, 1.0, 1.5, 0.5)
_PRIOR_VARIANCE = 4.0

_MIN_WEIGHT = 0.05
_MISSPELT_FACTOR = 0.75
_SECOND_PERSON_FACTOR = 1.5
# Per-word decay of a window's score.
_SLOW_FADING, _FAST_FADING = 0.001, 0.02
_CONTEXT_CHARS = 80
_GRID_STEP = 0.2

# Symbols that mask a letter inside a word, and the context patterns checked around each match.
_MASK_CHARS = "@$*!"
_QUOTATION_PATTERN = re.compile(
    r"""^\s*>.*|(?<!\w)(?:"\S[^"]*"|'\S[^']*')(?!\w)|“[^”]*”|„[^“”]*[“”]|«[^»]*»|‘[^’]*’"""
)
_MENTION_PATTERN = re.compile(
    r"\b(?:word|term|slur|insult|called|said|says|wrote|quoted?)(?:[ ,:]+\w+){0,2}[ ,:]+$",
    re.I,
)
_SECOND_PERSON_PATTERN = re.compile(
    r"\b(?:you|your|yourself|du|dich|tu|toi|vous|tú|eres)\b", re.I
)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the logistic regression ``coefficients`` for the intercept and ``FEATURES``.

    ``weights[term, view, misspelt]`` is the weight of a match. View 0 scores new text. Views 1 and 2 leave out one
    clean or one toxic document, so a training document's label doesn't leak into its features. ``innocent`` is an
    allowlist of words that are close to a term but are not misspellings of it. ``background`` is the expected weight
    per word from chance matches in clean text.
    """

    terms: Sequence[str]
    trie: LexiconTrie
    weights: np.ndarray
    innocent: frozenset[str]
    background: float
    coefficients: Sequence[float] = _PRIOR_COEFFICIENTS

    def scores(self, texts: list[str]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return _predict_probabilities(
            self.features(texts, np.zeros(len(texts), np.int64)),
            np.array(self.coefficients),
        )

    def features(self, texts: list[str], views: np.ndarray) -> np.ndarray:
        """Compute ``FEATURES`` for each text, transformed by log(1 + x).

        The features are the maximum abuse score over a long window and over a short window, the long-window score
        per 100 words of text, and the maximum long-window score of quoted or mentioned terms.
        """
        tokens = _TokenizedTexts(texts)
        distinct_words = tokens.distinct.to_pylist()
        matches = self.trie.matches(distinct_words)
        word_ids, term_ids, edits = matches[
            [distinct_words[word_id] not in self.innocent for word_id in matches[:, 0]]
        ].T
        match_order = np.lexsort([-self.weights[term_ids, 0, 1], edits, word_ids])
        best_matches = match_order[np.diff(word_ids[match_order], prepend=-1) > 0]
        word_weights = np.zeros((len(distinct_words), self.weights.shape[1]))
        word_weights[word_ids[best_matches]] = self.weights[
            term_ids[best_matches], :, np.minimum(edits[best_matches], 1)
        ]

        hits = np.flatnonzero(word_weights.any(axis=1)[tokens.codes])
        hit_rows = tokens.rows[hits]
        hit_weights = word_weights[tokens.codes[hits], views[hit_rows]]
        context_factors = np.array(
            [
                _context_factor(tokens.text, tokens.starts[hit], tokens.ends[hit])
                for hit in hits
            ]
        )

        def max_window_scores(gains: np.ndarray, decay_rate: float) -> np.ndarray:
            """Return each text's maximum window score. Decay exceeds the background, so length alone can't inflate it."""
            decays = np.diff(hits, prepend=0) * (decay_rate + 2 * self.background)
            running_scores, max_scores = np.zeros((2, len(texts)))
            for row, gain, decay in zip(hit_rows, gains, decays):
                running_scores[row] = max(running_scores[row] - decay, 0) + gain
                max_scores[row] = max(max_scores[row], running_scores[row])
            return max_scores

        abuse, peak = (
            max_window_scores(hit_weights * context_factors, decay_rate)
            for decay_rate in (_SLOW_FADING, _FAST_FADING)
        )
        density = (
            100 * abuse / np.maximum(np.bincount(tokens.rows, minlength=len(texts)), 1)
        )
        return np.log1p(
            np.stack(
                [
                    abuse,
                    peak,
                    density,
                    max_window_scores(
                        hit_weights * (context_factors == 0), _SLOW_FADING
                    ),
                ],
                axis=1,
            )
        )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = (),
    max_terms: int = 2048,
    max_edits: int = 1,
) -> ToxicityModel:
    """Fit a model on every document that has a row in ``labels`` (``doc_id``, ``toxic``).

    The lexicon contains ``seed_terms`` and the top ``max_terms`` learned terms. Matching allows one edit per four
    characters of a term, up to ``max_edits``. Null labels and ids are ignored, and a document with conflicting labels
    counts as toxic. Without toxic examples or seed terms, the model classifies nothing as toxic.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.max("toxic").cast("boolean").alias("toxic")
    )
    examples = Lookup(doc_labels.dropna(), "doc_id").join(
        docs.select("doc_id", sanitize_text().alias("text")), "inner"
    )
    examples = materialize_to_parquet(examples.select("text", "toxic"), "examples")
    vocabulary = materialize_to_parquet(_build_vocabulary(examples), "vocabulary")

    term_stats, background = _select_toxic_terms(vocabulary, max_terms)
    term_stats |= dict.fromkeys(
        _TokenizedTexts(list(seed_terms)).distinct.to_pylist(), (0, [1.0, 1.0, 1.0])
    )
    terms = list(term_stats)
    trie = LexiconTrie(terms, [min(len(term) // 4, max_edits) for term in terms])
    allowlist, singleton_counts = _find_near_matches(
        vocabulary, terms, trie, 8 * max_terms
    )

    # Good-Turing: near matches seen once in clean text estimate how many unseen ones are also benign (Good 1953).
    expected_misspellings = 1 + _MISSPELT_SHARE * np.array(
        [support for support, _ in term_stats.values()]
    )
    exact_weights = np.array(
        [view_weights for _, view_weights in term_stats.values()]
    ).reshape(-1, 3)
    misspelt_weights = (
        exact_weights
        * (
            _MISSPELT_FACTOR
            * expected_misspellings
            / (expected_misspellings + singleton_counts)
        )[:, None]
    )
    model = ToxicityModel(
        terms,
        trie,
        np.stack([exact_weights, misspelt_weights], axis=2),
        frozenset(allowlist),
        background,
    )
    return replace(model, coefficients=_fit_logistic_regression(model, examples))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a toxicity ``score`` from 0 to 1 for each row.

    Null or empty text gets the same score as any text without a match. Duplicate rows and rows with a null ``doc_id``
    are kept, and empty input returns no rows. Texts are never truncated, and other columns are ignored.
    """
    return docs.select("doc_id", _score_column(model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose :func:`score` is below ``threshold``, keeping all columns."""
    return docs.filter(_score_column(model) < threshold)


def _score_column(model: ToxicityModel) -> Column:
    return make_text_udf(model.scores, "double", _SLICE_BYTES)(sanitize_text())


class _TokenizedTexts:
    """Lower-case tokens for a batch of texts, each with its index in ``distinct``, its row and its span in ``text``."""

    def __init__(self, texts: list[str]):
        self.text = "\n".join(["", *texts, ""])
        code_points = to_code_points(self.text)
        normalized = normalize_code_points(code_points)
        mask_positions = np.concatenate(
            [np.flatnonzero(code_points == ord(char)) for char in _MASK_CHARS]
        )
        mask_positions = mask_positions[
            (normalized[mask_positions - 1] != ord(" "))
            & (normalized[mask_positions + 1] != ord(" "))
        ]
        normalized[mask_positions] = code_points[mask_positions]
        self.starts, self.ends = (
            np.flatnonzero(np.diff(normalized != ord(" "))).reshape(-1, 2).T + 1
        )
        row_offsets = np.searchsorted(
            self.starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        self.rows = np.repeat(np.arange(len(texts)), np.diff(row_offsets))
        normalized_text = pa.array(
            [normalized.tobytes().decode("utf-32-le").strip(" ")]
        )
        tokens = (
            pc.ascii_split_whitespace(normalized_text)
            .flatten()[: len(self.starts)]
            .dictionary_encode()
        )
        self.distinct = tokens.dictionary
        self.codes = tokens.indices.to_numpy()


def _context_factor(text: str, start: int, end: int) -> float:
    """Return a match's multiplier: 0 if quoted or mentioned, above 1 near a second-person word, and 1 otherwise."""
    prefix = text[max(start - _CONTEXT_CHARS, 0) : start].rpartition("\n")[2]
    window = prefix + text[start : end + _CONTEXT_CHARS].partition("\n")[0]
    if _MENTION_PATTERN.search(prefix) or any(
        quote.start() <= len(prefix) < quote.end()
        for quote in _QUOTATION_PATTERN.finditer(window)
    ):
        return 0.0
    return _SECOND_PERSON_FACTOR if _SECOND_PERSON_PATTERN.search(window) else 1.0


def _build_vocabulary(examples: DataFrame) -> DataFrame:
    """Compute the ``clean`` and ``toxic`` document frequencies and the ``support`` of each ``word``.

    Support counts a word's distinct contexts (adjacent words) across toxic documents, using its first occurrence in
    each, so duplicate documents count roughly once.
    """

    def count_words(batch: pa.RecordBatch) -> list:
        tokens = _TokenizedTexts(batch["text"].to_pylist())
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        first_positions = np.unique(
            tokens.rows * len(tokens.distinct) + tokens.codes, return_index=True
        )[1]
        toxic_positions = first_positions[is_toxic[tokens.rows[first_positions]]]
        clean_word_ids, clean_counts = np.unique(
            tokens.codes[first_positions[~is_toxic[tokens.rows[first_positions]]]],
            return_counts=True,
        )
        neighbours = []
        for offset in (-1, 1):
            adjacent = np.clip(toxic_positions + offset, 0, len(tokens.rows) - 1)
            adjacent = np.where(
                tokens.rows[adjacent] == tokens.rows[toxic_positions],
                adjacent,
                toxic_positions,
            )
            neighbours.append(tokens.distinct.take(tokens.codes[adjacent]))
        return [
            tokens.distinct.take(
                np.concatenate([tokens.codes[toxic_positions], clean_word_ids])
            ),
            pa.concat_arrays(
                [
                    pc.binary_join_element_wise(*neighbours, " "),
                    pa.nulls(len(clean_word_ids), pa.string()),
                ]
            ),
            np.concatenate([np.ones(len(toxic_positions), np.int64), clean_counts]),
        ]

    word_counts = map_slices(
        examples,
        count_words,
        "word string, context string, documents bigint",
        _SLICE_BYTES,
    )
    context_counts = (
        word_counts.filter(F.length("word") <= _MAX_TERM_LENGTH)
        .groupBy("word", "context")
        .sum("documents")
    )
    is_toxic = F.col("context").isNotNull()
    doc_count = F.col("sum(documents)")
    return context_counts.groupBy("word").agg(
        zero_if_null(F.sum(F.when(~is_toxic, doc_count))).alias("clean"),
        zero_if_null(F.sum(F.when(is_toxic, doc_count))).alias("toxic"),
        F.count_if(is_toxic).alias("support"),
    )


def _select_toxic_terms(
    vocabulary: DataFrame, max_terms: int
) -> tuple[dict[str, tuple[int, list[float]]], float]:
    """Return the top terms with their support and per-view weights, and the background weight per word of clean text.

    A weight is the posterior probability that the word indicates toxicity, rather than being skewed by chance,
    multiplied by its share of toxic documents.
    """
    vocab_size, n_toxic, n_clean = vocabulary.agg(
        F.count("*"), zero_if_null(F.sum("toxic")), zero_if_null(F.sum("clean"))
    ).first()
    base_rate = (n_toxic + 1) / (n_toxic + n_clean + 2)
    toxic_log_ratio = np.log((1 - _CLEAN_RARITY * (1 - base_rate)) / base_rate)
    log_prior = np.log(_EXPECTED_TERMS / max(vocab_size, 100 * _EXPECTED_TERMS))

    def term_weight(support: Column, clean_count: Column) -> Column:
        log_odds = (
            float(log_prior)
            + support * float(toxic_log_ratio)
            + clean_count * float(np.log(_CLEAN_RARITY))
        )
        return zero_if_null(F.try_divide(support, support + clean_count)) / (
            1 + F.exp(-log_odds)
        )

    support = F.col("support")
    clean_count = F.col("clean")
    view_weights = [
        term_weight(support, clean_count),
        term_weight(support, F.greatest(clean_count - 1, F.lit(0))),
        term_weight(support - 1, clean_count),
    ]
    thresholded_weights = F.array(
        *[
            F.when(weight >= _MIN_WEIGHT, weight).otherwise(0.0)
            for weight in view_weights
        ]
    )
    top_terms = (
        vocabulary.filter(view_weights[1] >= _MIN_WEIGHT)
        .orderBy((view_weights[0] * support).desc(), "word")
        .limit(max_terms)
    )
    rows = top_terms.withColumn("views", thresholded_weights).collect()
    background = sum(row.clean * row.views[1] for row in rows) / max(n_clean, 1)
    return {row.word: (row.support, row.views) for row in rows}, background


def _find_near_matches(
    vocabulary: DataFrame, terms: list[str], trie: LexiconTrie, max_words: int
) -> tuple[list[str], np.ndarray]:
    """Find the words in clean text that fuzzy-match a term but are not terms themselves.

    Return the ``max_words`` most frequent of those seen in multiple clean documents and, for each term, the number
    seen in exactly one.
    """

    def match_batch(batch: pa.RecordBatch) -> list:
        word_ids, term_ids, edits = trie.matches(batch["text"].to_pylist()).T
        is_near_match = ~np.isin(word_ids, word_ids[edits == 0])
        return [
            batch["text"].take(word_ids[is_near_match]),
            batch["clean"].take(word_ids[is_near_match]),
            term_ids[is_near_match],
        ]

    clean_words = vocabulary.filter(F.col("clean") > 0).select(
        F.col("word").alias("text"), "clean"
    )
    near_matches = materialize_to_parquet(
        map_slices(clean_words, match_batch, "word string, clean bigint, term bigint"),
        "misses",
    )
    frequent_words = (
        near_matches.filter(F.col("clean") > 1)
        .drop("term")
        .distinct()
        .orderBy(F.desc("clean"), "word")
        .limit(max_words)
    )
    singleton_counts = np.zeros(len(terms))
    for term_id, count in (
        near_matches.filter(F.col("clean") == 1).groupBy("term").count().collect()
    ):
        singleton_counts[term_id] = count
    return [row.word for row in frequent_words.collect()], singleton_counts


def _fit_logistic_regression(
    model: ToxicityModel, examples: DataFrame
) -> tuple[float, ...]:
    """Fit a logistic regression on all examples using Newton's method.

    Spark bins the features into a grid and counts the examples per cell. Log-scaled features keep the grid bounded.
    """

    def compute_binned_features(batch: pa.RecordBatch) -> list:
        labels = batch["toxic"].to_numpy(zero_copy_only=False).astype(np.int64)
        return [
            *np.round(
                model.features(batch["text"].to_pylist(), 1 + labels).T / _GRID_STEP
            )
            * _GRID_STEP,
            labels,
        ]

    schema = ", ".join(f"{name} double" for name in FEATURES) + ", toxic bigint"
    cell_counts = (
        map_slices(examples, compute_binned_features, schema, _SLICE_BYTES)
        .groupBy(*FEATURES, "toxic")
        .count()
    )
    *features, labels, counts = (
        np.array(sorted(cell_counts.collect()), float).reshape(-1, len(FEATURES) + 2).T
    )
    design_matrix = np.stack([np.ones_like(labels), *features], axis=1)
    coefficients = np.array(_PRIOR_COEFFICIENTS)
    for _ in range(200):
        probs = _predict_probabilities(design_matrix[:, 1:], coefficients)
        gradient = (
            design_matrix.T @ (counts * (labels - probs))
            - (coefficients - _PRIOR_COEFFICIENTS) / _PRIOR_VARIANCE
        )
        neg_hessian = (
            design_matrix.T * counts * probs * (1 - probs)
        ) @ design_matrix + np.eye(len(_PRIOR_COEFFICIENTS)) / _PRIOR_VARIANCE
        step = np.linalg.solve(neg_hessian, gradient)
        coefficients += step / max(1, 2 * np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            return tuple(coefficients.tolist())
    raise ArithmeticError("the logistic fit did not converge")


def _predict_probabilities(
    features: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -coefficients[0] - features @ coefficients[1:]))
