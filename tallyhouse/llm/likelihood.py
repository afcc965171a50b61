"""Document likelihood scoring with a language model trained on the corpus itself.

Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. A log-bilinear model predicts the
frequent words, the end token, and a single rare-word class. That class's probability is divided among the rare words by
their counts, which stay in a vocabulary-sized table; one extra pseudocount is reserved for unseen words.
"""

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import zero_if_null
from tallyhouse.llm.bilinear import LogBilinear
from tallyhouse.llm.texts import (
    MEGABYTE,
    select_id_and_text,
    map_batches,
    map_slices,
    lengths_to_offsets,
    slice_batches,
    split_words,
    sanitize_text,
)
from tallyhouse.workspace import materialize_to_parquet

_END, _RARE, _FIRST_WORD = 0, 1, 2
_SLICE_BYTES = 2 * MEGABYTE
_MAX_FREQUENT_WORD_LENGTH = 256
# Bounds of the data splits for each round of training and averaging. Early rounds are short so replicas don't diverge.
_ROUND_BOUNDS = (0, 1 / 16, 1 / 4, 1)
_STATE_CHUNK_SIZE = 1024


@dataclass(frozen=True)
class Vocabulary:
    """The ``frequent`` words, the ``counts`` of the network's tokens, and totals for the training corpus."""

    frequent: pa.Array
    counts: np.ndarray
    n_tokens: int
    n_distinct: int
    n_rare_shares: int

    def encode(
        self, texts: pa.Array, context: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
        """Encode ``texts`` as context histories, token ids, per-text token offsets, and the rare words in order."""
        words, offsets = split_words(texts)
        id_lookup = (
            pc.index_in(words.dictionary, self.frequent)
            .fill_null(_RARE - _FIRST_WORD)
            .to_numpy()
            + _FIRST_WORD
        )
        word_ids = id_lookup.astype(np.int64)[words.indices.to_numpy()]
        tokens = np.insert(word_ids, offsets[1:], _END)
        histories = [np.roll(tokens, 1)]
        for _ in range(1, context):
            histories.append(
                np.where(histories[-1] == _END, _END, np.roll(histories[-1], 1))
            )
        rare_words = words.filter(word_ids == _RARE).dictionary_decode()
        return (
            np.stack(histories),
            tokens,
            offsets + np.arange(len(offsets)),
            rare_words,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained ``network``, its ``vocabulary``, and the ``count`` of every ``word`` in the table ``words``."""

    network: LogBilinear
    vocabulary: Vocabulary
    words: DataFrame


def fit(
    docs: DataFrame,
    n_frequent: int = 16382,
    dimensions: int = 16,
    context: int = 3,
    epochs: int = 1,
) -> LanguageModel:
    """Count the words in ``docs`` and train a language model on all tokens for ``epochs`` epochs.

    Each task trains a replica of the network on its partition, and Spark averages the replicas. The network therefore
    depends slightly on the partitioning; the counts don't. A null or empty text contributes only the end token, and
    rows are not deduplicated. Empty input gives a model with an empty vocabulary.
    """
    text = sanitize_text().alias("text")
    word_counts = materialize_to_parquet(_count_words(docs.select(text)), "words")
    vocabulary = _build_vocabulary(word_counts, n_frequent)
    smoothed_counts = vocabulary.counts + 1
    smoothed_counts[_RARE] = vocabulary.n_rare_shares
    network = LogBilinear(smoothed_counts, dimensions, context)
    split_key = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)
    for round_idx, (low, high) in enumerate(list(pairwise(_ROUND_BOUNDS)) * epochs):
        round_texts = docs.filter((split_key >= low) & (split_key < high)).select(text)
        network.state = _train_and_average_state(
            network, vocabulary, round_texts, round_idx
        )
    return LanguageModel(network, vocabulary, word_counts)


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` for each row.

    ``n_known`` counts the tokens seen in training. Both scores are log10 probabilities of the whole text;
    ``base_score`` uses a unigram model with add-one smoothing. A null or empty text is scored as just the end token.
    Duplicate rows and rows with a null ``doc_id`` get a row each; empty input gives no rows. Texts are never truncated,
    and other columns are ignored.
    """
    network = model.network
    vocabulary = model.vocabulary

    def score_frequent(batch: pa.RecordBatch) -> list:
        histories, tokens, offsets, rare_words = vocabulary.encode(
            batch["text"], network.context
        )
        n_known, n_rare, log_counts, log_likelihood = (
            np.add.reduceat(values, offsets[:-1])
            for values in (
                (vocabulary.counts > 0)[tokens],
                tokens == _RARE,
                np.log10(vocabulary.counts + 1)[tokens],
                network.log_probabilities(histories, tokens) / math.log(10),
            )
        )
        rare_words = pa.ListArray.from_arrays(lengths_to_offsets(n_rare), rare_words)
        return [
            batch["doc_id"],
            np.diff(offsets),
            n_known,
            n_rare,
            log_counts,
            log_likelihood,
            rare_words,
        ]

    totals_schema = "n_tokens bigint, known bigint, n_rare bigint, log_counts double, network double"
    scored = map_slices(
        select_id_and_text(docs),
        score_frequent,
        f"doc_id bigint, {totals_schema}, rare array<string>",
        _SLICE_BYTES,
    )
    scored = materialize_to_parquet(
        scored.withColumn("row", F.monotonically_increasing_id()), "scores"
    )
    # Only rare words are shuffled, so this join has no hot keys.
    rare_counts = scored.select("row", F.explode("rare").alias("word")).join(
        model.words.hint("shuffle_hash"), "word"
    )
    rare_stats = rare_counts.groupBy("row").agg(
        F.count("*").alias("rare_known"),
        F.sum(F.log10(F.col("count") + 1)).alias("rare_log"),
    )
    smoothed_total = vocabulary.n_tokens + vocabulary.n_distinct + 1
    smoothed_rare_total = vocabulary.n_rare_shares
    return scored.join(rare_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + zero_if_null("rare_known")).alias("n_known"),
        F.lit(vocabulary.n_tokens).cast("bigint").alias("train_tokens"),
        (
            F.col("log_counts")
            + zero_if_null("rare_log")
            - F.col("n_tokens") * math.log10(smoothed_total)
        ).alias("base_score"),
        (
            F.col("network")
            + zero_if_null("rare_log")
            - F.col("n_rare") * math.log10(smoothed_rare_total)
        ).alias("score"),
    )


def _count_words(texts: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``word``, using the empty string for the end token."""

    def count_batch(batch: pa.RecordBatch) -> list:
        words, _ = split_words(batch["text"])
        counts = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
        end_token = pa.array([""], words.dictionary.type)
        return [
            pa.concat_arrays([words.dictionary, end_token]),
            np.append(counts, len(batch)),
        ]

    partial_counts = map_slices(
        texts, count_batch, "word string, count bigint", 4 * _SLICE_BYTES
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _build_vocabulary(word_counts: DataFrame, n_frequent: int) -> Vocabulary:
    end_token_count = F.sum(F.when(F.col("word") == "", F.col("count")))
    n_tokens, n_distinct, n_end_tokens = word_counts.agg(
        zero_if_null(F.sum("count")), F.count("*"), zero_if_null(end_token_count)
    ).first()
    # At most 64 * n_frequent words can reach this count, which bounds the input to the top-k sort.
    is_common = F.col("count") >= n_tokens / (64 * n_frequent)
    eligible = word_counts.filter(
        is_common & F.length("word").between(1, _MAX_FREQUENT_WORD_LENGTH)
    )
    top_words = eligible.orderBy(F.desc("count"), "word").limit(n_frequent).collect()
    counts = np.array([n_end_tokens, 0, *(row["count"] for row in top_words)], np.int64)
    smoothed_rare_total = (
        n_tokens - int(counts.sum()) + n_distinct - int(np.count_nonzero(counts)) + 1
    )
    return Vocabulary(
        pa.array([row.word for row in top_words], pa.string()),
        counts,
        n_tokens,
        n_distinct,
        smoothed_rare_total,
    )


def _train_and_average_state(
    network: LogBilinear, vocabulary: Vocabulary, texts: DataFrame, seed: int
) -> np.ndarray:
    """Train one replica per partition and return the mean of their states, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica, weight = copy.deepcopy(network), 0
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for batch in slice_batches(batches, _SLICE_BYTES):
            histories, tokens, _, _ = vocabulary.encode(batch["text"], replica.context)
            replica.train(histories, tokens, rng)
            weight += len(tokens)
        if weight:
            starts = range(0, len(replica.state), _STATE_CHUNK_SIZE)
            yield _chunks_to_record_batch(
                {
                    start: (weight, replica.state[start : start + _STATE_CHUNK_SIZE])
                    for start in starts
                }
            )

    def average_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        means = {}
        for batch in batches:
            for start, weight, values in zip(*batch.to_pydict().values()):
                total_weight, mean = means.get(start, (0, np.float64(0)))
                total_weight += weight
                means[start] = (
                    total_weight,
                    mean
                    + (np.frombuffer(values, np.float32) - mean)
                    * weight
                    / total_weight,
                )
        if means:
            yield _chunks_to_record_batch(means)

    schema = "start bigint, weight bigint, values binary"
    state = network.state.copy()
    averaged = (
        map_batches(texts, train_partition, schema)
        .repartition("start")
        .mapInArrow(average_chunks, schema)
    )
    for start, _, values in averaged.collect():
        state[start : start + _STATE_CHUNK_SIZE] = np.frombuffer(values, np.float32)
    return state


def _chunks_to_record_batch(
    chunks: dict[int, tuple[int, np.ndarray]],
) -> pa.RecordBatch:
    weights, values = zip(*chunks.values())
    serialized = [chunk.astype(np.float32).tobytes() for chunk in values]
    return pa.record_batch(
        {"start": list(chunks), "weight": list(weights), "values": serialized}
    )
