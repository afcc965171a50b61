"""Word and phrase frequencies over short texts, used to build word clouds."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import Lookup
from tallyhouse.workspace import materialize


@dataclass(frozen=True)
class WordCounts:
    """Unigram and bigram counts from a single pass over the texts. All words are lowercase.

    ``forms`` maps each observed ``form``, excluding stop words, to its normalized ``word`` (the singular, if that
    also occurs) and that word's frequency, ``uses``. ``neighbours`` holds the bigram counts: how often
    ``following`` comes directly after ``form`` within a text.
    """

    forms: Lookup
    neighbours: DataFrame


def count_words(df: DataFrame, tokens: Column, stop_words: DataFrame) -> WordCounts:
    """Count unigrams and bigrams in the lowercase array column ``tokens``.

    Words in the ``word`` column of ``stop_words`` are excluded from the vocabulary.
    """
    next_tokens = F.slice("form", 2, F.array_size("form")).alias("following")
    bigrams = df.select(tokens.alias("form")).select(
        F.inline(F.arrays_zip("form", next_tokens))
    )
    bigram_counts = materialize(
        bigrams.groupBy("form", "following").agg(F.count("*").alias("times"))
    )
    vocabulary = bigram_counts.groupBy("form").agg(F.sum("times").alias("uses"))
    return WordCounts(
        Lookup(_normalize_word_forms(vocabulary, stop_words), "form"), bigram_counts
    )


def count_unigrams(df: DataFrame, tokens: Column, stop_words: DataFrame) -> DataFrame:
    """Return the same result as :func:`get_word_frequencies` on :func:`count_words`, without counting bigrams."""
    vocabulary = (
        df.select(F.explode(tokens).alias("form"))
        .groupBy("form")
        .agg(F.count("*").alias("uses"))
    )
    return (
        _normalize_word_forms(vocabulary, stop_words)
        .filter(F.col("form") == F.col("word"))
        .select("word", "uses")
    )


def _normalize_word_forms(vocabulary: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Remove stop words and merge each form ending in a single "s" into its singular, if the singular occurs."""
    vocabulary = vocabulary.join(
        stop_words.select(F.lower("word").alias("form")), "form", "left_anti"
    )
    stem = F.regexp_replace("form", r"(?<!s)s\z", "")
    # A stem has at most two forms: itself and its plural.
    stems = vocabulary.groupBy(stem.alias("stem")).agg(
        F.min("form").alias("word"),
        F.max("form").alias("plural"),
        F.sum("uses").alias("uses"),
    )
    return stems.select(
        F.explode(F.array_distinct(F.array("word", "plural"))).alias("form"),
        "word",
        "uses",
    )


def get_word_frequencies(counts: WordCounts) -> DataFrame:
    """Return each ``word`` with its frequency, ``uses``, which includes its plural."""
    return counts.forms.rows.filter(F.col("form") == F.col("word")).select(
        "word", "uses"
    )


def find_collocations(counts: WordCounts, min_score: float) -> DataFrame:
    """Return the bigrams (``first``, ``second``) whose ``score`` exceeds ``min_score``, with their ``uses``.

    The score is the log-likelihood ratio (Dunning 1993) against the two words occurring independently.
    """
    bigrams = counts.neighbours.filter(F.col("following").isNotNull())
    bigrams = counts.forms.join(
        bigrams, "inner", rename={"word": "first", "uses": "first_uses"}
    )
    bigrams = counts.forms.join(
        bigrams,
        "inner",
        on="following",
        rename={"word": "second", "uses": "second_uses"},
    )
    return (
        bigrams.groupBy("first", "second", "first_uses", "second_uses")
        .agg(F.sum("times").alias("uses"))
        .withColumn(
            "all_uses", get_word_frequencies(counts).agg(F.sum("uses")).scalar()
        )
        .withColumn(
            "score",
            _log_likelihood_ratio(
                *map(F.col, ["uses", "first_uses", "second_uses", "all_uses"])
            ),
        )
        .filter(F.col("score") > min_score)
        .select("first", "second", "uses", "score")
    )


def _log_likelihood_ratio(
    n_bigram: Column, n_first: Column, n_second: Column, n_total: Column
) -> Column:
    def score_cell(observed: Column, row_total: Column, column_total: Column) -> Column:
        expected = row_total.cast("double") * column_total / n_total
        return F.when(
            observed > 0,
            observed * F.log1p(F.try_divide(observed - expected, expected)),
        ).otherwise(0.0)

    score = 2 * (
        score_cell(n_bigram, n_first, n_second)
        + score_cell(n_first - n_bigram, n_first, n_total - n_second)
        + score_cell(n_second - n_bigram, n_total - n_first, n_second)
        + score_cell(
            n_total - n_first - n_second + n_bigram,
            n_total - n_first,
            n_total - n_second,
        )
    )
    return F.when(n_first == n_total, 0.0).otherwise(score)


def terms(counts: WordCounts, min_score: float) -> DataFrame:
    """Combine single words and the phrases from :func:`find_collocations` into ``term`` and ``uses``.

    Each phrase's count is subtracted from both of its words. Only terms with a positive count are kept.
    """

    def make_term_struct(term: Column, frequency: Column) -> Column:
        return F.struct(term.alias("term"), frequency.alias("uses"))

    first = F.col("first")
    second = F.col("second")
    uses = F.col("uses")
    count_deltas = find_collocations(counts, min_score).select(
        F.inline(
            F.array(
                make_term_struct(F.concat_ws(" ", first, second), uses),
                make_term_struct(first, -uses),
                make_term_struct(second, -uses),
            )
        )
    )
    term_counts = (
        get_word_frequencies(counts)
        .withColumnRenamed("word", "term")
        .unionByName(count_deltas)
    )
    return term_counts.groupBy("term").agg(F.sum(uses).alias("uses")).filter(uses > 0)
