"""Word frequencies and collocations in track titles, weighted for a word cloud."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.text import tokenize_ascii_words
from tallyhouse.operators import words
from tallyhouse.operators.ranking import descending_order, top_k
from tallyhouse.operators.words import WordCounts
from tallyhouse.sources.tables import create_single_row_df

# Words that describe the release rather than the song. Only exact, case-sensitive matches are removed.
RELEASE_WORDS = (
    "Remix",
    "Taylors",
    "Version",
    "Feat",
    "feat",
    "Remastered",
    "Bts",
    "Vol",
    "Spiderverse",
    "Soundtrack",
    "Music",
    "Edit",
)
# English articles, pronouns, auxiliaries, prepositions and conjunctions, without apostrophes to match the tokenizer.
STOP_WORDS = """
    a about after again all also am an and any are arent as at be because been before being between both but by
    can cannot cant could did didnt do does doesnt doing dont down during each for from had has have having he her
    here hers him his how i if im in into is isnt it its ive just me more most my no nor not of off on once only or
    other our ours out over she should so some such than that thats the their theirs them then there these they
    this those through to too under until up very was wasnt we were what when where which while who whom why with
    wont would you your youre yours
""".split()
MIN_PHRASE_SCORE = 30


def get_default_stop_words(spark: SparkSession) -> DataFrame:
    """Return ``STOP_WORDS`` as a DataFrame with a single ``word`` column."""
    return create_single_row_df(spark).select(
        F.explode(F.lit(STOP_WORDS)).alias("word")
    )


def count_title_words(
    tracks: DataFrame, stop_words: DataFrame, blocklist: Sequence[str] = RELEASE_WORDS
) -> WordCounts:
    """Count title unigrams and bigrams in a single pass.

    Words in ``blocklist`` are removed during tokenization, so a bigram can span them. It cannot span a stop word.
    """
    return words.count_words(
        tracks, tokenize_ascii_words(F.col("track_name"), blocklist), stop_words
    )


def get_top_words(
    tracks: DataFrame,
    stop_words: DataFrame,
    blocklist: Sequence[str] = RELEASE_WORDS,
    k: int = 200,
) -> DataFrame:
    """Return the ``k`` most frequent title words, with plurals merged into their singular."""
    word_counts = words.count_unigrams(
        tracks, tokenize_ascii_words(F.col("track_name"), blocklist), stop_words
    )
    return _top_k_with_weights(word_counts, "word", k)


def set_phrases(counts: WordCounts, min_score: float = MIN_PHRASE_SCORE) -> DataFrame:
    """Find collocations: bigrams that occur much more or much less often than expected by chance."""
    phrase = F.initcap(F.concat_ws(" ", "first", "second"))
    return words.find_collocations(counts, min_score).select(
        phrase.alias("phrase"), "uses", "score"
    )


def get_word_cloud_terms(
    counts: WordCounts, k: int = 200, min_score: float = MIN_PHRASE_SCORE
) -> DataFrame:
    """Return the ``k`` most frequent words and collocations, without double-counting the words in a collocation."""
    return _top_k_with_weights(words.terms(counts, min_score), "term", k)


def _top_k_with_weights(term_counts: DataFrame, term_col: str, k: int) -> DataFrame:
    top_terms = top_k(
        term_counts.withColumn(term_col, F.initcap(term_col)),
        descending_order("uses", term_col),
        k,
    )
    weight = F.col("uses") / F.max("uses").over(Window.partitionBy())
    return top_terms.select(term_col, "uses", weight.alias("weight"), "place")
