"""Document fingerprints from closed syncmers (Edgar 2021), computed using only built-in DataFrame functions.

A k-mer (k consecutive symbols) is an anchor if its lowest-hash s-mer is the first or the last. This depends only on the
k-mer itself, so a passage has the same anchors regardless of its position. Anchors are never more than k - s symbols
apart, so texts that share 2k - s - 1 consecutive symbols share an anchor.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.texts import sanitize_text

# Thai, Lao, Chinese and Japanese are written without spaces.
_UNSPACED_SCRIPT_RANGES = r"\x{0e00}-\x{0eff}\x{2e80}-\x{9fff}"


@dataclass(frozen=True)
class SyncmerConfig:
    """The syncmer lengths ``k`` and ``s``, and the regular expression that matches one ``symbol`` of a text."""

    k: int
    s: int
    symbol: str

    def __post_init__(self):
        if not 0 < self.s < self.k:
            raise ValueError("s must be at least 1 and less than k")


WORD_SYNCMERS = SyncmerConfig(5, 2, rf"[^\s{_UNSPACED_SCRIPT_RANGES}]{{1,32}}|\S")
CHAR_SYNCMERS = SyncmerConfig(20, 5, r"(?s).")


def fingerprint_documents(
    docs: DataFrame, config: SyncmerConfig = WORD_SYNCMERS
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_chars`` in code points, and the :func:`fingerprint` of its text.

    Null text is treated as empty. Duplicate rows and rows with a null ``doc_id`` get a row each; empty input gives no
    rows. Texts are never truncated, and other columns are ignored.
    """
    text = sanitize_text()
    n_chars = F.length(text).cast("bigint")
    return docs.select(
        "doc_id",
        n_chars.alias("n_chars"),
        fingerprint(text, config).alias("fingerprint"),
    )


def fingerprint(text: Column, config: SyncmerConfig = WORD_SYNCMERS) -> Column:
    """Return the distinct hashes from :func:`extract_anchors` as an integer array, in order of appearance."""
    return F.array_distinct(
        _map_anchors(text, config, lambda _, anchor_hash: anchor_hash)
    )


def extract_anchors(text: Column, config: SyncmerConfig = WORD_SYNCMERS) -> Column:
    """Return the zero-based symbol ``position`` and the ``hash`` of each closed syncmer.

    A k-mer also qualifies if its first or last s-mer ties for the lowest hash. A text too short to have a syncmer is
    hashed whole as a single anchor. A null text, or one without symbols, has no anchors.
    """
    return _map_anchors(
        text,
        config,
        lambda position, anchor_hash: F.struct(
            position.alias("position"), anchor_hash.alias("hash")
        ),
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Compute the Jaccard similarity of two fingerprints. Two empty fingerprints have similarity 1."""
    similarity = F.try_divide(
        F.size(F.array_intersect(left, right)), F.size(F.array_union(left, right))
    )
    return F.coalesce(similarity, F.lit(1.0))


def find_matching_spans(
    pairs: DataFrame, config: SyncmerConfig = WORD_SYNCMERS, min_anchors: int = 3
) -> DataFrame:
    """Find matching spans, measured in symbols, between the ``left`` and ``right`` texts of each ``pair_id``.

    Anchors that occur exactly once on each side are grouped by relative offset. Each group of at least ``min_anchors``
    gives a row with ``left_start``, ``right_start``, the ``length`` from its first anchor through its last, and the
    count ``n_anchors``.
    """

    def get_unique_anchors(col_name: str) -> DataFrame:
        by_hash = pairs.select(
            "pair_id", F.inline(extract_anchors(sanitize_text(col_name), config))
        ).groupBy("pair_id", "hash")
        positions = by_hash.agg(
            F.min("position").alias(col_name), F.max("position").alias("last")
        )
        return positions.filter(F.col(col_name) == F.col("last"))

    by_offset = (
        get_unique_anchors("left")
        .join(get_unique_anchors("right"), ["pair_id", "hash"])
        .groupBy("pair_id", F.col("right") - F.col("left"))
    )
    spans = by_offset.agg(
        F.min("left").alias("left_start"),
        F.min("right").alias("right_start"),
        (F.max("left") - F.min("left") + config.k).alias("length"),
        F.count("*").alias("n_anchors"),
    )
    matching_spans = spans.filter(F.col("n_anchors") >= min_anchors)
    return matching_spans.select(
        "pair_id", "left_start", "right_start", "length", "n_anchors"
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once even if a lambda in ``body`` uses it for every element."""
    return F.get(F.transform(F.array(value), body), 0)


def _map_anchors(
    text: Column, config: SyncmerConfig, map_fn: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``map_fn`` to each anchor's position and hash, and return the results as an array."""
    k, s = config.k, config.s

    def build_anchors(symbols: Column) -> Column:
        def hash_ngram(position: Column, length: int) -> Column:
            return F.hash(
                *[F.get(symbols, position + offset) for offset in range(length)]
            )

        def map_with_fallback(positions: Column) -> Column:
            anchors = F.transform(
                positions, lambda position: map_fn(position, hash_ngram(position, k))
            )
            fallback = F.array_repeat(
                map_fn(F.lit(0), F.hash(symbols)), F.least(F.size(symbols), F.lit(1))
            )
            return F.when(F.array_size(positions) > 0, anchors).otherwise(fallback)

        smer_hashes = F.transform(
            F.sequence(F.lit(0), F.size(symbols) - s),
            lambda position: hash_ngram(position, s),
        )
        return _let(
            F.when(
                F.size(symbols) >= k,
                _let(
                    smer_hashes, lambda hashes: _closed_syncmer_positions(hashes, k - s)
                ),
            ),
            map_with_fallback,
        )

    raw_symbols = F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(config.symbol), 0
    )
    return _let(
        F.transform(raw_symbols, lambda symbol: F.xxhash64(symbol)), build_anchors
    )


def _closed_syncmer_positions(hashes: Column, max_offset: int) -> Column:
    """Return the positions p where the minimum of ``hashes[p : p + max_offset + 1]`` is its first or last element.

    Sliding-window minima are built by doubling the width (2, 4, 8 and so on) until two windows cover that range.
    """

    def find_positions(minima: Column, width: int) -> Column:
        if 2 * width <= max_offset:
            next_minima = F.zip_with(
                minima,
                F.slice(minima, width + 1, F.size(minima)),
                lambda a, b: F.least(a, b),
            )
            return _let(
                next_minima,
                lambda window_minima: find_positions(window_minima, 2 * width),
            )

        def is_closed(position: Column) -> Column:
            endpoint_min = F.least(
                F.get(hashes, position), F.get(hashes, position + max_offset)
            )
            return endpoint_min == F.least(
                F.get(minima, position),
                F.get(minima, position + (max_offset + 1 - width)),
            )

        return F.filter(
            F.sequence(F.lit(0), F.size(hashes) - max_offset - 1), is_closed
        )

    return find_positions(hashes, 1)
