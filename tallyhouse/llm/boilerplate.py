"""Remove boilerplate lines shared across many sites, such as licenses, menus and cookie notices.

Line frequency is measured in distinct sites, so repetition within one site never makes a line boilerplate. Each task
pre-aggregates a line's sites into a bounded-size HyperLogLog sketch before the shuffle. Exact counts are computed only
for lines whose estimate is within the error margin of the threshold.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import quoted_col, zero_if_null
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.workspace import materialize_to_parquet

# Estimates this many standard errors from the threshold don't need an exact count.
_ERROR_MARGIN_SIGMAS = 6
_TRIM_CHARS = " \t\r"


def find_boilerplate_lines(
    docs: DataFrame, min_sites: int = 10, site_col: str = "source", precision: int = 12
) -> DataFrame:
    """Find lines that appear on at least ``min_sites`` sites.

    Returns ``line_hash`` (the MD5 of the trimmed line), the ``sites`` count and whether that count is ``exact``. Each
    sketch has ``2 ** precision`` registers.
    """
    return _find_frequent_lines(
        materialize_to_parquet(_extract_line_hashes(docs, site_col), "lines"),
        min_sites,
        precision,
    )


def strip_boilerplate(
    docs: DataFrame, min_sites: int = 10, site_col: str = "source", precision: int = 12
) -> DataFrame:
    """Strip the lines identified by :func:`find_boilerplate_lines` from each document.

    Returns ``doc_id``, the cleaned ``text``, the original ``n_lines`` and ``n_removed`` for each input row.

    Texts are split on line feeds, and blank lines are always kept. The ``min_sites`` threshold is inclusive. All rows
    with a null site count as one site. Null text stays null and has zero lines. Duplicate rows and rows with a null
    ``doc_id`` are cleaned normally, and empty input returns no rows. Texts are never truncated, and other columns are
    ignored.
    """
    return _strip_boilerplate_lines(docs, min_sites, site_col, precision).drop(
        "original", "row"
    )


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 10,
    site_col: str = "source",
    precision: int = 12,
    min_article_words: int = 50,
) -> DataFrame:
    """Return ``docs`` with ``text`` cleaned as in :func:`strip_boilerplate`, updating ``n_chars`` if present.

    Boilerplate-only documents are dropped unless they have at least ``min_article_words`` words. Those are treated as
    syndicated articles and left unchanged, so that deduplication can keep one copy. Documents that were already null
    or blank are also kept.
    """
    has_content = F.col("text").rlike(r"\S")
    is_article = ~has_content & (
        F.regexp_count("original", F.lit(r"\S+")) >= min_article_words
    )
    is_unchanged = (F.col("n_removed") == 0) | is_article
    updated_cols = {
        "text": F.when(is_unchanged, F.col("original")).otherwise(F.col("text"))
    }
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_cols["n_chars"] = F.when(is_unchanged, F.col("row.n_chars")).otherwise(
            length
        )
    filtered_df = _strip_boilerplate_lines(docs, min_sites, site_col, precision).filter(
        has_content | is_unchanged
    )
    return filtered_df.select(
        *[
            updated_cols.get(name, F.col("row")[name]).alias(name)
            for name in docs.columns
        ]
    )


def _text_column() -> Column:
    return F.col("text").cast("string")


def _row_key() -> list[Column]:
    """Return a composite join key that distinguishes different texts even when their IDs are duplicated or null."""
    return [F.col("doc_id"), F.xxhash64(_text_column()).alias("text_hash")]


def _extract_line_hashes(docs: DataFrame, site_col: str) -> DataFrame:
    keyed_df = docs.select(
        *_row_key(),
        F.xxhash64(quoted_col(site_col)).alias("site"),
        F.split(_text_column(), "\n").alias("lines")
    )
    lines = keyed_df.select(
        "doc_id",
        "text_hash",
        "site",
        F.posexplode_outer("lines").alias("place", "line"),
    )
    trimmed_line = F.btrim("line", F.lit(_TRIM_CHARS))
    return (
        lines.filter(trimmed_line != "")
        .withColumn("line_hash", F.unhex(F.md5(trimmed_line)))
        .drop("line")
    )


def _find_frequent_lines(
    occurrences: DataFrame, min_sites: int, precision: int
) -> DataFrame:
    margin = math.ceil(
        min_sites * _ERROR_MARGIN_SIGMAS * 1.04 / math.sqrt(2**precision)
    )
    approx_sites = F.hll_sketch_estimate(F.hll_sketch_agg("site", precision)).alias(
        "sites"
    )
    estimates = occurrences.groupBy("line_hash").agg(approx_sites)
    candidates = materialize_to_parquet(
        estimates.filter(F.col("sites") >= min_sites - margin), "spread"
    )
    is_borderline = F.col("sites") < min_sites + margin

    borderline_df = (
        occurrences.select("line_hash", "site")
        .distinct()
        .join(candidates.filter(is_borderline), "line_hash", "left_semi")
    )
    exact_counts = (
        borderline_df.groupBy("line_hash")
        .agg(F.count("*").alias("sites"))
        .filter(F.col("sites") >= min_sites)
    )
    return (
        candidates.filter(~is_borderline)
        .withColumn("exact", F.lit(False))
        .union(exact_counts.withColumn("exact", F.lit(True)))
    )


def _strip_boilerplate_lines(
    docs: DataFrame, min_sites: int, site_col: str, precision: int
) -> DataFrame:
    """Return the :func:`strip_boilerplate` columns, the ``original`` text and a ``row`` struct of the other columns.

    Texts are shuffled only once, by document.
    """
    occurrences = materialize_to_parquet(_extract_line_hashes(docs, site_col), "lines")
    # Materializing makes both sides of the join plain shuffles, which lets AQE split skewed keys.
    boilerplate = materialize_to_parquet(
        _find_frequent_lines(occurrences, min_sites, precision), "boilerplate"
    )
    matched_lines = occurrences.join(boilerplate, "line_hash", "left_semi")
    removals = materialize_to_parquet(
        matched_lines.groupBy("doc_id", "text_hash").agg(
            F.collect_set("place").alias("places")
        ),
        "removals",
    )

    keyed_df = docs.select(
        *_row_key(),
        _text_column().alias("text"),
        F.struct("*").dropFields("text").alias("row")
    )
    joined_df = join_null_safe(
        keyed_df, removals.hint("shuffle_hash"), ["doc_id", "text_hash"]
    )
    split_df = joined_df.withColumn("lines", F.split("text", "\n"))
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "places"
    )
    cleaned_text = F.array_join(
        F.transform(retained_positions, lambda pos: F.get("lines", pos)), "\n"
    )
    return split_df.select(
        "doc_id",
        F.when(F.col("places").isNull(), F.col("text"))
        .otherwise(cleaned_text)
        .alias("text"),
        zero_if_null(F.array_size("lines")).cast("bigint").alias("n_lines"),
        zero_if_null(F.array_size("places")).cast("bigint").alias("n_removed"),
        F.col("text").alias("original"),
        "row",
    )
