"""Near-duplicate detection: generate candidates with circulant MinHash, then verify with exact Jaccard similarity.

LSH buckets are never capped or expanded into all pairs:

1. Documents with identical shingle sets are deduplicated into one node.
2. Each member of a bucket is compared with the bucket's most central member, which resolves most buckets.
3. Where a bucket still spans several components, an exact prefix filter finds its members' remaining edges.

Aggregates per bucket, shingle or duplicate group are materialized before they are joined back. Both sides of such a
join are then plain shuffles, so adaptive query execution can split a skewed key across many tasks.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse import settings
from tallyhouse.llm.minhash import (
    PARITY_WORDS,
    CirculantMinHash,
    compute_parity_bitmap,
    build_shingle_sets,
)
from tallyhouse.llm.texts import (
    select_id_and_text,
    map_slices,
    lengths_to_offsets,
    sanitize_text,
)
from tallyhouse.operators.graph import map_to_components
from tallyhouse.operators.joins import Lookup
from tallyhouse.workspace import materialize_to_parquet

# Nodes that share a shingle are compared in tiles of about this many nodes per side.
_TILE_NODES = 1024


def find_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5, miss_rate: float = 1e-7
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and a ``kept`` flag for each ``doc_id``.

    Two documents are connected if their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``threshold``. ``component_id`` is the smallest id in the connected component, and that document is kept. Shingles
    are compared by 64-bit hashes. The false negative rate is about ``miss_rate`` for pairs at the threshold, and far
    lower for more similar pairs.

    A null, empty or blank text has no shingles and no edges. Rows with a null ``doc_id`` are dropped. Rows that share
    a ``doc_id`` count as one document, using their largest shingle set. Empty input gives no rows. Texts are never
    truncated, and other columns are ignored.
    """
    return _assign_components(docs, threshold, width, miss_rate).drop("n_rows")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5, miss_rate: float = 1e-7
) -> DataFrame:
    """Return one row for each document kept by :func:`find_near_duplicates`, preserving all columns.

    If several rows share a ``doc_id``, the one with the longest text is kept.
    """
    components = materialize_to_parquet(
        _assign_components(docs, threshold, width, miss_rate), "groups"
    )
    duplicate_ids = Lookup(
        components.filter(~F.col("kept") | (F.col("n_rows") > 1)).select("doc_id"),
        "doc_id",
    )
    sort_key = F.struct(F.length(sanitize_text()), F.xxhash64(sanitize_text())).alias(
        "length"
    )
    rows = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", sort_key, F.struct("*").alias("row")
    )
    single_row_docs = duplicate_ids.join(rows, "left_anti").select("row.*")
    multi_row_docs = components.filter(F.col("kept") & (F.col("n_rows") > 1))
    if multi_row_docs.isEmpty():
        return single_row_docs
    versions = Lookup(multi_row_docs.select("doc_id"), "doc_id").join(rows, "left_semi")
    return single_row_docs.union(
        versions.groupBy("doc_id")
        .agg(F.max_by("row", "length").alias("row"))
        .select("row.*")
    )


def _assign_components(
    docs: DataFrame, threshold: float, width: int, miss_rate: float
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    texts = select_id_and_text(docs).filter(F.col("doc_id").isNotNull())
    min_jaccard = Fraction(threshold).limit_denominator()
    sketches = materialize_to_parquet(
        _compute_sketches(
            texts, width, CirculantMinHash.for_threshold(threshold, miss_rate)
        ),
        "sketches",
    )
    by_digest = sketches.filter(F.col("n_shingles") > 0).groupBy("digest")
    nodes = materialize_to_parquet(
        by_digest.agg(
            F.min("doc_id").alias("node"), F.any_value("buckets").alias("buckets")
        ),
        "nodes",
    )

    candidates = materialize_to_parquet(_find_candidate_nodes(nodes), "candidates")
    shingle_sets = materialize_to_parquet(
        _recompute_shingle_sets(
            texts, nodes.join(candidates, "node", "left_semi"), width
        ),
        "sets",
    )
    edges = _verify_pairs(
        _pair_with_bucket_centers(candidates), shingle_sets, min_jaccard
    )
    labelled = materialize_to_parquet(
        map_to_components(
            candidates.withColumn("label", F.col("node")), "label", edges
        ),
        "labelled",
    )

    unresolved = materialize_to_parquet(
        shingle_sets.join(_find_unresolved_nodes(labelled), "node"), "unsettled"
    )
    cross_component_edges = _verify_pairs(
        _find_prefix_filter_pairs(unresolved, min_jaccard), unresolved, min_jaccard
    ).select("label_a", "label_b")
    labels = materialize_to_parquet(
        map_to_components(
            labelled.select("node", "label"), "label", cross_component_edges
        ),
        "labels",
    )

    min_node_ids = materialize_to_parquet(
        labels.groupBy("label").agg(F.min("node").alias("smallest")), "smallest"
    )
    node_components = nodes.join(labels.join(min_node_ids, "label"), "node", "left")
    components = materialize_to_parquet(
        node_components.select(
            "digest", F.coalesce("smallest", "node").alias("component_id")
        ),
        "components",
    )
    component_id = F.coalesce("component_id", "doc_id")
    return sketches.join(components, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
        "n_rows",
    )


def _compute_sketches(
    texts: DataFrame, width: int, minhash: CirculantMinHash
) -> DataFrame:
    """Compute ``n_rows``, ``n_shingles``, a 128-bit shingle set ``digest`` and LSH ``buckets`` for each ``doc_id``."""

    def sketch_batch(rows: pa.RecordBatch) -> list:
        shingle_sets = build_shingle_sets(rows["text"], width)
        return [
            rows["doc_id"],
            list(map(len, shingle_sets)),
            _hash_shingle_sets(shingle_sets),
            _to_list_array(minhash.buckets(shingle_sets)),
        ]

    sketches = map_slices(
        texts,
        sketch_batch,
        "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>",
    )
    largest = F.max(F.struct("n_shingles", "digest", "buckets")).alias("largest")
    return (
        sketches.groupBy("doc_id")
        .agg(F.count("*").alias("n_rows"), largest)
        .select("doc_id", "n_rows", "largest.*")
    )


def _recompute_shingle_sets(
    texts: DataFrame, nodes: DataFrame, width: int
) -> DataFrame:
    """Recompute each ``node``'s ``shingles`` and ``parities``, which is cheaper than storing them for all documents."""

    def shingle_batch(rows: pa.RecordBatch) -> list:
        shingle_sets = build_shingle_sets(rows["text"], width)
        matches_digest = np.array(
            [
                actual == expected
                for actual, expected in zip(
                    _hash_shingle_sets(shingle_sets), rows["digest"].to_pylist()
                )
            ]
        )
        return [
            values.filter(matches_digest)
            for values in (
                rows["doc_id"],
                _to_list_array(shingle_sets),
                _to_list_array(list(map(compute_parity_bitmap, shingle_sets))),
            )
        ]

    node_texts = Lookup(nodes.select("node", "digest"), "node").join(
        texts, "inner", on="doc_id"
    )
    return map_slices(
        node_texts.distinct(),
        shingle_batch,
        "node bigint, shingles array<bigint>, parities array<bigint>",
    )


def _hash_shingle_sets(shingle_sets: list[np.ndarray]) -> list[bytes]:
    return [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets]


def _to_list_array(rows: list[np.ndarray] | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(list(map(len, rows))), np.concatenate(rows).view(np.int64)
    )


def _explode_buckets(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("bucket", F.explode("buckets")).drop("buckets")


def _find_candidate_nodes(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` that shares ``buckets`` with others, with those buckets' total size as ``centrality``."""
    members = _explode_buckets(nodes.select("node", "buckets"))
    shared_buckets = materialize_to_parquet(
        members.groupBy("bucket").count().filter(F.col("count") > 1), "buckets"
    )
    agg_exprs = [
        F.sum("count").alias("centrality"),
        F.collect_list("bucket").alias("buckets"),
    ]
    return members.join(shared_buckets, "bucket").groupBy("node").agg(*agg_exprs)


def _pair_with_bucket_centers(candidates: DataFrame) -> DataFrame:
    """Pair each node ``a`` with the most central member ``b`` of each of its buckets."""
    members = _explode_buckets(candidates)
    centers = materialize_to_parquet(
        members.groupBy("bucket").agg(
            F.max_by("node", F.struct("centrality", "node")).alias("b")
        ),
        "hubs",
    )
    return (
        members.join(centers, "bucket")
        .select(F.col("node").alias("a"), "b")
        .filter("a != b")
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Keep the ``pairs`` of nodes ``a`` and ``b`` whose exact Jaccard similarity is at least ``min_jaccard``."""
    for side in "ab":
        pairs = pairs.join(
            shingle_sets.select(
                F.col("node").alias(side), F.col("shingles").alias(f"set_{side}")
            ),
            side,
        )
    overlap = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.filter(
        _meets_jaccard_threshold(overlap, F.size("set_a"), F.size("set_b"), min_jaccard)
    ).drop("set_a", "set_b")


def _meets_jaccard_threshold(
    overlap: Column, size_a: Column, size_b: Column, min_jaccard: Fraction
) -> Column:
    """Check whether sets of these sizes sharing ``overlap`` elements meet the threshold, using integer arithmetic."""
    overlap = overlap.cast("bigint")
    return (
        overlap * min_jaccard.denominator
        >= (size_a - overlap + size_b) * min_jaccard.numerator
    )


def _find_unresolved_nodes(labelled: DataFrame) -> DataFrame:
    """Return the nodes in buckets that may still hold an uncompared pair from different components."""
    members = _explode_buckets(labelled)
    is_unresolved = (F.count("*") > 2) & (F.min("label") != F.max("label"))
    buckets = materialize_to_parquet(
        members.groupBy("bucket")
        .agg(is_unresolved.alias("unsettled"))
        .filter("unsettled"),
        "open",
    )
    return (
        members.join(buckets, "bucket", "left_semi").select("node", "label").distinct()
    )


def _find_prefix_filter_pairs(
    shingle_sets: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return candidate pairs with different labels, including all that meet the threshold (based on Xiao et al. 2008).

    Shingles are ordered by ascending frequency. The overlap of two sets is bounded by the shorter suffix starting at
    their first shared shingle. Sets that share only boilerplate have suffixes that are too short, and are never paired.
    """
    shingles = shingle_sets.select(
        "node",
        "label",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shingle_counts = shingles.groupBy("shingle").agg(
        F.count("*").alias("frequency"),
        (F.min("label") != F.max("label")).alias("crosses"),
    )
    cross_group_shingles = materialize_to_parquet(
        shingle_counts.filter("crosses").drop("crosses"), "shingles"
    )
    suffix_length = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("frequency"), "shingle")
    )
    ranked = (
        shingles.join(cross_group_shingles, "shingle")
        .withColumn("left", suffix_length)
        .drop("frequency")
    )
    prefixes = materialize_to_parquet(
        ranked.filter(
            _meets_jaccard_threshold(
                F.col("left"), F.col("size"), F.col("left"), min_jaccard
            )
        ),
        "prefixes",
    )

    group_stats = prefixes.groupBy("shingle", "label").agg(
        F.count("*").alias("count"), F.min("size").alias("size")
    )
    shingle_stats = group_stats.groupBy("shingle").agg(
        F.max_by("label", "count").alias("main"),
        F.min("size").alias("smallest"),
        F.sum("count").alias("everyone"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    candidates = prefixes.join(
        materialize_to_parquet(shingle_stats.filter(F.col("outsiders") > 0), "mains"),
        "shingle",
    )
    candidates = candidates.filter(
        _meets_jaccard_threshold(
            F.col("left"), F.col("size"), F.col("smallest"), min_jaccard
        )
    )
    return _find_cross_group_pairs(
        materialize_to_parquet(
            candidates.join(shingle_sets.select("node", "parities"), "node"), "hopeful"
        ),
        min_jaccard,
    )


def _find_cross_group_pairs(candidates: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return cross-group pairs that share a ``shingle`` and pass the positional and parity bitmap filters.

    Every pair has a node outside the shingle's largest (``main``) group, so that group is never joined with itself. The
    join is salted to split a frequent shingle's comparisons into a grid of tiles, up to about one per partition.
    """
    max_salts = math.isqrt(settings.get_shuffle_partitions(candidates.sparkSession)) + 1

    def get_salt_count(count_col: str) -> Column:
        return F.least(F.ceil(F.col(count_col) / _TILE_NODES), F.lit(max_salts))

    def salt_join_side(
        rows: DataFrame, side: str, count_col: str, other_count_col: str
    ) -> DataFrame:
        return rows.select(
            "shingle",
            (F.pmod(F.xxhash64("node"), get_salt_count(count_col)) + 1).alias(
                f"strip_of_{count_col}"
            ),
            F.explode(F.sequence(F.lit(1), get_salt_count(other_count_col))).alias(
                f"strip_of_{other_count_col}"
            ),
            F.col("node").alias(side),
            *[
                F.col(name).alias(f"{name}_{side}")
                for name in ("label", "size", "left", "parities")
            ],
        )

    non_main_nodes = salt_join_side(
        candidates.filter("label != main"), "a", "outsiders", "everyone"
    )
    all_nodes = salt_join_side(candidates, "b", "everyone", "outsiders")
    pairs = non_main_nodes.join(
        all_nodes, ["shingle", "strip_of_outsiders", "strip_of_everyone"]
    )
    sizes = F.col("size_a"), F.col("size_b")
    hamming_distance = sum(
        F.bit_count(
            F.get("parities_a", word_idx).bitwiseXOR(F.get("parities_b", word_idx))
        )
        for word_idx in range(PARITY_WORDS)
    )
    return (
        pairs.filter("label_a != label_b")
        .filter(
            _meets_jaccard_threshold(F.least("left_a", "left_b"), *sizes, min_jaccard)
        )
        .filter(
            _meets_jaccard_threshold(
                F.shiftright(sum(sizes) - hamming_distance, 1), *sizes, min_jaccard
            )
        )
        .select("a", "b", "label_a", "label_b")
        .distinct()
    )
