"""Deterministic k-means (Lloyd 1982) over integer features, independent of partitioning.

MLlib's k-means initializes from a partition-dependent sample and sums floats in arrival order.
This implementation initializes from quantile buckets and sums only integers, so the clusters are reproducible.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import (
    all_not_null,
    quoted_col,
    columns,
    quote_identifier,
)
from tallyhouse.operators.sequences import with_running_totals
from tallyhouse.sources.tables import create_literal_df
from tallyhouse.workspace import materialize_to_parquet

Point = tuple[float, ...]


@dataclass(frozen=True)
class ClusteringResult:
    """K-means output: per-row ``assignments`` (id, ``cluster_no``, ``distance``) and the centroids in ``centres``."""

    assignments: DataFrame
    centres: DataFrame


@dataclass(frozen=True)
class _ClusterState:
    """A cluster assignment expression, the non-empty clusters' means and sizes, and the number of reassigned rows."""

    rule: Column
    means: list[Point]
    sizes: list[int]
    moved: int


def k_means(
    df: DataFrame,
    features: Sequence[str],
    id_col: str,
    k: int,
    start_by: str,
    tolerance: float = 0.01,
) -> ClusteringResult:
    """Group the rows with no null ``features`` into ``k`` clusters, or fewer if there are too few distinct points.

    Initializes from ``k`` equal-sized buckets ordered by the feature ``start_by``, and never does worse than those.
    Converges when the fraction of rows closer to another centroid than to their own is at most ``tolerance``.
    """
    complete_rows = df.filter(all_not_null(features)).select(
        *columns([id_col, *features])
    )
    numbered = with_running_totals(
        complete_rows,
        [start_by, id_col],
        {"_number": F.lit(1)},
        group_totals={"_rows": F.lit(1)},
    )
    points = materialize_to_parquet(
        numbered.select(*columns(complete_rows.columns), _ntile(k).alias("_start")),
        "points",
    )

    prev_centroids, state = None, _compute_cluster_state(
        points, features, F.col("_start"), F.col("_start")
    )
    while state.means:
        centroids = _fill_missing_centroids(points, features, state.means, k)
        next_state = _compute_cluster_state(
            points, features, _nearest_centroid(features, centroids), state.rule
        )
        no_empty_clusters = (
            prev_centroids is not None
            and len(prev_centroids) == len(centroids)
            and centroids == state.means
        )
        if no_empty_clusters and next_state.moved <= tolerance * sum(state.sizes):
            break
        prev_centroids, state = centroids, next_state

    distance = F.sqrt(
        F.element_at(_squared_distances(features, state.means), F.col("cluster_no"))
    )
    assigned = points.withColumn("cluster_no", state.rule)
    return ClusteringResult(
        assignments=assigned.select(
            quoted_col(id_col), "cluster_no", distance.alias("distance")
        ),
        centres=create_literal_df(
            df.sparkSession,
            [
                (cluster_no, size, *mean)
                for cluster_no, (size, mean) in enumerate(
                    zip(state.sizes, state.means), 1
                )
            ],
            ", ".join(
                [
                    "cluster_no int",
                    "size bigint",
                    *[f"{quote_identifier(name)} double" for name in features],
                ]
            ),
        ),
    )


def _ntile(k: int) -> Column:
    """Compute SQL's ``ntile`` from row ``_number`` and total ``_rows``. The first buckets take the remainder."""
    bucket_size = f"(_rows div {k})"
    remainder = f"(_rows % {k})"
    return F.expr(
        f"int(greatest((_number - 1) div ({bucket_size} + 1), (_number - 1 - {remainder}) div nullif({bucket_size}, 0)) + 1)"
    )


def _squared_distances(features: Sequence[str], centroids: Sequence[Point]) -> Column:
    def squared_distance_sql(centroid: Point) -> str:
        diffs = [
            f"({quote_identifier(name)} - ({value!r}D))"
            for name, value in zip(features, centroid)
        ]
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return F.expr(
        f"cast(array({', '.join(map(squared_distance_sql, centroids))}) as array<double>)"
    )


def _nearest_centroid(features: Sequence[str], centroids: Sequence[Point]) -> Column:
    """Return the 1-based index of the nearest centroid. Ties go to the lowest index."""
    distances = _squared_distances(features, centroids)
    return F.array_position(distances, F.array_min(distances)).cast("int")


def _compute_cluster_state(
    points: DataFrame,
    features: Sequence[str],
    assignment: Column,
    prev_assignment: Column,
) -> _ClusterState:
    clusters = sorted(
        points.withColumns({"_cluster": assignment, "_earlier": prev_assignment})
        .groupBy("_cluster")
        .agg(
            F.count("*").alias("size"),
            F.count_if(F.col("_cluster") != F.col("_earlier")).alias("moved"),
            F.array(*[F.sum(feature) for feature in columns(features)]).alias("sums"),
        )
        .collect()
    )
    return _ClusterState(
        assignment,
        means=[
            tuple(total / cluster.size for total in cluster.sums)
            for cluster in clusters
        ],
        sizes=[cluster.size for cluster in clusters],
        moved=sum(cluster.moved for cluster in clusters),
    )


def _fill_missing_centroids(
    points: DataFrame, features: Sequence[str], means: Sequence[Point], k: int
) -> list[Point]:
    """Return up to ``k`` distinct centroids: deduplicate ``means``, then repeatedly add the farthest point."""
    centroids = list(dict.fromkeys(means))
    while len(centroids) < k:
        squared_distance = F.array_min(_squared_distances(features, centroids))
        squared_distance, *farthest_point = points.agg(
            F.max(F.struct(squared_distance, *columns(features)))
        ).first()[0]
        if squared_distance == 0:
            break
        centroids.append(tuple(map(float, farthest_point)))
    return centroids
