"""Track rankings. Ties are always broken by catalog order (lowest ``row_id`` first)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_not_null
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.ranking import max_row_by, descending_order, top_k
from tallyhouse.operators.sequences import with_row_number

POPULARITY_METRICS = ("in_main_playlists", "in_main_charts", "streams")


def _top_k_tracks_by(tracks: DataFrame, metric: str, k: int) -> DataFrame:
    return top_k(
        tracks.filter(F.col(metric).isNotNull()), descending_order(metric, "row_id"), k
    )


def top_tracks(
    tracks: DataFrame, metrics: Sequence[str] = POPULARITY_METRICS, k: int = 10
) -> DataFrame:
    """Return the ``k`` tracks with the highest ``metric_value`` for each ``metric``."""
    return union_all(
        _top_k_tracks_by(tracks, metric, k).select(
            F.lit(metric).alias("metric"),
            "place",
            "row_id",
            "track_name",
            "artists_name",
            F.col(metric).alias("metric_value"),
        )
        for metric in metrics
    )


def top_credits(top_tracks: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`top_tracks` by metric and unsplit artist credit, averaging the values."""
    return (
        top_tracks.filter(F.col("artists_name").isNotNull())
        .groupBy("metric", "artists_name")
        .agg(
            F.count("*").alias("tracks"),
            F.avg("metric_value").alias("mean_value"),
            F.min("place").alias("best_place"),
        )
    )


def get_oldest_tracks(tracks: DataFrame, before_year: int = 1960) -> DataFrame:
    """Return all tracks released before ``before_year``, ranked oldest first in the ``place`` column."""
    output_cols = ["released_year", "artists_name", "track_name"]
    old_tracks = tracks.filter(F.col("released_year") < before_year).select(
        "row_id", *output_cols
    )
    return with_row_number(old_tracks, ["released_year", "row_id"], "place").select(
        "row_id", "place", *output_cols
    )


def get_largest_collaborations(tracks: DataFrame, k: int = 13) -> DataFrame:
    """Return the ``k`` tracks with the highest reported ``artist_count``."""
    return _top_k_tracks_by(tracks, "artist_count", k).select(
        "row_id", "place", "track_name", "artists_name", "artist_count"
    )


def get_top_track_per_year(tracks: DataFrame) -> DataFrame:
    """Return the most played track of each release year."""
    return (
        tracks.filter(all_not_null(["released_year", "streams"]))
        .groupBy("released_year")
        .agg(max_row_by("streams", "row_id", ["track_name"]).alias("best"))
        .select(
            "released_year",
            "best.row_id",
            "best.track_name",
            F.col("best.streams").alias("plays"),
        )
    )
