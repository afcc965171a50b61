"""Artist-level analyses. Artists are parsed from a track's comma-separated credit and matched by exact name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import zero_if_null
from tallyhouse.functions.text import split_values
from tallyhouse.operators import bootstrap, graph
from tallyhouse.operators.ranking import (
    max_row_by,
    descending_order,
    top_k,
    value_counts,
)


def _credited_artists() -> Column:
    return split_values(F.col("artists_name"))


def most_credited(tracks: DataFrame, k: int = 25) -> DataFrame:
    """Return the ``k`` most frequently credited artists. A name listed twice in one credit counts twice."""
    credit_counts = value_counts(
        tracks.select(F.explode(_credited_artists()).alias("artist")),
        "artist",
        "credits",
    )
    return top_k(credit_counts, descending_order("credits", "artist"), k)


def compute_artist_totals(tracks: DataFrame) -> DataFrame:
    """Compute track counts, total plays and the most played track per artist.

    A collaboration counts in full for each credited artist.
    """
    tracks_with_artists = tracks.withColumn(
        "artists", F.array_distinct(_credited_artists())
    )
    return (
        tracks_with_artists.withColumns(
            {"is_solo": F.size("artists") == 1, "plays": zero_if_null("streams")}
        )
        .withColumn("artist", F.explode("artists"))
        .groupBy("artist")
        .agg(
            F.count("*").alias("tracks"),
            F.count_if("is_solo").alias("solo_tracks"),
            F.sum("streams").alias("total_plays"),
            max_row_by("plays", "row_id", ["track_name"]).alias("best"),
        )
        .withColumns(
            {
                "best_row_id": F.col("best.row_id"),
                "best_track": F.col("best.track_name"),
            }
        )
        .drop("best")
    )


def compute_credit_mean_intervals(tracks: DataFrame) -> DataFrame:
    """Return each artist's connected component in the collaboration graph and number of direct ``partners``."""
    memberships = graph.explode_memberships(
        tracks.select(_credited_artists().alias("artists")), "artists"
    )
    return graph.find_connected_components(memberships).withColumnRenamed(
        "member", "artist"
    )


def credit_mean_intervals(tracks: DataFrame, seed: int = 0) -> DataFrame:
    """Compute mean plays per unsplit artist credit, with a 95% bootstrap confidence interval for error bars."""
    intervals = bootstrap.bootstrap_mean_intervals(
        tracks,
        "artists_name",
        "streams",
        "row_id",
        bootstrap.BootstrapConfig(seed=seed),
    )
    return intervals.withColumnsRenamed({"size": "tracks", "mean": "mean_plays"})
