"""Catalog models: popularity regression and audio feature clustering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import parse_count
from tallyhouse.operators.clustering import ClusteringResult, k_means
from tallyhouse.operators.statistics import fit_least_squares
from tallyhouse.plans.catalog.tracks import AUDIO_FEATURES
from tallyhouse.sources.tables import create_literal_df

POPULARITY_INPUTS = (
    *AUDIO_FEATURES,
    "bpm",
    "released_year",
    "artist_count",
    "in_main_playlists",
)


def fit_popularity_model(raw_tracks: DataFrame) -> DataFrame:
    """Fit a linear regression of log plays on audio features, tempo, release year, artist count and playlist count.

    Returns one ``coefficient`` per ``term``. Play and playlist counts are transformed with ``ln(1 + n)``. Expects
    the raw catalog and excludes tracks with missing values, since imputed plays would weaken the fit.
    """
    training_df = raw_tracks.filter(F.col("in_main_playlists") >= 0).withColumns(
        {
            "in_main_playlists": F.log1p("in_main_playlists"),
            "log_plays": F.log1p(parse_count(F.col("streams"))),
        }
    )
    model = fit_least_squares(training_df, POPULARITY_INPUTS, "log_plays")
    coefficients = {
        "intercept": model.intercept,
        **(model.weights or dict.fromkeys(POPULARITY_INPUTS)),
    }
    return create_literal_df(
        raw_tracks.sparkSession,
        [
            (term, coefficient, model.rows, model.r_squared)
            for term, coefficient in coefficients.items()
        ],
        "term string, coefficient double, tracks bigint, r_squared double",
    )


def cluster_by_audio_features(tracks: DataFrame, k: int = 6) -> ClusteringResult:
    """Run k-means on the audio features and assign each track with no missing features to its nearest centroid."""
    return k_means(tracks, AUDIO_FEATURES, "row_id", k, start_by="acousticness_pct")
