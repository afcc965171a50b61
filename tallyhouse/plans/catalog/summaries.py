"""Catalog summary statistics: column profiles, correlations and track distributions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_not_null
from tallyhouse.operators import distributions, profiling, statistics
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.ranking import (
    descending_order,
    top_k_shares_with_other,
    top_k,
    value_counts,
)
from tallyhouse.plans.catalog.tracks import (
    AUDIO_FEATURES,
    RAW_TRACK_SCHEMA,
    RELEASE_DATE_COLUMNS,
)

FEATURE_BINS = 30
TEMPO_BINS = 14
CHART_COLUMNS = (
    "in_main_charts",
    "in_store_charts",
    "in_radio_charts",
    "in_tag_charts",
)


def column_profile(tracks: DataFrame) -> DataFrame:
    """Profile each column: variable type, distinct count, range, mean, standard deviation and null count.

    Release date parts are treated as qualitative.
    """
    return profiling.profile_columns(
        tracks.select(*RAW_TRACK_SCHEMA.names), qualitative=RELEASE_DATE_COLUMNS
    )


def compute_correlations(tracks: DataFrame) -> DataFrame:
    """Compute pairwise correlations between numeric columns, over the ``tracks`` where both are non-null."""
    df = tracks.select(*RAW_TRACK_SCHEMA.names)
    return statistics.compute_correlation_matrix(
        df, profiling.get_numeric_columns(df)
    ).withColumnRenamed("rows", "tracks")


def compute_chart_overlap(tracks: DataFrame) -> DataFrame:
    """Compute the ``share`` of the ``tracks`` in one service's ``chart`` that are ``also_in`` another's.

    Only tracks with non-null values for both charts are counted. ``lift`` is ``share`` divided by the baseline rate
    of the ``also_in`` chart among all counted tracks.
    """
    pattern_counts = tracks.groupBy(
        *[(F.col(name) > 0).alias(name) for name in CHART_COLUMNS]
    ).agg(F.count("*").alias("rows"))
    chart_flags = F.map_from_arrays(F.lit(list(CHART_COLUMNS)), F.array(*CHART_COLUMNS))
    chart_pairs = (
        pattern_counts.select("*", F.explode(chart_flags).alias("chart", "here"))
        .select(
            "rows", "chart", "here", F.explode(chart_flags).alias("also_in", "there")
        )
        .filter((F.col("chart") != F.col("also_in")) & all_not_null(["here", "there"]))
    )

    def count_tracks_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    in_chart = F.col("here")
    in_other_chart = F.col("there")
    share = F.try_divide(
        count_tracks_if(in_chart & in_other_chart), count_tracks_if(in_chart)
    )
    return chart_pairs.groupBy("chart", "also_in").agg(
        count_tracks_if(in_chart).alias("tracks"),
        share.alias("share"),
        F.try_divide(share * F.sum("rows"), count_tracks_if(in_other_chart)).alias(
            "lift"
        ),
    )


def compute_feature_histograms(tracks: DataFrame) -> DataFrame:
    """Compute equal-width histograms of the audio features and tempo."""
    bins_by_feature = {**dict.fromkeys(AUDIO_FEATURES, FEATURE_BINS), "bpm": TEMPO_BINS}
    histograms = distributions.compute_equal_width_histograms(tracks, bins_by_feature)
    return histograms.withColumnsRenamed({"column_name": "feature", "rows": "tracks"})


def estimate_feature_density(tracks: DataFrame) -> DataFrame:
    """Compute kernel density estimates of the audio features, scaled to overlay their histograms."""
    return distributions.compute_density_curves(
        tracks, AUDIO_FEATURES, FEATURE_BINS
    ).withColumnRenamed("column_name", "feature")


def count_by_key_and_mode(tracks: DataFrame, k: int = 30) -> DataFrame:
    """Count tracks per musical key and per mode, overall and among the ``k`` most played."""

    def count_labels(track_set: str, df: DataFrame) -> DataFrame:
        labels = df.unpivot(
            [], ["music_key", "music_mode"], "column_name", "label_text"
        )
        counts = value_counts(labels, "label_text", "tracks", by=["column_name"])
        return counts.select(F.lit(track_set).alias("track_set"), "*")

    top_tracks = tracks.orderBy(*descending_order("streams", "row_id")).limit(k)
    return union_all([count_labels("all", tracks), count_labels(f"top{k}", top_tracks)])


def count_by_release_date_part(tracks: DataFrame, k: int = 14) -> DataFrame:
    """Return the ``k`` most frequent release years, months and days of the month, each counted independently."""
    date_parts = tracks.unpivot(
        [], list(RELEASE_DATE_COLUMNS), "column_name", "released_value"
    )
    counts = value_counts(date_parts, "released_value", "tracks", by=["column_name"])
    return top_k(
        counts, descending_order("tracks", "released_value"), k, by=["column_name"]
    )


def compute_artist_count_share(tracks: DataFrame, k: int = 3) -> DataFrame:
    """Compute the share of tracks for the ``k`` most common artist counts, grouping the rest as ``other``."""
    shares = top_k_shares_with_other(tracks, "artist_count", k)
    return shares.withColumnsRenamed({"label": "artist_group", "rows": "tracks"})


def summarize_by_year(tracks: DataFrame) -> DataFrame:
    """Summarize each release year: track count, mean plays, danceability and energy, and the most played track.

    Ties for the most played track are broken by track name, ascending with nulls last.
    """
    top_track_sort_key = F.struct(
        -F.col("streams"), F.col("track_name").isNull(), "track_name"
    )
    return (
        tracks.filter(F.col("released_year").isNotNull())
        .groupBy("released_year")
        .agg(
            F.count("*").alias("tracks"),
            F.count_if("streams_imputed").alias("imputed"),
            F.avg("streams").alias("mean_plays"),
            F.avg("danceability_pct").alias("mean_danceability"),
            F.avg("energy_pct").alias("mean_energy"),
            F.max("streams").alias("top_plays"),
            F.min(F.when(F.col("streams").isNotNull(), top_track_sort_key))[
                "track_name"
            ].alias("top_track"),
        )
    )
