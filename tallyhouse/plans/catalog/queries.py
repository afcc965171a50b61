"""Catalog queries over a data directory containing ``track_catalog``, ``track_files`` and ``title_stopwords``.

Queries that write tables store them under ``output``, which defaults to a new directory on shared storage.
Rerunning with the same ``output`` resumes any unfinished work and returns the same result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import profiling, quality
from tallyhouse.operators.words import WordCounts
from tallyhouse.plans.catalog import (
    artists,
    models,
    rankings,
    reports,
    summaries,
    titles,
    tracks,
)
from tallyhouse.sources.archives import ensure_restored
from tallyhouse.sources.folders import publish_table
from tallyhouse.sources.reports import save_report_table
from tallyhouse.sources.tables import read_table, get_table_path
from tallyhouse.workspace import new_scratch_folder


def _read_raw_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "track_catalog")


def _read_cleaned_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.clean(_read_raw_tracks(spark, data_dir))


def _count_title_words(spark: SparkSession, data_dir: str) -> WordCounts:
    return titles.count_title_words(
        _read_raw_tracks(spark, data_dir),
        read_table(spark, data_dir, "title_stopwords"),
    )


def _restore_track_files(spark: SparkSession, data_dir: str, output: str) -> str:
    return ensure_restored(
        spark, data_dir, "track_files", output, tracks.restore_track_files
    )


def catalog_exploration_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the end-to-end job from track CSV files to data quality checks, rankings and a summary per release year."""
    output = output or new_scratch_folder(spark, "catalog-report")
    stop_words_path = get_table_path(data_dir, "title_stopwords")
    return reports.write_exploration_report(
        spark, _restore_track_files(spark, data_dir, output), output, stop_words_path
    )


def catalog_csv_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the track CSV files into typed rows and quarantine malformed lines."""
    output = output or new_scratch_folder(spark, "track-scan")
    scan_result = tracks.scan_track_files(
        spark, _restore_track_files(spark, data_dir, output)
    )
    publish_table(tracks.get_rejected_lines(scan_result), f"{output}/rejected")
    file_id = F.regexp_extract("path", r"(-?\d+)\.csv\z", 1).cast("bigint")
    return scan_result.accepted.select(
        file_id.alias("file_id"), *tracks.RAW_TRACK_SCHEMA.names
    )


def catalog_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracks that duplicate an earlier catalog row."""
    return quality.repeated_rows(_read_raw_tracks(spark, data_dir), "row_id")


def catalog_non_numeric_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells that cannot be parsed as numbers in the three numeric columns stored as strings."""
    return quality.find_non_numeric_cells(
        _read_raw_tracks(spark, data_dir), tracks.NUMERIC_STRING_COLUMNS, "row_id"
    )


def catalog_inconsistent_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracks with an invalid release date, a mismatched artist count or a duplicate artist name."""
    return tracks.find_inconsistencies(_read_raw_tracks(spark, data_dir))


def catalog_clean(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the catalog with string counts parsed and corrupt play counts imputed with the mean."""
    return save_report_table(
        _read_cleaned_tracks(spark, data_dir), "tracks", output, data_dir
    )


def catalog_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each cleaned column: variable type, distinct count, range, mean, standard deviation and null count."""
    return summaries.column_profile(_read_cleaned_tracks(spark, data_dir))


def catalog_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw catalog using sketches for fast approximate distinct counts and medians."""
    return profiling.profile_columns_approx(
        _read_raw_tracks(spark, data_dir).drop("row_id")
    )


def catalog_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the numeric columns of the cleaned catalog."""
    return summaries.compute_correlations(_read_cleaned_tracks(spark, data_dir))


def catalog_chart_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often a track that charts on one service also charts on each of the others."""
    return summaries.compute_chart_overlap(_read_cleaned_tracks(spark, data_dir))


def catalog_feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the seven audio features and tempo."""
    return summaries.compute_feature_histograms(_read_raw_tracks(spark, data_dir))


def catalog_feature_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of the seven audio features, scaled to their histograms."""
    return summaries.estimate_feature_density(_read_raw_tracks(spark, data_dir))


def catalog_key_mode_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tracks per musical key and per mode, overall and among the 30 most played."""
    return summaries.count_by_key_and_mode(_read_cleaned_tracks(spark, data_dir))


def catalog_release_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 14 most frequent release years, months and days."""
    return summaries.count_by_release_date_part(_read_raw_tracks(spark, data_dir))


def catalog_artist_count_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of tracks for the three most common artist counts, grouping the rest as ``other``."""
    return summaries.compute_artist_count_share(_read_raw_tracks(spark, data_dir))


def catalog_yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean plays, danceability and energy per release year."""
    yearly_summary = summaries.summarize_by_year(_read_cleaned_tracks(spark, data_dir))
    return yearly_summary.select(
        "released_year", "tracks", "mean_plays", "mean_danceability", "mean_energy"
    )


def catalog_artist_track_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most frequently credited artists."""
    return artists.most_credited(_read_raw_tracks(spark, data_dir))


def catalog_artist_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute track counts, total plays and the most played track per artist."""
    return artists.compute_artist_totals(_read_cleaned_tracks(spark, data_dir))


def catalog_collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of artists linked by shared tracks."""
    return artists.compute_credit_mean_intervals(_read_raw_tracks(spark, data_dir))


def catalog_credit_mean_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean plays per artist credit with a 95% bootstrap confidence interval."""
    return artists.credit_mean_intervals(_read_cleaned_tracks(spark, data_dir))


def catalog_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artist credits of the top ten tracks for each metric: playlists, charts and plays."""
    return rankings.top_credits(
        rankings.top_tracks(_read_cleaned_tracks(spark, data_dir))
    )


def catalog_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tracks for each metric: playlists, charts and plays."""
    return rankings.top_tracks(_read_cleaned_tracks(spark, data_dir)).drop(
        "artists_name"
    )


def catalog_oldest_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracks released before 1960, ranked oldest first."""
    return rankings.get_oldest_tracks(_read_raw_tracks(spark, data_dir))


def catalog_largest_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 13 tracks with the most artists."""
    return rankings.get_largest_collaborations(_read_raw_tracks(spark, data_dir))


def catalog_top_track_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most played track of each release year."""
    return rankings.get_top_track_per_year(_read_cleaned_tracks(spark, data_dir))


def catalog_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 most frequent title words, with plurals merged into their singular."""
    return titles.get_top_words(
        _read_raw_tracks(spark, data_dir),
        read_table(spark, data_dir, "title_stopwords"),
    )


def catalog_title_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find title bigrams that occur much more or much less often than expected by chance."""
    return titles.set_phrases(_count_title_words(spark, data_dir))


def catalog_word_cloud_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200 words and collocations for the title word cloud."""
    return titles.get_word_cloud_terms(_count_title_words(spark, data_dir))


def catalog_popularity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of log plays on audio features, tempo, release year, artist count and playlist count."""
    return models.fit_popularity_model(_read_raw_tracks(spark, data_dir))


def catalog_sound_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign tracks to six audio feature clusters, and write the cluster centroids and sizes."""
    clustering = models.cluster_by_audio_features(_read_raw_tracks(spark, data_dir))
    save_report_table(clustering.centres, "centres", output, data_dir)
    return clustering.assignments
