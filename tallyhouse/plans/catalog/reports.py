"""End-to-end catalog job: CSV ingestion, data quality checks, cleaning, profiling, rankings and a yearly summary."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import quality
from tallyhouse.plans.catalog import artists, rankings, summaries, titles
from tallyhouse.plans.catalog.tracks import (
    NUMERIC_STRING_COLUMNS,
    get_accepted_tracks,
    clean,
    get_rejected_lines,
    scan_track_files,
)
from tallyhouse.sources.reports import ReportFolder


def write_exploration_report(
    spark: SparkSession, input_dir: str, output: str, stop_words_path: str | None = None
) -> DataFrame:
    """Analyze the track files in ``input_dir``, write one table per analysis under ``output``, and return ``years``.

    ``stop_words_path`` points to a Parquet table whose ``word`` column lists the words to exclude from the title
    word counts. If omitted, ``titles.STOP_WORDS`` is used.
    """
    stop_words = (
        spark.read.parquet(str(stop_words_path))
        if stop_words_path
        else titles.get_default_stop_words(spark)
    )

    def ingest_tracks() -> dict[str, DataFrame]:
        scan_result = scan_track_files(spark, input_dir)
        return {
            "raw_tracks": get_accepted_tracks(scan_result),
            "rejected": get_rejected_lines(scan_result),
        }

    report = ReportFolder(spark, output, input_dir, stop_words_path)
    raw_tracks = report.group(["raw_tracks", "rejected"], ingest_tracks)["raw_tracks"]
    tracks = report.table("tracks", lambda: clean(raw_tracks))
    report_tables = report.tables(
        {
            "missing_values": lambda: quality.summarize_tables(
                {"raw_tracks": raw_tracks, "tracks": tracks}
            ),
            "repeated_rows": lambda: quality.repeated_rows(raw_tracks, "row_id"),
            "non_numeric_cells": lambda: quality.find_non_numeric_cells(
                raw_tracks, NUMERIC_STRING_COLUMNS, "row_id"
            ),
            "column_profile": lambda: summaries.column_profile(tracks),
            "correlations": lambda: summaries.compute_correlations(tracks),
            "title_words": lambda: titles.get_top_words(tracks, stop_words),
            "feature_histograms": lambda: summaries.compute_feature_histograms(tracks),
            "feature_density": lambda: summaries.estimate_feature_density(tracks),
            "key_mode_counts": lambda: summaries.count_by_key_and_mode(tracks),
            "release_counts": lambda: summaries.count_by_release_date_part(tracks),
            "artist_count_share": lambda: summaries.compute_artist_count_share(tracks),
            "most_credited": lambda: artists.most_credited(tracks),
            "oldest_tracks": lambda: rankings.get_oldest_tracks(tracks),
            "top_credits": lambda: rankings.top_credits(
                report.table("top_tracks", lambda: rankings.top_tracks(tracks))
            ),
            "largest_collaborations": lambda: rankings.get_largest_collaborations(
                tracks
            ),
            "top_track_per_year": lambda: rankings.get_top_track_per_year(tracks),
            "years": lambda: summaries.summarize_by_year(tracks),
        }
    )
    return report_tables["years"]
