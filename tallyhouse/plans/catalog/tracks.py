"""Track catalog schema, CSV ingestion, and cleaning of numeric columns stored as strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.numbers import parse_count, parse_grouped_count
from tallyhouse.functions.text import split_values
from tallyhouse.operators.cleaning import fill_with_mean
from tallyhouse.sources import delimited
from tallyhouse.sources.archives import restore_files, build_subfolder_path

# Audio feature columns, expressed as percentages.
AUDIO_FEATURES = (
    "danceability_pct",
    "valence_pct",
    "energy_pct",
    "acousticness_pct",
    "instrumentalness_pct",
    "liveness_pct",
    "speechiness_pct",
)
RELEASE_DATE_COLUMNS = ("released_year", "released_month", "released_day")
# Counts read as strings: streams contains malformed values, and the others use thousands separators.
NUMERIC_STRING_COLUMNS = ("streams", "in_radio_playlists", "in_tag_charts")

# Schema of a track CSV file, in column order.
RAW_TRACK_SCHEMA = StructType(
    [
        StructField("track_name", StringType()),
        StructField("artists_name", StringType()),
        StructField("artist_count", LongType()),
        *[StructField(name, LongType()) for name in RELEASE_DATE_COLUMNS],
        StructField("in_main_playlists", LongType()),
        StructField("in_main_charts", LongType()),
        StructField("streams", StringType()),
        StructField("in_store_playlists", LongType()),
        StructField("in_store_charts", LongType()),
        StructField("in_radio_playlists", StringType()),
        StructField("in_radio_charts", LongType()),
        StructField("in_tag_charts", StringType()),
        StructField("bpm", LongType()),
        StructField("music_key", StringType()),
        StructField("music_mode", StringType()),
        *[StructField(name, LongType()) for name in AUDIO_FEATURES],
    ]
)


def restore_track_files(archive: DataFrame, folder: str) -> None:
    """Restore an archive of ``file_id`` and ``file_text`` rows to ``<file_id>.csv`` files in subfolders."""
    path = F.format_string(
        "%s/%d.csv", build_subfolder_path(F.col("file_id"), archive.count()), "file_id"
    )
    restore_files(archive, path, F.col("file_text"), folder)


def scan_track_files(spark: SparkSession, folder: str) -> delimited.ParsedLines:
    """Parse the CSV files under ``folder`` into typed records with their source ``path``.

    Fields map by position, so headers such as ``artist(s)_name`` or ``energy_%`` need no renaming.
    """

    def parse_lines(lines_df: DataFrame) -> DataFrame:
        fields = F.col("fields")
        return (
            lines_df.withColumn("fields", delimited.split_quoted_fields(F.col("line")))
            .withColumn("track", delimited.cast_record(fields, RAW_TRACK_SCHEMA))
            .withColumn(
                "accepted",
                delimited.matches_schema(fields, F.col("track"), RAW_TRACK_SCHEMA),
            )
            .select(*lines_df.columns, "accepted", "track.*")
        )

    return delimited.ParsedLines(
        delimited.scan_lines(spark.read, folder, "*.csv"), parse_lines
    )


def get_rejected_lines(parsed_lines: delimited.ParsedLines) -> DataFrame:
    """Return the lines rejected by :func:`scan_track_files`, with their path, line number and ``reason``."""
    rejected_df = parsed_lines.rejected().withColumn(
        "fields", delimited.split_quoted_fields(F.col("line"))
    )
    return rejected_df.select(
        "path",
        "line_no",
        delimited.get_rejection_reason(F.col("fields"), RAW_TRACK_SCHEMA).alias(
            "reason"
        ),
        "line",
    )


def get_accepted_tracks(parsed_lines: delimited.ParsedLines) -> DataFrame:
    """Return the raw tracks accepted by :func:`scan_track_files`, with ``row_id`` increasing by file and line."""
    return parsed_lines.accepted_in_order("row_id").select(
        "row_id", *RAW_TRACK_SCHEMA.names
    )


def find_inconsistencies(tracks_df: DataFrame) -> DataFrame:
    """Validate release dates and artist fields, returning one row per track and failed check (``problem``)."""
    year, month, day = map(F.col, RELEASE_DATE_COLUMNS)
    days_in_month = F.dayofmonth(
        F.last_day(F.make_date(year.cast("int"), month.cast("int"), F.lit(1)))
    )
    is_valid_date = F.when(
        year.between(1, 9999) & month.between(1, 12), day.between(1, days_in_month)
    ).otherwise(False)
    num_artists = F.array_size("artists")
    num_distinct_artists = F.array_size(F.array_distinct("artists"))
    checks = {
        "impossible_date": all_not_null(RELEASE_DATE_COLUMNS) & ~is_valid_date,
        "wrong_artist_count": F.col("artist_count") != num_distinct_artists,
        "artist_named_twice": num_artists > num_distinct_artists,
    }
    checked_df = tracks_df.withColumn(
        "artists", split_values(F.col("artists_name"))
    ).withColumns(checks)
    return (
        checked_df.unpivot("row_id", list(checks), "problem", "found")
        .filter("found")
        .drop("found")
    )


def clean(raw_df: DataFrame) -> DataFrame:
    """Parse the catalog's three string count columns as numbers.

    Missing or malformed stream counts are imputed with the mean of the valid ones and flagged ``streams_imputed``.
    The other two columns have their thousands separators removed, and are null where parsing still fails.
    """
    streams_col, *comma_formatted_cols = NUMERIC_STRING_COLUMNS
    parsed_counts = {
        streams_col: parse_count(F.col(streams_col)),
        **{name: parse_grouped_count(F.col(name)) for name in comma_formatted_cols},
    }
    return fill_with_mean(
        raw_df.withColumns(parsed_counts), streams_col, "streams_imputed"
    )
