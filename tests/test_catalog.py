"""Tests for track catalog rules with hand-computed expected results. Titles and artists are synthetic."""

import math

from tallyhouse.plans.catalog import artists, rankings, summaries, titles, tracks
from tests.support import assert_rows_equal, table


def create_title_and_stop_word_dfs(spark, track_names, stop_words=()):
    return table(spark, "track_name string", zip(track_names)), table(
        spark, "word string", zip(stop_words)
    )


def compute_word_counts(spark, track_names, stop_words=()):
    return titles.count_title_words(
        *create_title_and_stop_word_dfs(spark, track_names, stop_words)
    )


def test_duplicate_artist_counts_as_two_credits_but_one_track(spark):
    rows = [
        (1, "x", "A, B", 10),
        (2, "y", "B", 10),
        (3, "z", "B,B", 5),
        (4, "w", None, 99),
    ]
    catalog_df = table(
        spark, "row_id long, track_name string, artists_name string, streams long", rows
    )
    assert_rows_equal(artists.most_credited(catalog_df), [("B", 4, 1), ("A", 1, 2)])
    assert_rows_equal(
        artists.compute_artist_totals(catalog_df),
        [("A", 1, 0, 10, 1, "x"), ("B", 3, 2, 25, 1, "x")],
    )


def test_artist_credit_with_multiple_top_tracks_reports_mean(spark):
    rows = [(1, "x", None, 50), (2, "y", "A", 40), (3, "z", "A", 10), (4, "w", "B", 10)]
    catalog_df = table(
        spark, "row_id long, track_name string, artists_name string, streams long", rows
    )
    assert_rows_equal(
        rankings.top_credits(rankings.top_tracks(catalog_df, ["streams"], k=3)),
        [("streams", "A", 2, 25.0, 2)],
    )


def test_plural_is_merged_only_when_singular_is_counted(spark):
    input_dfs = create_title_and_stop_word_dfs(
        spark,
        ["Night NIGHTS", "Days", "Kiss Kis", "It Its", "Remix REMIX", None],
        ["it"],
    )
    words = ["Days", "Its", "Kis", "Kiss", "Remix"]
    expected = [
        ("Night", 2, 1.0, 1),
        *[(word, 1, 0.5, rank) for rank, word in enumerate(words, 2)],
    ]
    assert_rows_equal(titles.get_top_words(*input_dfs), expected)


def test_bigram_spans_blocked_words_but_not_stop_words_or_title_boundaries(spark):
    counts = compute_word_counts(
        spark, ["Blue Remix Moons", "Red the Moon", "Red", "Moon"], ["the"]
    )
    assert_rows_equal(
        titles.set_phrases(counts, min_score=0).drop("score"), [("Blue Moon", 1)]
    )


def test_collocation_count_is_subtracted_from_word_counts(spark):
    counts = compute_word_counts(spark, ["Blue Moon"] * 10 + ["Sun"] * 20)
    expected_score = 2 * (10 * math.log(40 / 10) + 30 * math.log(40 / 30))
    assert_rows_equal(titles.set_phrases(counts), [("Blue Moon", 10, expected_score)])
    assert_rows_equal(
        titles.get_word_cloud_terms(counts),
        [("Sun", 20, 1.0, 1), ("Blue Moon", 10, 0.5, 2)],
    )


def test_february_29_is_valid_only_in_leap_years(spark):
    schema = (
        "row_id long, artists_name string, artist_count long, "
        + " long, ".join(tracks.RELEASE_DATE_COLUMNS)
        + " long"
    )
    rows = [
        (1, "A", 1, 2020, 2, 29),
        (2, "A, A", 2, 2021, 2, 29),
        (3, None, 1, 2021, 13, None),
    ]
    assert_rows_equal(
        tracks.find_inconsistencies(table(spark, schema, rows)),
        [(2, "impossible_date"), (2, "wrong_artist_count"), (2, "artist_named_twice")],
    )


def test_chart_overlap_excludes_tracks_with_null_in_other_chart(spark):
    schema = ", ".join(f"{name} long" for name in summaries.CHART_COLUMNS)
    overlap_df = summaries.compute_chart_overlap(
        table(spark, schema, [(5, 9), (5, 0), (0, 0), (0, 0), (5, None)])
    )
    assert_rows_equal(
        overlap_df.drop("also_in"),
        [("in_main_charts", 2, 0.5, 2.0), ("in_store_charts", 1, 1.0, 2.0)],
    )
