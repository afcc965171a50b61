"""Tests for auditing, cleaning and profiling columns whose names need quoting. The invalid values are synthetic."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import cleaning, profiling, quality
from tests.support import assert_rows_equal, collect_row_metrics, table


@pytest.fixture
def sheet(spark):
    rows = [
        (1, "A", 0.5, None),
        (2, None, None, None),
        (3, None, None, None),
        (4, "1,021", 1.5, None),
    ]
    return table(
        spark,
        "`No.` long, `artist(s)_name` string, `energy_%` double, `un``named` string",
        rows,
    )


def test_table_summary_counts_nulls_per_column(sheet):
    summary_df = quality.summarize_tables({"sheet": sheet}).select(
        "column_name", "column_no", "table_rows", "missing"
    )
    assert_rows_equal(
        summary_df,
        [
            ("No.", 1, 4, 0),
            ("artist(s)_name", 2, 4, 2),
            ("energy_%", 3, 4, 2),
            ("un`named", 4, 4, 4),
        ],
    )


def test_all_null_rows_count_as_duplicates(sheet):
    assert_rows_equal(quality.repeated_rows(sheet, "No."), [(3, 2, 2)])


def test_key_with_nulls_is_not_unique(sheet):
    assert_rows_equal(quality.key_audit(sheet, ["No."]), [(4, 0, 4, True, 0, 0)])
    assert_rows_equal(
        quality.key_audit(sheet, ["artist(s)_name", "No."]), [(4, 2, 2, False, 0, 0)]
    )


def test_key_audit_shuffles_each_row_once(spark):
    df = table(
        spark, "loan long, day int, note string", [(i % 1000, i) for i in range(4000)]
    )
    with collect_row_metrics(spark) as metrics:
        assert_rows_equal(
            quality.key_audit(df, ["loan", "day"]), [(4000, 0, 4000, True, 0, 0)]
        )
    assert 4000 <= metrics["shuffled"] < 4100


@pytest.mark.parametrize(
    ("crowd", "expected"),
    [
        ([], (11, 6, 2, False, 4, 3)),
        ([(1, 5, "a")] * 50, (61, 6, 2, False, 54, 3)),
        ([(1, 5, str(i)) for i in range(50)], (61, 6, 2, False, 4, 3)),
        ([(9, 100 + i) for i in range(50)], (61, 6, 52, False, 4, 53)),
        ([(None, 100 + i) for i in range(50)], (61, 56, 2, False, 4, 3)),
    ],
    ids=["even", "copies", "versions_of_a_key", "unknown_parent", "null_parent"],
)
def test_key_audit_counts_nulls_duplicates_and_orphans_regardless_of_skew(
    spark, any_scale, crowd, expected
):
    complete_key_rows = [
        (1, 5, "a"),
        (1, 5, None),
        (1, 5, "a"),
        (1, 5, None),
        (9, 5, "a"),
    ]
    null_key_rows = [
        (None, None),
        (None, None),
        (None, 5),
        (2, None),
        (9, None, "a"),
        (9, None, "a"),
    ]
    df = table(
        spark,
        "loan long, day int, note string",
        [*complete_key_rows, *null_key_rows, *crowd],
    )
    assert_rows_equal(
        quality.key_audit(
            df, ["loan", "day"], table(spark, "loan long", [(1,), (2,), (None,)])
        ),
        [expected],
    )


def test_key_audit_supports_unorderable_map_columns(spark):
    df = spark.range(3).select(
        F.lit(1).alias("loan"), F.create_map(F.lit("a"), F.col("id") % 2).alias("tags")
    )
    assert_rows_equal(quality.key_audit(df, ["loan"]), [(3, 0, 1, False, 1, 0)])


def test_null_cells_are_not_reported_as_non_numeric(sheet):
    non_numeric_df = quality.find_non_numeric_cells(
        sheet, ["artist(s)_name", "un`named"], "No."
    )
    assert_rows_equal(
        non_numeric_df, [(1, "artist(s)_name", "A"), (4, "artist(s)_name", "1,021")]
    )


def test_only_entirely_empty_columns_are_dropped(sheet):
    assert cleaning.drop_empty_columns(sheet).columns == sheet.columns[:3]
    assert (
        cleaning.drop_empty_columns(sheet, keep=["un`named"]).columns == sheet.columns
    )


def test_nullify_where_skips_rows_with_null_condition(sheet):
    nullified_df = cleaning.nullify_where(sheet, F.col("energy_%") > 1, ["No."])
    assert_rows_equal(nullified_df.select("`No.`"), [(1,), (2,), (3,), (None,)])


@pytest.mark.parametrize(
    ("values", "filled"),
    [
        ([1, 2], 1),
        ([-1, -2], -1),
        ([10**18 - 1] * 20 + [10**18 - 2], 10**18 - 2),
        ([], None),
    ],
)
def test_nulls_are_imputed_with_exact_truncated_mean(spark, values, filled):
    df = table(spark, "plays long", [(value,) for value in [*values, None]])
    assert_rows_equal(
        cleaning.fill_with_mean(df, "plays", "imputed"),
        [*[(v, False) for v in values], (filled, True)],
    )


def test_profile_counts_null_as_distinct_value(sheet):
    assert_rows_equal(
        profiling.profile_columns(sheet.drop("No.")),
        [
            ("artist(s)_name", "string", "Qualitative", 3, None, None, None, None, 2),
            ("energy_%", "double", "Quantitative", None, 0.5, 1.5, 1.0, 0.5**0.5, 2),
            ("un`named", "string", "Qualitative", 1, None, None, None, None, 4),
        ],
    )


def test_profile_supports_numeric_only_and_string_only_tables(sheet):
    assert profiling.profile_columns(sheet.select("`No.`")).first()["max_value"] == 4
    assert_rows_equal(
        profiling.profile_columns_approx(sheet.select("artist(s)_name")),
        [("artist(s)_name", 2, 2, None)],
    )
