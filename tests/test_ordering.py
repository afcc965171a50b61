"""Tests for running totals, rankings, sections and time series against pandas or hand-computed values."""

import random
from datetime import date

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import ranking, sections, sequences, series
from tests.support import assert_rows_equal, override_conf, table


def generate_skewed_rows(seed):
    rng = random.Random(seed)
    rows = [
        (rng.choice(["hot", "hot", None, f"k{n % 9}"]), n, rng.choice([None, -3, 0, 5]))
        for n in range(200)
    ]
    return rng.sample(rows, len(rows))


@pytest.mark.parametrize("by", [[], ["the.key"]])
def test_running_totals_match_pandas(spark, any_scale, by):
    rows = generate_skewed_rows(1)
    pdf = pd.DataFrame(rows, columns=["key", "position", "value"]).sort_values(
        "position"
    )
    values = (
        pdf["value"]
        .fillna(0)
        .astype(int)
        .groupby(pdf["key"].fillna("") if by else [0] * len(pdf))
    )
    df = table(spark, "`the.key` string, position int, value int", rows)
    totals_df = sequences.with_running_totals(
        df, ["position"], {"so_far": F.col("value")}, by, {"all": F.col("value")}
    )
    expected = zip(pdf["position"], values.cumsum(), values.transform("sum"))
    assert_rows_equal(totals_df.select("position", "so_far", "all"), expected)


def test_ties_share_rank_and_nulls_rank_last(spark, any_scale):
    df = table(spark, "value int", [(5,), (None,), (9,), (5,), (None,), (1,)])
    assert_rows_equal(
        sequences.rank_descending(df, "value", "place"),
        [(9, 1), (5, 2), (5, 2), (1, 4), (None, 5), (None, 5)],
    )


def test_forward_fill_crosses_blocks_but_not_sheets(spark, any_scale):
    rows = [
        (1, -9, None),
        (1, 1, "a"),
        (1, 2, None),
        (1, 10**12, None),
        (1, 10**12 + 1, "b"),
        (2, 10**13, None),
    ]
    df = table(spark, "sheet int, position long, heading string", rows)
    filled_df = sections.forward_fill(df, "sheet", "position", "heading")
    assert_rows_equal(
        filled_df.select("position", "heading"),
        zip([row[1] for row in rows], [None, "a", "a", "a", "b", None]),
    )


def test_rolling_mean_uses_row_based_window(spark):
    df = table(
        spark, "day date, value int", [(date(2022, 1, n * 5), n) for n in range(1, 7)]
    )
    means_df = df.select("value", series.rolling_mean("value", "day"))
    assert_rows_equal(
        means_df, [(1, None), (2, None), (3, None), (4, None), (5, 3.0), (6, 4.0)]
    )


def test_constant_series_has_exactly_zero_slope(spark):
    constant = [("level", date(2022, 1, day), "0.10") for day in (1, 2, 8)]
    rising = [("rising", date(2022, 1, day), 2 * day) for day in (1, 2, 8)]
    df = table(
        spark,
        "name string, day date, value decimal(28,2)",
        [*constant, *rising, ("alone", date(2022, 1, 1), 1)],
    )
    trends_df = series.fit_linear_trend(
        df, "day", "value", date(2022, 1, 10), by=["name"]
    )
    assert_rows_equal(
        trends_df,
        [("level", 3, 0.0, 0.1), ("rising", 3, 2.0, 20.0), ("alone", 1, None, None)],
    )
    assert trends_df.where("slope = 0").count() == 1


def test_month_ends_fall_within_date_range():
    assert series.month_ends(date(2024, 1, 31), date(2024, 3, 30)) == [
        date(2024, 1, 31),
        date(2024, 2, 29),
    ]


@pytest.mark.parametrize("group_limit", ["1000", "1"])
def test_top_k_breaks_ties_at_cutoff(spark, group_limit):
    rows = [("a", 1, 5), ("a", 2, None), ("a", 3, 9), ("a", 4, 5), ("b", 5, 1)]
    df = table(spark, "team string, id int, value int", rows)
    with override_conf(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": group_limit}
    ):
        top_df = ranking.top_k(
            df, ranking.descending_order("value", "id"), 2, by=["team"]
        )
        assert_rows_equal(top_df.select("id", "place"), [(3, 1), (1, 2), (5, 1)])


def test_max_row_by_ignores_null_values(spark):
    df = table(
        spark,
        "id long, value int, name string",
        [(1, None, "x"), (3, 7, "z"), (-(2**63), 7, None)],
    )
    max_row_df = df.agg(ranking.max_row_by("value", "id", ["name"]).alias("best"))
    assert_rows_equal(max_row_df.select("best.id", "best.name"), [(-(2**63), None)])


def test_top_k_shares_omit_empty_other_bucket(spark):
    df = table(spark, "value int", [(2,), (2,), (2,), (1,), (None,)])
    assert_rows_equal(
        ranking.top_k_shares_with_other(df, "value", 2),
        [("2", 1, 3, 75.0), ("1", 2, 1, 25.0)],
    )
    assert_rows_equal(
        ranking.top_k_shares_with_other(df, "value", 1),
        [("2", 1, 3, 75.0), ("other", 2, 1, 25.0)],
    )
