"""Tests that sketches and bootstrap intervals meet their error bounds and are independent of partitioning."""

import itertools
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.operators.bootstrap import BootstrapConfig, bootstrap_mean_intervals
from tallyhouse.operators.sketches import rolling_distinct
from tallyhouse.plans.catalog import queries as catalog
from tallyhouse.plans.catalog.sql import CLEAN_TRACKS_SQL
from tallyhouse.plans.loans import queries as loans
from tallyhouse.plans.loans.sql import OVERDUE_SQL
from tests.support import (
    LARGE_DATA_CONF,
    override_conf,
    get_sample_data_folder,
    collect_sorted_rows,
    run_duckdb_sql,
    table,
)


@pytest.fixture(params=["sample", "messy"])
def folder(request, messy_folder):
    return (
        messy_folder if request.param == "messy" else get_sample_data_folder("sf0.01")
    )


def approx_estimate(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def rank_error(values, estimate, target_rank):
    """Return the smallest distance between ``target_rank`` and any rank of ``estimate`` in the sorted ``values``."""
    return min(
        abs(rank - target_rank)
        for rank, value in enumerate(sorted(values), 1)
        if value == estimate
    )


def test_approx_paying_loan_counts_are_within_tolerance(spark, folder):
    payments_sql = (
        "SELECT paid_at::DATE AS day, order_id FROM loan_payments WHERE paid_sum > 0"
    )
    payments_pdf = run_duckdb_sql(folder, payments_sql).drop_null().to_pandas()
    estimates = collect_sorted_rows(loans.loan_paying_loans_approx(spark, folder))
    assert [row[0] for row in estimates] == sorted(set(payments_pdf["day"]))
    for day, payment_count, daily_loan_count, rolling_loan_count in estimates:
        daily_ids = payments_pdf[payments_pdf["day"] == day]["order_id"]
        window_ids = payments_pdf[
            payments_pdf["day"].between(day - timedelta(days=29), day)
        ]["order_id"]
        assert (payment_count, daily_loan_count, rolling_loan_count) == (
            len(daily_ids),
            approx_estimate(daily_ids.nunique()),
            approx_estimate(window_ids.nunique()),
        )


def test_rolling_distinct_ignores_duplicates_and_row_order(spark):
    df = spark.range(0, 90_000, numPartitions=1).withColumn(
        "day", F.expr("date'2022-01-01' + int(id % 3)")
    )
    shuffled_df = (
        df.union(df.where("id % 7 = 0"))
        .repartition(5)
        .sortWithinPartitions(F.xxhash64("id"))
    )
    estimates = collect_sorted_rows(rolling_distinct(df, "day", "id", 2).drop("rows"))
    assert [row[2] for row in estimates] == approx_estimate([30_000, 60_000, 60_000])
    assert (
        collect_sorted_rows(rolling_distinct(shuffled_df, "day", "id", 2).drop("rows"))
        == estimates
    )


def test_approx_shortfall_quantiles_are_within_rank_error_bound(spark, folder):
    groups = (
        run_duckdb_sql(folder, OVERDUE_SQL)
        .to_pandas()
        .groupby("is_closed")["shortfall"]
        .agg(list)
    )
    estimates = collect_sorted_rows(
        loans.loan_shortfall_quantiles_approx(spark, folder)
    )
    assert [row[:2] for row in estimates] == list(
        itertools.product(groups.index, [5, 25, 50, 75, 95])
    )
    for is_closed, pct, size, estimate in estimates:
        assert size == len(groups[is_closed])
        assert (
            rank_error(groups[is_closed], estimate, size * pct / 100)
            <= 0.001 * size + 1
        )


def test_approx_profile_is_within_tolerance(spark, folder):
    raw_table = run_duckdb_sql(folder, "SELECT * EXCLUDE row_id FROM track_catalog")
    profile = collect_sorted_rows(catalog.catalog_profile_approx(spark, folder))
    assert [row[0] for row in profile] == sorted(raw_table.column_names)
    for name, non_null_count, distinct_count, median in profile:
        values = raw_table[name].drop_null().to_pylist()
        assert (non_null_count, distinct_count) == (
            len(values),
            approx_estimate(len(set(values))),
        )
        if values and isinstance(values[0], int):
            assert (
                rank_error(values, median, non_null_count / 2)
                <= 0.01 * non_null_count + 1
            )
        else:
            assert median is None


@given(
    rows=st.integers(1, 300),
    chunk_rows=st.integers(1, 40),
    seed=st.integers(0, 2**63 - 1),
)
def test_chunk_draw_counts_sum_to_group_size(rows, chunk_rows, seed):
    config = BootstrapConfig(resamples=20, chunk_rows=chunk_rows)
    chunks = range(-(-rows // chunk_rows))
    assert (sum(config.draws(chunk, rows, seed) for chunk in chunks) == rows).all()


def assert_matches_bootstrap_interval(values, low, high):
    """Assert that the bounds are near the 2.5th and 97.5th percentiles of the resampled means.

    Resamples are enumerated exhaustively for small inputs and drawn at random otherwise.
    """
    if len(values) <= 6:
        resamples = np.array(list(itertools.product(values, repeat=len(values))))
    else:
        resamples = np.random.default_rng(0).choice(values, (20_000, len(values)))
    bounds = np.quantile(
        resamples.mean(axis=1), [0.005, 0.065, 0.935, 0.995], method="inverted_cdf"
    )
    assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]


@pytest.mark.parametrize("chunk_rows", [2048, 2])
def test_bootstrap_intervals_match_brute_force(spark, chunk_rows):
    skewed_values = (
        (np.random.default_rng(3).lognormal(size=61) * 1000).astype(int).tolist()
    )
    groups = {
        "pair": [1, 9],
        "five": [0, 0, 1, 10, 500],
        "equal": [7] * 9,
        "skewed": skewed_values,
    }
    rows = [
        *[(name, v) for name, values in groups.items() for v in values],
        ("one", 4),
        ("none", None),
        (None, 1),
    ]
    df = table(
        spark,
        "id int, name string, value long",
        [(row_id, *row) for row_id, row in enumerate(rows)],
    )

    config = BootstrapConfig(chunk_rows=chunk_rows)
    intervals = collect_sorted_rows(
        bootstrap_mean_intervals(df, "name", "value", "id", config)
    )
    stats_by_group = {name: stats for name, *stats in intervals}
    assert (stats_by_group.pop("one"), stats_by_group.pop("none")) == (
        [1, 4.0, None, None],
        [1, None, None, None],
    )
    assert stats_by_group.keys() == groups.keys()
    for name, (size, mean, low, high) in stats_by_group.items():
        assert (size, mean) == pytest.approx((len(groups[name]), np.mean(groups[name])))
        assert_matches_bootstrap_interval(groups[name], low, high)

    with override_conf(spark, LARGE_DATA_CONF):
        assert (
            collect_sorted_rows(
                bootstrap_mean_intervals(
                    df.repartition(5), "name", "value", "id", config
                )
            )
            == intervals
        )


def test_mean_intervals_are_computed_for_every_artist_credit(spark, folder):
    streams_by_credit = (
        run_duckdb_sql(folder, CLEAN_TRACKS_SQL)
        .to_pandas()
        .groupby("artists_name")["streams"]
        .agg(list)
    )
    intervals = collect_sorted_rows(
        catalog.catalog_credit_mean_intervals(spark, folder)
    )
    assert [row[:2] for row in intervals] == list(streams_by_credit.map(len).items())
    for credit, track_count, mean, low, high in intervals:
        assert mean == pytest.approx(pd.Series(streams_by_credit[credit]).mean())
        if track_count == 1:
            assert (low, high) == (None, None)
        else:
            assert_matches_bootstrap_interval(streams_by_credit[credit], low, high)
