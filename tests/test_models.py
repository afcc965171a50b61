"""Tests for numerical solvers and ML models against brute-force results or held-out outcomes."""

from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.clustering import k_means
from tallyhouse.plans.catalog import queries as catalog
from tallyhouse.plans.catalog.models import POPULARITY_INPUTS
from tallyhouse.plans.catalog.tracks import AUDIO_FEATURES
from tallyhouse.plans.loans import queries as loans
from tallyhouse.plans.loans import risk
from tests.samples import write_data_folder
from tests.support import (
    LARGE_DATA_CONF,
    assert_rows_equal,
    override_conf,
    get_sample_data_folder,
    collect_sorted_rows,
    run_duckdb_sql,
    table,
)


def factor_by_bisection(principal, days, cumulative_totals):
    instalments = np.diff([0, *cumulative_totals]).astype(float)
    if min(days) < 1 or min(instalments) < 0 or cumulative_totals[-1] < principal:
        return None
    low, high = 0.0, 50.0
    for _ in range(70):
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if instalments @ np.exp(-mid * np.array(days)) > principal
            else (low, mid)
        )
    return np.exp(low)


@pytest.mark.parametrize("source", ["sample", "messy"])
def test_implied_rates_match_bisection(spark, messy_folder, source):
    folder = messy_folder if source == "messy" else get_sample_data_folder("sf0.001")
    schedules_sql = """
        SELECT order_id, issued_sum, list(day - put_at::DATE ORDER BY day), list(total ORDER BY day)
        FROM (SELECT order_id, plan_at::DATE AS day, max(plan_sum_total) AS total FROM loan_plan GROUP BY ALL)
        JOIN loan_orders USING (order_id)
        WHERE day IS NOT NULL AND total IS NOT NULL AND put_at IS NOT NULL AND issued_sum > 0 GROUP BY ALL
    """
    expected = [
        (row[0], len(row[2]), factor_by_bisection(*row[1:]))
        for row in collect_sorted_rows(run_duckdb_sql(folder, schedules_sql))
    ]
    assert_rows_equal(loans.loan_implied_rate(spark, folder), expected)


def test_implied_rates_match_hand_computed_values(spark, tmp_path):
    schedules = {
        1: ([("2022-06-03", 121), ("2022-06-03 18:00", 5), (None, 999)], 1, 1.1),
        2: ([("2022-06-02", 0), ("2022-06-09", 30), ("2022-06-20", 100)], 3, 1.0),
        3: ([("2022-06-02", 10**12), ("2032-06-02", 10**15)], 2, 1e10),
        4: ([("2022-06-01 23:00", 200)], 1, None),
        5: ([("2022-06-02", 300), ("2022-06-03", 200)], 2, None),
        6: ([("2022-06-02", "99.99")], 1, None),
    }
    folder = write_data_folder(
        tmp_path,
        loan_orders=[
            (order_id, None, "2022-06-01 12:00", None, 100)
            for order_id in [*schedules, 7]
        ],
        loan_plan=[
            (order_id, *row)
            for order_id, (rows, _, _) in schedules.items()
            for row in rows
        ],
    )
    assert_rows_equal(
        loans.loan_implied_rate(spark, folder),
        [(order_id, *case[1:]) for order_id, case in schedules.items()],
    )


@pytest.fixture(scope="module")
def forecast(spark):
    return loans.loan_overdue_risk_model(
        spark, get_sample_data_folder("sf0.01")
    ).toPandas()


def test_risk_model_exceeds_auc_threshold_on_holdout(forecast):
    is_overdue = forecast["is_overdue"]
    ranks = forecast["risk"].rank()
    auc = (ranks[is_overdue].mean() - (is_overdue.sum() + 1) / 2) / (~is_overdue).sum()
    assert forecast["risk"].between(0, 1).all()
    assert auc > 0.8


def test_risk_model_has_no_data_leakage_from_forecast_period(spark, forecast, tmp_path):
    book = loans.read_book(spark, get_sample_data_folder("sf0.01"))
    cutoff = "timestamp_ntz'2022-11-01'"
    pre_cutoff_book = replace(
        book,
        payments=book.payments.where(f"paid_at < {cutoff}").repartition(3),
        orders=book.orders.withColumn(
            "closed_at", F.expr(f"if(closed_at < {cutoff}, closed_at, null)")
        ),
    )
    rescored_pdf = risk.forecast_overdue(
        pre_cutoff_book, date(2022, 11, 1), date(2022, 12, 8), tmp_path / "model"
    ).toPandas()
    joined_pdf = forecast.merge(rescored_pdf, on=["order_id", "plan_at"])
    assert len(joined_pdf) == len(forecast)
    assert (joined_pdf["risk_x"] == joined_pdf["risk_y"]).all()


def test_forecast_covers_exactly_the_instalments_of_active_loans(
    spark, any_scale, messy_folder
):
    expected_sql = """
        SELECT order_id, plan_at, due - (SELECT coalesce(sum(paid_sum), 0) FROM loan_payments p
                                         WHERE p.order_id = i.order_id AND paid_at::DATE <= plan_at::DATE) > 0.01
        FROM (SELECT order_id, plan_at, max(plan_sum_total) AS due FROM loan_plan GROUP BY ALL) i
        JOIN loan_orders USING (order_id)
        WHERE due IS NOT NULL AND put_at < DATE '2022-11-01' AND coalesce(plan_at <= closed_at, true)
          AND plan_at::DATE BETWEEN DATE '2022-11-01' AND DATE '2022-12-08'
    """
    predictions = collect_sorted_rows(
        loans.loan_overdue_risk_model(spark, messy_folder)
    )
    assert [row[:3] for row in predictions] == collect_sorted_rows(
        run_duckdb_sql(messy_folder, expected_sql)
    )
    assert predictions and all(0 <= row[3] <= 1 for row in predictions)


def test_popularity_model_matches_numpy_least_squares(spark):
    folder = get_sample_data_folder("sf0.01")
    tracks_pdf = run_duckdb_sql(
        folder, "SELECT * FROM track_catalog WHERE streams SIMILAR TO ' *[0-9]{1,18} *'"
    ).to_pandas()
    tracks_pdf = tracks_pdf.dropna(subset=POPULARITY_INPUTS).assign(intercept=1.0)
    tracks_pdf["in_main_playlists"] = np.log1p(tracks_pdf["in_main_playlists"])
    terms = ["intercept", *POPULARITY_INPUTS]
    target = np.log1p(tracks_pdf["streams"].astype(int))
    coefficients, (residual_sum_squares,), _, _ = np.linalg.lstsq(
        tracks_pdf[terms], target
    )
    r_squared = 1 - residual_sum_squares / (target.var(ddof=0) * len(tracks_pdf))
    expected = [
        (term, coefficient, len(tracks_pdf), r_squared)
        for term, coefficient in zip(terms, coefficients)
    ]
    assert_rows_equal(catalog.catalog_popularity_model(spark, folder), expected)


def test_popularity_model_returns_null_coefficients_when_a_feature_is_constant(
    spark, messy_folder
):
    terms = catalog.catalog_popularity_model(spark, messy_folder).collect()
    assert len(terms) == 12
    assert all(
        term.tracks > 12 and term.coefficient is None and term.r_squared is None
        for term in terms
    )


@pytest.mark.parametrize("source", ["sample", "messy"])
def test_sound_clusters_converge_and_beat_equal_split_baseline(
    spark, messy_folder, source
):
    folder = messy_folder if source == "messy" else get_sample_data_folder("sf0.01")
    features = list(AUDIO_FEATURES)
    tracks_pdf = run_duckdb_sql(
        folder, "FROM track_catalog ORDER BY acousticness_pct, row_id"
    ).to_pandas()
    points = tracks_pdf.set_index("row_id")[features].dropna()
    assignments = (
        catalog.catalog_sound_clusters(spark, folder).toPandas().set_index("row_id")
    )
    assert sorted(assignments.index) == sorted(points.index)
    assignments = assignments.loc[points.index]

    centroids = points.groupby(assignments["cluster_no"]).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [1, 2, 3, 4, 5, 6]
    assert assignments["distance"].to_numpy() == pytest.approx(
        distances[range(len(points)), assignments["cluster_no"] - 1]
    )
    assert (assignments["distance"] <= distances.min(axis=1) + 1e-9).mean() >= 0.99
    assert (
        pd.concat([points, assignments], axis=1)
        .groupby(features)["cluster_no"]
        .nunique()
        .max()
        == 1
    )
    baseline_inertia = sum(
        ((part - part.mean(axis=0)) ** 2).sum()
        for part in np.array_split(points.to_numpy(), 6)
    )
    assert (assignments["distance"] ** 2).sum() <= baseline_inertia


@pytest.mark.parametrize(
    ("values", "clusters"), [([5] * 40 + [6, 7, 90], 4), ([1, 1, 1, 8, 8], 2), ([3], 1)]
)
def test_k_means_uses_as_many_clusters_as_distinct_points_allow(
    spark, values, clusters
):
    clustering = k_means(
        table(spark, "id int, x long", enumerate(values)), ["x"], "id", 4, start_by="x"
    )
    assignments = collect_sorted_rows(clustering.assignments)
    assert {row[1] for row in assignments} == set(range(1, clusters + 1))
    assert [row[2] for row in assignments] == [0.0] * len(values)
    assert_rows_equal(
        clustering.centres.select("x", "size"),
        [(float(x), values.count(x)) for x in set(values)],
    )


def test_clusters_do_not_depend_on_partitioning(spark):
    df = spark.range(200).select(
        "id", (F.xxhash64("id") % 50).alias("x"), (F.col("id") % 4 * 40).alias("y")
    )
    expected = collect_sorted_rows(
        k_means(df, ["x", "y"], "id", 3, start_by="y").assignments
    )
    with override_conf(spark, LARGE_DATA_CONF):
        assert (
            collect_sorted_rows(
                k_means(
                    df.repartition(7), ["x", "y"], "id", 3, start_by="y"
                ).assignments
            )
            == expected
        )
