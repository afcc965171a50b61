"""Tests for quantiles, correlations, regression fits and histograms against NumPy and pandas."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import distributions, quantiles, statistics
from tests.support import assert_rows_equal, table


def test_exact_quantiles_match_numpy(spark, any_scale):
    skewed_values = [3] * 80 + np.random.default_rng(1).integers(99, size=77).tolist()
    groups = {"few": [1, 2, 4, 10], "one": [7], None: skewed_values}
    probabilities = {"low": 0.0, "p05": 0.05, "median": 0.5, "p95": 0.95, "high": 1.0}
    df = table(
        spark,
        "name string, value int",
        [(name, v) for name, values in groups.items() for v in [*values, None]],
    )
    assert_rows_equal(
        quantiles.exact_quantiles(df, "value", probabilities, by=["name"]),
        [
            (name, len(v), np.mean(v), *np.quantile(v, list(probabilities.values())))
            for name, v in groups.items()
        ],
    )


def test_correlations_use_pairwise_complete_rows(spark, any_scale):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(
        rng.normal(size=(60, 3)) @ rng.normal(size=(3, 3)), columns=["a", "b.", "c"]
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2).assign(constant=0.1, empty=np.nan)
    pdf["constant_beside_a"] = np.where(pdf["a"].isna(), rng.random(60), 5.0)
    df = spark.createDataFrame(
        pdf.astype(object).where(pdf.notna(), None), _build_double_schema(pdf.columns)
    )

    def compute_expected_row(a, b):
        pairs = pd.DataFrame({"a": pdf[a], "b": pdf[b]}).dropna()
        return (
            a,
            b,
            len(pairs),
            pairs["a"].corr(pairs["b"]) if pairs.nunique().min() > 1 else None,
        )

    matrix_df = statistics.compute_correlation_matrix(df, df.columns)
    assert_rows_equal(matrix_df, [compute_expected_row(a, b) for a in pdf for b in pdf])


def _build_double_schema(column_names):
    return ", ".join(f"`{name}` double" for name in column_names)


def test_correlation_is_numerically_stable_with_large_offset(spark):
    rows = [(0, None), (10**12 + 1, 1), (10**12 + 2, 3), (10**12 + 3, 2)]
    matrix_df = statistics.compute_correlation_matrix(
        table(spark, "a long, b long", rows), ["a", "b"]
    )
    assert_rows_equal(matrix_df.where("column_a < column_b"), [("a", "b", 3, 0.5)])


def test_least_squares_recovers_exact_linear_relationship(spark):
    rows = [(a, b, 3 + 2 * a - b) for a in range(2000, 2005) for b in range(3)] + [
        (None, 1, 99)
    ]
    fit = statistics.fit_least_squares(
        table(spark, "a int, b int, y int", rows), ["a", "b"], "y"
    )
    assert (fit.rows, fit.intercept, fit.r_squared) == pytest.approx((15, 3, 1))
    assert fit.weights == pytest.approx({"a": 2, "b": -1})


@pytest.mark.parametrize(
    ("b", "y"), [("2 * id + 1", "id * id"), ("5", "id * id"), ("id * id", "5")]
)
def test_collinear_features_or_constant_target_return_empty_fit(spark, b, y):
    df = spark.range(20).withColumns({"b": F.expr(b), "y": F.expr(y)})
    assert statistics.fit_least_squares(df, ["id", "b"], "y") == statistics.LinearFit(
        rows=20
    )


def test_fixed_bins_include_lower_edge_and_last_bin_includes_upper_edge(spark):
    values = ["249.99", 250, "499.99", 500, 9750, "9750.01"]
    df = table(spark, "side int, value decimal(28,2)", [(1, value) for value in values])
    histogram_df = distributions.compute_fixed_histogram(
        df, "value", range(250, 10_000, 250), table(spark, "side int", [(1,), (2,)])
    )
    assert histogram_df.count() == 76
    assert_rows_equal(
        histogram_df.where("rows > 0"),
        [(1, 1, 250, 500, 2), (1, 2, 500, 750, 1), (1, 38, 9500, 9750, 1)],
    )


@pytest.mark.parametrize("kind", ["long", "double"])
def test_equal_width_histograms_match_numpy(spark, kind):
    values_by_column = {"spread": [0, 1, 2, 2, 5, 8], "constant": [3] * 6}
    df = table(
        spark,
        f"spread {kind}, constant {kind}, empty {kind}",
        [*zip(*values_by_column.values()), ()],
    )
    expected = []
    for name, values in values_by_column.items():
        counts, edges = np.histogram(values, 4)
        expected += [
            (name, n + 1, edges[n], edges[n + 1], count)
            for n, count in enumerate(counts)
        ]
    assert_rows_equal(
        distributions.compute_equal_width_histograms(df, dict.fromkeys(df.columns, 4)),
        expected,
    )


def test_discrete_histogram_includes_empty_bins(spark):
    histogram_df = distributions.compute_discrete_histogram(
        table(spark, "n int", [(2,), (5,), (5,)]), "n", {"rows": F.lit(1)}
    )
    assert_rows_equal(histogram_df, [(2, 1), (3, 0), (4, 0), (5, 2)])
