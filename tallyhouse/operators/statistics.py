"""Correlation and least-squares regression from fixed-size moments computed per partition before the shuffle.

Twenty columns yield 210 pairs, far more aggregates than Spark's codegen handles, so the moments are computed with NumPy.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_not_null, columns
from tallyhouse.session import register_for_pickling

register_for_pickling(__name__)

# Features are treated as linearly dependent if their correlation matrix has an eigenvalue below this.
_SINGULARITY_TOLERANCE = 1e-11


class _Moments(NamedTuple):
    """Means and centered sums of squares and cross products for a pair of columns."""

    rows: int
    mean_a: float
    mean_b: float
    squares_a: float
    squares_b: float
    products: float

    @classmethod
    def of(cls, a: np.ndarray, b: np.ndarray) -> Self:
        """Compute the moments of two non-empty, equal-length arrays with no missing values."""
        # Shifting by the first value keeps the sums small, and exactly 0 for a constant column.
        x, y, row_count = a - a[0], b - b[0], len(a)
        mean_x, mean_y = x.mean(), y.mean()
        x -= mean_x
        y -= mean_y
        return cls(row_count, a[0] + mean_x, b[0] + mean_y, x @ x, y @ y, x @ y)

    def merged(self, other: Self) -> Self:
        """Return the combined moments of both sets of rows (Chan, Golub and LeVeque 1979)."""
        other_fraction = other.rows / (self.rows + other.rows)
        delta_a = other.mean_a - self.mean_a
        delta_b = other.mean_b - self.mean_b
        weight = self.rows * other_fraction
        return type(self)(
            self.rows + other.rows,
            self.mean_a + delta_a * other_fraction,
            self.mean_b + delta_b * other_fraction,
            self.squares_a + other.squares_a + delta_a * delta_a * weight,
            self.squares_b + other.squares_b + delta_b * delta_b * weight,
            self.products + other.products + delta_a * delta_b * weight,
        )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pair_moments: dict[tuple[int, int], _Moments] = {}
    for batch in batches:
        arrays = [col.to_numpy(zero_copy_only=False) for col in batch.columns]
        valid_masks = [~np.isnan(array) for array in arrays]
        for a, b in combinations_with_replacement(range(len(arrays)), 2):
            both_valid = valid_masks[a] & valid_masks[b]
            if both_valid.any():
                moments = _Moments.of(arrays[a][both_valid], arrays[b][both_valid])
                pair_moments[a, b] = (
                    pair_moments[a, b].merged(moments)
                    if (a, b) in pair_moments
                    else moments
                )
    if pair_moments:
        yield pa.RecordBatch.from_pylist(
            [
                {"a": a, "b": b, **moments._asdict()}
                for (a, b), moments in pair_moments.items()
            ]
        )


def compute_pairwise_moments(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Compute moments for each column pair ``a <= b`` (indexes into ``col_names``) over pairwise-complete rows.

    The output has ``rows``, ``mean_a``, the centered sums of squares ``squares_a`` and ``squares_b`` (exactly
    0 for a constant column), and the centered sum of cross products ``products``.
    """
    schema = "a long, b long, rows long, " + ", ".join(
        f"{name} double" for name in _Moments._fields[1:]
    )
    numeric_df = df.select(
        *[
            col.cast("double").alias(f"_{index}")
            for index, col in enumerate(columns(col_names))
        ]
    )
    partition_moments = numeric_df.mapInArrow(_compute_partition_moments, schema)

    pair_window = Window.partitionBy("a", "b")
    row_count = F.col("rows")
    deltas = {
        f"gap_{side}": F.col(f"mean_{side}")
        - F.max_by(f"mean_{side}", row_count).over(pair_window)
        for side in "ab"
    }

    def between_partition_scatter(x_col: str, y_col: str) -> Column:
        x, y = F.col(x_col), F.col(y_col)
        return F.sum(row_count * x * y) - F.sum(row_count * x) * F.sum(
            row_count * y
        ) / F.sum(row_count)

    return (
        partition_moments.withColumns(deltas)
        .groupBy("a", "b")
        .agg(
            F.sum(row_count).alias("rows"),
            (F.sum(row_count * F.col("mean_a")) / F.sum(row_count)).alias("mean_a"),
            (F.sum("squares_a") + between_partition_scatter("gap_a", "gap_a")).alias(
                "squares_a"
            ),
            (F.sum("squares_b") + between_partition_scatter("gap_b", "gap_b")).alias(
                "squares_b"
            ),
            (F.sum("products") + between_partition_scatter("gap_a", "gap_b")).alias(
                "products"
            ),
        )
    )


def compute_correlation_matrix(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Compute the Pearson ``correlation`` of each ordered ``(column_a, column_b)`` pair over its pairwise-complete ``rows``.

    The correlation is null if fewer than two rows remain or either column is constant in those rows.
    """
    ratio = F.try_divide("products", F.sqrt(F.col("squares_a") * F.col("squares_b")))
    correlation = F.when(F.abs(ratio) > 1, F.signum(ratio)).otherwise(ratio)
    correlations = compute_pairwise_moments(df, col_names).select(
        "a", "b", "rows", correlation.alias("correlation")
    )

    index_a = F.expr(f"int(id div {len(col_names)})")
    index_b = F.expr(f"int(id % {len(col_names)})")
    all_pairs = df.sparkSession.range(0, len(col_names) ** 2, numPartitions=1).select(
        F.lit(list(col_names))[index_a].alias("column_a"),
        F.lit(list(col_names))[index_b].alias("column_b"),
        F.least(index_a, index_b).alias("a"),
        F.greatest(index_a, index_b).alias("b"),
    )
    return (
        all_pairs.join(correlations, ["a", "b"], "left")
        .drop("a", "b")
        .fillna(0, ["rows"])
    )


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model. Only ``rows`` is set if the fit isn't unique or the target is constant."""

    rows: int
    intercept: float | None = None
    weights: Mapping[str, float] | None = None
    r_squared: float | None = None


def fit_least_squares(
    df: DataFrame, feature_cols: Sequence[str], target_col: str
) -> LinearFit:
    """Regress ``target_col`` on ``feature_cols`` and an intercept by ordinary least squares, skipping rows with nulls.

    The covariances are computed in one pass and are the only data collected to the driver. Unlike MLlib's solver,
    which picks one of many solutions, this reports no fit for linearly dependent features.
    """
    col_names = [*feature_cols, target_col]
    row_count = 0
    means = np.zeros(len(col_names))
    scatter = np.zeros((len(col_names), len(col_names)))
    for pair in compute_pairwise_moments(
        df.filter(all_not_null(col_names)), col_names
    ).collect():
        row_count, means[pair.a] = pair.rows, pair.mean_a
        scatter[pair.a, pair.b] = scatter[pair.b, pair.a] = pair.products

    scales = np.sqrt(np.diag(scatter))
    if row_count <= len(feature_cols) or not scales.all():
        return LinearFit(row_count)
    correlations = scatter / np.outer(scales, scales)
    feature_corr = correlations[:-1, :-1]
    target_corr = correlations[:-1, -1]
    if np.linalg.eigvalsh(feature_corr).min() < _SINGULARITY_TOLERANCE:
        return LinearFit(row_count)

    standardized_weights = np.linalg.solve(feature_corr, target_corr)
    weights = standardized_weights * scales[-1] / scales[:-1]
    return LinearFit(
        row_count,
        intercept=float(means[-1] - weights @ means[:-1]),
        weights=dict(zip(feature_cols, weights.tolist())),
        r_squared=float(standardized_weights @ target_corr),
    )
