"""Exact and approximate quantiles for groups of any size."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import quoted_col, columns, zero_if_null
from tallyhouse.operators.ranking import value_counts
from tallyhouse.operators.sequences import with_running_totals


def exact_quantiles(
    df: DataFrame, value_col: str, levels: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's non-null count (``rows``), ``mean`` and one interpolated quantile per entry in ``levels``.

    Spark's ``percentile`` holds all of a group's distinct values in one task's memory. This counts and sorts
    them across the cluster instead, then aggregates only the two values around each quantile.
    """
    frequency = F.col("_copies")
    value = quoted_col(value_col)
    cumulative_counts = with_running_totals(
        value_counts(df, value_col, "_copies", by),
        [value_col],
        {"_through": frequency},
        by,
        group_totals={"_rows": frequency},
    )

    def value_at(position: Column) -> Column:
        covers_position = (F.col("_through") - frequency <= position) & (
            position < F.col("_through")
        )
        return F.max(F.when(covers_position, value.cast("double")))

    def interpolate_quantile(level: float) -> Column:
        numerator, denominator = (
            Fraction(level).limit_denominator(10**6).as_integer_ratio()
        )
        scaled_position = (F.col("_rows") - 1) * numerator
        position = F.call_function("div", scaled_position, F.lit(denominator))
        lower = value_at(position)
        upper = value_at(F.least(position + 1, F.col("_rows") - 1))
        return (
            lower
            + (upper - lower) * (F.max(scaled_position) % denominator) / denominator
        )

    return cumulative_counts.groupBy(*columns(by)).agg(
        zero_if_null(F.sum(frequency)).alias("rows"),
        (
            F.sum(value * frequency.cast("decimal(19,0)")).cast("double")
            / F.sum(frequency)
        ).alias("mean"),
        *[interpolate_quantile(level).alias(name) for name, level in levels.items()],
    )


def approximate_quantiles(
    df: DataFrame,
    value_col: str,
    percentiles: Sequence[int],
    by: Sequence[str] = (),
    accuracy: int = 10_000,
) -> DataFrame:
    """Return the non-null count (``rows``) and an ``estimate`` per group and ``pct``, from one mergeable sketch.

    The estimate is one of the group's values, with a relative rank error of at most ``1 / accuracy``.
    """
    estimates = F.approx_percentile(
        quoted_col(value_col), [pct / 100 for pct in percentiles], accuracy
    )
    return (
        df.groupBy(*columns(by))
        .agg(
            F.count(quoted_col(value_col)).alias("rows"),
            F.lit(list(percentiles)).alias("pct"),
            estimates.alias("estimate"),
        )
        .select(*columns(by), "rows", F.inline(F.arrays_zip("pct", "estimate")))
    )
