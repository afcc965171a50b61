"""Time series with one row per day or month. The date range bounds their size, so one task can sort them."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.columns import quoted_col, columns
from tallyhouse.functions.dates import days_since, date_literal


def build_date_spine(
    spark: SparkSession, start_date: date, end_date: date, date_col: str
) -> DataFrame:
    """Return one row per day from ``start_date`` to ``end_date``, inclusive."""
    offsets = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    return offsets.select(
        F.date_add(date_literal(start_date), F.col("id").cast("int")).alias(date_col)
    )


def month_ends(start_date: date, end_date: date) -> list[date]:
    """Return the month-end dates from ``start_date`` to ``end_date``, inclusive."""
    days = (
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    )
    return [day for day in days if (day + timedelta(days=1)).day == 1]


def ordered_window(period_col: str, by: Sequence[str] = ()) -> WindowSpec:
    """Return a window over each ``by`` group, ordered by ``period_col`` ascending."""
    return Window.partitionBy(*columns(by)).orderBy(quoted_col(period_col))


def so_far(period_col: str, by: Sequence[str] = ()) -> WindowSpec:
    """Return a window from the first period of each ``by`` group through the current row."""
    return ordered_window(period_col, by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def diff_from_previous(
    value_col: str, period_col: str, by: Sequence[str] = ()
) -> Column:
    """Return the change in ``value_col`` from the previous row, or null for the first row."""
    return quoted_col(value_col) - F.lag(quoted_col(value_col)).over(
        ordered_window(period_col, by)
    )


def rolling_mean(
    value_col: str, period_col: str, window_size: int = 5, by: Sequence[str] = ()
) -> Column:
    """Return the mean of the last ``window_size`` rows regardless of date gaps, or null if any value is missing."""
    window = ordered_window(period_col, by).rowsBetween(
        1 - window_size, Window.currentRow
    )
    is_complete = F.count(quoted_col(value_col)).over(window) == window_size
    return F.when(
        is_complete,
        F.sum(quoted_col(value_col)).over(window).cast("double") / window_size,
    )


def fit_linear_trend(
    df: DataFrame, date_col: str, value_col: str, end_date: date, by: Sequence[str] = ()
) -> DataFrame:
    """Fit a least-squares trend line per group, returning ``points``, the daily ``slope`` and ``fitted_end``.

    The sums are exact for integers and decimals, so a constant series has a slope of exactly 0. With fewer than
    two distinct dates, ``slope`` and ``fitted_end`` are null.
    """
    x = days_since(quoted_col(date_col), end_date).cast("bigint")
    y = quoted_col(value_col)
    n = F.count("*")
    numerator = n * F.sum(x * y) - F.sum(x) * F.sum(y)
    denominator = n * F.sum(x * x) - F.sum(x) * F.sum(x)
    slope = F.try_divide(numerator.cast("double"), denominator)
    fitted_end = (F.sum(y).cast("double") - slope * F.sum(x)) / n
    return (
        df.filter(x.isNotNull() & y.isNotNull())
        .groupBy(*columns(by))
        .agg(n.alias("points"), slope.alias("slope"), fitted_end.alias("fitted_end"))
    )
