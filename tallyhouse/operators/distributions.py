"""Histograms and kernel density estimates. Empty bins are kept so that charts have no gaps.

Only the table of value ranges is broadcast, and it has one row per requested column.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyhouse.functions.columns import quoted_col, columns
from tallyhouse.operators.profiling import unpivot_columns
from tallyhouse.operators.ranking import value_counts
from tallyhouse.workspace import materialize


def compute_fixed_histogram(
    df: DataFrame, value_col: str, edges: range, groups: DataFrame
) -> DataFrame:
    """Count the ``rows`` in each bin between evenly spaced ``edges``, for each row of ``groups``.

    ``value_col`` is an integer or decimal column, and the columns of ``groups`` are grouping columns of ``df``.
    Bins are numbered from 1 and include their lower edge; the last also includes its upper edge. Out-of-range
    values are ignored.
    """
    low = edges[0]
    high = edges[-1]
    num_bins = len(edges) - 1
    bin_index = F.call_function("div", quoted_col(value_col) - low, F.lit(edges.step))
    counts = (
        df.filter(quoted_col(value_col).between(low, high))
        .groupBy(
            *columns(groups.columns),
            F.least(bin_index + 1, F.lit(num_bins)).cast("int").alias("bin_no")
        )
        .agg(F.count("*").alias("rows"))
    )
    bin_high = F.col("bin_no") * edges.step + low
    all_bins = groups.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(1), F.lit(num_bins)))
    ).withColumns({"bin_low": bin_high - edges.step, "bin_high": bin_high})
    return all_bins.join(counts, [*groups.columns, "bin_no"], "left").fillna(
        0, ["rows"]
    )


def compute_equal_width_histograms(
    df: DataFrame, bins_by_col: Mapping[str, int]
) -> DataFrame:
    """Count the ``rows`` in equal-width bins from each column's minimum to its maximum.

    ``bins_by_col`` maps each column to its number of bins. A value on an edge goes to the upper bin, using exact
    arithmetic for integers, and the last bin includes the maximum. A constant column's range is padded by 0.5 on
    each side. An all-null column produces no rows.
    """
    values = unpivot_columns(df, list(bins_by_col)).filter(F.col("value").isNotNull())
    low = F.col("low")
    high = F.col("high")
    num_bins = F.col("bins")
    ranges = materialize(
        values.groupBy("column_name")
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
        .withColumn(
            "bins",
            F.map_from_arrays(
                F.lit(list(bins_by_col)), F.lit(list(bins_by_col.values()))
            )[F.col("column_name")],
        )
    )

    if isinstance(values.schema["value"].dataType, IntegralType):
        bin_index = F.expr(
            "((cast(value as decimal(19)) - low) * bins) div (cast(high as decimal(19)) - low)"
        )
    else:
        bin_index = F.floor((F.col("value") - low) * num_bins / (high - low))
    bin_no = F.least(
        F.when(low == high, F.floor(num_bins / 2)).otherwise(bin_index) + 1, num_bins
    ).cast("int")
    counts = (
        value_counts(values, "value", "rows", by=["column_name"])
        .join(F.broadcast(ranges), "column_name")
        .groupBy("column_name", bin_no.alias("bin_no"))
        .agg(F.sum("rows").alias("rows"))
    )

    def bin_edge(edge_index: Column) -> Column:
        padding = F.when(low == high, 0.5).otherwise(0.0)
        start, end = low - padding, high + padding
        return start + (end - start) * edge_index / num_bins

    all_bins = ranges.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(1), num_bins))
    ).select(
        "column_name",
        "bin_no",
        bin_edge(F.col("bin_no") - 1).alias("bin_low"),
        bin_edge(F.col("bin_no")).alias("bin_high"),
    )
    return all_bins.join(counts, ["column_name", "bin_no"], "left").fillna(0, ["rows"])


def compute_discrete_histogram(
    df: DataFrame, value_col: str, weights: Mapping[str, Column]
) -> DataFrame:
    """Return one row per integer from the minimum to the maximum of ``value_col``, summing each of ``weights``."""
    sums = materialize(
        df.groupBy(quoted_col(value_col)).agg(
            *[F.sum(weight).alias(name) for name, weight in weights.items()]
        )
    )
    low, high = sums.agg(
        F.min(quoted_col(value_col)), F.max(quoted_col(value_col))
    ).first()
    if low is None:
        return sums.limit(0)
    all_bins = df.sparkSession.range(low, high + 1).select(
        F.col("id").cast(df.schema[value_col].dataType).alias(value_col)
    )
    return all_bins.join(sums, value_col, "left").fillna(0)


def compute_density_curves(
    df: DataFrame,
    col_names: Sequence[str],
    num_bins: int,
    num_points: int = 200,
    zero_threshold: float = 1e-9,
) -> DataFrame:
    """Evaluate each column's Gaussian kernel density ``curve`` at ``num_points`` evenly spaced ``x`` across its range.

    The bandwidth follows Scott's rule (Scott 1992), and the curve is scaled to overlay a histogram with
    ``num_bins`` bins. Each distinct value is evaluated once, weighted by its count. A column with fewer than two
    distinct values produces no rows.
    """
    values = unpivot_columns(df, col_names, "double").filter(F.col("value").isNotNull())
    low = F.col("low")
    high = F.col("high")
    bandwidth = F.col("bandwidth")
    column_stats = (
        values.groupBy("column_name")
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            (F.stddev_samp("value") * F.pow(F.count("*"), -1 / 5)).alias("bandwidth"),
        )
        .filter(low < high)
    )
    scaled_distance = (F.col("x") - F.col("value")) / bandwidth
    density = F.exp(-0.5 * scaled_distance * scaled_distance) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    curve = F.sum(F.col("rows") * density * (high - low) / num_bins)
    return (
        value_counts(values, "value", "rows", by=["column_name"])
        .join(F.broadcast(column_stats), "column_name")
        .withColumn("point_no", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1))))
        .withColumn("x", low + F.col("point_no") * (high - low) / (num_points - 1))
        .groupBy("column_name", "point_no", "x")
        .agg(F.when(curve < zero_threshold, 0.0).otherwise(curve).alias("curve"))
    )
