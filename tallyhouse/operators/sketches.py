"""Approximate distinct counts from fixed-size HyperLogLog sketches that can be merged across partitions and days."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import quoted_col

# 2**14 registers give a standard error of about 0.8% at 8 KB per sketch.
_LOG_REGISTERS = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values of an integer or string column into a HyperLogLog sketch."""
    return F.hll_sketch_agg(value, _LOG_REGISTERS)


def distinct_estimate(sketch: Column) -> Column:
    """Estimate the number of distinct values in ``sketch``, independent of insertion order.

    An unmerged sketch uses an estimator that depends on its update history. Merging it with itself forces a
    register-only estimate, which is unaffected by order or duplicates.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def rolling_distinct(
    df: DataFrame, date_col: str, value_col: str, window_days: int
) -> DataFrame:
    """Return ``rows`` and the estimates ``distinct_day`` and ``distinct_window`` for each date in ``df``.

    The window covers that date and the preceding ``window_days - 1`` days. The input is read once, and only
    the daily sketches are replicated to later dates.
    """
    daily = df.groupBy(quoted_col(date_col)).agg(
        F.count("*").alias("rows"),
        distinct_sketch(quoted_col(value_col)).alias("sketch"),
    )
    replicated = daily.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
    )
    is_same_day = F.col("age") == 0
    return (
        replicated.groupBy(F.date_add(quoted_col(date_col), "age").alias(date_col))
        .agg(
            F.max(F.when(is_same_day, F.col("rows"))).alias("rows"),
            F.max(F.when(is_same_day, distinct_estimate(F.col("sketch")))).alias(
                "distinct_day"
            ),
            distinct_estimate(F.hll_union_agg("sketch")).alias("distinct_window"),
        )
        .filter(F.col("rows").isNotNull())
    )
