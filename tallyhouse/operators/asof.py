"""Point-in-time event totals, computed without joining every event to every as-of time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_not_null, quoted_col, zero_if_null
from tallyhouse.functions.dates import to_calendar_date
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.sequences import with_running_totals


def aggregate_daily_totals(
    events: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Return the number of ``events`` and their ``total`` for each ``key`` and ``day``.

    Events with a null key or time are ignored. Partial aggregation runs before the shuffle, so even a heavily
    skewed key is reduced to one row per day.
    """
    return (
        events.filter(all_not_null([key, time_col]))
        .withColumn("day", to_calendar_date(quoted_col(time_col)))
        .groupBy(quoted_col(key), "day")
        .agg(
            F.count("*").alias("events"),
            zero_if_null(F.sum(quoted_col(value_col))).alias("total"),
        )
    )


def join_totals_as_of(
    cutoffs: DataFrame,
    daily_totals: DataFrame,
    key: str,
    as_of_col: str,
    split: bool = True,
) -> DataFrame:
    """Add each key's cumulative ``events`` and ``total`` to ``cutoffs``, through the end of the day in ``as_of_col``.

    ``daily_totals`` comes from :func:`aggregate_daily_totals`. ``cutoffs`` must be unique and non-null on
    ``(key, as_of_col)``; ``moment_no`` numbers its rows from 1 within each key. The inputs are unioned into one
    timeline per key, with each day's events at the very start of the day, and summed in one pass. Pass
    ``split=False`` if no key has a very large number of cutoffs.
    """
    midnight_totals = daily_totals.withColumn(
        as_of_col, F.col("day").cast(cutoffs.schema[as_of_col].dataType)
    ).drop("day")
    timeline = union_all([cutoffs.withColumn("_is_moment", F.lit(1)), midnight_totals])
    running_totals = with_running_totals(
        timeline,
        order=[as_of_col, F.col("_is_moment").asc_nulls_first()],
        sums={
            "events": F.col("events"),
            "total": F.col("total"),
            "moment_no": F.col("_is_moment"),
        },
        by=[key],
        split=split,
    )
    return running_totals.filter(F.col("_is_moment").isNotNull()).drop("_is_moment")
