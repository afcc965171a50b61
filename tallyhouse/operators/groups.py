"""Per-group operations that avoid window functions, which would shuffle an entire group into one task."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse import settings
from tallyhouse.functions.columns import quoted_col
from tallyhouse.operators.joins import Lookup

# A shuffle partition is skewed when its row count exceeds this multiple of the mean.
_SKEW_FACTOR = 1.5


def with_group_aggregates(
    df: DataFrame,
    key: str,
    aggregates: Mapping[str, Column],
    having: Column | None = None,
) -> DataFrame:
    """Add each group's ``aggregates`` to its rows, dropping rows with a null ``key``. ``df`` is read twice.

    ``having`` is an optional condition on the aggregates; only rows in groups that satisfy it are kept.
    """
    groups = df.groupBy(quoted_col(key)).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return Lookup(groups if having is None else groups.filter(having), key).join(
        df, "inner"
    )


def repartition_unskewed_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows repartitioned by ``key`` and rows left unshuffled because their partition would be skewed.

    All rows of a key are in the same DataFrame. Per-key operations need no further shuffle on the first; pre-aggregate
    the second before shuffling it by key. Triggers a Spark job over the ``key`` column that collects one count per
    shuffle partition. If no partition is skewed, the optimizer prunes any plan built on the second DataFrame.
    """
    spark = df.sparkSession
    num_partitions = settings.get_shuffle_partitions(spark)
    partition_id = F.pmod(F.hash(quoted_col(key)), F.lit(num_partitions))
    partition_sizes = dict(df.groupBy(partition_id).count().collect())
    skew_threshold = max(
        _SKEW_FACTOR * sum(partition_sizes.values()) / num_partitions,
        settings.get_max_group_rows(spark),
    )
    is_skewed = partition_id.isin(
        [
            index
            for index, row_count in partition_sizes.items()
            if row_count > skew_threshold
        ]
    )
    # Without an explicit count, AQE would coalesce partitions by compressed size and overload tasks with narrow rows.
    return df.filter(~is_skewed).repartition(
        num_partitions, quoted_col(key)
    ), df.filter(is_skewed)


def last_non_null(value_col: str, order_col: str) -> Column:
    """Return an aggregate expression for the last non-null ``value_col``, ordered by ``order_col``."""
    return F.max_by(
        quoted_col(value_col),
        F.when(quoted_col(value_col).isNotNull(), quoted_col(order_col)),
    )
