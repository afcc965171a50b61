"""Value counts, top-k and argmax. Every sort order includes a tiebreaker, so results are deterministic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import quoted_col, columns
from tallyhouse.operators.sequences import SortOrder, with_row_number, to_sort_columns


def value_counts(
    df: DataFrame, value_col: str, count_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows for each non-null value of ``value_col``, as ``count_col``."""
    non_null_df = df.filter(quoted_col(value_col).isNotNull())
    return non_null_df.groupBy(*columns([*by, value_col])).agg(
        F.count("*").alias(count_col)
    )


def descending_order(value_col: str, tiebreak_col: str) -> list[Column]:
    """Return a sort order of ``value_col`` descending, then ``tiebreak_col`` ascending, with nulls last."""
    return [
        quoted_col(value_col).desc_nulls_last(),
        quoted_col(tiebreak_col).asc_nulls_last(),
    ]


def with_rank(df: DataFrame, value_col: str, tiebreak_col: str) -> DataFrame:
    """Add ``place``, each row's 1-based rank by ``value_col`` descending."""
    return with_row_number(df, descending_order(value_col, tiebreak_col), "place")


def top_k(df: DataFrame, order: SortOrder, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank as ``place``.

    Each task keeps only its local top ``k`` per group before the shuffle. With groups, Spark does this for
    ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``; a larger ``k`` uses range-partitioned row numbering.
    """
    sort_cols = to_sort_columns(order)
    if not by:
        df = df.orderBy(*sort_cols).limit(k)
    elif k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = with_row_number(df, order, "place", by).filter(F.col("place") <= k)
        return ranked.withColumn("place", F.col("place").cast("int"))
    rank = F.row_number().over(Window.partitionBy(*columns(by)).orderBy(*sort_cols))
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def max_row_by(value_col: str, id_col: str, carried: Sequence[str] = ()) -> Column:
    """Aggregate to the row with the largest non-null ``value_col``, breaking ties by the smallest integer ``id_col``.

    The result is a struct with ``value_col``, ``id_col`` and the ``carried`` columns. Unlike a window, this
    partially aggregates before the shuffle, so it scales to groups of any size.
    """
    inverted_id = F.bitwise_not(quoted_col(id_col)).alias("_earliest")
    candidate = F.struct(
        quoted_col(value_col), inverted_id, *columns([id_col, *carried])
    )
    return F.max(F.when(quoted_col(value_col).isNotNull(), candidate))


def top_k_shares_with_other(
    df: DataFrame, value_col: str, k: int, other_label: str = "other"
) -> DataFrame:
    """Return the shares of the ``k`` most frequent values, plus one row for any remaining values.

    The output columns are ``label``, ``place``, ``rows`` and ``share_pct``. Nulls are not counted.
    """
    counts = value_counts(df, value_col, "rows")
    top_values = top_k(counts, descending_order("rows", value_col), k)
    labelled = top_values.select(
        quoted_col(value_col).cast("string").alias("label"), "place", "rows"
    )
    total_df = counts.agg(
        F.lit(other_label).alias("label"),
        F.lit(k + 1).alias("place"),
        F.sum("rows").alias("rows"),
    )

    global_window = Window.partitionBy()
    is_top_k = F.col("place") <= k
    total_count = F.max("rows").over(global_window)
    other_count = total_count - F.sum(
        F.when(is_top_k, F.col("rows")).otherwise(0)
    ).over(global_window)
    row_count = F.when(is_top_k, F.col("rows")).otherwise(other_count)
    return (
        labelled.unionByName(total_df)
        .withColumns({"rows": row_count, "share_pct": row_count * 100.0 / total_count})
        .filter(F.col("rows") > 0)
    )
