"""Repairs that any messy table may need."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import quoted_col


def drop_empty_columns(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """``df`` without the columns that are null in every row, except those to ``keep``. Runs a job."""
    kept = set(keep)
    candidates = [name for name in df.columns if name not in kept]
    if not candidates:
        return df
    filled = df.agg(*[F.count(quoted_col(name)) for name in candidates]).first()
    return df.drop(*[name for name, count in zip(candidates, filled) if count == 0])


def nullify_where(df: DataFrame, condition: Column, names: Iterable[str]) -> DataFrame:
    """Set the columns ``names`` to null in the rows where ``condition`` is true."""
    return df.withColumns(
        {name: F.when(condition, None).otherwise(quoted_col(name)) for name in names}
    )


def fill_with_mean(df: DataFrame, name: str, flag: str) -> DataFrame:
    """Fill the gaps of the integer column ``name`` with its mean, truncated, and mark them in ``flag``.

    The mean is exact even where the sum outgrows a bigint. It is a scalar subquery, so nothing runs until
    the column is read. A column without any value stays null.
    """
    sums = df.agg(
        F.sum(quoted_col(name).cast("decimal(28,0)")).alias("total"),
        F.count(quoted_col(name)).alias("rows"),
    )
    mean = sums.select(F.expr("total div nullif(rows, 0)")).scalar()
    return df.withColumns(
        {flag: quoted_col(name).isNull(), name: F.coalesce(quoted_col(name), mean)}
    )
