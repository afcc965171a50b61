"""Checks to run on a table before trusting it: gaps, keys, repeated rows and unreadable numbers."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import (
    all_not_null,
    quoted_col,
    columns,
    is_distinct_from,
    fingerprint,
    zero_if_null,
)
from tallyhouse.functions.numbers import is_number
from tallyhouse.operators.groups import repartition_unskewed_keys, with_group_aggregates
from tallyhouse.operators.joins import union_all
from tallyhouse.workspace import materialize


def count_missing_values(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per group and other column: its name, number, type, ``rows``, ``filled`` and ``missing``."""
    fields = [
        (number, field)
        for number, field in enumerate(df.schema, 1)
        if field.name not in by
    ]
    counts = df.groupBy(*columns(by)).agg(
        F.count("*").alias("rows"),
        F.array(*[F.count(quoted_col(field.name)) for _, field in fields]).alias(
            "_filled"
        ),
    )
    index = F.col("_index")
    return counts.select(
        *columns(by), "rows", F.posexplode("_filled").alias("_index", "filled")
    ).select(
        *columns(by),
        F.lit([field.name for _, field in fields])[index].alias("column_name"),
        F.lit([number for number, _ in fields])[index].alias("column_no"),
        F.lit([field.dataType.simpleString() for _, field in fields])[index].alias(
            "data_type"
        ),
        "rows",
        "filled",
        (F.col("rows") - F.col("filled")).alias("missing"),
    )


def summarize_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """A first look at several tables: one row per column with the table's shape, its type and its gaps."""
    return union_all(
        count_missing_values(table).select(
            F.lit(name).alias("table_name"),
            "column_name",
            "column_no",
            "data_type",
            F.col("rows").alias("table_rows"),
            F.lit(len(table.columns)).alias("table_columns"),
            "filled",
            "missing",
        )
        for name, table in tables.items()
    )


def key_audit(
    df: DataFrame, key: Sequence[str], parents: DataFrame | None = None
) -> DataFrame:
    """One row that says whether ``key`` identifies the rows of ``df``, with exact counts.

    ``repeated_rows`` are copies of a whole row, with nulls equal to each other. ``parents`` has one row per
    known value of the key's first column; ``orphan_rows`` have some other non-null value there. Runs a job.
    """
    parent, rows = key[0], F.col("rows")
    # Maps can be grouped but not sorted.
    if "map<" in df.schema.simpleString():
        parts = [_count_by_grouping(df, key)]
    else:
        gathered, crowded = repartition_unskewed_keys(df, parent)
        parts = [_count_by_sorting(gathered, key), _count_by_grouping(crowded, key)]
    is_orphan = F.lit(False)
    if parents is not None:
        known = parents.select(quoted_col(parent), F.lit(True).alias("_known"))
        parts = [part.join(known, parent, "left") for part in parts]
        is_orphan = quoted_col(parent).isNotNull() & F.col("_known").isNull()

    table_rows = zero_if_null(F.sum(rows))
    distinct_keys = zero_if_null(F.sum("distinct_keys"))
    return union_all(parts).agg(
        table_rows.alias("table_rows"),
        zero_if_null(F.sum("null_key_rows")).alias("null_key_rows"),
        distinct_keys.alias("distinct_keys"),
        (distinct_keys == table_rows).alias("is_unique"),
        (table_rows - zero_if_null(F.sum("versions"))).alias("repeated_rows"),
        zero_if_null(F.sum(F.when(is_orphan, rows))).alias("orphan_rows"),
    )


def _count_by_sorting(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """What each row adds to the audit. Sorted within their parent, equal keys and equal rows are neighbours."""
    others = [name for name in df.columns if name not in key]
    in_order = Window.partitionBy(quoted_col(key[0])).orderBy(*columns([*key, *others]))

    def is_first_with_its(names: Sequence[str]) -> Column:
        changes = [
            is_distinct_from(F.lag(value).over(in_order), value)
            for value in columns(names)
        ]
        return reduce(operator.or_, changes, F.row_number().over(in_order) == 1)

    return df.select(
        quoted_col(key[0]),
        F.lit(1).alias("rows"),
        is_first_with_its(df.columns).cast("int").alias("versions"),
        (~all_not_null(key)).cast("int").alias("null_key_rows"),
        (all_not_null(key) & is_first_with_its(key)).cast("int").alias("distinct_keys"),
    )


def _count_by_grouping(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """What each parent adds to the audit. It takes three shuffles, which stay even however many rows a parent has."""
    rows = F.col("rows")
    versions = df.groupBy(*columns(df.columns)).agg(F.count("*").alias("_copies"))
    keys = versions.groupBy(*columns(key)).agg(
        F.sum("_copies").alias("rows"), F.count("*").alias("versions")
    )
    return keys.groupBy(quoted_col(key[0])).agg(
        F.sum(rows).alias("rows"),
        F.sum("versions").alias("versions"),
        F.sum(F.when(~all_not_null(key), rows)).alias("null_key_rows"),
        F.count_if(all_not_null(key)).alias("distinct_keys"),
    )


def repeated_rows(df: DataFrame, row_id: str, carried: Sequence[str] = ()) -> DataFrame:
    """The rows that equal one with a smaller ``row_id`` in every other column, nulls included.

    Each comes with ``first_row_id``, the smallest among its equals, their number ``copies``, and ``carried``.
    """
    content = [name for name in df.columns if name != row_id]
    digests = materialize(
        df.select(*columns([row_id, *carried]), fingerprint(content).alias("_digest"))
    )
    equals = {"first_row_id": F.min(quoted_col(row_id)), "copies": F.count("*")}
    return (
        with_group_aggregates(digests, "_digest", equals, having=F.col("copies") > 1)
        .filter(quoted_col(row_id) != F.col("first_row_id"))
        .select(quoted_col(row_id), "first_row_id", "copies", *columns(carried))
    )


def find_non_numeric_cells(
    df: DataFrame, names: Sequence[str], row_id: str
) -> DataFrame:
    """The non-null cells of the text columns ``names`` that are not numbers, one per row."""
    cells = df.unpivot(quoted_col(row_id), columns(names), "column_name", "cell_text")
    return cells.filter(~is_number(F.col("cell_text")))
