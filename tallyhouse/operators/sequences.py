"""Running totals, row numbers and ranks over sequences too large for one task.

A plain window processes a whole group, or the whole table if ungrouped, in one task. These operators split the
rows into sorted range partitions (slices), sum each slice independently, and combine only the slice totals.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse import settings
from tallyhouse.functions.columns import quoted_col, columns, zero_if_null
from tallyhouse.operators.joins import Lookup, join_null_safe
from tallyhouse.workspace import materialize

SortOrder = Sequence[Column | str]


def to_sort_columns(order: SortOrder) -> list[Column]:
    """Convert any column names in ``order`` to ``Column`` objects."""
    return [quoted_col(key) if isinstance(key, str) else key for key in order]


def has_large_group(df: DataFrame, by: Sequence[str]) -> bool:
    """Return whether any group exceeds the per-task row limit. Triggers a Spark job."""
    group_sizes = df.groupBy(*columns(by)).agg(F.count("*").alias("_rows"))
    return not group_sizes.filter(
        F.col("_rows") > settings.get_max_group_rows(df.sparkSession)
    ).isEmpty()


def with_running_totals(
    df: DataFrame,
    order: SortOrder,
    sums: Mapping[str, Column],
    by: Sequence[str] = (),
    group_totals: Mapping[str, Column] | None = None,
    split: bool = True,
) -> DataFrame:
    """Add a running total for each entry in ``sums``, from the start of the ``by`` group through the current row.

    ``group_totals`` are summed over the whole group instead. Nulls are ignored, and an empty sum is 0.
    ``order`` must be unique within each group. ``split=False`` saves a sort and a checkpoint, but should
    only be used if every group is known to be small.
    """
    group_totals = group_totals or {}
    if not split:
        return df.withColumns(
            _window_sums(by, order, sums, group_totals, through=Window.currentRow)
        )

    # Range partition boundaries are sampled, so materialize the slices before two branches of the plan use them.
    partitioned = df.repartitionByRange(*columns(by), *to_sort_columns(order))
    sliced = materialize(partitioned.withColumn("_slice", F.spark_partition_id()))
    slice_keys = [*by, "_slice"]
    local_sums = _window_sums(
        slice_keys, order, sums, group_totals, through=Window.currentRow
    )
    if sliced.filter(F.col("_slice") > 0).isEmpty():
        return sliced.coalesce(1).withColumns(local_sums).drop("_slice")

    partial_df = sliced.repartitionById(
        settings.get_shuffle_partitions(df.sparkSession), "_slice"
    ).withColumns(local_sums)
    offset_cols = {
        name: f"_outside_{i}" for i, name in enumerate([*sums, *group_totals])
    }
    offsets = _compute_slice_offsets(
        sliced,
        by,
        {offset_cols[name]: value for name, value in sums.items()},
        {offset_cols[name]: value for name, value in group_totals.items()},
    )
    global_sums = {
        name: (quoted_col(name) + zero_if_null(offset)).cast(
            partial_df.schema[name].dataType
        )
        for name, offset in offset_cols.items()
    }
    joined = join_null_safe(partial_df, F.broadcast(offsets), slice_keys)
    return joined.withColumns(global_sums).drop("_slice", *offset_cols.values())


def _window_sums(
    by: Sequence[str],
    order: SortOrder,
    sums: Mapping[str, Column],
    totals: Mapping[str, Column],
    through: int,
) -> dict[str, Column]:
    window = Window.partitionBy(*columns(by)).orderBy(*to_sort_columns(order))
    running_window = window.rowsBetween(Window.unboundedPreceding, through)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        **{
            name: zero_if_null(F.sum(value).over(running_window))
            for name, value in sums.items()
        },
        **{
            name: zero_if_null(F.sum(value).over(full_window))
            for name, value in totals.items()
        },
    }


def _compute_slice_offsets(
    sliced: DataFrame,
    by: Sequence[str],
    sums: Mapping[str, Column],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Compute the offsets to add to each slice of a group to account for the group's other slices.

    Only a slice's first and last group can span multiple slices, so the result has at most two rows per
    shuffle partition, regardless of data size.
    """
    slice_totals = sliced.groupBy(*columns(by), "_slice").agg(
        *[
            zero_if_null(F.sum(value)).alias(name)
            for name, value in {**sums, **totals}.items()
        ]
    )
    offsets = _window_sums(
        by,
        ["_slice"],
        {name: F.col(name) for name in sums},
        {name: F.col(name) for name in totals},
        through=-1,
    )
    for name in totals:
        offsets[name] -= F.col(name)
    offsets["_pieces"] = F.count("*").over(Window.partitionBy(*columns(by)))
    return (
        slice_totals.withColumns(offsets).filter(F.col("_pieces") > 1).drop("_pieces")
    )


def with_row_number(
    df: DataFrame,
    order: SortOrder,
    output_col: str,
    by: Sequence[str] = (),
    split: bool = True,
) -> DataFrame:
    """Add a 1-based bigint row number within each group. See :func:`with_running_totals` for the arguments."""
    return with_running_totals(df, order, {output_col: F.lit(1)}, by, split=split)


def rank_descending(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add a rank equal to 1 plus the number of rows with a larger ``value_col``. Ties share a rank, and nulls rank last.

    Only distinct values are sorted, so a skewed value adds no sorting cost. ``df`` is read twice.
    """
    # Encode the join key as a string so that nulls get their own key and match in a regular equi-join.
    keyed = df.withColumn(
        "_tie",
        F.coalesce(
            F.concat(F.lit("="), quoted_col(value_col).cast("string")), F.lit("")
        ),
    )
    counts = keyed.groupBy("_tie", quoted_col(value_col)).agg(
        F.count("*").alias("_rows")
    )
    cumulative_counts = with_running_totals(
        counts, [quoted_col(value_col).desc_nulls_last()], {"_through": F.col("_rows")}
    )
    ranks = cumulative_counts.select(
        "_tie", (F.col("_through") - F.col("_rows") + 1).alias(output_col)
    )
    return Lookup(ranks, "_tie").join(keyed).drop("_tie")
