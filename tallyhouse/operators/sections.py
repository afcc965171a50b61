"""Sheets, in which a row's position carries meaning: a heading governs the rows below it.

Positions are whole numbers that rise down a sheet without repeating. Cutting them into blocks of a fixed length
bounds the rows of every window and join key, so one huge sheet spreads over the cluster in a single shuffle. What
carries over between blocks is worked out on one summary row per block, in slices if a sheet may have very many.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse import settings
from tallyhouse.functions.columns import quoted_col, columns, quote_identifier
from tallyhouse.operators.groups import last_non_null
from tallyhouse.operators.joins import Lookup
from tallyhouse.operators.sequences import has_large_group, with_running_totals
from tallyhouse.workspace import materialize

# A row is compared with every range of its block, so blocks that are joined are kept short.
_JOINED_BLOCK = 2048


def _with_block_id(df: DataFrame, position: str) -> DataFrame:
    return df.withColumn(
        "_block",
        F.expr(
            f"{quote_identifier(position)} div {settings.get_max_group_rows(df.sparkSession)}"
        ),
    )


def _spans_many_blocks(rows: DataFrame) -> bool:
    """Whether one sheet could have more blocks than a task should take. Runs a job that reads only positions."""
    first, last = rows.agg(F.min("_block"), F.max("_block")).first()
    return first is not None and last - first >= settings.get_max_group_rows(
        rows.sparkSession
    )


def forward_fill(df: DataFrame, sheet: str, position: str, name: str) -> DataFrame:
    """Fill each null in the column ``name`` with the nearest value above it in its sheet, if there is one.

    The values cut each block into ranges, and the rows are hash-joined to those. Rows are never sorted, and a filter on
    ``name`` reaches the ranges before the join.
    """
    length = min(_JOINED_BLOCK, settings.get_max_group_rows(df.sparkSession))
    rows = df.withColumn("_block", F.expr(f"{quote_identifier(position)} div {length}"))
    mark = F.when(
        quoted_col(name).isNotNull(),
        F.struct(quoted_col(position).alias("_from"), quoted_col(name).alias("_value")),
    )
    summaries = [
        F.sort_array(F.collect_list(mark)).alias("_marks"),
        last_non_null(name, position).alias("_last"),
    ]
    blocks = materialize(rows.groupBy(quoted_col(sheet), "_block").agg(*summaries))
    inherited = (
        _forward_fill_blocks_by_lookup(blocks, sheet)
        if has_large_group(blocks, [sheet])
        else _forward_fill_blocks(blocks, sheet)
    )

    opening = F.struct(F.lit(None).alias("_from"), F.col("_inherited").alias("_value"))
    bounded = F.transform(
        F.concat(F.array(opening), "_marks"),
        lambda each, at: each.withField("_until", F.get("_marks", at)["_from"]),
    )
    ranges = inherited.select(quoted_col(sheet), "_block", F.inline(bounded))
    outside = (quoted_col(position) < F.col("_from")) | (
        quoted_col(position) >= F.col("_until")
    )
    joined = (
        rows.drop(name)
        .join(ranges.hint("shuffle_hash"), [sheet, "_block"])
        .filter(~outside.eqNullSafe(True))
    )
    return joined.withColumnRenamed("_value", name).select(*columns(df.columns))


def _forward_fill_blocks(blocks: DataFrame, sheet: str) -> DataFrame:
    """The blocks with the nearest value above them, if any, as ``_inherited``."""
    earlier = (
        Window.partitionBy(quoted_col(sheet))
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return blocks.withColumn(
        "_inherited", F.last("_last", ignorenulls=True).over(earlier)
    )


def _forward_fill_blocks_by_lookup(blocks: DataFrame, sheet: str) -> DataFrame:
    """:func:`_inherit` without a window per sheet: blocks with a value are numbered, and looked up by that number."""
    has_value = F.col("_last").isNotNull()
    counted = with_running_totals(
        blocks, [sheet, "_block"], {"_source": has_value.cast("int")}
    )
    sources = counted.filter(has_value).select(
        "_source", quoted_col(sheet).alias("_sheet"), F.col("_last").alias("_above")
    )
    heirs = counted.withColumn("_source", F.col("_source") - has_value.cast("int"))
    matched = Lookup(sources, "_source").join(heirs)
    return matched.withColumn(
        "_inherited", F.when(quoted_col(sheet) == F.col("_sheet"), F.col("_above"))
    )


def index_rows(
    df: DataFrame, sheet: str, position: str, from_top: str, from_bottom: str
) -> DataFrame:
    """Number each sheet's rows from 0 without gaps, both from its top and from its bottom."""
    rows = _with_block_id(df, position)
    blocks = rows.groupBy(quoted_col(sheet), "_block").agg(F.count("*").alias("_size"))
    size = F.col("_size")
    offsets = with_running_totals(
        blocks,
        ["_block"],
        {"_through": size},
        [sheet],
        {"_all": size},
        _spans_many_blocks(rows),
    )
    in_block = Window.partitionBy(quoted_col(sheet), "_block").orderBy(
        quoted_col(position)
    )
    return (
        rows.withColumn(from_top, F.row_number().over(in_block) - 1)
        .join(offsets, [sheet, "_block"])
        .withColumn(from_top, quoted_col(from_top) + F.col("_through") - size)
        .withColumn(from_bottom, F.col("_all") - 1 - quoted_col(from_top))
        .drop("_block", "_size", "_through", "_all")
    )


def find_section_ranges(
    df: DataFrame, sheet: str, position: str, heading: Column, counted: Column
) -> DataFrame:
    """One row per non-null ``heading``, with the rows it governs.

    The columns are ``sheet``, ``heading``, ``first_position`` (the heading's own), ``last_position`` (the
    last before the next heading or the sheet's end) and ``counted``, the rows for which that is true.
    """
    marker = F.struct(
        quoted_col(position).alias("first_position"), heading.alias("heading")
    )
    narrow = df.select(
        quoted_col(sheet),
        quoted_col(position),
        F.when(heading.isNotNull(), marker).alias("_marker"),
        counted.alias("_counted"),
    )
    return (
        forward_fill(narrow, sheet, position, "_marker")
        .filter(F.col("_marker").isNotNull())
        .groupBy(quoted_col(sheet), "_marker.first_position", "_marker.heading")
        .agg(
            F.max(quoted_col(position)).alias("last_position"),
            F.count_if("_counted").alias("counted"),
        )
    )
