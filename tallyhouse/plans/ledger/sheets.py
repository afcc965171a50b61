"""Normalization of manually maintained sales sheets into the deals table used by the ledger queries.

Each row has a ``sheet_id`` and a ``row_id`` that increases down the sheet; all other columns hold cell values. A
row with only a status is a section heading such as ``Июль 2021``, and a row with any other non-null cell is a deal.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tallyhouse.functions.columns import any_not_null, columns
from tallyhouse.functions.dates import MONTH_NAMES, date_literal, parse_month_label
from tallyhouse.functions.text import normalize_label
from tallyhouse.operators import sections
from tallyhouse.operators.cleaning import nullify_where
from tallyhouse.operators.quality import count_missing_values
from tallyhouse.plans.ledger.labels import INTERNAL, KNOWN_LABELS
from tallyhouse.workspace import materialize

POSITION_COLUMNS = ("row_id", "sheet_id")
DEAL_SCHEMA = StructType(
    [
        StructField("client_id", LongType()),
        StructField("deal_sum", DecimalType(18, 2)),
        StructField("status", StringType()),
        StructField("sale", StringType()),
        StructField("new_current", StringType()),
        StructField("document_state", StringType()),
        StructField("receiving_date", TimestampNTZType()),
    ]
)
# An internal deal has no manager or contract; sheets fill these cells with dashes.
EXTERNAL_ONLY_COLUMNS = ("sale", "new_current", "document_state", "receiving_date")
# Sentinel for an unparseable heading, so the previous section's month is not forward-filled past it.
_INVALID_DATE_SENTINEL = date.max


def _is_deal(rows_df: DataFrame) -> Column:
    return any_not_null(
        name for name in rows_df.columns if name not in (*POSITION_COLUMNS, "status")
    )


def _get_heading(rows_df: DataFrame) -> Column:
    return F.when(~_is_deal(rows_df), F.col("status"))


def _nullify_internal_deal_fields(deals_df: DataFrame) -> DataFrame:
    return nullify_where(deals_df, F.col("status") == INTERNAL, EXTERNAL_ONLY_COLUMNS)


def extract_undated_deals(rows_df: DataFrame) -> DataFrame:
    """Return the same deals as :func:`normalize`, omitting ``report_date`` to avoid a shuffle."""
    return _nullify_internal_deal_fields(
        rows_df.filter(_is_deal(rows_df)).select(*POSITION_COLUMNS, *DEAL_SCHEMA.names)
    )


def normalize(
    rows_df: DataFrame,
    month_names: Sequence[str] = MONTH_NAMES,
    extra_cells: bool = False,
    notes: Sequence[str] = (),
) -> DataFrame:
    """Return one row per deal, with ``report_date`` set to the first day of the preceding heading's month.

    ``report_date`` is null before a sheet's first heading and under a heading with no parseable month and year.
    Manager and contract fields are set to null for internal deals. All other data, including duplicates, is unchanged.

    Columns outside ``DEAL_SCHEMA`` are included only with ``extra_cells``. Columns listed in ``notes`` are always
    passed through, but are ignored when determining whether a row is a deal.
    """
    cells_df = rows_df.drop(*notes)
    standard_cols = [*POSITION_COLUMNS, *DEAL_SCHEMA.names]
    extra_cols = columns(
        [*(cells_df.drop(*standard_cols).columns if extra_cells else []), *notes]
    )
    month = F.coalesce(
        parse_month_label(F.col("status"), month_names),
        date_literal(_INVALID_DATE_SENTINEL),
    )
    section_month = F.when(_get_heading(cells_df).isNotNull(), month)
    flagged_df = rows_df.select(
        *standard_cols,
        *extra_cols,
        _is_deal(cells_df).alias("_is_deal"),
        section_month.alias("_section")
    )
    deals_df = sections.forward_fill(
        flagged_df, "sheet_id", "row_id", "_section"
    ).filter("_is_deal")
    report_date = F.nullif(F.col("_section"), date_literal(_INVALID_DATE_SENTINEL))
    return _nullify_internal_deal_fields(
        deals_df.select(*standard_cols, report_date.alias("report_date"), *extra_cols)
    )


def repair_labels(deals_df: DataFrame) -> DataFrame:
    """Normalize misspelled labels to their canonical values. This is opt-in: no report applies it automatically."""
    repaired_df = deals_df.withColumns(
        {
            name: normalize_label(F.col(name), labels)
            for name, labels in KNOWN_LABELS.items()
        }
    )
    return _nullify_internal_deal_fields(repaired_df)


def get_section_ranges(
    rows_df: DataFrame, month_names: Sequence[str] = MONTH_NAMES
) -> DataFrame:
    """Return one row per heading with its reporting period (if parseable), row range and deal count."""
    ranges_df = sections.find_section_ranges(
        rows_df, "sheet_id", "row_id", _get_heading(rows_df), _is_deal(rows_df)
    )
    return ranges_df.withColumn(
        "report_date", parse_month_label(F.col("heading"), month_names)
    ).select(
        F.col("first_position").alias("first_row_id"),
        "sheet_id",
        F.col("last_position").alias("last_row_id"),
        "heading",
        F.year("report_date").alias("report_year"),
        F.month("report_date").alias("report_month"),
        "report_date",
        F.col("counted").alias("deals"),
    )


def missing_cells(rows_df: DataFrame) -> DataFrame:
    """Count ``missing`` values per sheet and column, flagging columns that are empty in that sheet or in all sheets."""
    missing_counts_df = materialize(
        count_missing_values(rows_df.drop("row_id"), by=["sheet_id"])
    )
    non_empty_cols = (
        missing_counts_df.filter(F.col("filled") > 0)
        .agg(F.collect_set("column_name"))
        .first()[0]
    )
    return missing_counts_df.select(
        "sheet_id",
        "column_name",
        "missing",
        (F.col("filled") == 0).alias("empty_in_sheet"),
        (~F.col("column_name").isin(non_empty_cols)).alias("empty_everywhere"),
    )


def profile_label_values(deals_df: DataFrame) -> DataFrame:
    """Count deals and sheets for each distinct value of status, deal type and document state, including null."""
    return (
        deals_df.unpivot("sheet_id", list(KNOWN_LABELS), "column_name", "label_text")
        .groupBy("column_name", "label_text")
        .agg(F.count("*").alias("deals"), F.count_distinct("sheet_id").alias("sheets"))
    )


def preview_deals(
    deals_df: DataFrame, head_tail_size: int = 5, slices: Sequence[range] = ()
) -> DataFrame:
    """Return each sheet's ``head``, ``tail`` and requested ``slices`` for manual inspection.

    ``deal_no`` is the zero-based deal index within a sheet. A deal appears once per excerpt that contains it.
    """
    indexed_df = sections.index_rows(
        deals_df, "sheet_id", "row_id", "deal_no", "deals_below"
    )
    in_slice = F.lit(False)
    for index_range in slices:
        in_slice |= F.col("deal_no").between(index_range.start, index_range.stop - 1)
    excerpt_labels = F.array(
        F.when(F.col("deal_no") < head_tail_size, "head"),
        F.when(in_slice, "slice"),
        F.when(F.col("deals_below") < head_tail_size, "tail"),
    )
    return (
        indexed_df.withColumn("excerpt", F.explode(excerpt_labels))
        .filter(F.col("excerpt").isNotNull())
        .drop("deals_below")
    )
