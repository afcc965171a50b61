"""Revenue, sales and count aggregations over the deals table."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_not_null, is_distinct_from
from tallyhouse.functions.dates import (
    is_in_month_range,
    truncate_to_month,
    months_since,
)
from tallyhouse.functions.money import TOTAL_TYPE, total
from tallyhouse.operators import series
from tallyhouse.operators.ranking import descending_order, value_counts
from tallyhouse.operators.sequences import with_running_totals
from tallyhouse.plans.ledger.labels import ORIGINAL, OVERDUE


def is_not_overdue() -> Column:
    """Return a predicate for deals that count as revenue: any status other than overdue, including null."""
    return is_distinct_from(F.col("status"), OVERDUE)


def is_reported_in(month: date, through: date | None = None) -> Column:
    """Return a predicate for deals reported in ``month``, or from ``month`` to ``through`` inclusive."""
    return is_in_month_range(F.col("report_date"), month, through)


def compute_revenue(deals_df: DataFrame, month: date) -> DataFrame:
    """Return a single row with the month's deal count and ``revenue``, excluding overdue deals."""
    filtered_df = deals_df.filter(is_reported_in(month) & is_not_overdue())
    return filtered_df.agg(
        F.count("*").alias("deals"), total("deal_sum").alias("revenue")
    )


def revenue_curve(
    deals_df: DataFrame, month: date, through: date | None = None
) -> DataFrame:
    """Compute running revenue across all sheets for a month or range of months, ordered by sheet and row.

    A deal with a null amount gets a null ``running_revenue`` but does not reset the total.
    """
    filtered_df = deals_df.filter(
        is_reported_in(month, through) & is_not_overdue()
    ).select("row_id", "sheet_id", "deal_sum")
    running_totals_df = with_running_totals(
        filtered_df,
        ["sheet_id", "row_id"],
        {"deal_no": F.lit(1), "so_far": F.col("deal_sum")},
    )
    running_revenue = F.when(F.col("deal_sum").isNotNull(), F.col("so_far")).cast(
        TOTAL_TYPE
    )
    return running_totals_df.select(
        "row_id",
        "sheet_id",
        "deal_no",
        "deal_sum",
        running_revenue.alias("running_revenue"),
    )


def compute_revenue_trend(deals_df: DataFrame) -> DataFrame:
    """Compute monthly revenue, deal count and distinct clients, with the revenue change and running total."""
    monthly_df = (
        deals_df.filter(F.col("report_date").isNotNull() & is_not_overdue())
        .groupBy("report_date")
        .agg(
            F.count("*").alias("deals"),
            F.count_distinct("client_id").alias("distinct_clients"),
            total("deal_sum").alias("revenue"),
        )
    )
    return monthly_df.withColumns(
        {
            "revenue_change": series.diff_from_previous("revenue", "report_date").cast(
                TOTAL_TYPE
            ),
            "running_revenue": F.sum("revenue")
            .over(series.so_far("report_date"))
            .cast(TOTAL_TYPE),
        }
    )


def compute_client_concentration(deals_df: DataFrame) -> DataFrame:
    """Rank clients by descending revenue and compute their cumulative share of total client revenue."""
    clients_df = (
        deals_df.filter(F.col("client_id").isNotNull() & is_not_overdue())
        .groupBy("client_id")
        .agg(F.count("*").alias("deals"), total("deal_sum").alias("revenue"))
    )
    ranked_df = with_running_totals(
        clients_df,
        descending_order("revenue", "client_id"),
        {"place": F.lit(1), "so_far": F.col("revenue")},
        group_totals={"overall": F.col("revenue")},
    )
    cumulative_share = F.try_divide(
        F.col("so_far").cast("double"), F.col("overall").cast("double")
    )
    return ranked_df.select(
        *clients_df.columns, "place", cumulative_share.alias("cumulative_share")
    )


def compute_client_retention(deals_df: DataFrame) -> DataFrame:
    """Compute monthly active clients, retention and revenue per ``cohort``, the month of a client's first deal.

    Overdue deals are excluded. Deals are pre-aggregated by client and month before the per-client window.
    """
    cohort_activity_df = (
        deals_df.filter(all_not_null(["client_id", "report_date"]) & is_not_overdue())
        .groupBy("client_id", "report_date")
        .agg(F.sum("deal_sum").alias("revenue"))
        .withColumn(
            "cohort", F.min("report_date").over(Window.partitionBy("client_id"))
        )
        .groupBy("cohort", "report_date")
        .agg(F.count("*").alias("active_clients"), total("revenue").alias("revenue"))
    )
    # All of a cohort's clients are active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("active_clients").over(Window.partitionBy("cohort"))
    return cohort_activity_df.select(
        "cohort",
        "report_date",
        months_since(F.col("report_date"), F.col("cohort")).alias("months_since"),
        cohort_size.alias("cohort_clients"),
        "active_clients",
        (F.col("active_clients") / cohort_size).alias("retention"),
        "revenue",
    )


def sum_sales_by_manager(deals_df: DataFrame, month: date) -> DataFrame:
    """Sum each manager's sales for the month, regardless of deal status."""
    filtered_df = deals_df.filter(is_reported_in(month) & F.col("sale").isNotNull())
    return filtered_df.groupBy("sale").agg(total("deal_sum").alias("takings"))


def count_by_label(deals_df: DataFrame, label_col: str, month: date) -> DataFrame:
    """Count the month's deals for each non-null value of ``label_col``."""
    return value_counts(deals_df.filter(is_reported_in(month)), label_col, "deals")


def count_originals_received(deals_df: DataFrame) -> DataFrame:
    """Count signed original contracts by report month and receipt month, with the delay in months."""
    originals_df = deals_df.filter(
        (F.col("document_state") == ORIGINAL)
        & all_not_null(["report_date", "receiving_date"])
    )
    return (
        originals_df.groupBy(
            "report_date", truncate_to_month("receiving_date").alias("received_month")
        )
        .agg(F.count("*").alias("originals"))
        .withColumn(
            "months_late", months_since(F.col("received_month"), F.col("report_date"))
        )
    )
