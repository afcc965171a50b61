"""Arrears trends: daily series, peak analysis, and metrics that separate worsening repayment from loan book growth.

``overdue_df`` and ``assessed_df`` come from ``book.get_overdue_instalments`` and ``book.assess_instalments``.
Materialize them before reusing them across several analyses.
"""

from datetime import date, timedelta
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_not_null, zero_if_null
from tallyhouse.functions.dates import (
    to_calendar_date,
    truncate_to_month,
    date_literal,
    is_on_or_before,
)
from tallyhouse.functions.money import TOTAL_TYPE, total
from tallyhouse.operators import series
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.ranking import descending_order
from tallyhouse.operators.sequences import rank_descending
from tallyhouse.plans.loans.book import LoanBook, is_due_by, exceeds_tolerance
from tallyhouse.sources.tables import create_literal_df, create_single_row_df
from tallyhouse.workspace import materialize, materialize_to_parquet


def compute_daily_arrears(overdue_df: DataFrame, as_of: date) -> DataFrame:
    """Compute the overdue count, total ``amount`` and largest shortfall per ``due_date`` through ``as_of``."""
    return (
        overdue_df.filter(is_due_by(as_of))
        .groupBy(to_calendar_date("plan_at").alias("due_date"))
        .agg(
            F.count("*").alias("instalments"),
            total("shortfall").alias("amount"),
            F.max("shortfall").alias("largest_shortfall"),
        )
    )


def add_moving_averages(daily_df: DataFrame, window_size: int = 5) -> DataFrame:
    """Add ``window_size``-row moving averages and a peak flag to the daily arrears, sorted by due date."""
    return daily_df.select(
        "due_date",
        "instalments",
        "amount",
        series.rolling_mean("instalments", "due_date", window_size).alias(
            "instalments_mean"
        ),
        series.rolling_mean("amount", "due_date", window_size).alias("amount_mean"),
        (
            F.row_number().over(Window.orderBy(*descending_order("amount", "due_date")))
            == 1
        ).alias("is_peak"),
    ).orderBy("due_date")


def find_peak_date(daily_df: DataFrame) -> DataFrame:
    """Return the :func:`compute_daily_arrears` row with the largest amount, breaking ties by earliest date."""
    peak_df = daily_df.orderBy(*descending_order("amount", "due_date")).limit(1)
    return peak_df.select("due_date", "amount", "instalments", "largest_shortfall")


def peak_drilldown(overdue_df: DataFrame, book: LoanBook, as_of: date) -> DataFrame:
    """Join each instalment overdue on the peak date to its loan's issued amount and full repayment schedule.

    ``place`` ranks rows by descending scheduled total, so schedules mistakenly entered in cents come first.
    ``overdue_df`` is read twice and should be materialized.
    """
    peak_date = (
        find_peak_date(compute_daily_arrears(overdue_df, as_of))
        .select("due_date")
        .scalar()
    )
    peak_overdue_df = overdue_df.filter(
        to_calendar_date("plan_at") == peak_date
    ).select(peak_date.alias("peak_date"), "order_id", "shortfall")
    # Spark applies its skew join optimization only when both sides are read directly from tables.
    enriched_df = materialize_to_parquet(
        peak_overdue_df.join(
            book.orders.select("order_id", "issued_sum"), "order_id", "left"
        ),
        "peak",
    )
    output_cols = [
        "peak_date",
        "order_id",
        "shortfall",
        "issued_sum",
        "plan_at",
        "plan_sum_total",
    ]
    detail_df = enriched_df.join(book.plan, "order_id").select(*output_cols)
    return rank_descending(materialize(detail_df), "plan_sum_total", "place")


def fit_trend(daily_df: DataFrame, as_of: date, recent_days: int = 30) -> DataFrame:
    """Fit linear trends to the daily count and amount over ``all`` and ``recent`` days, and label their direction."""
    measures = ["instalments", "amount"]
    spans = ["all", "recent"]
    is_recent = F.col("due_date") > date_literal(as_of - timedelta(days=recent_days))
    points_df = (
        daily_df.unpivot("due_date", measures, "series", "value")
        .withColumn("span", F.explode(F.lit(spans)))
        .filter((F.col("span") == "all") | is_recent)
    )
    trends_df = series.fit_linear_trend(
        points_df, "due_date", "value", as_of, by=["series", "span"]
    )
    combinations_df = create_literal_df(
        daily_df.sparkSession,
        list(product(measures, spans)),
        "series string, span string",
    )
    slope = F.col("slope")
    return (
        combinations_df.join(trends_df, ["series", "span"], "left")
        .fillna(0, ["points"])
        .withColumn(
            "direction",
            F.when(slope > 0, "rising")
            .when(slope < 0, "falling")
            .when(slope == 0, "flat"),
        )
    )


def _outcome_count_exprs() -> list[Column]:
    return [
        F.count("*").alias("instalments"),
        F.count_if("is_overdue").alias("overdue"),
    ]


def _overdue_rate_expr() -> Column:
    return F.try_divide("overdue", "instalments").alias("overdue_rate")


def compute_overdue_rate(assessed_df: DataFrame, as_of: date) -> DataFrame:
    """Compute the share of instalments that are overdue per due date, including loans with no payments."""
    unpaid_count = F.count_if(F.col("is_overdue") & (F.col("payments") == 0))
    return (
        assessed_df.filter(is_due_by(as_of))
        .groupBy(to_calendar_date("plan_at").alias("due_date"))
        .agg(*_outcome_count_exprs(), unpaid_count.alias("overdue_unpaid"))
        .select("*", _overdue_rate_expr())
        .withColumn("rolling_rate", series.rolling_mean("overdue_rate", "due_date"))
    )


def compute_vintage_arrears(assessed_df: DataFrame, as_of: date) -> DataFrame:
    """Aggregate arrears by vintage (disbursement month) and instalment number."""
    return (
        assessed_df.filter(is_due_by(as_of) & F.col("put_at").isNotNull())
        .groupBy(truncate_to_month("put_at").alias("vintage"), "instalment_no")
        .agg(
            *_outcome_count_exprs(),
            total(F.when(F.col("is_overdue"), F.col("shortfall"))).alias("amount"),
        )
        .select(
            "vintage",
            "instalment_no",
            "instalments",
            "overdue",
            _overdue_rate_expr(),
            "amount",
        )
    )


def summarize_by_day_of_month(
    assessed_df: DataFrame, book: LoanBook, as_of: date
) -> DataFrame:
    """Count disbursements, payments, and due and overdue instalments for each day of the month (1-31)."""

    def count_by_day(df: DataFrame, time_col: str, *agg_exprs: Column) -> DataFrame:
        filtered_df = df.filter(is_on_or_before(F.col(time_col), as_of))
        return filtered_df.groupBy(F.dayofmonth(time_col).alias("day_of_month")).agg(
            *agg_exprs
        )

    days_df = create_single_row_df(book.orders.sparkSession).select(
        F.explode(F.sequence(F.lit(1), F.lit(31))).alias("day_of_month")
    )
    counts_df = union_all(
        [
            days_df,
            count_by_day(book.orders, "put_at", F.count("*").alias("loans_issued")),
            count_by_day(book.payments, "paid_at", F.count("*").alias("payments")),
            count_by_day(assessed_df, "plan_at", *_outcome_count_exprs()),
        ]
    )
    sum_exprs = [
        zero_if_null(F.sum(name)).alias(name) for name in counts_df.columns[1:]
    ]
    return (
        counts_df.groupBy("day_of_month")
        .agg(*sum_exprs)
        .select("*", _overdue_rate_expr())
    )


def compute_outstanding_arrears(
    book: LoanBook, start_date: date, end_date: date
) -> DataFrame:
    """Compute the number of ``loans`` in arrears and the overdue ``amount`` at the end of each day.

    A loan's position changes only on instalment, payment and closing dates. These deltas are aggregated per day
    and cumulatively summed over a date spine, which avoids generating a row per loan per calendar day.
    """
    positions_df = _compute_loan_positions(book.through(end_date), start_date)
    deltas_df = positions_df.select(
        "book_date",
        *[
            F.coalesce(
                series.diff_from_previous(name, "book_date", by=["order_id"]), name
            ).alias(name)
            for name in ("loans", "amount")
        ],
    )
    date_spine_df = series.build_date_spine(
        book.orders.sparkSession, start_date, end_date, "book_date"
    )
    daily_deltas_df = deltas_df.groupBy("book_date").agg(
        F.sum("loans").alias("loans"), F.sum("amount").alias("amount")
    )
    return date_spine_df.join(daily_deltas_df, "book_date", "left").select(
        "book_date",
        zero_if_null(F.sum("loans").over(series.so_far("book_date"))).alias("loans"),
        zero_if_null(F.sum("amount").over(series.so_far("book_date")))
        .cast(TOTAL_TYPE)
        .alias("amount"),
    )


def _compute_loan_positions(book: LoanBook, start_date: date) -> DataFrame:
    """Compute the end-of-day arrears flag (``loans``, 1 or 0) and overdue ``amount`` per loan and event date."""

    def select_events(df: DataFrame, time_col: str, value_col: str) -> DataFrame:
        book_date = F.greatest(to_calendar_date(time_col), date_literal(start_date))
        return df.filter(all_not_null(["order_id", time_col, value_col])).select(
            "order_id", book_date.alias("book_date"), value_col
        )

    event_dfs = [
        select_events(book.plan, "plan_at", "plan_sum_total"),
        select_events(book.payments, "paid_at", "paid_sum"),
        select_events(book.orders, "closed_at", "closed_at"),
    ]
    daily_events_df = (
        union_all(event_dfs)
        .groupBy("order_id", "book_date")
        .agg(
            F.max("plan_sum_total").alias("due"),
            F.sum("paid_sum").alias("paid"),
            F.count("closed_at").alias("closings"),
        )
    )
    running_window = series.so_far("book_date", by=["order_id"])
    shortfall = (
        F.max("due").over(running_window)
        - zero_if_null(F.sum("paid").over(running_window))
    ).cast(TOTAL_TYPE)
    balances_df = daily_events_df.withColumns(
        {"behind": shortfall, "closings": F.sum("closings").over(running_window)}
    )
    in_arrears = exceeds_tolerance(book, F.col("behind")) & (F.col("closings") == 0)
    return balances_df.select(
        "order_id",
        "book_date",
        F.when(in_arrears, 1).otherwise(0).alias("loans"),
        F.when(in_arrears, F.col("behind")).otherwise(0).alias("amount"),
    )
