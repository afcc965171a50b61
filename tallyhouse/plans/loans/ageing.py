"""Arrears ageing and roll rates between ageing bands.

Payments are allocated to the oldest instalments first, so days past due are counted from the oldest instalment
that isn't fully paid. Loans are included from their first due date, even if they have no payments.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import zero_if_null
from tallyhouse.functions.dates import to_calendar_date, date_literal, is_on_or_before
from tallyhouse.functions.money import total
from tallyhouse.operators import series
from tallyhouse.plans.loans.book import (
    LoanBook,
    aggregate_plan_by_day,
    exceeds_tolerance,
)

# Inclusive lower bound, in days past due, of each ageing band after the first.
BAND_STARTS = (30, 60, 90)


def compute_ageing(
    book: LoanBook, book_dates: Sequence[date], band_starts: Sequence[int] = BAND_STARTS
) -> DataFrame:
    """Count open ``loans`` and sum the overdue ``amount`` per ``band`` at the end of each of ``book_dates``."""
    return (
        _compute_loan_positions(book, book_dates, band_starts)
        .filter(F.col("band") != "closed")
        .groupBy("book_date", "band")
        .agg(F.count("*").alias("loans"), total("behind").alias("amount"))
    )


def compute_roll_rates(
    book: LoanBook, book_dates: Sequence[date], band_starts: Sequence[int] = BAND_STARTS
) -> DataFrame:
    """Compute the count and ``share`` of open loans that roll from ``from_band`` to ``to_band`` by the next date."""
    next_band = F.lead("band").over(series.ordered_window("book_date", by=["order_id"]))
    return (
        _compute_loan_positions(book, book_dates, band_starts)
        .select(
            "book_date", F.col("band").alias("from_band"), next_band.alias("to_band")
        )
        .filter((F.col("from_band") != "closed") & F.col("to_band").isNotNull())
        .groupBy("book_date", "from_band", "to_band")
        .agg(F.count("*").alias("loans"))
        .withColumn(
            "share",
            F.col("loans")
            / F.sum("loans").over(Window.partitionBy("book_date", "from_band")),
        )
    )


def _compute_loan_positions(
    book: LoanBook, book_dates: Sequence[date], band_starts: Sequence[int]
) -> DataFrame:
    """Compute each loan's ageing ``band`` and overdue amount (``behind``) on each of ``book_dates``.

    Each loan's schedule is collected into a single array, bounded at one entry per calendar day.
    """
    book = book.through(max(book_dates))
    schedules = (
        aggregate_plan_by_day(book.plan)
        .groupBy("order_id")
        .agg(F.collect_list(F.struct("day", "due")).alias("schedule"))
    )
    paid_totals = [
        F.sum(F.when(is_on_or_before(F.col("paid_at"), day), F.col("paid_sum")))
        for day in book_dates
    ]
    payments = book.payments.groupBy("order_id").agg(
        F.array(*paid_totals).alias("paid_by")
    )

    def is_unpaid(instalment: Column) -> Column:
        return (instalment["day"] <= F.col("book_date")) & exceeds_tolerance(
            book, instalment["due"] - F.col("paid")
        )

    band = (
        F.when(to_calendar_date("closed_at") <= F.col("book_date"), "closed")
        .when(F.size("unpaid") == 0, "current")
        .otherwise(
            _assign_ageing_band(
                F.datediff("book_date", F.array_min("unpaid.day")), band_starts
            )
        )
    )
    return (
        schedules.join(payments, "order_id", "left")
        .join(book.orders.select("order_id", "closed_at"), "order_id", "left")
        .select(
            "*",
            F.posexplode(F.array(*map(date_literal, book_dates))).alias(
                "index", "book_date"
            ),
        )
        .filter(F.array_min("schedule.day") <= F.col("book_date"))
        .withColumn("paid", zero_if_null(F.get("paid_by", "index")))
        .withColumn("unpaid", F.filter("schedule", is_unpaid))
        .withColumns(
            {"band": band, "behind": F.array_max("unpaid.due") - F.col("paid")}
        )
        .select("order_id", "book_date", "band", "behind")
    )


def _assign_ageing_band(days_past_due: Column, band_starts: Sequence[int]) -> Column:
    """Return the ageing band label for ``days_past_due``, such as ``0-29`` or ``90+``."""
    band = F.lit(f"{band_starts[-1]}+")
    for start, end in reversed(list(zip([0, *band_starts], band_starts))):
        band = F.when(days_past_due < end, f"{start}-{end - 1}").otherwise(band)
    return band
