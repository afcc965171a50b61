"""The orders, plan and payments tables, and the instalment-level data derived from them.

An *instalment* is a distinct due time in a loan's schedule. Its *shortfall* is the cumulative amount due by
then, minus cumulative payments through the end of that day. There are two definitions of overdue:

- :func:`get_overdue_instalments` considers only instalments with a payment on or before their due date. It
  measures underpayment and excludes loans with no payments.
- :func:`assess_instalments` needs no prior payment, so it includes loans with none. Rates and forecasts use it.
"""

from dataclasses import dataclass, replace
from datetime import date
from decimal import Decimal
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.dates import to_calendar_date, is_on_or_before
from tallyhouse.functions.money import TOTAL_TYPE
from tallyhouse.operators.asof import aggregate_daily_totals, join_totals_as_of
from tallyhouse.operators.joins import Lookup
from tallyhouse.operators.sequences import has_large_group, with_row_number

TOLERANCE = Decimal("0.01")


@dataclass(frozen=True, kw_only=True)
class Repayments:
    """Scheduled and actual loan repayments.

    ``plan`` has ``order_id``, ``plan_at`` and the cumulative ``plan_sum_total``; ``payments`` has ``order_id``,
    ``paid_at`` and ``paid_sum``.
    """

    plan: DataFrame
    payments: DataFrame

    def through(self, end_date: date) -> Self:
        """Return a copy without instalments and payments after ``end_date``; they don't affect earlier results."""
        return replace(
            self,
            plan=self.plan.filter(is_due_by(end_date)),
            payments=self.payments.filter(is_on_or_before(F.col("paid_at"), end_date)),
        )

    def daily_payments(self) -> DataFrame:
        """Aggregate payments per loan and ``day`` into a count (``events``) and a sum (``total``)."""
        return aggregate_daily_totals(self.payments, "order_id", "paid_at", "paid_sum")

    @cached_property
    def has_long_schedule(self) -> bool:
        """Whether any loan has too many instalments for one task, so its window partition must be split.

        Payments and midnight due times are bounded at one row per loan and day, so only intraday due times are counted.
        """
        intraday_plan = self.plan.filter(
            F.col("plan_at") != to_calendar_date("plan_at").cast("timestamp_ntz")
        )
        return has_large_group(intraday_plan, ["order_id"])

    def join_per_loan(
        self, instalments: DataFrame, loan_attributes: DataFrame
    ) -> DataFrame:
        """Left-join ``loan_attributes`` onto ``instalments``, avoiding partition skew from long schedules."""
        if self.has_long_schedule:
            return Lookup(loan_attributes, "order_id").join(instalments)
        return instalments.join(loan_attributes, "order_id", "left")


@dataclass(frozen=True, kw_only=True)
class LoanBook(Repayments):
    """Loan records together with their repayments.

    ``orders`` has one row per ``order_id`` with ``created_at``, ``put_at``, ``closed_at`` and ``issued_sum``. Loans
    missing from it are treated as open. Shortfalls up to ``tolerance`` don't count as overdue.
    """

    orders: DataFrame
    tolerance: Decimal = TOLERANCE


def is_due_by(end_date: date) -> Column:
    """Return whether an instalment is due on or before ``end_date``."""
    return is_on_or_before(F.col("plan_at"), end_date)


def aggregate_plan_by_day(plan: DataFrame) -> DataFrame:
    """Return the maximum cumulative amount ``due`` per loan and ``day``, ignoring null due times and totals."""
    valid_plan = plan.filter(all_not_null(["plan_at", "plan_sum_total"]))
    return valid_plan.groupBy("order_id", to_calendar_date("plan_at").alias("day")).agg(
        F.max("plan_sum_total").alias("due")
    )


def join_payments_as_of(book: Repayments) -> DataFrame:
    """Return each instalment with its number, amount ``due``, payments as of its due date and ``shortfall``.

    Rows with the same loan and due time are deduplicated by taking the maximum total.
    """
    instalments = (
        book.plan.filter(all_not_null(["order_id", "plan_at"]))
        .groupBy("order_id", "plan_at")
        .agg(F.max("plan_sum_total").alias("due"))
    )
    with_payments = join_totals_as_of(
        instalments,
        book.daily_payments(),
        "order_id",
        "plan_at",
        book.has_long_schedule,
    )
    return with_payments.select(
        "order_id",
        "plan_at",
        F.col("moment_no").cast("int").alias("instalment_no"),
        "due",
        F.col("events").alias("payments"),
        F.col("total").cast(TOTAL_TYPE).alias("paid_to_date"),
        (F.col("due") - F.col("total")).cast(TOTAL_TYPE).alias("shortfall"),
    )


def compute_shortfalls(book: Repayments) -> DataFrame:
    """Return the ``shortfall`` of each instalment with a payment by its due date, numbered as ``n_payment``."""
    with_prior_payment = (
        join_payments_as_of(book)
        .filter(F.col("payments") > 0)
        .select("order_id", "plan_at", "shortfall")
    )
    numbered = with_row_number(
        with_prior_payment,
        ["plan_at"],
        "n_payment",
        ["order_id"],
        book.has_long_schedule,
    )
    return numbered.select(
        "order_id", "plan_at", F.col("n_payment").cast("int"), "shortfall"
    )


def filter_due_while_open(
    instalments: DataFrame, book: LoanBook, *loan_columns: str
) -> DataFrame:
    """Drop ``instalments`` due after their loan closed, and add ``closed_at`` and ``loan_columns``.

    Closing a loan settles it, so later instalments of its schedule are void.
    """
    loans = book.orders.select("order_id", "closed_at", *loan_columns)
    is_due_while_open = F.col("closed_at").isNull() | (
        F.col("plan_at") <= F.col("closed_at")
    )
    return book.join_per_loan(instalments, loans).filter(is_due_while_open)


def exceeds_tolerance(book: LoanBook, shortfall: Column | None = None) -> Column:
    """Return whether ``shortfall`` (by default, the column of that name) exceeds the book's tolerance."""
    return (F.col("shortfall") if shortfall is None else shortfall) > book.tolerance


def get_overdue_instalments(book: LoanBook) -> DataFrame:
    """Return the :func:`compute_shortfalls` rows above the tolerance and due while the loan was open.

    Future-dated instalments are included.
    """
    return filter_due_while_open(
        compute_shortfalls(book).filter(exceeds_tolerance(book)), book
    ).withColumn("is_closed", F.col("closed_at").isNotNull())


def assess_instalments(book: LoanBook) -> DataFrame:
    """Return all instalments with a non-null amount due while the loan was open, with an ``is_overdue`` flag."""
    valid_instalments = join_payments_as_of(book).filter(F.col("due").isNotNull())
    return filter_due_while_open(
        valid_instalments, book, "put_at", "issued_sum"
    ).withColumn("is_overdue", exceeds_tolerance(book))
