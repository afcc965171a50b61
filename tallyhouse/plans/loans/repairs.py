"""Detect and repair errors in the loan tables, mainly schedules entered in cents.

These schedules are 100 times too large and cause a false spike in arrears. ``unit_reports`` is the manually
maintained list of ``order_id``s reported to have this error; it may contain duplicates and unknown IDs.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import to_calendar_date
from tallyhouse.functions.money import from_cents, total
from tallyhouse.operators.joins import Lookup, union_all
from tallyhouse.operators.quality import key_audit
from tallyhouse.plans.loans.book import (
    LoanBook,
    exceeds_tolerance,
    join_payments_as_of,
    filter_due_while_open,
)

# Maps each table's timestamp and amount columns to a common event schema so the tables can be unioned.
EVENT_COLUMN_MAPPING = {
    "created_at": "event_at",
    "plan_at": "event_at",
    "paid_at": "event_at",
    "issued_sum": "amount",
    "plan_sum_total": "amount",
    "paid_sum": "amount",
}
EVENT_COLUMNS = ("table_name", "order_id", "event_at", "put_at", "closed_at", "amount")


def audit_keys(orders: DataFrame, plan: DataFrame, payments: DataFrame) -> DataFrame:
    """Check each table's key uniqueness and referential integrity. Run this before joining the tables."""
    order_ids = orders.select("order_id").distinct()
    audits = {
        "loan_orders": key_audit(orders, ["order_id"]),
        "loan_plan": key_audit(plan, ["order_id", "plan_at"], order_ids),
        "loan_payments": key_audit(
            payments, ["order_id", "paid_at", "paid_sum"], order_ids
        ),
    }
    return union_all(
        audit.select(F.lit(name).alias("table_name"), "*")
        for name, audit in audits.items()
    )


def union_as_events(tables: dict[str, DataFrame]) -> DataFrame:
    """Union the orders, plan and payments tables as events, tagging each row with its source ``table_name``."""
    return union_all(
        table.withColumnsRenamed(EVENT_COLUMN_MAPPING).withColumn(
            "table_name", F.lit(name)
        )
        for name, table in tables.items()
    )


def _build_reported_flags(unit_reports: DataFrame) -> DataFrame:
    return unit_reports.select("order_id", F.lit(True).alias("is_reported")).distinct()


def _build_reported_lookup(unit_reports: DataFrame) -> Lookup:
    return Lookup(_build_reported_flags(unit_reports), "order_id")


def _flag_reported(df: DataFrame, unit_reports: DataFrame) -> DataFrame:
    return _build_reported_lookup(unit_reports).join(df).fillna(False, ["is_reported"])


def _rescale_if_reported(amount_col: str) -> Column:
    return F.when(F.col("is_reported"), from_cents(F.col(amount_col))).otherwise(
        F.col(amount_col)
    )


def _get_all_events(book: LoanBook) -> DataFrame:
    events = union_as_events(
        {
            "loan_orders": book.orders,
            "loan_plan": book.plan,
            "loan_payments": book.payments,
        }
    )
    return events.select(*EVENT_COLUMNS)


def get_loan_history(book: LoanBook, order_id: int) -> DataFrame:
    """Return one loan's application, schedule and payment rows in chronological order."""
    return (
        _get_all_events(book)
        .filter(F.col("order_id") == order_id)
        .orderBy("event_at", "table_name")
    )


def get_reported_loan_events(book: LoanBook, unit_reports: DataFrame) -> DataFrame:
    """Return all application, schedule and payment rows of the reported loans for investigation."""
    return (
        _build_reported_lookup(unit_reports)
        .join(_get_all_events(book), "left_semi")
        .select(*EVENT_COLUMNS)
    )


def rescale_plan(plan: DataFrame, unit_reports: DataFrame) -> DataFrame:
    """Divide the reported loans' scheduled totals by 100, exactly once, and flag those rows as ``was_rescaled``."""
    repaired = _flag_reported(plan, unit_reports).withColumn(
        "plan_sum_total", _rescale_if_reported("plan_sum_total")
    )
    return repaired.withColumnRenamed("is_reported", "was_rescaled")


def find_unit_error_suspects(
    orders: DataFrame, plan: DataFrame, unit_reports: DataFrame, min_ratio: int = 50
) -> DataFrame:
    """Find loans scheduled to repay at least ``min_ratio`` times the principal, flagging those already reported."""
    scheduled = F.col("scheduled_total")
    principal = F.col("issued_sum")
    totals = plan.groupBy("order_id").agg(
        F.max("plan_sum_total").alias("scheduled_total")
    )
    suspects = (
        orders.filter(principal > 0)
        .join(totals, "order_id")
        .filter(scheduled >= principal * min_ratio)
        .select(
            "order_id",
            principal,
            scheduled,
            (scheduled.cast("double") / principal.cast("double")).alias("ratio"),
        )
    )
    return _flag_reported(suspects, unit_reports)


def compare_trend_after_repair(
    book: LoanBook, unit_reports: DataFrame, as_of: date
) -> DataFrame:
    """Compare the daily overdue count and amount before and after repairing the reported schedules.

    The repair only changes the amounts due, so payments are aggregated once for both versions.
    """
    instalments = join_payments_as_of(book.through(as_of)).filter(F.col("payments") > 0)
    flagged = book.join_per_loan(instalments, _build_reported_flags(unit_reports))
    shortfalls = flagged.withColumn(
        "repaired", _rescale_if_reported("due") - F.col("paid_to_date")
    )
    before, after = (
        F.when(exceeds_tolerance(book, F.col(name)), F.col(name))
        for name in ("shortfall", "repaired")
    )
    return (
        filter_due_while_open(
            shortfalls.filter(before.isNotNull() | after.isNotNull()), book
        )
        .groupBy(to_calendar_date("plan_at").alias("due_date"))
        .agg(
            F.count(before).alias("instalments_before"),
            F.count(after).alias("instalments_after"),
            total(before).alias("amount_before"),
            total(after).alias("amount_after"),
        )
    )
