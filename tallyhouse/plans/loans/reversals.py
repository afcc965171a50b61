"""Reconcile bounced payments by matching each reversal in the bank's journal to its original payment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import to_calendar_date
from tallyhouse.operators.joins import Lookup
from tallyhouse.workspace import materialize

JOURNAL_COLUMNS = ("payment_id", "order_id", "paid_at", "paid_sum", "reverses_id")


def booked_payments(journal: DataFrame) -> DataFrame:
    """Return one row per payment. Journal rows that share a ``payment_id`` are assumed to be exact duplicates."""
    return journal.select(*JOURNAL_COLUMNS).distinct()


def is_reversal() -> Column:
    """Return a predicate that matches reversals, which are payments with a negative amount."""
    return F.col("paid_sum") < 0


def flag_reversal_involvement(payments: DataFrame) -> DataFrame:
    """Add ``is_involved``: true for reversals and for payments whose ID a reversal shares or references.

    Other payments do not affect :func:`pair_reversals` and are never dropped by :func:`cleared_payments`.
    """
    ids = (
        payments.filter(is_reversal())
        .select(_explode_payment_ids())
        .distinct()
        .withColumn("is_involved", F.lit(True))
    )
    return payments.join(ids, "payment_id", "left").withColumn(
        "is_involved", F.coalesce("is_involved", is_reversal())
    )


def _explode_payment_ids() -> Column:
    return F.explode(F.array("payment_id", "reverses_id")).alias("payment_id")


def pair_reversals(payments: DataFrame) -> DataFrame:
    """Match each reversal to the payment it references and record the result in ``verdict``.

    A valid original has the same loan, the opposite amount and a timestamp no later than the reversal's. Without one,
    the verdict is ``no_reference``, ``unknown`` or ``mismatch``. The earliest valid reversal of each original is
    ``paired`` and gets ``original_paid_at`` and ``days_to_reversal``; the others are ``already_reversed``.

    ``payments`` must be deduplicated (see :func:`booked_payments`) and is scanned twice.
    """
    reversals = materialize(payments.filter(is_reversal()))
    original = F.struct("order_id", "paid_at", "paid_sum").alias("original")
    referenced_payments = payments.select(
        F.col("payment_id").alias("reverses_id"), original
    ).join(reversals.select("reverses_id").distinct(), "reverses_id")
    candidates = materialize(Lookup(referenced_payments, "reverses_id").join(reversals))

    is_match = (
        (F.col("original.order_id") == F.col("order_id"))
        & (F.col("original.paid_sum") == -F.col("paid_sum"))
        & (F.col("original.paid_at") <= F.col("paid_at"))
    ).eqNullSafe(True)
    first_id = F.min(F.struct("paid_at", "payment_id"))["payment_id"].alias("first_id")
    with_first_id = Lookup(
        candidates.filter(is_match).groupBy("reverses_id").agg(first_id), "reverses_id"
    ).join(candidates)

    is_paired = F.col("payment_id") == F.col("first_id")
    match_status = (
        F.when(F.col("reverses_id").isNull(), "no_reference")
        .when(F.col("original").isNull(), "unknown")
        .when(~is_match, "mismatch")
        .when(is_paired, "paired")
        .otherwise("already_reversed")
    )
    original_paid_at = F.when(is_paired, F.col("original.paid_at"))
    return with_first_id.select(
        *JOURNAL_COLUMNS,
        match_status.alias("verdict"),
        original_paid_at.alias("original_paid_at"),
        F.datediff(
            to_calendar_date("paid_at"), to_calendar_date(original_paid_at)
        ).alias("days_to_reversal"),
    )


def cleared_payments(payments: DataFrame, reversals: DataFrame) -> DataFrame:
    """Drop both rows of each pair found by :func:`pair_reversals` from ``payments``. Unpaired reversals are kept."""
    paired_ids = reversals.filter(F.col("verdict") == "paired").select(
        _explode_payment_ids()
    )
    return payments.join(paired_ids, "payment_id", "left_anti")
