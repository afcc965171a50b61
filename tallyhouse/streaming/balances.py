"""Balances against the repayment schedule for loans with payments, updated incrementally from the payment stream."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import zero_if_null
from tallyhouse.functions.dates import is_on_or_before
from tallyhouse.functions.money import total
from tallyhouse.operators.joins import Lookup, union_all
from tallyhouse.plans.loans.book import TOLERANCE, is_due_by
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.streaming.runner import drain
from tallyhouse.workspace import materialize_to_parquet

BALANCES_SCHEMA = (
    "order_id bigint, payments bigint, paid decimal(28,2), last_paid_at timestamp_ntz, "
    "due decimal(18,2), balance decimal(28,2), in_arrears boolean"
)


def build_loan_terms(orders: DataFrame, plan: DataFrame, as_of: date) -> DataFrame:
    """Return each loan's amount ``due`` by ``as_of`` and its ``closed_at``, for computing balances.

    The result is materialized because every micro-batch reads it.
    """
    due_df = plan.filter(is_due_by(as_of)).select("order_id", "plan_sum_total")
    closed_df = orders.filter(F.col("closed_at").isNotNull()).select(
        "order_id", "closed_at"
    )
    by_loan = union_all([due_df, closed_df]).groupBy("order_id")
    return materialize_to_parquet(
        by_loan.agg(
            F.max("plan_sum_total").alias("due"), F.max("closed_at").alias("closed_at")
        ),
        "terms",
    )


def get_balances_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the balances table, which has one row per loan with payments."""
    return KeyedTable(spark, f"{output}/balances", BALANCES_SCHEMA, ["order_id"])


def update_balances(
    stream_df: DataFrame,
    output: str,
    terms: DataFrame,
    as_of: date,
    tolerance: Decimal = TOLERANCE,
) -> KeyedTable:
    """Apply new payments to the balances table under ``output`` (see :func:`get_balances_table`) and return it.

    All payments made by ``as_of`` count, including late arrivals and duplicates. Each micro-batch is aggregated and
    added to its loans' stored rows, so the table is the only state. Other loans aren't rewritten, so changing
    ``terms`` (see :func:`build_loan_terms`) or ``as_of`` requires a new ``output``.
    """
    table = get_balances_table(stream_df.sparkSession, output)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = batch_df.groupBy("order_id").agg(
            F.count("*").alias("payments"),
            total("paid_sum").alias("paid"),
            F.max("paid_at").alias("last_paid_at"),
        )
        batch_lookup = Lookup(batch_totals, "order_id")
        existing_df = batch_lookup.join(
            union_all([table.read().select(*batch_totals.columns), terms]), "left_semi"
        )
        by_loan = union_all([batch_lookup.rows, existing_df]).groupBy("order_id")
        balances = by_loan.agg(
            F.sum("payments").alias("payments"),
            total("paid").alias("paid"),
            F.max("last_paid_at").alias("last_paid_at"),
            zero_if_null(F.max("due")).alias("due"),
            F.max("closed_at").alias("closed_at"),
        )
        balance = F.col("due") - F.col("paid")
        in_arrears = (balance > tolerance) & F.col("closed_at").isNull()
        table.merge(
            f"batch-{batch_id}",
            balances.withColumns({"balance": balance, "in_arrears": in_arrears}),
        )

    drain(
        stream_df.filter(
            F.col("order_id").isNotNull() & is_on_or_before(F.col("paid_at"), as_of)
        ),
        output,
        upsert_batch,
    )
    return table
