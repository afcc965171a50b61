"""Queries that backfill the streaming jobs from historical data in a data folder.

The data is replayed into an inbox folder in batches, and the job restarts from its checkpoint after each one. The inbox
and tables are stored under ``output``, which defaults to a new folder on shared storage. Rerunning a query with the
same ``output`` completes any remaining work and returns the same result.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.ledger.inbox import restore_workbooks
from tallyhouse.plans.loans.queries import AS_OF
from tallyhouse.sources.tables import read_table
from tallyhouse.streaming import balances, takings, workbooks
from tallyhouse.streaming.replay import replay
from tallyhouse.streaming.runner import read_payment_stream
from tallyhouse.workspace import new_scratch_folder


def _backfill_payments(
    spark: SparkSession, data_dir: str, output: str, job: Callable[[DataFrame], object]
) -> None:
    def write_payments(payments: DataFrame, folder: str) -> None:
        payments.write.parquet(folder, partitionBy="wave")

    replay(
        spark,
        data_dir,
        "loan_payments",
        "loaded_at",
        output,
        write_payments,
        read_payment_stream,
        job,
    )


def stream_payment_daily_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute daily totals from the payment stream, deduplicating redeliveries and quarantining late rows."""
    output = output or new_scratch_folder(spark, "takings")
    _backfill_payments(
        spark,
        data_dir,
        output,
        lambda stream_df: takings.update_daily_totals(stream_df, output),
    )
    return takings.get_totals_table(spark, output).read()


def stream_loan_balances(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the balance against the repayment schedule for each loan in the payment stream."""
    orders, plan = (
        read_table(spark, data_dir, name) for name in ("loan_orders", "loan_plan")
    )
    terms = balances.build_loan_terms(orders, plan, AS_OF)
    output = output or new_scratch_folder(spark, "balances")
    _backfill_payments(
        spark,
        data_dir,
        output,
        lambda stream_df: balances.update_balances(stream_df, output, terms, AS_OF),
    )
    return balances.get_balances_table(spark, output).read()


def stream_ledger_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute monthly revenue per branch as workbooks arrive. A resubmitted workbook replaces its earlier version."""
    output = output or new_scratch_folder(spark, "branch-revenue")

    def write_workbooks(archive_df: DataFrame, folder: str) -> None:
        restore_workbooks(archive_df, folder, under=F.concat(F.lit("wave="), "wave"))

    def update_revenue(stream_df: DataFrame) -> None:
        workbooks.update_branch_revenue(spark, stream_df, output)

    read_stream = workbooks.read_workbook_stream
    replay(
        spark,
        data_dir,
        "ledger_workbooks",
        "file_id",
        output,
        write_workbooks,
        read_stream,
        update_revenue,
        order_matters=False,
    )
    return workbooks.branch_revenue(workbooks.get_revenue_table(spark, output))
