"""Command-line interface with one subcommand per job. Each prints the first rows of its result on completion."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import quality
from tallyhouse.plans import overview
from tallyhouse.plans.catalog import queries as catalog_queries
from tallyhouse.plans.catalog.reports import write_exploration_report
from tallyhouse.plans.ledger import queries as ledger_queries
from tallyhouse.plans.ledger.questions import ReportParams
from tallyhouse.plans.ledger.reports import (
    write_whole_day_report,
    write_workbook_report,
)
from tallyhouse.plans.loans import maintenance, repairs
from tallyhouse.plans.loans import queries as loan_queries
from tallyhouse.plans.loans.exports import load_exports
from tallyhouse.plans.loans.queries import read_book
from tallyhouse.plans.loans.reports import write_arrears_report
from tallyhouse.session import build_session
from tallyhouse.sources.delimited import read_csv_folder
from tallyhouse.sources.folders import exists, publish_table
from tallyhouse.streaming import balances, takings, workbooks
from tallyhouse.streaming import queries as stream_queries
from tallyhouse.streaming.runner import read_payment_stream
from tallyhouse.workspace import scratch_space

Options = argparse.Namespace


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries that run on a data folder, keyed by name."""
    modules_by_prefix = {
        "table_": overview,
        "csv_": overview,
        "ledger_": ledger_queries,
        "loan_": loan_queries,
        "catalog_": catalog_queries,
        "stream_": stream_queries,
    }
    return {
        name: query
        for prefix, module in modules_by_prefix.items()
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if name.startswith(prefix)
    }


def _run_query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a named query on a folder of Parquet tables."""
    query = get_query_registry()[options.name]
    if not options.output:
        return query(spark, options.data)
    if exists(spark, options.output):
        raise FileExistsError(options.output)
    if "output" in inspect.signature(query).parameters:
        query = partial(query, output=options.output)
    return publish_table(query(spark, options.data), f"{options.output}/result")


def _inspect_csv_files(spark: SparkSession, options: Options) -> DataFrame:
    """Show the first rows, shape, inferred types and missing values of each CSV file in a folder."""
    tables = read_csv_folder(spark, options.folder)
    if not tables:
        raise FileNotFoundError(f"no .csv file in {options.folder}")
    for name, df in tables.items():
        print(name)
        df.show(5, truncate=60)
    return quality.summarize_tables(tables)


def _run_ledger_report(spark: SparkSession, options: Options) -> DataFrame:
    """Build the sales report from a folder of branch workbooks."""
    return write_workbook_report(
        spark, options.workbooks, options.output, _build_questions(options)
    )


def _run_manager_report(spark: SparkSession, options: Options) -> DataFrame:
    """Build a per-manager summary from a Parquet table of worksheet rows."""
    return write_whole_day_report(
        spark, options.ledger, options.output, _build_questions(options)
    )


def _run_loan_report(spark: SparkSession, options: Options) -> DataFrame:
    """Build the arrears report from per-office folders of CSV exports."""
    return write_arrears_report(spark, options.exports, options.as_of, options.output)


def _run_catalog_report(spark: SparkSession, options: Options) -> DataFrame:
    """Audit, clean and explore a folder of track CSV files."""
    return write_exploration_report(
        spark, options.files, options.output, options.stop_words
    )


def _load_loans(spark: SparkSession, options: Options) -> DataFrame:
    """Load the offices' new CSV exports into typed tables."""
    return repairs.union_as_events(load_exports(spark, options.exports, options.output))


def _show_loan(spark: SparkSession, options: Options) -> DataFrame:
    """Show a loan's application, schedule and payments in chronological order."""
    return repairs.get_loan_history(read_book(spark, options.data), options.order_id)


def _merge_orders(spark: SparkSession, options: Options) -> DataFrame:
    """Merge nightly exports into the stored loans table, seeding it from ORDERS on the first run."""
    table = maintenance.get_orders_table(spark, options.table)
    maintenance.seed_orders(table, spark.read.parquet(options.orders))
    maintenance.merge_exports(table, spark.read.parquet(options.updates))
    return table.read()


def _refresh_overdue(spark: SparkSession, options: Options) -> DataFrame:
    """Update the stored overdue table with newly loaded payments, then record and show the changes."""
    book = read_book(spark, options.data)
    table = maintenance.get_overdue_table(spark, options.table)
    maintenance.seed_overdue(table, book, options.loaded_since)
    return maintenance.refresh_overdue(table, book, options.loaded_since)


def _stream_daily_payments(spark: SparkSession, options: Options) -> DataFrame:
    """Update daily totals with new payments from a feed folder."""
    payments = read_payment_stream(spark, options.feed, options.files_per_batch)
    return takings.update_daily_totals(payments, options.output).read()


def _stream_balances(spark: SparkSession, options: Options) -> DataFrame:
    """Update loan balances with new payments from a feed folder."""
    book = read_book(spark, options.data)
    payments = read_payment_stream(spark, options.feed, options.files_per_batch)
    terms = balances.build_loan_terms(book.orders, book.plan, options.as_of)
    return balances.update_balances(
        payments, options.output, terms, options.as_of
    ).read()


def _stream_workbooks(spark: SparkSession, options: Options) -> DataFrame:
    """Update monthly branch revenue with new workbooks from an inbox folder."""
    table = workbooks.update_branch_revenue(
        spark, options.inbox, options.output, options.files_per_batch
    )
    return workbooks.branch_revenue(table)


def _build_questions(options: Options) -> ReportParams:
    return ReportParams(
        **{field.name: getattr(options, field.name) for field in fields(ReportParams)}
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. The selected subcommand's handler is stored in ``run``."""
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument(
        "--rows",
        type=int,
        default=20,
        help="rows of the result to show (default: %(default)s)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *paths: str, parents: Sequence = ()
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        for path in paths:
            subparser.add_argument(path, metavar=path.upper())
        return subparser

    period_parser, as_of_parser, batch_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    for field in fields(ReportParams):
        flag = "--" + field.name.replace("_", "-")
        period_parser.add_argument(
            flag, default=field.default, help="default: %(default)s", **date_kwargs
        )
    as_of_parser.add_argument(
        "--as-of",
        required=True,
        help="the last day that the data covers",
        **date_kwargs,
    )
    batch_parser.add_argument(
        "--files-per-batch",
        type=int,
        help="default: as many as the session's byte limit allows",
    )

    query = add_command("query", _run_query, "data")
    query.add_argument(
        "name", choices=get_query_registry(), metavar="NAME", help="one of: %(choices)s"
    )
    query.add_argument(
        "--output", help="a new folder for the result and any tables written on the way"
    )
    add_command("inspect", _inspect_csv_files, "folder")
    add_command(
        "ledger-report",
        _run_ledger_report,
        "workbooks",
        "output",
        parents=[period_parser],
    )
    add_command(
        "manager-report",
        _run_manager_report,
        "ledger",
        "output",
        parents=[period_parser],
    )
    add_command(
        "loan-report", _run_loan_report, "exports", "output", parents=[as_of_parser]
    )
    catalog = add_command("catalog-report", _run_catalog_report, "files", "output")
    catalog.add_argument(
        "--stop-words", help="a Parquet table of words to leave out of the title counts"
    )
    add_command("load-loans", _load_loans, "exports", "output")
    add_command("show-loan", _show_loan, "data").add_argument(
        "order_id", type=int, metavar="ORDER_ID"
    )
    add_command("merge-orders", _merge_orders, "orders", "updates", "table")
    refresh = add_command("refresh-overdue", _refresh_overdue, "data", "table")
    refresh.add_argument(
        "--loaded-since",
        required=True,
        type=datetime.fromisoformat,
        help="time of the last refresh",
    )
    add_command(
        "stream-takings",
        _stream_daily_payments,
        "feed",
        "output",
        parents=[batch_parser],
    )
    add_command(
        "stream-balances",
        _stream_balances,
        "feed",
        "data",
        "output",
        parents=[as_of_parser, batch_parser],
    )
    add_command(
        "stream-workbooks", _stream_workbooks, "inbox", "output", parents=[batch_parser]
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command in ``arguments`` (default: ``sys.argv[1:]``) and clean up its intermediate tables."""
    options = build_parser().parse_args(arguments)
    spark = build_session()
    with scratch_space(spark):
        options.run(spark, options).show(options.rows, truncate=60)
