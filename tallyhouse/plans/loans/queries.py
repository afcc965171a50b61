"""Loan analysis queries that run on a data directory containing the ``loan_*`` tables.

Queries that write tables store them under ``output``, which defaults to a new directory on shared storage. Rerunning
a query with the same ``output`` resumes any unfinished work and returns the same result.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.series import month_ends
from tallyhouse.plans.loans import (
    ageing,
    arrears,
    exports,
    interest,
    maintenance,
    repairs,
    repayment,
    reports,
    reversals,
    risk,
    trends,
)
from tallyhouse.plans.loans.book import (
    LoanBook,
    Repayments,
    assess_instalments,
    get_overdue_instalments,
    join_payments_as_of,
    compute_shortfalls,
)
from tallyhouse.sources.archives import ensure_restored
from tallyhouse.sources.delimited import infer_column_types
from tallyhouse.sources.reports import ReportFolder, save_report_table
from tallyhouse.sources.tables import read_table
from tallyhouse.workspace import materialize, new_scratch_folder

BOOKS_OPENED = date(2022, 6, 1)
FORECAST_FROM = date(2022, 11, 1)
LAST_REFRESH = date(2022, 12, 1)
AS_OF = date(2022, 12, 8)


def read_book(spark: SparkSession, data_dir: str) -> LoanBook:
    """Read the orders, plan and payments tables in ``data_dir`` into a ``LoanBook``."""
    return LoanBook(
        **{
            name: read_table(spark, data_dir, f"loan_{name}")
            for name in ("orders", "plan", "payments")
        }
    )


def _read_book_to_date(spark: SparkSession, data_dir: str) -> LoanBook:
    return read_book(spark, data_dir).through(AS_OF)


def _read_repayments(spark: SparkSession, data_dir: str) -> Repayments:
    return Repayments(
        **{
            name: read_table(spark, data_dir, f"loan_{name}")
            for name in ("plan", "payments")
        }
    )


def _load_overdue(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_overdue_instalments(read_book(spark, data_dir))


def _load_overdue_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    book = read_book(spark, data_dir)
    return arrears.find_overdue_runs(
        get_overdue_instalments(book), book.has_long_schedule
    )


def _load_daily_arrears(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.compute_daily_arrears(
        get_overdue_instalments(_read_book_to_date(spark, data_dir)), AS_OF
    )


def _read_unit_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_unit_reports")


def _restore_exports(spark: SparkSession, data_dir: str, output: str) -> str:
    return ensure_restored(
        spark, data_dir, "loan_files", output, exports.restore_exports
    )


def loan_arrears_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline on the offices' CSV exports and return the daily trend of overdue instalments."""
    output = output or new_scratch_folder(spark, "loan-report")
    return reports.write_arrears_report(
        spark, _restore_exports(spark, data_dir, output), AS_OF, output
    )


def loan_folder_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the offices' CSV exports into three typed tables and return their union. Invalid lines are quarantined."""
    output = output or new_scratch_folder(spark, "loan-tables")
    tables = exports.load_exports(
        spark, _restore_exports(spark, data_dir, output), output
    )
    return repairs.union_as_events(tables).select("folder", *repairs.EVENT_COLUMNS)


def loan_export_rejections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count rejected export lines by office and rejection reason."""
    output = output or new_scratch_folder(spark, "loan-tables")
    exports.load_exports(spark, _restore_exports(spark, data_dir, output), output)
    return exports.count_rejections(spark, output)


def loan_csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV export's column types, showing where malformed values turn a numeric column into a string."""
    return infer_column_types(
        read_table(spark, data_dir, "loan_files"), "file_id", "file_text"
    )


def loan_amounts_in_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each CSV export's amounts to integer cents and count those with floating-point error."""
    return exports.convert_amounts_to_cents(read_table(spark, data_dir, "loan_files"))


def loan_orders_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the nightly exports into the stored orders table, one batch at a time, and return the table."""
    output = output or new_scratch_folder(spark, "loan-tables")
    table = maintenance.get_orders_table(spark, f"{output}/orders")
    maintenance.seed_orders(table, read_table(spark, data_dir, "loan_orders"))
    maintenance.merge_exports(table, read_table(spark, data_dir, "loan_order_updates"))
    return table.read().select(
        "order_id", *maintenance.LOAN_STATE_COLUMNS, "exported_at"
    )


def loan_overdue_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the stored overdue table with payments loaded since 1 December 2022 and return the change log."""
    book = read_book(spark, data_dir)
    output = output or new_scratch_folder(spark, "loan-tables")
    table = maintenance.get_overdue_table(spark, f"{output}/overdue")
    maintenance.seed_overdue(table, book, LAST_REFRESH)
    maintenance.refresh_overdue(table, book, LAST_REFRESH)
    return maintenance.read_change_log(table)


def loan_payment_reversals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each negative payment's match status, and write the payments and arrears excluding reversal pairs."""
    report = ReportFolder(
        spark, output or new_scratch_folder(spark, "reversals"), data_dir
    )
    journal = read_table(spark, data_dir, "loan_payment_journal")

    def get_reversals_table(payments: DataFrame) -> DataFrame:
        return report.table("reversals", lambda: reversals.pair_reversals(payments))

    # Write reversals to separate files so that scans filtering for them can skip all other files.
    booked_payments = report.split_table(
        "booked_payments",
        lambda: reversals.booked_payments(journal).withColumn(
            "is_reversal", reversals.is_reversal()
        ),
        flag="is_reversal",
    )
    cleared_payments = report.split_table(
        "cleared_payments",
        lambda: reversals.flag_reversal_involvement(booked_payments),
        flag="is_involved",
        revise=lambda flagged: reversals.cleared_payments(
            flagged, get_reversals_table(flagged)
        ),
    )
    orders, plan = (
        read_table(spark, data_dir, name) for name in ("loan_orders", "loan_plan")
    )
    book = LoanBook(orders=orders, plan=plan, payments=cleared_payments).through(AS_OF)
    overdue_columns = ["order_id", "plan_at", "shortfall"]
    report.table(
        "cleared_overdue",
        lambda: assess_instalments(book).filter("is_overdue").select(*overdue_columns),
    )
    return get_reversals_table(booked_payments)


def loan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check key uniqueness and referential integrity of the three loan tables."""
    book = read_book(spark, data_dir)
    return repairs.audit_keys(book.orders, book.plan, book.payments)


def loan_reported_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows for loans reported as having a schedule entered in cents."""
    return repairs.get_reported_loan_events(
        read_book(spark, data_dir), _read_unit_reports(spark, data_dir)
    )


def loan_plan_rescale(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the reported loans' totals from cents to currency units and write the schedule as a new table."""
    repaired = repairs.rescale_plan(
        read_table(spark, data_dir, "loan_plan"), _read_unit_reports(spark, data_dir)
    )
    return save_report_table(repaired, "loan_plan", output, data_dir)


def loan_unit_error_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loans whose scheduled total is at least 50 times the principal."""
    orders, plan = (
        read_table(spark, data_dir, name) for name in ("loan_orders", "loan_plan")
    )
    return repairs.find_unit_error_suspects(
        orders, plan, _read_unit_reports(spark, data_dir)
    )


def loan_paid_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instalment with the total paid as of its due date, including loans with no payments."""
    return join_payments_as_of(_read_repayments(spark, data_dir))


def loan_shortfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amount due minus amount paid for each instalment with at least one prior payment."""
    return compute_shortfalls(_read_repayments(spark, data_dir))


def loan_overdue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the table of overdue instalments."""
    return save_report_table(
        _load_overdue(spark, data_dir), "overdue", output, data_dir
    )


def loan_overdue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count overdue instalments and affected loans by loan status (open or closed)."""
    return arrears.count_overdue(_load_overdue(spark, data_dir))


def loan_shortfall_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of overdue amounts with a bin width of 250, by loan status (open or closed)."""
    return arrears.compute_shortfall_histogram(_load_overdue(spark, data_dir))


def loan_shortfall_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean and percentiles of overdue amounts by loan status (open or closed)."""
    return arrears.shortfall_stats(_load_overdue(spark, data_dir))


def loan_shortfall_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of overdue amounts by loan status (open or closed)."""
    return arrears.estimate_shortfall_percentiles(_load_overdue(spark, data_dir))


def loan_first_overdue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loans by the position of their first overdue instalment in the schedule."""
    return arrears.count_by_first_overdue(_load_overdue(spark, data_dir))


def loan_consecutive_overdue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count consecutive overdue instalments, merging each loan's separate runs."""
    return arrears.count_consecutive_overdue(_load_overdue_runs(spark, data_dir))


def loan_longest_overdue_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each loan's longest run of consecutive overdue instalments."""
    return arrears.find_longest_runs(_load_overdue_runs(spark, data_dir))


def loan_daily_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of overdue instalments per due date, with a moving average."""
    trend = trends.add_moving_averages(_load_daily_arrears(spark, data_dir))
    return trend.select(
        "due_date", "instalments", F.col("instalments_mean").alias("rolling_mean")
    )


def loan_daily_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overdue amount per due date, with a moving average."""
    trend = trends.add_moving_averages(_load_daily_arrears(spark, data_dir))
    return trend.select(
        "due_date", "amount", F.col("amount_mean").alias("rolling_mean")
    )


def loan_peak_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the due date on which the overdue amount peaks."""
    return trends.find_peak_date(_load_daily_arrears(spark, data_dir))


def loan_peak_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all schedule rows of the loans that drive the arrears peak, with each loan's principal."""
    book = read_book(spark, data_dir)
    overdue = materialize(
        get_overdue_instalments(book.through(AS_OF)).select(
            "order_id", "plan_at", "shortfall"
        )
    )
    return trends.peak_drilldown(overdue, book, AS_OF)


def loan_trend_after_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily arrears before and after repairing the reported schedules."""
    return repairs.compare_trend_after_repair(
        read_book(spark, data_dir), _read_unit_reports(spark, data_dir), AS_OF
    )


def loan_overdue_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of due instalments that are overdue, including loans with no payments."""
    return trends.compute_overdue_rate(
        assess_instalments(_read_book_to_date(spark, data_dir)), AS_OF
    )


def loan_month_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize disbursements, payments and arrears by day of the month."""
    book = _read_book_to_date(spark, data_dir)
    return trends.summarize_by_day_of_month(assess_instalments(book), book, AS_OF)


def loan_vintage_arrears(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrears by disbursement month and instalment number."""
    return trends.compute_vintage_arrears(
        assess_instalments(_read_book_to_date(spark, data_dir)), AS_OF
    )


def loan_arrears_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loan book's total outstanding arrears at the end of each day."""
    return trends.compute_outstanding_arrears(
        read_book(spark, data_dir), BOOKS_OPENED, AS_OF
    )


def loan_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize open loans and their arrears by days past due at each month end."""
    return ageing.compute_ageing(
        read_book(spark, data_dir), month_ends(BOOKS_OPENED, AS_OF)
    )


def loan_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of loans that recover, close or become more delinquent between consecutive month ends."""
    return ageing.compute_roll_rates(
        read_book(spark, data_dir), month_ends(BOOKS_OPENED, AS_OF)
    )


def loan_arrears_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the arrears trend over the full period and over the last 30 days."""
    return trends.fit_trend(_load_daily_arrears(spark, data_dir), AS_OF)


def loan_closing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize closed loans by timing (early, on time or late) and payment style (one payment or several)."""
    return repayment.summarize_closing_patterns(read_book(spark, data_dir))


def loan_repayment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative scheduled and paid shares, and the lump-sum count, for each tenth of the loan term."""
    return repayment.compute_repayment_profile(read_book(spark, data_dir), AS_OF)


def loan_cure_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each overdue instalment took to cure, or how long it has been outstanding."""
    book = _read_book_to_date(spark, data_dir)
    return repayment.compute_cure_times(assess_instalments(book), book, AS_OF)


def loan_implied_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily interest factor implied by each loan's schedule."""
    return interest.compute_implied_rates(
        *(read_table(spark, data_dir, name) for name in ("loan_orders", "loan_plan"))
    )


def loan_paying_loans_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct paying loans per day and over a trailing 30-day window."""
    return repayment.estimate_paying_loans(read_table(spark, data_dir, "loan_payments"))


def loan_overdue_risk_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the predicted overdue probability and actual outcome of each instalment due from 1 November 2022."""
    report = ReportFolder(spark, output or new_scratch_folder(spark, "risk"), data_dir)
    return risk.forecast_overdue(
        read_book(spark, data_dir), FORECAST_FROM, AS_OF, f"{report.path}/model"
    )
