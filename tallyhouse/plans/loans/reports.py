"""End-to-end loan pipeline, from the offices' CSV exports to the daily arrears trend."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.loans import arrears, exports, repairs, trends
from tallyhouse.plans.loans.book import LoanBook, get_overdue_instalments
from tallyhouse.sources.reports import ReportFolder


def write_arrears_report(
    spark: SparkSession, export_dir: str, as_of: date, output: str
) -> DataFrame:
    """Load the exports under ``export_dir``, write the analyses under ``output``, and return ``daily_trend``.

    Writes the loaded tables and their ``rejected`` lines, plus ``key_audit``, ``loans``, ``overdue``,
    ``overdue_counts``, ``shortfall_histogram``, ``shortfall_stats``, ``first_overdue``, ``consecutive_overdue``
    and ``peak_drilldown``. Only the trend and its peak are cut off at ``as_of``; the rest include future instalments.
    """
    report = ReportFolder(spark, output, export_dir, as_of)
    source_tables = report.group(
        exports.TABLE_NAMES,
        lambda: exports.build_typed_tables(
            exports.scan_exports(spark.read, export_dir), export_dir
        ),
    )
    orders, plan, payments = (
        source_tables[name].drop("folder") for name in ("orders", "plan", "payments")
    )
    # An export may contain duplicate loans. Deduplicate by keeping the latest timestamps and the largest amount.
    max_exprs = [F.max(name).alias(name) for name in orders.drop("order_id").columns]
    loans = report.table("loans", lambda: orders.groupBy("order_id").agg(*max_exprs))
    book = LoanBook(orders=loans, plan=plan, payments=payments)

    overdue = report.table("overdue", lambda: get_overdue_instalments(book))
    report_tables = report.tables(
        {
            "peak_drilldown": lambda: trends.peak_drilldown(overdue, book, as_of),
            "key_audit": lambda: repairs.audit_keys(orders, plan, payments),
            "shortfall_stats": lambda: arrears.shortfall_stats(overdue),
            "first_overdue": lambda: arrears.count_by_first_overdue(overdue),
            "consecutive_overdue": lambda: arrears.count_consecutive_overdue(
                arrears.find_overdue_runs(overdue, book.has_long_schedule)
            ),
            "daily_trend": lambda: trends.add_moving_averages(
                trends.compute_daily_arrears(overdue, as_of)
            ),
            "overdue_counts": lambda: arrears.count_overdue(overdue),
            "shortfall_histogram": lambda: arrears.compute_shortfall_histogram(overdue),
        }
    )
    return report_tables["daily_trend"]
