"""Ledger query entry points for a data folder containing ``ledger_rows`` and ``ledger_workbooks``.

Queries that write tables put them under ``output``, which defaults to a new folder on shared storage. Reruns
with the same ``output`` are idempotent: they complete any remaining work and return the same result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.ranking import with_rank
from tallyhouse.plans.ledger import audits, bonuses, inbox, reports, sales, sheets
from tallyhouse.plans.ledger.questions import ReportParams
from tallyhouse.sources.archives import ensure_restored
from tallyhouse.sources.folders import publish_table
from tallyhouse.sources.reports import save_report_table
from tallyhouse.sources.tables import read_table, get_table_path
from tallyhouse.workspace import new_scratch_folder, materialize_to_parquet

ASKED = ReportParams()


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ledger_rows")


def _read_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.normalize(_rows(spark, data_dir))


def _restore_inbox(spark: SparkSession, data_dir: str, output: str) -> str:
    return ensure_restored(
        spark, data_dir, "ledger_workbooks", output, inbox.restore_workbooks
    )


def _load_workbooks(
    spark: SparkSession, data_dir: str, output: str, extras: bool = False
) -> DataFrame:
    """Materialize a single scan of all workbooks and record the unreadable ones under ``output``."""
    scanned_df = materialize_to_parquet(
        inbox.scan_inbox(spark.read, _restore_inbox(spark, data_dir, output), extras),
        "workbook-rows",
    )
    publish_table(inbox.get_unreadable_workbooks(scanned_df), f"{output}/unreadable")
    return scanned_df


def ledger_workbook_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full report on branch workbooks: revenue, sales by manager, deal mix, documents and commission."""
    output = output or new_scratch_folder(spark, "ledger-report")
    return reports.write_workbook_report(
        spark, _restore_inbox(spark, data_dir, output), output
    )


def ledger_whole_day_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report each manager's July revenue, September sales, and commission on contracts received from 2 July 2021 on."""
    ledger_path = get_table_path(data_dir, "ledger_rows")
    summary_df = reports.write_whole_day_report(
        spark, ledger_path, output or new_scratch_folder(spark, "ledger-report")
    )
    return summary_df.withColumnsRenamed(
        {"revenue": "july_revenue", "takings": "september_takings"}
    )


def ledger_workbook_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return typed workbook rows with their file ID and row number, recording unreadable files separately."""
    scanned_df = _load_workbooks(
        spark, data_dir, output or new_scratch_folder(spark, "workbook-scan")
    )
    return inbox.get_sheet_rows(scanned_df).select(
        "file_id", "row_no", *sheets.DEAL_SCHEMA.names
    )


def ledger_extra_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the deals from every workbook, including non-empty columns beyond the standard seven."""
    output = output or new_scratch_folder(spark, "workbook-scan")
    deals_df = inbox.get_deals_with_extras(
        _load_workbooks(spark, data_dir, output, extras=True)
    )
    return publish_table(deals_df, f"{output}/deals_with_extras")


def ledger_empty_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count missing values per sheet and column, and write the ledger without its entirely empty columns."""
    rows_df = _rows(spark, data_dir)
    missing_counts_df = sheets.missing_cells(rows_df)
    empty_cols = (
        missing_counts_df.filter("empty_everywhere")
        .agg(F.collect_set("column_name"))
        .first()[0]
    )
    save_report_table(rows_df.drop(*empty_cols), "ledger_rows", output, data_dir)
    return missing_counts_df


def ledger_label_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the distinct values of status, deal type and document state."""
    return sheets.profile_label_values(
        sheets.extract_undated_deals(_rows(spark, data_dir))
    )


def ledger_sheet_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each cleaned sheet's first five deals, last five deals and two slices from the middle."""
    preview_df = sheets.preview_deals(
        _read_deals(spark, data_dir), slices=[range(125, 130), range(255, 258)]
    )
    return preview_df.select(
        "row_id",
        "excerpt",
        "sheet_id",
        "deal_no",
        "client_id",
        "deal_sum",
        "status",
        "report_date",
    )


def ledger_section_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet's month headings with their reporting periods and row ranges."""
    return sheets.get_section_ranges(_rows(spark, data_dir))


def ledger_normalize(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Normalize the sheets into one deals table with report dates, then write and return it."""
    return save_report_table(_read_deals(spark, data_dir), "deals", output, data_dir)


def ledger_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute July 2021 revenue, excluding overdue deals."""
    return sales.compute_revenue(_read_deals(spark, data_dir), ASKED.revenue_month)


def ledger_revenue_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running total of July 2021 revenue over deals in sheet order."""
    return sales.revenue_curve(_read_deals(spark, data_dir), ASKED.revenue_month)


def ledger_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month revenue trend."""
    return sales.compute_revenue_trend(_read_deals(spark, data_dir))


def ledger_manager_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank managers by total sales in September 2021."""
    return with_rank(
        sales.sum_sales_by_manager(_read_deals(spark, data_dir), ASKED.ranking_month),
        "takings",
        "sale",
    )


def ledger_deal_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank October 2021 deal types by descending frequency."""
    counts_df = sales.count_by_label(
        _read_deals(spark, data_dir), "new_current", ASKED.deal_mix_month
    )
    return with_rank(counts_df, "deals", "new_current")


def ledger_document_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the document states of June 2021 deals by descending frequency."""
    counts_df = sales.count_by_label(
        _read_deals(spark, data_dir), "document_state", ASKED.documents_month
    )
    return with_rank(counts_df, "deals", "document_state")


def ledger_originals_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count original contracts by report month and receipt month."""
    return sales.count_originals_received(_read_deals(spark, data_dir))


def ledger_receipt_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each deal's contract receipt date with its report month and 1 July 2021."""
    return bonuses.classify_receipt_timing(_read_deals(spark, data_dir), ASKED.cutoff)


def ledger_new_deals_eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new, paid deals reported before July 2021 whose contract was received in the report month."""
    eligible_df = bonuses.new_deals_eligible(_read_deals(spark, data_dir), ASKED.cutoff)
    return eligible_df.select(
        "row_id",
        "sheet_id",
        "client_id",
        "sale",
        "deal_sum",
        "report_date",
        "receiving_date",
    )


def ledger_carryover_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ongoing deals reported before the start of July 2021 and received after it, with their commission."""
    carryover_df = bonuses.get_carryover_deals(
        _read_deals(spark, data_dir), ASKED.cutoff
    )
    return carryover_df.select(
        "row_id",
        "sheet_id",
        "sale",
        "deal_sum",
        "report_date",
        "receiving_date",
        "commission",
    )


def ledger_carryover_commission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each manager's commission on ongoing deals carried over as of 1 July 2021."""
    return bonuses.carryover_commission(_read_deals(spark, data_dir), ASKED.cutoff)


def ledger_bonus_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each manager's outstanding bonus as of 1 July 2021 under the full rule."""
    return bonuses.compute_bonus_balance(_read_deals(spark, data_dir), ASKED.cutoff)


def ledger_bonus_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accrued, paid and outstanding bonuses per manager and month."""
    return bonuses.compute_bonus_rollforward(_read_deals(spark, data_dir))


def ledger_client_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue concentration among the largest clients."""
    return sales.compute_client_concentration(
        sheets.extract_undated_deals(_rows(spark, data_dir))
    )


def ledger_client_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue for each monthly cohort of new clients."""
    return sales.compute_client_retention(_read_deals(spark, data_dir))


def ledger_double_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate deals within the same sheet and month."""
    return audits.find_duplicate_deals(_read_deals(spark, data_dir))


def ledger_bonus_after_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impact of misspelled labels on each manager's bonus."""
    return audits.compare_bonus_after_repair(_read_deals(spark, data_dir))


def ledger_workbook_restatements(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find months whose deal count or revenue changed when a branch resubmitted its workbook."""
    return audits.find_restatements(
        _load_workbooks(
            spark, data_dir, output or new_scratch_folder(spark, "workbook-scan")
        )
    )
