"""Ledger report jobs: one reads branch workbooks, the other an existing table of sheet rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import COMMISSION_TYPE, total
from tallyhouse.operators.cleaning import drop_empty_columns
from tallyhouse.operators.joins import Lookup, union_all
from tallyhouse.operators.quality import summarize_tables
from tallyhouse.plans.ledger import bonuses, inbox, sales, sheets
from tallyhouse.plans.ledger.bonuses import BonusRates
from tallyhouse.plans.ledger.questions import ReportParams
from tallyhouse.sources.reports import ReportFolder


def write_workbook_report(
    spark: SparkSession,
    folder: str,
    output: str,
    params: ReportParams = ReportParams(),
    rates: BonusRates = BonusRates(),
) -> DataFrame:
    """Build the ledger report from each branch's latest readable workbook in ``folder``.

    Writes ``workbook_rows``, ``unreadable``, ``deals``, ``missing_values``, ``revenue_curve`` and ``answers``
    under ``output``, and returns ``answers``.
    """
    report = ReportFolder(spark, output, folder, (params, rates))
    scanned_df = report.table(
        "workbook_rows", lambda: inbox.scan_inbox(spark.read, folder)
    )
    current_rows_df = inbox.get_current_sheets(
        scanned_df, Lookup(inbox.get_latest_versions(scanned_df), "path")
    )
    deals_df = report.table("deals", lambda: sheets.normalize(current_rows_df))
    output_tables = report.tables(
        {
            "answers": lambda: compute_answers(deals_df, params, rates),
            "revenue_curve": lambda: sales.revenue_curve(
                deals_df, params.revenue_month
            ),
            "missing_values": lambda: summarize_tables(
                {"before_cleaning": current_rows_df, "after_cleaning": deals_df}
            ),
            "unreadable": lambda: inbox.get_unreadable_workbooks(scanned_df),
        }
    )
    return output_tables["answers"]


def compute_answers(
    deals_df: DataFrame,
    params: ReportParams = ReportParams(),
    rates: BonusRates = BonusRates(),
) -> DataFrame:
    """Compute all report metrics as one long-format table of ``question``, ``item`` and ``answer``."""

    def to_long_format(
        metric_name: str, df: DataFrame, item: Column, value_col: str
    ) -> DataFrame:
        metric_df = df.select(
            F.lit(f"ledger_{metric_name}"), item, F.col(value_col).cast(COMMISSION_TYPE)
        )
        return metric_df.toDF("question", "item", "answer")

    manager_sales_df = sales.sum_sales_by_manager(deals_df, params.ranking_month)
    deal_mix_df = sales.count_by_label(deals_df, "new_current", params.deal_mix_month)
    document_counts_df = sales.count_by_label(
        deals_df, "document_state", params.documents_month
    )
    eligible_count_df = (
        bonuses.new_deals_eligible(deals_df, params.cutoff).groupBy().count()
    )
    carryover_df = bonuses.carryover_commission(deals_df, params.cutoff, rates)
    return union_all(
        [
            to_long_format(
                "revenue",
                sales.compute_revenue(deals_df, params.revenue_month),
                F.lit("total"),
                "revenue",
            ),
            to_long_format(
                "manager_ranking", manager_sales_df, F.col("sale"), "takings"
            ),
            to_long_format("deal_mix", deal_mix_df, F.col("new_current"), "deals"),
            to_long_format(
                "document_counts", document_counts_df, F.col("document_state"), "deals"
            ),
            to_long_format(
                "new_deals_eligible", eligible_count_df, F.lit("total"), "count"
            ),
            to_long_format(
                "carryover_commission", carryover_df, F.col("sale"), "commission"
            ),
        ]
    )


def write_whole_day_report(
    spark: SparkSession,
    ledger_path: str,
    output: str,
    params: ReportParams = ReportParams(),
    rates: BonusRates = BonusRates(),
) -> DataFrame:
    """Build the per-manager report from Parquet at ``ledger_path``, applying the cutoff at day granularity.

    Writes ``deals`` (with ``current_year`` and ``current_month``) and ``answers`` under ``output``, and returns
    ``answers``. Extra ledger columns are retained in ``deals`` unless they are entirely empty.
    """

    def build_deals() -> DataFrame:
        rows_df = drop_empty_columns(
            spark.read.parquet(str(ledger_path)),
            keep=[*sheets.POSITION_COLUMNS, *sheets.DEAL_SCHEMA.names],
        )
        period_cols = {
            "current_year": F.year("report_date"),
            "current_month": F.month("report_date"),
        }
        return sheets.normalize(rows_df, extra_cells=True).withColumns(period_cols)

    report = ReportFolder(spark, output, ledger_path, (params, rates))
    deals_df = report.table("deals", build_deals)
    return report.table(
        "answers", lambda: summarize_by_manager(deals_df, params, rates)
    )


def summarize_by_manager(
    deals_df: DataFrame,
    params: ReportParams = ReportParams(),
    rates: BonusRates = BonusRates(),
) -> DataFrame:
    """Aggregate ``revenue``, total sales (``takings``) and carryover ``commission`` per manager.

    Revenue and sales each use their month in ``params``. Commission applies the cutoff at day granularity.
    """
    deal_sum = F.col("deal_sum")
    is_revenue = sales.is_reported_in(params.revenue_month) & sales.is_not_overdue()
    is_carryover = bonuses.is_carried_over(params.cutoff, whole_days=True)
    return (
        deals_df.filter(F.col("sale").isNotNull())
        .groupBy("sale")
        .agg(
            total(F.when(is_revenue, deal_sum)).alias("revenue"),
            total(F.when(sales.is_reported_in(params.ranking_month), deal_sum)).alias(
                "takings"
            ),
            total(F.when(is_carryover, rates.on_ongoing()), COMMISSION_TYPE).alias(
                "commission"
            ),
        )
    )
