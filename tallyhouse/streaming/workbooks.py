"""Monthly revenue per branch, updated incrementally as workbooks arrive in the inbox."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import settings
from tallyhouse.functions.money import total
from tallyhouse.operators.joins import Lookup
from tallyhouse.plans.ledger import inbox, sales, sheets
from tallyhouse.session import run_concurrently, temporary_defaults
from tallyhouse.sources import folders
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.streaming.runner import drain, file_stream
from tallyhouse.workspace import materialize

REVENUE_SCHEMA = (
    "branch_code string, sent_at timestamp_ntz, file_id bigint, path string, "
    "report_date date, deals bigint, revenue decimal(28,2)"
)

# Parsing a workbook takes far longer than fetching it, so skip block locations when listing files.
_WITHOUT_LOCATIONS = {"spark.sql.sources.ignoreDataLocality": "true"}


def get_revenue_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of each branch's workbook version and monthly revenue. Read it with :func:`branch_revenue`."""
    return KeyedTable(
        spark, f"{output}/branch_revenue", REVENUE_SCHEMA, ["branch_code"]
    )


def read_workbook_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the :func:`inbox.scan_inbox` rows for workbooks arriving under ``folder``."""
    with temporary_defaults(spark, _WITHOUT_LOCATIONS):
        return inbox.scan_inbox(file_stream(spark, files_per_batch), folder)


def update_branch_revenue(
    spark: SparkSession,
    source: str | DataFrame,
    output: str,
    files_per_batch: int | None = None,
) -> KeyedTable:
    """Upsert new workbooks into the table from :func:`get_revenue_table` under ``output``, and return it.

    A readable workbook replaces all of its branch's rows if it is newer than the stored version, so arrival
    order doesn't matter. Unreadable workbooks are recorded in ``output/unreadable`` and leave the table unchanged.

    ``source`` is the inbox path. To save a file listing on each repeated call, pass the stream from
    :func:`read_workbook_stream` instead; that stream's own ``files_per_batch`` then applies.
    """
    stream = (
        source
        if isinstance(source, DataFrame)
        else read_workbook_stream(spark, source, files_per_batch)
    )
    table = get_revenue_table(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Small files yield only a few workbooks per partition, too little data for the stages after parsing.
        scanned = materialize(batch_df).coalesce(settings.get_shuffle_partitions(spark))
        run_concurrently(
            spark,
            [
                lambda: folders.publish_batch(
                    inbox.get_unreadable_workbooks(scanned),
                    f"{output}/unreadable",
                    batch_id,
                ),
                lambda: table.merge(
                    f"batch-{batch_id}", _build_replacement_rows(scanned, table)
                ),
            ],
        )

    with temporary_defaults(spark, _WITHOUT_LOCATIONS):
        drain(stream, output, process_batch)
    return table


def _build_replacement_rows(scanned: DataFrame, table: KeyedTable) -> DataFrame:
    """Build monthly rows for branches whose latest workbook in this batch is newer than the stored version."""
    version = F.struct(*inbox.VERSION_COLUMNS)
    stored_versions = (
        table.read().groupBy("branch_code").agg(F.max(version).alias("stored"))
    )
    # Stored versions and monthly revenue grow with the branch count, so hint sort-merge joins to avoid broadcasts.
    incoming_versions = inbox.get_latest_versions(scanned).join(
        stored_versions.hint("merge"), "branch_code", "left"
    )
    newer_versions = Lookup(
        incoming_versions.filter(
            F.col("stored").isNull() | (version > F.col("stored"))
        ).drop("stored"),
        "path",
    )

    monthly_revenue = (
        sheets.normalize(inbox.get_current_sheets(scanned, newer_versions))
        .filter(F.col("report_date").isNotNull())
        .groupBy(F.col("sheet_id").alias("branch_code"), "report_date")
        .agg(
            F.count("*").alias("deals"),
            total(F.when(sales.is_not_overdue(), F.col("deal_sum"))).alias("revenue"),
        )
    )
    # A workbook with no monthly data keeps one row with a null date, so its version is still recorded.
    return newer_versions.rows.join(
        monthly_revenue.hint("merge"), "branch_code", "left"
    )


def branch_revenue(table: KeyedTable) -> DataFrame:
    """Return total ``deals`` and ``revenue`` per branch and month, with the current workbook's ``file_id``."""
    monthly_revenue = table.read().filter(F.col("report_date").isNotNull())
    return monthly_revenue.select(
        "branch_code", "report_date", "file_id", "deals", "revenue"
    )
