"""Ingestion of branch workbooks from the inbox folder.

Files are named ``<branch>__<time sent>__<number>.xlsx``, such as ``north__2022-08-01T09-30-00__17.xlsx``. For
any other name, the file stem is used as the branch code and the modification time as the time sent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.operators.joins import Lookup
from tallyhouse.plans.ledger.sheets import DEAL_SCHEMA, normalize
from tallyhouse.sources import archives
from tallyhouse.sources.workbooks import scan_workbooks

# Maps deal column names to sheet headers where the two differ.
HEADERS = {
    "deal_sum": "sum",
    "new_current": "new/current",
    "document_state": "document",
}
# Sort key for a branch's workbook versions; the highest is the current version.
VERSION_COLUMNS = ("sent_at", "file_id", "path")

_FILE_NAME_PATTERN = (
    r"/([^/]+)__(\d{4}-\d\d-\d\d)T(\d\d-\d\d-\d\d(?:\.\d+)?)__(-?\d+)\.xlsx\z"
)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def restore_workbooks(
    archive: DataFrame, folder: str, under: Column | None = None
) -> None:
    """Restore an archive of ``file_id``, ``branch_code``, ``sent_at`` and ``file_bytes`` rows to an inbox folder.

    ``under`` optionally gives the inbox subfolder for each workbook.
    """
    sent_at_str = F.translate(F.col("sent_at").cast("string"), " :", "T-")
    file_name = F.format_string(
        "%s__%s__%d.xlsx",
        archives.to_path_name(F.col("branch_code")),
        sent_at_str,
        "file_id",
    )
    path = F.concat_ws(
        "/",
        F.lit(under),
        archives.build_subfolder_path(F.col("file_id"), archive.count()),
        file_name,
    )
    archives.restore_files(archive, path, F.col("file_bytes"), folder)
    archives.record_long_names(archive, "branch_code", folder)


def scan_inbox(
    reader: DataFrameReader | DataStreamReader, folder: str, extras: bool = False
) -> DataFrame:
    """Return the sheet rows and per-file status rows from :func:`scan_workbooks`, with branch and version columns."""
    binary_reader = reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    files_df = binary_reader.load(
        str(folder), pathGlobFilter="*.xlsx", recursiveFileLookup=True
    )
    branch, sent_date, sent_time, file_number = (
        F.nullif(F.regexp_extract("path", _FILE_NAME_PATTERN, n), F.lit(""))
        for n in (1, 2, 3, 4)
    )
    sent_at = F.concat(
        sent_date, F.lit(" "), F.translate(sent_time, "-", ":")
    ).try_cast("timestamp_ntz")
    stem = F.regexp_extract("path", r"([^/]*)\.xlsx\z", 1)
    workbooks_df = files_df.select(
        "path",
        F.coalesce(archives.from_path_name(branch), stem).alias("branch_code"),
        F.coalesce(sent_at, F.col("modificationTime").cast("timestamp_ntz")).alias(
            "sent_at"
        ),
        F.coalesce(file_number.try_cast("bigint"), F.xxhash64("path")).alias("file_id"),
        "content",
    )
    return scan_workbooks(
        archives.resolve_long_names(workbooks_df, "branch_code", folder),
        DEAL_SCHEMA,
        HEADERS,
        extras,
    )


def get_sheet_rows(scanned_df: DataFrame) -> DataFrame:
    """Return the rows of all readable workbooks, including section headings."""
    return scanned_df.filter(F.col("row_no").isNotNull()).drop("problem")


def get_deals_with_extras(scanned_df: DataFrame) -> DataFrame:
    """Return the deals from workbooks scanned with ``extras``. Any row with a non-null extra cell counts as a deal."""
    has_extra = F.when(
        F.exists("extra_cells", lambda cell: cell.isNotNull()), True
    ).alias("has_extra")
    extra_cols = ["extra_names", "extra_cells"]
    rows_df = get_sheet_rows(scanned_df).select(
        "file_id", "row_no", *DEAL_SCHEMA.names, has_extra, *extra_cols
    )
    deals_df = normalize(
        rows_df.withColumnsRenamed({"file_id": "sheet_id", "row_no": "row_id"}),
        notes=extra_cols,
    )
    position_cols = [
        F.col("sheet_id").alias("file_id"),
        F.col("row_id").alias("row_no"),
    ]
    return deals_df.select(
        *position_cols, *DEAL_SCHEMA.names, "report_date", *extra_cols
    )


def get_unreadable_workbooks(scanned_df: DataFrame) -> DataFrame:
    """Return the workbooks that could not be read, with the failure ``reason``."""
    failed_df = scanned_df.filter(F.col("problem").isNotNull())
    return failed_df.select(
        "branch_code", *VERSION_COLUMNS, F.col("problem").alias("reason")
    )


def get_readable_workbooks(scanned_df: DataFrame) -> DataFrame:
    """Return the workbooks that were read successfully, including empty ones."""
    return scanned_df.filter(
        F.col("row_no").isNull() & F.col("problem").isNull()
    ).select("branch_code", *VERSION_COLUMNS)


def get_latest_versions(scanned_df: DataFrame) -> DataFrame:
    """Return the latest readable workbook version for each branch."""
    latest_df = (
        get_readable_workbooks(scanned_df)
        .groupBy("branch_code")
        .agg(F.max(F.struct(*VERSION_COLUMNS)).alias("version"))
    )
    return latest_df.select("branch_code", "version.*")


def get_current_sheets(scanned_df: DataFrame, versions: Lookup) -> DataFrame:
    """Return the rows of one workbook per branch, matched on ``path``, using the branch code as ``sheet_id``."""
    current_rows_df = versions.join(get_sheet_rows(scanned_df), "left_semi")
    return current_rows_df.select(
        F.col("row_no").alias("row_id"),
        F.col("branch_code").alias("sheet_id"),
        *DEAL_SCHEMA.names
    )
