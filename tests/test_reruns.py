"""Tests for queries that write tables: output contents, recovery from interruption and idempotent reruns."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse.cli import get_query_registry
from tallyhouse.plans.catalog import sql as catalog_sql
from tallyhouse.plans.ledger import sql as ledger_sql
from tallyhouse.plans.loans import sql as loan_sql
from tallyhouse.sources.archives import build_subfolder_path
from tallyhouse.streaming import sql as stream_sql
from tests.samples import LONG_NAME, generate_messy_tables, write_data_folder
from tests.spreadsheets import HEADER, build_workbook
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    run_duckdb_sql,
    interrupt_before_publish,
)

QUERIES = get_query_registry()
JULY = "2021-07-01"
# Query name -> (table whose publish is interrupted, expected result as SQL or rows).
JOBS = {
    "loan_folder_load": ("plan/batch=0", loan_sql.FOLDER_LOAD_SQL),
    "loan_export_rejections": ("_restored/loan_files", loan_sql.EXPORT_REJECTIONS_SQL),
    "loan_arrears_report": ("overdue", loan_sql.ARREARS_REPORT_SQL),
    "loan_orders_upsert": ("00000002.", loan_sql.ORDERS_UPSERT_SQL),
    "loan_overdue_refresh": ("refresh-1", loan_sql.OVERDUE_REFRESH_SQL),
    "loan_payment_reversals": ("cleared_payments", loan_sql.PAYMENT_REVERSALS_SQL),
    "catalog_csv_scan": ("rejected", catalog_sql.CSV_SCAN_SQL),
    "catalog_exploration_report": ("/tracks", catalog_sql.EXPLORATION_REPORT_SQL),
    "ledger_normalize": ("deals", ledger_sql.DEALS_SQL),
    "ledger_whole_day_report": ("answers", ledger_sql.WHOLE_DAY_REPORT_SQL),
    "ledger_workbook_report": (
        "deals",
        [("ledger_revenue", "total", 20), ("ledger_new_deals_eligible", "total", 0)],
    ),
    "ledger_workbook_restatements": (
        "unreadable",
        [(LONG_NAME, JULY, 1, 1, 10, 20, 10)],
    ),
    "ledger_workbook_scan": (
        "unreadable",
        [
            (1, 2, None, None, "Июль 2021"),
            (1, 3, 7, 10),
            (2, 2, None, None, "Июль 2021"),
            (2, 3, 7, 20),
        ],
    ),
    "ledger_extra_columns": (
        "deals",
        [(n, 3, 7, 10 * n, *[None] * 5, JULY, [], []) for n in (1, 2)],
    ),
    "stream_payment_daily_totals": ("changes.batch-1", stream_sql.DAILY_TOTALS_SQL),
    "stream_loan_balances": ("wave=00000001", stream_sql.LOAN_BALANCES_SQL),
    "stream_ledger_workbooks": ("changes.batch-1", [(LONG_NAME, JULY, 2, 1, 20)]),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Create a data folder with the messy tables and synthetic workbooks from a branch with a very long name."""
    contents = [
        *[
            build_workbook([HEADER, [None, None, "Июль 2021"], [7, amount]])
            for amount in (10, 20)
        ],
        b"cut off",
    ]
    workbooks = [
        (n, LONG_NAME, f"2022-08-0{n}", content)
        for n, content in enumerate(contents, 1)
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("data"),
        ledger_workbooks=workbooks,
        **generate_messy_tables(seed=4),
    )


@pytest.fixture(scope="module")
def finished(spark, folder, tmp_path_factory):
    """Return a function that gets a query's output folder after one interrupted run and one complete run."""
    outputs = {}

    def get_output_folder(name):
        if name not in outputs:
            output = tmp_path_factory.mktemp("out")
            with interrupt_before_publish(JOBS[name][0]):
                QUERIES[name](spark, folder, str(output))
            assert_job_result(spark, name, folder, output)
            outputs[name] = output
        return outputs[name]

    return get_output_folder


def assert_job_result(spark, name, folder, output):
    result_df = QUERIES[name](spark, folder, str(output))
    expected = JOBS[name][1]
    (
        assert_tables_equal(result_df, run_duckdb_sql(folder, expected))
        if isinstance(expected, str)
        else assert_rows_equal(result_df, expected)
    )


def get_table_names(output: Path) -> set[str]:
    return {
        path.name for path in output.iterdir() if not path.name.startswith(("_", "."))
    }


def create_data_folder(folder: Path, **tables: Path) -> Path:
    for name, path in tables.items():
        (folder / f"{name}.parquet").symlink_to(path)
    return folder


@pytest.mark.parametrize("name", JOBS)
def test_rerun_of_completed_query_returns_result_without_writing(
    spark, folder, finished, name
):
    output = finished(name)
    files_before = set(output.rglob("*.parquet"))
    assert_job_result(spark, name, folder, output)
    assert set(output.rglob("*.parquet")) == files_before


@pytest.mark.parametrize(
    "name", ["loan_folder_load", "stream_loan_balances", "ledger_normalize"]
)
def test_reusing_output_with_different_inputs_raises(
    spark, finished, messy_folder, name
):
    with pytest.raises(ValueError, match="other input files"):
        QUERIES[name](spark, messy_folder, str(finished(name)))


def test_loan_report_writes_all_analyses_of_loaded_tables(spark, finished, tmp_path):
    output = finished("loan_arrears_report")
    analyses = "overdue overdue_counts shortfall_histogram shortfall_stats first_overdue consecutive_overdue".split()
    other_tables = {
        "orders",
        "plan",
        "payments",
        "rejected",
        "loans",
        "key_audit",
        "daily_trend",
    }
    assert get_table_names(output) == {*analyses, "peak_drilldown", *other_tables}

    tables = {"loan_orders": "loans", "loan_plan": "plan", "loan_payments": "payments"}
    loaded_folder = create_data_folder(
        tmp_path, **{name: output / output_name for name, output_name in tables.items()}
    )
    for name in [*analyses, "peak_drilldown"]:
        assert_tables_equal(
            spark.read.parquet(f"{output}/{name}"),
            run_duckdb_sql(loaded_folder, getattr(loan_sql, f"{name.upper()}_SQL")),
        )
    audit_df = spark.read.parquet(f"{output}/key_audit").filter(
        "table_name = 'loan_orders'"
    )
    assert_rows_equal(
        audit_df.select("table_rows", "is_unique"),
        [(spark.read.parquet(f"{output}/orders").count(), False)],
    )


def test_catalog_report_writes_all_analyses_of_loaded_tracks(
    spark, folder, finished, tmp_path
):
    output = finished("catalog_exploration_report")
    names_matching_sql = """
        non_numeric_cells column_profile title_words feature_histograms feature_density key_mode_counts release_counts
        artist_count_share oldest_tracks largest_collaborations top_track_per_year
    """.split()
    analyses = {
        name: getattr(catalog_sql, f"{name.upper()}_SQL") for name in names_matching_sql
    } | {
        "tracks": catalog_sql.CLEAN_TRACKS_SQL,
        "repeated_rows": catalog_sql.DUPLICATE_ROWS_SQL,
        "correlations": catalog_sql.CORRELATION_MATRIX_SQL,
        "most_credited": catalog_sql.ARTIST_TRACK_COUNTS_SQL,
        "top_credits": catalog_sql.TOP_ARTISTS_SQL,
    }
    assert get_table_names(output) == {
        *analyses,
        "raw_tracks",
        "rejected",
        "missing_values",
        "top_tracks",
        "years",
    }

    stop_words_path = Path(folder, "title_stopwords.parquet")
    loaded_folder = create_data_folder(
        tmp_path, track_catalog=output / "raw_tracks", title_stopwords=stop_words_path
    )
    for name, sql in analyses.items():
        assert_tables_equal(
            spark.read.parquet(f"{output}/{name}"), run_duckdb_sql(loaded_folder, sql)
        )


def test_catalog_report_fails_without_stop_words(spark, folder, tmp_path):
    create_data_folder(tmp_path, track_files=Path(folder, "track_files.parquet"))
    with pytest.raises(Exception, match="PATH_NOT_FOUND.*title_stopwords"):
        QUERIES["catalog_exploration_report"](spark, str(tmp_path))


def test_workbook_report_writes_deals_running_revenue_and_audits(spark, finished):
    output = finished("ledger_workbook_report")
    assert get_table_names(output) == {
        "workbook_rows",
        "unreadable",
        "deals",
        "missing_values",
        "revenue_curve",
        "answers",
    }
    assert_rows_equal(
        spark.read.parquet(f"{output}/revenue_curve"), [(3, LONG_NAME, 1, 20, 20)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{output}/unreadable").select("branch_code", "file_id"),
        [(LONG_NAME, 3)],
    )
    null_counts_df = spark.read.parquet(f"{output}/missing_values").filter(
        "column_name = 'deal_sum'"
    )
    assert_rows_equal(
        null_counts_df.select("table_name", "missing"),
        [("before_cleaning", 1), ("after_cleaning", 0)],
    )


def test_whole_day_report_drops_only_empty_columns(spark, folder, finished):
    expected_sql = f"""
        SELECT deals.*, unnamed_8, year(report_date)::INT AS current_year, month(report_date)::INT AS current_month
        FROM ({ledger_sql.DEALS_SQL}) deals JOIN ledger_rows USING (row_id)
    """
    assert_tables_equal(
        spark.read.parquet(f"{finished('ledger_whole_day_report')}/deals"),
        run_duckdb_sql(folder, expected_sql),
    )


def test_reversals_job_writes_cleared_payments_and_arrears(spark, folder, finished):
    output = finished("loan_payment_reversals")
    assert (
        spark.read.parquet(f"{output}/reversals").select("verdict").distinct().count()
        == 5
    )
    assert_tables_equal(
        spark.read.parquet(f"{output}/cleared_payments"),
        run_duckdb_sql(folder, loan_sql.CLEARED_PAYMENTS_SQL),
    )
    assert_tables_equal(
        spark.read.parquet(f"{output}/cleared_overdue"),
        run_duckdb_sql(folder, loan_sql.OVERDUE_WHEN_CLEARED_SQL),
    )


def test_restored_archive_has_bounded_entries_per_folder(spark):
    num_files = 3_000_000
    path_counts_df = (
        spark.range(num_files)
        .groupBy(build_subfolder_path(F.col("id"), num_files).alias("path"))
        .count()
    )
    assert path_counts_df.agg(F.max("count")).first()[0] < 1200
    assert (
        path_counts_df.groupBy(F.regexp_extract("path", "^(.*)/", 1))
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 1000
    )
