"""End-to-end tests for the CLI jobs against real directories. The small inputs are synthetic."""

from pathlib import Path

import pytest

from tallyhouse.cli import main
from tallyhouse.plans.catalog.tracks import restore_track_files
from tallyhouse.plans.ledger.inbox import restore_workbooks
from tallyhouse.plans.loans.exports import restore_exports
from tallyhouse.session import SESSION_DEFAULTS
from tallyhouse.sources.tables import read_table, get_table_path
from tests.spreadsheets import HEADER, build_workbook
from tests.support import (
    assert_tables_equal,
    override_conf,
    get_sample_data_folder,
    collect_sorted_rows,
    interrupt_before_publish,
    write_files,
)

REPORTS = {
    "ledger-report": ("ledger_workbooks", restore_workbooks, [], "revenue_curve"),
    "loan-report": (
        "loan_files",
        restore_exports,
        ["--as-of", "2022-12-08"],
        "shortfall_stats",
    ),
    "catalog-report": ("track_files", restore_track_files, [], "rejected"),
}


@pytest.fixture
def run(spark, capsys):
    """Yield a function that runs a CLI command and returns its stdout."""

    def run_command(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    with override_conf(spark, SESSION_DEFAULTS):
        yield run_command


@pytest.fixture
def data():
    return get_sample_data_folder("sf0.001")


def list_tables(folder: Path) -> list[str]:
    return sorted(
        path.name for path in folder.iterdir() if not path.name.startswith(("_", "."))
    )


@pytest.mark.parametrize("command", REPORTS)
def test_rerun_after_interruption_matches_uninterrupted_run(
    spark, run, data, tmp_path, command
):
    archive_table, restore, options, interrupted_table = REPORTS[command]
    source_dir = tmp_path / "in box"
    baseline_dir = tmp_path / "unbroken"
    resumed_dir = tmp_path / "resumed"
    restore(read_table(spark, data, archive_table), str(source_dir))
    run(command, source_dir, baseline_dir, *options)

    with interrupt_before_publish(f"resumed/{interrupted_table}"):
        run(command, source_dir, resumed_dir, *options)
    assert interrupted_table not in list_tables(resumed_dir)
    run(command, source_dir, resumed_dir, *options)

    assert list_tables(resumed_dir) == list_tables(baseline_dir)
    for name in list_tables(baseline_dir):
        assert_tables_equal(
            spark.read.parquet(str(resumed_dir / name)),
            spark.read.parquet(str(baseline_dir / name)),
        )


def test_catalog_report_removes_stop_words_by_default(spark, run, tmp_path):
    write_files(
        tmp_path, {"in/tracks.csv": "header\nDon't Tell Me the Story" + "," * 23}
    )
    run("catalog-report", tmp_path / "in", tmp_path / "out")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/title_words").select("word")
    ) == [("Story",), ("Tell",)]


def test_ledger_commands_accept_any_workbook_name_and_report_requested_month(
    run, tmp_path
):
    write_files(
        tmp_path,
        {
            "in/sales.xlsx": build_workbook(
                [HEADER, [None, None, "Март 2024"], [1, 1234.5]]
            )
        },
    )
    assert "1234.5000" in run(
        "ledger-report",
        tmp_path / "in",
        tmp_path / "report",
        "--revenue-month",
        "2024-03-01",
    )
    assert "sales" in run("stream-workbooks", tmp_path / "in", tmp_path / "stream")


def test_query_writes_result_without_overwriting_existing_output(
    spark, run, data, tmp_path
):
    assert "revenue" in run(
        "query", data, "ledger_revenue", "--output", tmp_path / "out"
    )
    with pytest.raises(FileExistsError):
        run("query", data, "ledger_deal_mix", "--output", tmp_path / "out")
    assert spark.read.parquet(f"{tmp_path}/out/result").columns == ["deals", "revenue"]


def test_query_writes_side_outputs_next_to_result(spark, run, messy_folder, tmp_path):
    def run_and_read_outputs(query, side_output):
        run("query", messy_folder, query, "--output", tmp_path / query)
        return [
            spark.read.parquet(f"{tmp_path}/{query}/{table}")
            for table in ("result", side_output)
        ]

    tracks_df, centroids_df = run_and_read_outputs("catalog_sound_clusters", "centres")
    assert collect_sorted_rows(
        centroids_df.select("cluster_no", "size")
    ) == collect_sorted_rows(tracks_df.groupBy("cluster_no").count())

    _, ledger_df = run_and_read_outputs("ledger_empty_columns", "ledger_rows")
    assert_tables_equal(
        ledger_df, read_table(spark, messy_folder, "ledger_rows").drop("unnamed_5")
    )

    _, rejected_df = run_and_read_outputs("catalog_csv_scan", "rejected")
    expected_reasons = {
        "broken quoting",
        "23 fields instead of 24",
        "25 fields instead of 24",
        "unreadable bpm",
    }
    assert (
        expected_reasons <= {row.reason for row in rejected_df.collect()}
        and rejected_df.filter("reason is null").isEmpty()
    )


def test_table_commands_run(run, data, tmp_path):
    write_files(
        tmp_path,
        {
            "csv/things.csv": "size\n1\n",
            "csv/plan.csv": "order_id,plan_at,total\n4711,,\n",
        },
    )
    orders_path, updates_path, ledger_path = (
        get_table_path(data, name)
        for name in ("loan_orders", "loan_order_updates", "ledger_rows")
    )
    assert "things" in run("inspect", tmp_path / "csv")
    assert "4711" in run("load-loans", tmp_path / "csv", tmp_path / "loaded")
    assert "loan_orders" in run("--rows", 1000, "show-loan", data, 5_000_000_000)
    assert "commission" in run(
        "manager-report", ledger_path, tmp_path / "managers", "--cutoff", "2021-08-01"
    )
    assert "exported_at" in run(
        "merge-orders", orders_path, updates_path, tmp_path / "orders"
    )
    assert "changed" in run(
        "refresh-overdue", data, tmp_path / "overdue", "--loaded-since", "2022-12-01"
    )


def test_payment_streaming_commands_run(spark, run, data, tmp_path):
    read_table(spark, data, "loan_payments").write.parquet(str(tmp_path / "feed"))
    assert "2022-" in run("stream-takings", tmp_path / "feed", tmp_path / "takings")
    assert "2022-" in run(
        "stream-balances",
        tmp_path / "feed",
        data,
        tmp_path / "balances",
        "--as-of",
        "2022-12-08",
    )
