"""Tests for exactly-once stream processing across interruptions. All payments and workbooks are synthetic."""

import itertools
import os
from datetime import date
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tallyhouse import settings
from tallyhouse.sources.tables import read_table, get_table_path
from tallyhouse.streaming import balances, queries, sql, takings, workbooks
from tallyhouse.streaming.runner import drain, read_payment_stream
from tests.samples import SCHEMAS, write_data_folder
from tests.spreadsheets import HEADER, build_workbook
from tests.support import (
    build_arrow_table,
    assert_rows_equal,
    assert_tables_equal,
    override_conf,
    run_duckdb_sql,
    interrupt_before_publish,
    table,
    write_files,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes a payments file to the feed folder and returns a stream over that folder."""
    file_ids = itertools.count()
    feed_folder = tmp_path / "feed"
    feed_folder.mkdir()

    def write_payments(*rows):
        pq.write_table(
            build_arrow_table(SCHEMAS["loan_payments"], rows),
            feed_folder / f"{next(file_ids)}.parquet",
        )
        return read_payment_stream(spark, feed_folder)

    with override_conf(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield write_payments


def delete_last_commit(output):
    """Delete the latest checkpoint commit to simulate a failure between writing a batch and committing it."""
    commits_folder = output / "_checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_folder.iterdir() if path.name.isdigit()
    )
    (commits_folder / str(last_batch_id)).unlink()
    (commits_folder / f".{last_batch_id}.crc").unlink(missing_ok=True)


def count_tasks_per_stage(spark, action):
    """Run ``action`` and return the task count of each stage, including stages started by other threads."""
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = scheduler.numTotalJobs()
    action()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, range(first_job_id, scheduler.numTotalJobs()))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    return [stage.numTasks for stage in stages if stage]


def test_daily_totals_recover_from_interruption_between_writes(
    spark, deliver, tmp_path
):
    output = tmp_path / "out"
    payment = (1, "2022-07-01 10:00", 50)
    takings.update_daily_totals(
        deliver((*payment, "2022-07-01 11:00"), (None, None, 5, "2022-07-01 11:00")),
        output,
    )
    at_cutoff = (*payment, "2022-07-04 10:00")
    late = (*payment, "2022-07-04 10:00:01")
    stream_df = deliver(at_cutoff, late, (2, "2022-07-01 12:00", -7, "2022-07-04"))
    with interrupt_before_publish("daily_totals/"):
        takings.update_daily_totals(stream_df, output)

    assert_rows_equal(
        takings.update_daily_totals(stream_df, output).read(),
        [("2022-07-01", 2, 43, 1, 1)],
    )
    assert_rows_equal(
        spark.read.parquet(f"{output}/quarantine").select("reason"),
        [("invalid",), ("late",)],
    )


def test_future_dated_payment_is_deduplicated_without_dropping_others(
    deliver, tmp_path
):
    future_payment = (1, "2030-01-01", 5)
    takings.update_daily_totals(deliver((*future_payment, "2022-07-01")), tmp_path)
    takings.update_daily_totals(deliver((2, "2022-09-01", 7, "2022-09-01")), tmp_path)
    totals = takings.update_daily_totals(
        deliver((*future_payment, "2022-12-01")), tmp_path
    )
    assert_rows_equal(
        totals.read(), [("2030-01-01", 1, 5, 1, 0), ("2022-09-01", 1, 7, 0, 0)]
    )


def test_duplicates_are_detected_regardless_of_arrival_delay(spark, deliver, tmp_path):
    earlier_payment = (1, "2022-07-01", 5, "2022-07-01")
    later_payment = (2, "2022-09-01", 7, "2022-09-01")
    takings.update_daily_totals(deliver(earlier_payment, later_payment), tmp_path)
    delete_last_commit(tmp_path)
    totals = takings.update_daily_totals(
        deliver(earlier_payment, earlier_payment), tmp_path
    )
    assert_rows_equal(
        totals.read(), [("2022-07-01", 1, 5, 2, 0), ("2022-09-01", 1, 7, 0, 0)]
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/quarantine"), [])


@pytest.mark.parametrize("files_per_batch", [1, 3, None])
def test_daily_totals_are_independent_of_batch_size(
    spark, messy_folder, tmp_path, files_per_batch
):
    read_table(spark, messy_folder, "loan_payments").repartition(4).write.parquet(
        str(tmp_path / "feed")
    )
    totals = takings.update_daily_totals(
        read_payment_stream(spark, tmp_path / "feed", files_per_batch), tmp_path
    )
    assert len(totals.labels()) == {1: 4, 3: 2, None: 1}[files_per_batch]
    assert_tables_equal(
        totals.read(), run_duckdb_sql(messy_folder, sql.DAILY_TOTALS_SQL)
    )


@pytest.mark.parametrize(
    "query, expected",
    [
        (queries.stream_payment_daily_totals, sql.DAILY_TOTALS_SQL),
        (queries.stream_loan_balances, sql.LOAN_BALANCES_SQL),
    ],
    ids=["takings", "balances"],
)
def test_backfill_is_batched_by_size_and_uses_no_state_store(
    spark, messy_folder, tmp_path, query, expected
):
    history_bytes = os.path.getsize(get_table_path(messy_folder, "loan_payments"))
    with override_conf(
        spark, {settings.MAX_BATCH_BYTES_KEY: str(history_bytes // 5 + 1)}
    ):
        assert_tables_equal(
            query(spark, messy_folder, str(tmp_path)),
            run_duckdb_sql(messy_folder, expected),
        )
    assert len(list((tmp_path / "_checkpoint" / "commits").glob("[0-9]*"))) == 5
    assert not (tmp_path / "_checkpoint" / "state").exists()


def test_balances_recover_from_interruptions_before_and_after_write(
    spark, deliver, tmp_path
):
    terms_df = balances.build_loan_terms(
        table(spark, SCHEMAS["loan_orders"], []),
        table(
            spark,
            SCHEMAS["loan_plan"],
            [(1, "2022-07-01", 100), (1, "2023-01-01", 900)],
        ),
        date(2022, 12, 8),
    )

    def update(stream_df):
        return balances.update_balances(
            stream_df, tmp_path, terms_df, date(2022, 12, 8)
        )

    update(
        deliver(
            (1, "2022-07-02", 30, "2022-07-02"), (2, "2022-07-02", None, "2022-07-02")
        )
    )
    delete_last_commit(tmp_path)
    stream_df = deliver(
        (1, "2022-06-02", 20, "2022-12-20"), (1, "2022-12-09", 50, "2022-12-20")
    )
    with interrupt_before_publish("batch-1"):
        update(stream_df)
    assert_rows_equal(
        update(stream_df).read(),
        [(1, 2, 50, "2022-07-02", 100, 50, True), (2, 1, 0, "2022-07-02", 0, 0, False)],
    )


def test_only_newer_readable_workbook_replaces_branch_rows(spark, tmp_path):
    inbox = tmp_path / "inbox"
    output = tmp_path / "out"

    def ingest_workbook(day, content):
        file_name = f"north__2022-08-0{day}T09-00-00__{day}.xlsx"
        write_files(inbox, {file_name: content})
        # A copied file may retain a modification time much older than those of the existing files.
        os.utime(inbox / file_name, (0, day * 30 * 86_400))
        revenue_table = workbooks.update_branch_revenue(spark, inbox, output)
        return workbooks.branch_revenue(revenue_table).select(
            "report_date", "file_id", "revenue"
        )

    def build_month_workbook(heading, amount):
        return build_workbook([HEADER, [None, None, heading], [1, amount]])

    assert_rows_equal(
        ingest_workbook(2, build_month_workbook("Май 2021", 10)),
        [("2021-05-01", 2, 10)],
    )
    with interrupt_before_publish("branch_revenue/"):
        ingest_workbook(3, build_month_workbook("Июнь 2021", 20))
    assert_rows_equal(ingest_workbook(9, b"cut off"), [("2021-06-01", 3, 20)])
    delete_last_commit(output)
    assert_rows_equal(ingest_workbook(5, build_workbook([HEADER])), [])
    assert_rows_equal(ingest_workbook(4, build_month_workbook("Май 2021", 30)), [])
    assert_rows_equal(
        spark.read.parquet(f"{output}/unreadable").select("file_id"), [(9,)]
    )


def build_may_workbook(amount):
    return build_workbook([HEADER, [None, None, "Май 2021"], [1, amount]])


def test_batch_does_not_launch_one_task_per_workbook(spark, tmp_path):
    inbox = tmp_path / "inbox"
    output = tmp_path / "out"
    file_ids = range(100)
    write_files(
        inbox,
        {
            f"b{n}__2022-08-01T09-00-00__{n}.xlsx": build_may_workbook(n)
            for n in file_ids
        },
    )
    with override_conf(spark, {"spark.sql.files.minPartitionNum": "2"}):
        task_counts = count_tasks_per_stage(
            spark, lambda: workbooks.update_branch_revenue(spark, inbox, output)
        )
    assert max(task_counts) <= settings.get_shuffle_partitions(spark)
    revenue_df = workbooks.branch_revenue(workbooks.get_revenue_table(spark, output))
    assert_rows_equal(revenue_df, [(f"b{n}", "2021-05-01", n, 1, n) for n in file_ids])


def test_workbook_backfill_does_not_list_inbox_for_every_batch(spark, tmp_path):
    files = [(n, f"b{n % 4}", "2022-08-01", build_may_workbook(n)) for n in range(5)]
    folder = write_data_folder(tmp_path, ledger_workbooks=files)
    output = str(tmp_path / "out")
    with (
        override_conf(spark, {settings.MAX_BATCH_BYTES_KEY: "500"}),
        patch.object(
            workbooks, "file_stream", wraps=workbooks.file_stream
        ) as file_stream_spy,
        patch.object(workbooks, "drain", wraps=drain) as drain_spy,
    ):
        revenue_df = queries.stream_ledger_workbooks(spark, folder, output)
    assert (file_stream_spy.call_count, drain_spy.call_count) == (1, 3)
    assert len(workbooks.get_revenue_table(spark, output).labels()) == 5
    assert_rows_equal(
        revenue_df, [(f"b{n % 4}", "2021-05-01", n, 1, n) for n in range(1, 5)]
    )


@pytest.mark.parametrize("own, in_force", [(None, "2"), ("7", "7")])
def test_stream_limits_listing_parallelism_and_restores_session_conf(
    spark, deliver, tmp_path, own, in_force
):
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    observed_values = []

    def record_conf_and_interrupt(batch_df, batch_id):
        observed_values.append(spark.conf.get(conf_key))
        raise InterruptedError("stopped by the test")

    with override_conf(spark, {conf_key: own} if own else {}):
        with pytest.raises(Exception, match="stopped by the test"):
            drain(
                deliver((1, "2022-07-01", 5, "2022-07-01")),
                tmp_path,
                record_conf_and_interrupt,
            )
        assert (observed_values, spark.conf.get(conf_key, None)) == ([in_force], own)
