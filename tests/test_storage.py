"""Tests that keyed tables and report folders recover from interruptions without data loss."""

from types import SimpleNamespace

import pytest

from tallyhouse import workspace
from tallyhouse.operators.sequences import with_row_number
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.reports import ReportFolder
from tests.support import (
    LARGE_DATA_CONF,
    assert_rows_equal,
    override_conf,
    interrupt_before_publish,
    table,
    write_files,
)

SCHEMA = "key int, value string"


@pytest.mark.parametrize("snapshot_every", [1, 3, 16])
def test_merge_replaces_or_deletes_all_rows_for_key(spark, tmp_path, snapshot_every):
    keyed_table, expected = (
        KeyedTable(spark, tmp_path, SCHEMA, ["key"], snapshot_every),
        {},
    )
    assert_rows_equal(keyed_table.read(), [])
    merges = [
        ({1: "ab", 2: "c"}, []),
        ({1: "d", 3: "ee"}, [2]),
        ({}, [1, 9]),
        ({2: "f"}, []),
        ({1: "g"}, [3]),
    ]
    for version, (upserts, deleted_keys) in enumerate(merges):
        upserts_df = table(
            spark,
            SCHEMA,
            [(key, value) for key, values in upserts.items() for value in values],
        )
        keyed_table.merge(
            f"v1.{version}",
            upserts_df,
            table(spark, "key int", [(key,) for key in deleted_keys]),
        )
        expected = {
            key: values
            for key, values in (expected | upserts).items()
            if key not in deleted_keys
        }
        assert_rows_equal(
            keyed_table.read(),
            [(key, value) for key, values in expected.items() for value in values],
        )


def test_merge_is_atomic_and_idempotent(spark, tmp_path):
    keyed_table = KeyedTable(spark, tmp_path, SCHEMA, ["key"])
    keyed_table.merge("first", table(spark, SCHEMA, [(1, "a")]))
    with interrupt_before_publish("second"):
        keyed_table.merge("second", table(spark, SCHEMA, [(1, "b")]))
    assert_rows_equal(keyed_table.read(), [(1, "a")])

    keyed_table.merge("second", table(spark, SCHEMA, [(1, "b")]))
    keyed_table.merge("first", table(spark, SCHEMA, [(1, "a")]))
    assert_rows_equal(keyed_table.read(), [(1, "b")])
    assert keyed_table.labels() == ["first", "second"]


def test_report_folder_reuses_tables_and_rejects_different_inputs(spark, tmp_path):
    source = tmp_path / "in box"
    output = tmp_path / "in box" / "report"
    write_files(source, {"a.csv": "1"})
    ReportFolder(spark, output, source, "options").table(
        "numbers", lambda: spark.range(2)
    )
    assert_rows_equal(
        ReportFolder(spark, output, source, "options").table("numbers", pytest.fail),
        [(0,), (1,)],
    )

    with pytest.raises(ValueError, match="other input files or options"):
        ReportFolder(spark, output, source, "other options")
    write_files(source, {"b.csv": "2"})
    with pytest.raises(ValueError, match="other input files or options"):
        ReportFolder(spark, output, source, "options")


def test_row_numbers_are_stable_after_shuffle_output_loss(spark):
    def remove_shuffle_output():
        spark_env = spark.sparkContext._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    with override_conf(spark, LARGE_DATA_CONF):
        numbered_df = with_row_number(
            spark.range(5000).repartition(5), ["id"], "number"
        )
        for _ in range(2):
            remove_shuffle_output()
            assert_rows_equal(numbered_df, [(n, n + 1) for n in range(5000)])


def make_stub_session(master, conf):
    """Return a minimal SparkSession stub for testing shared folder resolution."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_uses_configured_checkpoint_dir():
    assert (
        workspace.shared_folder(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///work/"})
        )
        == "hdfs:///work"
    )


def test_checkpoint_dir_is_optional_only_in_local_mode():
    assert "tallyhouse-" in workspace.shared_folder(make_stub_session("local[2]", {}))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.shared_folder(make_stub_session("yarn", {}))
