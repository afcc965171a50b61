"""Tests that ``scratch_space`` cleans up only the tables created within its context."""

import pytest

from tallyhouse.session import run_concurrently
from tallyhouse.sources import folders
from tallyhouse.workspace import scratch_space, materialize_to_parquet


def store_sample_file(spark):
    return materialize_to_parquet(spark.range(3), "numbers").inputFiles()[0]


def test_scratch_space_removes_only_tables_created_in_context(spark):
    before_path = store_sample_file(spark)
    with scratch_space(spark):
        outer_path = store_sample_file(spark)
        with scratch_space(spark):
            inner_path = store_sample_file(spark)
        assert [folders.exists(spark, path) for path in (outer_path, inner_path)] == [
            True,
            False,
        ]
        (threaded_path,) = run_concurrently(spark, [lambda: store_sample_file(spark)])
    after_path = store_sample_file(spark)
    assert [
        folders.exists(spark, path)
        for path in (before_path, outer_path, threaded_path, after_path)
    ] == [True, False, False, True]


def test_scratch_space_cleans_up_on_exception(spark):
    with pytest.raises(InterruptedError), scratch_space(spark):
        path = store_sample_file(spark)
        raise InterruptedError
    assert not folders.exists(spark, path)
