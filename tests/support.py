"""Shared test helpers for building small tables, locating sample data and comparing results."""

import math
import os
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse import settings
from tallyhouse.sources import folders

# Force small tables to use the query plans intended for very large inputs.
LARGE_DATA_CONF = {
    settings.MAX_GROUP_ROWS_KEY: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}
# The tests run thousands of tiny jobs, so compilation and class loading dominate the runtime.
_FAST_STARTUP_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
}


def start_session() -> SparkSession:
    """Start a local SparkSession in a time zone with DST to expose time-zone-dependent behavior."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "4g")
        .config(map=_FAST_STARTUP_CONF)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_sample_data_folder(scale_factor: str) -> str:
    """Return the sample data path for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@contextmanager
def override_conf(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Override Spark configuration within a ``with`` block and restore it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def interrupt_before_publish(target: str) -> Iterator[None]:
    """Inject a failure just before publishing to a path containing ``target``, and assert that the block raises it."""
    original_move = folders.move

    def move_or_raise(spark: SparkSession, source: str, destination: str) -> None:
        if target in destination:
            raise InterruptedError("stopped by the test")
        original_move(spark, source, destination)

    with patch.object(folders, "move", move_or_raise), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


@contextmanager
def collect_row_metrics(spark: SparkSession) -> Iterator[Counter]:
    """Count the rows ``read`` from files and ``shuffled`` by jobs in the block. The counter is populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        stage_data = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.update(
            read=stage_data.inputRecords(), shuffled=stage_data.shuffleWriteRecords()
        )


def write_files(folder: Path, files: Mapping[str, str | bytes]) -> None:
    """Write each file's content verbatim to its relative path under ``folder``."""
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )


def build_arrow_table(schema: StructType | str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table, parsing decimal, date and timestamp strings and padding short rows with nulls."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def coerce_value(value: object, data_type: pa.DataType) -> object:
        if value is not None and pa.types.is_decimal(data_type):
            return Decimal(str(value))
        if isinstance(value, str) and pa.types.is_temporal(data_type):
            return (
                datetime if pa.types.is_timestamp(data_type) else date
            ).fromisoformat(value)
        return value

    records = [
        {
            field.name: coerce_value(value, field.type)
            for field, value in zip(arrow_schema, row)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from rows in the format accepted by :func:`build_arrow_table`."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(build_arrow_table(schema, rows), schema)


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with nulls first."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])

    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            (0, 0) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]
        return non_float_key, [
            value if isinstance(value, float) else -math.inf for value in row
        ]

    return sorted(map(tuple, result), key=sort_key)


def assert_rows_equal(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``actual`` has exactly the ``expected`` rows (in :func:`build_arrow_table` format), in any order."""
    assert_tables_equal(actual, build_arrow_table(actual.schema.toNullable(), expected))


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    actual_types, expected_types = (
        [(field.name, str(field.type)) for field in data.schema]
        for data in (actual, expected)
    )
    assert actual_types == expected_types, f"{actual_types} != {expected_types}"
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def run_duckdb_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()
