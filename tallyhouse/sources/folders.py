"""Folder utilities for any file system Spark supports. They never overwrite data and only delete what they created.

Tables are written to a hidden staging path and then renamed, so publishing is atomic. This requires a file
system with atomic directory renames, such as HDFS or a POSIX mount.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.sources.tables import create_empty_df


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the file or folder at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder ``path`` and its parents if they don't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a randomly named folder under ``parent`` and delete it recursively when the ``with`` block exits."""
    path = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return a folder's sorted entry names, excluding those Spark treats as hidden. Empty if the folder is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist yet."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


def publish_folder(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> None:
    """Call ``write`` to create a staging folder, then rename it to ``path``. Do nothing if ``path`` exists."""
    if not exists(spark, path):
        staging_path = (
            f"{path.rstrip('/').rpartition('/')[0] or '.'}/_staging-{uuid.uuid4().hex}"
        )
        write(staging_path)
        move(spark, staging_path, path)


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` unless it already exists, and return the stored table.

    The call is idempotent, so it is safe to retry after an interruption.
    """
    publish_folder(df.sparkSession, path, df.write.parquet)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Append a micro-batch to ``table`` exactly once, even if the stream replays it."""
    publish_table(df, f"{table}/batch={batch_id}")


def read_batches(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """Read the ``schema`` columns of all batches appended to ``table`` by :func:`publish_batch`."""
    if not list_folder(spark, table):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(table).drop("batch")


def publish_partitions(df: DataFrame, table: str, by: str, batch_id: int) -> None:
    """Like :func:`publish_batch`, for a table partitioned first by the date column ``by``.

    Partitions are published one at a time, so the batch is only complete once the call returns.
    """
    spark = df.sparkSession
    staging_path = f"{table}/_staging/{uuid.uuid4().hex}"
    df.hint("rebalance", by).write.parquet(staging_path, partitionBy=by)
    for partition in list_folder(spark, staging_path):
        if not exists(spark, target := f"{table}/{partition}/batch={batch_id}"):
            make_folder(spark, f"{table}/{partition}")
            move(spark, f"{staging_path}/{partition}", target)


def read_partitions(
    spark: SparkSession,
    table: str,
    schema: StructType,
    by: str,
    dates: Iterable[str],
    before_batch: int,
) -> DataFrame:
    """Read the ``schema`` columns appended by :func:`publish_partitions` for ``dates``, prior to ``before_batch``."""
    partitions = sorted(
        {f"{by}={partition_date}" for partition_date in dates}.intersection(
            list_folder(spark, table)
        )
    )
    if not partitions:
        return create_empty_df(spark, schema)
    reader = spark.read.schema(StructType([*schema]).add("batch", "long")).option(
        "basePath", table
    )
    stored_df = reader.parquet(*[f"{table}/{partition}" for partition in partitions])
    return stored_df.filter(F.col("batch") < before_batch).select(*schema.names)
