"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.folders import temporary_folder

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Spark local property: inherited by a job's threads, but not visible to other jobs in the session.
_SCRATCH_SPACE = "tallyhouse.scratchSpace"


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tallyhouse-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Place a ``with`` block's scratch folders under one temporary folder, which is deleted on exit.

    Any data needed afterwards must be written elsewhere before the block ends.
    """
    sc = spark.sparkContext
    previous_folder = sc.getLocalProperty(_SCRATCH_SPACE)
    with temporary_folder(spark, shared_folder(spark)) as folder:
        sc.setLocalProperty(_SCRATCH_SPACE, folder)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCRATCH_SPACE, previous_folder)


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique folder path on shared storage. It is cleaned up only if created in a :func:`scratch_space`."""
    parent = spark.sparkContext.getLocalProperty(_SCRATCH_SPACE) or shared_folder(spark)
    return f"{parent}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and truncate its lineage. Use for results that several downstream steps read in full."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(
    df: DataFrame, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as a new Parquet table on shared storage, and return that table.

    Unlike :func:`materialize`, this lets downstream steps prune partitions, columns and row groups.
    """
    path = new_scratch_folder(df.sparkSession, name)
    df.write.parquet(path, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path)
