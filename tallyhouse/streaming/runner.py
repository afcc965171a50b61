"""Helpers for running file streams. Each run processes the available files and stops, so it can be scheduled freely."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallyhouse import settings
from tallyhouse.session import temporary_defaults

FEED_SCHEMA = "order_id bigint, paid_at timestamp_ntz, paid_sum decimal(18,2), loaded_at timestamp_ntz"

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def file_stream(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a reader that reads each file once, capping batches at ``files_per_batch`` or the session's byte limit."""
    # By default Spark skips files a week older than the newest.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", settings.get_max_batch_bytes(spark))


def read_payment_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream payments from the Parquet files under ``folder``, in file arrival order."""
    return (
        file_stream(spark, files_per_batch)
        .schema(FEED_SCHEMA)
        .parquet(str(folder), recursiveFileLookup=True)
    )


def drain(
    stream: DataFrame, output: str, handle: Callable[[DataFrame, int], None]
) -> None:
    """Process all data that arrived since the last run with ``handle(batch, batch_id)``.

    Progress is checkpointed in ``output/_checkpoint``. An interrupted batch is replayed with the
    same id and rows, so ``handle`` must be idempotent.
    """
    spark = stream.sparkSession
    writer = stream.writeStream.option("checkpointLocation", f"{output}/_checkpoint")
    # Cap listing parallelism: by default Spark runs one task per file, and each returns kilobytes to the driver.
    with temporary_defaults(
        spark, {_LISTING_PARALLELISM_KEY: str(settings.get_shuffle_partitions(spark))}
    ):
        writer.trigger(availableNow=True).foreachBatch(
            handle
        ).start().awaitTermination()
