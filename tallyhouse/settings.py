"""Size thresholds for choosing execution plans. They are read from the session config and never affect results."""

from pyspark.sql import SparkSession

MAX_GROUP_ROWS_KEY = "spark.tallyhouse.maxGroupRows"
MAX_BROADCAST_BYTES_KEY = "spark.tallyhouse.maxBroadcastBytes"
MAX_BATCH_BYTES_KEY = "spark.tallyhouse.maxBatchBytes"


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task processes. Larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, "32768"))


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size of a lookup table to broadcast, or -1 if automatic broadcasting is disabled."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(MAX_BROADCAST_BYTES_KEY, str(64 * 1024 * 1024)))


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input file bytes per streaming micro-batch. Defaults to 64 MiB per shuffle partition."""
    return int(
        spark.conf.get(
            MAX_BATCH_BYTES_KEY, str(64 * 1024 * 1024 * get_shuffle_partitions(spark))
        )
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
