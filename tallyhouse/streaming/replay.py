"""Replay a stored table through a file stream in arrival order, to backfill or rebuild the stream's tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import settings
from tallyhouse.functions.columns import quoted_col
from tallyhouse.sources import folders
from tallyhouse.sources.archives import ensure_restored
from tallyhouse.sources.tables import get_table_path

_MIN_REPLAY_BATCHES = 3


def replay(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    arrival_col: str,
    output: str,
    write: Callable[[DataFrame, str], None],
    read_stream: Callable[[SparkSession, str], DataFrame],
    job: Callable[[DataFrame], object],
    order_matters: bool = True,
) -> None:
    """Replay ``table_name`` into an inbox folder under ``output`` in batches, running ``job(stream_df)`` after each.

    Replay batches are ordered by the non-null column ``arrival_col`` and sized to about one micro-batch each.
    ``write(df, folder)`` is called once with all rows and must write each under ``folder/wave=<its wave value>``. Batches
    are delivered by moving their folders, so a rerun, even after an interruption, never delivers one twice.

    Spark lists the whole inbox whenever a stream is created or started. So ``read_stream(spark, inbox)`` is called once
    up front, and unless ``order_matters``, the batch count is fixed and the stream forms its own micro-batches.
    """

    def write_batches(df: DataFrame, folder: str) -> None:
        estimated_batches = -(
            -folders.size(spark, get_table_path(data_dir, table_name))
            // settings.get_max_batch_bytes(spark)
        )
        num_batches = (
            max(estimated_batches, _MIN_REPLAY_BATCHES)
            if order_matters
            else _MIN_REPLAY_BATCHES
        )
        write(
            df.withColumn("wave", _assign_replay_batch(df, arrival_col, num_batches)),
            folder,
        )

    staging_path = ensure_restored(spark, data_dir, table_name, output, write_batches)
    inbox = f"{staging_path}-delivered"
    folders.make_folder(spark, inbox)
    pending_entries = folders.list_folder(spark, staging_path)
    batch_folders = [entry for entry in pending_entries if entry.startswith("wave=")]
    # Entries other than batch folders must be in the inbox before the stream is created.
    for entry in set(pending_entries).difference(batch_folders):
        folders.move(spark, f"{staging_path}/{entry}", f"{inbox}/{entry}")
    stream_df = read_stream(spark, inbox)
    for batch_folder in batch_folders:
        folders.move(spark, f"{staging_path}/{batch_folder}", f"{inbox}/{batch_folder}")
        if batch_folder != batch_folders[-1]:
            job(stream_df)
    job(stream_df)


def _assign_replay_batch(df: DataFrame, arrival_col: str, num_batches: int) -> Column:
    """Return a sortable batch label that splits ``df`` into ``num_batches`` ranges with similar row counts."""
    data_type = df.schema[arrival_col].dataType
    quantiles = [index / num_batches for index in range(1, num_batches)]
    boundaries = df.agg(
        F.approx_percentile(quoted_col(arrival_col), quantiles, 30 * num_batches).cast(
            "array<string>"
        )
    ).first()[0]

    def build_binary_search(bounds: Sequence[str], offset: int) -> Column:
        if not bounds:
            return F.lit(f"{offset:08d}")
        mid = len(bounds) // 2
        left = build_binary_search(bounds[:mid], offset)
        right = build_binary_search(bounds[mid + 1 :], offset + mid + 1)
        return F.when(
            quoted_col(arrival_col) <= F.lit(bounds[mid]).cast(data_type), left
        ).otherwise(right)

    return build_binary_search(boundaries or [], 0)
