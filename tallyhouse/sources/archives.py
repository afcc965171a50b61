"""Restore archive tables, which store many small files as Parquet rows, to folders for the file-based jobs.

Regardless of an archive's size or contents, each restored folder holds at most about a thousand entries, and all
names stay within filesystem length limits.
"""

import posixpath
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import quoted_col
from tallyhouse.session import register_for_pickling
from tallyhouse.sources import folders
from tallyhouse.sources.reports import ReportFolder
from tallyhouse.sources.tables import read_table, get_table_path

register_for_pickling(__name__)

# Sidecar lookup table of the original names that were too long to use in a path.
LONG_NAMES_FILE = "long_names.parquet"

_MAX_NAME_LENGTH = 160
_MAX_FOLDER_ENTRIES = 1000


def ensure_restored(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    output: str,
    restore_fn: Callable[[DataFrame, str], None],
) -> str:
    """Restore ``table_name`` to a folder under ``output`` with ``restore_fn`` if needed, and return the folder path.

    The folder is written once and published atomically, so a rerun reads exactly the same files. An ``output``
    that was initialized from a different source table is rejected.
    """
    restore_root = ReportFolder(
        spark, f"{output}/_restored", get_table_path(data_dir, table_name)
    )
    return restore_root.folder(
        table_name,
        lambda folder: restore_fn(read_table(spark, data_dir, table_name), folder),
    )


def build_subfolder_path(key: Column, n_keys: int) -> Column:
    """Build a relative path from the hash bucket of ``key``, with as many folder levels as ``n_keys`` keys require."""
    bucket = F.pmod(F.xxhash64(key), F.lit(n_keys // _MAX_FOLDER_ENTRIES + 1))
    return F.replace(F.format_number(bucket, 0), F.lit(","), F.lit("k/"))


def to_path_name(text: Column) -> Column:
    """Encode ``text`` as a single non-hidden file or folder name that is safe from path traversal.

    Ordinary names are unchanged. Others are URL-encoded, and empty or hidden names are prefixed with ``~``. If the
    encoded name is too long, a SHA-256 digest is used instead; see :func:`record_long_names`.
    """
    return F.when(_is_too_long(text), _digest(text)).otherwise(_encode_name(text))


def from_path_name(path_name: Column) -> Column:
    """Decode a name produced by :func:`to_path_name`. Digests and invalid encodings are returned unchanged."""
    return F.coalesce(
        F.try_url_decode(F.regexp_replace(path_name, r"\A~", "")), path_name
    )


def record_long_names(archive_df: DataFrame, name_col: str, folder: str) -> None:
    """Write the ``name_col`` values that :func:`to_path_name` hashes, if any, to a lookup table in ``folder``."""
    long_names_df = archive_df.select(quoted_col(name_col).alias("full_name")).filter(
        _is_too_long(F.col("full_name"))
    )
    if not long_names_df.isEmpty():
        folders.publish_table(long_names_df.distinct(), f"{folder}/{LONG_NAMES_FILE}")


def resolve_long_names(df: DataFrame, name_col: str, folder: str) -> DataFrame:
    """Replace digests in ``name_col`` with the original names from the lookup table in ``folder``."""
    spark = df.sparkSession
    if not folders.exists(spark, f"{folder}/{LONG_NAMES_FILE}"):
        return df
    long_names_df = spark.read.parquet(f"{folder}/{LONG_NAMES_FILE}")
    joined_df = df.join(
        long_names_df,
        quoted_col(name_col) == _digest(long_names_df["full_name"]),
        "left",
    )
    return joined_df.withColumn(
        name_col, F.coalesce("full_name", quoted_col(name_col))
    ).drop("full_name")


def _encode_name(text: Column) -> Column:
    return F.regexp_replace(
        F.replace(F.url_encode(text), F.lit("*"), F.lit("%2A")), r"\A(?=[._]|\z)", "~"
    )


def _is_too_long(text: Column) -> Column:
    return F.length(_encode_name(text)) > _MAX_NAME_LENGTH


def _digest(text: Column) -> Column:
    return F.sha2(text, 256)


def restore_files(
    archive_df: DataFrame, path: Column, content: Column, folder: str
) -> None:
    """Write each row's ``content`` to the file ``path`` under the new ``folder``, in parallel on the executors.

    ``path`` must be relative, unique per row and built from :func:`to_path_name` components. Each file is written to
    a hidden temporary path and then renamed, so failed or retried tasks never expose a partially written file.
    """
    spark = archive_df.sparkSession
    if folders.exists(spark, folder):
        raise FileExistsError(folder)
    folders.make_folder(spark, folder)
    folder_uri = quote(folders.qualify_path(spark, folder), safe=":/@")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(folder_uri)
        for batch in batches:
            for relative_path, data in zip(batch["path"].to_pylist(), batch["content"]):
                target_path = posixpath.join(root, relative_path)
                temp_path = posixpath.join(
                    posixpath.dirname(target_path), f"_draft-{uuid.uuid4().hex}"
                )
                filesystem.create_dir(posixpath.dirname(target_path))
                with filesystem.open_output_stream(temp_path, compression=None) as file:
                    file.write(data.as_buffer())
                filesystem.move(temp_path, target_path)
            yield batch.select(["path"])

    files_df = archive_df.select(
        path.alias("path"), content.cast("binary").alias("content")
    )
    files_df.mapInArrow(write_partition, "path string").write.format("noop").mode(
        "append"
    ).save()
