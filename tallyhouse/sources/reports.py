"""Resumable output folders for batch jobs. A rerun writes only the missing outputs."""

import hashlib
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import run_concurrently, temporary_defaults
from tallyhouse.sources import folders
from tallyhouse.workspace import materialize_to_parquet

# A task falls back to sorting rows by partition once this many files are open. Two partitions never reach the limit.
_CONCURRENT_WRITER_OPTIONS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


class ReportFolder:
    """A folder with one Parquet table per output, all built from the same ``source`` version and ``options``.

    Tables completed by an earlier run are reused, so an interrupted job resumes where it left off.
    If the source files or options have changed since, a ``ValueError`` is raised: stale and new tables are never
    mixed, and nothing is ever overwritten.
    """

    def __init__(
        self, spark: SparkSession, path: str, source: str, options: object = None
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        fingerprint = _compute_fingerprint(
            spark, source, options, ignored=folders.qualify_path(spark, self.path)
        )
        if folders.list_folder(spark, f"{self.path}/_inputs") not in (
            [],
            [fingerprint],
        ):
            raise ValueError(
                f"{path} holds a report on other input files or options; choose a new folder"
            )
        folders.make_folder(spark, f"{self.path}/_inputs/{fingerprint}")

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the stored table ``name``, calling ``build`` and writing its result only if the table is missing."""
        path = f"{self.path}/{name}"
        if folders.exists(self.spark, path):
            return self.spark.read.parquet(path)
        return folders.publish_table(build(), path)

    def split_table(
        self,
        name: str,
        build: Callable[[], DataFrame],
        flag: str,
        revise: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Like :meth:`table`, but write rows whose ``flag`` column is true to separate files. The flag isn't stored.

        ``revise`` takes the flagged rows and returns their replacements. It can scan them repeatedly without
        recomputing the table or rereading the unflagged rows.
        """

        def write(path: str) -> None:
            df = build().fillna(False, [flag])
            with folders.temporary_folder(
                self.spark, f"{self.path}/_staging"
            ) as staging_path:
                with temporary_defaults(self.spark, _CONCURRENT_WRITER_OPTIONS):
                    df.write.parquet(staging_path, mode="append", partitionBy=flag)
                flagged_path = f"{staging_path}/{flag}=true"
                unflagged_path = f"{staging_path}/{flag}=false"
                # Spark doesn't create folders for empty partitions.
                folders.make_folder(self.spark, flagged_path)
                folders.make_folder(self.spark, unflagged_path)
                folders.move(self.spark, unflagged_path, path)
                flagged_df = self.spark.read.schema(df.drop(flag).schema).parquet(
                    flagged_path
                )
                (revise(flagged_df) if revise else flagged_df).write.parquet(
                    path, mode="append"
                )

        return self.spark.read.parquet(self.folder(name, write))

    def folder(self, name: str, write: Callable[[str], None]) -> str:
        """Return the path of the subfolder ``name``, calling ``write`` to create it only if it is missing."""
        folders.publish_folder(self.spark, f"{self.path}/{name}", write)
        return f"{self.path}/{name}"

    def tables(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Like :meth:`table`, for several independent tables written concurrently."""
        stored_dfs = run_concurrently(
            self.spark,
            [partial(self.table, name, build) for name, build in builders.items()],
        )
        return dict(zip(builders, stored_dfs))

    def group(
        self, names: Sequence[str], build: Callable[[], Mapping[str, DataFrame]]
    ) -> dict[str, DataFrame]:
        """Like :meth:`tables`, for tables produced by a single ``build`` call, which is skipped if they all exist."""
        all_exist = all(
            folders.exists(self.spark, f"{self.path}/{name}") for name in names
        )
        dfs_by_name = {} if all_exist else build()
        return self.tables({name: partial(dfs_by_name.get, name) for name in names})


def save_report_table(
    df: DataFrame, name: str, output: str | None, source: str
) -> DataFrame:
    """Save ``df``, derived from the files at ``source``, as the table ``name`` in the report folder ``output``.

    Without an ``output``, the table is written to a new folder on shared storage.
    """
    return (
        ReportFolder(df.sparkSession, output, source).table(name, lambda: df)
        if output
        else materialize_to_parquet(df, name)
    )


def _compute_fingerprint(
    spark: SparkSession, source: str, options: object, ignored: str
) -> str:
    """Hash the options and the source files' paths, sizes and modification times, without opening any file."""
    files = spark.read.format("binaryFile").load(str(source), recursiveFileLookup=True)
    files = files.filter(~F.col("path").startswith(f"{ignored}/"))
    file_stats = files.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return hashlib.sha256(repr((*file_stats, options)).encode()).hexdigest()[:32]
