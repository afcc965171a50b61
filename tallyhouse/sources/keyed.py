"""A Parquet table with upserts and deletes, for clusters without a table format that supports ``MERGE``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import quoted_col, columns
from tallyhouse.operators.joins import union_all
from tallyhouse.sources import folders
from tallyhouse.sources.tables import create_empty_df


class KeyedTable:
    """A merge-on-read table stored as a folder of numbered commits, each a full snapshot or a delta of changed rows.

    A merge writes only a delta, so its cost scales with the batch rather than the table; every
    ``snapshot_every``-th commit compacts the deltas into a new snapshot. Commits are atomic and immutable, so the
    last complete version stays readable after an interruption. Commits before the latest snapshot are no longer
    read. Assumes non-null keys, at most a few rows per key, and a single writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        snapshot_every: int = 16,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)
        self.snapshot_every = snapshot_every

    def labels(self) -> list[str]:
        """Return the labels of the applied merges, oldest first. Empty if the table doesn't exist yet."""
        return [
            name.split(".", 2)[2] for name in folders.list_folder(self.spark, self.path)
        ]

    def read(self) -> DataFrame:
        """Return the current rows (empty before the first merge). Later merges don't affect the result."""
        live_commits = self._live_commits()
        if not live_commits:
            return create_empty_df(self.spark, self.schema)
        return self._apply(
            live_commits[0], [self._load(live_commits[1:])] if live_commits[1:] else []
        ).select(*columns(self.schema.names))

    def merge(
        self, label: str, upserts: DataFrame, deleted: DataFrame | None = None
    ) -> None:
        """Apply ``upserts``, replacing all stored rows with matching keys, and delete the keys in ``deleted``.

        ``label`` identifies the batch. A label that was already merged is skipped, so retries are idempotent.
        """
        applied_labels = self.labels()
        live_commits = self._live_commits()
        if label in applied_labels:
            return
        typed_cols = [
            quoted_col(field.name).cast(field.dataType) for field in self.schema
        ]
        changes = upserts.select(*typed_cols, F.lit(False).alias("_deleted"))
        if live_commits and deleted is not None:
            changes = union_all(
                [
                    changes,
                    deleted.select(*columns(self.key), F.lit(True).alias("_deleted")),
                ]
            )
        changes = changes.withColumn("_commit", F.lit(len(applied_labels)))

        commit_type = (
            "changes" if 0 < len(live_commits) < self.snapshot_every else "snapshot"
        )
        if live_commits and commit_type == "snapshot":
            changes = self._apply(
                live_commits[0],
                (
                    [self._load(live_commits[1:]), changes]
                    if live_commits[1:]
                    else [changes]
                ),
            )
        folders.publish_table(
            changes, f"{self.path}/{len(applied_labels):08d}.{commit_type}.{label}"
        )

    def _live_commits(self) -> list[str]:
        """Return the names of the latest snapshot and the delta commits after it."""
        commits = folders.list_folder(self.spark, self.path)
        snapshot_indices = [
            index
            for index, name in enumerate(commits)
            if name.split(".")[1] == "snapshot"
        ]
        return commits[snapshot_indices[-1] :] if snapshot_indices else []

    def _load(self, commits: Sequence[str]) -> DataFrame:
        storage_schema = (
            StructType([*self.schema])
            .add("_deleted", "boolean")
            .add("_commit", "integer")
        )
        return self.spark.read.schema(storage_schema).parquet(
            *[f"{self.path}/{name}" for name in commits]
        )

    def _apply(self, snapshot: str, deltas: Sequence[DataFrame]) -> DataFrame:
        """Apply ``deltas`` to the snapshot, replacing each changed key's rows with those from its latest commit."""
        if not deltas:
            return self._load([snapshot])
        changes = union_all(deltas)
        commit_window = Window.partitionBy(*columns(self.key)).orderBy(
            F.desc("_commit")
        )
        latest_df = changes.withColumn("_age", F.rank().over(commit_window)).filter(
            "_age = 1 and not _deleted"
        )
        return latest_df.drop("_age").unionByName(
            self._load([snapshot]).join(changes, self.key, "left_anti")
        )
