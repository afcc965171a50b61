"""Skew-resistant joins for tables in which one key holds a large share of the rows."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from tallyhouse import settings
from tallyhouse.functions.columns import quoted_col, columns, zero_if_null
from tallyhouse.workspace import materialize

# Conservative estimate of the per-field overhead in a row, excluding variable-length data.
_FIELD_BYTES = 16
# Salt buckets are hash-partitioned, so use several per partition to keep partition sizes balanced.
_SALTS_PER_PARTITION = 8


class Lookup:
    """A lookup table with one or a few rows per key, materialized and sized once for joins to large tables.

    A small lookup table is broadcast, which avoids shuffling the large table. Otherwise both sides are
    shuffled and the large table's hot keys are salted. Spark's own skew join optimization can't be relied
    on here because it skips joins whose other side is an aggregate.
    """

    def __init__(self, rows: DataFrame, key: str):
        self.key = key
        self.rows = materialize(rows)
        self.is_small = _fits_in_broadcast(self.rows)

    def join(
        self,
        fact_df: DataFrame,
        how: str = "left",
        on: str | None = None,
        rename: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Join ``fact_df`` to this table with a ``left``, ``inner``, ``left_semi`` or ``left_anti`` join.

        ``on`` is the join key's name in ``fact_df`` if it differs, and ``rename`` renames the lookup columns.
        """
        on = on or self.key
        lookup_df = self.rows.withColumnsRenamed({**(rename or {}), self.key: on})
        if self.is_small:
            return fact_df.join(F.broadcast(lookup_df), on, how)
        return _salted_join(fact_df, lookup_df, on, how)


def _fits_in_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` is within the broadcast size limit. Nested columns can't be sized, so they never fit."""
    if not all(isinstance(field.dataType, AtomicType) for field in rows.schema):
        return False
    varlen_cols = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, (StringType, BinaryType))
    ]
    row_bytes = sum(
        (zero_if_null(F.octet_length(col)) for col in columns(varlen_cols)),
        F.lit(_FIELD_BYTES * len(rows.columns)),
    )
    return rows.agg(zero_if_null(F.sum(row_bytes))).first()[
        0
    ] <= settings.get_max_broadcast_bytes(rows.sparkSession)


def _salted_join(fact_df: DataFrame, rows: DataFrame, key: str, how: str) -> DataFrame:
    """Join by salting the hot keys of ``fact_df`` and replicating only those keys' lookup rows for each salt."""
    spark = fact_df.sparkSession
    key_hash = F.xxhash64(quoted_col(key).cast(fact_df.schema[key].dataType))
    key_counts = fact_df.groupBy(key_hash.alias("_hash")).count()
    max_salts = _SALTS_PER_PARTITION * settings.get_shuffle_partitions(spark)
    rows_per_salt = key_counts.agg(
        F.greatest(
            F.sum("count") / max_salts, F.lit(settings.get_max_group_rows(spark))
        )
    ).scalar()
    # Fewer than `max_salts` keys can exceed `rows_per_salt`, regardless of data size.
    salt_counts = key_counts.select(
        "_hash", F.ceil(F.col("count") / rows_per_salt).alias("_pieces")
    )
    hot_keys = F.broadcast(materialize(salt_counts.filter(F.col("_pieces") > 1)))

    def with_salt_count(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_hash", key_hash)
            .join(hot_keys, "_hash", "left")
            .fillna(1, ["_pieces"])
            .drop("_hash")
        )

    salted_facts = with_salt_count(fact_df).withColumn(
        "_salt", F.spark_partition_id() % F.col("_pieces") + 1
    )
    replicated_lookup = with_salt_count(rows).withColumn(
        "_salt", F.explode(F.sequence(F.lit(1), "_pieces"))
    )
    return (
        salted_facts.drop("_pieces")
        .join(replicated_lookup.drop("_pieces"), [key, "_salt"], how)
        .drop("_salt")
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform an inner or left equi-join in which null keys match each other."""
    right_keys = {key: f"_right_{i}" for i, key in enumerate(keys)}
    conditions = [
        left_key.eqNullSafe(right_key)
        for left_key, right_key in zip(columns(keys), columns(right_keys.values()))
    ]
    joined = left.join(
        right.withColumnsRenamed(right_keys), reduce(operator.and_, conditions), how
    )
    return joined.drop(*right_keys.values())


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union ``tables`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )
