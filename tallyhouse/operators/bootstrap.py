"""Percentile bootstrap confidence intervals (Efron 1979) for the means of groups of any size.

Large groups are split into fixed-size chunks. A resample's ``n`` draws are distributed multinomially across the
chunks. Each chunk computes its own draw count by traversing a binary tree of seeded binomial splits, which is identical
for all chunks in the group. Chunks can therefore resample independently and still draw exactly ``n`` rows in total.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse import settings
from tallyhouse.functions.columns import quoted_col, columns
from tallyhouse.operators.joins import Lookup, union_all
from tallyhouse.operators.sequences import with_row_number
from tallyhouse.session import register_for_pickling

register_for_pickling(__name__)

# Decimal sums don't depend on the order of addition.
_EXACT_DECIMAL_TYPE = "decimal(38,6)"


@dataclass(frozen=True)
class BootstrapConfig:
    """Resampling settings. A task holds at most ``chunk_rows`` values of a group at a time."""

    resamples: int = 1000
    confidence: float = 0.95
    seed: int = 0
    chunk_rows: int = 2048

    @property
    def ends(self) -> list[int]:
        """The indices of the interval's lower and upper bounds in the sorted resamples."""
        return [
            round((self.resamples - 1) * (1 + sign * self.confidence) / 2)
            for sign in (-1, 1)
        ]

    def draws(self, chunk_index: int, row_count: int, group_seed: int) -> np.ndarray:
        """Return how many of each resample's ``row_count`` draws are allocated to this chunk of a group."""
        draw_counts = np.full(self.resamples, row_count)
        chunk_size = self.chunk_rows
        start, end = 0, -(-row_count // chunk_size)
        while end - start > 1:
            middle = (start + end) // 2
            left_fraction = (
                (middle - start)
                * chunk_size
                / (min(end * chunk_size, row_count) - start * chunk_size)
            )
            left_counts = np.random.default_rng([group_seed, start, end]).binomial(
                draw_counts, left_fraction
            )
            draw_counts, start, end = (
                (left_counts, start, middle)
                if chunk_index < middle
                else (draw_counts - left_counts, middle, end)
            )
        return draw_counts

    def sums(self, chunks: pa.StructArray) -> Iterator[np.ndarray]:
        """Yield each chunk's partial sums, one per resample."""
        value_lists = chunks.field("values")
        chunk_values = np.split(
            value_lists.flatten().to_numpy(),
            np.cumsum(value_lists.value_lengths().to_numpy())[:-1],
        )
        chunk_metadata = [
            chunks.field(name).to_pylist() for name in ("chunk", "rows", "seed")
        ]
        for values, chunk_index, row_count, group_seed in zip(
            chunk_values, *chunk_metadata
        ):
            draw_counts = self.draws(chunk_index, row_count, group_seed)
            sample_indices = np.random.default_rng(
                [group_seed, chunk_index, chunk_index + 1]
            ).integers(len(values), size=draw_counts.sum())
            sums = np.zeros(self.resamples)
            has_draws = draw_counts > 0
            sums[has_draws] = np.add.reduceat(
                np.take(values, sample_indices),
                (np.cumsum(draw_counts) - draw_counts)[has_draws],
            )
            yield sums


def bootstrap_mean_intervals(
    df: DataFrame,
    group_col: str,
    value_col: str,
    id_col: str,
    config: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return the ``size``, ``mean`` and confidence interval (``ci_low``, ``ci_high``) of each non-null group.

    Both bounds are means of actual resamples, and are null for groups with fewer than two values. The draws depend
    only on the seed and the group's own values, so partitioning and task retries don't affect the result.
    """
    observations = (
        df.filter(quoted_col(group_col).isNotNull())
        .select(*columns([group_col, value_col, id_col]))
        .toDF("group", "value", "id")
    )
    large_groups = Lookup(
        observations.groupBy("group")
        .agg(*_group_aggregates())
        .filter(F.col("rows") > config.chunk_rows),
        "group",
    )
    intervals = _bootstrap_small_groups(
        large_groups.join(observations, "left_anti"), config
    ).unionByName(
        _bootstrap_large_groups(large_groups.join(observations, "inner"), config)
    )
    return intervals.select(
        F.col("group").alias(group_col),
        "size",
        F.try_divide(F.col("total").cast("double"), "rows").alias("mean"),
        F.try_divide(F.col("ends")[0], "rows").alias("ci_low"),
        F.try_divide(F.col("ends")[1], "rows").alias("ci_high"),
    )


def _group_aggregates() -> list[Column]:
    total = F.sum(F.col("value").cast(_EXACT_DECIMAL_TYPE))
    return [
        F.count("*").alias("size"),
        F.count("value").alias("rows"),
        total.alias("total"),
    ]


def _collect_sorted_values() -> Column:
    return F.sort_array(F.collect_list(F.col("value").cast("double"))).alias("values")


def _chunk_struct(config: BootstrapConfig) -> Column:
    seed = F.shiftrightunsigned(F.xxhash64("group", F.lit(config.seed)), 1)
    return F.struct("values", "chunk", "rows", seed.alias("seed"))


def _bootstrap_small_groups(df: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Bootstrap the groups that fit in one chunk. Each is resampled entirely within a single task."""

    @F.arrow_udf("array<double>")
    def compute_sum_bounds(chunks: pa.Array) -> pa.Array:
        return pa.array(
            (np.sort(sums)[config.ends] for sums in config.sums(chunks)),
            pa.list_(pa.float64()),
        )

    chunks = df.groupBy("group").agg(
        *_group_aggregates(), _collect_sorted_values(), F.lit(0).alias("chunk")
    )
    resampled = chunks.filter(F.col("rows") > 1).withColumn(
        "ends", compute_sum_bounds(_chunk_struct(config))
    )
    return union_all([resampled, chunks.filter(F.col("rows") <= 1)]).drop(
        "values", "chunk"
    )


def _bootstrap_large_groups(df: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Bootstrap the groups that span multiple chunks, aggregating each resample's partial sums in Spark."""

    @F.arrow_udf("array<double>")
    def compute_partial_sums(chunks: pa.Array) -> pa.Array:
        return pa.array(config.sums(chunks), pa.list_(pa.float64()))

    group_cols = ["group", "size", "rows", "total"]
    numbered = with_row_number(
        df.filter(F.col("value").isNotNull()), ["value", "id"], "number", by=["group"]
    )
    sorted_sums = F.sort_array(F.collect_list("sum"))
    return (
        numbered.withColumn("chunk", F.expr(f"(number - 1) div {config.chunk_rows}"))
        # Chunks are small but compute-heavy, so AQE must not coalesce these partitions by size.
        .repartition(settings.get_shuffle_partitions(df.sparkSession), "group", "chunk")
        .groupBy(*group_cols, "chunk")
        .agg(_collect_sorted_values())
        .select(
            *group_cols,
            F.posexplode(compute_partial_sums(_chunk_struct(config))).alias(
                "resample", "sum"
            ),
        )
        .groupBy(*group_cols, "resample")
        .agg(F.sum(F.col("sum").cast(_EXACT_DECIMAL_TYPE)).cast("double").alias("sum"))
        .groupBy(*group_cols)
        .agg(F.array(*[sorted_sums[index] for index in config.ends]).alias("ends"))
    )
