"""Pack tokenized documents into training sequences using length patterns (based on Krell et al. 2021).

Spark counts the pieces per length, and the packing plan is built from that fixed-size histogram alone. Each piece is
then assigned to a sequence by its rank among pieces of the same length, so no task ever holds a list of documents.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm import tokens
from tallyhouse.llm.patterns import PackingRun, plan_runs
from tallyhouse.llm.texts import (
    build_binary_array,
    select_id_and_text,
    map_batches,
    concat_ranges,
    slice_batches,
)
from tallyhouse.operators.sequences import with_row_number
from tallyhouse.workspace import materialize_to_parquet

# Maximum number of distinct sizes passed to the solver. Larger capacities bucket lengths into multi-token units.
_MAX_SIZES = 1024


def tokenize_and_split(
    docs: DataFrame,
    capacity: int = 1024,
    tokenizer_path: str | None = None,
    end_id: int = tokens.END_ID,
) -> DataFrame:
    """Tokenize each row and split it into pieces: ``doc_id``, zero-based ``piece``, ``start``, ``length`` and ``ids``.

    Only documents longer than ``capacity`` are split, and every piece after the first has exactly ``capacity`` tokens.
    Null or empty text produces only ``end_id``. Duplicate rows and rows with a null ``doc_id`` are processed normally.
    Text is never truncated, and other columns are ignored.
    """
    tokenizer = tokens.read_tokenizer(tokenizer_path)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_batches(batches, tokens.SLICE_BYTES):
            encoder = encoder or tokens.Encoder(tokenizer, end_id)
            ids, offsets = encoder.encode(batch["text"])
            counts = -(-np.diff(offsets) // capacity)
            row_idx = np.repeat(np.arange(len(batch)), counts)
            piece_idx = concat_ranges(np.zeros_like(counts), counts)
            bounds = np.concatenate(
                [
                    [0],
                    offsets[row_idx + 1] - (counts[row_idx] - 1 - piece_idx) * capacity,
                ]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": bounds[:-1] - offsets[row_idx],
                    "length": np.diff(bounds),
                    "ids": build_binary_array(ids, bounds * tokens.ID.itemsize).cast(
                        pa.binary()
                    ),
                }
            )

    return map_batches(
        select_id_and_text(docs),
        tokenize_partition,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_sequences(
    pieces: DataFrame, capacity: int = 1024, order: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each row of ``pieces`` a ``sequence_id`` and an ``offset`` in that sequence, starting at 0 with no gaps.

    Every ``length`` must be between 1 and ``capacity``. Pieces of equal length are assigned by ``order``, and duplicate
    rows are placed separately. Other columns pass through; existing ``sequence_id`` and ``offset`` columns are
    replaced. Empty input produces empty output.
    """
    spark = pieces.sparkSession
    bucket_width = -(-capacity // _MAX_SIZES)
    sort_keys = [F.col(name).alias(f"key_{i}") for i, name in enumerate(order)]
    row_struct = F.struct("*").alias("row")
    rows = materialize_to_parquet(
        pieces.select(
            F.monotonically_increasing_id().alias("id"),
            "length",
            *sort_keys,
            row_struct,
        ),
        "pieces",
    )

    is_valid_length = F.col("length").between(1, capacity)
    size = F.when(
        is_valid_length,
        F.least(
            F.ceil(F.col("length") / bucket_width), F.lit(capacity // bucket_width)
        ),
    ).otherwise(0)
    bucketed = rows.drop("row").withColumn("size", size)
    histogram = np.zeros(capacity // bucket_width + 1, np.int64)
    for bucket, count in bucketed.groupBy("size").count().collect():
        histogram[bucket] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces don't have a length from 1 to {capacity}"
        )

    # Each size splits at most two sequence ranges, so the plan's length is bounded by the capacity alone.
    plan = np.array(plan_runs(histogram), np.int64).reshape(-1, len(PackingRun._fields))
    runs = spark.createDataFrame(pa.table(dict(zip(PackingRun._fields, plan.T))))
    ranked = with_row_number(
        bucketed, [*(f"key_{i}" for i in range(len(order))), "id"], "rank", by=["size"]
    )
    index_in_run = F.col("rank") - 1 - F.col("pieces_before")
    matched = ranked.join(F.broadcast(runs), "size").filter(
        index_in_run.between(0, F.col("sequences") * F.col("each") - 1)
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
    assignments = matched.withColumn(
        "sequence_id", F.col("first_sequence") + index_in_run % F.col("sequences")
    ).select(
        "id",
        "sequence_id",
        (F.sum("length").over(sequence_window) - F.col("length")).alias("offset"),
    )
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in pieces.drop("sequence_id", "offset").columns
    ]
    return rows.join(assignments.hint("shuffle_hash"), "id").select(
        *passthrough_cols, "sequence_id", "offset"
    )


def sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces by ``sequence_id`` into concatenated ``ids`` and per-piece ``doc_ids`` and ``offsets``."""
    grouped = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias("parts")
    )
    return grouped.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )
