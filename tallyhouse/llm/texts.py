"""Helpers for passing text to NumPy in size-bounded slices, without a Python object per word or character."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

MEGABYTE = 1 << 20

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(col_name: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to bigint and ``text`` cleaned by :func:`sanitize_text`."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), sanitize_text().alias("text")
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a batch size limit suited to text data."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MiB, unless the session already sets a limit.

    The JVM and the Python worker each hold several copies of a batch outside Spark-managed memory.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, 8 * MEGABYTE)


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = MEGABYTE
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batch slices, each with at most ``slice_bytes`` bytes of ``text``, excluding its last row."""
    for batch in batches:
        slice_ids = buffers(batch["text"])[1][:-1] // slice_bytes
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    slice_bytes: int = MEGABYTE,
) -> DataFrame:
    """Apply ``func`` to each slice of ``df`` (see :func:`slice_batches`); it must return the output columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, slice_bytes):
            yield pa.record_batch(list(func(batch)), schema=arrow_schema)

    return map_batches(df, apply, schema)


def make_text_udf(
    func: Callable[[list[str]], Sequence], return_type: str, slice_bytes: int = MEGABYTE
) -> Callable[[Column], Column]:
    """Build an Arrow UDF from ``func``, which takes a slice's texts and returns one value per text."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})], slice_bytes)
        return pa.concat_arrays(
            [
                pa.array([], arrow_type),
                *(
                    pa.array(func(batch["text"].to_pylist()), arrow_type)
                    for batch in batches
                ),
            ]
        )

    _limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply, return_type)


def buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array that has no nulls."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    large_binary = values.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and byte ``offsets``; the inverse of :func:`buffers`."""
    arrow_buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, arrow_buffers)


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the prefix sums of ``lengths``: each item's start offset, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace, returning the flattened words and each text's offsets into them."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    return (
        words.filter(is_non_empty).dictionary_encode(),
        lengths_to_offsets(is_non_empty)[offsets],
    )


def to_code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def normalize_code_points(code_points: np.ndarray) -> np.ndarray:
    """Lowercase alphanumeric characters and replace all others with spaces, preserving positions."""
    code_points = code_points.astype(np.intp)
    lookup = np.bincount(code_points).astype(np.uint32)
    present = np.flatnonzero(lookup)
    lookup[present] = [
        ord(char.lower()[0] if char.isalnum() else " ") for char in map(chr, present)
    ]
    return lookup[code_points]
