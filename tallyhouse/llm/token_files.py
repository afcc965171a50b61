"""Store token ids in seekable Zstandard files, so readers decompress only the requested documents.

A folder contains shards and a Parquet ``manifest`` that lists them. Shards follow the Zstandard seekable format, so
``zstd -d`` decompresses them to raw ids. All integers are little-endian, and the layout is:

1. One independent frame per document, with 16-bit ids if the vocabulary fits and 32-bit ids otherwise.
2. A skippable frame with the bytes per id (8 bits) and each frame's ``doc_id`` (64 bits).
3. The seek table, a skippable frame with each preceding frame's compressed size, decompressed size and checksum (32
   bits each), followed by the number of frames (32), a descriptor (8) and a magic number (32).
"""

import posixpath
import struct
import uuid
from collections.abc import Collection, Iterable, Iterator
from itertools import chain, pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import settings
from tallyhouse.llm import tokens
from tallyhouse.llm.texts import (
    select_id_and_text,
    map_batches,
    lengths_to_offsets,
    slice_batches,
)
from tallyhouse.operators.sequences import with_running_totals
from tallyhouse.sources import folders
from tallyhouse.workspace import materialize_to_parquet

# Magic numbers and the checksum flag of the Zstandard frame and seekable formats.
_SKIPPABLE_FRAME_MAGIC = 0x184D2A50
_SEEK_TABLE_FRAME_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80

_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    end_id: int = tokens.END_ID,
    level: int = 3,
) -> DataFrame:
    """Tokenize ``docs`` into shards under ``folder``, in ascending ``doc_id`` order, and return the manifest.

    Each task attempt writes its own file. The manifest is published last and lists only files from successful
    attempts, so an interrupted run is safe to retry. Raises ``FileExistsError`` if the folder already has a manifest.

    Null or empty text produces only ``end_id``. Rows with duplicate ``doc_id`` values each get a frame. Rows with a
    null ``doc_id`` can't be looked up and are dropped. Empty input produces an empty manifest. Text is never truncated,
    and other columns are ignored.
    """
    spark = docs.sparkSession
    if folders.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder}/manifest")
    tokenizer = tokens.read_tokenizer(tokenizer_path)
    folder_uri = _get_folder_uri(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches, tokens.SLICE_BYTES)
        if (first_slice := next(slices, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        name = f"shards/{shard_id // 1000:04d}/{shard_id:07d}-{uuid.uuid4().hex}.zst"
        filesystem, root = fs.FileSystem.from_uri(folder_uri)
        filesystem.create_dir(posixpath.join(root, posixpath.dirname(name)))
        with filesystem.open_output_stream(
            posixpath.join(root, name), compression=None, buffer_size=1 << 20
        ) as file:
            summary = _write_shard(
                file,
                chain([first_slice], slices),
                tokens.Encoder(tokenizer, end_id),
                level,
            )
        yield pa.RecordBatch.from_pylist([{"shard": shard_id, "file": name, **summary}])

    sort_keys = ["doc_id", F.xxhash64("text")]
    partitioned = (
        select_id_and_text(docs)
        .filter(F.col("doc_id").isNotNull())
        .repartitionByRange(*sort_keys)
    )
    schema = "shard bigint, file string, first_doc_id bigint, last_doc_id bigint, n_documents bigint, n_tokens bigint"
    shards = map_batches(
        partitioned.sortWithinPartitions(*sort_keys), write_partition, schema
    )
    manifest = with_running_totals(
        materialize_to_parquet(shards, "shards"),
        ["shard"],
        {"start": F.col("n_tokens")},
    )
    return folders.publish_table(
        manifest.withColumn("start", F.col("start") - F.col("n_tokens")),
        f"{folder}/manifest",
    )


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` (32-bit integers).

    If ``doc_ids`` is given, only the matching shards and frames are read; unknown ids produce no rows. A frame checksum
    mismatch fails the job.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    folder_uri = _get_folder_uri(spark, folder)
    requested_ids = None if doc_ids is None else np.array(sorted(doc_ids), np.int64)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(folder_uri)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            if (
                requested_ids is None
                or (
                    (shard["first_doc_id"] <= requested_ids)
                    & (requested_ids <= shard["last_doc_id"])
                ).any()
            ):
                with filesystem.open_input_file(
                    posixpath.join(root, shard["file"])
                ) as file:
                    yield from ShardReader(file, shard["file"]).batches(
                        shard["start"], requested_ids
                    )

    partitioned = manifest.repartitionById(
        settings.get_shuffle_partitions(spark), F.col("shard").cast("int")
    )
    return partitioned.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


class ShardReader:
    """Random-access reader for a shard. Initialization reads only the two trailing metadata frames."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._file = file
        self._name = name
        self._decompressor = zstandard.ZstdDecompressor()
        footer_size = struct.calcsize(_FOOTER)
        entry_size = struct.calcsize(_ENTRY)
        table_end = file.size() - footer_size
        footer = (
            file.read_at(footer_size, table_end)
            if table_end > 0
            else bytes(footer_size)
        )
        n_frames, descriptor, magic = struct.unpack(_FOOTER, footer)
        if (descriptor, magic) != (
            _CHECKSUM_FLAG,
            _SEEKABLE_MAGIC,
        ) or not 0 < n_frames * entry_size < table_end:
            raise ValueError(f"{name} doesn't end in a seek table")
        seek_table = np.frombuffer(
            file.read_at(n_frames * entry_size, table_end - n_frames * entry_size),
            "<u4",
        )
        self._offsets = lengths_to_offsets(seek_table[0::3]).tolist()
        self._checksums = seek_table[2::3]
        index = self._frame(n_frames - 1)[struct.calcsize(_HEADER) :]
        self._width = index[0]
        self.doc_ids = np.frombuffer(index[1:], "<i8")
        self._starts = lengths_to_offsets(seek_table[1::3] // self._width)

    def ids(self, frame_idx: int) -> np.ndarray:
        """Return the token ids of document ``doc_ids[frame_idx]``, verified against the seek table checksum."""
        try:
            decompressed = self._decompressor.decompress(self._frame(frame_idx))
        except zstandard.ZstdError as error:
            raise ValueError(f"frame {frame_idx} of {self._name} is damaged") from error
        if _compute_checksum(decompressed) != self._checksums[frame_idx]:
            raise ValueError(f"frame {frame_idx} of {self._name} is damaged")
        return np.frombuffer(decompressed, f"<u{self._width}").astype(tokens.ID)

    def batches(
        self, start: int, requested_ids: np.ndarray | None
    ) -> Iterator[pa.RecordBatch]:
        """Yield :func:`read_token_files` rows in batches of a few megabytes. ``start`` is the shard's token offset."""
        selected = (
            np.arange(len(self.doc_ids))
            if requested_ids is None
            else np.flatnonzero(np.isin(self.doc_ids, requested_ids))
        )
        batch_ids = self._starts[selected] * tokens.ID.itemsize // tokens.SLICE_BYTES
        for frame_indices in np.split(selected, np.flatnonzero(np.diff(batch_ids)) + 1):
            yield pa.record_batch(
                {
                    "doc_id": self.doc_ids[frame_indices],
                    "start": start + self._starts[frame_indices],
                    "n_tokens": self._starts[frame_indices + 1]
                    - self._starts[frame_indices],
                    "ids": pa.array(
                        [self.ids(frame_idx).tobytes() for frame_idx in frame_indices],
                        pa.binary(),
                    ),
                }
            )

    def _frame(self, frame_idx: int) -> bytes:
        return self._file.read_at(
            self._offsets[frame_idx + 1] - self._offsets[frame_idx],
            self._offsets[frame_idx],
        )


def _write_shard(
    file: pa.NativeFile,
    batches: Iterable[pa.RecordBatch],
    encoder: tokens.Encoder,
    level: int,
) -> dict:
    compressor = zstandard.ZstdCompressor(level, write_checksum=True)
    bytes_per_id = 2 if encoder.largest_id < 1 << 16 else 4
    seek_table = bytearray()
    doc_id_chunks = []
    n_tokens = 0

    def write_frame(frame: bytes, uncompressed: bytes) -> None:
        file.write(frame)
        seek_table.extend(
            struct.pack(
                _ENTRY, len(frame), len(uncompressed), _compute_checksum(uncompressed)
            )
        )

    for batch in batches:
        ids, offsets = encoder.encode(batch["text"])
        data = ids.astype(f"<u{bytes_per_id}").tobytes()
        for start, end in pairwise((offsets * bytes_per_id).tolist()):
            write_frame(compressor.compress(data[start:end]), data[start:end])
        doc_id_chunks.append(batch["doc_id"].to_numpy().astype("<i8"))
        n_tokens += len(ids)
    doc_ids = np.concatenate(doc_id_chunks)
    write_frame(
        _build_skippable_frame(
            _SKIPPABLE_FRAME_MAGIC, bytes([bytes_per_id]) + doc_ids.tobytes()
        ),
        b"",
    )
    file.write(
        _build_skippable_frame(
            _SEEK_TABLE_FRAME_MAGIC,
            seek_table
            + struct.pack(_FOOTER, len(doc_ids) + 1, _CHECKSUM_FLAG, _SEEKABLE_MAGIC),
        )
    )
    return {
        "first_doc_id": doc_ids[0],
        "last_doc_id": doc_ids[-1],
        "n_documents": len(doc_ids),
        "n_tokens": n_tokens,
    }


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_HEADER, magic, len(payload)) + payload


def _compute_checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _get_folder_uri(spark: SparkSession, folder: str) -> str:
    return quote(folders.qualify_path(spark, folder), safe=":/@")
