"""Tests that token files round-trip exactly and that only the requested documents are read."""

import io
import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pytest
import zstandard

from tallyhouse.llm import queries
from tallyhouse.llm.token_files import ShardReader, read_token_files, write_token_files
from tests.llm.brute_force import pack_token_ids, encode_text
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    query_sample_rows,
)
from tests.support import (
    assert_rows_equal,
    get_sample_data_folder,
    interrupt_before_publish,
)

SAMPLE_DOCS = [(doc_id, generate_text(doc_id, 50)) for doc_id in (1, 2, 3)]


def expected_rows(rows):
    encoded = sorted(
        (row[0], encode_text(row[1])) for row in rows if row[0] is not None
    )
    offsets = accumulate((len(ids) for _, ids in encoded), initial=0)
    return [
        (doc_id, offset, len(ids), pack_token_ids(ids))
        for (doc_id, ids), offset in zip(encoded, offsets)
    ]


@pytest.fixture
def shard(spark, tmp_path):
    (manifest_row,) = write_token_files(
        make_documents_df(spark, SAMPLE_DOCS), str(tmp_path)
    ).collect()
    return tmp_path / manifest_row.file


def test_edge_case_documents_round_trip_in_order(spark, any_scale, tmp_path):
    folder = str(tmp_path / "my tokens")
    write_token_files(make_documents_df(spark, EDGE_CASE_ROWS), folder)
    assert_rows_equal(read_token_files(spark, folder), expected_rows(EDGE_CASE_ROWS))
    assert_rows_equal(
        read_token_files(spark, folder, [7, 99]),
        [row for row in expected_rows(EDGE_CASE_ROWS) if row[0] == 7],
    )


def test_shard_is_valid_zstandard_file(shard):
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(io.BytesIO(shard.read_bytes()), read_across_frames=True)
        .read()
    )
    ids = [token_id for _, text in SAMPLE_DOCS for token_id in encode_text(text)]
    assert decompressed == struct.pack(f"<{len(ids)}H", *ids)
    assert struct.unpack("<IBI", shard.read_bytes()[-9:]) == (4, 0x80, 0x8F92EAB1)


@pytest.mark.parametrize(
    "place", [30, -9 - 3 * 12 - 1], ids=["in the frame", "in its checksum"]
)
def test_corruption_is_detected_and_other_documents_remain_readable(shard, place):
    # Deliberately corrupt one byte.
    content = bytearray(shard.read_bytes())
    content[place] ^= 1
    reader = ShardReader(pa.BufferReader(bytes(content)), "shard")
    assert reader.ids(1).tolist() == encode_text(SAMPLE_DOCS[1][1])
    with pytest.raises(ValueError, match="frame 0 of shard is damaged"):
        reader.ids(0)
    with pytest.raises(ValueError, match="seek table"):
        ShardReader(pa.BufferReader(bytes(content[:-1])), "shard")


def test_interrupted_write_can_be_retried_but_completed_write_is_not_overwritten(
    spark, tmp_path
):
    with interrupt_before_publish("manifest"):
        write_token_files(make_documents_df(spark, SAMPLE_DOCS), str(tmp_path))
    write_token_files(make_documents_df(spark, SAMPLE_DOCS), str(tmp_path))
    with pytest.raises(FileExistsError):
        write_token_files(make_documents_df(spark, []), str(tmp_path))
    assert_rows_equal(
        read_token_files(spark, str(tmp_path)), expected_rows(SAMPLE_DOCS)
    )


def test_preserves_token_ids_wider_than_16_bits(spark, tmp_path):
    write_token_files(make_documents_df(spark, [(1, "")]), str(tmp_path), end_id=70_000)
    assert_rows_equal(
        read_token_files(spark, str(tmp_path)), [(1, 0, 1, pack_token_ids([70_000]))]
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert_rows_equal(
        write_token_files(make_documents_df(spark, []), str(tmp_path)), []
    )
    assert_rows_equal(read_token_files(spark, str(tmp_path)), [])


def test_sample_documents_round_trip(spark):
    expected = [
        (*row[:3], zlib.crc32(row[3])) for row in expected_rows(query_sample_rows())
    ]
    assert_rows_equal(
        queries.token_file_contents(spark, get_sample_data_folder("sf0.001")), expected
    )
