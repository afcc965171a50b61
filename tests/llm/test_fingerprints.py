"""Test fingerprint anchors against the definition of a closed syncmer."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.fingerprints import (
    CHAR_SYNCMERS,
    WORD_SYNCMERS,
    SyncmerConfig,
    extract_anchors,
    fingerprint,
    fingerprint_documents,
    jaccard_similarity,
    find_matching_spans,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_rows_equal, table


def collect_anchors(spark, text, syncmers=WORD_SYNCMERS):
    return [
        tuple(anchor)
        for anchor in spark.range(1)
        .select(extract_anchors(F.lit(text), syncmers))
        .first()[0]
    ]


def compute_ngram_hashes(spark, symbols, length):
    ngrams = [
        tuple(symbols[start : start + length])
        for start in range(len(symbols) - length + 1)
    ]
    ngrams_df = table(spark, ", ".join(f"s{n} string" for n in range(length)), ngrams)
    return [
        row[0]
        for row in ngrams_df.select(
            F.hash(*map(F.xxhash64, ngrams_df.columns))
        ).collect()
    ]


@pytest.mark.parametrize(
    "syncmers",
    [
        WORD_SYNCMERS,
        CHAR_SYNCMERS,
        SyncmerConfig(9, 3, r"\S"),
        SyncmerConfig(2, 1, r"\S"),
    ],
)
def test_anchors_are_closed_syncmers(spark, syncmers):
    text = generate_text(1, 80) + " 😀" + " la" * 12
    max_offset = syncmers.k - syncmers.s
    symbols = (
        text.split() if syncmers is WORD_SYNCMERS else re.findall(syncmers.symbol, text)
    )
    smer_hashes, kmer_hashes = (
        compute_ngram_hashes(spark, symbols, length)
        for length in (syncmers.s, syncmers.k)
    )
    positions = [
        i
        for i in range(len(kmer_hashes))
        if min(smer_hashes[i : i + max_offset + 1])
        in (smer_hashes[i], smer_hashes[i + max_offset])
    ]
    assert collect_anchors(spark, text, syncmers) == [
        (i, kmer_hashes[i]) for i in positions
    ]
    assert np.diff(positions).max() <= max_offset


def test_anchors_are_context_independent(spark):
    standalone = collect_anchors(spark, generate_text(1, 60))
    embedded = collect_anchors(
        spark, f"{generate_text(2, 17)}\n{generate_text(1, 60)} {generate_text(3, 9)}"
    )
    assert [
        (pos - 17, kmer_hash)
        for pos, kmer_hash in embedded
        if 17 <= pos <= 17 + 60 - WORD_SYNCMERS.k
    ] == standalone


def test_matches_moved_passages_by_position(spark):
    first = generate_text(1, 100)
    second = generate_text(2, 50)
    rows = [
        (1, f"{first} {second}", f"{second} {generate_text(3, 7)} {first}"),
        (2, first, second),
        (3, None, ""),
    ]
    spans = sorted(
        find_matching_spans(
            table(spark, "pair_id int, left string, right string", rows)
        ).collect()
    )
    assert [(row.pair_id, row.right_start - row.left_start) for row in spans] == [
        (1, 57),
        (1, -100),
    ]
    assert [row.length for row in spans] == pytest.approx([98, 48], abs=2)


def test_jaccard_similarity_reflects_text_overlap(spark):
    text = generate_text(1, 2000)
    half_overlap = f"{generate_text(1, 1000)} {generate_text(2, 1000)}"
    rows = [
        (text, text),
        (None, ""),
        ("a b", "a b"),
        (text, half_overlap),
        (text, generate_text(2, 2000)),
        ("a b", "a c"),
        ("", "a"),
    ]
    pairs = table(spark, "a string, b string", rows)
    similarities = [
        row[0]
        for row in pairs.select(
            jaccard_similarity(fingerprint(F.col("a")), fingerprint(F.col("b")))
        ).collect()
    ]
    assert similarities == [1, 1, 1, pytest.approx(1 / 3, abs=0.03), 0, 0, 0]


def test_fingerprints_edge_cases_without_python_udfs_or_shuffle(spark, capsys):
    result = fingerprint_documents(make_documents_df(spark, EDGE_CASE_ROWS))
    assert_rows_equal(
        result.select("doc_id", "n_chars"),
        [(doc_id, len(text or "")) for doc_id, text, _ in EDGE_CASE_ROWS],
    )
    fingerprints = {row.doc_id: row.fingerprint for row in result.collect()}
    assert (
        fingerprints[1] == fingerprints[2] == fingerprints[3] == []
        and fingerprints[7] == fingerprints[2**62] != []
    )
    assert len(fingerprints[5]) == pytest.approx(30_000 / 2, rel=0.05)
    result.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)


def test_empty_input_returns_no_fingerprints(spark):
    assert fingerprint_documents(make_documents_df(spark, [])).collect() == []
