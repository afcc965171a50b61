"""Fuzzy detection of benchmark text in documents by q-gram filtering (based on Rasmussen, Stoye and Myers 2006).

A passage of m characters that occurs with at most k edits keeps at least ``m + 1 - q * (k + 1)`` of its q-grams, and
they lie on k + 1 adjacent diagonals. Shared q-grams are counted in overlapping bands of diagonals, and only the
bands that reach this bound are aligned. The filter has no false negatives, and documents are never shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.texts import (
    to_code_points,
    normalize_code_points,
    lengths_to_offsets,
    concat_ranges,
    make_text_udf,
    sanitize_text,
)
from tallyhouse.workspace import materialize_to_parquet

_MATCHES = "array<struct<item_id: bigint, start: bigint, end: bigint, edits: int, passages: int>>"
# Short passages get a smaller edit budget, so that the bound never falls below this many q-grams.
_MIN_SHARED_GRAMS = 8
_HITS_AT_ONCE = 1 << 20
_BANDS_AT_ONCE = 4096


@dataclass(frozen=True)
class ContaminationRule:
    """Criteria for contamination: a benchmark passage matched with at most ``error_rate`` edits per character.

    Matching is case-insensitive, and runs of non-alphanumeric characters collapse to one space. Each item is split
    into passages of ``passage_chars`` characters, one every ``stride``. A shorter item is a single passage, and items
    under ``min_chars`` are skipped as too short to indicate contamination. ``block_passages`` limits the size of the
    index that tasks hold at a time.
    """

    passage_chars: int = 64
    stride: int = 16
    min_chars: int = 24
    error_rate: float = 0.1
    gram_chars: int = 8
    block_passages: int = 32768

    def __post_init__(self):
        if (
            not self.gram_chars + _MIN_SHARED_GRAMS - 1
            <= self.min_chars
            <= self.passage_chars
        ):
            raise ValueError(
                "min_chars must leave room for eight q-grams, and be at most passage_chars"
            )

    def passages(self, text: str) -> list[str]:
        """Normalize a benchmark item's text and split it into distinct passages."""
        normalized = " ".join(
            normalize_code_points(to_code_points(text))
            .tobytes()
            .decode("utf-32-le")
            .split()
        )
        last_start = max(len(normalized) - self.passage_chars, 0)
        starts = (
            [*range(0, last_start, self.stride), last_start]
            if len(normalized) >= self.min_chars
            else []
        )
        return list(
            dict.fromkeys(
                normalized[start : start + self.passage_chars] for start in starts
            )
        )

    def edit_budget(self, length: int) -> int:
        """Return the maximum edit distance allowed for a passage of this length."""
        return min(
            int(length * self.error_rate),
            (length + 1 - _MIN_SHARED_GRAMS) // self.gram_chars - 1,
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag, and its ``matches`` against ``benchmark``.

    A match holds the ``item_id``, the number of ``passages`` matched, the minimum ``edits`` among them, and the
    ``start`` and ``end`` in code points of the span covering them. Ties for a passage go to the earliest position.

    Null and empty texts on either side match nothing. Items with the same id, including null, count as one. Duplicate
    documents and those with a null ``doc_id`` get a row each. With an empty benchmark nothing is contaminated. Texts
    are never truncated, and other columns are ignored.
    """
    matched = _with_benchmark_matches(docs.select("doc_id", "text"), benchmark, rule)
    return matched.select(
        "row.doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.sort_array("matches").alias("matches"),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all columns."""
    return (
        _with_benchmark_matches(docs, benchmark, rule)
        .filter(F.size("matches") == 0)
        .select("row.*")
    )


def _with_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return each ``row`` with its ``matches``, scanning the documents once per block of benchmark passages.

    An item that crosses a block boundary gets a separate match for each block in which it is found.
    """
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitize_text().alias("text")
    ).distinct()
    sorted_items = items.orderBy("item_id", "text").toLocalIterator()
    passages = (
        (item_id, passage)
        for item_id, text in sorted_items
        for passage in rule.passages(text)
    )
    result = docs.select(
        F.struct("*").alias("row"), F.array().cast(_MATCHES).alias("matches")
    )
    for block_idx, block in enumerate(
        iter(lambda: list(islice(passages, rule.block_passages)), [])
    ):
        block_matches = make_text_udf(PassageIndex(block, rule).search, _MATCHES)(
            sanitize_text("row.text")
        )
        result = (
            materialize_to_parquet(result, "leaks") if block_idx else result
        ).withColumn("matches", F.concat("matches", block_matches))
    return result


class PassageIndex:
    """Inverted q-gram index over a block of ``(item_id, passage)`` pairs. Hash collisions only add candidate hits."""

    def __init__(
        self, block: Sequence[tuple[int | None, str]], rule: ContaminationRule
    ):
        self._items = [item_id for item_id, _ in block]
        self._q = rule.gram_chars
        self._longest = rule.passage_chars
        self._lengths = np.array([len(passage) for _, passage in block])
        self._budgets = np.array([rule.edit_budget(length) for length in self._lengths])
        self._needed = self._lengths + 1 - self._q * (self._budgets + 1)
        # A band is two adjacent bins, so every run of budget + 1 diagonals lies within one band.
        self._slack = int(self._budgets.max())
        self._bin_bits = self._slack.bit_length()
        self._band_width = (2 << self._bin_bits) + 2 * self._slack
        code_points = to_code_points(
            "".join(passage.ljust(self._longest) for _, passage in block)
        )
        self._passages = code_points.reshape(len(block), -1)

        gram_positions = concat_ranges(
            np.arange(len(block)) * self._longest, self._lengths - self._q + 1
        )
        self._slot_bits = min(len(gram_positions).bit_length() + 2, 23)
        slots = self._slots(code_points)[gram_positions]
        passage_ids, offsets = np.divmod(
            gram_positions[np.argsort(slots, kind="stable")], self._longest
        )
        # Adding a text position gives the passage id in the high bits and a positive diagonal in the low bits.
        self._postings = (passage_ids << 32) + self._longest - offsets
        self._starts = lengths_to_offsets(
            np.bincount(slots, minlength=1 << self._slot_bits)
        ).astype(np.int32)
        self._filled = np.diff(self._starts) > 0

    def search(self, texts: list[str]) -> list[list[dict]]:
        """Return the matches for each text, in the format described in :func:`find_contamination`."""
        # Search the concatenated texts, separated by gaps too wide for any band to span.
        gap = self._band_width + self._longest
        lengths = np.array([len(text) for text in texts])
        text_starts = lengths_to_offsets(lengths + gap) + gap
        normalized = normalize_code_points(
            to_code_points((" " * gap).join(["", *texts, ""]))
        )
        normalized[concat_ranges(text_starts - gap, np.full(len(text_starts), gap))] = 0
        is_space = normalized == ord(" ")
        source_positions = np.flatnonzero(~(is_space & np.roll(is_space, 1)))
        code_points = normalized[source_positions]

        best_alignments: dict[tuple[int, int], tuple[int, int, int]] = {}
        for passage_id, diagonal in self._promising_bands(code_points):
            passage_id, edits, start, end = self._align(
                code_points, passage_id, diagonal
            )
            row = (
                np.searchsorted(text_starts, source_positions[end - 1], side="right")
                - 1
            )
            span = np.clip(
                [
                    source_positions[start] - text_starts[row],
                    source_positions[end - 1] + 1 - text_starts[row],
                ],
                0,
                lengths[row],
            )
            for key, alignment in zip(
                zip(row.tolist(), passage_id.tolist()),
                zip(edits.tolist(), *span.tolist()),
            ):
                best_alignments[key] = min(
                    best_alignments.get(key, alignment), alignment
                )

        by_item: list[dict] = [{} for _ in texts]
        for (row, passage_id), alignment in best_alignments.items():
            by_item[row].setdefault(self._items[passage_id], []).append(alignment)
        return [
            [
                _build_match(item_id, *zip(*alignments))
                for item_id, alignments in items.items()
            ]
            for items in by_item
        ]

    def _slots(self, code_points: np.ndarray) -> np.ndarray:
        n_grams = len(code_points) - self._q + 1
        hashes = np.zeros(n_grams, np.uint32)
        for offset in range(self._q):
            hashes += code_points[offset : offset + n_grams]
            hashes *= np.uint32(0x9E3779B1)
        return (hashes >> np.uint32(32 - self._slot_bits)).astype(np.intp)

    def _promising_bands(
        self, code_points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the passage ids and lowest diagonals of candidate bands with enough shared q-grams.

        Repetitive text can produce a very large number of hits, so they are counted in bounded, overlapping chunks.
        """
        slots = self._slots(code_points)
        positions = np.flatnonzero(self._filled[slots])
        slots = slots[positions]
        posting_starts = self._starts[slots]
        counts = self._starts[slots + 1] - posting_starts
        chunk_ids = lengths_to_offsets(counts)[:-1] // _HITS_AT_ONCE
        min_hits = int(self._needed.min())
        for chunk_start, chunk_end in pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(positions)]
        ):
            chunk = slice(
                chunk_start,
                np.searchsorted(
                    positions, positions[chunk_end - 1] + self._longest + self._slack
                ),
            )
            hits = self._postings[
                concat_ranges(posting_starts[chunk], counts[chunk])
            ] + np.repeat(positions[chunk], counts[chunk])
            bins = np.sort(hits >> self._bin_bits)
            bands = np.unique(
                bins[np.flatnonzero(bins[min_hits - 1 :] - bins[: 1 - min_hits] <= 1)]
            )
            n_shared = np.searchsorted(bins, bands + 2) - np.searchsorted(bins, bands)
            bands <<= self._bin_bits
            bands = bands[n_shared >= self._needed[bands >> 32]]
            for start in range(0, len(bands), _BANDS_AT_ONCE):
                passage_ids, diagonals = np.divmod(
                    bands[start : start + _BANDS_AT_ONCE], 1 << 32
                )
                yield passage_ids, diagonals - self._longest

    def _align(
        self, code_points: np.ndarray, passage_ids: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run banded alignment and return the id, edits, start and end of each passage within its edit budget.

        Each cell encodes ``edits * width + starting diagonal``, so a single minimum tracks both.
        """
        width = self._band_width
        lengths = self._lengths[passage_ids]
        band_starts = diagonals - self._slack
        text = code_points.take(
            np.arange(self._longest + width)[:, None] + band_starts, mode="clip"
        )
        insertion_costs = np.arange(width, dtype=np.int32)[:, None] * width
        costs = np.repeat(insertion_costs // width, len(passage_ids), axis=1)
        final_costs = np.empty_like(costs)
        for step, passage_chars in enumerate(
            self._passages[passage_ids].T[: lengths.max()]
        ):
            next_costs = costs + (
                text[step : step + width] != passage_chars
            ) * np.int32(width)
            np.minimum(next_costs[:-1], costs[1:] + width, out=next_costs[:-1])
            costs = (
                np.minimum.accumulate(next_costs - insertion_costs) + insertion_costs
            )
            final_costs[:, lengths == step + 1] = costs[:, lengths == step + 1]
        edits, start = np.divmod(final_costs.min(axis=0), width)
        is_match = edits <= self._budgets[passage_ids]
        return (
            passage_ids[is_match],
            edits[is_match],
            (band_starts + start)[is_match],
            (band_starts + lengths + final_costs.argmin(axis=0))[is_match],
        )


def _build_match(
    item_id: int | None,
    edits: Sequence[int],
    starts: Sequence[int],
    ends: Sequence[int],
) -> dict:
    return {
        "item_id": item_id,
        "start": min(starts),
        "end": max(ends),
        "edits": min(edits),
        "passages": len(edits),
    }
