"""Shingle sets and their circulant MinHash signatures (C-MinHash; Li and Li 2022)."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.texts import split_words

PARITY_WORDS = 16

_SHINGLE_BATCH_SIZE = 1024


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    A text with fewer words produces one shingle, and a text without words produces none.
    """
    words, offsets = split_words(texts)
    distinct_words = words.dictionary.cast(pa.binary()).to_pylist()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)[
        words.indices.to_numpy()
    ]
    words_remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(hashes))
    shingles = np.zeros_like(hashes)
    for step in range(min(width, len(hashes))):
        head = shingles[: len(hashes) - step]
        np.copyto(
            head,
            _splitmix64_finalize(head + hashes[step:]),
            where=words_remaining[: len(head)] > step,
        )
    shingle_sets = []
    for start, end in pairwise(offsets.tolist()):
        doc_shingles = np.sort(
            shingles[start : max(end - width + 1, min(start + 1, end))]
        )
        shingle_sets.append(
            np.concatenate(
                [
                    doc_shingles[:1],
                    doc_shingles[1:][doc_shingles[1:] != doc_shingles[:-1]],
                ]
            )
        )
    return shingle_sets


def compute_parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Return a bitmap with one bit per hash bin, set if the bin holds an odd number of shingles.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference
    (Sandes, Teodoro and Melo 2020).
    """
    n_bins = 64 * PARITY_WORDS
    return np.packbits(
        np.bincount((shingles % n_bins).astype(np.intp), minlength=n_bins) % 2
    ).view(np.int64)


@dataclass
class CirculantMinHash:
    """MinHash signatures of ``bands * rows`` coordinates from two permutations of ``2 ** slot_bits`` slots.

    The first permutation randomizes a set's slots. Coordinate k is their minimum under the second, shifted circularly
    by k. All coordinates of one shingle are therefore contiguous in a single lookup table.
    """

    bands: int
    rows: int = 5
    slot_bits: int = 21
    seed: int = 0

    @classmethod
    def for_threshold(
        cls, threshold: float, miss_rate: float, rows: int = 5
    ) -> "CirculantMinHash":
        """Create an instance with enough LSH bands for a false negative rate near ``miss_rate`` at ``threshold``."""
        return cls(
            math.ceil(
                math.log(miss_rate) / math.log(max(1 - threshold**rows, miss_rate))
            ),
            rows,
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a set of 64-bit hashes."""
        initial_permutation, shifted_ranks = self._permutations
        slots = initial_permutation[shingles >> np.uint64(64 - self.slot_bits)]
        minima = np.full(shifted_ranks.shape[1], 1 << self.slot_bits, np.uint32)
        for start in range(0, len(slots), _SHINGLE_BATCH_SIZE):
            np.minimum(
                minima,
                shifted_ranks[slots[start : start + _SHINGLE_BATCH_SIZE]].min(axis=0),
                out=minima,
            )
        return minima

    def buckets(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one 64-bit LSH bucket key per signature band for each set."""
        signatures = np.array(
            [self.signature(shingles) for shingles in shingle_sets], np.uint64
        ).reshape(-1, self.bands, self.rows)
        keys = _splitmix64_finalize(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.rows):
            keys = _splitmix64_finalize(keys + signatures[:, :, row])
        return keys.view(np.int64)

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self.seed)
        slots = np.arange(1 << self.slot_bits, dtype=np.uint32)
        initial_permutation = rng.permutation(slots)
        ranks = rng.permutation(slots)
        signature_length = self.bands * self.rows
        return initial_permutation, sliding_window_view(
            np.resize(ranks, len(slots) + signature_length - 1), signature_length
        )


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
