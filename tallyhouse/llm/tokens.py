"""Encode text as token ids, stored in binary values as little-endian unsigned 32-bit integers."""

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyhouse.llm.texts import (
    MEGABYTE,
    build_binary_array,
    buffers,
    lengths_to_offsets,
)

ID = np.dtype("<u4")
END_ID = 2
SLICE_BYTES = 4 * MEGABYTE

_MEMO_BYTES = 24 * MEGABYTE
_WORDS_PER_CALL = 128


def read_tokenizer(path: str | None = None) -> str:
    """Read a ``tokenizers`` JSON file as a string, defaulting to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

    The JSON is serialized with the task closure, so executors don't need a copy of the file.
    """
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ).read_text(encoding="utf-8")


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, followed by ``end_id``.

    Byte-level BPE never merges across words, and most words repeat, so for these tokenizers each distinct word is
    encoded once and stored in a size-bounded cache. Other tokenizers encode each text directly.
    """

    def __init__(self, tokenizer_json: str, end_id: int = END_ID):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._by_word = _supports_word_splitting(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(end_id, *vocabulary.values())
        self._token_bytes = np.zeros(self.largest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and each text's offsets into them."""
        ids, offsets = (
            self._encode_by_word(texts) if self._by_word else self._encode_whole(texts)
        )
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        id_lists = [
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.cast(pa.large_string()).to_pylist()
        ]
        return np.fromiter(chain.from_iterable(id_lists), ID), lengths_to_offsets(
            list(map(len, id_lists))
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = buffers(texts)
        is_boundary = _find_word_boundaries(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = build_binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = buffers(self._ids_of(words.dictionary).take(words.indices))
        return (
            ids.view(ID),
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // ID.itemsize,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._known_words.nbytes + self._known_ids.nbytes > _MEMO_BYTES:
            self._forget()
        cache_indices = (
            pc.index_in(words, self._known_words).fill_null(-1).to_numpy().copy()
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(uncached_words)
        )
        self._known_words = pa.concat_arrays([self._known_words, uncached_words])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_words(uncached_words)]
        )
        return self._known_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Batch adjacent words that can't merge into one tokenizer call, then split the ids by token byte lengths."""
        data, offsets = buffers(words)
        needs_split = ~_find_word_boundaries(data)[offsets]
        needs_split[::_WORDS_PER_CALL] = True
        ids, _ = self._encode_whole(build_binary_array(data, offsets[needs_split]))
        return build_binary_array(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
            * ID.itemsize,
        )

    def _forget(self) -> None:
        self._known_words = self._known_ids = pa.array([], pa.large_binary())


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of offsets in UTF-8 ``data`` where the byte-level pre-tokenizer treats both sides independently.

    These fall before a space or line feed not preceded by whitespace, and between a letter (a-z) and a period or comma.
    """
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_non_whitespace = prev_bytes > 0x20
    # Every non-ASCII whitespace character has one of these as its second-to-last byte.
    for byte in (0x80, 0x81, 0x9A, 0xA0, 0xC2):
        is_non_whitespace[1:] &= data[:-2] != byte
    is_letter = (prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_non_whitespace & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    is_boundary[1:-1] |= is_letter & (
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    )
    return is_boundary


def _supports_word_splitting(spec: dict) -> bool:
    """Check that :func:`_find_word_boundaries` is valid for this tokenizer and its tokens match the text byte for byte."""
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model = spec["model"]
    has_standard_split = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex")
        and not pre_tokenizer["add_prefix_space"]
    )
    has_unsupported_options = any(
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    has_unsupported_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or not token["content"].isascii()
        or _find_word_boundaries(
            np.frombuffer(f"a{token['content']}".encode(), np.uint8)
        ).any()
        for token in spec["added_tokens"]
    )
    return (
        bool(has_standard_split)
        and model.get("type") == "BPE"
        and not (
            spec["normalizer"] or has_unsupported_options or has_unsupported_tokens
        )
    )
