"""Tests that word-by-word encoding produces the same token IDs as the reference tokenizer."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import tokens
from tests.llm.brute_force import encode_text
from tests.llm.corpus import generate_text

# Every kind of whitespace, plus the special cases in the pre-tokenizer's split pattern.
TEXT_FRAGMENTS = [*" \n\t\r\x1c\x85\xa0\u1680\u180e\u2003\u2028\u205f\u3000"]
TEXT_FRAGMENTS += [*" \n.,'!7aZéßà夜😀", "'s", "the", "<|endoftext|>"]


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@pytest.fixture(scope="module")
def encoder():
    return tokens.Encoder(tokens.read_tokenizer())


@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=1,
        max_size=9,
    )
)
def test_encoder_matches_reference_tokenizer(encoder, texts):
    assert encode_texts(encoder, texts) == list(map(encode_text, texts))


def test_encoding_is_correct_after_full_cache_is_reset(encoder, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMO_BYTES", 1000)
    for seed in range(3):
        assert encode_texts(encoder, [generate_text(seed, 500)]) == [
            encode_text(generate_text(seed, 500))
        ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_json = tokens.read_tokenizer(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    texts = ["Hello,  World.\nIt's", ""]
    expected = [
        [
            *Tokenizer.from_str(tokenizer_json)
            .encode(text, add_special_tokens=False)
            .ids,
            9,
        ]
        for text in texts
    ]
    assert encode_texts(tokens.Encoder(tokenizer_json, end_id=9), texts) == expected
