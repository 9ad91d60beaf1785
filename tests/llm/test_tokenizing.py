"""Tests that per-word encoding produces the same token ids as encoding whole texts."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barwright.llm import tasks, tokenizing
from barwright.llm.queries import TOKENIZER
from barwright.llm.tokenizing import Encoder, tokenizer_file
from tests.llm.corpus import make_edge_case_rows, reference_token_ids, unpack_token_ids

# Cases the pre-tokenizer regex distinguishes: contractions, digits and whitespace of every width.
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000.,!?'-é×÷²漢—🙂\x00",
    *("  ", "\n\n", "...", "a", "The", "7", "'s", "'ll", "<|endoftext|>"),
]


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(Path(tokenizer_file(TOKENIZER)).read_text())


def encode_texts(encoder: Encoder, texts: list) -> list[list[int]]:
    return [
        unpack_token_ids(ids) for ids in encoder.encode(pa.array(texts, pa.string()), 9)
    ]


@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
)
@settings(max_examples=600, deadline=None, derandomize=True)
def test_word_splitting_preserves_token_ids(encoder, texts):
    assert encode_texts(encoder, texts) == [
        reference_token_ids(text, 9) for text in texts
    ]


def test_small_slices_and_full_cache_preserve_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(tasks, "_SLICE_BYTES", 100)
    monkeypatch.setattr(tokenizing, "_CACHE_SIZE", 1_000)
    texts = [row[1] for row in make_edge_case_rows()]
    assert encode_texts(encoder, texts) == [
        reference_token_ids(text, 9) for text in texts
    ]


def test_other_tokenizer_type_falls_back_to_whole_text_encoding():
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    texts = ["Mixed  CASE, and\nspaces.", ""]
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 9] for text in texts
    ]
    assert encode_texts(Encoder(tokenizer.to_str()), texts) == expected
