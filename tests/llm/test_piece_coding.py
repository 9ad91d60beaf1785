"""Tests for BPE encoding and decoding against the `sentencepiece` library on whole texts."""

import functools
import hashlib
import itertools
import random
import struct
from pathlib import Path

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from barwright.llm.piece_coding import decode_tokens, encode_texts
from barwright.llm.piece_file import read_user_defined_symbols
from barwright.llm.piece_model import PieceDecoder, PieceEncoder, merge_symbols
from barwright.llm.queries import PIECE_MODEL, piece_round_trips
from barwright.llm.tokenizing import tokenizer_file
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)

UNIGRAM, MERGING = 1, 2
NORMAL, UNKNOWN, USER_DEFINED, UNUSED = 1, 2, 4, 5
FRAGMENTS = [
    " ",
    " " * 17,
    "▁",
    "\r",
    "\n",
    ");",
    "the",
    "ing",
    "é",
    "漢",
    "🫠",
    "<s>",
    "<0x41>",
    "7",
]


@functools.cache
def coders() -> tuple[PieceEncoder, PieceDecoder]:
    model = Path(tokenizer_file(PIECE_MODEL)).read_bytes()
    return PieceEncoder(model, cache_bytes=20_000), PieceDecoder(model)


def field(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def piece(text: str, score: float, piece_type: int) -> bytes:
    return field(
        1, field(1, text.encode()) + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
    )


def make_synthetic_model(
    scores: dict[str, float], model_type: int, piece_types: tuple = (NORMAL,)
) -> bytes:
    """Serialize a model with no byte pieces and the default normaliser, which collapses spaces."""
    pieces = b"".join(map(piece, scores, scores.values(), itertools.cycle(piece_types)))
    return (
        piece("<unk>", 0, UNKNOWN)
        + pieces
        + field(2, bytes([0x18, model_type]))
        + field(3, b"")
    )


def encoded(encoder: PieceEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(texts)
    return [ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]


def test_merges_lowest_cost_pair_first_with_leftmost_tiebreak():
    assert merge_symbols("abc", {"ab": 2, "bc": 1}) == ["a", "bc"]
    assert merge_symbols("aaaaa", {"aa": 1, "aaa": 2}) == ["aa", "aaa"]
    assert merge_symbols("", {}) == []


@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
@settings(max_examples=300, deadline=None, derandomize=True)
def test_encode_matches_sentencepiece(texts):
    encoder, _ = coders()
    assert encoded(encoder, texts) == encoder.library.encode(texts)


@given(st.lists(st.integers(0, 300) | st.sampled_from([28_705, 229, 153, 132, 31_999])))
@example([197, 1, 131])
@settings(max_examples=300, deadline=None, derandomize=True)
def test_decode_matches_sentencepiece(ids):
    encoder, decoder = coders()
    texts = decoder.decode(np.array(ids, np.int32), np.array([0, len(ids)]))
    assert texts == [encoder.library.decode(ids)]


# A small alphabet and few distinct scores make ties common and leave some characters unknown.
@given(
    st.dictionaries(
        st.text("ab▁", min_size=1, max_size=3), st.sampled_from([-1, -2]), min_size=1
    ),
    st.lists(st.text("ab é", max_size=12), min_size=1, max_size=4),
)
@settings(max_examples=200, deadline=None, derandomize=True)
def test_ties_cross_word_pieces_and_unknown_runs_match_sentencepiece(scores, texts):
    model = make_synthetic_model(scores, MERGING)
    encoder = PieceEncoder(model)
    expected = encoder.library.encode(texts)
    assert encoded(encoder, texts) == expected
    decoded = PieceDecoder(model).decode(*encoder.encode(texts))
    assert decoded == [encoder.library.decode(ids) for ids in expected]


@given(
    st.dictionaries(
        st.text("ab▁", min_size=1, max_size=4), st.integers(-3, 0), min_size=8
    ),
    st.lists(st.sampled_from([NORMAL, UNUSED, UNUSED, USER_DEFINED]), min_size=1).map(
        tuple
    ),
    st.lists(st.text("aabb é", max_size=24), min_size=1, max_size=6),
)
@settings(max_examples=400, deadline=None, derandomize=True)
def test_user_defined_and_unused_pieces_match_sentencepiece(scores, piece_types, texts):
    model = make_synthetic_model(scores, MERGING, piece_types)
    encoder = PieceEncoder(model)
    texts = [*texts, "".join(scores)]
    expected = encoder.library.encode(texts)
    assert encoded(encoder, texts) == expected
    decoded = PieceDecoder(model).decode(*encoder.encode(texts))
    assert decoded == [encoder.library.decode(ids) for ids in expected]


def test_unused_piece_is_an_intermediate_merge_but_is_not_emitted():
    scores = {"▁": 0, "a": 0, "b": 0, "c": 0, "abc": -2, "ab": -1}
    encoder = PieceEncoder(
        make_synthetic_model(scores, MERGING, (NORMAL,) * 5 + (UNUSED,))
    )
    (ids,) = encoded(encoder, ["abcab"])
    assert encoder.library.id_to_piece(ids) == ["▁", "abc", "a", "b"]


def test_user_defined_symbols_added_to_real_vocabulary_are_not_split(spark, tmp_path):
    # The symbols and the chat turn are synthetic test data.
    symbols = ["<turn>", "<turn>user", "|.*|"]
    text = "<turn>user the<turn>thing|.*|é <turn"
    model = Path(tokenizer_file(PIECE_MODEL)).read_bytes()
    extended = model + b"".join(piece(symbol, 0, USER_DEFINED) for symbol in symbols)
    assert (read_user_defined_symbols(model), read_user_defined_symbols(extended)) == (
        [],
        symbols,
    )
    path = tmp_path / "extended.model"
    path.write_bytes(extended)

    row = decode_tokens(
        encode_texts(documents(spark, [(1, text)]), str(path)), str(path)
    ).first()

    assert row == (1, PieceEncoder(extended).library.encode(text), text)
    assert [token - 32_000 for token in row.token_ids if token >= 32_000] == [1, 0, 2]


def test_rejects_non_bpe_model():
    scores = {"▁": -1, "a": -1, "b": -1, "ab": -9}
    with pytest.raises(ValueError, match="merging kind"):
        PieceEncoder(make_synthetic_model(scores, UNIGRAM)).encode(["ab"])


def test_edge_case_rows_match_sentencepiece(spark, tmp_path):
    rng = random.Random(3)
    processor = coders()[0].library
    rows = [
        *make_edge_case_rows(),
        (1, "".join(FRAGMENTS)),
        (2, "a" * 50_000),
        (3, generate_prose(rng, 200)),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "token_ids")
    docs.coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")

    def expected_row(doc_id: int | None, text: str | None) -> tuple:
        ids = processor.encode(text or "", add_eos=True)
        texts = " ".join(map(str, ids)), processor.decode(ids)
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    assert piece_round_trips(spark, str(tmp_path)).collect() == [
        expected_row(*r[:2]) for r in rows
    ]


def test_handles_bos_token_invalid_ids_and_empty_input(spark):
    path = tokenizer_file(PIECE_MODEL)
    bos_df = encode_texts(documents(spark, [(1, "a"), (2, None)]), path, add_start=True)
    assert bos_df.collect() == [(1, [1, 264]), (2, [1])]
    invalid_df = spark.sql(
        "VALUES (1, NULL), (2, array(264, NULL, 99999)) AS rows (doc_id, token_ids)"
    )
    assert [row.text for row in decode_tokens(invalid_df, path).collect()] == [
        "",
        "a ⁇  ⁇ ",
    ]
    assert decode_tokens(encode_texts(documents(spark, []), path), path).collect() == []
