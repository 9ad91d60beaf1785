"""Tests for Viterbi token counting against the unigram model of the `tokenizers` library."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from barwright.llm.queries import PIECE_MODEL, unigram_token_counts
from barwright.llm.token_counts import ViterbiCounter, count_tokens, piece_scores
from barwright.llm.tokenizing import tokenizer_file
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)

PIECES = st.text("ab▁é", min_size=1, max_size=3)


def make_reference_model(scores: dict[str, float], byte_fallback: bool) -> Unigram:
    reserved = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    return Unigram(
        [*((piece, 0.0) for piece in reserved), *scores.items()], 0, byte_fallback
    )


# A small alphabet and few distinct scores produce frequent ties and out-of-vocabulary characters.
@given(
    st.dictionaries(PIECES, st.sampled_from([-1.0, -2.0, -3.0]), min_size=1)
    | st.dictionaries(
        PIECES, st.sampled_from([-0.1, -0.2, -0.3, -0.6, -0.8]), min_size=1
    ),
    st.lists(st.text("ab▁é🙂", max_size=14), min_size=3, max_size=6),
    st.booleans(),
    st.booleans(),
)
@settings(max_examples=1_400, deadline=None, derandomize=True)
def test_ties_and_unknown_characters_match_reference(
    scores, texts, byte_fallback, by_word
):
    if by_word:
        scores = {"▁": -2.0} | {
            p: s for p, s in scores.items() if "▁" not in p.lstrip("▁")
        }
    counter = ViterbiCounter(scores, byte_fallback)
    model = make_reference_model(scores, byte_fallback)
    assert [counter.count(text) for text in texts] == [
        len(model.tokenize(t)) for t in texts
    ]


def test_tiebreak_prefers_path_with_longer_last_piece():
    scores = {"a": -1.0, "b": -1.0, "cd": -2.0, "abc": -3.0, "d": -1.0}
    assert ViterbiCounter(scores, byte_fallback=False).count("abcd") == 3


def test_float_rounding_tiebreak_depends_on_preceding_words():
    scores = {"▁": -0.7, "a": -0.6, "b": -0.2, "ab": -0.8}
    text = "▁ab▁ab"
    expected = len(make_reference_model(scores, byte_fallback=False).tokenize(text))
    assert ViterbiCounter(scores, byte_fallback=False).count(text) == expected == 5


def test_counts_tokens_in_edge_case_rows_with_real_vocabulary(spark, tmp_path):
    rng = random.Random(3)
    rows = [
        *make_edge_case_rows(),
        *((n, generate_prose(rng, 80).replace("of ", "of   ")) for n in range(20)),
    ]
    path = tokenizer_file(PIECE_MODEL)
    processor = SentencePieceProcessor(model_file=path)
    model = make_reference_model(piece_scores(processor), byte_fallback=True)

    result = count_tokens(
        with_conflicting_columns(documents(spark, rows), "n_tokens"), path
    )

    expected = [
        (row[0], len(model.tokenize(processor.normalize(row[1] or "")))) for row in rows
    ]
    assert result.select("doc_id", "n_tokens").collect() == expected
    assert expected[:2] == [(900, 0), (901, 0)]
    assert_conflicting_columns_preserved(result)
    documents(spark, rows).coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    assert unigram_token_counts(spark, str(tmp_path)).collect() == expected
    assert count_tokens(documents(spark, []), path).collect() == []
