"""Tests for sequence packing against exhaustive search, per-item best fit and the tokenizer."""

import functools
import random
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barwright.llm.bin_patterns import (
    best_fit_decreasing,
    plan_bins,
    reduce_by_dominance,
)
from barwright.llm.packing import assemble_sequences, pack_documents, pack_pieces
from barwright.llm.queries import TOKENIZER, packed_pieces, read_documents
from barwright.llm.tokenizing import tokenizer_file
from tests.compare import sample_dir
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    reference_token_ids,
    generate_prose,
    unpack_token_ids,
    with_conflicting_columns,
)

CAPACITY = 30


@functools.cache
def fewest_bins(items: tuple[int, ...], free_space: tuple[int, ...] = ()) -> int:
    if not items:
        return len(free_space)
    choices = [(*free_space, CAPACITY - items[0])] + [
        (*free_space[:n], available - items[0], *free_space[n + 1 :])
        for n, available in enumerate(free_space)
        if available >= items[0]
    ]
    return min(fewest_bins(items[1:], tuple(sorted(choice))) for choice in choices)


def expand_bin_patterns(patterns) -> list[list[int]]:
    return [
        [length for length, count in pattern.runs for _ in range(count)]
        for pattern in patterns
        for _ in range(pattern.repeats)
    ]


def assert_gapless(pieces: list, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity; return the sequence count."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@given(st.lists(st.integers(1, CAPACITY) | st.integers(6, 14), max_size=10))
@settings(max_examples=600, deadline=None, derandomize=True)
def test_dominance_reduction_preserves_optimal_bin_count(items):
    fixed, remaining = reduce_by_dominance(Counter(items), CAPACITY)
    bins = expand_bin_patterns(fixed)
    remaining_items = sorted(Counter(remaining).elements())
    assert sorted(sum(bins, remaining_items)) == sorted(items)
    assert all(sum(bin_items) <= CAPACITY for bin_items in bins)
    assert len(bins) + fewest_bins(tuple(remaining_items)) == fewest_bins(
        tuple(sorted(items))
    )


def test_dominance_reduction_packs_single_items_pairs_and_triples():
    fixed, remaining = reduce_by_dominance(
        Counter([99, 94, 79, 64, 50, 46, 43, 37, 32, 19, 6]), 100
    )
    assert (expand_bin_patterns(fixed), remaining) == (
        [[99], [94, 6], [79, 19], [64, 32], [50, 46], [43, 37]],
        {},
    )
    fixed, remaining = reduce_by_dominance({40: 1, 30: 1, 29: 1, 25: 5}, 100)
    assert (expand_bin_patterns(fixed), remaining) == ([[40, 30, 29]], {25: 5})


@given(st.lists(st.integers(1, CAPACITY) | st.integers(1, 4), max_size=60))
@settings(max_examples=300, deadline=None, derandomize=True)
def test_histogram_best_fit_matches_per_item_best_fit(items):
    loads = []
    for item in sorted(items, reverse=True):
        best_load = max((load for load in loads if load + item <= CAPACITY), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + item)
    assert sorted(
        map(sum, expand_bin_patterns(best_fit_decreasing(Counter(items), CAPACITY)))
    ) == sorted(loads)


def test_plan_size_is_bounded_regardless_of_item_count():
    rng = random.Random(1)
    counts = {length: rng.randint(1, 10**12 // length) for length in range(1, 1024)}
    patterns = plan_bins(counts, 1024)
    assert len(patterns) < 4 * 1024
    packed_length = sum((1024 - pattern.room) * pattern.repeats for pattern in patterns)
    assert packed_length == sum(length * count for length, count in counts.items())


def test_sequences_preserve_all_tokens_of_edge_case_rows(spark):
    rng = random.Random(2)
    rows = [
        *make_edge_case_rows(),
        *((n, generate_prose(rng, rng.randint(1, 40))) for n in range(60)),
    ]
    rows += [(n, "one and the same") for n in range(100, 160)] + [(200, " a" * 63)]
    docs = with_conflicting_columns(documents(spark, rows), "length", "offset")

    packed = pack_documents(docs, tokenizer_file(TOKENIZER), 64, end_id=2)

    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = reference_token_ids(text, 2)
        boundaries = [0, *range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)]
        for piece, start in enumerate(boundaries[:-1]):
            expected[doc_id, piece, start, *ids[start : boundaries[piece + 1]]] += 1
    pieces = packed.collect()
    assert (
        Counter(
            (p.doc_id, p.piece, p.start, *unpack_token_ids(p.token_ids)) for p in pieces
        )
        == expected
    )
    assert_gapless(pieces, 64)

    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id
        assert unpack_token_ids(sequence.token_ids)[piece.offset :][
            : piece.length
        ] == unpack_token_ids(piece.token_ids)


def test_pack_pieces_preserves_extra_columns_and_rejects_oversized_pieces(spark):
    pieces = spark.range(9).selectExpr("id AS doc_id", "id + 1 AS length")
    packed = pack_pieces(with_conflicting_columns(pieces, "offset", "rank"), 9)
    assert assert_gapless(packed.collect(), 9) == 5
    assert_conflicting_columns_preserved(packed)
    with pytest.raises(ValueError, match="1 pieces have no length from 1 to 8"):
        pack_pieces(pieces, 8)


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(
        documents(spark, []), tokenizer_file(TOKENIZER), 64, 2
    ).isEmpty()


def test_sample_dataset_packs_within_one_percent_of_lower_bound(spark):
    pieces = packed_pieces(spark, sample_dir("sf0.001")).collect()
    texts = dict(
        read_documents(spark, sample_dir("sf0.001")).select("doc_id", "text").collect()
    )
    token_counts = defaultdict(int)
    for piece in pieces:
        ids = reference_token_ids(texts[piece.doc_id], 2)[piece.start :][: piece.length]
        assert piece.ids_crc32 == zlib.crc32(
            b"".join(n.to_bytes(4, "little") for n in ids)
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        doc_id: len(reference_token_ids(text, 2)) for doc_id, text in texts.items()
    }
    lower_bound = max(
        sum(token_counts.values()) / 1024, sum(piece.length > 512 for piece in pieces)
    )
    assert assert_gapless(pieces, 1024) <= 1.01 * lower_bound + 1
