"""Test token alignment against a byte-by-byte reference built on both tokenizer libraries."""

import functools
import hashlib
import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from barwright.llm.alignment import Alignment
from barwright.llm.merge_path import split_path
from barwright.llm.queries import PIECE_MODEL, TOKENIZER, tokenizer_alignment
from barwright.llm.tokenizing import tokenizer_file
from tests.builders import rows_of
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)

TEXTS = [
    "a <|endoftext|> <s>",
    "not ▁ kept",
    "漢字🫠 é\r\n" + " " * 40,
    "=" * 300,
    "x",
    "1234567",
]


@functools.cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    a_tokenizer = Tokenizer.from_file(tokenizer_file(TOKENIZER))
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))


def plain_links(text: str | None) -> list[tuple]:
    """Return the positions and IDs of the token pair covering each byte, deduplicated."""
    if not text or "▁" in text:
        return []
    a_tokenizer, b_tokenizer = libraries()
    a_ids = a_tokenizer.encode(f" {text}", add_special_tokens=False).ids
    b_ids = b_tokenizer.encode(text)

    def get_piece_bytes(token: int) -> bytes:
        return (
            b"?"
            if b_tokenizer.is_byte(token)
            else b_tokenizer.id_to_piece(token).replace("▁", " ").encode()
        )

    a_byte_to_token = [
        position
        for position, token in enumerate(a_ids)
        for _ in a_tokenizer.id_to_token(token)
    ]
    b_byte_to_token = [
        position for position, token in enumerate(b_ids) for _ in get_piece_bytes(token)
    ]
    position_pairs = dict.fromkeys(zip(a_byte_to_token, b_byte_to_token, strict=True))
    return [(i, j, a_ids[i], b_ids[j]) for i, j in position_pairs]


def reference_groups(links: list[tuple]) -> list[str]:
    groups: list[tuple[dict, dict]] = []
    for i, j, a_id, b_id in links:
        if not groups or (i not in groups[-1][0] and j not in groups[-1][1]):
            groups.append(({}, {}))
        groups[-1][0][i], groups[-1][1][j] = str(a_id), str(b_id)
    return ["|".join(",".join(side.values()) for side in group) for group in groups]


def reference_agreement(links_by_doc: list[list[tuple]]) -> list[tuple]:
    pair_counts = Counter(link[2:] for links in links_by_doc for link in links)
    max_counts = Counter()
    for (_, b_id), count in pair_counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return [
        (
            len(links),
            sum(pair_counts[link[2:]] == max_counts[link[3]] for link in links),
            sum(pair_counts[link[2:]] for link in links),
        )
        for links in links_by_doc
    ]


@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)), st.integers(1, 20))
@settings(max_examples=300, deadline=None, derandomize=True)
def test_split_path_is_balanced_and_preserves_merge_order(a_ends, b_ends, max_steps):
    a_ends, b_ends = sorted(a_ends), sorted(b_ends)
    split_points = split_path(np.array(a_ends), np.array(b_ends), max_steps)
    sizes = [sum(end) - sum(start) for start, end in itertools.pairwise(split_points)]
    assert max(sizes) <= max_steps + 1 and max(sizes) - min(sizes) <= 3
    for a, b in split_points:
        assert max(a_ends[:a] + b_ends[:b], default=0) < min(
            a_ends[a:] + b_ends[b:], default=99
        )


@pytest.mark.parametrize(("piece_steps", "broadcast_pairs"), [(1, 0), (7, 30)])
def test_alignment_is_independent_of_split_size_and_broadcast_limit(
    spark, piece_steps, broadcast_pairs
):
    rng = random.Random(1)
    texts = [*TEXTS, "", *(generate_prose(rng, 60) for _ in range(5))]
    links_by_doc = list(map(plain_links, texts))
    tokenizer_paths = tokenizer_file(TOKENIZER), tokenizer_file(PIECE_MODEL)

    alignment = Alignment(
        documents(spark, enumerate(texts)).coalesce(1), *tokenizer_paths, piece_steps
    )

    assert rows_of(
        alignment.links(), "doc_id", "a_place", "b_place", "a_id", "b_id"
    ) == [
        (doc_id, *link) for doc_id, links in enumerate(links_by_doc) for link in links
    ]
    assert rows_of(alignment.groups(), "doc_id", "groups") == [
        (doc_id, ";".join(reference_groups(links)))
        for doc_id, links in enumerate(links_by_doc)
    ]
    scores_df = alignment.agreement(broadcast_pairs).drop("row")
    assert [row[1:] for row in rows_of(scores_df)] == reference_agreement(links_by_doc)


@pytest.mark.parametrize(
    "rows", [[*make_edge_case_rows(), *enumerate(TEXTS)], []], ids=["odd", "empty"]
)
def test_alignment_query_matches_reference(spark, tmp_path, rows):
    docs_df = with_conflicting_columns(documents(spark, rows), "a", "piece", "groups")
    docs_df.coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    links_by_doc = [plain_links(row[1]) for row in rows]

    expected = Counter()
    for row, links, agreement in zip(
        rows, links_by_doc, reference_agreement(links_by_doc), strict=True
    ):
        groups = reference_groups(links)
        token_counts = (len({link[side] for link in links}) for side in (0, 1))
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        expected[row[0], *token_counts, len(groups), *agreement, digest] += 1
    assert (
        Counter(map(tuple, tokenizer_alignment(spark, str(tmp_path)).collect()))
        == expected
    )
