"""Test fill-in-the-middle (FIM) against a reference implementation that slices Python strings."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barwright.llm import ragged
from barwright.llm.chunk_index import (
    MAX_CHUNK_BYTES,
    ChunkIndex,
    ChunkCountCache,
    find_chunk_offsets,
)
from barwright.llm.infilling import Sentinels, fill_in_middle, restore_text
from barwright.llm.queries import infilling_examples
from tests.compare import get_query_plan
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)

UNIT_PATTERNS = {"code_point": r"(?s).", "word": r"(?a)^\s+|\S+\s*", "line": r".*\n|.+"}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_example(doc_id: int | None, text: str | None) -> tuple:
    text, digest = text or "", sha256(f"1:{'' if doc_id is None else doc_id}")
    first_draw, second_draw, fim_draw, spm_draw = (
        int(digest[n : n + 8], 16) for n in range(0, 32, 8)
    )
    if not text or re.search("<[PSM]>", text) or fim_draw % 100 >= 90:
        return doc_id, len(text), "plain", None, None, sha256(text), sha256(text)
    start, end = sorted(draw % (len(text) + 1) for draw in (first_draw, second_draw))
    prefix = f"<P>{text[:start]}"
    middle = f"<M>{text[start:end]}"
    suffix = f"<S>{text[end:]}"
    form, output = (
        ("spm", suffix + prefix) if spm_draw % 100 < 20 else ("psm", prefix + suffix)
    )
    return (
        doc_id,
        len(text),
        form,
        start,
        end - start,
        sha256(output + middle),
        sha256(text),
    )


@given(st.integers(), st.sampled_from(list(UNIT_PATTERNS)), st.sampled_from([0, 2**20]))
@settings(max_examples=60, deadline=None, derandomize=True)
def test_chunk_index_returns_unit_counts_and_byte_offsets(seed, unit, capacity):
    rng = random.Random(seed)
    passages = [
        "".join(rng.choices("ab é漢🙂\n\t", k=rng.choice([0, 1, 9, 700])))
        for _ in range(4)
    ]
    passages.append(rng.choice("x🙂\n") * 3_000)
    cache = ChunkCountCache(unit, capacity)
    for _ in range(3):
        texts = ["".join(rng.choices(passages, k=rng.randrange(4))) for _ in range(5)]
        units_by_text = [re.findall(UNIT_PATTERNS[unit], text) for text in texts]
        unit_offsets = [
            rng.choice([0, len(units), rng.randint(0, len(units))])
            for units in units_by_text
        ]

        index = ChunkIndex(pa.array(texts), cache)

        assert index.n_units.tolist() == list(map(len, units_by_text))
        expected = [
            len("".join(units[:n]).encode())
            for units, n in zip(units_by_text, unit_offsets)
        ]
        assert index.byte_offsets(np.array(unit_offsets)).tolist() == expected


def test_repeated_passage_reuses_cached_counts_at_any_offset():
    rng = random.Random(2)
    cache = ChunkCountCache("code_point")
    passage = generate_prose(rng, 5_000)
    ChunkIndex(pa.array([passage]), cache)
    n_chunks = cache.n_computed

    ChunkIndex(pa.array([f"{generate_prose(rng, 7)} {passage} end", passage]), cache)

    assert n_chunks > 50 and cache.n_computed - n_chunks <= 4


def test_chunk_sizes_are_bounded_for_repeated_bytes():
    runs = pa.array([bytes([byte]) * 10_000 for byte in range(256)])
    sizes = np.diff(find_chunk_offsets(*ragged.flatten(runs)))
    assert sizes.max() <= MAX_CHUNK_BYTES and sizes.mean() > 1_000


def test_edge_case_rows_match_reference(spark, tmp_path):
    rng = random.Random(5)
    rows = [*make_edge_case_rows(), (1, "has <S> in it"), (2, "<M>"), (3, "x")]
    rows += [(n, "".join(rng.choices("<PS<M>é🙂", k=8))) for n in range(10, 300)]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "form", "digest", "n_units"
    )
    docs_df.coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")

    result_df = infilling_examples(spark, str(tmp_path))

    expected = [reference_example(*row[:2]) for row in rows]
    assert get_query_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_query_plan(result_df)
    assert result_df.collect() == expected
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    assert fill_in_middle(documents(spark, [])).collect() == []


def test_splits_on_line_boundaries_with_custom_sentinels(spark):
    sentinels = Sentinels("[pre]", "[suf]", "[mid]")
    docs_df = documents(spark, [(n, "one\ntwo é\nthree\n") for n in range(20)])
    fim_df = fill_in_middle(
        docs_df, percent=100, spm_percent=0, unit="line", sentinels=sentinels
    )
    for text, restored in fim_df.select("text", restore_text(sentinels)).collect():
        assert re.fullmatch(r"\[pre\](.+\n)*\[suf\](.+\n)*\[mid\](.+\n)*", text)
        assert restored == "one\ntwo é\nthree\n"


@pytest.mark.parametrize(
    "marks", [("a", "a", "b"), ("<a>", "a", "b"), ("ab", "bc", "d"), ("xx",)]
)
def test_rejects_overlapping_sentinels(marks):
    with pytest.raises(ValueError, match="overlap"):
        Sentinels(*marks)
