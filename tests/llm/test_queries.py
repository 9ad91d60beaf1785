"""Tests that the named queries return their operators' results in the documented columns."""

import zlib

import pytest
import xxhash

from barwright.llm import queries
from tests.builders import rows_of
from tests.llm.corpus import documents, reference_token_ids

ROWS = [
    (3, "Hello  World", "b"),
    (1, None, None),
    (2, "hello world", "a"),
    (4, "x " * 20, "a"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, ROWS).write.parquet(f"{corpus_dir}/documents.parquet")
    pages = spark.sql("SELECT 1L AS page_id, string(NULL) AS url, '<li>a<li>b' AS html")
    pages.write.parquet(f"{corpus_dir}/pages.parquet")
    return str(corpus_dir)


def test_stored_tokens_have_contiguous_offsets_and_checksums(spark, folder):
    expected, offset = [], 0
    for doc_id, text, _ in sorted(ROWS):
        ids = reference_token_ids(text, 0)
        checksum = zlib.crc32(b"".join(token.to_bytes(4, "little") for token in ids))
        expected.append((doc_id, offset, len(ids), checksum))
        offset += len(ids)
    assert rows_of(queries.stored_tokens(spark, folder)) == expected


def test_single_shingle_fingerprint_equals_its_hash(spark, folder):
    assert rows_of(queries.simhash_groups(spark, folder)) == [
        (1, "0" * 16, 1),
        (2, xxhash.xxh64_hexdigest(b"hello world", 42), 2),
        (3, xxhash.xxh64_hexdigest(b"hello world", 42), 2),
        (4, xxhash.xxh64_hexdigest(b"x x x", 42), 4),
    ]


def test_source_mix_reallocates_small_source_shortfall_to_large_source(spark, folder):
    _, sizes, source_sizes, targets, sampled, slots = zip(
        *rows_of(queries.source_mix(spark, folder))
    )
    assert (slots[0], slots[2], slots[3]) == ([], [1], [0])
    assert (sizes, source_sizes, targets) == (
        (0, 2, 2, 20),
        (0, 22, 2, 22),
        (0, 18, 6, 18),
    )
    assert (sampled[0], sampled[2], sampled[1] + sampled[3]) == (0, 6, 18)


def test_page_texts_preserves_id_and_url(spark, folder):
    assert rows_of(queries.page_texts(spark, folder)) == [(1, None, "* a\n* b")]
