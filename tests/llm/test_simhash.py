"""Tests for SimHash near-duplicate grouping against brute-force pairwise comparison."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from barwright.llm import gray_index
from barwright.llm.frames import WORD_PATTERN
from barwright.llm.gray_index import find_hamming_edges, find_spanning_edges
from barwright.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    near_duplicate_groups,
)
from barwright.sources.scratch import materialize
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_texts_shuffle_once,
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxhash.xxh64(" ".join(words[n : n + 3]).encode(), 42).intdigest()
        for n in starts
    ]
    bits = [2 * sum(h >> bit & 1 for h in hashes) > len(hashes) for bit in range(64)]
    return sum(is_set << bit for bit, is_set in enumerate(bits)) - (bits[63] << 64)


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def groups(values, edges) -> dict[int, frozenset]:
    components = {value: frozenset([value]) for value in values}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def reference_groups(values, max_distance: int) -> dict[int, frozenset]:
    pairs = itertools.combinations(set(values), 2)
    return groups(
        values, (pair for pair in pairs if hamming_distance(*pair) <= max_distance)
    )


def generate_clustered_fingerprints() -> list[int]:
    """Generate isolated values, chains with up to four bit flips per step and a dense cluster."""
    rng = random.Random(6)
    values = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]
    for _ in range(450):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        values.append(rng.choice(values) ^ flip_mask)
    values += [values[5] ^ (noise << 57) for noise in range(128)]
    return np.array(sorted(set(values)), np.uint64).view(np.int64).tolist()


@pytest.mark.parametrize(
    "text", ["", "One", "one  TWO", "a b c a b c", "É é\xa0x y\x1cz w"]
)
def test_simhash_matches_reference(text):
    assert compute_simhash(text) == reference_fingerprint(text)


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_single_block_edges_preserve_connected_components(max_distance):
    values = generate_clustered_fingerprints()
    endpoints = find_spanning_edges(
        np.array(values), np.array(values), max_distance, same_block=True
    )
    assert len(endpoints[0]) < len(values)
    edges = zip(*(nodes.tolist() for nodes in endpoints), strict=True)
    assert groups(values, edges) == reference_groups(values, max_distance)


def test_multi_block_edges_preserve_connected_components(spark):
    values = generate_clustered_fingerprints()
    df = spark.createDataFrame([(value,) for value in values], "fingerprint bigint")
    assert groups(
        values, find_hamming_edges(df, 2, block_size=9).collect()
    ) == reference_groups(values, 2)


def test_blocks_are_shuffled_once_per_partition_with_bounded_target_range(
    spark, monkeypatch
):
    monkeypatch.setattr(gray_index, "MAX_STRETCH_BLOCKS", 16)
    df = spark.range(4_096).selectExpr("xxhash64(id) AS fingerprint")
    blocks = materialize(gray_index._split_into_blocks(df, block_size=8))
    probes = gray_index._partition_candidate_blocks(blocks, 2).selectExpr(
        "spark_partition_id()", "left", "targets"
    )
    probes = probes.collect()

    assert len({(partition, block) for partition, block, _ in probes}) == len(probes)
    assert all(
        target // 16 == partition
        for partition, _, targets in probes
        for target in targets
    )
    assert sum(len(probe.targets) for probe in probes) > 3 * len(probes)


def test_groups_near_duplicates_and_keeps_one_document_per_group(spark):
    rng = random.Random(8)
    base = generate_prose(rng, 3_000)
    rows = [*make_edge_case_rows(), *((n, generate_prose(rng, 60)) for n in range(20))]
    rows += [(n, base.upper().replace("É", "é")) for n in range(100, 130)]
    rows += [(n, f"{base} tail {n}") for n in range(90, 96)] + [(None, base)]
    docs = with_conflicting_columns(documents(spark, rows), "fingerprint", "component")

    fingerprints = {
        text: reference_fingerprint(text) for text in {row[1] for row in rows}
    }
    components = reference_groups(fingerprints.values(), 2)
    ids_by_group = {group: [] for group in components.values()}
    for doc_id, text, *_ in rows:
        ids_by_group[components[fingerprints[text]]] += [doc_id] * (doc_id is not None)
    min_ids = {group: min(ids, default=None) for group, ids in ids_by_group.items()}

    expected = [
        (row[0], fingerprints[row[1]], min_ids[components[fingerprints[row[1]]]])
        for row in rows
    ]
    assert Counter(map(tuple, near_duplicate_groups(docs).collect())) == Counter(
        expected
    )
    assert (129, fingerprints[base], 90) in expected

    deduplicated = drop_near_duplicates(docs)
    assert_texts_shuffle_once(deduplicated)
    assert deduplicated.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        min_ids.values()
    )
    assert_conflicting_columns_preserved(deduplicated)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
