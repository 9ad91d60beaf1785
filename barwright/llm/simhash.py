"""Near-duplicate detection with SimHash: cluster documents by fingerprint Hamming distance."""

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, isnull, struct

from barwright.functions.expressions import alias_exprs
from barwright.llm.frames import join_decisions, row_key, unique_column_name
from barwright.llm.gray_index import BLOCK_SIZE, find_hamming_edges
from barwright.llm.tasks import iter_texts
from barwright.operators.components import connected_components
from barwright.sizing import salt
from barwright.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_HASHES_PER_STEP = 2**15


def compute_simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash fingerprint of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingle hashes. Only A-Z are lowercased,
    and words are split on ASCII whitespace. Every occurrence of a shingle counts. A text with
    fewer than `shingle_words` words forms a single shingle, and one with no words hashes to 0.
    """
    words = text.encode().lower().split()
    shifted = (
        itertools.islice(words, n, None) for n in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view("<i8").item()


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its group's minimum id).

    Groups are the connected components of the graph linking fingerprints within Hamming distance
    `max_distance`. The search is exact, so no edge is missed. Null and empty texts have
    fingerprint 0, which is matched like any other. Duplicate rows are preserved. Rows with a null
    id are included, and a group with only null ids has a null `component_id`. Long texts are not
    truncated. Other columns are ignored.
    """
    members = _assign_components(docs, shingle_words, max_distance, block_size)
    groups = (
        members.groupBy("component")
        .agg(*alias_exprs(component_id="min(key.doc_id)", salts="collect_set(salt)"))
        .selectExpr("component", "component_id", "explode(salts) AS salt")
    )
    return members.join(groups, ["component", "salt"]).select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per group of `near_duplicate_groups`, with all its columns.

    The row with the smallest `doc_id` is kept, with nulls ordered last. Rows with the same id and
    text are deduplicated.
    """
    key_col = unique_column_name(docs, "key")
    min_key = F.min(struct(isnull("key.doc_id"), "key"))["key"]
    representatives = (
        _assign_components(docs, shingle_words, max_distance)
        .groupBy("component")
        .agg(min_key.alias(key_col))
    )
    retained_docs = join_decisions(
        docs.withColumn(key_col, row_key("text")),
        representatives.select(key_col),
        key_col,
        "left_semi",
    )
    return retained_docs.dropDuplicates([key_col]).drop(key_col)


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each row's `key`, `salt`, `fingerprint` and `component`.

    A component is identified by its minimum fingerprint.
    """

    @arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(text, shingle_words) for text in iter_texts(texts)],
            pa.int64(),
        )

    hashed_docs = materialize(
        docs.select(
            row_key("text").alias("key"),
            simhash_udf(col("text").cast("string")).alias("fingerprint"),
        ).withColumn("salt", salt(docs, "key"))
    )
    distinct_fingerprints = materialize(
        hashed_docs.groupBy("fingerprint").agg(*alias_exprs(salts="collect_set(salt)"))
    )
    edges = find_hamming_edges(
        distinct_fingerprints, max_distance, block_size
    ).selectExpr("stack(2, node, neighbour, neighbour, node) AS (node, neighbour)")
    salted_components = (
        connected_components(materialize(edges))
        .withColumnRenamed("node", "fingerprint")
        .join(distinct_fingerprints, "fingerprint")
        .selectExpr("fingerprint", "component", "explode(salts) AS salt")
    )
    members = hashed_docs.join(salted_components, ["fingerprint", "salt"], "left")
    return materialize(
        members.withColumn("component", coalesce("component", "fingerprint"))
    )
