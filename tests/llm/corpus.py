"""Test corpus builders and assertions. All texts are synthetic."""

import functools
import random
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from barwright.llm.queries import TOKENIZER
from barwright.llm.tokenizing import ID_TYPE, tokenizer_file
from tests.compare import get_query_plan

_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})
_SYLLABLES = ("ba", "ken", "lo", "mir", "né", "tu", "sha", "ver", "on", "dil")
_COMMON_WORDS = ("the", "of", "and", "to", "in", "is")

# Output and intermediate column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "salt",
    "lines",
    "removed",
    "copies",
    "size",
    "block",
    "a.b",
)


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate sentences of synthetic words, with a few sentences per line."""
    words = []
    for position in range(1, n_words + 1):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        word = rng.choice(_COMMON_WORDS) if rng.random() < 0.25 else word
        words.append(
            word
            + (".\n" if position % 30 == 0 else ". " if position % 10 == 0 else " ")
        )
    return "".join(words).rstrip(" .\n") + "."


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls in each column, empty, blank and long texts, and duplicate rows and IDs."""
    rng = random.Random(7)
    duplicate_text = generate_prose(rng, 40)
    return [
        (900, None, "a"),
        (901, "", "a"),
        (902, " \t\r\n\x0b\x0c", "b"),
        (903, generate_prose(rng, 30_000), "b"),
        (904, generate_prose(rng, 50), None),
        (None, generate_prose(rng, 45), "a"),
        (None, None, None),
        (905, duplicate_text, "b"),
        (905, duplicate_text, "b"),
        (906, generate_prose(rng, 35), "a"),
        (906, generate_prose(rng, 36), "a"),
        (-(2**63), "İ ß \xa0 漢字 🙂\x00\x1c end", "é"),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text, source) tuples. The source is optional."""
    records = [dict(zip(_SCHEMA.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, _SCHEMA)).coalesce(3)


def with_conflicting_columns(docs_df: DataFrame, *extra_columns: str) -> DataFrame:
    return docs_df.select(
        "*", *(lit("mine").alias(n) for n in (*CONFLICTING_COLUMNS, *extra_columns))
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    rows = df.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS)).collect()
    assert set(rows) == {("mine",) * len(CONFLICTING_COLUMNS)}


def assert_texts_shuffle_once(df: DataFrame) -> None:
    """Assert that text is shuffled exactly once, as a column or as a `first` aggregation buffer.

    `df` must not have been executed yet.
    """
    exchanges = re.findall(r"\) Exchange\nInput .*", get_query_plan(df, "formatted"))
    assert (
        sum("text#" in exchange or "first#" in exchange for exchange in exchanges) == 1
    )


@functools.cache
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(TOKENIZER))


def reference_token_ids(text: str | None, eos_id: int) -> list[int]:
    """Encode the full text directly with the tokenizer library and append the EOS token ID."""
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, eos_id]


def unpack_token_ids(token_ids: bytes) -> list[int]:
    return np.frombuffer(token_ids, ID_TYPE).tolist()
