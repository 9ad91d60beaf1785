"""Test that operators treat invalid UTF-8 bytes as the replacement character without failing."""

import pytest

from barwright.llm.alignment import Alignment
from barwright.llm.html_text import extract_text
from barwright.llm.infilling import fill_in_middle
from barwright.llm.packing import split_documents
from barwright.llm.piece_coding import encode_texts
from barwright.llm.quality import with_quality_signals
from barwright.llm.queries import PIECE_MODEL, TOKENIZER
from barwright.llm.secret_scan import BASE_RULES, scan_secrets
from barwright.llm.simhash import near_duplicate_groups
from barwright.llm.token_counts import count_tokens
from barwright.llm.tokenizing import tokenizer_file

# Deliberately corrupted test data. The secret is fake.
TEXTS = [
    b"caf\xe9 au lait \xff\xfe token=abcdefghijkl",
    b"sound text",
    b"cut off \xe6\xbc",
    None,
]

OPERATORS = {
    "groups": lambda df: Alignment(
        df, *map(tokenizer_file, (TOKENIZER, PIECE_MODEL))
    ).groups(),
    "html": lambda df: extract_text(df, "text"),
    "infilling": fill_in_middle,
    "piece_ids": lambda df: encode_texts(df, tokenizer_file(PIECE_MODEL)),
    "pieces": lambda df: split_documents(df, tokenizer_file(TOKENIZER), 8, 2),
    "quality": lambda df: with_quality_signals(df).drop("text"),
    "secrets": lambda df: scan_secrets(df, BASE_RULES),
    "simhash": near_duplicate_groups,
    "token_counts": lambda df: count_tokens(df, tokenizer_file(PIECE_MODEL)).drop(
        "text"
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_invalid_utf8_gives_same_result_as_repaired_text(spark, name):
    raw_df = spark.createDataFrame(
        list(enumerate(TEXTS)), "doc_id bigint, bytes binary"
    ).coalesce(1)
    actual, expected = (
        sorted(
            OPERATORS[name](
                raw_df.selectExpr("doc_id", f"{text_expr} AS text")
            ).collect()
        )
        for text_expr in ("string(bytes)", "make_valid_utf8(string(bytes))")
    )
    assert actual == expected
