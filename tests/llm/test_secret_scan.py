"""Tests for the indexed secret scan against a full regex scan. All credentials are fake."""

import hashlib
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barwright.llm.queries import secret_spans
from barwright.llm.secret_scan import RULES, SecretRule, scan_secrets
from barwright.llm.trigram_index import build_index, find_candidates
from barwright.llm.trigram_query import MATCH_ALL, AllOf, AnyOf, build_trigram_query
from barwright.sources.scratch import materialize
from tests.builders import rows_of
from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns

FRAGMENTS = [
    *(" ", "\n", "=", ": ", '"', "'", "🙂", "İ", "x", "short"),
    *(
        "PassWord",
        "passwd",
        "SECRET",
        "token",
        "api_key",
        "ApiKey",
        "token=",
        "secret: ",
    ),
    *("AKIA", "AKIA" + "X" * 13, "Z", "0123456789abcde", "f", "made-up-value"),
    *("ghp_" + "x" * 36, "xoxb-" + "x" * 10, "sk_live_" + "x" * 24, "AIza" + "x" * 35),
    *("-----BEGIN MADE UP PRIVATE KEY-----", "eyJx.eyJx.x", "db://nobody:nothing@"),
]

PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "abc", "Cab", "bca", "[ab]", "[^a]", "[a-z]", ".", r"\b", "é"]
    ),
    lambda inner: st.lists(inner, min_size=2, max_size=4).map("".join)
    | st.lists(inner, min_size=2, max_size=3).map(lambda parts: f"({'|'.join(parts)})")
    | st.builds(
        "(?:{}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}", "{1,3}"])
    )
    | st.builds("({}{})".format, st.sampled_from(["?i:", "?=", "?!"]), inner),
    max_leaves=6,
)


def matches_prefilter(query, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_prefilter(part, text) for part in query.parts
    )


def reference_spans(text: str | None, rules=RULES) -> tuple:
    matches = [
        (match.start(), rule_index, (rule.kind, *match.span()))
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return tuple(span for *_, span in sorted(matches))


def collect_scan_results(result) -> Counter:
    return Counter(
        (doc_id, tuple(map(tuple, spans))) for doc_id, spans in result.collect()
    )


@given(
    PATTERNS, st.lists(st.lists(st.sampled_from([*"abcAé ", "abc", "Cab"]), max_size=6))
)
@settings(max_examples=800, deadline=None, derandomize=True)
def test_trigram_query_has_no_false_negatives(pattern, texts):
    query = build_trigram_query(pattern)
    for text in map("".join, texts):
        assert matches_prefilter(query, text) or not re.search(pattern, text)


def test_trigram_query_contains_required_trigrams():
    assert build_trigram_query("AKIA[A-Z0-9]+") == AllOf(frozenset(["aki", "kia"]))
    assert build_trigram_query("(abc|xyz)+.") == AnyOf(frozenset(["abc", "xyz"]))
    assert build_trigram_query("abc|x") == build_trigram_query("(abc)?x") == MATCH_ALL
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    with pytest.raises(ValueError, match="empty string"):
        SecretRule("anything", "x*")


def test_spans_match_full_scan(spark):
    rng = random.Random(10)
    rows = [
        (n - 100, "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 12))))
        for n in range(500)
    ]
    key = "AKIA" + "X" * 14
    rows += [(1_000 + n, "." * (4_090 + n) + key) for n in range(8)]
    rows += [*make_edge_case_rows(), (None, key), (906, key), (907, f"é{key} " * 5_000)]
    rows += [(908, "token:secret :made-up-value")]

    result = scan_secrets(
        with_conflicting_columns(documents(spark, rows), "spans", "candidates")
    )

    expected = [(row[0], reference_spans(row[1])) for row in rows]
    assert collect_scan_results(result) == Counter(expected)
    assert {span[0] for _, spans in expected for span in spans} == {
        rule.kind for rule in RULES
    }
    assert expected[-1] == (908, ())


def test_materialized_index_supports_new_rule_and_prunes_candidates(spark):
    rows = [
        (1, "a Ticket-12 é"),
        (2, "tick et"),
        (3, "ticket-"),
        (70, None),
        (71, "ab"),
    ]
    docs = documents(spark, rows)
    rules = [SecretRule("ticket", "Ticket-[0-9]+")]
    index = materialize(build_index(docs))
    assert rows_of(find_candidates(index, [build_trigram_query(rules[0].pattern)])) == [
        (0, [0b1010])
    ]
    expected = Counter((doc_id, reference_spans(text, rules)) for doc_id, text in rows)
    assert collect_scan_results(scan_secrets(docs, rules, index)) == expected


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(documents(spark, [])).isEmpty()


def test_report_digest_covers_only_base_rules(spark, tmp_path):
    text = f"🙂 token = '{'a' * 16}' xoxb-{'x' * 10}"
    documents(spark, [(1, text), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    base_spans = "assign:2:27,hex:11:27"
    assert rows_of(secret_spans(spark, str(tmp_path))) == [
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            f"{base_spans},slack:29:44",
        ),
        (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]
