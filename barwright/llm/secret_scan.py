"""Scan texts for credentials, using a trigram index to prefilter candidates for each rule.

No Python runs on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    concat,
    expr,
    floor,
    get,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from barwright.llm.trigram_index import (
    BIT_EXPR,
    BLOCK_EXPR,
    build_index,
    find_candidates,
)
from barwright.llm.trigram_query import (
    MATCH_ALL,
    can_match_empty,
    build_trigram_query,
    trigrams_in,
)
from barwright.sources.scratch import materialize


@dataclass(frozen=True)
class SecretRule:
    """Rule that detects one `kind` of secret as leftmost, non-overlapping matches of `pattern`.

    A match is dropped if its capture `group` has fewer than `min_length` characters. The pattern
    must have the same semantics in Java, which runs it, and Python, which derives its trigrams.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    def __post_init__(self):
        if can_match_empty(self.pattern):
            raise ValueError(f"the pattern of {self.kind} can match an empty string")


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Published formats of keys and tokens.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY( BLOCK)?-----"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[sr]k_live_[A-Za-z0-9]{24,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule(
        "jwt", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"
    ),
    SecretRule("url_password", r"://[A-Za-z0-9._%-]+:[^\x00-\x20/:@]+@"),
)

RULES = BASE_RULES + FORMAT_RULES

_EMPTY_SPANS_EXPR = (
    "cast(array() AS array<struct<start: bigint, rule: int, end: bigint>>)"
)


def scan_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return each row's `doc_id` and `spans`, an array of (`kind`, `start`, `end`) structs.

    Offsets are in code points and `end` is exclusive. Spans are sorted by start, then by the order
    of `rules`; spans from different rules may overlap. Null and empty texts have no spans, and long
    texts are not truncated. Duplicate rows and rows with null ids are each scanned and returned.
    Other columns are ignored.

    `index` is a persisted `build_index` result for the same documents. If omitted, only the
    postings the rules need are built. A rule with no required trigram falls back to a full scan.
    """
    queries = {rule: build_trigram_query(rule.pattern) for rule in rules}
    indexed_queries = {
        rule: query for rule, query in queries.items() if query != MATCH_ALL
    }
    texts = docs.selectExpr("doc_id", "coalesce(string(text), '') AS text")
    is_candidate = dict.fromkeys(rules, lit(True))
    if indexed_queries:
        if index is None:
            index = build_index(
                texts, only=set().union(*map(trigrams_in, indexed_queries.values()))
            )
        # Materialize so Spark knows the size and can broadcast if small, avoiding a text shuffle.
        candidates = materialize(find_candidates(index, list(indexed_queries.values())))
        texts = texts.withColumn("block", expr(BLOCK_EXPR)).join(
            candidates, "block", "left"
        )
        for i, rule in enumerate(indexed_queries):
            is_candidate[rule] = expr(
                f"getbit(coalesce(candidates[{i}], 0), {BIT_EXPR}) = 1"
            )

    rule_spans = [
        when(
            is_candidate[rule] & col("text").rlike(rule.pattern), _find_spans(rule, i)
        ).otherwise(expr(_EMPTY_SPANS_EXPR))
        for i, rule in enumerate(rules)
    ]
    kinds = lit([rule.kind for rule in rules])
    spans = transform(
        sort_array(concat(*rule_spans)),
        lambda span: struct(
            get(kinds, span["rule"]).alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )
    return texts.select("doc_id", spans.alias("spans"))


def _find_spans(rule: SecretRule, rule_index: int) -> Column:
    """Return the spans matched by `rule` in `text`, which must contain at least one match.

    Spark SQL returns matches and the gaps between them but not their offsets, so the offsets are
    computed as prefix sums of the lengths.
    """
    pattern = lit(rule.pattern)
    length_arrays = struct(
        transform(regexp_extract_all("text", pattern, 0), length).alias("matches"),
        transform(regexp_extract_all("text", pattern, rule.group), length).alias(
            "groups"
        ),
        transform(split("text", pattern), length).alias("gaps"),
    )

    def build_spans(lengths: Column) -> Column:
        match_lengths, group_lengths, gap_lengths = (
            lengths[name] for name in ("matches", "groups", "gaps")
        )
        ends = _prefix_sums(
            transform(
                match_lengths, lambda size, i: (gap_lengths[i] + size).cast("bigint")
            )
        )
        spans = transform(
            ends,
            lambda end, i: struct(
                (end - match_lengths[i]).alias("start"),
                lit(rule_index).alias("rule"),
                end.alias("end"),
            ),
        )
        return F.filter(spans, lambda _, i: group_lengths[i] >= rule.min_length)

    # Bind `length_arrays` to a lambda argument so it is evaluated once rather than per match.
    return transform(array(length_arrays), build_spans)[0]


def _prefix_sums(values: Column) -> Column:
    """Compute an array's prefix sums in O(log n) passes, doubling the stride on each pass."""

    def add_shifted(sums: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    last_step = floor(log2(F.size(values))).cast("int")
    return aggregate(sequence(lit(0), last_step), values, add_shifted)
