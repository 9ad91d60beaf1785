"""Derive the trigrams a text must contain to match a regular expression (based on Cox, 2012).

A query is a trigram, `AllOf` or `AnyOf`. It may produce false positives but never false
negatives. Trigrams are lowercase ASCII, as in the index.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

# Maximum number of alternatives to expand. Larger character classes are treated as wildcards.
_MAX_EXPANSIONS = 12


@dataclass(frozen=True)
class AllOf:
    """Logical AND of the subqueries in `parts`. Matches every text if `parts` is empty."""

    parts: frozenset


@dataclass(frozen=True)
class AnyOf:
    """Logical OR of the subqueries in `parts`."""

    parts: frozenset


type Query = str | AllOf | AnyOf

MATCH_ALL = AllOf(frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Return the trigram query for a pattern, or `MATCH_ALL` if it requires no trigram."""
    return _sequence_query(syntax.parse(pattern))


def can_match_empty(pattern: str) -> bool:
    """Return whether the pattern can produce a zero-length match."""
    return syntax.parse(pattern).getwidth()[0] == 0


def trigrams_in(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.parts))
    )


def _all_of(queries: Iterable[Query]) -> Query:
    parts = frozenset().union(
        *(q.parts if isinstance(q, AllOf) else {q} for q in queries)
    )
    return next(iter(parts)) if len(parts) == 1 else AllOf(parts)


def _any_of(queries: Iterable[Query]) -> Query:
    parts = frozenset(queries)
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else AnyOf(parts)


def _contains_any_query(expansions: set[str]) -> Query:
    return _any_of(
        _all_of(text[n : n + 3] for n in range(len(text) - 2)) for text in expansions
    )


def _sequence_query(items: Iterable[tuple]) -> Query:
    """Split regex items into segments within the expansion limit and AND the segments' queries."""
    required, segment_expansions = [], {""}
    for item in items:
        item_expansions = _expand_item(*item)
        if extended := _concat_expansions(segment_expansions, item_expansions):
            segment_expansions = extended
            continue
        required.append(_contains_any_query(segment_expansions))
        if item_expansions is None:
            required.append(_item_query(*item))
        segment_expansions = item_expansions or {""}
    return _all_of([*required, _contains_any_query(segment_expansions)])


def _item_query(opcode, value) -> Query:
    """Build the query for a regex item that cannot be expanded into literal strings."""
    if opcode is syntax.SUBPATTERN:
        return _sequence_query(value[-1])
    if opcode is syntax.BRANCH:
        return _any_of(map(_sequence_query, value[-1]))
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT):
        min_repeats, _, items = value
        return _sequence_query(list(items) * min(min_repeats, 3))
    return MATCH_ALL


def _expand_item(opcode, value) -> set[str] | None:
    """Return the lowercased strings an item can match, or None if too many or not all ASCII."""
    if opcode is syntax.LITERAL:
        return _expand_item(syntax.RANGE, (value, value))
    if opcode is syntax.RANGE and value[1] < 128:
        return _union_expansions(
            {chr(code).lower()} for code in range(value[0], value[1] + 1)
        )
    if opcode is syntax.IN:
        return _union_expansions(_expand_item(*member) for member in value)
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    if opcode is syntax.SUBPATTERN:
        return _expand_sequence(value[-1])
    if opcode is syntax.BRANCH:
        return _union_expansions(map(_expand_sequence, value[-1]))
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT) and value[1] <= _MAX_EXPANSIONS:
        min_repeats, max_repeats, items = value
        return _union_expansions(
            _expand_sequence(list(items) * n)
            for n in range(min_repeats, max_repeats + 1)
        )
    return None


def _expand_sequence(items: Iterable[tuple]) -> set[str] | None:
    expansions = {""}
    for item in items:
        expansions = _concat_expansions(expansions, _expand_item(*item))
    return expansions


def _concat_expansions(
    prefixes: set[str] | None, suffixes: set[str] | None
) -> set[str] | None:
    if prefixes is None or suffixes is None:
        return None
    return _union_expansions(
        {prefix + suffix for suffix in suffixes} for prefix in prefixes
    )


def _union_expansions(alternatives: Iterable[set[str] | None]) -> set[str] | None:
    alternatives = list(alternatives)
    if None in alternatives:
        return None
    expansions = set().union(*alternatives)
    return expansions if len(expansions) <= _MAX_EXPANSIONS else None
