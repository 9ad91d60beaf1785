"""Classify text quality with weak supervision, using heuristic rules as labeling functions.

No single rule rejects a text. `label_model` estimates each rule's accuracy from the votes on all
documents, and a text is kept if the fitted model rates it more likely good than bad.
"""

import itertools
import re
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    exp,
    expr,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from barwright.llm.frames import WORD_PATTERN
from barwright.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from barwright.llm.tasks import iter_texts
from barwright.sources.scratch import materialize

REPEAT_WINDOW = 8
MIN_WORDS = 20
MIN_PROBABILITY = 0.5

# Hard filter: reject texts that are too short to score or too repetitive, regardless of votes.
BASE_FAILED_EXPR = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > 30 * n_words"

SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = ".!?\"'”»。"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on are as with be by this at from have not
    der die das und den dem ein eine nicht mit für auf ist sich als von zu
    le la les de des du et un une en dans est que qui pour sur
    el los las y con por para una su no se es lo del
    """.split())

# Fitting collects one row per vote pattern to the driver, up to 3 ** _MAX_RULES rows.
_MAX_RULES = 12

_WORD = re.compile(WORD_PATTERN)
_WHITESPACE = " \t\n\v\f\r"


class QualitySignals(NamedTuple):
    """Text statistics used as inputs to the quality rules."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_sentence_lines: int
    n_letters: int
    n_plain_words: int
    n_upper_words: int
    n_stop_words: int
    n_commonest_word: int


class QualityRule(NamedTuple):
    """SQL predicates for voting a row bad or good. `bad` takes precedence if both match."""

    bad: str
    good: str


def _ratio_rule(
    numerator: str, denominator: str, bad: str, good: str, at_least: int = 20
) -> QualityRule:
    """Build a rule on a signal ratio that abstains when the denominator is below `at_least`."""
    ratio = f"{denominator} >= {at_least} AND try_divide({numerator}, {denominator})"
    return QualityRule(f"{ratio} {bad}", f"{ratio} {good}")


RULES = {
    "word_length": _ratio_rule(
        "word_chars", "n_words", "NOT BETWEEN 3 AND 10", "BETWEEN 4.3 AND 7"
    ),
    "symbols": _ratio_rule("n_symbols", "n_words", "> 0.1", "<= 0.02"),
    "letters": _ratio_rule("n_letters", "word_chars", "< 0.7", ">= 0.9"),
    "plain_words": _ratio_rule("n_plain_words", "n_words", "< 0.5", ">= 0.65"),
    "upper_case": _ratio_rule("n_upper_words", "n_words", "> 0.5", "<= 0.15"),
    "stop_words": _ratio_rule("n_stop_words", "n_words", "< 0.04", ">= 0.1"),
    "commonest_word": _ratio_rule("n_commonest_word", "n_words", "> 0.25", "<= 0.15"),
    "repeated_words": _ratio_rule("n_repeat_words", "n_words", "> 0.3", "<= 0.1"),
    "repeated_lines": _ratio_rule(
        "n_dup_lines", "n_lines", "> 0.4", "<= 0.1", at_least=3
    ),
    "sentence_lines": _ratio_rule(
        "n_sentence_lines", "n_lines", "< 0.3", ">= 0.9", at_least=3
    ),
}


def compute_text_signals(text: str) -> QualitySignals:
    """Compute signals for the full text. Words split on ASCII whitespace; blank lines are ignored."""
    words = _WORD.findall(text)
    lines = [line for line in text.split("\n") if line.strip(_WHITESPACE)]
    word_counts = Counter(words)
    word_chars = sum(map(len, words))
    non_alpha_words = list(itertools.filterfalse(str.isalpha, words))
    non_alpha_text = "".join(non_alpha_words)
    return QualitySignals(
        n_words=len(words),
        word_chars=word_chars,
        n_symbols=sum(map(text.count, SYMBOLS)),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_words_in_repeated_windows(words),
        n_lines=len(lines),
        n_sentence_lines=sum(
            line.rstrip(_WHITESPACE)[-1] in SENTENCE_ENDS for line in lines
        ),
        n_letters=word_chars
        - len(non_alpha_text)
        + sum(map(str.isalpha, non_alpha_text)),
        n_plain_words=len(words) - len(non_alpha_words),
        n_upper_words=sum(map(str.isupper, words)),
        n_stop_words=sum(word_counts[word] for word in STOP_WORDS & word_counts.keys()),
        n_commonest_word=max(word_counts.values(), default=0),
    )


def _count_words_in_repeated_windows(words: list[str]) -> int:
    """Count the words covered by duplicate n-grams of length `REPEAT_WINDOW`.

    Uses prefix doubling: equal n-grams get the same id, derived from the ids of their two halves.
    """
    if len(words) <= REPEAT_WINDOW:
        return 0
    ngram_ids = np.fromiter(
        map({}.setdefault, words, itertools.count()), np.int64, len(words)
    )
    width = 1
    while shift := min(width, REPEAT_WINDOW - width):
        pair_keys = ngram_ids[:-shift] * len(words) + ngram_ids[shift:]
        sorted_keys = np.sort(pair_keys)
        if (sorted_keys[:-1] < sorted_keys[1:]).all():
            return 0
        ngram_ids = np.searchsorted(sorted_keys, pair_keys)
        width = width + shift
    starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    return int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum()) + REPEAT_WINDOW


def with_quality_signals(docs: DataFrame) -> DataFrame:
    """Add or replace the `QualitySignals` columns for each `text`, treating null as empty."""
    signals_type = pa.struct(dict.fromkeys(QualitySignals._fields, pa.int64()))

    @arrow_udf(from_arrow_type(signals_type))
    def compute_signals(texts: pa.Array) -> pa.Array:
        return pa.array(
            [tuple(compute_text_signals(text)) for text in iter_texts(texts)],
            signals_type,
        )

    # Spark would inline a plain projection into each filter on it; a generator runs once per row.
    signal_cols = inline(array(compute_signals(col("text").cast("string"))))
    return docs.drop(*QualitySignals._fields).select("*", signal_cols)


def fit_rules(
    signals: DataFrame, rules: Mapping[str, QualityRule] = RULES
) -> LabelModel:
    """Estimate rule accuracies from their votes on every row of `signals`."""
    if len(rules) > _MAX_RULES:
        raise ValueError(f"at most {_MAX_RULES} rules can vote")
    votes = array(*(_map_vote(rule, BAD, GOOD, ABSTAIN) for rule in rules.values()))
    vote_counts = signals.groupBy(votes.alias("votes")).count().toArrow()
    patterns = np.array(vote_counts["votes"].to_pylist(), np.int8).reshape(
        len(vote_counts), len(rules)
    )
    order = np.lexsort(patterns.T)
    return fit_label_model(patterns[order], vote_counts["count"].to_numpy()[order])


def classify_texts(
    signals: DataFrame,
    model: LabelModel,
    rules: Mapping[str, QualityRule] = RULES,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Add `quality` (the probability that a text is good) and the `base_failed` and `kept` flags.

    Existing columns with these names are replaced; all others are preserved.
    """
    weights = zip(rules.values(), model.weights(BAD), model.weights(GOOD), strict=True)
    log_odds = sum(
        (_map_vote(rule, float(bad), float(good), 0.0) for rule, bad, good in weights),
        lit(model.prior_log_odds),
    )
    return signals.withColumns(
        {"quality": 1 / (1 + exp(-log_odds)), "base_failed": expr(BASE_FAILED_EXPR)}
    ).withColumn("kept", ~col("base_failed") & (col("quality") >= min_probability))


def drop_low_quality(
    docs: DataFrame,
    rules: Mapping[str, QualityRule] = RULES,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Fit a model on all of `docs` and return the rows that `classify_texts` keeps, unchanged.

    Null and empty texts have no words and are dropped. Duplicate rows each count in the fit and
    get the same label; ids are ignored. Long texts are not truncated, and other columns are
    preserved regardless of name. Signals are computed once and materialized with the texts, which
    are never shuffled.
    """
    signals = with_quality_signals(docs.select(struct("*").alias("row"), "text")).drop(
        "text"
    )
    signals = materialize(signals)
    classified = classify_texts(
        signals, fit_rules(signals, rules), rules, min_probability
    )
    return classified.where("kept").select("row.*")


def _map_vote(
    rule: QualityRule, bad_value: float, good_value: float, abstain_value: float
) -> Column:
    return (
        when(expr(rule.bad), bad_value)
        .when(expr(rule.good), good_value)
        .otherwise(abstain_value)
    )
