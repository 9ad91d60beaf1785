"""Count the tokens of a unigram tokenizer without materializing them."""

import functools
import math
import re
from collections.abc import Mapping
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor

from barwright.llm.tasks import iter_texts, cache_per_worker

# SentencePiece conventions: the space marker in normalized text, and the penalty subtracted from
# the lowest piece score to score an unknown character.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0

_WORD = re.compile(f"{SPACE_MARK}*[^{SPACE_MARK}]+|{SPACE_MARK}+")
_CACHED_WORDS = 400_000
_LONGEST_CACHED_WORD = 64


class ViterbiCounter:
    """Counts the pieces in the best segmentation of normalized text under unigram `scores`.

    Follows the `tokenizers` library's unigram model. Scores are summed in double precision, and
    ties are broken by the longer final piece. A character that is not itself a piece may be
    treated as unknown. With `byte_fallback`, it counts as one token per UTF-8 byte; otherwise,
    consecutive unknown characters count as a single token.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self._matcher = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._matcher.add_word(piece, (len(piece), score))
        self._matcher.make_automaton()
        self._alphabet = {piece for piece in scores if len(piece) == 1}
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        # If no piece crosses a word boundary, words can be segmented independently.
        self._by_word = SPACE_MARK in scores and all(map(_WORD.fullmatch, scores))
        # This holds only while score sums are exact: floating-point rounding can make a word's
        # best path depend on its position in the text.
        all_scores = (*scores.values(), self._unknown_score)
        max_denominator = max(
            float(score).as_integer_ratio()[1] for score in all_scores
        )
        self._longest_exact = 2**53 / max_denominator / max(map(abs, all_scores))
        self._count_cached = functools.lru_cache(_CACHED_WORDS)(self._count_best_path)

    def count(self, text: str) -> int:
        """Return the number of tokens in the full text."""
        if not self._by_word or len(text) > self._longest_exact:
            return self._count_best_path(text)
        count_cached = self._count_cached
        count_uncached = self._count_best_path
        return sum(
            (
                count_cached(word)
                if len(word) <= _LONGEST_CACHED_WORD
                else count_uncached(word)
            )
            for word in _WORD.findall(text)
        )

    def _count_best_path(self, text: str) -> int:
        """Run Viterbi without backpointers, tracking each position's best score and token count."""
        best_scores = [0.0] + [-math.inf] * len(text)
        counts = [0] * (len(text) + 1)
        unknown_ends = []
        if not self._alphabet.issuperset(text):
            unknown_ends = [
                n for n in range(len(text), 0, -1) if text[n - 1] not in self._alphabet
            ]
        last_unknown_end = -1

        def relax_unknown_edge(end: int) -> None:
            nonlocal last_unknown_end
            if (score := best_scores[end - 1] + self._unknown_score) > best_scores[end]:
                is_run_start = last_unknown_end != end - 1
                n_added = (
                    len(text[end - 1].encode())
                    if self._byte_fallback
                    else int(is_run_start)
                )
                best_scores[end], counts[end], last_unknown_end = (
                    score,
                    counts[end - 1] + n_added,
                    end,
                )

        # Matches are ordered by end position, longest first. At each position, the
        # unknown-character edge is considered after the matches.
        for last_index, (length, score) in self._matcher.iter(text):
            while unknown_ends and unknown_ends[-1] <= last_index:
                relax_unknown_edge(unknown_ends.pop())
            end = last_index + 1
            score += best_scores[end - length]
            if score > best_scores[end]:
                best_scores[end] = score
                counts[end] = counts[end - length] + 1
        while unknown_ends:
            relax_unknown_edge(unknown_ends.pop())
        return counts[-1]


def piece_scores(model: SentencePieceProcessor) -> dict[str, float]:
    """Map each piece to its score, excluding unknown, control, unused and byte pieces."""
    reserved_checks = (
        model.is_unknown,
        model.is_control,
        model.is_unused,
        model.is_byte,
    )
    return {
        model.id_to_piece(token_id): model.get_score(token_id)
        for token_id in range(len(model))
        if not any(check(token_id) for check in reserved_checks)
    }


def _load_model(content: bytes) -> tuple[SentencePieceProcessor, ViterbiCounter]:
    model = SentencePieceProcessor(model_proto=content)
    byte_fallback = any(map(model.is_byte, range(len(model))))
    return model, ViterbiCounter(piece_scores(model), byte_fallback)


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add `n_tokens`, the length of each text's best unigram segmentation, without a shuffle.

    Pieces, scores and the normalizer come from a SentencePiece model file. A BPE model's
    vocabulary is also segmented as unigram, so the counts differ from that model's own.
    Null and empty texts have zero tokens, and long texts are not truncated. Rows are counted
    independently. Other columns are preserved, but an existing `n_tokens` is overwritten.
    """
    get_model = cache_per_worker(
        docs.sparkSession, _load_model, Path(model_path).read_bytes()
    )

    @arrow_udf("bigint")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        model, counter = get_model()
        counts = [counter.count(model.normalize(text)) for text in iter_texts(texts)]
        return pa.array(counts, pa.int64())

    return docs.withColumn("n_tokens", count_tokens_udf(col("text").cast("string")))
