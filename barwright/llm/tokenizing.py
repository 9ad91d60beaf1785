"""Encode text to token ids with the `tokenizers` library, caching the result for each word.

A byte-level tokenizer pre-tokenizes text with a fixed regex before applying merges. The text can
be split wherever that regex guarantees a boundary, and the segments encoded independently. Most
segments are previously seen words, so their ids come from a cache. An uncached word containing
only letters cannot be split further and is passed directly to the tokenizer's model.
"""

import itertools
import os
import string
from array import array
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer, pre_tokenizers

from barwright.llm.tasks import cache_per_worker, iter_text_slices

# Token ids are packed into binary values as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# The character that represents a space in the byte-level alphabet.
_BYTE_LEVEL_SPACE = "Ġ"

# Cache capacity and per-entry overhead, both measured in characters.
_CACHE_SIZE = 32_000_000
_ENTRY_SIZE = 30


def _byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_IS_WHITESPACE = _byte_mask(string.whitespace)
_IS_SEPARATOR = _byte_mask(string.whitespace + ".,;:!?")
_IS_ALPHANUMERIC = _byte_mask(string.ascii_letters + string.digits)


def tokenizer_file(name: str) -> str:
    """Return the path of a vocabulary file under `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _find_safe_splits(data: np.ndarray) -> np.ndarray:
    """Return UTF-8 byte offsets where the pre-tokenizer regex splits regardless of context.

    These are at the start of whitespace, between a letter or digit and following punctuation, and
    between a single line feed and a following letter or digit.
    """
    offsets = np.flatnonzero(_IS_SEPARATOR.take(data))
    following, current, prev1, prev2, prev3 = (
        data.take(offsets + shift, mode="clip") for shift in (1, 0, -1, -2, -3)
    )
    # Non-ASCII whitespace is either two bytes with lead byte C2, or three with lead byte E1 to E3.
    may_follow_whitespace = (prev1 <= 0x20) | (prev2 == 0xC2)
    may_follow_whitespace |= (prev3 >= 0xE1) & (prev3 <= 0xE3)
    # Two-byte sequences with lead byte C3 are letters, except for the signs × and ÷.
    follows_accented = (prev2 == 0xC3) & (prev1 != 0x97) & (prev1 != 0xB7)
    is_split = (
        _IS_ALPHANUMERIC.take(prev1)
        | follows_accented
        | (_IS_WHITESPACE.take(current) & ~may_follow_whitespace)
    )
    begins_line = is_split & (current == ord("\n")) & _IS_ALPHANUMERIC.take(following)
    return np.concatenate([offsets[is_split], offsets[begins_line] + 1])


def _splits_by_byte_level_pattern(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            map(_is_split_safe_token, tokenizer.get_added_tokens_decoder().values())
        )
    )


def _is_split_safe_token(token: AddedToken) -> bool:
    """Check that an added token has no separators, strips no whitespace and is not all letters."""
    has_separator = _IS_SEPARATOR[list(token.content.encode())].any()
    return not (
        has_separator or token.lstrip or token.rstrip or token.content.isalpha()
    )


class _ByteLevelLetterTable(dict):
    """A `str.translate` table, populated lazily using the library's pre-tokenizer.

    Letters map to their byte-level representation. Any other character maps to a space, which
    serves as a sentinel because it is not in the byte-level alphabet.
    """

    def __init__(self, pre_tokenizer: pre_tokenizers.PreTokenizer):
        self._splitter = pre_tokenizer

    def __missing__(self, code_point: int) -> str:
        (first_segment, _), *rest = self._splitter.pre_tokenize_str(
            f"a{chr(code_point)}"
        )
        self[code_point] = " " if rest else first_segment[1:]
        return self[code_point]


def _offsets(values: pa.Array) -> np.ndarray:
    """Return the value offsets of a large string or binary array, including the end offset."""
    return np.frombuffer(
        values.buffers()[1], np.int64, len(values) + 1, values.offset * 8
    )


class Encoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    Falls back to encoding each text whole unless the tokenizer is a plain byte-level one.
    """

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_by_byte_level_pattern(self._tokenizer)
        self._letters = _ByteLevelLetterTable(self._tokenizer.pre_tokenizer)
        self._merge = self._tokenizer.model.tokenize
        self._cache: dict[str, bytes] = {}
        self._cache_size = 0

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[bytes]:
        """Yield each text's token ids followed by `end_id`. Null texts are treated as empty."""
        end_bytes = np.array(end_id, ID_TYPE).tobytes()
        for text_slice in iter_text_slices(texts):
            if self._by_word:
                yield from (ids + end_bytes for ids in self._encode_words(text_slice))
            else:
                yield from (
                    self._encode_text(text) + end_bytes
                    for text in text_slice.to_pylist()
                )

    def _encode_words(self, texts: pa.Array) -> Iterator[bytes]:
        texts = texts.cast(pa.large_string())
        bounds = _offsets(texts)
        data = texts.buffers()[2][bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]

        is_split = np.zeros(data.size + 1, bool)
        is_split[bounds] = is_split[
            _find_safe_splits(np.frombuffer(data, np.uint8))
        ] = True
        word_offsets = np.flatnonzero(is_split)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), data
        )
        words = words.dictionary_encode()

        # Converting to Python strings via NumPy is several times faster than `to_pylist`.
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(self._look_up(distinct_words), pa.large_binary()).take(
            words.indices
        )
        id_buffer = ids.buffers()[2]
        for start, end in itertools.pairwise(
            _offsets(ids)[np.searchsorted(word_offsets, bounds)].tolist()
        ):
            yield id_buffer[start:end].to_pybytes()

    def _look_up(self, words: list[str]) -> list[bytes]:
        if self._cache_size > _CACHE_SIZE:
            # Evict the newest entries first, since frequent words tend to be cached early.
            while self._cache_size > 0.75 * _CACHE_SIZE:
                self._cache_size -= _ENTRY_SIZE + len(self._cache.popitem()[0])
        encoded_words = list(map(self._cache.get, words))
        for index in [index for index, ids in enumerate(encoded_words) if ids is None]:
            word = words[index]
            encoded_words[index] = self._cache[word] = self._encode_new_word(word)
            self._cache_size += _ENTRY_SIZE + len(word)
        return encoded_words

    def _encode_new_word(self, word: str) -> bytes:
        if word[0] == " ":
            byte_level_word = _BYTE_LEVEL_SPACE + word[1:].translate(self._letters)
        else:
            byte_level_word = word.translate(self._letters)
        if " " in byte_level_word:
            return self._encode_text(word)
        return array(
            "I", [token.id for token in self._merge(byte_level_word)]
        ).tobytes()

    def _encode_text(self, text: str) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return array("I", encoding.ids).tobytes()


def make_encoder_loader(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], Encoder]:
    """Return a per-worker `Encoder` loader. Only the driver needs access to the tokenizer file."""
    return cache_per_worker(
        spark, Encoder, Path(tokenizer_path).read_text(encoding="utf-8")
    )
