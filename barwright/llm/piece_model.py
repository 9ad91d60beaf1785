"""Encode and decode with a SentencePiece byte-pair encoding (BPE) vocabulary.

Merging is implemented here with a priority queue of adjacent pairs. Characters that are never
adjacent in a piece cannot merge, so text is split into segments, mostly words, that are encoded
independently and cached. The `sentencepiece` library supplies the vocabulary and the normalizer,
and validates each batch: every segment when it is first merged, and every decoded text.

Two piece types need special handling. User-defined symbols are matched leftmost-longest and are
never split or merged. Unused pieces merge normally, but any that remain afterwards are split back
into their two constituent symbols, or treated as unknown if they cannot be split.
"""

import itertools
import re
from array import array
from collections import ChainMap
from collections.abc import Iterator, Mapping, Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from barwright.llm import ragged
from barwright.llm.memo import MemoCache
from barwright.llm.piece_file import read_user_defined_symbols
from barwright.llm.token_counts import SPACE_MARK, piece_scores

CACHE_BYTES = 128 * 2**20

# Appending these fields to a model disables its normalizer: no character map, dummy prefix or
# whitespace collapsing. This works because later protobuf fields override earlier ones.
_DISABLE_NORMALIZER_PROTO = bytes.fromhex("1a06 1200 1800 2000")

_UNDECODABLE = re.compile("[\udc80-\udcff]")


def merge_symbols(text: str, costs: Mapping[str, float]) -> list[str]:
    """Merge adjacent symbols into pieces, lowest cost first, breaking ties from left to right.

    Symbols are identified by their start offset. The heap uses lazy deletion: entries invalidated
    by another merge stay in the heap and are skipped when popped.
    """
    size, get_cost = len(text), costs.get
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    heap = [
        (cost, left, left + 1, left + 2)
        for left in range(size - 1)
        if (cost := get_cost(text[left : left + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, left, right, end = heappop(heap)
        if ends[left] != right or ends[right] != end:
            continue
        ends[left], ends[right], prev_starts[end] = end, 0, left
        if left and (cost := get_cost(text[prev_starts[left] : end])) is not None:
            heappush(heap, (cost, prev_starts[left], left, end))
        if end < size and (cost := get_cost(text[left : ends[end]])) is not None:
            heappush(heap, (cost, left, end, ends[end]))
    return [text[start:end] for start, end in enumerate(ends) if end]


def token_bytes(processor: SentencePieceProcessor) -> pa.LargeBinaryArray:
    """Return each id's decoded bytes. Control symbols are empty and `SPACE_MARK` is a space."""

    def decode_token(token_id: int) -> bytes:
        piece = processor.id_to_piece(token_id)
        if processor.is_byte(token_id):
            return bytes([int(piece.strip("<>"), 16)])
        if processor.is_control(token_id) or processor.is_unknown(token_id):
            return processor.decode([token_id]).encode()
        return piece.replace(SPACE_MARK, " ").encode()

    return pa.array(list(map(decode_token, range(len(processor)))), pa.large_binary())


class PieceEncoder:
    """BPE encoder that matches `SentencePieceProcessor.encode` or raises ValueError.

    A mismatch means the model does not merge by score, for example because it is a unigram model.
    """

    def __init__(self, model_proto: bytes, cache_bytes: int = CACHE_BYTES):
        self.library = processor = SentencePieceProcessor(model_proto=model_proto)
        self._referee = SentencePieceProcessor(
            model_proto=model_proto + _DISABLE_NORMALIZER_PROTO
        )
        unused_ids = filter(processor.is_unused, range(len(processor)))
        self._unused = {
            processor.id_to_piece(token_id): processor.get_score(token_id)
            for token_id in unused_ids
        }
        active_scores = piece_scores(processor)
        self._costs = {
            piece: -score for piece, score in (active_scores | self._unused).items()
        }
        user_symbol_pattern = "|".join(
            map(
                re.escape,
                sorted(read_user_defined_symbols(model_proto), key=len, reverse=True),
            )
        )
        self._user_symbol = (
            re.compile(f"({user_symbol_pattern})") if user_symbol_pattern else None
        )
        self._ids = {piece: processor.piece_to_id(piece) for piece in active_scores}
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self._has_bytes = all(map(processor.is_byte, self._byte_ids))
        self._segments = MemoCache(self._encode_segments, cache_bytes)

        # A byte pair can be split if its second byte starts a character and no piece has the pair.
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for pair in {
            pair for piece in self._costs for pair in itertools.pairwise(piece.encode())
        }:
            can_split[pair] = False
        self._stand_apart = can_split.ravel()

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and the offsets delimiting each text."""
        normalized = pa.array(
            list(map(self.library.normalize, texts)), pa.large_string()
        )
        data, offsets = ragged.flatten(normalized)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._stand_apart.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded, indices = self._segments.look_up(ragged.cut(data, boundaries))
        table = pa.array(encoded, pa.large_binary())
        concatenated = ragged.lookup_and_concat(
            table, indices, boundaries.searchsorted(offsets)
        )
        ids, offsets = ragged.flatten(concatenated, np.int32)
        return (ids, offsets) if self._has_bytes else self._fuse_unknown(ids, offsets)

    def _encode_segments(self, segments: list[bytes]) -> list[bytes]:
        texts = list(map(bytes.decode, segments))
        encoded = [self._ids_of(self._symbols_of(text)) for text in texts]
        _check_matches_library(encoded, self._referee.encode(texts, num_threads=1))
        return [array("i", ids).tobytes() for ids in encoded]

    def _symbols_of(self, text: str) -> list[str]:
        symbols = []
        parts = self._user_symbol.split(text) if self._user_symbol else [text]
        for i, part in enumerate(parts):
            symbols += [part] if i % 2 else merge_symbols(part, self._costs)
        return list(self._without_unused(symbols)) if self._unused else symbols

    def _without_unused(self, symbols: list[str]) -> Iterator[str]:
        """Recursively split unused pieces by replaying all but their final merge.

        This is safe because merges within a symbol do not depend on its neighbours.
        """
        for symbol in symbols:
            if symbol in self._unused and len(symbol) > 1:
                parts = merge_symbols(symbol, ChainMap({symbol: None}, self._costs))
                yield from self._without_unused(parts)
            else:
                yield symbol

    def _ids_of(self, symbols: list[str]) -> list[int]:
        vocab_ids = list(map(self._ids.get, symbols))
        if None not in vocab_ids:
            return vocab_ids
        ids, unk_id = [], self.library.unk_id()
        for symbol, token_id in zip(symbols, vocab_ids, strict=True):
            if token_id is not None:
                ids.append(token_id)
            elif self._has_bytes:
                ids += [self._byte_ids[byte] for byte in symbol.encode()]
            elif ids[-1:] != [unk_id]:
                ids.append(unk_id)
        return ids

    def _fuse_unknown(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Collapse consecutive unknown tokens in each text, even across segment boundaries."""
        is_unknown = ids == self.library.unk_id()
        keep_mask = np.append(~(is_unknown & np.roll(is_unknown, 1)), True)
        keep_mask[offsets] = True
        return ids[keep_mask[:-1]], ragged.sizes_to_offsets(keep_mask)[offsets]


class PieceDecoder:
    """Decoder that matches `SentencePieceProcessor.decode` or raises ValueError."""

    def __init__(self, model_proto: bytes):
        self._library = SentencePieceProcessor(model_proto=model_proto)
        self._bytes = token_bytes(self._library)
        self._is_control = np.array(
            list(map(self._library.is_control, range(len(self._bytes))))
        )
        self._squeezes = SPACE_MARK * 2 not in self._library.normalize("a  b")
        self._strips = self._squeezes or self._library.normalize("a").startswith(
            SPACE_MARK
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode the ids between consecutive offsets, treating out-of-vocabulary ids as unknown."""
        is_valid = (ids >= 0) & (ids < len(self._bytes))
        ids = np.where(is_valid, ids, self._library.unk_id()).astype(np.int32)
        rows = [ids[start:end] for start, end in itertools.pairwise(offsets.tolist())]
        # Control symbols produce no output, but a UTF-8 sequence must not span one.
        boundaries = np.union1d(offsets, np.flatnonzero(self._is_control.take(ids)))
        segments = list(
            map(
                _decode_utf8,
                ragged.lookup_and_concat(self._bytes, ids, boundaries).to_pylist(),
            )
        )
        raw_texts = (
            "".join(segments[a:b])
            for a, b in itertools.pairwise(boundaries.searchsorted(offsets))
        )
        texts = [
            text[self._n_added(row) :]
            for text, row in zip(raw_texts, rows, strict=True)
        ]
        _check_matches_library(
            texts, self._library.decode(rows, num_threads=1) if rows else []
        )
        return texts

    def _n_added(self, ids: np.ndarray) -> int:
        """Count the leading spaces added by the normalizer."""
        non_control_ids = itertools.filterfalse(self._library.is_control, map(int, ids))
        n_spaces = 0
        for piece in map(self._library.id_to_piece, non_control_ids):
            n_spaces += self._strips and piece.startswith(SPACE_MARK)
            if not (self._squeezes and piece == SPACE_MARK):
                break
        return n_spaces


def _decode_utf8(raw: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with a separate U+FFFD."""
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return _UNDECODABLE.sub("\ufffd", raw.decode(errors="surrogateescape"))


def _check_matches_library(actual: list, expected: list) -> None:
    if actual != expected:
        actual_item, expected_item = next(
            pair for pair in zip(actual, expected) if pair[0] != pair[1]
        )
        raise ValueError(
            f"the model is not of the plain merging kind: {actual_item!r:.80} should be {expected_item!r:.80}"
        )
