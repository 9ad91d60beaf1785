"""Tokenize the same bytes with a byte-level tokenizer (A) and a SentencePiece tokenizer (B)."""

import itertools
import json
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from barwright.llm import ragged
from barwright.llm.piece_model import PieceEncoder, token_bytes
from barwright.llm.tasks import iter_text_slices
from barwright.llm.tokenizing import ID_TYPE, Encoder


class Vocabularies(NamedTuple):
    """Serialized models and id-to-bytes lookup tables for tokenizers A and B."""

    a_definition: str
    b_model: bytes
    a_bytes: pa.Array
    b_bytes: pa.Array

    @classmethod
    def read(cls, a_path: str, b_path: str) -> "Vocabularies":
        """Load both models, removing A's special tokens so that they encode as plain text."""
        definition = json.loads(Path(a_path).read_text(encoding="utf-8"))
        added_tokens = [
            token for token in definition["added_tokens"] if not token["special"]
        ]
        alphabet = _byte_level_alphabet()
        bytes_by_id = {
            token_id: bytes(map(alphabet.get, token))
            for token, token_id in definition["model"]["vocab"].items()
            if alphabet.keys() >= set(token)
        } | {token["id"]: token["content"].encode() for token in added_tokens}
        b_model = Path(b_path).read_bytes()
        return cls(
            json.dumps(definition | {"added_tokens": added_tokens}),
            b_model,
            pa.array(
                [bytes_by_id.get(n, b"") for n in range(max(bytes_by_id) + 1)],
                pa.large_binary(),
            ),
            token_bytes(SentencePieceProcessor(model_proto=b_model)),
        )

    def widths(self) -> list[np.ndarray]:
        """Return token byte lengths, indexed by id, for A and for B."""
        return [
            pc.binary_length(table).to_numpy() for table in (self.a_bytes, self.b_bytes)
        ]


def _byte_level_alphabet() -> dict[str, int]:
    """Map each character of the byte-level alphabet to its byte value.

    Visible Latin-1 characters map to their own code points. The remaining bytes are assigned
    characters starting at U+0100.
    """
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped_bytes = sorted(set(range(256)) - set(visible_bytes))
    return {chr(byte): byte for byte in visible_bytes} | {
        chr(256 + n): b for n, b in enumerate(remapped_bytes)
    }


class TokenizerPair:
    """Encodes space-prefixed text with both tokenizers.

    The space is prepended explicitly for A, while B adds its own. The constructor takes the
    `Vocabularies` fields as a plain tuple, which executors can deserialize without this package.
    """

    def __init__(self, fields: tuple):
        self._vocabularies = Vocabularies(*fields)
        self._a = Encoder(self._vocabularies.a_definition)
        self._b = PieceEncoder(self._vocabularies.b_model)

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's A and B ids, or empty arrays if either fails to round-trip exactly."""
        for text_slice in iter_text_slices(texts):
            raw_texts = text_slice.to_pylist()
            prefixed_texts = pa.array(
                [f" {text}" for text in raw_texts], pa.large_string()
            )
            encoded = [
                ids[: -ID_TYPE.itemsize]
                for ids in self._a.encode(prefixed_texts, end_id=0)
            ]
            a_ids, a_bounds = ragged.flatten(
                pa.array(encoded, pa.large_binary()), ID_TYPE
            )
            b_ids, b_bounds = self._b.encode(raw_texts)

            expected = prefixed_texts.cast(pa.large_binary())
            lossless_mask = pc.and_(
                pc.equal(
                    ragged.lookup_and_concat(
                        self._vocabularies.a_bytes, a_ids, a_bounds
                    ),
                    expected,
                ),
                pc.equal(
                    ragged.lookup_and_concat(
                        self._vocabularies.b_bytes, b_ids, b_bounds
                    ),
                    expected,
                ),
            )
            spans = (
                itertools.pairwise(bounds.tolist()) for bounds in (a_bounds, b_bounds)
            )
            for is_lossless, a_span, b_span in zip(
                lossless_mask.to_pylist(), *spans, strict=True
            ):
                if not is_lossless:
                    a_span = b_span = (0, 0)
                yield a_ids[slice(*a_span)], b_ids[slice(*b_span)]
