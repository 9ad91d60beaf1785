"""The file format of a token shard: a wavelet matrix (Claude and Navarro, 2012).

A shard's tokens are dictionary-encoded by frequency rank, so few bit planes are needed and the
upper ones are mostly zeros. Plane 0 holds the most significant bit of every token's code. The
codes are then stably partitioned by that bit, zeros first, plane 1 holds their next bit, and so
on. Tracing a position through the planes decodes a token, tracing a range counts its
occurrences, and tracing in reverse locates them.

File layout (little-endian): the header; the token id of each code; the document ids, null flags
and end offsets; for each plane, the count of one bits before each block; the frame offsets; and
one Zstandard frame per block. A lookup reads and decompresses only the blocks it needs.
"""

import struct
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard

from barwright.llm.tokenizing import ID_TYPE

BLOCK_BITS = 2**16

_MAGIC = b"WAVELET1"
# Magic bytes, token count, document count, distinct token count, and block size in bits.
_HEADER_FORMAT = "<8s4q"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("end", "<i8")])
_INT64_DTYPE = np.dtype("<i8")


def encode_shard(
    doc_ids: Sequence[int | None],
    documents: Sequence[bytes],
    block_bits: int = BLOCK_BITS,
) -> bytes:
    """Serialize the documents' token ids as a shard file. Requires at least one token."""
    alphabet, codes = _rank_by_frequency(np.frombuffer(b"".join(documents), ID_TYPE))
    end_offsets = np.cumsum([len(ids) // ID_TYPE.itemsize for ids in documents])
    doc_table = [
        (doc_id or 0, doc_id is None, end)
        for doc_id, end in zip(doc_ids, end_offsets, strict=True)
    ]

    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    frames, ones_before = [], []
    for shift in reversed(range(_count_bit_planes(len(alphabet)))):
        zero_codes, one_codes = [], []
        for start in range(0, len(codes), block_bits):
            block = codes[start : start + block_bits]
            bits = (block & (1 << shift)) != 0
            frames.append(compressor.compress(np.packbits(bits)))
            zero_codes.append(block.compress(~bits))
            one_codes.append(block.compress(bits))
        ones_before.append(np.cumsum([0, *map(len, one_codes)]))
        codes = np.concatenate(zero_codes + one_codes)

    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, len(codes), len(doc_table), len(alphabet), block_bits
    )
    metadata = (
        alphabet,
        np.array(doc_table, _DOCUMENT_DTYPE),
        np.array(ones_before, _INT64_DTYPE),
        np.cumsum([0, *map(len, frames)], dtype=_INT64_DTYPE),
    )
    return b"".join([header, *(section.tobytes() for section in metadata), *frames])


def _count_bit_planes(n_distinct: int) -> int:
    return max(n_distinct - 1, 1).bit_length()


def _rank_by_frequency(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct tokens by descending frequency, and each input token's rank."""
    encoded = pa.array(tokens).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    indices = encoded.indices.to_numpy()
    order = np.argsort(-np.bincount(indices), kind="stable")
    return (
        distinct[order],
        np.argsort(order).astype(np.min_scalar_type(len(order) - 1))[indices],
    )


class Shard:
    """Reader for an open shard file. Positions are relative to the shard's first token."""

    def __init__(self, file: pa.NativeFile):
        def read_array(dtype: np.dtype, count: int) -> np.ndarray:
            return np.frombuffer(file.read(count * dtype.itemsize), dtype, count)

        magic, *sizes = struct.unpack(
            _HEADER_FORMAT, file.read(struct.calcsize(_HEADER_FORMAT))
        )
        if magic != _MAGIC:
            raise ValueError("not a token shard")
        self.n_tokens, n_documents, n_distinct, self._block_bits = sizes
        self._n_planes = _count_bit_planes(n_distinct)
        self._n_blocks = -(-self.n_tokens // self._block_bits)

        self._alphabet = read_array(ID_TYPE, n_distinct)
        doc_table = read_array(_DOCUMENT_DTYPE, n_documents)
        self.doc_ids = pa.array(
            doc_table["doc_id"].copy(), mask=doc_table["is_null"].copy()
        )
        self.doc_bounds = np.concatenate([[0], doc_table["end"]])
        self._ones_before = [
            read_array(_INT64_DTYPE, self._n_blocks + 1) for _ in range(self._n_planes)
        ]
        self._n_zeros = [self.n_tokens - int(ones[-1]) for ones in self._ones_before]
        self._frame_bounds = (
            read_array(_INT64_DTYPE, self._n_planes * self._n_blocks + 1) + file.tell()
        )
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()

    def tokens(self) -> np.ndarray:
        """Decode all token ids by inverting each plane's permutation, last plane first."""
        codes = np.zeros(self.n_tokens, np.min_scalar_type(2**self._n_planes - 1))
        for shift, plane in enumerate(reversed(range(self._n_planes))):
            zero_codes, one_codes = np.split(codes, [self._n_zeros[plane]])
            one_codes |= 1 << shift
            codes = np.empty_like(codes)
            for block, ones_before in enumerate(self._ones_before[plane][:-1]):
                start = block * self._block_bits
                bits = self._bits(plane, block)
                zeros = np.flatnonzero(~bits)
                ones = np.flatnonzero(bits)
                codes[start:][zeros] = zero_codes[start - ones_before :][: len(zeros)]
                codes[start:][ones] = one_codes[ones_before:][: len(ones)]
        return self._alphabet[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for plane in range(self._n_planes):
            ones_before, ones_through = self._rank(
                plane, np.stack([positions, positions + 1])
            )
            bits = ones_through - ones_before
            codes = 2 * codes + bits
            positions = np.where(
                bits, self._n_zeros[plane] + ones_before, positions - ones_before
            )
        return self._alphabet[codes]

    def count(self, token: int) -> int:
        """Count the occurrences of a token."""
        code = self._number_of(token)
        return 0 if code is None else len(self._last_plane_range(code))

    def locate(self, token: int) -> np.ndarray:
        """Return the positions at which a token occurs, in ascending order."""
        code = self._number_of(token)
        if code is None:
            return np.empty(0, np.int64)
        code_range = self._last_plane_range(code)
        positions = np.arange(code_range.start, code_range.stop)
        for shift, plane in enumerate(reversed(range(self._n_planes))):
            bit = code >> shift & 1
            positions = self._select(plane, bit, positions - bit * self._n_zeros[plane])
        return positions

    def _number_of(self, token: int) -> int | None:
        return next(iter(np.flatnonzero(self._alphabet == token).tolist()), None)

    def _last_plane_range(self, code: int) -> range:
        """Return the contiguous range that a code occupies after the last plane's permutation."""
        bounds = np.array([0, self.n_tokens])
        for plane in range(self._n_planes):
            ones_before = self._rank(plane, bounds)
            bit = code >> (self._n_planes - 1 - plane) & 1
            bounds = self._n_zeros[plane] + ones_before if bit else bounds - ones_before
        return range(*bounds)

    def _rank(self, plane: int, positions: np.ndarray) -> np.ndarray:
        """Count the one bits before each given position in a plane."""
        flat_positions = positions.ravel()
        blocks = np.minimum(flat_positions // self._block_bits, self._n_blocks - 1)
        ranks = self._ones_before[plane][blocks]
        for block, rows in _group_rows_by_value(blocks):
            ones = np.flatnonzero(self._bits(plane, block))
            ranks[rows] += np.searchsorted(
                ones, flat_positions[rows] - block * self._block_bits
            )
        return ranks.reshape(positions.shape)

    def _select(self, plane: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th `bit` in a plane for each zero-based k in `ranks`."""
        block_ranks = self._ones_before[plane][:-1]
        if not bit:
            block_ranks = np.arange(self._n_blocks) * self._block_bits - block_ranks
        blocks = np.searchsorted(block_ranks, ranks, "right") - 1
        positions = blocks * self._block_bits
        for block, rows in _group_rows_by_value(blocks):
            match_offsets = np.flatnonzero(self._bits(plane, block) == bit)
            positions[rows] += match_offsets[ranks[rows] - block_ranks[block]]
        return positions

    def _bits(self, plane: int, block: int) -> np.ndarray:
        start, end = self._frame_bounds[plane * self._n_blocks + block :][:2].tolist()
        packed = self._decompressor.decompress(self._file.read_at(end - start, start))
        n_bits = min(self._block_bits, self.n_tokens - block * self._block_bits)
        return np.unpackbits(np.frombuffer(packed, np.uint8), count=n_bits).view(bool)


def _group_rows_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, starts)[1:], strict=True)
