"""Parse a SentencePiece model file for piece metadata that the library does not expose."""

import itertools
from collections.abc import Iterator

# Field numbers and enum values from the model's protobuf schema.
_PIECE_FIELD_NUMBER = 1
_TEXT, _ROLE = 1, 3
_USER_DEFINED_TYPE = 4

# Protobuf wire types: varint, length-delimited and fixed-width.
_NUMBER, _SIZED = 0, 2
_FIXED_WIRE_TYPE_BYTES = {1: 8, 5: 4}


def read_user_defined_symbols(model_proto: bytes) -> list[str]:
    """Return the model's user-defined symbols, which are always encoded as single tokens."""
    pieces = (
        dict(_fields(value))
        for field_number, value in _fields(model_proto)
        if field_number == _PIECE_FIELD_NUMBER
    )
    return [
        piece[_TEXT].decode()
        for piece in pieces
        if piece.get(_ROLE) == _USER_DEFINED_TYPE
    ]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = iter(message)
    while tag := _read_varint(stream):
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _NUMBER:
            yield field_number, _read_varint(stream)
        else:
            size = (
                _read_varint(stream)
                if wire_type == _SIZED
                else _FIXED_WIRE_TYPE_BYTES[wire_type]
            )
            yield field_number, bytes(itertools.islice(stream, size))


def _read_varint(stream: Iterator[int]) -> int:
    """A number of seven bits per byte, the lowest first; 0 at the end of a message."""
    value = 0
    for i, byte in enumerate(stream):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            break
    return value
