"""The text of contract files: white space, quoted fields and numbers."""

from barwright.functions.times import parse_bar_time
from barwright.schemas import NUMBER_TYPE

# The code points with Unicode's White_Space property, as inclusive ranges.
_WHITE_SPACE_RANGES = (
    (0x0009, 0x000D),
    (0x0020, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)
_WHITE_SPACE = "".join(
    chr(code_point)
    for first, last in _WHITE_SPACE_RANGES
    for code_point in range(first, last + 1)
)

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_FIELD_PATTERN = '(?:[^;"]++|"[^"]*+")*+'
_QUOTED_FIELD_PATTERN = '"((?:[^"]++|"")*+)"'
_NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def decode_and_strip(raw_line: str) -> str:
    """Decode bytes as UTF-8 and strip surrounding whitespace. Invalid UTF-8 yields null."""
    return f"btrim(try_validate_utf8(cast({raw_line} AS string)), '{_WHITE_SPACE}')"


def parse_line_date(raw_line: str) -> str:
    """Parse the date from an unstripped line; null unless its first field is a valid timestamp."""
    timestamp = parse_bar_time(f"cast({raw_line} AS string)", followed_by=r"(?:;|\z)")
    return f"date({timestamp})"


def split_fields(line: str, n_fields: int) -> str:
    """Split a line on unquoted `;`. An unclosed quote or the wrong field count yields null."""
    pattern = rf"\A{_FIELD_PATTERN}(?:;{_FIELD_PATTERN}){{{n_fields - 1}}}\z"
    return f"if({line} RLIKE r'{pattern}', regexp_extract_all({line} || ';', '({_FIELD_PATTERN});'), NULL)"


def unquote(field: str) -> str:
    """Unquote a field. An empty field yields null if unquoted, or an empty string if quoted."""
    return f"""replace(regexp_replace(nullif({field}, ''), '{_QUOTED_FIELD_PATTERN}', '$1'), '""', '"')"""


def parse_number(text: str) -> str:
    """Parse `text` as a decimal with scale 6, returning null if it is non-numeric or overflows.

    The magnitude is checked as a double first, which handles exponents that a decimal cannot.
    """
    magnitude = f"abs(try_cast({text} AS double))"
    return f"""CASE
        WHEN NOT {text} RLIKE r'{_NUMBER_PATTERN}' THEN NULL
        WHEN {magnitude} < 1e-7 THEN cast(0 AS {NUMBER_TYPE})
        WHEN {magnitude} < 1e13 THEN try_cast({text} AS {NUMBER_TYPE})
    END"""


def format_number(number: str) -> str:
    """Format a decimal with scale 6 without trailing zeros or a trailing decimal point."""
    return f"trim(TRAILING '.' FROM trim(TRAILING '0' FROM cast({number} AS string)))"
