"""Test the line parser against a character-by-character reference. All lines are synthetic."""

import random
import re
from decimal import ROUND_HALF_UP, Decimal

from barwright.operators.parsing import parse_lines, strip_lines
from barwright.schemas import BAR_FIELDS
from tests.builders import A, make_delivery, rows_of


def reference_split_fields(line: str) -> list[str | None] | None:
    fields, in_quotes, pos = [None], False, 0
    while pos < len(line):
        char = line[pos]
        if char == ";" and not in_quotes:
            fields.append(None)
        else:
            if char == '"' and in_quotes and line[pos + 1 : pos + 2] == '"':
                pos += 1
            elif char == '"':
                in_quotes, char = not in_quotes, ""
            fields[-1] = (fields[-1] or "") + char
        pos += 1
    return None if in_quotes else fields


def reference_parse_number(text: str) -> Decimal:
    if not re.fullmatch(r"[-+.0-9eE]+", text.strip(" ")):
        raise ArithmeticError(text)
    value = Decimal(text).quantize(Decimal("1e-6"), ROUND_HALF_UP)
    if abs(value) >= 10**12:
        raise ArithmeticError(text)
    return value


def reference_parse_line(raw_line: bytes) -> tuple:
    null_fields = (None,) * 6
    try:
        fields = reference_split_fields(raw_line.decode().strip())
        if fields is None or len(fields) != 6:
            return *null_fields, "FIELDS"
        if fields[0] is None:
            return *null_fields, "NO_TIMESTAMP"
        return (
            fields[0],
            *(None if f is None else reference_parse_number(f) for f in fields[1:]),
            None,
        )
    except UnicodeDecodeError:
        return *null_fields, "ENCODING"
    except ArithmeticError:
        return *null_fields, "NUMBER"


def assert_parsing_matches_reference(spark, lines: list[bytes]) -> set:
    parsed_df = parse_lines(make_delivery(spark, {"x/ESH25.txt": lines}).lines)
    actual = [row[1:] for row in rows_of(parsed_df, "line_no", *BAR_FIELDS, "fault")]
    for line, row in zip(lines, actual, strict=True):
        assert row == reference_parse_line(line), line[:200]
    return {row[-1] for row in actual}


def test_numeric_formats_match_reference(spark):
    numbers = [
        *(
            ".5",
            "7.",
            "+1.2E2",
            "-0",
            " 3 ",
            "1.1234565",
            "-1.1234565",
            "0.00000049",
            "5e-7",
        ),
        *(
            "999999999999",
            "999999999999.9999994",
            "999999999999.9999995",
            "1000000000000",
        ),
        *(
            "1e400",
            "1e-400",
            "0e999999",
            "1e-99999999999",
            "1e2147483647",
            "0" * 60 + "1",
        ),
        *(
            "1." + "3" * 80,
            "1" + "0" * 50 + "e-50",
            ".",
            "e5",
            "1e",
            "--1",
            "1,5",
            "1 2",
            " ",
        ),
        *(
            "NaN",
            "Infinity",
            "1d",
            "0x10",
            "1_0",
            "\t1",
            "\N{FULLWIDTH DIGIT ONE}",
            '"1"2',
            '""',
        ),
    ]
    assert_parsing_matches_reference(
        spark, [f"20250115 143000;{n};2;1;2;5".encode() for n in numbers]
    )


def test_fuzzed_lines_match_reference(spark):
    rng = random.Random(3)
    tokens = [
        b'"',
        b'""',
        b'";"',
        b";",
        b"",
        b" ",
        b"\t",
        b".",
        b"-",
        b"e",
        b"7",
        b"\xff",
        b"\xc3",
    ]
    tokens += [char.encode() for char in "\N{NO-BREAK SPACE}\N{EM SPACE}\N{EN DASH}\\$"]
    lines = []
    for _ in range(5000):
        line = bytearray(rng.choice([A, b"t;1;;3;4;5", b'"t";"1";2;3;4;']))
        for _ in range(rng.randint(0, 3)):
            pos = rng.choice([0, len(line), rng.randrange(len(line))])
            line[pos : pos + rng.randint(0, 2)] = rng.choice(tokens)
        lines.append(bytes(line))
    error_codes = assert_parsing_matches_reference(spark, lines)
    assert error_codes == {None, "ENCODING", "FIELDS", "NO_TIMESTAMP", "NUMBER"}


def test_parses_long_lines_without_truncation(spark):
    long_texts = [
        b'a"b;"' * 40_000,
        b'"' + b'x""' * 60_000 + b'"',
        b"x" + b" " * 200_000,
        b'"' * 99_999,
    ]
    assert_parsing_matches_reference(
        spark, [text + b";1;2;1;2;5" for text in long_texts] + [b";" * 99_999]
    )


def test_strip_lines_preserves_blank_lines_and_bom(spark):
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    texts = ["\t a b\N{IDEOGRAPHIC SPACE}\N{NEXT LINE}", "  ", f"{bom} a"]
    lines_df = make_delivery(
        spark, {"x/ESH25.txt": [*map(str.encode, texts), b"\xc0\xaf"]}
    ).lines
    assert rows_of(strip_lines(lines_df), "line_no", "valid_utf8", "line") == [
        (1, True, "a b"),
        (2, True, ""),
        (3, True, f"{bom} a"),
        (4, False, None),
    ]
