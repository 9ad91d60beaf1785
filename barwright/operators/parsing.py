"""Parse raw line bytes into typed bars."""

from pyspark.sql import DataFrame

from barwright.functions import fields
from barwright.functions.expressions import first_matching_label, alias_exprs
from barwright.schemas import BAR_FIELDS, NUMBER_TYPE, OHLCV_FIELDS

# Fast path: a timestamp and five short, unsigned numbers, without quotes or padding. Nearly all
# lines match, and those that do cannot fail validation and only need to be split.
_PLAIN_LINE = r"\A\d{8} \d{6}" + r";\d{1,6}+\.?+\d{0,6}+" * len(OHLCV_FIELDS) + r"\z"


def strip_lines(lines: DataFrame) -> DataFrame:
    """Add `line`, the decoded and stripped text (null for invalid UTF-8), and `valid_utf8`."""
    stripped = lines.select("*", *alias_exprs(line=fields.decode_and_strip("raw_line")))
    return stripped.select("*", *alias_exprs(valid_utf8="line IS NOT NULL"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the six bar fields and `fault`, the first bronze constraint that the line violates.

    ENCODING: not UTF-8. FIELDS: an unclosed quote, or not six fields. NO_TIMESTAMP: the first
    field is null. NUMBER: another field is neither null nor a number. All six fields are null
    for an invalid line. The timestamp remains a string and is not validated.

    `fault` does not depend on the values of fast-path lines, so a validation-only query plan
    never splits or casts them.
    """
    error_code = first_matching_label(
        {
            "ENCODING": "_text IS NULL",
            "FIELDS": "_fields IS NULL",
            "NO_TIMESTAMP": "_fields[0] IS NULL",
            "NUMBER": "exists(_numbers, number -> number.is_bad)",
        }
    )
    numbers = f"""transform(
        transform(slice(_fields, 2, {len(OHLCV_FIELDS)}),
            text -> struct(text, {fields.parse_number("text")} AS value)),
        number -> struct(number.value, number.text IS NOT NULL AND number.value IS NULL AS is_bad)
    )"""
    raw_fields = fields.split_fields("_text", len(BAR_FIELDS))
    steps = [
        {"_plain": f"cast(raw_line AS string) RLIKE r'{_PLAIN_LINE}'"},
        {"_text": f"if(_plain, NULL, {fields.decode_and_strip('raw_line')})"},
        {"_fields": f"transform({raw_fields}, field -> {fields.unquote('field')})"},
        {"_numbers": numbers},
        {
            "fault": f"if(_plain, NULL, {error_code})",
            "_parts": "if(_plain, split(cast(raw_line AS string), ';'), NULL)",
        },
    ]
    parsed = lines
    for step in steps:
        parsed = parsed.select("*", *alias_exprs(**step))

    def build_field_expr(fast_path: str, slow_path: str) -> str:
        return (
            f"CASE WHEN _plain THEN {fast_path} WHEN fault IS NULL THEN {slow_path} END"
        )

    ohlcv_exprs = {
        name: build_field_expr(
            f"cast(_parts[{i + 1}] AS {NUMBER_TYPE})", f"_numbers[{i}].value"
        )
        for i, name in enumerate(OHLCV_FIELDS)
    }
    return parsed.select(
        *lines.columns,
        *alias_exprs(
            bar_timestamp=build_field_expr("_parts[0]", "_fields[0]"), **ohlcv_exprs
        ),
        "fault",
    )
