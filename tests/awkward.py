"""Build a test data directory from the sample data plus edge-case rows.

All rows added here, including the corrupted text, are synthetic.
"""

import random
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from barwright.sources.datasets import TABLE_SCHEMAS
from tests.builders import (
    A,
    B,
    C,
    make_arrow_table,
    make_bar,
    make_landing_rows,
    make_log_rows,
    with_ids,
)
from tests.compare import sample_dir

OHLCV_SUFFIX = b";1;2;1;2;5"

# Case name -> (expected status, lines) for a file named ESH25.txt.
FILE_CASES = {
    "plain": ("LOADED", [A, B, C]),
    "shortest": ("LOADED", [A, C]),
    "on both bounds": (
        "LOADED",
        [b"20241221 000000" + OHLCV_SUFFIX, b"20250321 235900" + OHLCV_SUFFIX],
    ),
    "inner date outside": ("LOADED", [A, b"19990101 000000" + OHLCV_SUFFIX, C]),
    "inner junk time": ("LOADED", [A, b"junk" + OHLCV_SUFFIX, C]),
    "inner quoted empty time": ("LOADED", [A, b'""' + OHLCV_SUFFIX, C]),
    "descending": (
        "LOADED",
        [b"20260101 000000" + OHLCV_SUFFIX, b"20200101 000000" + OHLCV_SUFFIX],
    ),
    "null numbers": ("LOADED", [A, b"20250115 143000;;;;;", C]),
    "impossible bar": ("LOADED", [A, b"20250115 143000;5;1;9;5;-1.5", C]),
    "repeated bar": ("LOADED", [A, A, C]),
    "same lines in another order": ("LOADED", [A, C, A]),
    "padded inner line": (
        "LOADED",
        [A, b"\t " + B + "\N{NO-BREAK SPACE} ".encode(), C],
    ),
    "quoted fields": ("LOADED", [A, b'"20250115 143000";"1";2;1;2;5', C]),
    "one day early": ("DATE_RANGE", [b"20241220 235900" + OHLCV_SUFFIX, C]),
    "one day late": ("DATE_RANGE", [A, b"20250322 000000" + OHLCV_SUFFIX]),
    "outside the century": (
        "DATE_RANGE",
        [b"00010101 000000" + OHLCV_SUFFIX, b"99991231 000000" + OHLCV_SUFFIX],
    ),
    "dates before rows": ("DATE_RANGE", [b"19991218 000000;x", b"20991219 000000"]),
    "no lines": ("TOO_FEW_LINES", []),
    "one line": ("TOO_FEW_LINES", [A]),
    "header": ("ENDPOINT_TIMESTAMP", [b"time;o;h;l;c;v", A, C]),
    "blank last line": ("ENDPOINT_TIMESTAMP", [A, C, b""]),
    "space before line 1": ("ENDPOINT_TIMESTAMP", [b" " + A, C]),
    "byte-order mark": ("ENDPOINT_TIMESTAMP", [b"\xef\xbb\xbf" + A, C]),
    "unpadded hour": ("ENDPOINT_TIMESTAMP", [b"20241223 60100" + OHLCV_SUFFIX, C]),
    "hour 24": ("ENDPOINT_TIMESTAMP", [A, b"20250320 240000" + OHLCV_SUFFIX]),
    "early and undated": (
        "ENDPOINT_TIMESTAMP",
        [b"20200101 000000" + OHLCV_SUFFIX, b"20250229 000000"],
    ),
    "blank inner line": ("BAD_ROW", [A, b"", C]),
    "five fields": ("BAD_ROW", [A, b"20250115 143000;1;2;1;2", C]),
    "seven fields": ("BAD_ROW", [A, B + b";9", C]),
    "word for a number": ("BAD_ROW", [A, b"20250115 143000;abc;2;1;2;5", C]),
    "not a number": ("BAD_ROW", [A, b"20250115 143000;NaN;2;1;2;5", C]),
    "quoted empty number": ("BAD_ROW", [A, b'20250115 143000;"";2;1;2;5', C]),
    "null time": ("BAD_ROW", [A, OHLCV_SUFFIX, C]),
    "invalid UTF-8": ("ENCODING", [A, b"\xff" + OHLCV_SUFFIX, C]),
    "encoding before length": ("ENCODING", [b"\xed\xa0\x80"]),
}

# File stem -> expected status for a file with valid lines, given the default listings.
NAME_CASES = {
    **dict.fromkeys(["ESH25", "NQH25"], "LOADED"),
    **dict.fromkeys(
        ["esh25", "ESH5", "ESH2025", "ESA25", "ABCDH25", "H25", ""], "NAME_FORMAT"
    ),
    **dict.fromkeys(
        ["ESH25.txt", "ES 03-25 100%+x", "_ESH25", ".ESH25", "ESH25\n"], "NAME_FORMAT"
    ),
    **dict.fromkeys(["CLH25", "MESH25", "CLF25"], "NAME_ROOT"),
    "ESF25": "NAME_MONTH",
}

# Time steps in seconds, on both sides of every threshold. Some are long enough to skip days.
STEP_SECONDS = (1, 1, 29, 60, 60, 60, 299, 300, 301, 1799, 1800, 1801, 40_000, 86_400)


def random_walk(
    rng: random.Random, contract: str, start: datetime, count: int
) -> Iterator[dict]:
    """Yield random-walk bars, some redelivered. A coarse price grid makes ties common."""
    time, close = start, Decimal(100)
    for _ in range(count):
        time += timedelta(seconds=rng.choice(STEP_SECONDS))
        close = max(
            close + Decimal(rng.choice((-4, -2, -1, 0, 0, 1, 2, 4))) / 2, Decimal(5)
        )
        spread = rng.choice((0, 1))
        volume = rng.choice((0, 0.5, 15, 85, 2500, 2500, 10_000))
        for _copy in range(rng.choice((1, 1, 1, 2, 4))):
            loaded_at = rng.choice(
                ("2024-07-01", "2025-02-28 23:59:59.999999", "2025-03-01")
            )
            yield make_bar(
                contract,
                time,
                close,
                loaded_at,
                high_price=close + spread + rng.choice((0, 0, 0, 1)),
                low_price=close - spread,
                volume=volume,
            )


def generate_edge_case_bars() -> Iterator[dict]:
    rng = random.Random(7)
    # Cover overlapping windows, a weekend, and the DST gap on 14 March.
    for contract in ("ESH21", "ESJ21", "ESK21", "QAH21", "QAJ21", "QBH21"):
        yield from random_walk(rng, contract, datetime(2021, 3, 1), 300)
        yield make_bar(
            contract, "20210314 023000", close=len(contract) + ord(contract[2])
        )
    yield from random_walk(rng, "QCH00", datetime(1999, 12, 17), 60)
    yield from random_walk(rng, "ZZZZ99", datetime(2099, 12, 15), 60)

    yield make_bar("ESH21", "20210104 235800")
    for time in (
        "20210104 235759",
        "20210104 235800",
        "20210105 000300",
        "20210105 000301",
    ):
        yield make_bar("QDH21", time, volume=0)
    yield make_bar(
        "QEH21",
        "20210104 120000",
        close="999999999999.999999",
        volume="999999999999.999999",
    )
    yield make_bar(
        "QEH21", "20210104 120001", close="0.000001", volume="999999999999.999999"
    )
    yield make_bar("QFH21", "20210104 120000")

    # Daily bars: one root with a constant price, and three positively or negatively correlated.
    base_price = 1000
    for day in range(88):
        time = datetime(2020, 12, 21, 15) + timedelta(days=day)
        base_price += rng.randint(-9, 9)
        closes = {
            "QGH21": 50,
            "QHH21": base_price,
            "RIH21": base_price + day % 3,
            "SJH21": 2000 - base_price,
        }
        yield from (
            make_bar(contract, time, close) for contract, close in closes.items()
        )

    for raw_timestamp in (
        "",
        "20210230 120000",
        "20210301 240000",
        "20210301 120060",
        "00000101 000000",
    ):
        yield make_bar("QAH21", raw_timestamp)
    for raw_timestamp in (
        " 20210301 120000",
        "20210301 120000\n",
        "00010101 000000",
        "99991230 235959",
    ):
        yield make_bar("QAH21", raw_timestamp)
    for source_file in ("qah21", "QAH21 ", "QAH21\n", "QAA21", "H21", ""):
        yield make_bar(source_file, "20210301 120000")
    for overrides in (
        {"volume": None},
        {"volume": -1},
        {"low_price": 0},
        {"open_price": 101},
    ):
        yield make_bar("QFH21", "20210104 120000", loaded="2026-02-01", **overrides)


def generate_edge_case_log() -> list[dict]:
    rng = random.Random(11)
    messages = (
        "INFO Successfully Ingested QAH21",
        "ERROR Contract validation failed for QAH21: a: b",
        "ERROR Date range validation failed for QAH21: ",
        "ERROR Unexpected error during ingestion for QAH21: x",
    )
    edge_case_lines = (
        "",
        "  second line ",
        "2021-02-30 00:00:00,000 INFO Successfully Ingested QAH21",
        "2021-03-14 02:30:60,000 INFO Successfully Ingested QAH21",
        "2021-03-14 02:30:00,000 info Successfully Ingested QAH21",
        "2021-03-14 02:30:00,000 INFO",
        "2021-03-14 02:30:00,000 INFO ",
        "2021-03-14 02:30:00,000 INFO Successfully Ingested ",
        "2021-03-14 02:30:00,000 INFO Successfully Ingested \N{EURO SIGN}: odd ",
        "2021-03-14 02:30:00,000 ERROR Contract validation failed for : x: y",
        "2021-03-14 02:30:00,000 ERROR Contract validation failed for QAH21:",
    )
    rows = []
    for log_id in (901, 902):
        lines = ["the end of a message"]
        time = datetime(2021, 3, 13, 22)
        for _ in range(300):
            time += timedelta(
                seconds=rng.choice((0, 0, 30, 30, 30, 60, -60, 300, 3600))
            )
            lines.append(f"{time},000 {rng.choice(messages)}")
            lines += rng.sample(edge_case_lines, rng.choice((0, 0, 3)))
        rows += make_log_rows(lines, log_id)
    return rows + make_log_rows(["no entry", "at all"], 903)


def write_edge_case_data(output_dir: Path, sample: str = "sf0.001") -> str:
    contents = {f"{case}/ESH25.txt": lines for case, (_, lines) in FILE_CASES.items()}
    contents |= {f"names/{stem}.txt": [A, B, C] for stem in NAME_CASES}
    file_rows, line_rows = make_landing_rows(contents, first_id=900_000)
    extra_rows = {
        "landing_files": file_rows,
        "landing_lines": line_rows,
        "listings": [
            {"root": r, "month_code": m} for r in ("QA", "QC", "ZZZ") for m in "HJKZ"
        ],
        "bronze_bars": with_ids(generate_edge_case_bars(), first_id=9_000_000),
        "ingest_log": generate_edge_case_log(),
    }
    for name in TABLE_SCHEMAS:
        extra_table = make_arrow_table(name, extra_rows.get(name, []))
        sample_table = pq.read_table(
            f"{sample_dir(sample)}/{name}.parquet", columns=extra_table.column_names
        )
        table = pa.concat_tables([sample_table.cast(extra_table.schema), extra_table])
        deduplicated = table.group_by(table.column_names).aggregate([])
        pq.write_table(deduplicated, output_dir / f"{name}.parquet")
    return str(output_dir)
