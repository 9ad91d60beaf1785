"""Tests for listing and reading a landing folder on disk. Corrupted lines are synthetic."""

import codecs
import random
import re
from pathlib import Path

import pytest
from pyarrow import fs

from barwright.operators.admission import validate_files, tag_lines
from barwright.operators.naming import default_listings
from barwright.sources import landing
from tests.awkward import FILE_CASES, NAME_CASES
from tests.builders import A, B, C, make_delivery, rows_of
from tests.compare import get_query_plan


def test_files_on_disk_get_expected_validation_status(spark, site):
    for case, (_, lines) in FILE_CASES.items():
        site.deliver(f"{case}/ESH25.txt", *lines)
    for stem in NAME_CASES:
        site.deliver(f"{stem}.txt", A, B, C)

    validation_df = validate_files(
        *landing.read_delivery(spark, site.landing), default_listings(spark)
    )

    expected = [(case, "ESH25", status) for case, (status, _) in FILE_CASES.items()]
    expected += [("", stem, status) for stem, status in NAME_CASES.items()]
    assert rows_of(validation_df, "folder", "source_file", "status") == sorted(expected)


def test_reads_empty_blank_and_bom_only_files(spark, site):
    bom = codecs.BOM_UTF8
    for folder, content in {
        "a": b"",
        "b": b"\r\n",
        "c": bom,
        "d": bom + b"\n" + bom,
    }.items():
        site.deliver(f"{folder}/ESH25.txt", content, end=b"")
    lines_df = landing.read_contract_lines(spark, site.landing)
    assert rows_of(lines_df, "folder", "line_no", "raw_line") == [
        ("b", 1, b""),
        ("c", 1, bom),
        ("d", 1, bom),
        ("d", 2, bom),
    ]


def test_reads_folders_with_special_characters_in_names(spark, site):
    site = site._replace(landing=str(Path(site.landing, "in [1] 50%+")))
    folders = [
        "",
        ".hidden",
        "01-05T10:00",
        "_early",
        "a b%20+",
        "day=1",
        "x[1]{2}*?#",
        "\xe9",
    ]
    for folder in folders:
        site.deliver(str(Path(folder, "ESH25.txt")), A)
    site.deliver("day=1/too deep/ESH25.txt", A)

    lines_df = landing.read_contract_lines(spark, site.landing)

    assert rows_of(lines_df, "folder", "source_file") == [
        (folder, "ESH25") for folder in folders
    ]


def count_non_empty_partitions(df) -> int:
    return len(set(df.selectExpr("spark_partition_id()").collect()))


def test_read_partition_count_scales_with_input_size(spark, site, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "128m")

    def get_partition_count(gigabytes: int) -> int:
        files_df = spark.sql(
            f"SELECT '' folder, 'a' file_name, {gigabytes * 2**30}L file_size,"
            " localtimestamp() modified_at"
        )
        plan = get_query_plan(landing.read_lines(files_df, site.landing, ["file_name"]))
        return int(re.search(r"(\d+)\), REPARTITION_BY_NUM", plan)[1])

    assert get_partition_count(0) == spark.sparkContext.defaultParallelism
    assert (get_partition_count(100), get_partition_count(1_000)) == (801, 8_001)


def test_tag_lines_distributes_large_file_across_partitions(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.enabled", False)
    tagged_df = tag_lines(
        *make_delivery(spark, {"d/ESH25.txt": [A] * 1_000}), block_lines=10
    )
    assert rows_of(tagged_df, "line_no", "source_file") == [
        (n, "ESH25") for n in range(1, 1_001)
    ]
    assert count_non_empty_partitions(tagged_df) == 8
