"""Tests for atomic layer commits and scratch storage cleanup."""

from pathlib import Path

import pytest

from barwright.sources.layer import Layer, Table
from barwright.sources.scratch import (
    Scratch,
    materialize,
    scratch_scope,
    get_checkpoint_root,
)
from barwright.sources.task_files import split_uri
from tests.builders import rows_of

NUMBERS_TABLE = Table("numbers", {"id": "bigint"})
OTHERS_TABLE = Table("others", {"id": "bigint"})


@pytest.fixture
def layer(spark, tmp_path) -> Layer:
    return Layer(spark, str(tmp_path / "a layer [1]"))


def ids(df) -> list[int]:
    return [row_id for (row_id,) in rows_of(df)]


def test_writes_are_not_visible_until_committed(spark, layer):
    with layer.commit() as commit:
        commit.append(NUMBERS_TABLE, spark.range(2))
        commit.append(OTHERS_TABLE, spark.range(1))
        commit.progress["step"] = 1
        assert ids(layer.read(NUMBERS_TABLE)) == []
    assert (ids(layer.read(NUMBERS_TABLE)), ids(layer.read(OTHERS_TABLE))) == (
        [0, 1],
        [0],
    )
    assert layer.snapshot().progress == {"step": 1}


def test_failed_commit_is_rolled_back(spark, layer, tmp_path):
    with pytest.raises(ZeroDivisionError), layer.commit() as commit:
        commit.append(NUMBERS_TABLE, spark.range(2))
        raise ZeroDivisionError
    assert list((tmp_path / "a layer [1]").iterdir()) == []


def test_concurrent_writer_fails_when_another_commits_first(spark, layer):
    with pytest.raises(FileExistsError), layer.commit() as outer_commit:
        outer_commit.append(NUMBERS_TABLE, spark.range(5))
        with layer.commit() as inner_commit:
            inner_commit.append(NUMBERS_TABLE, spark.range(1))
    assert ids(layer.read(NUMBERS_TABLE)) == [0]


def test_partition_overwrite_preserves_other_partitions_and_earlier_snapshots(
    spark, layer
):
    with layer.commit() as commit:
        commit.append(
            NUMBERS_TABLE, spark.range(6).selectExpr("id", "string(id % 3) AS part")
        )
    original_df = layer.read(NUMBERS_TABLE)
    with layer.commit() as commit:
        commit.replace_parts(
            NUMBERS_TABLE, spark.sql("SELECT 10 AS id, '1' AS part"), {"1", "2"}
        )

    assert ids(layer.read(NUMBERS_TABLE)) == [0, 3, 10]
    assert (
        ids(original_df)
        == ids(layer.appended_by(NUMBERS_TABLE, [1, 2]))
        == list(range(6))
    )
    assert layer.snapshot().parts_written_after(NUMBERS_TABLE, 1) == {"1"}


def test_snapshot_returns_latest_version(layer):
    for version in range(10):
        assert layer.snapshot().version == version
        with layer.commit() as commit:
            commit.create(NUMBERS_TABLE)


def test_scratch_uses_checkpoint_root_and_deletes_only_its_own_directory(spark):
    with Scratch(spark) as scratch:
        assert ids(scratch.keep(spark.range(2))) == [0, 1]
    scratch_dir = Path(split_uri(scratch.uri)[2])
    assert get_checkpoint_root(spark).endswith(str(scratch_dir.parent))
    assert scratch_dir.parent.exists() and not scratch_dir.exists()


def test_scratch_scope_deletes_only_files_materialized_within_it(spark):
    def materialize_file() -> Path:
        return Path(split_uri(materialize(spark.range(1)).inputFiles()[0])[2])

    existing_file = materialize_file()
    with scratch_scope(spark):
        scoped_file = materialize_file()
        assert scoped_file.exists()
    assert (
        existing_file.exists()
        and materialize_file().exists()
        and not scoped_file.exists()
    )
