"""Temporary folders on storage that is shared by all executors and survives executor loss.

This is the only module that deletes files, and it deletes only the uniquely named folders
that it created.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from barwright.sources.folders import Folder, escape_glob

_scope: ContextVar["Scratch | None"] = ContextVar("scope", default=None)


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint folder (`spark.checkpoint.dir`). Only local mode may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_single_process(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="barwright-"))
    return sc.getCheckpointDir()


class Scratch(Folder):
    """A temporary folder, deleted when its `with` block exits or else when the session ends."""

    def __init__(
        self, spark: SparkSession, parent: str | None = None, prefix: str = "scratch"
    ):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent or get_checkpoint_root(spark)}/{self.name}")
        self._spark = spark
        self.create()
        self._system.deleteOnExit(self._path(""))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info) -> None:
        self._system.cancelDeleteOnExit(self._path(""))
        self._system.delete(self._path(""), True)

    def keep(self, df: DataFrame, compression: str | None = None) -> DataFrame:
        """Write `df` as Parquet and read it back, to compute it once and truncate its lineage."""
        location = f"{self.uri}/{uuid.uuid4().hex}"
        df.write.parquet(location, compression=compression)
        return self._spark.read.schema(df.schema).parquet(escape_glob(location))

    def keep_by(
        self, df: DataFrame, partition_col: str
    ) -> Iterator[tuple[int, DataFrame]]:
        """Write `df` partitioned by an integer column and yield (value, DataFrame) in order."""
        name = uuid.uuid4().hex
        schema = df.drop(partition_col).schema
        df.write.partitionBy(partition_col).parquet(f"{self.uri}/{name}")
        for value in sorted(
            int(folder.partition("=")[2]) for folder in self.subfolders(name, "*=*")
        ):
            location = f"{self.uri}/{name}/{partition_col}={value}"
            yield value, self._spark.read.schema(schema).parquet(escape_glob(location))


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Store `df` with `Scratch.keep` until the enclosing `scratch_scope` (or the session) ends."""
    return (_scope.get() or Scratch(df.sparkSession)).keep(df, compression)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the data that `materialize` writes in this block on exit. Save any results first."""
    with Scratch(spark) as scratch:
        token = _scope.set(scratch)
        try:
            yield
        finally:
            _scope.reset(token)
