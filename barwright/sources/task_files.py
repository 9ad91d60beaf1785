"""Access to plain files from inside tasks, through Arrow's file systems."""

import itertools
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from barwright.schemas import to_ddl
from barwright.sizing import repartition_across_cores

_ROWS_PER_BATCH = 4_096

# Hadoop's URI schemes that Arrow knows under another name.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def split_uri(uri: str) -> tuple[str, str, str]:
    """The scheme, authority and path of a qualified Hadoop path, which is not percent-encoded."""
    return re.fullmatch(r"([^:]+):(?://([^/]*))?(.*)", uri, re.DOTALL).groups("")


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system of a qualified Hadoop path, and the path inside it."""
    scheme, authority, path = split_uri(uri)
    system, top = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return system, top.rstrip("/") + path


def map_rows(
    frame: DataFrame,
    work: Callable[[Iterator[dict]], Iterable[dict]],
    columns: dict[str, str],
) -> DataFrame:
    """Run `work` over each partition of a frame whose rows stand for files or parts of files."""
    schema = pa.schema({name: _ARROW_TYPES[kind] for name, kind in columns.items()})

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for results in itertools.batched(work(rows), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(results), schema)

    return frame.mapInArrow(task, to_ddl(columns))


def for_each_partition(
    frame: DataFrame, work: Callable[[Iterator[dict]], None]
) -> None:
    """Run `work` for its effect on files. It must be safe to repeat, as tasks can be retried."""

    def without_results(rows: Iterator[dict]) -> list[dict]:
        work(rows)
        return []

    results = map_rows(frame, without_results, {"done": "boolean"})
    results.write.format("noop").mode("append").save()


def assemble_files(pieces: DataFrame, folder_uri: str) -> None:
    """Write one file per `path` by streaming its `content` pieces in `position` order.

    Each attempt writes into `<folder>.unfinished` and moves the file over when it is complete,
    so a lost task leaves nothing in the folder itself.
    """

    def write(rows: Iterator[dict]) -> None:
        system, top = open_folder(folder_uri)
        system.create_dir(f"{top}.unfinished")
        for path, group in itertools.groupby(rows, itemgetter("path")):
            draft = f"{top}.unfinished/{uuid.uuid4().hex}"
            with system.open_output_stream(draft, compression=None) as output:
                for piece in group:
                    output.write(piece["content"])
            system.create_dir(posixpath.dirname(f"{top}/{path}"))
            system.move(draft, f"{top}/{path}")

    ordered = repartition_across_cores(pieces, "path").sortWithinPartitions(
        "path", "position"
    )
    for_each_partition(ordered.select("path", "content"), write)
