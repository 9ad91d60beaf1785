"""Parquet tables with atomic multi-table commits.

A layer is a folder of numbered commits. Spark writes each commit to a hidden staging folder,
along with a small manifest that records each table's current folders and the writer's progress.
Renaming the staging folder publishes the commit atomically, so readers never see partial writes,
and a rerun job can tell from the manifest what is already done. Published files are never
modified or deleted. The file system must support atomic folder renames.
"""

import bisect
import json
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from barwright.schemas import to_ddl
from barwright.sources.folders import Folder, escape_glob
from barwright.sources.scratch import Scratch

ROWS_PER_FILE = 8_000_000

_MANIFEST = "_manifest.json"

# A file stream skips files this much older than the newest it has seen; this is effectively never.
UNLIMITED_FILE_AGE = "36500000d"


@dataclass(frozen=True)
class Table:
    """A table definition. Writing a null into a `required` column fails the commit.

    `lineage` columns are stored too, but are optional for writers and hidden from the catalog.
    """

    name: str
    columns: dict[str, str]
    required: tuple[str, ...] = ()
    lineage: tuple[str, ...] = ()


def _commit_name(version: int) -> str:
    return f"{version:010d}"


def _parse_partition(folder: str) -> str:
    return folder.partition("/part=")[2]


def _build_empty_query(columns: dict[str, str]) -> str:
    null_exprs = (f"cast(NULL AS {dtype}) AS {name}" for name, dtype in columns.items())
    return f"SELECT {', '.join(null_exprs)} LIMIT 0"


class Layer:
    """The tables under one folder, registered as catalog views if `schema` is given."""

    def __init__(self, spark: SparkSession, location: str, schema: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.schema = schema

    def snapshot(self) -> "Snapshot":
        """Return the snapshot of the latest commit. Relies on versions being contiguous."""

        def is_unused(version: int) -> bool:
            return not self.folder.exists(_commit_name(version))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return self._snapshot_at(
            bisect.bisect_left(range(1, upper_bound), True, key=is_unused)
        )

    def _snapshot_at(self, version: int) -> "Snapshot":
        if version == 0:
            return Snapshot(self, 0, {}, {})
        manifest = json.loads(
            self.folder.read_text(f"{_commit_name(version)}/{_MANIFEST}")
        )
        return Snapshot(self, version, manifest["folders"], manifest["progress"])

    def read(self, table: Table) -> DataFrame:
        """Read a table's committed rows. Later commits do not affect the returned DataFrame."""
        return self.snapshot().read(table)

    def appended_by(self, table: Table, versions: Iterable[int]) -> DataFrame:
        """Read the rows that the given commits appended to a table, even after compaction.

        Fails if their folders have been deleted.
        """
        folders = [
            folder
            for version in versions
            for folder in self._snapshot_at(version).folders.get(table.name, [])
            if folder.startswith(f"{_commit_name(version)}/appended/")
        ]
        return self.read_folders(table, folders)

    def read_stream(self, table: Table, files_per_batch: int = 10_000) -> DataFrame:
        """Stream the rows that commits append to a table. Rewritten rows are not re-emitted."""
        reader = self.spark.readStream.schema(to_ddl(table.columns)).options(
            maxFilesPerTrigger=files_per_batch,
            maxFileAge=UNLIMITED_FILE_AGE,
            recursiveFileLookup=True,
        )
        return reader.parquet(
            f"{escape_glob(self.folder.uri)}/[0-9]*/appended/{table.name}"
        )

    def read_folders(self, table: Table, folders: Collection[str]) -> DataFrame:
        """Read the given folders of the layer using the table's schema."""
        if not folders:
            return self.spark.sql(_build_empty_query(table.columns))
        paths = [escape_glob(f"{self.folder.uri}/{folder}") for folder in folders]
        return self.spark.read.schema(to_ddl(table.columns)).parquet(
            *paths, recursiveFileLookup=True
        )

    @contextmanager
    def commit(self, base: "Snapshot | None" = None) -> Iterator["Commit"]:
        """Publish the `with` block's writes on exit, or discard them if it raises.

        The commit builds on `base`, which defaults to the latest snapshot. If two writers start
        from the same snapshot, the second fails with FileExistsError.
        """
        with Scratch(self.spark, self.folder.uri, "_draft") as staging:
            commit = Commit(base or self.snapshot(), staging)
            yield commit
            manifest = {"folders": commit.folders, "progress": commit.progress}
            staging.write_text(_MANIFEST, json.dumps(manifest))
            self.folder.publish(staging.name, _commit_name(commit.version))
        self.show_in_catalog(commit.tables.values())

    def show_in_catalog(self, tables: Collection[Table]) -> None:
        """Create or replace a view over the current folders of each of `tables` that exists."""
        if self.schema is None:
            return
        table_folders = self.snapshot().folders
        for table in (table for table in tables if table.name in table_folders):
            view_columns = {
                name: dtype
                for name, dtype in table.columns.items()
                if name not in table.lineage
            }
            query = _build_empty_query(view_columns)
            if table_folders[table.name]:
                paths = f"{escape_glob(self.folder.uri)}/{{{','.join(table_folders[table.name])}}}"
                query = f"SELECT {', '.join(view_columns)} FROM parquet.`{paths}`"
            self.spark.sql(
                f"CREATE OR REPLACE VIEW `{self.schema}`.{table.name} AS {query}"
            )


@dataclass(frozen=True)
class Snapshot:
    """The state of a layer as of one commit. Version 0 is the empty layer."""

    layer: Layer
    version: int
    folders: dict[str, list[str]]
    progress: dict

    def read(self, table: Table, parts: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally pruned to the partitions in `parts`."""
        folders = self.folders.get(table.name, [])
        selected_folders = [
            folder
            for folder in folders
            if parts is None or _parse_partition(folder) in parts
        ]
        return self.layer.read_folders(table, selected_folders)

    def parts_written_after(self, table: Table, version: int) -> set[str]:
        """Return the table's partitions written by commits after `version`."""
        folders = self.folders.get(table.name, [])
        return {
            _parse_partition(folder)
            for folder in folders
            if folder >= _commit_name(version + 1)
        }


class Commit:
    """Pending changes on top of the snapshot `base`. Writers record their position in `progress`.

    A DataFrame with a `part` column is written partitioned by that column.
    """

    def __init__(self, base: Snapshot, staging: Scratch):
        self.base = base
        self.version = base.version + 1
        self.folders = dict(base.folders)
        self.progress = dict(base.progress)
        self.tables: dict[str, Table] = {}
        self._draft = staging

    def create(self, table: Table) -> None:
        """Create the table if it does not exist, leaving any existing rows unchanged."""
        self.tables[table.name] = table
        self.folders.setdefault(table.name, [])

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append to a table and return the written rows, readable until the commit ends."""
        self._write(table, df, "appended", self.folders.get(table.name, []))
        return self._read_written(table, "appended")

    def replace(
        self, table: Table, df: DataFrame, rows_per_file: int = ROWS_PER_FILE
    ) -> DataFrame:
        """Overwrite a table and return the written rows, readable until the commit ends."""
        self._write(table, df, "rewritten", [], rows_per_file)
        return self.rewritten(table)

    def replace_parts(
        self, table: Table, df: DataFrame, parts: Collection[str] | None
    ) -> None:
        """Overwrite the partitions in `parts` (all if None), retaining other partitions' files."""
        folders = [] if parts is None else self.folders.get(table.name, [])
        self._write(
            table,
            df,
            "rewritten",
            [f for f in folders if _parse_partition(f) not in parts],
        )

    def replace_folders(
        self, table: Table, df: DataFrame, folders: Collection[str]
    ) -> None:
        """Replace the rows in the given folders of a table with `df`."""
        retained_folders = [
            folder for folder in self.folders[table.name] if folder not in folders
        ]
        self._write(table, df, "rewritten", retained_folders)

    def rewritten(self, table: Table) -> DataFrame:
        """Return the replacement rows written by this commit, readable until it ends."""
        return self._read_written(table, "rewritten")

    def remove(
        self,
        table: Table,
        keys: DataFrame,
        predicate: Column,
        excluded_parts: Collection[str] = (),
    ) -> DataFrame | None:
        """Delete the rows that match `keys`, rewriting only the folders that contain matches.

        All matches must satisfy `predicate`, which is used for file skipping, and lie outside
        the partitions in `excluded_parts`, which are not scanned. Return the deleted rows, or
        None if nothing matched.
        """
        folders = [
            f
            for f in self.folders.get(table.name, [])
            if _parse_partition(f) not in excluded_parts
        ]
        if not folders:
            return None
        layer = self.base.layer
        folder_pattern = rf"([0-9]+/\w+/{table.name}(/part=[^/]*)?)/[^/]*$"
        key_locations = (
            layer.read_folders(table, folders)
            .filter(predicate)
            .selectExpr(
                *keys.columns,
                f"regexp_extract(_metadata.file_path, r'{folder_pattern}') AS stored_in",
            )
        )
        matches = key_locations.join(keys, keys.columns, "left_semi").select(
            "stored_in"
        )
        affected_folders = {row.stored_in for row in matches.distinct().collect()}
        if not affected_folders:
            return None
        affected_df = layer.read_folders(table, affected_folders)
        self.replace_folders(
            table, affected_df.join(keys, keys.columns, "left_anti"), affected_folders
        )
        return affected_df.filter(predicate).join(keys, keys.columns, "left_semi")

    def _read_written(self, table: Table, write_type: str) -> DataFrame:
        return self.base.layer.read_folders(
            table, [f"{self._draft.name}/{write_type}/{table.name}"]
        )

    def _write(
        self,
        table: Table,
        df: DataFrame,
        write_type: str,
        retained_folders: list[str],
        rows_per_file: int = ROWS_PER_FILE,
    ) -> None:
        folder = f"{write_type}/{table.name}"
        partition_cols = ["part"] if "part" in df.columns else []
        output_df = df.selectExpr(
            *_build_write_projection(table, df.columns), *partition_cols
        )
        writer = output_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
            *partition_cols
        )
        writer.parquet(f"{self._draft.uri}/{folder}")

        new_folders = [folder]
        if partition_cols:
            new_folders = [
                f"{folder}/{name}" for name in self._draft.subfolders(folder, "part=*")
            ]
        self.tables[table.name] = table
        self.folders[table.name] = retained_folders + [
            f"{_commit_name(self.version)}/{path}" for path in new_folders
        ]


def _build_write_projection(table: Table, input_cols: list[str]) -> Iterator[str]:
    """Yield SQL expressions that cast to the table schema and reject nulls in required columns."""
    for name, dtype in table.columns.items():
        expr = "NULL" if name in table.lineage and name not in input_cols else name
        if name in table.required:
            expr = (
                f"coalesce({expr}, raise_error('{table.name}.{name} must not be null'))"
            )
        yield f"cast({expr} AS {dtype}) AS {name}"
