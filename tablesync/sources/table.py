"""A versioned Parquet table with atomic commits.

A load writes its outputs (rows, change log and quarantine) to new directories under ``data/``.
It then commits a small manifest under ``versions/`` that lists those directories. Readers use
the latest manifest, so they see all of a load or none of it, and an interrupted load can simply
be rerun. A version may reference directories from earlier versions, so unchanged rows do not
need to be copied.
"""

import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablesync.concurrency import run_concurrently
from tablesync.conventions import HISTORY_DEFAULTS
from tablesync.errors import NotPublishedError, PublishConflictError
from tablesync.sources.files import (
    ParquetFiles,
    PartitionedFiles,
    read_with_schema,
    write_files,
    write_split,
)
from tablesync.sources.folders import HadoopFolder

_log = logging.getLogger(__name__)

# Standard output names. An SCD2 table stores row versions that no load will modify again under
# CLOSED_ROWS; the full table is the union of ROWS and CLOSED_ROWS.
ROWS = "rows"
CLOSED_ROWS = "closed_rows"
CHANGES = "changes"
QUARANTINE = "quarantine"

# Timestamps of the loaded and rejected snapshots. Like properties, these outputs are carried
# forward to each new version until they are overwritten.
SNAPSHOTS = "snapshots"
REJECTED_SNAPSHOTS = "refused_snapshots"

# Table property for column defaults. An SCD2 table that declares none gets HISTORY_DEFAULTS.
DEFAULTS = "defaults"


@dataclass(frozen=True)
class TableVersion:
    """A committed state of a table. Version 0 represents the table before its first commit."""

    spark: SparkSession
    number: int = 0
    outputs: Mapping[str, ParquetFiles] = field(default_factory=dict)
    load_ids: tuple[str, ...] = ()
    properties: Mapping[str, Any] = field(default_factory=dict)

    def rows(self) -> DataFrame:
        """Read the full table, including closed rows."""
        row_files = self.files(ROWS)
        closed_paths = (
            self.outputs[CLOSED_ROWS].folders if CLOSED_ROWS in self.outputs else ()
        )
        return ParquetFiles(row_files.folders + closed_paths, row_files.schema).read(
            self.spark
        )

    def output(self, name: str) -> DataFrame:
        """Read a named output, such as ``changes`` or ``quarantine``."""
        return self.files(name).read(self.spark)

    def output_if_any(self, name: str) -> DataFrame | None:
        """Read a named output, or return None if this version does not have it."""
        return self.output(name) if name in self.outputs else None

    def files(self, name: str) -> ParquetFiles:
        """Return the paths and schema of a named output."""
        if name not in self.outputs:
            raise NotPublishedError(
                f"version {self.number} has no output {name!r}; it has {sorted(self.outputs)}"
            )
        return self.outputs[name]


class Table:
    """A versioned table stored under ``root``, supporting one writer and any number of readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = HadoopFolder(spark, str(root)).uri
        self._manifests = HadoopFolder(spark, f"{self.root}/versions")

    def latest_number(self) -> int:
        """Find the latest version number by exponential search, as version numbers have no gaps."""
        number, step = 0, 1
        while step:
            if self._manifests.has(_format_manifest_name(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        return number

    def latest(self) -> TableVersion:
        """Return the latest committed version."""
        number = self.latest_number()
        return self.version(number) if number else TableVersion(self.spark)

    def version(self, number: int) -> TableVersion:
        """Load a specific version from its manifest."""
        if not self._manifests.has(_format_manifest_name(number)):
            raise NotPublishedError(f"{self.root} has no version {number}")
        manifest = json.loads(self._manifests.read_text(_format_manifest_name(number)))
        outputs = {
            name: ParquetFiles(
                tuple(
                    p if ":/" in p else f"{self.root}/{p}" for p in output["folders"]
                ),
                StructType.fromJson(output["schema"]),
            )
            for name, output in manifest["outputs"].items()
        }
        load_ids = tuple(manifest["loads"])
        return TableVersion(
            self.spark, number, outputs, load_ids, manifest["properties"]
        )

    def read(self) -> DataFrame:
        """Read the latest version. The returned DataFrame is not affected by later loads."""
        return self.latest().rows()

    def holds(self, load_id: str | None) -> bool:
        """Return whether ``load_id`` is already committed and so must not be applied again."""
        is_committed = load_id is not None and load_id in self.latest().load_ids
        if is_committed:
            _log.info("%s already holds load %s", self.root, load_id)
        return is_committed

    def draft(self, afresh: bool = False) -> "Draft":
        """Start a draft of the next version. With ``afresh``, it inherits only the load IDs."""
        latest = self.latest()
        return Draft(
            self, replace(latest, outputs={}, properties={}) if afresh else latest
        )

    def create(
        self, schema: StructType, defaults: Mapping[str, str] | None = None
    ) -> TableVersion:
        """Create an empty table if none exists. ``defaults`` maps columns to SQL expressions."""
        draft = self.draft()
        if draft.base.number:
            return draft.base
        if defaults is not None:
            draft.properties[DEFAULTS] = dict(defaults)
        return draft.link(ROWS, ParquetFiles((), schema)).commit()

    def replace(self, rows: DataFrame) -> TableVersion:
        """Overwrite the table's contents with ``rows`` in a new version."""
        return self.draft().write(ROWS, rows).commit()

    def adopt(self, path: str, schema: StructType | None = None) -> TableVersion:
        """Register existing Parquet files as the table's data. They must not change afterwards.

        The files are copied only if they are partitioned, because Spark cannot read partition
        directories together with the directories written by later loads.
        """
        df = read_with_schema(self.spark, path, schema)
        source_dir = HadoopFolder(self.spark, path)
        if any("=" in name for name in source_dir.subfolders()):
            return self.replace(df)
        return (
            self.draft().link(ROWS, ParquetFiles((source_dir.uri,), df.schema)).commit()
        )

    def superseded_folders(self) -> list[str]:
        """List the data directories used only by earlier versions or aborted loads.

        The library never deletes them. The owner of the retention policy may do so once no
        reader is using an earlier version. Directories of an in-progress load are never listed.
        """
        latest = self.latest()
        referenced_paths = [
            f"{path}/" for files in latest.outputs.values() for path in files.folders
        ]

        def find_unreferenced(directory: str) -> list[str]:
            matching_paths = [
                path for path in referenced_paths if path.startswith(f"{directory}/")
            ]
            if not matching_paths:
                return [directory]
            if f"{directory}/" in matching_paths:
                return []
            subdirs = HadoopFolder(self.spark, directory).subfolders()
            return [
                path
                for name in subdirs
                for path in find_unreferenced(f"{directory}/{name}")
            ]

        version_dirs = HadoopFolder(self.spark, f"{self.root}/data").subfolders()
        committed_dirs = [name for name in version_dirs if int(name) <= latest.number]
        return sorted(
            path
            for name in committed_dirs
            for path in find_unreferenced(f"{self.root}/data/{name}")
        )

    def publish(self, version: TableVersion) -> None:
        """Write the manifest for ``version``, raising ``PublishConflictError`` if it exists."""
        outputs = {
            name: {
                "folders": [
                    path.removeprefix(f"{self.root}/") for path in files.folders
                ],
                "schema": files.schema.jsonValue(),
            }
            for name, files in version.outputs.items()
        }
        manifest = {
            "outputs": outputs,
            "loads": version.load_ids,
            "properties": version.properties,
        }
        if not self._manifests.create_text(
            _format_manifest_name(version.number), json.dumps(manifest)
        ):
            raise PublishConflictError(
                f"{self.root} already has a version {version.number}"
            )
        _log.info(
            "published version %d of %s: %s",
            version.number,
            self.root,
            ", ".join(outputs),
        )


class Draft:
    """The staged outputs of a table's next version, invisible to readers until ``commit``."""

    def __init__(self, table: Table, base: TableVersion):
        self.base = base
        self.properties = dict(base.properties)
        self.load_ids = list(base.load_ids)
        self._table = table
        self._data = f"{table.root}/data/{base.number + 1:010d}"
        self._outputs: dict[str, ParquetFiles] = {}

    def link(self, name: str, files: ParquetFiles) -> "Draft":
        """Add existing files to an output, which takes on their schema.

        The output's previous files are rewritten if a column's type has changed, because Parquet
        files can only be read with the types they were written with.
        """
        existing_paths = self._readable_as(
            self._outputs.get(name, ParquetFiles((), files.schema)), files.schema
        )
        self._outputs[name] = ParquetFiles(existing_paths + files.folders, files.schema)
        return self

    def carry(self, *names: str) -> "Draft":
        """Carry the named outputs forward from the base version without copying data."""
        for name in names:
            if name in self.base.outputs:
                self.link(name, self.base.outputs[name])
        return self

    def write(self, name: str, rows: DataFrame) -> "Draft":
        """Append ``rows`` to an output."""
        return self.link(name, write_files(rows, self._data))

    def write_all(self, builders: Mapping[str, Callable[[], DataFrame]]) -> "Draft":
        """Build and write outputs concurrently, since one alone may not saturate the cluster."""

        def write_output(builder: Callable[[], DataFrame]) -> ParquetFiles:
            return write_files(builder(), self._data)

        written_files = run_concurrently(
            self.base.spark, [partial(write_output, b) for b in builders.values()]
        )
        for name, files in zip(builders, written_files):
            self.link(name, files)
        return self

    def write_split(self, rows: DataFrame, column: str) -> PartitionedFiles:
        """Write ``rows`` partitioned by ``column``, so each partition can be linked separately."""
        return write_split(rows, self._data, column)

    def files(self, name: str) -> ParquetFiles:
        """Return the files staged so far for an output."""
        return self._outputs[name]

    def read(self, name: str) -> DataFrame:
        """Read the rows staged so far for an output."""
        return self.files(name).read(self.base.spark)

    def commit(self, load_id: str | None = None) -> TableVersion:
        """Atomically publish all outputs and properties, and record ``load_id`` as committed."""
        base = self.base
        self.carry(*{SNAPSHOTS, REJECTED_SNAPSHOTS} - set(self._outputs))
        if ROWS in self._outputs:
            schema = self._outputs[ROWS].schema
            if CLOSED_ROWS in self._outputs:
                self.link(CLOSED_ROWS, ParquetFiles((), schema))
            if set(HISTORY_DEFAULTS) <= set(schema.names):
                self.properties.setdefault(DEFAULTS, HISTORY_DEFAULTS)
        load_ids = (
            tuple(self.load_ids) if load_id is None else (*self.load_ids, load_id)
        )
        version = TableVersion(
            base.spark, base.number + 1, self._outputs, load_ids, self.properties
        )
        self._table.publish(version)
        return version

    def _readable_as(self, files: ParquetFiles, schema: StructType) -> tuple[str, ...]:
        stored_types = {
            column.name: column.dataType.simpleString() for column in files.schema
        }
        casts = {
            column.name: F.col(column.name).cast(column.dataType)
            for column in schema.toNullable()
            if stored_types.get(column.name)
            not in (None, column.dataType.simpleString())
        }
        if not (casts and files.folders):
            return files.folders
        return write_files(
            files.read(self.base.spark).withColumns(casts), self._data
        ).folders


def _format_manifest_name(number: int) -> str:
    return f"{number:010d}.json"
