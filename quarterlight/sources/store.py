"""Versioned output tables with atomic commits.

Spark's ``overwrite`` mode deletes a table before writing its replacement, and Spark has no multi-table writes. Each
change is therefore written as plain Parquet to a new folder and only becomes visible once a small JSON manifest lists
its partitions. A job that fails midway leaves the store unchanged, and previously read DataFrames stay valid.

Store files are never overwritten or deleted. Only one writer process is supported at a time; a concurrent writer
fails on commit.
"""

import json
import logging
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from quarterlight.errors import MissingInputError
from quarterlight.session import map_concurrently
from quarterlight.sources import files
from quarterlight.sources.delimited import write_csv
from quarterlight.sources.folder import TableFolder
from quarterlight.sources.partitions import (
    UNPARTITIONED,
    DataFolder,
    PartitionSpec,
    PartitionedTable,
    bucket_count,
)
from quarterlight.sources.tables import TableProvider
from quarterlight.sources.workspace import materialize_checkpoint, make_unique_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableChange:
    """Base class for table changes. A table keeps its first partition spec (``layout``) until it is replaced."""

    name: str
    rows: DataFrame
    partition_by: Sequence[str] = ()
    layout: PartitionSpec | None = None


class Replace(TableChange):
    """Overwrite the table with the given rows."""


class Append(TableChange):
    """Append rows without a shuffle."""


class Delete(TableChange):
    """Delete existing rows that match ``rows``, using all of its columns as the join key."""


@dataclass(frozen=True, kw_only=True)
class Upsert(TableChange):
    """Insert rows, replacing existing rows with the same non-null key and deleting those with a ``removed`` key."""

    key: Sequence[str]
    removed: DataFrame | None = None


@dataclass(frozen=True)
class Export:
    """Publish a non-table artifact, such as CSV files or a model. ``write`` receives the path to create.

    ``is_report`` marks the export as a flat folder of files for downstream tools.
    """

    name: str
    write: Callable[[str], None]
    is_report: bool = True


Change = TableChange | Export


def csv_export(name: str, df: DataFrame, separator: str = ",") -> Export:
    """Build an ``Export`` that publishes a DataFrame to the store as CSV."""
    return Export(name, lambda path: write_csv(df, path, separator))


class Store(TableProvider):
    """Tables, exports and commit metadata (notes) under one root folder. Each commit increments ``version``.

    If ``output`` is set, each report is also published to ``<output>/<name>`` with deterministic file names.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        version: int | None = None,
        output: str | None = None,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.output = output and str(output).rstrip("/")
        self.version = self._newest_version() if version is None else version
        self._publishing = threading.Lock()
        self._manifest = {"entries": {}, "changed_in": {}, "notes": {}}
        if self.version:
            self._manifest = json.loads(
                files.read_text(spark, self._manifest_path(self.version))
            )

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> "Store":
        """Create an empty store in the session's shared workspace."""
        return cls(spark, make_unique_path(spark, purpose))

    def as_of(self, version: int) -> "Store":
        """Return a snapshot of the store at an earlier version, for time travel reads."""
        return Store(self.spark, self.root, version)

    def last_change(self, names: Sequence[str]) -> int:
        """Return the latest version in which any of the given tables changed."""
        self.require(names)
        return max(self._manifest["changed_in"][name] for name in names)

    def __contains__(self, name: str) -> bool:
        return name in self._manifest["entries"]

    def __getitem__(self, name: str) -> DataFrame:
        """Read the current snapshot of a table. Later commits don't affect the returned DataFrame."""
        return self._table(name, self._entry(name)).read()

    def holding(self, name: str, keys: DataFrame) -> DataFrame:
        """Read a table, pruning partitions that cannot contain the keys."""
        return self._table(name, self._entry(name)).holding(keys)

    def require(self, names: Iterable[str]) -> None:
        """Raise ``MissingInputError`` listing all missing tables and exports, if there are any."""
        if missing := [name for name in names if name not in self]:
            raise MissingInputError(
                f"tables missing from {self.root}: {', '.join(missing)}"
            )

    def location(self, name: str) -> str:
        """Return the path of the current version of an export."""
        return f"{self.root}/{name}/{self._entry(name)['folder']}"

    def note(self, name: str, default=None):
        """Return a commit metadata value, such as a job's progress marker."""
        return self._manifest["notes"].get(name, default)

    def declare(self, schemas: Mapping[str, str]) -> None:
        """Create empty tables with the given schemas if they don't already exist."""
        self._create({name: DataFolder("", schema) for name, schema in schemas.items()})

    def adopt(self, folder: TableFolder, names: Sequence[str]) -> None:
        """Shallow-clone missing tables from the folder. No data is copied until rows are updated or deleted."""
        folder.require(names)
        paths = {
            name: files.qualify_path(self.spark, folder.path(name)) for name in names
        }
        self._create(
            {
                name: DataFolder(
                    paths[name], folder[name].schema.toDDL(), [UNPARTITIONED], True
                )
                for name in names
            }
        )

    def put(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        layout: PartitionSpec | None = None,
    ) -> DataFrame:
        """Overwrite a table and read it back from the store."""
        self.commit(Replace(name, df, partition_by, layout))
        return self[name]

    def commit(
        self, *changes: Change, notes: Mapping[str, object] | None = None
    ) -> None:
        """Write each table's changes in order, then atomically publish all changes together with ``notes``."""
        names = list({change.name: None for change in changes})
        old_entries = self._manifest["entries"]

        def apply_changes(name: str) -> dict:
            return reduce(
                self._write,
                [change for change in changes if change.name == name],
                old_entries.get(name),
            )

        new_entries = zip(names, map_concurrently(self.spark, apply_changes, names))
        self._publish(
            {
                name: entry
                for name, entry in new_entries
                if entry != old_entries.get(name)
            },
            {
                name: value
                for name, value in (notes or {}).items()
                if value != self.note(name)
            },
        )

    def _write(self, entry: dict | None, change: Change) -> dict:
        """Write the files for one change and return the manifest entry needed to commit them."""
        if isinstance(change, Export):
            entry = {"folder": uuid.uuid4().hex}
            change.write(f"{self.root}/{change.name}/{entry['folder']}")
            if self.output and change.is_report:
                files.publish_files(
                    self.spark, change.write, f"{self.output}/{change.name}"
                )
            return entry

        table = self._table(change.name, None if isinstance(change, Replace) else entry)
        table = replace(table, layout=table.layout or change.layout)
        match change:
            case Delete():
                self.require([change.name])
                table = table.rewritten(change.rows, [], change.partition_by)
            case Upsert() if any(folder.partitions for folder in table.folders):
                updates_df = materialize_checkpoint(change.rows)
                keys = updates_df.select(*change.key)
                keys = (
                    keys
                    if change.removed is None
                    else keys.unionByName(materialize_checkpoint(change.removed))
                )
                table = table.rewritten(keys, [updates_df], change.partition_by)
            case _:
                table = table.added(
                    change.rows,
                    change.partition_by,
                    gather=not isinstance(change, Append),
                )
                if (
                    entry
                    and not isinstance(change, Replace)
                    and not table.folders[-1].partitions
                ):
                    return entry
        return _to_manifest_entry(table)

    def _entry(self, name: str) -> dict:
        self.require([name])
        return self._manifest["entries"][name]

    def _table(self, name: str, entry: dict | None) -> PartitionedTable:
        if entry is None:
            return PartitionedTable(
                self.spark, f"{self.root}/{name}", bucket_count(self.spark)
            )
        layout = entry["layout"] and PartitionSpec(*entry["layout"])
        folders = [DataFolder(*fields) for fields in entry["folders"]]
        return PartitionedTable(
            self.spark, f"{self.root}/{name}", entry["buckets"], layout, folders
        )

    def _create(self, initial_folders: Mapping[str, DataFolder]) -> None:
        tables = {
            name: replace(self._table(name, None), folders=[folder])
            for name, folder in initial_folders.items()
        }
        self._publish(
            {
                name: _to_manifest_entry(table)
                for name, table in tables.items()
                if name not in self
            },
            {},
        )

    def _publish(
        self, entries: Mapping[str, dict], notes: Mapping[str, object]
    ) -> None:
        if not entries and not notes:
            return
        with self._publishing:
            version = self.version + 1
            updates = {
                "entries": entries,
                "changed_in": dict.fromkeys(entries, version),
                "notes": notes,
            }
            manifest = {
                section: {**self._manifest[section], **updates[section]}
                for section in updates
            }
            files.write_new_text(
                self.spark, self._manifest_path(version), json.dumps(manifest)
            )
            self._manifest, self.version = manifest, version
        log.info(
            "version %d of %s has new %s",
            version,
            self.root,
            ", ".join(sorted(entries)) or "notes",
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_manifests/{version:010d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no costly listing is needed."""
        version, stride = 0, 1
        while stride:
            if files.exists(self.spark, self._manifest_path(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return version


def _to_manifest_entry(table: PartitionedTable) -> dict:
    """Build a manifest entry, round-tripping it through JSON so an unchanged entry equals the stored one."""
    return json.loads(
        json.dumps(
            {"buckets": table.buckets, "layout": table.layout, "folders": table.folders}
        )
    )
