"""Versioned Parquet tables with atomic commits, so readers never see partial or unpublished writes.

Overwriting a Parquet folder empties it first, so a concurrent read or a failed job would expose a
partial table. Instead, each write goes to a new folder under `data/` and is committed by a small
manifest under `versions/`. Readers use the latest manifest. Data files are never modified or deleted,
so a DataFrame stays valid as new versions are committed. Each table supports one writer at a time.

Multi-write jobs use the table's `draft`. Draft versions are durable, so an interrupted job can resume
from them, but each one points to the last published version, which is the one readers see.
Drafts of several tables can be published atomically by creating a shared `release` marker file.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Iterable, Sequence
from copy import copy
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adlantern.session import run_concurrently
from adlantern.sources.files import Folder
from adlantern.sources.lasting_names import PersistentCatalogName


class StoredTable:
    """A versioned Parquet table, optionally partitioned by a non-null date or bucket column (`stored_by`).

    Each partition can be sorted by the `sorted_by` columns to enable data skipping on filtered reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        stored_by: str | None = None,
        sorted_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.stored_by = stored_by
        self.sorted_by = sorted_by
        self._data = Folder(spark, f"{path}/data")
        self._versions = Folder(spark, f"{path}/versions")
        self._is_draft = False
        self._pinned: dict | None = None

    @property
    def draft(self) -> StoredTable:
        """The writer's view of the table, including draft versions. Writes to it are unpublished."""
        draft = copy(self)
        draft._is_draft, draft._pinned = True, None
        return draft

    def snapshot(self) -> StoredTable:
        """Return a view pinned to the current version, for consistent reads during concurrent writes."""
        snapshot = copy(self)
        snapshot._pinned = self._current()
        return snapshot

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._current()["number"] > 0

    def create(self, schema: StructType | str) -> StoredTable:
        """Create an empty table if it does not already exist."""
        if not (version := self._current())["number"]:
            schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            self._commit(version, [], _column_types(schema), {})
        return self

    def notes(self) -> dict:
        """Return the current version's commit metadata, such as the run that wrote it."""
        return self._current()["notes"]

    def partitions(self) -> list[str]:
        """Return the partition values as sorted strings."""
        return sorted(
            {_parse_partition_value(folder) for folder in self._current()["folders"]}
        )

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the current version, optionally restricted to the given partitions."""
        version = self._existing()
        folders, columns = version["folders"], version["columns"]
        if partitions is not None:
            partition_values = set(map(str, partitions))
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in partition_values
            ]
        if not folders:
            return self.spark.sql(_empty_table_sql(columns))
        return (
            self.spark.read.schema(
                ", ".join(
                    f"`{name}` {data_type}" for name, data_type in columns.items()
                )
            )
            .option("basePath", self._data.path)
            .parquet(*(f"{self._data.path}/{folder}" for folder in folders))
            .selectExpr(*(f"`{name}`" for name in columns))
        )

    def replace(self, rows: DataFrame, **notes) -> None:
        """Overwrite the entire table."""
        self._commit(
            self._current(), self._write(rows), _column_types(rows.schema), notes
        )

    def clear(self) -> None:
        """Truncate an existing table."""
        version = self._existing()
        self._commit(version, [], version["columns"], {})

    def append(self, rows: DataFrame, **notes) -> None:
        """Append `rows` atomically."""
        version = self._version_to_extend(rows)
        self._commit(
            version,
            version["folders"] + self._write(rows),
            _column_types(rows.schema),
            notes,
        )

    def replace_partitions(
        self, rows: DataFrame, partitions: Iterable, **notes
    ) -> None:
        """Overwrite only the given partitions. All `rows` must belong to those partitions."""
        version = self._version_to_extend(rows)
        target_partitions = set(map(str, partitions))
        new_folders = self._write(rows)
        if (
            unexpected_partitions := set(map(_parse_partition_value, new_folders))
            - target_partitions
        ):
            raise ValueError(
                f"rows of {', '.join(sorted(unexpected_partitions))} lie outside the dates to replace"
            )
        retained_folders = [
            folder
            for folder in version["folders"]
            if _parse_partition_value(folder) not in target_partitions
        ]
        self._commit(
            version, retained_folders + new_folders, _column_types(rows.schema), notes
        )

    def compact(self, max_writes: int = 16) -> None:
        """Compact the table into one write folder if it spans more than `max_writes` of them."""
        version = self._current()
        if (
            len({folder.partition("/")[0] for folder in version["folders"]})
            > max_writes
        ):
            self.replace(self.read(), **version["notes"])

    def confirm(self) -> None:
        """Publish the draft, if any, without copying data. This operation is idempotent."""
        published_table = StoredTable(self.spark, self.path)
        version = self.draft._current()
        if "last_final" in version or "release" in version:
            published_table._commit(
                version, version["folders"], version["columns"], version["notes"]
            )
        elif version["number"]:
            # The previous writer may have failed after committing but before updating the catalog.
            published_table._move_names(version)

    def give_name(self, name: str) -> None:
        """Register the table as `<schema>.<table>` for all sessions that share the catalog.

        The name is stored with the table, and is repointed whenever a session on that catalog publishes.
        """
        if self.stored_by:
            raise ValueError("a table that is stored by a column can't be named")
        catalog_name = PersistentCatalogName(self.spark, name)
        names_folder = self._names()
        if not names_folder.holds(name):
            names_folder.create_text(name, "")
        published_version = StoredTable(self.spark, self.path)._existing()
        catalog_name.bind(self._data.address(), self._statement(published_version))

    def superseded_folders(self) -> list[str]:
        """List data folders that neither the table nor its draft references, for the retention job.

        Call this only when no writer is active, because in-progress writes are also unreferenced.
        """
        latest_version = self.draft._current()
        active_folders = {
            *latest_version["folders"],
            *self._version(latest_version.get("last_final", 0))["folders"],
        }
        active_write_folders = {folder.partition("/")[0] for folder in active_folders}
        superseded = set(self._data.names()) - active_write_folders
        for write_folder in active_write_folders - active_folders:
            superseded |= {
                f"{write_folder}/{name}" for name in self._data.names(write_folder)
            } - active_folders
        return [f"{self._data.path}/{folder}" for folder in sorted(superseded)]

    def _version(self, version_number: int) -> dict:
        if not version_number:
            return {"number": 0, "folders": [], "notes": {}}
        version = json.loads(
            self._versions.read_text(_version_filename(version_number))
        )
        if "release" in version and Folder(self.spark, self.path).holds(
            version["release"]
        ):
            del version["last_final"]
        return version

    def _await_release(self, marker_path: str) -> bool:
        """Prepare the draft, if any, to be published as soon as the file at `marker_path` exists."""
        version = self.draft._current()
        if "last_final" not in version:
            return False
        next_number = version.pop("next")
        # A relative path stays valid if the tables' parent folder is copied elsewhere.
        pending_version = version | {
            "number": next_number,
            "release": posixpath.relpath(marker_path, self.path),
        }
        self._versions.create_text(
            _version_filename(next_number), json.dumps(pending_version, indent=1)
        )
        return True

    def _current(self) -> dict:
        """Return the visible version with the `next` version number, which only one writer can claim."""
        if self._pinned:
            return self._pinned
        latest_number = int(
            (self._versions.last_name("[0-9]*.json") or "0").removesuffix(".json")
        )
        version = self._version(latest_number)
        if "last_final" in version and not self._is_draft:
            version = self._version(version["last_final"])
        return version | {"next": latest_number + 1}

    def _existing(self) -> dict:
        if not (version := self._current())["number"]:
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        return version

    def _version_to_extend(self, rows: DataFrame) -> dict:
        version = self._current()
        columns = _column_types(rows.schema)
        if version.get("columns", columns) != columns:
            raise ValueError(f"{self.path} holds {version['columns']}, not {columns}")
        return version

    def _commit(
        self,
        base_version: dict,
        folders: list[str],
        columns: dict[str, str],
        notes: dict,
    ) -> None:
        version = {
            "number": base_version["next"],
            "columns": columns,
            "folders": folders,
            "notes": notes,
        }
        if self._is_draft:
            version["last_final"] = base_version.get(
                "last_final", base_version["number"]
            )
        self._versions.create_text(
            _version_filename(version["number"]), json.dumps(version, indent=1)
        )
        if not self._is_draft:
            self._move_names(version)

    def _names(self) -> Folder:
        return Folder(self.spark, f"{self.path}/names")

    def _move_names(self, version: dict) -> None:
        """Point the table's catalog names to `version`, skipping any that were dropped or reassigned."""
        for catalog_name in (
            PersistentCatalogName(self.spark, name) for name in self._names().names()
        ):
            if catalog_name.source() == self._data.address():
                catalog_name.show(self._statement(version))

    def _statement(self, version: dict) -> str:
        if not version["folders"]:
            return _empty_table_sql(version["columns"])
        columns = ", ".join(f"`{name}`" for name in version["columns"])
        path_glob = (
            f"{self._data.address()}/{{{','.join(version['folders'])}}}".replace(
                "`", "``"
            )
        )
        return f"SELECT {columns} FROM parquet.`{path_glob}`"

    def _write(self, rows: DataFrame) -> list[str]:
        folder = f"write=w{uuid4().hex}"
        path = f"{self._data.path}/{folder}"
        if not self.stored_by:
            rows.write.parquet(path)
            return [folder]
        # Rebalance so that small partitions produce one file each and large ones are split across tasks.
        rebalanced = rows.hint("rebalance", self.stored_by)
        rebalanced = rebalanced.sortWithinPartitions(self.stored_by, *self.sorted_by)
        rebalanced.write.partitionBy(self.stored_by).parquet(path)
        return [f"{folder}/{name}" for name in self._data.names(folder)]


def _version_filename(version_number: int) -> str:
    return f"{version_number:010d}.json"


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def _empty_table_sql(columns: dict[str, str]) -> str:
    null_columns = ", ".join(
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in columns.items()
    )
    return f"SELECT {null_columns} LIMIT 0"


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def commit_atomically(tables: Sequence[StoredTable], marker_folder: Folder) -> None:
    """Atomically publish the drafts of all given tables.

    The commit point is one new file in `marker_folder`, which must stay with the tables on their file system.
    Each table then commits a regular version and updates its catalog names, on the next call if interrupted.
    """
    marker_name = uuid4().hex
    spark = marker_folder.spark
    if any(
        run_concurrently(
            spark,
            lambda table: table._await_release(f"{marker_folder.path}/{marker_name}"),
            tables,
        )
    ):
        marker_folder.create_text(marker_name, "")
    run_concurrently(spark, StoredTable.confirm, tables)


def get_consistent_snapshot(tables: Sequence[StoredTable]) -> list[StoredTable]:
    """Snapshot all tables at a single point in time, retrying until two passes see the same versions."""
    previous_version_numbers = None
    while True:
        snapshots = [table.snapshot() for table in tables]
        version_numbers = [snapshot._current()["number"] for snapshot in snapshots]
        if version_numbers == previous_version_numbers:
            return snapshots
        previous_version_numbers = version_numbers


def publish_report(
    rows: DataFrame, path: str, provisional: bool = False, **notes
) -> DataFrame:
    """Overwrite the table at `path` and return the stored rows.

    A `provisional` report is written as a draft, so readers see the last published version until
    a new one is published or the draft is confirmed.
    """
    table = StoredTable(rows.sparkSession, path)
    table = table.draft if provisional else table
    table.replace(rows, **notes)
    return table.read()
