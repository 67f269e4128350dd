"""Versioned Parquet tables with atomic, crash-safe updates.

Spark cannot overwrite files that a job is reading, and an interrupted overwrite loses rows. Each change is
therefore written to a new directory, then committed by renaming into place a small manifest that lists the
table's current directories::

    table/_commits/0000000002.json
    table/v1-5f0c.../day=2024-02-26/part-....parquet
    table/v2-9a41.../day=2024-02-27/part-....parquet

A table supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweir.sources import filesystem
from logweir.sources.parquet import MissingOutputError, write_folders, write_parquet

_UNDATED_PARTITION = ""


def get_distinct_dates(rows: DataFrame) -> list[str]:
    """Collect the sorted distinct values of ``date``. The result is bounded by the number of days, not of rows."""
    return sorted(row["date"] for row in rows.select("date").distinct().collect())


class VersionedTable:
    """A versioned table at ``path``. With a ``date`` column, each date is an independently replaceable partition."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._written: dict[filesystem.ManagedFolder, set[str]] = {}
        self._manifest = {"version": 0, "schema": None, "folders": {}, "applied": {}}
        commits = filesystem.list_matching_names(spark, f"{self.path}/_commits/*.json")
        if commits:
            self._manifest = json.loads(
                filesystem.read_text(spark, f"{self.path}/_commits/{commits[-1]}")
            )

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even an empty one."""
        return self._manifest["version"] > 0

    def dates(self) -> list[str]:
        """Return the dates that have rows, in ascending order."""
        return sorted(self._manifest["folders"].keys() - {_UNDATED_PARTITION})

    def folder_of(self, date: str) -> str:
        """Return a date partition's directory, relative to the table path. It changes on every rewrite."""
        return self._manifest["folders"][date]

    def has_applied(self, source: str, sequence: int = 0) -> bool:
        """Return whether this sequence number, or a later one, has been committed for ``source``."""
        return self.mark(source, default=-1) >= sequence

    def mark(self, source: str, default: int) -> int:
        """Return the last sequence number committed for ``source``, or ``default`` if there is none."""
        return self._manifest["applied"].get(source, default)

    def read(self, dates: Collection[str] | None = None) -> DataFrame:
        """Read the current version of the table, optionally limited to ``dates``."""
        if not self.exists():
            raise MissingOutputError(self.path)
        folders = self._manifest["folders"]
        selected_dates = folders.keys() if dates is None else folders.keys() & dates
        return self._scan(
            [folders[date] for date in selected_dates],
            StructType.fromJson(self._manifest["schema"]),
        )

    def union(self, rows: DataFrame, dates: Collection[str] | None = None) -> DataFrame:
        """Union ``rows`` with the stored rows, if the table exists."""
        return rows.unionByName(self.read(dates)) if self.exists() else rows

    def commit(
        self,
        rows: DataFrame,
        *,
        dates: Collection[str] | None = None,
        applied: Mapping[str, int] | None = None,
        check: Callable[[DataFrame], None] | None = None,
        rebalance: bool = True,
        subfolders: Mapping[str, Column] | None = None,
    ) -> None:
        """Overwrite the table, or only the partitions for ``dates``, with ``rows``.

        ``applied`` holds a sequence number for each source of the change, recorded atomically with the commit.
        ``check`` validates the written rows and can raise to abort the commit. Without ``rebalance``, dated rows
        are written without repartitioning. ``subfolders`` subpartitions each date without adding columns.
        """
        new_folders = self._write(rows, rebalance, subfolders or {})
        if dates is not None and (
            unexpected_dates := sorted(new_folders.keys() - dates)
        ):
            raise ValueError(
                f"The rows have dates that are not being replaced: {unexpected_dates}"
            )
        if check:
            check(self._scan(new_folders.values(), rows.schema))
        self._publish(
            schema=rows.schema.jsonValue(),
            folders=(
                new_folders
                if dates is None
                else self._folders_except(dates) | new_folders
            ),
            applied=self._manifest["applied"] | dict(applied or {}),
        )

    def drop(self, dates: Collection[str]) -> None:
        """Drop the partitions for ``dates``. This is a metadata-only operation."""
        self._publish(folders=self._folders_except(dates))

    def prune(self) -> None:
        """Delete unreferenced directories written by this instance. Directories from other runs are left in place."""
        active_folders = set(self._manifest["folders"].values())
        for version_folder, folders in list(self._written.items()):
            if folders.isdisjoint(active_folders):
                version_folder.remove()
                del self._written[version_folder]
                continue
            for folder in folders - active_folders:
                version_folder.remove_part(
                    folder.removeprefix(f"{version_folder.name}/")
                )
            folders &= active_folders

    def superseded(self) -> list[str]:
        """List the directories that the table no longer references, for a storage lifecycle policy to remove."""
        versions = filesystem.list_matching_names(self.spark, f"{self.path}/v[0-9]*-*")
        stored_folders = {
            folder
            for name in versions
            for folder in self._date_folders(name).values() or [name]
        }
        return sorted(
            f"{self.path}/{folder}"
            for folder in stored_folders - set(self._manifest["folders"].values())
        )

    def _write(
        self, rows: DataFrame, rebalance: bool, subfolders: Mapping[str, Column]
    ) -> dict[str, str]:
        """Write a new version alongside the current one, and return its partition directories by date."""
        version_folder = filesystem.ManagedFolder(
            self.spark, self.path, f"v{self._manifest['version'] + 1}"
        )
        self._written[version_folder] = set()
        if "date" in rows.columns:
            # Keep the date column in the data files, so that directories of any depth can be read together.
            partition_columns = {"day": F.col("date"), **subfolders}
            write_folders(
                rows.withColumns(partition_columns),
                version_folder.path,
                list(partition_columns),
                rebalance=rebalance,
            )
            folders = self._date_folders(version_folder.name)
        else:
            write_parquet(rows, version_folder.path)
            folders = {_UNDATED_PARTITION: version_folder.name}
        self._written[version_folder].update(folders.values())
        return folders

    def _publish(self, **changes) -> None:
        """Publish the next manifest atomically by writing a temporary file and renaming it."""
        manifest = self._manifest | changes | {"version": self._manifest["version"] + 1}
        temp_path = f"{self.path}/_commits/{uuid.uuid4().hex}.draft"
        filesystem.write_text(
            self.spark, temp_path, json.dumps(manifest, sort_keys=True)
        )
        filesystem.move(
            self.spark,
            temp_path,
            f"{self.path}/_commits/{manifest['version']:010d}.json",
        )
        self._manifest = manifest

    def _folders_except(self, dates: Collection[str]) -> dict[str, str]:
        folders = self._manifest["folders"]
        return {date: folders[date] for date in folders.keys() - dates}

    def _date_folders(self, version: str) -> dict[str, str]:
        folders = filesystem.list_matching_names(
            self.spark, f"{self.path}/{version}/day=*"
        )
        return {
            folder.removeprefix("day="): f"{version}/{folder}" for folder in folders
        }

    def _scan(self, folders: Collection[str], schema: StructType) -> DataFrame:
        paths = sorted(f"{self.path}/{folder}" for folder in folders)
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", "true")
            .parquet(*paths)
        )


def list_tables(spark: SparkSession, folder: str) -> list[VersionedTable]:
    """List the versioned tables directly under ``folder``."""
    tables = (
        VersionedTable(spark, f"{folder}/{name}")
        for name in filesystem.list_matching_names(spark, f"{folder}/*")
    )
    return [table for table in tables if table.exists()]
