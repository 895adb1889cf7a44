"""Parquet tables that incremental and streaming jobs keep up to date."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from itertools import chain
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, unix_date
from pyspark.sql.types import StructType

from epiweave.filesystem import FileSystem
from epiweave.functions.columns import quoted
from epiweave.functions.dates import month_start
from epiweave.sinks.versions import Manifest, Versions

# Reduces a DataFrame that may have duplicate keys to one row per key, with the same columns.
Combine = Callable[[DataFrame], DataFrame]

MAX_FOLDERS = 8

_PARTITION_COLUMN = "stored_month"
_DEFAULT_PARTITION = "all"


class Batch(NamedTuple):
    """Identifies a batch by its source name and zero-based sequence number."""

    source: str
    number: int = 0


class StoredTable:
    """A Parquet table with atomic writes that are idempotent per :class:`Batch`. Batches may arrive in any order.

    Each append adds a folder. Once a partition reaches ``MAX_FOLDERS``, its newest and smallest are compacted.

    Args:
        by_month_of: A date column to partition (by month) and sort by.
        combine: A merge-on-read function, e.g. for running totals. An append stores only its own combined rows,
            and reads combine across folders, so the result must not depend on how rows are grouped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        by_month_of: str | None = None,
        combine: Combine | None = None,
    ):
        self._spark = spark
        self._files = FileSystem(spark, path)
        self._versions = Versions(spark, path)
        self._date = by_month_of
        self._combine = combine or (lambda rows: rows)

    def exists(self) -> bool:
        return bool(self._versions.latest())

    def notes(self) -> dict[str, Any]:
        """Return the latest metadata that the writer committed with the rows."""
        return self._versions.latest().get("notes", {})

    def read(self) -> DataFrame:
        """Read the current snapshot. Only partitions with multiple folders need combining."""
        manifest = self._versions.current()
        uncompacted_partitions = {
            name for name, folders in manifest["partitions"].items() if len(folders) > 1
        }
        compacted_df = self._read(
            manifest,
            _list_partition_folders(
                manifest, manifest["partitions"].keys() - uncompacted_partitions
            ),
        )
        if not uncompacted_partitions:
            return compacted_df
        return compacted_df.unionByName(
            self._combine(
                self._read(
                    manifest, _list_partition_folders(manifest, uncompacted_partitions)
                )
            )
        )

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read the stored rows for the dates in ``rows``, pruning other month partitions and row groups."""
        manifest = self._versions.current()
        month_by_day = dict(
            rows.select(unix_date(self._date), self._month())
            .dropna()
            .distinct()
            .collect()
        )
        dates_sql = (
            ", ".join(f"date_from_unix_date({day})" for day in month_by_day) or "NULL"
        )
        pruned_df = self._read(
            manifest, _list_partition_folders(manifest, set(month_by_day.values()))
        )
        return self._combine(pruned_df.filter(f"{quoted(self._date)} IN ({dates_sql})"))

    def replace(
        self, rows: DataFrame, notes: dict[str, Any] | None = None
    ) -> StoredTable:
        manifest = self._versions.latest()
        self._write(
            rows,
            manifest,
            _list_partition_folders(manifest, manifest.get("partitions", ())),
            notes=notes,
        )
        return self

    def append(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        notes: dict[str, Any] | None = None,
    ) -> None:
        manifest = self._versions.latest()
        if _has_applied(manifest, batch):
            return
        if folders_to_compact := list(
            chain.from_iterable(
                map(self._to_fuse, manifest.get("partitions", {}).values())
            )
        ):
            self._write(
                self._read(manifest, folders_to_compact).hint("rebalance"),
                manifest,
                folders_to_compact,
            )
            manifest = self._versions.latest()
        self._write(rows, manifest, batch=batch, notes=notes)

    def merge(
        self,
        rows: DataFrame,
        combine: Combine,
        batch: Batch | None = None,
        notes: dict[str, Any] | None = None,
    ) -> None:
        """Upsert ``rows``, rewriting the affected month partitions by applying ``combine`` to existing and new rows.

        ``combine`` must not move a row to another month.
        """
        manifest = self._versions.latest()
        if _has_applied(manifest, batch):
            return
        affected_folders = (
            _list_partition_folders(manifest, self._partitions_of(rows))
            if manifest
            else []
        )
        existing_df = self._read(
            manifest or {"schema": rows.schema.jsonValue()}, affected_folders
        )
        # Put the existing rows first in the union so the merge runs in the table's session. A stream's own session
        # may have adaptive query execution disabled.
        self._write(
            combine(existing_df.unionByName(rows)),
            manifest,
            affected_folders,
            batch,
            notes,
        )

    def _to_fuse(self, folders: list[str]) -> list[str]:
        """Select a full partition's folders to compact: the newer half, plus older ones unless they are much larger."""
        if len(folders) < MAX_FOLDERS:
            return []
        sizes = [
            self._files.size(f"{self._versions.path}/{folder}") for folder in folders
        ]
        start = len(folders) // 2
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        return folders[start:]

    def _month(self) -> Column:
        return coalesce(month_start(self._date).cast("string"), lit("undated"))

    def _partitions_of(self, rows: DataFrame) -> set[str]:
        if self._date is None:
            return {_DEFAULT_PARTITION}
        return {month for (month,) in rows.select(self._month()).distinct().collect()}

    def _read(self, manifest: Manifest, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self._versions.path}/{folder}" for folder in folders]
        return self._spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
            *paths
        )

    def _write(
        self,
        rows: DataFrame,
        manifest: Manifest,
        superseded_folders: Collection[str] = (),
        batch: Batch | None = None,
        notes: dict[str, Any] | None = None,
    ) -> None:
        rows = self._combine(rows)
        removed_folders = set(superseded_folders)
        partition_folders = {
            name: [f for f in folders if f not in removed_folders]
            for name, folders in manifest.get("partitions", {}).items()
        }
        for name, folder in self._write_files(
            rows, self._versions.new_folder(manifest)
        ).items():
            partition_folders.setdefault(name, []).append(folder)
        self._versions.commit(
            manifest,
            schema=rows.schema.jsonValue(),
            partitions={
                name: folders for name, folders in partition_folders.items() if folders
            },
            notes=notes or manifest.get("notes", {}),
            **_update_batch_progress(manifest, batch),
        )

    def _write_files(self, rows: DataFrame, folder: str) -> dict[str, str]:
        """Write a new folder and return the relative path of each partition in it."""
        output_path = f"{self._versions.path}/{folder}"
        if self._date is None:
            rows.write.parquet(output_path)
            return {_DEFAULT_PARTITION: folder}
        # Rebalancing coalesces small month partitions into a few files and splits large ones across many tasks.
        rebalanced_df = rows.withColumn(_PARTITION_COLUMN, self._month()).hint(
            "rebalance", _PARTITION_COLUMN
        )
        rebalanced_df.sortWithinPartitions(
            _PARTITION_COLUMN, self._date
        ).write.partitionBy(_PARTITION_COLUMN).parquet(output_path)
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"{folder}/{name}"
            for name in self._files.subfolders(output_path)
        }


def _list_partition_folders(manifest: Manifest, partitions: Iterable[str]) -> list[str]:
    return [
        folder
        for name in sorted(partitions)
        for folder in manifest["partitions"].get(name, ())
    ]


def _has_applied(manifest: Manifest, batch: Batch | None) -> bool:
    """Check if a batch is at or below its source's ``applied`` high-water mark, or was committed out of order (``ahead``)."""
    return batch is not None and (
        batch.number <= manifest.get("applied", {}).get(batch.source, -1)
        or list(batch) in manifest.get("ahead", ())
    )


def _update_batch_progress(manifest: Manifest, batch: Batch | None) -> Manifest:
    if batch is None:
        return {}
    high_water_marks = dict(manifest.get("applied", {}))
    out_of_order = [*manifest.get("ahead", ()), list(batch)]
    while (
        next_batch := [batch.source, high_water_marks.get(batch.source, -1) + 1]
    ) in out_of_order:
        out_of_order.remove(next_batch)
        high_water_marks[batch.source] = next_batch[1]
    return {"applied": high_water_marks, "ahead": out_of_order}
