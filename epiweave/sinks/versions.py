"""Versioned manifests that track which data folders make up an output.

Spark's overwrite mode deletes the old files before the new ones exist. Here every write goes to a
new folder and becomes visible when its manifest, ``_versions/<number>.json``, is committed. Readers
see either the old version or the new one, never a mix, and no manifest references a failed write.

Each output supports a single writer at a time. This module never deletes data, because a reader may still be
using an older version; :meth:`Versions.obsolete_folders` lists the folders a cleanup task can remove.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain
from typing import Any

from pyspark.sql import SparkSession

from epiweave.filesystem import FileSystem

# A manifest holds a "version" and either a single "folder" or a "partitions" map of partition to folders.
Manifest = dict[str, Any]

_VERSION_DIGITS = 6
_DATA_FOLDER_PATTERN = re.compile(r"v(\d+)-[0-9a-f]+")


class Versions:
    """Reads and commits manifests for the output at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._files = FileSystem(spark, path)

    def latest(self) -> Manifest:
        """Return the latest manifest, or an empty one if nothing has been committed."""
        manifest_dir = f"{self.path}/_versions"
        digits = _VERSION_DIGITS
        latest_name = None
        # Lexicographic order only matches numeric order for file names of the same length.
        while name := self._files.last_name(manifest_dir, "[0-9]" * digits + ".json"):
            latest_name, digits = name, digits + 1
        return (
            json.loads(self._files.read_text(f"{manifest_dir}/{latest_name}"))
            if latest_name
            else {}
        )

    def current(self) -> Manifest:
        """Return the latest manifest, or raise ``FileNotFoundError`` if there is none."""
        manifest = self.latest()
        if not manifest:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        return manifest

    def current_folder(self) -> str:
        """Return the full path of the single data folder referenced by the latest manifest."""
        return f"{self.path}/{self.current()['folder']}"

    @contextmanager
    def next_folder(self, **metadata: Any) -> Iterator[str]:
        """Yield a new folder path to write to, and commit it as the current version on success."""
        previous_manifest = self.latest()
        folder = self.new_folder(previous_manifest)
        yield f"{self.path}/{folder}"
        self.commit(previous_manifest, folder=folder, **metadata)

    def new_folder(self, after: Manifest) -> str:
        """Return a unique folder name, relative to ``path``, for the version that follows ``after``."""
        return f"v{after.get('version', 0) + 1:06d}-{uuid.uuid4().hex[:12]}"

    def commit(self, after: Manifest, **changes: Any) -> None:
        """Commit the next version. Fails if another run has committed since ``after`` was read."""
        version = after.get("version", 0) + 1
        manifest_json = json.dumps({**after, **changes, "version": version}, indent=1)
        self._files.create_atomically(
            self._manifest_path(version), manifest_json, draft=self.new_draft()
        )

    def new_draft(self) -> str:
        """Return a unique staging path, to be renamed once the write completes."""
        return f"{self.path}/_draft-{uuid.uuid4().hex}"

    def obsolete_folders(self) -> list[str]:
        """List superseded and orphaned data folders, excluding those of in-progress writes."""
        manifest = self.current()
        in_use = {
            manifest.get("folder"),
            *chain.from_iterable(manifest.get("partitions", {}).values()),
        }
        obsolete = []
        for folder in self._files.subfolders(self.path):
            version_match = _DATA_FOLDER_PATTERN.fullmatch(folder)
            if (
                version_match
                and int(version_match[1]) <= manifest["version"]
                and folder not in in_use
            ):
                partition_dirs = {
                    f"{folder}/{name}"
                    for name in self._files.subfolders(f"{self.path}/{folder}")
                }
                obsolete += (
                    partition_dirs - in_use if partition_dirs & in_use else [folder]
                )
        return sorted(f"{self.path}/{folder}" for folder in obsolete)

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_versions/{version:0{_VERSION_DIGITS}d}.json"


class FixedPathOutput:
    """A versioned output published at a fixed ``location``, for readers that do not support manifests.

    Each version is written and committed in its own folder. On a local disk or a mounted share, the location is a
    symlink that is swapped atomically, so it points to a complete version even if a run is interrupted. Storage
    without symlinks needs two renames instead, and the location does not exist between them. In both cases, the
    next caller completes an interrupted publish.
    """

    def __init__(self, spark: SparkSession, path: str, location: str | None = None):
        self._versions = Versions(spark, path)
        self._files = FileSystem(spark, path)
        self.location = location or f"{self._versions.path}/current"

    def latest(self) -> Manifest:
        """Complete any pending publish and return the latest manifest, or an empty one if there is none."""
        manifest = self._versions.latest()
        if manifest and self._files.exists(
            version_path := f"{self._versions.path}/{manifest['folder']}"
        ):
            self._put_in_place(version_path, manifest.get("replaces"))
        return manifest

    def _put_in_place(self, folder: str, previous_folder: str | None) -> None:
        link_target = self._files.link_target(self.location)
        if previous_folder and not link_target and self._files.exists(self.location):
            self._files.rename(
                self.location, f"{self._versions.path}/{previous_folder}"
            )
        if not self._files.has_links():
            self._files.rename(folder, self.location)
        elif link_target in (None, previous_folder):
            self._files.point_atomically(
                self.location, folder, draft=self._versions.new_draft()
            )
        elif not _DATA_FOLDER_PATTERN.fullmatch(link_target):
            raise FileExistsError(f"{self.location} is a link to something else")

    @contextmanager
    def next_folder(self, **metadata: Any) -> Iterator[str]:
        """Yield a new folder path to write to, and publish it at ``location`` on success."""
        with self._versions.next_folder(
            replaces=self.latest().get("folder"), **metadata
        ) as folder:
            yield folder
        self.latest()
