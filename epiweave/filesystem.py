"""Minimal file system operations for any storage backend that Spark supports."""

from __future__ import annotations

import os
from contextlib import closing
from pathlib import Path

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``root``. Exposes no delete operation."""

    def __init__(self, spark: SparkSession, root: str):
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(root).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def size(self, directory: str) -> int:
        """Return the total size of a directory in bytes, including subdirectories."""
        return self._files.getContentSummary(self._path(directory)).getLength()

    def last_name(self, directory: str, pattern: str) -> str | None:
        """Return the lexicographically last name in ``directory`` that matches a glob pattern, or None."""
        matches = self._files.globStatus(
            self._path(f"{escape_glob(directory)}/{pattern}")
        )
        return matches[-1].getPath().getName() if matches else None

    def subfolders(self, directory: str) -> list[str]:
        entries = self._files.listStatus(self._path(directory))
        return [entry.getPath().getName() for entry in entries if entry.isDirectory()]

    def read_text(self, path: str) -> str:
        with closing(self._files.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_atomically(self, path: str, text: str, *, draft: str) -> None:
        """Write to the temporary path ``draft``, then rename it so that ``path`` is never partially written."""
        with closing(self._files.create(self._path(draft), False)) as stream:
            stream.write(text.encode())
        self.rename(draft, path)

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file or directory, failing if the destination already exists."""
        self._files.mkdirs(self._path(new_path).getParent())
        if self.exists(new_path) or not self._files.rename(
            self._path(path), self._path(new_path)
        ):
            raise FileExistsError(f"{new_path} was written by another run")

    def has_links(self) -> bool:
        """Return whether symlinks are supported, i.e. this is a local disk or mounted share on POSIX."""
        return os.name == "posix" and self._files.getUri().getScheme() == "file"

    def link_target(self, path: str) -> str | None:
        """Return the base name of the symlink's target, or None if ``path`` is not a symlink."""
        is_link = self.has_links() and self._mounted(path).is_symlink()
        return self._mounted(path).readlink().name if is_link else None

    def point_atomically(self, path: str, target: str, *, draft: str) -> None:
        """Create a symlink at ``path`` to ``target``, atomically replacing any existing symlink."""
        link = self._mounted(path)
        temp_link = self._mounted(draft)
        if link.exists() and not link.is_symlink():
            raise FileExistsError(f"{path} is in the way, and is not a link")
        link.parent.mkdir(parents=True, exist_ok=True)
        temp_link.symlink_to(
            os.path.relpath(self._mounted(target).resolve(), link.parent.resolve())
        )
        temp_link.replace(link)

    def _mounted(self, path: str) -> Path:
        return Path(self._files.makeQualified(self._path(path)).toUri().getPath())


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return "".join(f"\\{char}" if char in "*?[]{}\\" else char for char in path)
