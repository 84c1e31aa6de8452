"""Manage the folders that store each version of a table's data."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

SUFFIX = "versions"

# Version folders created by this process. Nothing outside them is ever deleted.
_made_here: set[str] = set()


@dataclass(frozen=True)
class VersionedFolders:
    """Version folders named `<label>-<random id>` under `root`. Names are relative to `root`."""

    spark: SparkSession
    root: str

    def new_folder(self, label: str = "data") -> str:
        """Register and return the full path for a new version."""
        folder = f"{self.root}/{label}-{uuid.uuid4().hex}"
        _made_here.add(folder)
        return folder

    @staticmethod
    def name_of(location: str) -> str | None:
        """Return a table or partition location relative to its versions root, or None if outside."""
        _, found, name = location.rpartition(f".{SUFFIX}/")
        return name if found else None

    def superseded(self, in_use: set[str | None], depth: int = 1) -> list[str]:
        """Return the full paths of folders `depth` levels below `root` that are not in `in_use`."""
        names = [""]
        for _ in range(depth):
            names = [
                f"{name}/{child}" for name in names for child in self._folders_in(name)
            ]
        return sorted(self.root + name for name in names if name[1:] not in in_use)

    def discard_own(self, folders: list[str]) -> list[str]:
        """Delete any of `folders` created by this process and return the rest."""
        retained = []
        for folder in folders:
            if folder in _made_here or folder.rpartition("/")[0] in _made_here:
                fs, path = self._resolved(folder)
                fs.delete(path, True)
            else:
                retained.append(folder)
        return retained

    def _folders_in(self, name: str) -> list[str]:
        fs, path = self._resolved(self.root + name)
        statuses = fs.listStatus(path) if fs.exists(path) else []
        return [
            status.getPath().getName() for status in statuses if status.isDirectory()
        ]

    def _resolved(self, folder: str) -> tuple[Any, Any]:
        """Return the Hadoop `FileSystem` and `Path` via the JVM, as PySpark does not wrap them."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
