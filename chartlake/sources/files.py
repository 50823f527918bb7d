"""Small metadata files on any file system Spark is configured for. Published files are never deleted."""

from __future__ import annotations

import json
import os
import uuid
from bisect import bisect_left
from collections.abc import Callable
from contextlib import suppress
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession

Document = dict[str, Any]


def utc_now() -> str:
    """Return the current UTC time in the ISO 8601 format used by metadata files."""
    return datetime.now(UTC).isoformat()


class Folder:
    """A directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def holds(self, name: str) -> bool:
        return self._files.exists(self._to_path(self._path, name))

    def absolute(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._to_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path, target_path = (
            self._to_path(self._path, entry)
            for entry in (f".draft-{uuid.uuid4().hex}", name)
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.getUri().getScheme() == "file":
            # A local rename would overwrite a concurrent writer's file, whereas a hard link fails if the target exists.
            try:
                os.link(
                    *(
                        self._files.makeQualified(path).toUri().getPath()
                        for path in (temp_path, target_path)
                    )
                )
            finally:
                self._files.delete(temp_path, False)
        elif self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"{target_path.toString()} was written by someone else"
            )


class Journal:
    """A versioned JSON document. Each save writes a new numbered file, and the highest version is current."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._number = 0

    def latest(self) -> Document | None:
        return self._newest()[1]

    def save(self, document: Document) -> None:
        self.update(lambda _: document)

    def update(self, update_fn: Callable[[Document | None], Document]) -> Document:
        """Apply ``update_fn`` to the latest document and save the result. It is called again on a write conflict."""
        while True:
            version, latest = self._newest()
            document = update_fn(latest)
            with suppress(FileExistsError):
                self._folder.publish_text(
                    _entry_filename(version + 1),
                    json.dumps(document, indent=1, default=str),
                )
                return document

    def _newest(self) -> tuple[int, Document | None]:
        """Return the latest version number and its document.

        Versions are contiguous, so an exponential search finds the highest without listing the directory.
        """
        version, step = self._number, 1
        while self._folder.holds(_entry_filename(version + step)):
            version, step = version + step, 2 * step
        version += bisect_left(
            range(version + 1, version + step),
            True,
            key=lambda n: not self._folder.holds(_entry_filename(n)),
        )
        self._number = version
        return version, (
            json.loads(self._folder.read_text(_entry_filename(version)))
            if version
            else None
        )


def _entry_filename(version: int) -> str:
    return f"{version:010d}.json"
