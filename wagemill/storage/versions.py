"""Versioned folders with a write-then-publish commit protocol.

Spark's overwrite mode deletes the old files before it writes the new ones, so a job that fails
mid-write loses both. Here every write goes to a new numbered subfolder and is published with an
empty marker file once it is complete. Readers only see published versions, and nothing is ever deleted.
Concurrent writes to the same folder are not supported.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from wagemill.storage import files

REPLACE = "replace"
INCREMENT = "increment"
COMPACTION = "compaction"


class Version(NamedTuple):
    """A published write. Its folder name is these four fields joined by dots."""

    number: str
    kind: str
    label: str
    attempt: str

    @property
    def name(self) -> str:
        return ".".join(self)


@dataclass(frozen=True)
class VersionedFolder:
    """A folder that stores each write as a numbered version."""

    spark: SparkSession
    path: str

    def published(self) -> list[Version]:
        """Return all published versions, oldest first."""
        return [
            Version(*name.split("."))
            for name in files.names(self.spark, f"{self.path}/_published")
        ]

    def since_last(self, *kinds: str) -> list[Version]:
        """Return the latest version matching `kinds` and all later versions, or every version if none matches."""
        versions = self.published()
        start = max(
            (i for i, version in enumerate(versions) if version.kind in kinds),
            default=0,
        )
        return versions[start:]

    def current(self) -> list[Version]:
        """Return the versions that make up the current snapshot."""
        return self.since_last(REPLACE, COMPACTION)

    def superseded(self) -> list[str]:
        """Return superseded and unpublished subfolders. A retention job may delete them while no job is running."""
        retained_names = {"_published", *(version.name for version in self.current())}
        return [
            f"{self.path}/{name}"
            for name in files.names(self.spark, self.path)
            if name not in retained_names
        ]

    @contextmanager
    def publishing(self, kind: str, label: str = "run") -> Iterator[str]:
        """Yield the output path for a new version, and publish it unless the block raises."""
        if not re.fullmatch(r"[A-Za-z0-9_-]+", label):
            raise ValueError(
                f"A label may hold only letters, digits, _ and -: {label!r}"
            )
        next_number = (
            max((int(version.number) for version in self.published()), default=0) + 1
        )
        version = Version(f"{next_number:010d}", kind, label, uuid.uuid4().hex[:8])
        yield f"{self.path}/{version.name}"
        files.touch(self.spark, f"{self.path}/_published/{version.name}")
