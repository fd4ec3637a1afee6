"""File utilities for any Hadoop-compatible file system that Spark can access."""

import uuid
from collections.abc import Callable, Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it resolves to the same location in every session."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def total_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def input_file_sizes(df: DataFrame, at_most: int) -> list[int]:
    """Return the size in bytes of each input file of `df`, or an empty list if there are more than `at_most`."""
    paths = df._jdf.inputFiles()
    resolved_paths = (
        [_get_filesystem_and_path(df.sparkSession, unquote(path)) for path in paths]
        if len(paths) <= at_most
        else []
    )
    return [
        fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in resolved_paths
    ]


def names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find_files(
    spark: SparkSession, folder: str, wanted: Callable[[str, int], bool]
) -> Iterator[tuple[str, int, int]]:
    """Recursively yield the path, length and modification time (ms) of files that satisfy `wanted(path, length)`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    for status in fs.listStatus(hadoop_path):
        path = status.getPath().toString()
        if status.isDirectory():
            yield from find_files(spark, path, wanted)
        elif wanted(path, length := status.getLen()):
            yield path, length, status.getModificationTime()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, which is a single operation even on object stores. The file must not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path, False).close()


class TemporaryFolder:
    """A randomly named folder that is deleted when the application exits, or earlier by calling `remove`."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._system, self._location = _get_filesystem_and_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def hand_over(self, name: str, destination: str) -> bool:
        """Move a subfolder to a new path on the same file system. Return False if the subfolder does not exist."""
        (_, source_path), (_, target_path) = _get_filesystem_and_path(
            self._spark, f"{self.path}/{name}"
        ), _get_filesystem_and_path(self._spark, destination)
        if not self._system.exists(source_path):
            return False
        if not (
            self._system.mkdirs(target_path.getParent())
            and self._system.rename(source_path, target_path)
        ):
            raise OSError(f"Could not move {self.path}/{name} to {destination}.")
        return True

    def remove(self) -> None:
        """Recursively delete the temporary folder."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
