"""Utilities for folders and small marker files on any file system that Spark is configured to access.

Restartable jobs rely on atomic renames, as provided by HDFS, POSIX file systems and object stores
with a hierarchical namespace.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A fully qualified file or folder path. Use ``str()`` to pass it to Spark readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    def _at(self, path: Any) -> Location:
        location = object.__new__(Location)
        vars(location).update(vars(self), _path=path)
        return location

    def __truediv__(self, name: str) -> Location:
        return self._at(self._new_path(self._path, name))

    def __str__(self) -> str:
        return self._path.toString()

    @property
    def name(self) -> str:
        """The final path component."""
        return self._path.getName()

    @property
    def parent(self) -> Location:
        """The parent folder."""
        return self._at(self._path.getParent())

    @property
    def bare_path(self) -> str:
        """The path without scheme and host."""
        return self._path.toUri().getPath()

    def overlaps(self, other: Location) -> bool:
        """Return whether the paths are equal or one contains the other."""
        self_prefix, other_prefix = (
            f"{location}".rstrip("/") + "/" for location in (self, other)
        )
        return self_prefix.startswith(other_prefix) or other_prefix.startswith(
            self_prefix
        )

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._fs.exists(self._path)

    def child_names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        paths = self.spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._fs.listStatus(self._path)
        )
        return sorted(
            path.rpartition("/")[2]
            for path in _java_array_to_strings(self.spark, paths)
        )

    def make_folder(self) -> Location:
        """Create this folder and its parents if they do not exist."""
        self._fs.mkdirs(self._path)
        return self

    def move_to(self, target: Location) -> None:
        """Rename to ``target``, which must not exist yet."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def write_json(self, value: Any) -> None:
        """Atomically create a small JSON file using :meth:`write_bytes`."""
        self.write_bytes(json.dumps(value).encode())

    def write_bytes(self, content: bytes) -> None:
        """Atomically create a small file. Fails if it already exists."""
        temp_file = self.parent / f".{uuid.uuid4().hex}"
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def read_json(self) -> Any:
        """Read and parse a small JSON file."""
        return json.loads(self.read_bytes())

    def read_bytes(self) -> bytes:
        """Read a small file into memory."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()


class TempFolder:
    """A uniquely named temporary folder under ``parent``. These are the only paths that this library deletes."""

    def __init__(self, parent: Location):
        self.location = (parent / f"work-{uuid.uuid4().hex}").make_folder()

    def remove(self) -> None:
        """Delete the folder recursively."""
        self.location._fs.delete(self.location._path, True)

    def __enter__(self) -> Location:
        return self.location

    def __exit__(self, *exc_info: object) -> None:
        self.remove()


@dataclass(frozen=True)
class CommitLog:
    """A folder of JSON entries numbered consecutively from 1. Work is committed only once its entry exists."""

    folder: Location

    def latest(self) -> int:
        """Return the latest commit number, or 0 if there is none. Uses binary search to avoid listing the folder."""
        upper_bound = 1
        while (self.folder / str(upper_bound)).exists():
            upper_bound *= 2
        return (
            bisect(
                range(upper_bound),
                False,
                upper_bound // 2 + 1,
                key=lambda n: not (self.folder / str(n)).exists(),
            )
            - 1
        )

    def entry(self, number: int) -> dict[str, Any]:
        """Read the entry for commit ``number``."""
        return (self.folder / str(number)).read_json()

    def commit(self, number: int, **entry: Any) -> None:
        """Write an entry. Fails if another writer has already committed ``number``."""
        (self.folder / str(number)).write_json(entry)


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Raise ``ValueError`` if any paths overlap, since overwriting one would destroy the other."""
    locations = [Location(spark, path) for path in paths]
    for index, location in enumerate(locations):
        for other in locations[:index]:
            if location.overlaps(other):
                raise ValueError(f"{other} and {location} must not overlap")


def input_files(df: DataFrame) -> list[str]:
    """Return the same result as ``df.inputFiles()``, but faster for large file listings."""
    return _java_array_to_strings(df.sparkSession, df._jdf.inputFiles())


def input_file_table(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of ``df`` without copying the listing into Python."""
    spark = df.sparkSession
    uris = spark._jvm.org.apache.commons.collections4.IteratorUtils.toList(
        _java_array_iterator(spark, df._jdf.inputFiles())
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).toDF("uri")


def _java_array_to_strings(spark: SparkSession, java_array: Any) -> list[str]:
    """Convert a Java array to strings in bulk, since iterating would cost two JVM calls per element."""
    joined = spark._jvm.org.apache.commons.lang3.StringUtils.join(
        _java_array_iterator(spark, java_array), "\0"
    )
    return joined.split("\0") if joined else []


def _java_array_iterator(spark: SparkSession, java_array: Any) -> Any:
    return spark._jvm.org.apache.commons.collections4.iterators.ArrayIterator(
        java_array
    )
