"""Small-file I/O through the Hadoop FileSystem API, so any location Spark can read is supported."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = str(location).rstrip("/")

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._location}/{name}")

    @cached_property
    def _path(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._location)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create this directory and delete it on application exit. It must not already exist."""
        if self.exists():
            raise FileExistsError(self._location)
        self.make_folder()
        self._files.deleteOnExit(self._path)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Write a new file atomically. An existing file is never overwritten."""
        temp_file = SharedPath(
            self._spark, f"{self._location}.{uuid.uuid4().hex}.pending"
        )
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_file._path, self._path):
            raise FileExistsError(self._location)


def files_fingerprint(spark: SparkSession, paths: Iterable[str]) -> str:
    """Hash file metadata to detect added, removed or rewritten files without reading contents."""
    files = spark.read.format("binaryFile").load(list(paths), recursiveFileLookup=True)
    digest = "bit_xor(xxhash64(path, length, modificationTime))"
    return files.selectExpr(f"concat_ws(':', count(*), {digest})").first()[0]
