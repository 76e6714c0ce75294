"""File operations missing from the DataFrame API, implemented with the Hadoop FileSystem API."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist.

    Uses a single, non-recursive listing.
    """
    file_system, path = _resolve_hadoop_path(spark, directory)
    if not file_system.exists(path):
        return []
    stat_to_paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
    # Concatenate the paths in the JVM, because a Py4J call per entry costs more than listing it.
    wrap_array = getattr(spark._jvm, "scala.Predef").genericWrapArray
    listing = wrap_array(stat_to_paths(file_system.listStatus(path))).mkString("\n")
    return sorted(line.rpartition("/")[2] for line in listing.splitlines())


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Create a small UTF-8 file, failing if it already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


class TemporaryFolder:
    """A uniquely named temporary directory under ``parent_dir``, deleted on application exit."""

    def __init__(self, spark: SparkSession, parent_dir: str) -> None:
        self.location = f"{parent_dir}/adtally-step-{uuid.uuid4().hex}"
        self._file_system, self._path = _resolve_hadoop_path(spark, self.location)
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def release(self) -> None:
        """Delete the directory immediately."""
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)
