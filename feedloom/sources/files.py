"""File utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    # Join the paths in the JVM to avoid one Py4J call per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        paths
    ).mkString("\0")
    return sorted(path.rpartition("/")[2] for path in joined_paths.split("\0") if path)


def read_lines(spark: SparkSession, path: str) -> list[str]:
    """Read all lines of a small text file."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.open(hadoop_path)) as input_stream:
        return bytes(input_stream.readAllBytes()).decode().splitlines()


def write_lines(spark: SparkSession, path: str, lines: Iterable[str]) -> None:
    """Write a small text file, creating parent directories as needed. The file must not already exist."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.create(hadoop_path, False)) as output_stream:
        output_stream.write("\n".join(lines).encode())


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories if the file does not exist."""
    fs, hadoop_path = _locate(spark, path)
    fs.createNewFile(hadoop_path)


class ManagedFolder:
    """A new, uniquely named directory. These are the only paths this library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self.path = f"{parent.rstrip('/')}/feedloom-{uuid.uuid4().hex}"

    def remove(self) -> None:
        fs, hadoop_path = _locate(self._spark, self.path)
        fs.delete(hadoop_path, True)
