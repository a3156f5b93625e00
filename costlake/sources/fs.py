"""Small file-system queries through Hadoop's FileSystem API, so paths work on any Spark storage."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the directories directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its success marker exists)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def mark_committed(spark: SparkSession, path: str) -> None:
    """Leave the success marker of a finished write in the folder ``path``."""
    fs, p = _fs_and_path(spark, path.rstrip("/") + "/_SUCCESS")
    fs.create(p).close()


def files_below(spark: SparkSession, path: str) -> Iterator[tuple[str, int]]:
    """Name relative to ``path`` and modification time in milliseconds of every file below it."""
    fs, p = _fs_and_path(spark, path)
    root = fs.makeQualified(p).toString().rstrip("/") + "/"
    folders = [p]
    while folders:  # a recursive listing would look up the permissions of every local file in a process of its own
        found = fs.listStatusIterator(folders.pop())
        while found.hasNext():
            status = found.next()
            if status.isDirectory():
                folders.append(status.getPath())
            else:
                yield status.getPath().toString()[len(root):], status.getModificationTime()
