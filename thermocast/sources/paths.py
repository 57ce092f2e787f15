"""Path utilities for Hadoop-compatible file systems."""

import os
import re
from collections.abc import Iterator

from pyspark.sql import SparkSession


def join_path(folder: str | os.PathLike, *parts: str) -> str:
    """Append path components to a folder path or URI."""
    return "/".join([os.fspath(folder).rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``.

    These are needed because PySpark has no file listing API and its readers ignore ``_SUCCESS`` files.
    """
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield paths matching a glob pattern in descending order, fetching each lazily from the JVM."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    for status in reversed(file_system.globStatus(hadoop_path) or []):
        yield status.getPath().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``, without glob expansion."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()
