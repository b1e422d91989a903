"""Directory operations on the file system Spark uses for a path (HDFS, object store, local)."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI. The catalog would resolve a relative path against its warehouse directory."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def total_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of the files at or under a path or glob pattern."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path) or []
    return sum(
        file_system.getContentSummary(match.getPath()).getLength() for match in matches
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file; fails if it exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.create(hadoop_path, False).close()


def remove_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a uniquely named directory that the caller created during this run."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    file_system.delete(hadoop_path, True)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory in ``parent`` that is deleted when Spark exits."""
    folder = posixpath.join(parent, f"basketloom-{uuid.uuid4().hex}")
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return qualify_path(spark, folder)


def publish_atomically(
    spark: SparkSession, folder: str, write: Callable[[str], None]
) -> None:
    """Call ``write`` with a hidden staging directory, then rename that directory to ``folder``.

    Readers never see partial output, and the call is safe to retry after a crash: a directory
    that is already published is left unchanged. ``write`` still runs in that case, because a
    stateful stream must compute a replayed micro-batch to rebuild its state.
    """
    file_system, target = _get_fs_and_path(spark, folder)
    staging_path = posixpath.join(
        posixpath.dirname(folder), f"_draft-{uuid.uuid4().hex}"
    )
    write(staging_path)
    if not file_system.exists(target) and not file_system.rename(
        _get_fs_and_path(spark, staging_path)[1], target
    ):
        raise OSError(f"could not rename {staging_path} to {folder}")
