"""Hadoop FileSystem helpers for local, HDFS and object store paths."""

from __future__ import annotations

import posixpath
import uuid
from os import PathLike, fspath

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Writer options that force the _SUCCESS marker ``is_complete`` needs, regardless of session config.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}


def join(base_path: str | PathLike, *parts: str) -> str:
    """Join path components onto a directory or URI."""
    return posixpath.join(fspath(base_path), *parts)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory contains a ``_SUCCESS`` marker."""
    return exists(spark, join(directory, "_SUCCESS"))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def is_subpath(spark: SparkSession, path: str, parent_dir: str) -> bool:
    """Return whether ``path`` is under ``parent_dir``, comparing fully qualified paths."""
    return _qualify_path(spark, path).startswith(
        join(_qualify_path(spark, parent_dir), "")
    )


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """List a directory's entry names non-recursively, or return an empty list if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def is_local_path(spark: SparkSession, path: str) -> bool:
    """Return whether the path is on the local filesystem, which other nodes may not share."""
    return _qualify_path(spark, path).startswith("file:")


def size_of(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def create_temp_dir(spark: SparkSession, parent_dir: str) -> str:
    """Create an empty temporary directory that Hadoop deletes on application exit."""
    path = join(parent_dir, f"scratch-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def delete_managed_dir(
    spark: SparkSession, directory: str, at_exit: bool = False
) -> None:
    """Delete a directory the library created in this run, immediately or on application exit."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if at_exit:
        fs.deleteOnExit(hadoop_path)
    else:
        fs.delete(hadoop_path, True)


def _qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
