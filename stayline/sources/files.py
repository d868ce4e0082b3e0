"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from __future__ import annotations

import json
import uuid
from contextlib import closing
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_own_folders: set[str] = set()


def join(folder: str, *segments: str) -> str:
    """Append path segments to the path or URI ``folder``."""
    return "/".join([str(folder).rstrip("/"), *segments])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path, or None if ``path`` is on a remote file system."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, so that the path resolves the same way on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries in ``folder``, without recursing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def create_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file, returning empty bytes if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return b""
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(bytearray(content))


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a small JSON file, returning None if it is missing or malformed (e.g. truncated)."""
    try:
        return json.loads(read_bytes(spark, path))
    except json.JSONDecodeError:
        return None


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON file."""
    write_bytes(spark, path, json.dumps(value).encode())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within one file system. ``target`` must not already exist."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def create_owned_directory(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory in ``parent`` that this process can later ``discard``."""
    path = join(parent, f"stayline-{uuid.uuid4().hex}")
    create_directory(spark, path)
    _own_folders.add(path)
    return path


def create_temp_directory(spark: SparkSession, parent: str) -> str:
    """Create a directory with ``create_owned_directory`` and mark it for deletion on exit."""
    path = create_owned_directory(spark, parent)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


def discard(spark: SparkSession, path: str) -> None:
    """Delete a directory only if this process created it with ``create_owned_directory``."""
    if path in _own_folders:
        _own_folders.remove(path)
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
