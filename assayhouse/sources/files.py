"""Utilities for small metadata files on any Hadoop file system: local disk, HDFS or an object store."""

import json
import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Append components to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def plain(spark: SparkSession, path: str) -> str:
    """Return the absolute path as stored in tables, omitting the scheme for local paths."""
    return qualify_path(spark, path).removeprefix("file:")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a file rather than a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def escaped(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    return [status.getPath().toString() for status in _glob(spark, pattern)]


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def create_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(content)
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def rename_text_parts(spark: SparkSession, folder: str, suffix: str) -> None:
    """Replace the ``.txt`` extension of part files from Spark's text sink with that of their actual format."""
    for path in matches(spark, join(escaped(folder), "part-*.txt")):
        fs, part_path = _get_filesystem_and_path(spark, path)
        if not fs.rename(
            part_path,
            _get_filesystem_and_path(spark, path.removesuffix(".txt") + suffix)[1],
        ):
            raise OSError(f"cannot rename {path}")


def move_folder(spark: SparkSession, folder: str, path: str) -> None:
    """Move a newly written directory to its final path on the same file system. The target must not exist."""
    fs, target_path = _get_filesystem_and_path(spark, path)
    if fs.exists(target_path):
        raise FileExistsError(path)
    if not (
        fs.mkdirs(target_path.getParent())
        and fs.rename(_get_filesystem_and_path(spark, folder)[1], target_path)
    ):
        raise OSError(f"cannot move {folder} to {path}")


def read_json(spark: SparkSession, path: str):
    """Read and parse a small JSON file."""
    return json.loads(read_bytes(spark, path))


def create_json(spark: SparkSession, path: str, value: object) -> None:
    """Write ``value`` to a new JSON file using ``create_file_atomically``."""
    create_file_atomically(
        spark, path, json.dumps(value, indent=1, ensure_ascii=False).encode()
    )


def create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named subdirectory of ``parent`` that is deleted when the application exits."""
    folder = join(parent, f"assayhouse-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {folder}")
    fs.deleteOnExit(hadoop_path)
    return folder


def _glob(spark: SparkSession, pattern: str):
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
