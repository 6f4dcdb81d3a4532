"""Reader for a file-based model store with one directory per model.

Spark's ``binaryFile`` source skips empty and hidden files and is limited to 2 GiB per file, which makes it
unsuitable for audits. Instead, tasks list the directories directly, and file content is streamed only by the
checks that need it.
"""

import io
import os
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from assayhouse.session import configure_session
from assayhouse.sources import files


def read_model_store(spark: SparkSession, root: str) -> DataFrame:
    """List the model store as a ``model_files`` table with ``file_uri`` in place of ``file_bytes``."""
    root = str(root) if "://" in str(root) else os.path.abspath(root)
    filesystem, base_dir = _resolve_uri(root)
    entries = filesystem.get_file_info(fs.FileSelector(base_dir))
    model_names = pa.array(
        [entry.base_name for entry in entries if not entry.is_file], pa.string()
    )

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _list_model_files(root, name)
                for name in batch["model_name"].to_pylist()
            )

    models = configure_session(spark).createDataFrame(
        pa.table({"model_name": model_names})
    )
    parallelism = spark.sparkContext.defaultParallelism
    schema = (
        "model_name string, rel_path string, modified_at timestamp, file_uri string"
    )
    return (
        models.repartition(parallelism)
        .mapInArrow(list_files, schema)
        .repartition(4 * parallelism, "file_uri")
    )


def open_content(bytes_or_uri: bytes | str) -> BinaryIO:
    """Open a binary stream from a file's ``file_bytes`` or ``file_uri``."""
    if not isinstance(bytes_or_uri, str):
        return io.BytesIO(bytes_or_uri)
    filesystem, path = _resolve_uri(bytes_or_uri)
    return io.BufferedReader(filesystem.open_input_file(path), buffer_size=1 << 20)


def _list_model_files(root: str, model_name: str) -> pa.RecordBatch:
    filesystem, model_dir = _resolve_uri(files.join(root, model_name))
    file_infos = [
        entry
        for entry in filesystem.get_file_info(
            fs.FileSelector(model_dir, recursive=True)
        )
        if entry.is_file
    ]
    rel_paths = [entry.path[len(model_dir) + 1 :] for entry in file_infos]
    return pa.record_batch(
        {
            "model_name": pa.array([model_name] * len(file_infos), pa.string()),
            "rel_path": pa.array(rel_paths, pa.string()),
            "modified_at": pa.array(
                [entry.mtime for entry in file_infos], pa.timestamp("us", "UTC")
            ),
            "file_uri": pa.array(
                [files.join(root, model_name, path) for path in rel_paths], pa.string()
            ),
        }
    )


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to a file system and path.

    Only the scheme and host are parsed as a URI, because file names may not be URL-encoded.
    """
    scheme, separator, remainder = uri.partition("://")
    if not separator:
        return fs.LocalFileSystem(), uri
    host, _, path = remainder.partition("/")
    filesystem, root_path = fs.FileSystem.from_uri(f"{scheme}://{host}/")
    return filesystem, files.join(root_path, path)
