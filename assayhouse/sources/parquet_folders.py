"""Plain Parquet storage with one directory per write. A write is committed once it has a ``_SUCCESS`` marker."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from assayhouse.sources import files

_SUCCESS_MARKER = "_SUCCESS"


def write_to_new_folder(df: DataFrame, parent_dir: str) -> DataFrame:
    """Write ``df`` to a new directory under ``parent_dir`` and read it back."""
    output_dir = files.join(parent_dir, f"write-{uuid.uuid4().hex}")
    # Enable the success marker explicitly, since some clusters disable it.
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(
        output_dir
    )
    return df.sparkSession.read.schema(df.schema).parquet(files.escaped(output_dir))


def finished(spark: SparkSession, parent_dir: str) -> list[str]:
    """List the directories of committed writes under ``parent_dir``, glob-escaped for Spark's readers."""
    markers = files.matches(
        spark, files.join(files.escaped(str(parent_dir)), "write-*", _SUCCESS_MARKER)
    )
    return sorted(
        files.escaped(path.removesuffix(f"/{_SUCCESS_MARKER}")) for path in markers
    )
