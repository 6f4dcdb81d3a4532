"""Streaming readers for tables and landing directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from assayhouse.schemas import INPUT_SCHEMAS
from assayhouse.session import configure_session
from assayhouse.sources import files

# Cap the micro-batch size so that a large backlog is processed and committed incrementally.
MAX_BATCH_BYTES = 64 * 1024**3


def create_stream_reader(
    spark: SparkSession, max_files: int | None = None
) -> DataStreamReader:
    """Create a file stream reader limited to ``max_files`` per micro-batch, or to 64 GiB by default."""
    rate_limit = (
        {"maxFilesPerTrigger": max_files}
        if max_files
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    return configure_session(spark).readStream.options(**rate_limit)


def read_stream(
    spark: SparkSession, table_name: str, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving at ``path``, using the declared schema of ``table_name``."""
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        parent_dir, _, file_name = files.qualify_path(spark, path).rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    return (
        create_stream_reader(spark, max_files)
        .schema(INPUT_SCHEMAS[table_name])
        .parquet(str(path))
    )
