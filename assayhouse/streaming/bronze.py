"""Continuous ingestion into Bronze."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from assayhouse.operators.lakehouse.landing import bronze_rows
from assayhouse.sources import landed_files, streams
from assayhouse.sources.warehouse import Warehouse
from assayhouse.streaming.runtime import BatchId, for_each_batch


def start_bronze_ingest(
    source_path: str,
    warehouse: Warehouse,
    source_id: str | None = None,
    every: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Append each line that lands at ``source_path`` to Bronze exactly once.

    The source is a directory of JSON Lines files or a ``*.parquet`` table of lines. The batch id is committed
    atomically with the rows, so a batch that is replayed after a restart is skipped.
    """
    bronze = warehouse.table("bronze_qa")
    checkpoint_dir = warehouse.path("checkpoints", "bronze_qa")
    is_parquet = landed_files.is_parquet(source_path)
    if is_parquet:
        stream_df = streams.read_stream(
            bronze.spark, "dataset_lines", source_path, max_files
        )
    else:
        stream_df = landed_files.scan_text(
            streams.create_stream_reader(bronze.spark, max_files), source_path
        )

    def append_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        lines = batch_df if is_parquet else landed_files.to_numbered_lines(batch_df)
        bronze.append(
            bronze_rows(landed_files.with_lineage(lines, source_id, None)), batch_id
        )

    return for_each_batch(stream_df, checkpoint_dir, every, append_batch)
