"""Shared helpers for streaming jobs: triggers, checkpoints, and data-skipping filters for stored tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from assayhouse.sources import files

# (stream id, micro-batch number)
BatchId = tuple[str, int]
_RANGE_BITS, _MAX_RANGES = 12, 64


def create_stream_writer(
    stream_df: DataFrame, checkpoint_dir: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Create a writer that triggers every ``trigger_interval`` or, without one, stops once it has caught up."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return stream_df.writeStream.option("checkpointLocation", checkpoint_dir).trigger(
        **trigger
    )


def for_each_change(
    stream_df: DataFrame,
    checkpoint_dir: str,
    trigger_interval: str | None,
    handler: Callable[[DataFrame], object],
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to ``handler``, which must be idempotent."""
    writer = create_stream_writer(
        stream_df, checkpoint_dir, trigger_interval
    ).outputMode("update")
    return writer.foreachBatch(lambda batch_df, _: handler(batch_df)).start()


def for_each_batch(
    stream_df: DataFrame,
    checkpoint_dir: str,
    trigger_interval: str | None,
    handler: Callable[[DataFrame, BatchId], object],
) -> StreamingQuery:
    """Pass each micro-batch to ``handler`` with a batch id that lets a stored table detect replays."""

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        # A new checkpoint has a new stream id, so its batch numbers cannot collide with an earlier one's.
        stream_id = files.read_json(
            batch_df.sparkSession, files.join(checkpoint_dir, "metadata")
        )["id"]
        handler(batch_df, (stream_id, batch_number))

    return (
        create_stream_writer(stream_df, checkpoint_dir, trigger_interval)
        .foreachBatch(process_batch)
        .start()
    )


def build_id_range_filter(
    batch_df: DataFrame, id_cols: Sequence[str] = ("run_id",)
) -> Column:
    """Build a range predicate that matches a superset of a micro-batch's ids, for Parquet predicate pushdown.

    It uses several narrow ranges, so a late row adds one small range instead of widening the whole scan. A
    batch that needs more than ``_MAX_RANGES`` ranges would touch most files anyway, so it gets no filter.
    """
    bounds = (
        F.format_string(f"{name} BETWEEN %d AND %d", F.min(name), F.max(name))
        for name in id_cols
    )
    id_buckets = batch_df.dropna(subset=id_cols).groupBy(
        *(F.shiftright(name, _RANGE_BITS) for name in id_cols)
    )
    ranges = [
        row.range
        for row in id_buckets.agg(F.concat_ws(" AND ", *bounds).alias("range")).take(
            _MAX_RANGES + 1
        )
    ]
    return (
        F.lit(True)
        if len(ranges) > _MAX_RANGES
        else F.expr(" OR ".join(["false", *ranges]))
    )
