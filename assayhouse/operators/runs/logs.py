"""Run logs. Log size is unbounded, so logs are kept as one row per message and only the tail is concatenated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayhouse.operators.keyed import skew_safe_join
from assayhouse.operators.ordering import OrderedRows
from assayhouse.operators.runs.state import is_run_event
from assayhouse.schemas import EVENT_ORDER
from assayhouse.session import materialize

TAIL_LENGTHS = (2000, 3000)
_LOG_ORDER = ("run_id", *EVENT_ORDER)


def build_ordered_logs(events: DataFrame) -> DataFrame:
    """Return deduplicated log messages as newline-terminated ``text``, sorted by run, timestamp and event ID.

    Range partitioning colocates duplicate events, so deduplication does not need a second shuffle.
    """
    messages = events.where(
        is_run_event("log.appended") & F.isnotnull("message")
    ).select(*_LOG_ORDER, F.concat("message", F.lit("\n")).alias("text"))
    return (
        messages.repartitionByRange(*_LOG_ORDER)
        .distinct()
        .sortWithinPartitions(*_LOG_ORDER)
    )


def extract_log_tails(
    logs: DataFrame, lengths: Sequence[int] = TAIL_LENGTHS
) -> DataFrame:
    """Return each run's total log size and its last ``n`` characters for each ``n`` in ``lengths``.

    The start of the tail is computed from sort keys and message lengths alone, so only the messages in the
    tail are collected.
    """
    max_length = max(lengths)
    sort_key = F.struct(*EVENT_ORDER)
    sizes = logs.select(*_LOG_ORDER, F.length("text").alias("size"))
    sizes_desc = OrderedRows.of(
        sizes, ["run_id"], [F.desc(name) for name in EVENT_ORDER]
    )
    summaries = (
        sizes_desc.with_sum_before("chars_after", "size")
        .rows()
        .groupBy("run_id")
        .agg(
            F.count("*").alias("n_messages"),
            F.sum("size").alias("n_chars"),
            F.min(F.when(F.col("chars_after") < max_length, sort_key)).alias(
                "tail_start"
            ),
        )
    )
    # Every message contains at least a newline, so at most ``max_length`` messages are collected per run.
    is_in_tail = sort_key >= F.col("tail_start")
    tail_messages = skew_safe_join(
        logs, materialize(summaries), ["run_id"], "inner"
    ).where(is_in_tail)
    sorted_messages = F.sort_array(
        F.collect_list(
            F.struct(*EVENT_ORDER, F.right("text", F.lit(max_length)).alias("text"))
        )
    )
    tails = (
        F.right(F.array_join(sorted_messages["text"], ""), F.lit(n)).alias(f"tail_{n}")
        for n in lengths
    )
    return tail_messages.groupBy("run_id", "n_messages", "n_chars").agg(*tails)
