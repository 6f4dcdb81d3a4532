"""Shared helpers for parsing raw audit tool reports. Report bodies are reduced to numbers before any shuffle."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse.functions import json_values
from assayhouse.functions.text import empty_if_null
from assayhouse.operators.keyed import get_latest_records


class AuditTool(NamedTuple):
    """An audit tool's name, its report scoring function, and the checks it is invoked for separately."""

    name: str
    score: Callable[[], Column]
    checks: tuple[str, ...] = ()

    def column(self, check: str | None = None) -> str:
        """Return the name of the score column ``with_latest_scores`` adds for this tool or one of its checks."""
        return f"last_{self.name}_{check or 'call'}"


def with_latest_scores(
    runs_df: DataFrame, reports_df: DataFrame, tools: Sequence[AuditTool]
) -> DataFrame:
    """Add the score of each run's latest report per tool and check, or null if there is no report.

    All tools are scored in a single pass over the reports.
    """
    score = F.coalesce(
        *(F.when(F.col("tool") == tool.name, tool.score()) for tool in tools)
    )
    scored_df = filter_reports_by_tool(
        reports_df, *(tool.name for tool in tools)
    ).withColumn("score", score)
    latest_scores = (
        _latest_score(tool, check) for tool in tools for check in tool.checks or [None]
    )
    return runs_df.join(
        scored_df.groupBy("run_id").agg(*latest_scores), "run_id", "left"
    )


def filter_reports_by_tool(reports_df: DataFrame, *tool_names: str) -> DataFrame:
    """Return the reports produced by the given tools."""
    return reports_df.where(F.col("tool").isin(*tool_names))


def is_successful_report() -> Column:
    """Return whether the tool ran to completion."""
    return F.col("outcome") == "ok"


def parse_body_objects() -> Column:
    """Parse a report body as JSON Lines, keeping only the lines that are a single JSON object."""
    return json_values.parse_objects(
        F.array_remove(F.split(empty_if_null("body"), "\n"), "")
    )


def get_latest_reports(
    summaries_df: DataFrame, keys: Sequence[str] = ("run_id",)
) -> DataFrame:
    """Return the latest report per key. A retry supersedes the earlier report, even if the retry failed."""
    return get_latest_records(summaries_df, keys, ["report_id"])


def _latest_score(tool: AuditTool, check: str | None) -> Column:
    is_matching_report = F.col("tool") == tool.name
    if check:
        is_matching_report &= F.col("check_name") == check
    return F.max_by("score", F.when(is_matching_report, F.col("report_id"))).alias(
        tool.column(check)
    )
