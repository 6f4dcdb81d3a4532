"""Listings of all runs and results for platform operators."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse.functions.logic import first_matching_label, translate
from assayhouse.functions.numbers import ROUNDING_EPSILON
from assayhouse.functions.text import empty_if_null, title_case
from assayhouse.operators.ordering import OrderedRows, top_n_per_key, with_position
from assayhouse.operators.runs.queues import is_stale, newest_first
from assayhouse.scoring import SECURITY_CATEGORIES

# Progress fraction reported for each run status.
PROGRESS_BY_STATUS = {
    "pending": 0.0,
    "training": 0.33,
    "security_scanning": 0.5,
    "evaluating": 0.66,
    "completed": 1.0,
    "failed": 1.0,
}
MAX_SUMMARY_RESULTS = 5


def list_runs(
    runs: DataFrame,
    results: DataFrame,
    status: str | None = None,
    run_id: int | None = None,
) -> DataFrame:
    """List runs with their nested results, numbered newest first both overall and within each status."""
    selected_runs = runs.select(
        "run_id", "experiment_name", "model_name", "task_type", "status", "created_at"
    )
    for column, filter_value in {"status": status, "run_id": run_id}.items():
        if filter_value is not None:
            selected_runs = selected_runs.where(F.col(column) == filter_value)
    ordered = OrderedRows.of(selected_runs, [], newest_first())
    numbered = (
        ordered.with_position("list_pos")
        .with_position("status_pos", within=["status"])
        .rows()
    )
    entries = F.collect_list(
        F.struct("result_id", F.struct("metric_name", "metric_value").alias("result"))
    )
    nested_results = results.groupBy("run_id").agg(
        F.sort_array(entries)["result"].alias("results")
    )
    return numbered.join(nested_results, "run_id", "left").select(
        *selected_runs.columns,
        F.coalesce("results", F.array()).alias("results"),
        "list_pos",
        "status_pos"
    )


def status_report(runs: DataFrame, results: DataFrame, now: datetime) -> DataFrame:
    """Report each run's progress, warning flags and a summary of its first results, numbered by descending id."""
    flagged = runs.select(
        "run_id",
        "model_name",
        "task_type",
        "status",
        is_stale(now).alias("is_stale"),
        (empty_if_null("error_message") != "").alias("has_error"),
        translate("status", PROGRESS_BY_STATUS).alias("progress"),
    )
    numbered = with_position(flagged, [], [F.desc("run_id")], "report_pos")
    return numbered.join(_summarize_results(results), "run_id", "left").select(
        "run_id",
        "report_pos",
        "model_name",
        "task_type",
        "status",
        empty_if_null("summary").alias("summary"),
        "is_stale",
        "has_error",
        "progress",
    )


def metric_label(name: Column) -> Column:
    """Return the display label for a metric name.

    Security categories use their defined label, other ``sec_`` names are title-cased without the prefix, and
    all remaining names are unchanged.
    """
    labels = {
        metric: category.label for metric, category in SECURITY_CATEGORIES.items()
    }
    title_cased = title_case(F.translate(F.replace(name, F.lit("sec_")), "_", " "))
    return F.coalesce(
        translate(name, labels), F.when(name.startswith("sec_"), title_cased), name
    )


def _summarize_results(results: DataFrame) -> DataFrame:
    value = F.col("metric_value")
    non_finite_label = first_matching_label(
        {"nan": F.isnan(value), "inf": value == math.inf, "-inf": value == -math.inf}
    )
    entry = F.concat(
        "metric_name",
        F.lit("="),
        non_finite_label.otherwise(F.format_string("%.3f", value + ROUNDING_EPSILON)),
    )
    first_results = (
        top_n_per_key(results, ["run_id"], ["result_id"], MAX_SUMMARY_RESULTS, "place")
        .groupBy("run_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", entry.alias("text"))))[
                "text"
            ].alias("entries")
        )
    )
    n_omitted = F.col("count") - MAX_SUMMARY_RESULTS
    overflow_suffix = F.when(
        n_omitted > 0, F.format_string(" (+%d)", n_omitted)
    ).otherwise("")
    with_counts = first_results.join(results.groupBy("run_id").count(), "run_id")
    return with_counts.select(
        "run_id",
        F.concat(F.array_join("entries", " | "), overflow_suffix).alias("summary"),
    )
