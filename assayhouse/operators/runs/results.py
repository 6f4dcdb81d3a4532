"""The append-only results table, with one row per metric value. Retried runs add rows for the same metric names."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse import scoring
from assayhouse.functions.numbers import finite_or_zero, total
from assayhouse.operators.keyed import skew_safe_join
from assayhouse.operators.runs.state import is_run_event


def last_metric_value(name: str) -> Column:
    """Return an aggregate for a run's latest stored value of a metric, which is the one shown in tables."""
    return F.max_by("metric_value", _result_id_for_metric(name))


def first_metric_value(name: str) -> Column:
    """Return an aggregate for a run's first stored value of a metric, which determines its tags and badge."""
    return F.min_by("metric_value", _result_id_for_metric(name))


def aggregate_per_run(
    results: DataFrame, metric_names: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Filter results to ``metric_names`` and aggregate them by run. The filter is pushed down to the scan."""
    return (
        results.where(F.col("metric_name").isin(*metric_names))
        .groupBy("run_id")
        .agg(*aggregates)
    )


def pivot_metrics(
    results: DataFrame, names: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Pivot the latest value of each metric into a column, replacing NaN and infinities with 0.

    Returns one row per run that has at least one of the metrics in ``names``.
    """
    pivoted = aggregate_per_run(
        results,
        names,
        *(last_metric_value(name).alias(name) for name in names),
        *extra_aggs
    )
    return pivoted.withColumns({name: finite_or_zero(name) for name in names})


def apply_quality_gate(
    results: DataFrame,
    threshold: float = scoring.VALIDATION_THRESHOLD,
    renormalize: bool = False,
) -> DataFrame:
    """Recompute ``ml_score`` for every run with a quality metric, and mark the run as validated or rejected."""
    scored = pivot_metrics(results, scoring.QUALITY_METRICS).select(
        "run_id",
        _count_non_null(scoring.QUALITY_METRICS).alias("n_metrics"),
        scoring.quality_score(renormalize).alias("ml_score"),
    )
    return scored.withColumn("validation", scoring.validation("ml_score", threshold))


def compute_security_scores(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Recompute ``ml_sec_score`` for each run from its stored category scores."""
    category_scores = runs.select("run_id").join(
        pivot_metrics(results, scoring.SECURITY_METRICS), "run_id", "left"
    )
    return category_scores.select(
        "run_id",
        _count_non_null(scoring.SECURITY_METRICS).alias("n_categories"),
        scoring.security_score().alias("ml_sec_score"),
    )


def extract_posted_results(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Build result rows from the metrics that workers posted for existing runs, deduplicated by event ID."""
    posted = events.where(is_run_event("results.posted")).select(
        "run_id",
        F.col("event_id").alias("origin_id"),
        F.col("event_ts").alias("created_at"),
        "metrics",
    )
    matched = skew_safe_join(
        posted.dropDuplicates(["origin_id"]),
        runs.select("run_id"),
        ["run_id"],
        "left_semi",
    )
    return build_result_rows(matched, "posted", F.col("metrics"))


def to_metric_array(names: Sequence[str]) -> Column:
    """Pack the given metric columns into an array of (name, value) structs, dropping null values."""
    entries = (
        F.struct(F.lit(name).alias("metric_name"), F.col(name).alias("metric_value"))
        for name in names
    )
    return F.filter(F.array(*entries), lambda entry: entry["metric_value"].isNotNull())


def build_result_rows(df: DataFrame, origin: str, metrics: Column) -> DataFrame:
    """Explode ``metrics`` into one row per named entry. Null and non-finite values are stored as 0."""
    entries = df.select(
        "run_id",
        "origin_id",
        "created_at",
        F.posexplode(metrics).alias("index", "entry"),
    )
    return entries.where(F.isnotnull("entry.metric_name")).select(
        F.lit(origin).alias("origin"),
        "origin_id",
        (F.col("index") + 1).alias("entry_pos"),
        "run_id",
        "entry.metric_name",
        F.zeroifnull(finite_or_zero("entry.metric_value")).alias("metric_value"),
        "created_at",
    )


def with_origin(results: DataFrame) -> DataFrame:
    """Fill in each result's provenance. Rows not appended by this package's jobs get the origin ``stored``."""
    return results.select(
        F.coalesce("origin", F.lit("stored")).alias("origin"),
        F.coalesce("origin_id", "result_id").alias("origin_id"),
        F.zeroifnull("entry_pos").alias("entry_pos"),
        "run_id",
        "metric_name",
        "metric_value",
        "created_at",
    )


def _result_id_for_metric(name: str) -> Column:
    return F.when(F.col("metric_name") == name, F.col("result_id"))


def _count_non_null(columns: Sequence[str]) -> Column:
    return total(F.isnotnull(name).cast("int") for name in columns)
