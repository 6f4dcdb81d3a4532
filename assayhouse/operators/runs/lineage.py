"""Run and model lineage: versioning, reproducibility checks and ancestry."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayhouse.functions.logic import first_matching_label
from assayhouse.functions.text import empty_if_null
from assayhouse.operators.keyed import skew_safe_join
from assayhouse.operators.ordering import OrderedRows
from assayhouse.operators.runs.state import is_run_event
from assayhouse.session import materialize


def model_versions(
    runs: DataFrame, events: DataFrame, registered_only: bool = False
) -> DataFrame:
    """Assign version numbers, starting at 1, to each model's trained runs by first training completion time.

    With ``registered_only``, only runs that requested registration get a version.
    """
    finetune_runs = runs.where(F.col("task_type") == "finetune")
    if registered_only:
        finetune_runs = finetune_runs.where("register_model")
    completion_times = (
        events.where(is_run_event("run.training_done"))
        .groupBy("run_id")
        .agg(F.min("event_ts").alias("trained_at"))
    )
    trained_runs = finetune_runs.select("run_id", "model_name").join(
        completion_times, "run_id"
    )
    ordered = OrderedRows.of(trained_runs, ["model_name"], ["trained_at", "run_id"])
    version_counts = ordered.rows().groupBy("model_name").count()
    return skew_safe_join(
        ordered.with_position("version").rows(), version_counts, ["model_name"]
    ).select(
        "run_id",
        "model_name",
        "version",
        "trained_at",
        (F.col("version") == F.col("count")).alias("is_latest"),
    )


def check_consecutive_runs(runs: DataFrame) -> DataFrame:
    """Compare each fine-tuning run's training snapshot with that of the previous run for the same model."""
    snapshots = _get_training_snapshots(runs.where(F.col("task_type") == "finetune"))
    ordered = OrderedRows.of(snapshots, ["model_name"], ["run_id"])
    paired = ordered.with_max_before(
        "previous", F.struct("run_id", "snapshot_id")
    ).rows()
    return _with_verdict(
        paired.where(F.isnotnull("previous")).select(
            "run_id",
            F.col("previous.run_id").alias("previous_run_id"),
            "model_name",
            "snapshot_id",
            F.col("previous.snapshot_id").alias("previous_snapshot_id"),
        )
    )


def check_run_pairs(pairs: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare the training snapshots of the given (``run_id``, ``previous_run_id``) pairs."""
    snapshots = _get_training_snapshots(runs)
    previous = snapshots.drop("model_name").toDF(
        "previous_run_id", "previous_snapshot_id"
    )
    return _with_verdict(
        skew_safe_join(
            skew_safe_join(pairs, snapshots, ["run_id"]), previous, ["previous_run_id"]
        )
    )


def get_latest_finetune_runs(runs: DataFrame) -> DataFrame:
    """Return the latest completed fine-tuning run for each model. Its ``model_id`` is the parent model."""
    finetune_runs = runs.where(
        (F.col("status") == "completed") & (F.col("task_type") == "finetune")
    )
    latest_run_ids = (
        finetune_runs.groupBy("model_name")
        .agg(F.max("run_id").alias("run_id"))
        .select("run_id")
    )
    return finetune_runs.join(latest_run_ids, "run_id", "left_semi")


def model_ancestry(runs: DataFrame) -> DataFrame:
    """Resolve each fine-tuned model to its base model (the first non-fine-tuned ancestor), or flag a cycle."""
    is_resolved = F.col("finished")
    return _resolve_ancestors(
        get_latest_finetune_runs(runs).select("model_name", "model_id")
    ).select(
        "model_name",
        F.col("model_id").alias("parent_id"),
        F.when(is_resolved, F.col("ancestor")).alias("base_id"),
        F.when(is_resolved, F.col("depth").cast("int")).alias("depth"),
        (~is_resolved).alias("in_loop"),
    )


def compute_min_inherited_scores(models: DataFrame) -> DataFrame:
    """Return the minimum ``own_score`` over each model and its ancestors, with its source model and dataset path.

    Ties go to the nearest model. ``n_models`` counts the distinct models in the lineage, even if it has a cycle.
    """
    zero_distance = F.lit(0).cast("bigint").alias("distance")
    min_columns = {
        "worst": F.struct("own_score", zero_distance, "model_name", "dataset_path"),
        "least": F.struct("model_name", zero_distance),
    }
    lineages = _resolve_ancestors(models.withColumns(min_columns), list(min_columns))
    resolved = lineages.where("finished")
    cyclic = lineages.where("NOT finished")
    if not cyclic.isEmpty():
        resolved = resolved.unionByName(
            cyclic.drop("depth").join(_count_distinct_ancestors(cyclic), "model_name")
        )
    return resolved.select(
        "model_name",
        "own_score",
        F.col("depth").cast("int").alias("n_models"),
        F.col("worst.own_score").alias("worst_score"),
        F.col("worst.model_name").alias("worst_model"),
        F.col("worst.distance").cast("int").alias("distance"),
        F.col("worst.dataset_path").alias("worst_path"),
    )


def _resolve_ancestors(models: DataFrame, min_columns: Sequence[str] = ()) -> DataFrame:
    """Add each model's furthest ``ancestor``, its ``depth``, and whether a root was reached (``finished``).

    Uses pointer jumping: each iteration replaces a model's ancestor with that ancestor's ancestor, so a chain
    of depth ``d`` takes about ``log2(d)`` iterations, and only unresolved models are rewritten. Once an
    iteration resolves no models, the rest are on a cycle or lead into one. Each of ``min_columns``, a struct
    with a ``distance`` field, is reduced to its minimum over the lineage, including all of any cycle.
    """
    initial_state = {
        "ancestor": F.col("model_id"),
        "depth": F.lit(1).cast("bigint"),
        "finished": F.lit(False),
    }
    unresolved = models.withColumns(initial_state)
    resolved_dfs = []
    while True:
        updated = materialize(
            _pointer_jump(
                unresolved,
                reduce(DataFrame.union, resolved_dfs, unresolved),
                min_columns,
            )
        )
        unresolved = updated.where(~F.col("finished"))
        resolved_dfs.append(updated.where("finished"))
        n_resolved, n_models = updated.agg(F.count_if("finished"), F.count("*")).first()
        cycles_traversed = not min_columns or 2 ** len(resolved_dfs) >= n_models
        if n_resolved == n_models or (n_resolved == 0 and cycles_traversed):
            return reduce(DataFrame.union, resolved_dfs, unresolved)


def _pointer_jump(
    unresolved: DataFrame, all_models: DataFrame, min_columns: Sequence[str]
) -> DataFrame:
    hop = F.struct("ancestor", "depth", "finished", *min_columns)
    updates = {
        "ancestor": F.coalesce("hop.ancestor", "ancestor"),
        "depth": F.col("depth") + F.zeroifnull("hop.depth"),
        "finished": F.coalesce("hop.finished", F.lit(True)),
    }
    for name in min_columns:
        ancestor_min = F.col("hop")[name]
        updates[name] = F.least(
            name,
            ancestor_min.withField(
                "distance", ancestor_min["distance"] + F.col("depth")
            ),
        )
    hops = all_models.select("model_name", hop).toDF("ancestor", "hop")
    return (
        skew_safe_join(unresolved, hops, ["ancestor"]).withColumns(updates).drop("hop")
    )


def _count_distinct_ancestors(cyclic: DataFrame) -> DataFrame:
    """Compute ``depth`` for cyclic lineages: the number of models leading into the cycle plus the cycle length.

    After enough iterations, the models still referenced as an ancestor are exactly those on a cycle, and all
    members of a cycle share the same minimum model name (``least``).
    """
    ancestors = cyclic.select(F.col("ancestor").alias("model_name")).distinct()
    members = cyclic.join(ancestors, "model_name", "left_semi").select(
        "model_name", F.col("least.model_name").alias("loop")
    )
    cycle_sizes = skew_safe_join(
        members, members.groupBy("loop").count(), ["loop"]
    ).select("model_name", "count")
    paths_to_cycle = _resolve_ancestors(
        cyclic.join(ancestors, "model_name", "left_anti").select(
            "model_name", "model_id"
        )
    )
    off_cycle = skew_safe_join(
        paths_to_cycle,
        cycle_sizes.withColumnRenamed("model_name", "ancestor"),
        ["ancestor"],
    )
    return cycle_sizes.union(off_cycle.selectExpr("model_name", "depth + count")).toDF(
        "model_name", "depth"
    )


def _get_training_snapshots(runs: DataFrame) -> DataFrame:
    return runs.select("run_id", "model_name", "train_lakehouse_ref.snapshot_id")


def _with_verdict(pairs: DataFrame) -> DataFrame:
    current = empty_if_null("snapshot_id")
    previous = empty_if_null("previous_snapshot_id")
    verdict = first_matching_label(
        {"missing": (current == "") | (previous == ""), "mismatch": current != previous}
    )
    return pairs.withColumn("verdict", verdict.otherwise("passed"))
