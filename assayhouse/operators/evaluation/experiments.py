"""Parse and evaluate experiment files, which list models with their own datasets and metric flags."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse.functions import json_values
from assayhouse.functions.logic import any_of, first_matching_label
from assayhouse.operators.evaluation.lexical import lexical_scores
from assayhouse.operators.evaluation.metrics import mask_disabled
from assayhouse.operators.keyed import skew_safe_join
from assayhouse.operators.lakehouse.references import filter_by_dataset_paths
from assayhouse.schemas import DEFAULT_EXPERIMENT
from assayhouse.scoring import QUALITY_METRICS

_TASK_TYPES = ("finetune", "eval_only")


def parse_experiments(requests: DataFrame) -> DataFrame:
    """Parse each experiment request into typed ``models``, setting ``error`` if it fails validation."""
    passthrough_columns = [
        name for name in requests.columns if name not in ("request_kind", "body")
    ]
    experiment_name = F.coalesce(
        json_values.string_at("document", "$.experiment_name"),
        F.lit(DEFAULT_EXPERIMENT),
    )
    parsed = (
        requests.where(F.col("request_kind") == "experiment")
        .withColumn("document", json_values.parse_object("body"))
        .withColumn(
            "models",
            F.transform(
                json_values.array_at("document", "$.models"), _parse_model_entry
            ),
        )
    )
    error = first_matching_label(
        {
            "not_a_json_object": F.isnull("document"),
            "no_model_list": F.isnull("models"),
            "incomplete_model": F.exists("models", _is_missing_required_fields),
            "unknown_task": F.exists(
                "models", lambda model: ~model["task"].isin(*_TASK_TYPES)
            ),
        }
    )
    return parsed.select(
        *passthrough_columns,
        experiment_name.alias("experiment_name"),
        "models",
        error.alias("error"),
    )


def evaluate_models(experiments: DataFrame, samples: DataFrame) -> DataFrame:
    """Return the mean lexical scores for each model of each valid experiment. NaNs propagate to the mean.

    Each dataset is scored once, regardless of how many models use it.
    """
    models = (
        experiments.where(F.isnull("error"))
        .select(
            "request_id",
            "experiment_name",
            F.posexplode("models").alias("index", "model"),
        )
        .select(
            "request_id",
            (F.col("index") + 1).alias("model_pos"),
            "experiment_name",
            "model.*",
        )
    )
    dataset_scores = (
        lexical_scores(filter_by_dataset_paths(samples, models))
        .groupBy(F.col("file_path").alias("dataset_path"))
        .agg(
            F.count("*").alias("n_samples"),
            *(F.avg(name).alias(name) for name in QUALITY_METRICS),
        )
    )
    return mask_disabled(
        skew_safe_join(models, dataset_scores, ["dataset_path"])
    ).fillna(0, "n_samples")


def _parse_model_entry(entry: Column) -> Column:
    task = json_values.string_at(entry, "$.task")
    flags = (
        json_values.boolean_at(entry, f"$.metric_flags.{name}").alias(name)
        for name in QUALITY_METRICS
    )
    should_register = (task == "finetune") & json_values.boolean_at(
        entry, "$.register_model"
    )
    return F.struct(
        json_values.string_at(entry, "$.name").alias("model_name"),
        json_values.string_at(entry, "$.model_id").alias("model_id"),
        task.alias("task"),
        json_values.string_at(entry, "$.dataset.eval_path").alias("dataset_path"),
        F.struct(*flags).alias("metric_flags"),
        should_register.eqNullSafe(True).alias("to_register"),
    )


def _is_missing_required_fields(model: Column) -> Column:
    return any_of(
        model[name].isNull()
        for name in ("model_name", "model_id", "task", "dataset_path")
    )
