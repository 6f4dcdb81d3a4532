"""Process all pending runs through every lifecycle stage in a single pass."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayhouse.jobs.audit import process_audit_queue
from assayhouse.jobs.bookkeeping import attempt, record_outcomes
from assayhouse.jobs.evaluation import Scorer, generate_and_judge
from assayhouse.jobs.training import process_training_queue
from assayhouse.operators.evaluation.generation import extractive_model
from assayhouse.operators.evaluation.lexical import lexical_scores
from assayhouse.operators.inference import Model
from assayhouse.schemas import EVENT_ORDER
from assayhouse.session import materialize
from assayhouse.sources.warehouse import Warehouse

_RUN_FIELDS = ("run_id", "model_name", "model_id", "training_params")
_INPUT_FIELDS = ("sequence_folder", "tokenizer_name", "dataset_path", "max_len")


def no_training(request: Column) -> Column:
    """No-op trainer that succeeds immediately, for dry runs and externally trained models."""
    return request["model_name"]


def train_prepared_runs(
    warehouse: Warehouse, trainer: Model, now: datetime
) -> DataFrame:
    """Train runs with prepared sequences, queue them for evaluation, and return the status transitions.

    Each trainer request contains the run's identifiers, its ``training_params`` and its ``sequence_folder``,
    plus the ``tokenizer_name``, ``dataset_path`` and ``max_len`` that identify its rows in that folder. A
    null response fails the run.
    """
    runs = (
        warehouse.read("model_runs")
        .where("status = 'training'")
        .select(*_RUN_FIELDS, attempt())
    )
    prepared = runs.join(
        warehouse.read("training_inputs").where(F.isnull("error")),
        ["run_id", "attempt"],
    )
    # Each row is tiny but slow to train, so repartition for parallelism regardless of the row count.
    repartitioned = prepared.repartition(
        warehouse.spark.sparkContext.defaultParallelism, "run_id"
    )
    responses = materialize(
        repartitioned.select(
            "run_id", trainer(F.struct(*_RUN_FIELDS, *_INPUT_FIELDS)).alias("reply")
        )
    )
    has_failed = F.isnull("reply")
    outcome_columns = {
        "next_status": F.when(has_failed, "failed").otherwise("evaluating"),
        "error": F.when(has_failed, "trainer_failed"),
    }
    return record_outcomes(
        warehouse, responses.withColumns(outcome_columns), "training", now
    )


def process_all_queues(
    warehouse: Warehouse,
    now: datetime,
    trainer: Model = no_training,
    model: Model = extractive_model,
    scorer: Scorer = lexical_scores,
) -> DataFrame:
    """Prepare, train, evaluate and audit all pending runs; return their status transitions, numbered per run.

    Each stage reads its runs from the run table and commits their status, so a restart resumes from the last
    committed stage.
    """
    stage_transitions = [
        process_training_queue(warehouse, now),
        train_prepared_runs(warehouse, trainer, now),
        generate_and_judge(warehouse, now, model, scorer)[1],
        process_audit_queue(warehouse, now)[1],
    ]
    step_no = (
        F.row_number()
        .over(Window.partitionBy("run_id").orderBy(*EVENT_ORDER))
        .alias("step_no")
    )
    transitions = reduce(DataFrame.unionByName, stage_transitions)
    return transitions.select(
        "run_id", step_no, "status", "announced", "message", "event_id", "event_ts"
    )
