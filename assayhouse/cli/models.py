"""Commands that process the training, evaluation and audit queues."""

from argparse import Namespace
from functools import partial

from pyspark.sql import SparkSession

from assayhouse.cli.options import (
    EVAL_FILES_OPTION,
    MODEL_STORE_OPTION,
    NO_SNAPSHOTS_OPTION,
    NOW_OPTION,
    OUTPUT_OPTION,
    THRESHOLD_OPTION,
    WAREHOUSE_OPTION,
    CommandRegistry,
    model_loader,
    open_warehouse,
    option,
    required_option,
    show_counts,
    flag_option,
)
from assayhouse.declarations import load_import_rules
from assayhouse.jobs import audit as audits
from assayhouse.jobs import evaluation, lifecycle, training
from assayhouse.operators.audit.artifacts import scan_zipped_checkpoints
from assayhouse.operators.evaluation.generation import extractive_model
from assayhouse.operators.evaluation.lexical import lexical_scores
from assayhouse.operators.evaluation.model_judge import (
    PromptedJudge,
    UnigramJudge,
    judge_samples,
)
from assayhouse.operators.inference import Model, make_python_model
from assayhouse.operators.training.tokens import SubwordTokenizer
from assayhouse.sources.landed_files import (
    read_experiments,
    read_samples,
    read_tool_reports,
)
from assayhouse.sources.model_store import read_model_store

command = CommandRegistry()

_LOADER_KWARGS = {"type": model_loader, "metavar": "MODULE:FUNCTION"}
_INFERENCE_OPTIONS = (
    option(
        "--model",
        "loads the model that answers (default: the extractive one)",
        **_LOADER_KWARGS,
    ),
    option(
        "--judge",
        "loads a text model that judges (default: the lexical judge)",
        **_LOADER_KWARGS,
    ),
    option(
        "--embedder",
        "loads the embedding model that goes with --judge",
        **_LOADER_KWARGS,
    ),
    option("--saved-judge", "a folder written by fit-judge, to judge with instead"),
)
_RULES_OPTION = option(
    "--rules", "a JSON file of unsafe imports (default: the packaged one)"
)


@command(
    WAREHOUSE_OPTION,
    NO_SNAPSHOTS_OPTION,
    option(
        "--tokenizers",
        "pretrained tokenizers by base model",
        nargs="+",
        default=[],
        metavar="MODEL_ID=FILE",
    ),
    option(
        "--one-tokenizer",
        "a tokenizer.json for all runs, or 'words' for one shared word vocabulary",
    ),
    NOW_OPTION,
)
def prepare_training(spark: SparkSession, args: Namespace) -> None:
    """Write token sequences for each pending fine-tuning run using its base model's tokenizer."""
    warehouse = open_warehouse(spark, args)
    load_tokenizer = partial(SubwordTokenizer.from_file, spark)
    if args.one_tokenizer:
        shared_tokenizer = (
            None
            if args.one_tokenizer == "words"
            else load_tokenizer(args.one_tokenizer)
        )
        training.process_training_queue(warehouse, args.now, shared_tokenizer)
    else:
        tokenizer_paths = dict(pair.split("=", 1) for pair in args.tokenizers)
        tokenizers = {
            model_id: load_tokenizer(path) for model_id, path in tokenizer_paths.items()
        }
        training.process_training_queue_by_model(warehouse, args.now, tokenizers)
    show_counts(
        warehouse.read("training_inputs"), "tokenizer_name", "next_status", "error"
    )


@command(WAREHOUSE_OPTION, EVAL_FILES_OPTION, OUTPUT_OPTION)
def fit_judge(spark: SparkSession, args: Namespace) -> None:
    """Fit the unigram judge on evaluation samples, calibrate it on any recorded verdicts, and save it."""
    warehouse = open_warehouse(spark, args)
    samples_df = warehouse.require("eval_samples")
    UnigramJudge.fit(samples_df).calibrated(
        samples_df, warehouse.read("judge_outputs")
    ).save(args.output)


@command(
    WAREHOUSE_OPTION,
    MODEL_STORE_OPTION,
    *_INFERENCE_OPTIONS,
    NO_SNAPSHOTS_OPTION,
    THRESHOLD_OPTION,
    NOW_OPTION,
)
def generate_and_judge(spark: SparkSession, args: Namespace) -> None:
    """Generate and score answers for all runs awaiting evaluation, then validate and finalize the runs."""
    warehouse = open_warehouse(spark, args)
    processed_df, _ = evaluation.generate_and_judge(
        warehouse, args.now, *_load_model_and_scorer(spark, args), args.threshold
    )
    show_counts(processed_df, "next_status", "inference_mode", "validation", "error")


@command(
    WAREHOUSE_OPTION,
    MODEL_STORE_OPTION,
    NO_SNAPSHOTS_OPTION,
    THRESHOLD_OPTION,
    NOW_OPTION,
)
def evaluate(spark: SparkSession, args: Namespace) -> None:
    """Validate and finalize all runs awaiting evaluation using a hosted judge's recorded responses."""
    processed_df = evaluation.process_evaluation_queue(
        open_warehouse(spark, args), args.now, args.threshold
    )
    show_counts(processed_df, "next_status", "validation", "error")


@command(
    WAREHOUSE_OPTION,
    MODEL_STORE_OPTION,
    option(
        "--reports",
        "a folder of outside tools' reports, as <run id>/<tool>[-<check>].jsonl",
    ),
    option(
        "--model",
        "loads the model to probe for leaks (default: no probing)",
        **_LOADER_KWARGS,
    ),
    flag_option("--no-scan", "score from stored reports alone"),
    _RULES_OPTION,
    NO_SNAPSHOTS_OPTION,
    NOW_OPTION,
)
def audit(spark: SparkSession, args: Namespace) -> None:
    """Run all pending security audits: scan, probe, score, report and finalize."""
    warehouse = open_warehouse(spark, args)
    if args.reports:
        audits.append_tool_reports(warehouse, read_tool_reports(spark, args.reports))
    if not args.no_scan:
        model = args.model and make_python_model(args.model)
        audits.scan_audit_queue(
            warehouse, args.now, load_import_rules(args.rules), model
        )
    processed_df, _ = audits.process_audit_queue(warehouse, args.now)
    show_counts(processed_df, "next_status", "error")


@command(
    required_option("--model-store", "a folder with one sub-folder per model"),
    _RULES_OPTION,
)
def scan_checkpoints(spark: SparkSession, args: Namespace) -> None:
    """Show zipped checkpoints in a model store that contain unsafe imports or are unreadable."""
    scan_results_df = scan_zipped_checkpoints(
        read_model_store(spark, args.model_store), load_import_rules(args.rules)
    )
    scan_results_df.where("severity <> 'clean'").drop("modified_at").show(
        100, truncate=False
    )


@command(
    WAREHOUSE_OPTION,
    MODEL_STORE_OPTION,
    option(
        "--trainer",
        "loads the function that trains a run (default: no training)",
        **_LOADER_KWARGS,
    ),
    *_INFERENCE_OPTIONS,
    _RULES_OPTION,
    NO_SNAPSHOTS_OPTION,
    NOW_OPTION,
)
def serve(spark: SparkSession, args: Namespace) -> None:
    """Process the training, evaluation and audit queues in one pass."""
    warehouse = open_warehouse(spark, args)
    trainer = (
        make_python_model(args.trainer, batch_size=1)
        if args.trainer
        else lifecycle.no_training
    )
    audits.scan_audit_queue(
        warehouse, args.now, load_import_rules(args.rules), model=None
    )
    changes_df = lifecycle.process_all_queues(
        warehouse, args.now, trainer, *_load_model_and_scorer(spark, args)
    )
    show_counts(changes_df, "status", "announced")


@command(
    required_option(
        "--experiments",
        "experiment files in YAML or JSON, or a *.parquet table of requests",
    ),
    required_option(
        "--eval-files",
        "the JSON Lines evaluation files that they name, or a *.parquet table of samples",
    ),
    OUTPUT_OPTION,
)
def run_experiments(spark: SparkSession, args: Namespace) -> None:
    """Evaluate each model in the experiment files on its configured dataset."""
    requests_df = read_experiments(spark, args.experiments)
    samples_df = read_samples(spark, args.eval_files)
    evaluation.run_experiments(requests_df, samples_df, args.output).show(
        truncate=False
    )


def _load_model_and_scorer(
    spark: SparkSession, args: Namespace
) -> tuple[Model, evaluation.Scorer]:
    if bool(args.judge) != bool(args.embedder):
        raise ValueError("--judge and --embedder go together")
    model = make_python_model(args.model) if args.model else extractive_model
    if args.judge:
        judge = PromptedJudge(
            make_python_model(args.judge),
            make_python_model(args.embedder, "array<float>"),
        )
    elif args.saved_judge:
        judge = UnigramJudge.load(spark, args.saved_judge)
    else:
        return model, lexical_scores
    return model, partial(judge_samples, judge=judge)
