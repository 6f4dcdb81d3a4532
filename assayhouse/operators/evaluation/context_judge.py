"""A lightweight context relevance classifier, trained on a hosted judge's verdicts.

The model is a logistic regression on a few overlap features, fitted by Newton's method. One aggregation per
iteration updates all fold models and the final model, so cross-fitting needs no more passes than a single fit.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse.functions.numbers import total
from assayhouse.functions.text import terms
from assayhouse.operators.evaluation.lexical import MIN_COVERAGE, coverage

FEATURES = (
    "intercept",
    "truth_coverage",
    "backs_truth",
    "answer_coverage",
    "question_coverage",
    "earliness",
)
_L2_PENALTY = 1.0
_MAX_ITERATIONS = 25
_TOLERANCE = 1e-2
_HISTOGRAM_DECIMALS = 4


def extract_context_features(samples: DataFrame) -> DataFrame:
    """Return one row per sample and context, with its ``features`` and a hash of the sample's texts."""
    tokenized = samples.select(
        "sample_id",
        "contexts",
        F.array_size("contexts").alias("n_contexts"),
        F.xxhash64("question", "answer", "contexts", "ground_truth").alias("text_hash"),
        *(
            terms(column).alias(column)
            for column in ("question", "answer", "ground_truth")
        ),
    )

    def build_features(context: Column, index: Column) -> Column:
        truth_coverage = coverage("ground_truth", context)
        return F.array(
            F.lit(1.0),
            truth_coverage,
            (truth_coverage >= MIN_COVERAGE).cast("double"),
            coverage("answer", context),
            coverage("question", context),
            1 / (index + 1),
        )

    exploded = F.posexplode(
        F.transform(F.transform("contexts", terms), build_features)
    ).alias("index", "features")
    contexts = tokenized.select("sample_id", "n_contexts", "text_hash", exploded)
    return contexts.withColumn("context_pos", F.col("index") + 1).drop("index")


def label_contexts(
    replies: DataFrame, samples: DataFrame, n_folds: int, seed: int
) -> DataFrame:
    """Assign each context a ``label`` by majority vote of the judge's verdicts, and a ``fold``. Ties are dropped.

    Only verdict lists with one entry per context are counted. Duplicate samples are assigned to the same fold.
    """
    join_keys = ["sample_id", "n_contexts", "context_pos"]
    votes = replies.select(
        "sample_id",
        F.array_size("context_verdicts").alias("n_contexts"),
        F.posexplode("context_verdicts").alias("index", "vote"),
    )
    vote_counts = (
        votes.withColumn("context_pos", F.col("index") + 1)
        .groupBy(join_keys)
        .agg(
            F.count("vote").alias("n_votes"),
            (2 * F.count_if("vote") - F.count("vote")).alias("margin"),
        )
        .where(F.col("margin") != 0)
    )
    return vote_counts.join(extract_context_features(samples), join_keys).select(
        "sample_id",
        "context_pos",
        "n_votes",
        (F.col("margin") > 0).alias("label"),
        "features",
        F.pmod(F.xxhash64("text_hash", F.lit(seed)), n_folds).cast("int").alias("fold"),
    )


@dataclass(frozen=True)
class ContextJudge:
    """Context relevance classifier. ``weights`` are fitted on all folds; ``fold_weights[k]`` exclude fold ``k``."""

    weights: list[float]
    fold_weights: list[list[float]]

    @classmethod
    def fit(cls, labelled: DataFrame, n_folds: int) -> "ContextJudge":
        """Fit on the output of ``label_contexts``, which is scanned once per iteration."""
        n_features = len(FEATURES)
        hessian_indices = list(combinations_with_replacement(range(n_features), 2))
        aggregates = [
            F.expr(f"sum((p - double(label)) * features[{i}])")
            for i in range(n_features)
        ]
        aggregates += [
            F.expr(f"sum(p * (1 - p) * features[{i}] * features[{j}])")
            for i, j in hessian_indices
        ]
        model_indices = F.array_remove(
            F.sequence(F.lit(0), F.lit(n_folds)), F.col("fold")
        )
        examples = labelled.select(
            "label", "features", F.explode(model_indices).alias("model")
        )

        # Track convergence per model, so that held-out labels cannot influence even its iteration count.
        weights = np.zeros((n_folds + 1, n_features))
        active = np.ones(n_folds + 1, bool)
        for _ in range(_MAX_ITERATIONS):
            predictions = examples.withColumn(
                "p", _predict_probability(weights, F.col("model"))
            )
            steps = np.zeros_like(weights)
            for model_index, *sums in (
                predictions.groupBy("model").agg(*aggregates).collect()
            ):
                steps[model_index] = _newton_step(
                    weights[model_index], sums[:n_features], sums[n_features:]
                )
            weights[active] -= steps[active]
            active &= np.abs(steps).max(axis=1) >= _TOLERANCE
            if not active.any():
                break
        # Round because the last digits depend on the floating-point summation order across tasks.
        *fold_weights, final_weights = weights.round(6).tolist()
        return cls(final_weights, fold_weights)

    def score(self, samples: DataFrame) -> DataFrame:
        """Predict the relevance of every context in new samples."""
        scored = _with_prediction(
            extract_context_features(samples),
            _predict_probability(np.array([self.weights]), F.lit(0)),
        )
        return scored.select("sample_id", "context_pos", "p_relevant", "predicted")

    def held_out(self, labelled: DataFrame) -> DataFrame:
        """Return out-of-fold predictions: score each context with the model trained without its fold."""
        probability = _predict_probability(np.array(self.fold_weights), F.col("fold"))
        return _with_prediction(labelled, probability).drop("features", "fold")


def evaluate_predictions(predictions: DataFrame) -> dict[str, float | None]:
    """Compute the row count, accuracy and ROC AUC from a histogram of at most 10,001 bins."""
    histogram = predictions.groupBy(
        F.round("p_relevant", _HISTOGRAM_DECIMALS).alias("bin")
    ).agg(
        F.count_if("label").alias("positive"),
        F.count_if(~F.col("label")).alias("negative"),
        F.count_if(F.col("label") == F.col("predicted")).alias("correct"),
    )
    bins = histogram.toArrow().sort_by("bin")
    positive, negative, correct = (
        bins[name].to_numpy().astype(float) for name in bins.column_names[1:]
    )
    n_rows = positive.sum() + negative.sum()
    n_pairs = positive.sum() * negative.sum()
    return {
        "n_contexts": int(n_rows),
        "accuracy": correct.sum() / n_rows if n_rows else None,
        "roc_auc": (
            positive @ (negative.cumsum() - negative / 2) / n_pairs if n_pairs else None
        ),
    }


def _predict_probability(weights: np.ndarray, model_index: Column) -> Column:
    model_weights = F.slice(
        F.lit(weights.ravel()), model_index * len(FEATURES) + 1, len(FEATURES)
    )
    logit = total(
        F.get(model_weights, index) * F.get("features", index)
        for index in range(len(FEATURES))
    )
    return 1 / (1 + F.exp(-logit))


def _with_prediction(contexts: DataFrame, probability: Column) -> DataFrame:
    return contexts.withColumn("p_relevant", probability).withColumn(
        "predicted", F.col("p_relevant") >= 0.5
    )


def _newton_step(
    weights: np.ndarray, gradient: list[float], upper_hessian: list[float]
) -> np.ndarray:
    hessian = np.zeros((len(weights), len(weights)))
    hessian[np.triu_indices(len(weights))] = upper_hessian
    hessian += np.triu(hessian, 1).T + _L2_PENALTY * np.eye(len(weights))
    return np.linalg.solve(hessian, gradient + _L2_PENALTY * weights)
