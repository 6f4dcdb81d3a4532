"""Evaluate samples with a language model judge: statements, verdicts, derived questions and their embeddings.

The output is structured like recorded judge replies, so the four metrics are computed the same way for both.
``PromptedJudge`` prompts an instruction-following model. ``UnigramJudge`` needs no pretrained weights: it is a
unigram language model that is fitted on samples once, and then saved.
"""

from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse.functions.logic import let
from assayhouse.functions.text import (
    is_blank,
    empty_if_null,
    replace_term,
    split_statements,
    strip,
    terms,
)
from assayhouse.operators.evaluation.metrics import verdict_metrics
from assayhouse.operators.inference import Model
from assayhouse.operators.keyed import skew_safe_join
from assayhouse.session import materialize, run_concurrently
from assayhouse.sources import files

_VERDICT_COLUMNS = ("answer_verdicts", "truth_verdicts", "context_verdicts")
_CLAIM_KEY = ("sample_id", "list_name", "place")
_MASK_TOKEN = "___"


class Judge(Protocol):
    def split(self, text: Column) -> Column:
        """Split a text into statements."""

    def with_questions(self, samples: DataFrame) -> DataFrame:
        """Add ``derived_questions``: questions that each sample's ``answer`` would answer."""

    def verdicts(self, claim_pairs: DataFrame) -> DataFrame:
        """Return a ``verdict`` for each of a row's ``claims`` against its ``evidence``, indexed from ``place``."""

    def vectors(self, texts: DataFrame) -> DataFrame:
        """Return the embedding ``vector`` of each ``text``, keyed by ``sample_id`` and ``place``."""


def judge_samples(samples: DataFrame, judge: Judge) -> DataFrame:
    """Return the judge's statements, verdicts, questions and embeddings, and the four metrics, for each sample.

    Statements and questions are materialised first, so a non-deterministic model generates them only once.
    """
    statements, questions = run_concurrently(
        samples.sparkSession,
        lambda: materialize(_with_statements(samples, judge)),
        lambda: materialize(
            judge.with_questions(samples.select("sample_id", "question", "answer"))
        ),
    )
    grouped_verdicts = judge.verdicts(_build_claim_evidence_pairs(statements)).groupBy(
        "sample_id"
    )
    verdict_lists = grouped_verdicts.agg(
        *(
            _collect_ordered("verdict", F.col("list_name") == name).alias(name)
            for name in _VERDICT_COLUMNS
        )
    )
    question_texts = F.concat(
        F.array("question"), F.coalesce("derived_questions", F.array())
    )
    vectors = judge.vectors(
        questions.select(
            "sample_id", F.posexplode(question_texts).alias("place", "text")
        )
    )
    embeddings = vectors.groupBy("sample_id").agg(
        F.get(_collect_ordered("vector", F.col("place") == 0), 0).alias("question_vec"),
        _collect_ordered("vector", F.col("place") > 0).alias("derived_vecs"),
    )
    return (
        statements.select("sample_id", "answer_statements", "truth_statements")
        .join(questions.select("sample_id", "derived_questions"), "sample_id", "left")
        .join(verdict_lists, "sample_id", "left")
        .join(embeddings, "sample_id", "left")
        .withColumns(
            {
                name: F.coalesce(name, F.array())
                for name in (*_VERDICT_COLUMNS, "derived_vecs")
            }
        )
        .withColumns(verdict_metrics())
    )


@dataclass(frozen=True)
class PromptedJudge:
    """A judge that prompts a text model once per statement and gets vectors from an embedding model.

    A failed request yields a null verdict or vector and does not affect other requests.
    """

    complete: Model
    embed: Model
    n_questions: int = 3

    def split(self, text: Column) -> Column:
        return self._lines(
            "Rewrite the text as self-contained statements, one per line.\n\nText: ",
            text,
        )

    def with_questions(self, samples: DataFrame) -> DataFrame:
        instruction = f"Write {self.n_questions} questions that the text answers, one per line.\n\nText: "
        return samples.withColumn(
            "derived_questions", self._lines(instruction, F.col("answer"))
        )

    def verdicts(self, claim_pairs: DataFrame) -> DataFrame:
        claims = claim_pairs.select(
            *_CLAIM_KEY, "evidence", F.posexplode("claims").alias("offset", "claim")
        )
        template = "Does the evidence support the claim? Reply yes or no.\n\nEvidence: %s\n\nClaim: %s"
        reply = self.complete(
            F.format_string(template, empty_if_null("evidence"), empty_if_null("claim"))
        )
        indexed_claims = claims.withColumn("place", F.col("place") + F.col("offset"))
        return indexed_claims.select(
            *_CLAIM_KEY, reply.rlike(r"(?i)^\W*yes\b").alias("verdict")
        )

    def vectors(self, texts: DataFrame) -> DataFrame:
        return texts.dropna().select(
            "sample_id", "place", self.embed(F.col("text")).alias("vector")
        )

    def _lines(self, instruction: str, text: Column) -> Column:
        lines = F.split(
            self.complete(F.concat(F.lit(instruction), empty_if_null(text))), "\n"
        )
        return F.transform(F.filter(lines, lambda line: ~is_blank(line)), strip)


@dataclass(frozen=True)
class UnigramJudge:
    """A judge that accepts a claim if the evidence covers at least ``min_coverage`` of its information content.

    A term's information content is its surprisal under a unigram model, so rare terms outweigh common ones and
    out-of-vocabulary terms weigh the most. A verdict depends only on the model and the sample. Derived
    questions are cloze questions: each statement with its highest-surprisal term masked (the last one on
    ties). Vectors are built by feature hashing a text's terms, weighted by surprisal.
    """

    term_counts: DataFrame
    n_terms: int
    min_coverage: float = 0.5
    dimensions: int = 32

    @classmethod
    def fit(cls, samples: DataFrame) -> "UnigramJudge":
        """Fit the unigram model on all texts in the samples."""
        texts = F.concat(
            F.array("question", "answer", "ground_truth"),
            F.coalesce("contexts", F.array()),
        )
        occurrences = samples.select(
            F.explode(F.flatten(F.transform(texts, terms))).alias("term")
        )
        counts = materialize(occurrences.groupBy("term").count())
        return cls(counts, counts.agg(F.sum("count")).first()[0] or 0)

    def calibrated(self, samples: DataFrame, replies: DataFrame) -> "UnigramJudge":
        """Return a copy with the ``min_coverage`` that best matches a hosted judge's per-statement verdicts.

        Only replies that judged the dataset's original answer and have a matching statement count are used.
        """
        recorded_verdicts = (
            replies.where(F.isnull("model_answer"))
            .unpivot(
                "sample_id",
                ["answer_verdicts", "truth_verdicts"],
                "list_name",
                "verdicts",
            )
            .select(
                "*",
                F.size("verdicts").alias("n_claims"),
                F.posexplode("verdicts").alias("place", "label"),
            )
        )
        coverages = self._coverages(
            _build_claim_evidence_pairs(_with_statements(samples, self))
        )
        labelled = skew_safe_join(
            recorded_verdicts, coverages, [*_CLAIM_KEY, "n_claims"], "inner"
        )
        thresholds = sorted(
            (step / 20 for step in range(1, 20)),
            key=lambda threshold: abs(threshold - self.min_coverage),
        )
        aggregates = (
            F.count_if((F.col("coverage") >= threshold) == F.col("label"))
            for threshold in thresholds
        )
        agreement_counts = list(labelled.agg(*aggregates).first())
        return replace(
            self, min_coverage=thresholds[agreement_counts.index(max(agreement_counts))]
        )

    def save(self, folder: str) -> None:
        """Write the judge to a new folder."""
        self.term_counts.write.parquet(files.join(folder, "terms.parquet"))
        settings = {
            name: value for name, value in vars(self).items() if name != "term_counts"
        }
        files.create_json(
            self.term_counts.sparkSession, files.join(folder, "judge.json"), settings
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "UnigramJudge":
        """Load a saved judge."""
        settings = files.read_json(spark, files.join(folder, "judge.json"))
        return cls(spark.read.parquet(files.join(folder, "terms.parquet")), **settings)

    def split(self, text: Column) -> Column:
        return F.transform(split_statements(text), strip)

    def with_questions(self, samples: DataFrame) -> DataFrame:
        claims = self.split(F.col("answer"))
        indexed_claims = samples.select(
            "sample_id", F.posexplode(claims).alias("place", "claim")
        )
        candidates = indexed_claims.select(
            "sample_id", "place", F.posexplode(terms("claim")).alias("rank", "term")
        )
        terms_to_mask = (
            self._with_information(candidates)
            .groupBy("sample_id", "place")
            .agg(F.max_by("term", F.struct("information", "rank")).alias("gap"))
            .groupBy("sample_id")
            .agg(_collect_ordered("gap", F.lit(True)).alias("gaps"))
        )

        def build_cloze_question(claim: Column, term: Column) -> Column:
            return F.concat(replace_term(claim, term, _MASK_TOKEN), F.lit("?"))

        questions = F.zip_with(
            claims, F.coalesce("gaps", F.array()), build_cloze_question
        )
        return (
            samples.join(terms_to_mask, "sample_id", "left")
            .withColumn("derived_questions", questions)
            .drop("gaps")
        )

    def verdicts(self, claim_pairs: DataFrame) -> DataFrame:
        return self._coverages(claim_pairs).select(
            *_CLAIM_KEY, (F.col("coverage") >= self.min_coverage).alias("verdict")
        )

    def vectors(self, texts: DataFrame) -> DataFrame:
        text_terms = texts.select(
            "sample_id", "place", F.explode(terms("text")).alias("term")
        )
        term_hash = F.xxhash64("term")
        weighted_terms = self._with_information(text_terms).withColumns(
            {
                "axis": F.pmod(term_hash, self.dimensions),
                "weight": F.signum(term_hash) * F.col("information"),
            }
        )
        components = (
            F.expr(f"float(sum(if(axis = {axis}, weight, 0)))")
            for axis in range(self.dimensions)
        )
        return weighted_terms.groupBy("sample_id", "place").agg(
            F.array(*components).alias("vector")
        )

    def _coverages(self, claim_pairs: DataFrame) -> DataFrame:
        """Return the fraction of each claim's information content found in its evidence; 0 if it has no terms."""

        def match_claims(evidence_terms: Column) -> Column:
            def flag_claim_terms(claim: Column) -> Column:
                matched = F.array_intersect(evidence_terms, claim)
                return F.concat(
                    _flag_terms(matched, True),
                    _flag_terms(F.array_except(claim, matched), False),
                )

            return F.transform(F.transform("claims", terms), flag_claim_terms)

        claim_terms = (
            claim_pairs.withColumn("n_claims", F.size("claims"))
            .select(
                *_CLAIM_KEY,
                "n_claims",
                F.posexplode(let(terms("evidence"), match_claims)),
            )
            .withColumn("place", F.col("place") + F.col("pos"))
            .select(*_CLAIM_KEY, "n_claims", F.inline_outer("col"))
        )
        fraction = F.try_divide(
            F.sum(F.when(F.col("is_found"), F.col("information"))), F.sum("information")
        )
        # Round so that floating-point summation order cannot flip a verdict at the threshold.
        coverage = F.round(F.zeroifnull(fraction), 9).alias("coverage")
        return (
            self._with_information(claim_terms)
            .groupBy(*_CLAIM_KEY, "n_claims")
            .agg(coverage)
        )

    def _with_information(self, df: DataFrame) -> DataFrame:
        """Add the surprisal of each row's ``term`` as ``information``, using add-one smoothing."""
        surprisal = F.log((self.n_terms + 2) / (F.zeroifnull("count") + 1))
        return skew_safe_join(df, self.term_counts, ["term"]).withColumn(
            "information", surprisal
        )


def _flag_terms(claim_terms: Column, is_found: bool) -> Column:
    return F.transform(
        claim_terms,
        lambda term: F.struct(term.alias("term"), F.lit(is_found).alias("is_found")),
    )


def _with_statements(samples: DataFrame, judge: Judge) -> DataFrame:
    source_columns = {"answer_statements": "answer", "truth_statements": "ground_truth"}
    return samples.withColumns(
        {name: judge.split(F.col(source)) for name, source in source_columns.items()}
    )


def _build_claim_evidence_pairs(statements: DataFrame) -> DataFrame:
    """Pair both statement lists with the concatenated contexts, and the ground truth with each context."""

    def build_pair(
        list_name: str, start_index: Column, claims: Column, evidence: Column
    ) -> Column:
        return F.struct(
            F.lit(list_name).alias("list_name"),
            start_index.alias("place"),
            claims.alias("claims"),
            evidence.alias("evidence"),
        )

    concatenated_contexts = F.array_join("contexts", "\n")
    statement_pairs = F.array(
        build_pair(
            "answer_verdicts",
            F.lit(0),
            F.col("answer_statements"),
            concatenated_contexts,
        ),
        build_pair(
            "truth_verdicts", F.lit(0), F.col("truth_statements"), concatenated_contexts
        ),
    )
    context_pairs = F.transform(
        F.coalesce("contexts", F.array()),
        lambda context, index: build_pair(
            "context_verdicts", index, F.array("ground_truth"), context
        ),
    )
    return statements.select(
        "sample_id", F.inline(F.concat(statement_pairs, context_pairs))
    )


def _collect_ordered(column: str, condition: Column) -> Column:
    return F.sort_array(F.collect_list(F.when(condition, F.struct("place", column))))[
        column
    ]
