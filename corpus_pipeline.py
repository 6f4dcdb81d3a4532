"""Pipeline that cleans raw documents and tokenizes them into a training corpus.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the ``labels``
and ``benchmark`` tables. Each stage's output is written to Parquet before the next stage reads it, so losing
an executor recomputes at most part of one stage. See the individual operators for edge-case handling.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

With ``--work-dir``, an interrupted run resumes after the last completed stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse.llm import queries
from assayhouse.llm.byte_bpe import encode_texts
from assayhouse.llm.decontamination import drop_contaminated
from assayhouse.llm.documents import apply_preserving_columns
from assayhouse.llm.line_dedup import drop_recurring_lines
from assayhouse.llm.quality import drop_low_quality
from assayhouse.llm.simhash import drop_near_duplicates
from assayhouse.session import build_session, new_scratch_path
from assayhouse.sources import files, parquet_folders


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and drop those predicted to be low quality."""
    return drop_low_quality(docs, queries.fit_quality_model(spark, docs, sf_dir))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines from each text and recompute ``n_chars``. No documents are dropped."""
    cleaned_df = apply_preserving_columns(docs, drop_recurring_lines)
    n_chars = F.length("text").cast("long")
    return (
        cleaned_df.withColumn("n_chars", n_chars)
        if "n_chars" in docs.columns
        else cleaned_df
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster. All texts without words form one cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with benchmark text."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text into ``token_ids`` and flag whether the round trip is lossless."""
    encoded_df = encode_texts(
        docs.select("doc_id", "text"),
        queries.load_default_vocabulary(spark),
        decode_again=True,
    )
    is_lossless = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encoded_df.select(
        "doc_id",
        *queries.token_digest_columns(),
        is_lossless.alias("is_lossless"),
        "token_ids",
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_quotes),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet under ``work_dir`` (a scratch directory by default), and completed
    stages are skipped. Use a new ``work_dir`` whenever the input data changes. Reusing one that belongs to a
    different data directory raises ``ValueError``.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    work_dir = work_dir or new_scratch_path(spark)
    _claim_work_dir(spark, work_dir, files.qualify_path(spark, sf_dir))
    for name, stage in STAGES:
        stage_dir = files.join(work_dir, name)
        if completed_paths := parquet_folders.finished(spark, stage_dir):
            docs = spark.read.parquet(completed_paths[0])
        else:
            docs = parquet_folders.write_to_new_folder(
                stage(spark, docs, sf_dir), stage_dir
            )
    return docs


def _claim_work_dir(spark: SparkSession, work_dir: str, data_dir: str) -> None:
    marker_path = files.join(work_dir, "data_folder.json")
    if not files.exists(spark, marker_path):
        files.create_json(spark, marker_path, data_dir)
    elif (recorded_data_dir := files.read_json(spark, marker_path)) != data_dir:
        raise ValueError(
            f"{work_dir} holds the stages of {recorded_data_dir}, not of {data_dir}"
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Clean and tokenize a corpus.")
    parser.add_argument(
        "data_dir", help="the folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="a new folder for the tokens")
    parser.add_argument(
        "--work-dir",
        help="a shared folder that keeps each stage's result for a restart",
    )
    arguments = parser.parse_args()
    tokens = run(
        build_session("corpus-pipeline"), arguments.data_dir, arguments.work_dir
    )
    tokens.write.parquet(arguments.output)
