"""PII detection in Bronze records: individual findings, a per-source report, and a sample-based estimate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayhouse.functions.pii import count_pii_in_texts, find_pii
from assayhouse.operators.audit.datasets import pii_score
from assayhouse.operators.keyed import skew_safe_join
from assayhouse.operators.lakehouse.quality import is_invalid_row
from assayhouse.operators.ordering import top_n_per_key
from assayhouse.schemas import TEXT_COLUMNS
from assayhouse.session import materialize

SAMPLE_SIZE = 1000


def unpivot_text_columns(
    records_df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Unpivot to one row per record and text column, with ``record_id``, ``field_name`` and ``text``."""
    return records_df.unpivot("record_id", list(columns), "field_name", "text")


def pii_findings(
    records_df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Return one row per PII match in the full text of each field, numbered from 1 in order of appearance."""
    matches_df = unpivot_text_columns(records_df, columns).select(
        "record_id", "field_name", F.posexplode(find_pii("text")).alias("index", "hit")
    )
    return matches_df.select(
        "record_id", "field_name", (F.col("index") + 1).alias("hit_no"), "hit.*"
    )


def build_curation_report(
    bronze_df: DataFrame, keys: Sequence[str] = ("source_id",)
) -> DataFrame:
    """Count the rows in each group that would pass curation, and the PII findings in those rows."""
    # PII matches never start or end with a space, so the text does not need trimming first.
    pii_counts_df = bronze_df.select(
        *keys,
        F.when(~is_invalid_row(), count_pii_in_texts(*TEXT_COLUMNS)).alias("hits")
    )
    report_df = pii_counts_df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.count("hits").alias("n_passing"),
        F.zeroifnull(F.sum("hits")).alias("n_findings"),
        F.count_if(F.col("hits") > 0).alias("n_rows_with_pii"),
    )
    return report_df.withColumn(
        "pii_score",
        pii_score(F.col("n_findings"), len(TEXT_COLUMNS) * F.col("n_passing")),
    )


def estimate_pii_rate(
    bronze_df: DataFrame, sample_size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Estimate the fraction of records with PII per source, from a uniform sample without replacement.

    The sample consists of the records with the lowest seeded hashes. Each source's cutoff is computed from the
    record IDs alone, so only the sampled records are scanned for PII.
    """
    sample_key = F.struct(
        F.xxhash64("record_id", F.lit(seed)).alias("draw"), "record_id"
    )
    ranked_df = top_n_per_key(
        bronze_df.select("source_id", sample_key.alias("cut")),
        ["source_id"],
        ["cut"],
        sample_size,
        "pos",
    )
    cutoffs_df = materialize(ranked_df.where(F.col("pos") == sample_size).drop("pos"))
    is_sampled = F.isnull("cut") | (sample_key <= F.col("cut"))
    has_pii = F.when(is_sampled, (count_pii_in_texts(*TEXT_COLUMNS) > 0).cast("int"))
    return (
        skew_safe_join(bronze_df, cutoffs_df, ["source_id"])
        .select("source_id", has_pii.alias("has_pii"))
        .groupBy("source_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("has_pii").alias("n_sampled"),
            F.avg("has_pii").alias("pii_share"),
        )
    )
