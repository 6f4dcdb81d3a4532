"""Retention policy for Bronze batches."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayhouse.functions.numbers import seconds_between
from assayhouse.operators.keyed import skew_safe_join
from assayhouse.schemas import BATCH_KEY

RETENTION_DAYS = 30
_SECONDS_PER_DAY = 24 * 60 * 60


def compute_batch_ages(
    bronze: DataFrame, now: datetime, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Compute each batch's age in whole days since its latest ingestion.

    A batch expires once its age exceeds ``retention_days``.
    """
    last_ingested = F.max("ingestion_ts")
    age_days = F.floor(seconds_between(last_ingested, F.lit(now)) / _SECONDS_PER_DAY)
    return bronze.groupBy(*BATCH_KEY).agg(
        F.count("*").alias("n_rows"),
        last_ingested.alias("last_ingested"),
        age_days.alias("age_days"),
        (age_days > retention_days).alias("expired"),
    )


def get_expired_batches(batch_ages: DataFrame) -> DataFrame:
    """Return the keys of the expired batches."""
    return batch_ages.where("expired").select(*BATCH_KEY)


def drop_expired_batches(bronze: DataFrame, batch_ages: DataFrame) -> DataFrame:
    """Remove all rows that belong to an expired batch."""
    return skew_safe_join(
        bronze, get_expired_batches(batch_ages), BATCH_KEY, "left_anti"
    )
