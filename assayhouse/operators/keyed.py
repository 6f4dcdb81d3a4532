"""Joins and per-key deduplication that stay parallel under data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def skew_safe_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup`` to a possibly skewed ``facts`` on same-named keys, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle,
    which is not the case for a side just grouped by the join keys. A null-safe join partitions by derived keys,
    which forces a separate shuffle for that side. Spark still broadcasts ``lookup`` when it is small enough.
    """
    key_aliases = {key: f"_looked_up_{key}" for key in keys}
    join_conditions = [F.equal_null(key, alias) for key, alias in key_aliases.items()]
    return facts.join(
        lookup.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def fan_out_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Run a salted many-to-many inner join, for keys that may have many rows on either side.

    The inputs are small but the output is large, which AQE cannot detect. Each side is therefore salted by its
    ID (``_lane`` on the left, ``_strip`` on the right), and each salt pair present for a key is joined separately.
    """
    n_partitions = left.sparkSession.sparkContext.defaultParallelism
    salted_keys = [*keys, "_lane", "_strip"]
    salted_left = left.withColumn("_lane", F.pmod(F.xxhash64(left_id), n_partitions))
    salted_right = right.withColumn(
        "_strip", F.pmod(F.xxhash64(right_id), n_partitions)
    )

    def replicate(df: DataFrame, other: DataFrame, salt_column: str) -> DataFrame:
        salts = other.select(*keys, salt_column).distinct().hint("shuffle_hash")
        return skew_safe_join(df, salts, keys, "inner").repartition(
            n_partitions, *salted_keys
        )

    joined = replicate(salted_left, salted_right, "_strip").join(
        replicate(salted_right, salted_left, "_lane").hint("merge"), salted_keys
    )
    return joined.drop("_lane", "_strip")


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` value per key. Each task shuffles at most one row per key."""
    value_columns = [name for name in df.columns if name not in keys]
    latest_row = F.max_by(F.struct(*value_columns), F.struct(*order_by))
    return df.groupBy(*keys).agg(latest_row.alias("_row")).select(*keys, "_row.*")
