"""The Silver layer: normalisation, the quality gate, and validation of a layer against its data contract."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse.declarations import ContractField
from assayhouse.functions.logic import any_of, first_matching_label
from assayhouse.functions.numbers import total
from assayhouse.functions.text import empty_if_null
from assayhouse.operators.keyed import skew_safe_join
from assayhouse.operators.lakehouse.landing import drop_blank_lines
from assayhouse.schemas import BATCH_KEY, TEXT_COLUMNS


class ContractError(ValueError):
    """Raised when a layer is missing columns that its contract requires."""


def require_columns(layer: DataFrame, fields: Sequence[ContractField]) -> None:
    """Raise ``ContractError`` unless ``layer`` has a column for every field."""
    missing = [field.name for field in fields if field.name not in layer.columns]
    if missing:
        raise ContractError(f"missing required columns: {', '.join(missing)}")


def validate_layer(layer: DataFrame, fields: Sequence[ContractField]) -> DataFrame:
    """Return one validation result per field. Nulls are counted because Parquet declares every column nullable."""
    column_types = dict(layer.dtypes)

    def validate_field(field: ContractField) -> Column:
        actual_type = column_types.get(field.name)
        n_null = F.count_if(F.isnull(field.name)) if actual_type else F.count("*")
        verdict = first_matching_label(
            {
                "missing_column": F.lit(actual_type is None),
                "wrong_type": F.lit(actual_type != field.type),
                "has_nulls": (n_null > 0) & F.lit(not field.nullable),
            }
        )
        return F.struct(
            F.lit(field.name).alias("field_name"),
            F.lit(field.type).alias("declared_type"),
            F.lit(actual_type).cast("string").alias("actual_type"),
            F.count("*").alias("n_rows"),
            n_null.alias("n_null"),
            verdict.otherwise("ok").alias("verdict"),
        )

    return layer.agg(F.array(*map(validate_field, fields)).alias("checks")).select(
        F.inline_outer("checks")
    )


def is_missing_text(column: str) -> Column:
    """Check whether a value is null, empty or only spaces. Tabs, line feeds and no-break spaces count as content."""
    return F.trim(empty_if_null(column)) == ""


def is_invalid_row() -> Column:
    """Check whether any of the three text columns has a missing value."""
    return any_of(map(is_missing_text, TEXT_COLUMNS))


def text_length() -> Column:
    """Return the total character count of a row's three text columns."""
    return total(F.length(column).cast("bigint") for column in TEXT_COLUMNS)


def build_quality_report(
    bronze: DataFrame, keys: Sequence[str] = ("source_id",)
) -> DataFrame:
    """Compute each group's row count, violations by column, invalid row count and pass status in a single scan."""
    return bronze.groupBy(*keys).agg(*_quality_gate_aggregates())


def build_source_report(bronze: DataFrame) -> DataFrame:
    """Build the per-source quality report, with the total length of the trimmed text columns as ``n_chars``."""
    n_chars = total(
        F.length(F.trim(empty_if_null(column))).cast("bigint")
        for column in TEXT_COLUMNS
    )
    return bronze.groupBy("source_id").agg(
        *_quality_gate_aggregates(), F.sum(n_chars).alias("n_chars")
    )


def build_silver_rows(bronze: DataFrame, report: DataFrame) -> DataFrame:
    """Trim the text columns and exclude sources that failed in ``report``. Rows are not deduplicated."""
    id_columns = [name for name in ("record_id",) if name in bronze.columns]
    trimmed_columns = [F.trim(column).alias(column) for column in TEXT_COLUMNS]
    normalised = bronze.select(
        *id_columns, *trimmed_columns, *BATCH_KEY, "ingestion_ts"
    )
    return skew_safe_join(
        normalised,
        report.where(~F.col("passed")).select("source_id"),
        ["source_id"],
        "left_anti",
    )


def gold_rows(silver: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Select the training text columns, without lineage, plus any ``extra_columns``."""
    return silver.select(*TEXT_COLUMNS, *extra_columns)


def snapshot_changes(snapshots: Mapping[str, DataFrame]) -> DataFrame:
    """Return the examples whose row count differs between consecutive ``snapshots``, which are keyed by ID.

    Counts for all snapshots are computed in a single shuffle.
    """
    ids = list(snapshots)
    tagged_dfs = (
        df.withColumn("place", F.lit(index))
        for index, df in enumerate(snapshots.values())
    )
    row_counts = F.array(
        *(F.count_if(F.col("place") == index) for index in range(len(ids)))
    ).alias("copies")
    consecutive_pairs = (
        F.struct(
            F.lit(ids[index]),
            F.lit(ids[index - 1]),
            F.col("copies")[index - 1],
            F.col("copies")[index],
        )
        for index in range(1, len(ids))
    )
    id_columns = ("snapshot_id", "previous_snapshot_id")
    count_columns = ("n_before", "n_after")
    change_type = first_matching_label(
        {"added": F.col("n_before") == 0, "removed": F.col("n_after") == 0}
    )
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy(*TEXT_COLUMNS)
        .agg(row_counts)
        .select(
            *TEXT_COLUMNS,
            F.inline(F.array(*consecutive_pairs)).alias(*id_columns, *count_columns),
        )
        .where("n_before <> n_after")
        .select(
            *id_columns,
            *TEXT_COLUMNS,
            *count_columns,
            change_type.otherwise("recounted").alias("change"),
        )
    )


def reconcile_source_counts(lines: DataFrame, report: DataFrame) -> DataFrame:
    """Reconcile Bronze, newly added (``lines``) and Gold counts for each source in a ``build_source_report`` result."""
    added_counts = (
        drop_blank_lines(lines)
        .groupBy("source_id")
        .agg(F.count("*").alias("added_rows"))
    )
    source_counts = report.join(added_counts, "source_id", "left").select(
        "source_id",
        F.col("n_rows").alias("bronze_rows"),
        "added_rows",
        F.col("bad_rows").alias("invalid_rows"),
        "passed",
        F.when(F.col("passed"), F.col("n_rows")).alias("gold_rows"),
        F.when(F.col("passed"), F.col("n_chars")).alias("gold_chars"),
    )
    return source_counts.fillna(0)


def _quality_gate_aggregates() -> list[Column]:
    n_invalid = F.count_if(is_invalid_row())
    return [
        F.count("*").alias("n_rows"),
        *(
            F.count_if(is_missing_text(column)).alias(f"bad_{column}")
            for column in TEXT_COLUMNS
        ),
        n_invalid.alias("bad_rows"),
        (n_invalid == 0).alias("passed"),
    ]
