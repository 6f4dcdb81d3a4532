"""Ingestion of landed lines into Bronze: parsing, field mapping, schema inference and contract validation."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from assayhouse.declarations import ContractField, SourceMapping
from assayhouse.functions import json_values
from assayhouse.functions.logic import first_matching_label
from assayhouse.functions.text import is_blank
from assayhouse.schemas import BATCH_KEY, TEXT_COLUMNS

IDENTITY_MAPPINGS = (SourceMapping("", {name: name for name in TEXT_COLUMNS}),)
# Captures the JSON text up to the next number outside a string (group 1), and that number (group 2).
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)([\d-][\d.eE+-]*+)'


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop empty and whitespace-only lines. Accepts raw lines or the output of ``with_text_columns``."""
    return lines.where(
        "is_line" if _is_already_parsed(lines) else ~is_blank("raw_line")
    )


def with_parsed_record(lines: DataFrame) -> DataFrame:
    """Parse each line into ``record``, which is null if the line is not a JSON object."""
    return lines.withColumn("record", json_values.parse_object("raw_line"))


def with_text_columns(lines: DataFrame) -> DataFrame:
    """Add ``record``, its three text columns and ``is_line`` (true if non-blank). No-op if already parsed."""
    if _is_already_parsed(lines):
        return lines
    text_columns = {name: get_string_field(name) for name in TEXT_COLUMNS}
    return with_parsed_record(lines).withColumns(
        {"is_line": ~is_blank("raw_line"), **text_columns}
    )


def records(lines: DataFrame) -> DataFrame:
    """Keep only the lines that are a single JSON object, parsed into ``record``."""
    # Filtering the output of ``with_parsed_record`` would parse every line twice.
    return lines.withColumn(
        "record", F.explode(json_values.parse_objects(F.array("raw_line")))
    )


def get_string_field(name: str) -> Column:
    """Return a top-level field of ``record``, or null if it is not a string."""
    return json_values.string_at("record", json_values.field_path(name)).alias(name)


def get_field_kind(name: str) -> Column:
    """Return the type of a top-level field of ``record``, or null if the field is absent."""
    return json_values.kind(json_values.at("record", json_values.field_path(name)))


def bronze_rows(
    lines: DataFrame, mappings: Sequence[SourceMapping] = IDENTITY_MAPPINGS
) -> DataFrame:
    """Build one Bronze row per non-blank line, with lineage columns. All source data is preserved.

    Unmapped fields are stored in ``extra_fields`` as JSON text, and lines that are not JSON objects are stored
    in ``corrupt_record``.
    """
    mapped_names = _case_by_source(
        mappings, lambda mapping: F.lit(list(mapping.fields))
    )
    extra_fields = F.map_filter(
        json_values.object_fields("record"),
        lambda name, _: ~F.array_contains(mapped_names, name).eqNullSafe(True),
    )
    line_id = F.coalesce("line_no", F.monotonically_increasing_id())
    return with_parsed_record(drop_blank_lines(lines)).select(
        F.xxhash64("file_path", *BATCH_KEY, "landed_at", line_id).alias("record_id"),
        *_mapped_text_columns(mappings),
        F.col("landed_at").alias("ingestion_ts"),
        *BATCH_KEY,
        F.when(F.isnull("record"), F.col("raw_line")).alias("corrupt_record"),
        F.transform_values(extra_fields, lambda _, value: F.to_json(value)).alias(
            "extra_fields"
        ),
        "file_path",
        "line_no",
    )


def map_source_columns(
    lines: DataFrame, mappings: Sequence[SourceMapping]
) -> DataFrame:
    """Map each record's fields to the Bronze text columns, using the first mapping that matches its source."""
    return records(lines).select(
        "file_path", "line_no", "source_id", *_mapped_text_columns(mappings)
    )


def infer_schema(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type of each top-level field per source, and count its occurrences and nulls."""
    fields = records(lines).select(
        "source_id",
        F.explode(json_values.object_fields("record")).alias("field_name", "value"),
    )
    field_kinds = fields.select(
        "source_id", "field_name", json_values.kind("value").alias("kind")
    )
    value_kind = F.nullif("kind", F.lit("null"))
    min_kind = F.min(value_kind)
    max_kind = F.max(value_kind)
    all_numeric = F.bool_and(value_kind.isin("bigint", "double"))
    inferred_type = (
        F.when(min_kind == max_kind, min_kind)
        .when(all_numeric, "double")
        .otherwise("string")
    )
    kind_counts = field_kinds.groupBy("source_id", "field_name", "kind").count()
    return kind_counts.groupBy("source_id", "field_name").agg(
        inferred_type.alias("inferred_type"),
        F.sum("count").alias("n_present"),
        F.sum(F.when(value_kind.isNull(), F.col("count")).otherwise(0)).alias("n_null"),
    )


def validate_files(lines: DataFrame, fields: Sequence[ContractField]) -> DataFrame:
    """Count the records with a missing, null or wrongly typed value, per file and required field."""
    field_kinds = with_parsed_record(lines).select(
        "file_path",
        F.isnotnull("record").alias("is_record"),
        *(
            get_field_kind(field.name).alias(f"kind_{index}")
            for index, field in enumerate(fields)
        ),
    )
    checks = [
        _validate_field(field, F.col(f"kind_{index}"))
        for index, field in enumerate(fields)
    ]
    file_checks = field_kinds.groupBy("file_path").agg(F.array(*checks).alias("checks"))
    return file_checks.select("file_path", F.inline_outer("checks"))


def build_batch_load_report(
    bronze_before: DataFrame, lines: DataFrame, bronze_after: DataFrame
) -> DataFrame:
    """Report each batch's row counts and the action an incremental load took, given Bronze before and after."""
    tagged_dfs = [
        bronze_before.select(*BATCH_KEY, F.lit("rows_before").alias("tally")),
        lines.select(
            *BATCH_KEY, F.when(~is_blank("raw_line"), "rows_offered").alias("tally")
        ),
        bronze_after.select(*BATCH_KEY, F.lit("rows_after").alias("tally")),
    ]
    count_columns = ("rows_before", "rows_offered", "rows_after")
    counts = (
        tagged_dfs[0]
        .union(tagged_dfs[1])
        .union(tagged_dfs[2])
        .groupBy(*BATCH_KEY)
        .agg(
            *(F.count_if(F.col("tally") == name).alias(name) for name in count_columns)
        )
    )
    action = (
        F.when(F.col("rows_offered") == 0, "untouched")
        .when(F.col("rows_after") > F.col("rows_before"), "appended")
        .otherwise("skipped")
    )
    return counts.select(
        *BATCH_KEY, "rows_before", "rows_offered", action.alias("action"), "rows_after"
    )


def _validate_field(field: ContractField, kind: Column) -> Column:
    allowed_kinds = ["null", field.type] + (
        ["bigint"] if field.type == "double" else []
    )
    n_records = F.count_if("is_record")
    n_present = F.count(kind)
    n_absent = n_records - n_present
    n_null = F.count_if(kind == "null")
    n_wrong_type = F.count_if(~kind.isin(allowed_kinds))
    verdict = first_matching_label(
        {
            "missing_column": n_present == 0,
            "wrong_type": n_wrong_type > 0,
            "has_nulls": (n_absent + n_null > 0) & F.lit(not field.nullable),
        }
    ).otherwise("ok")
    return F.struct(
        F.lit(field.name).alias("field_name"),
        n_records.alias("n_records"),
        n_absent.alias("n_absent"),
        n_null.alias("n_null"),
        n_wrong_type.alias("n_wrong_type"),
        verdict.alias("verdict"),
    )


def _is_already_parsed(lines: DataFrame) -> bool:
    return "is_line" in lines.columns


def _mapped_text_columns(mappings: Sequence[SourceMapping]) -> list[Column]:
    def build_text_column(column: str) -> Column:
        def coalesce_source_fields(mapping: SourceMapping) -> Column:
            source_fields = [
                name for name, target in mapping.fields.items() if target == column
            ]
            return F.coalesce(
                *map(_field_as_text, source_fields), F.lit(None).cast("string")
            )

        return _case_by_source(mappings, coalesce_source_fields).alias(column)

    return [build_text_column(column) for column in TEXT_COLUMNS]


def _case_by_source(
    mappings: Sequence[SourceMapping], build_value: Callable[[SourceMapping], Column]
) -> Column:
    case_expr = F.lit(None)
    for mapping in reversed(mappings):
        matches_source = F.col("source_id").startswith(mapping.source_prefix)
        case_expr = F.when(matches_source, build_value(mapping)).otherwise(case_expr)
    return case_expr


def _field_as_text(name: str) -> Column:
    """Return a string field unchanged, and other values as compact JSON preserving key order and number format.

    A variant would sort the keys, and ``from_json`` would convert numbers to doubles. Numbers are therefore
    quoted before parsing, inside delimiters derived from the line's hash so they cannot collide with its content.
    """
    line_hash = F.hex(F.xxhash64("raw_line"))
    open_delimiter = F.concat(F.lit("<"), line_hash)
    close_delimiter = F.concat(line_hash, F.lit(">"))
    quote = F.lit('"')
    replacement = F.concat(
        F.lit("$1"), quote, open_delimiter, F.lit(" $2 "), close_delimiter, quote
    )
    parsed = F.from_json(
        F.regexp_replace("raw_line", _NEXT_NUMBER_PATTERN, replacement),
        StructType().add(name, StringType()),
    )
    delimiter_pattern = F.concat(
        F.lit('"?'), open_delimiter, F.lit(" | "), close_delimiter, F.lit('"?')
    )
    compact_json = F.regexp_replace(parsed[name], delimiter_pattern, "")
    return F.coalesce(
        get_string_field(name), F.when(get_field_kind(name) != "null", compact_json)
    )
