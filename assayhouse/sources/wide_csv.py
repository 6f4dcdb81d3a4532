"""Read and write wide-format CSV with an unbounded number of pivoted columns.

In Spark the data stays in long format: key columns, then a name and a value. Each CSV line is built from its
cells and their column positions, so the query plan never needs a column per name.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assayhouse.operators.keyed import skew_safe_join
from assayhouse.operators.ordering import with_position
from assayhouse.session import create_literal_df, materialize
from assayhouse.sources import files
from assayhouse.sources.exports import TIMESTAMP_FORMAT

_PART_BYTES = 32 * 1024 * 1024
_TYPICAL_LINE_BYTES = 1024
# ``monotonically_increasing_id`` starts each partition's ids at a multiple of this value.
_IDS_PER_TASK = 2**33
_RECORD_PATTERN = r'(?:"[^"]*+"|[^"\n]++)++'
_FIELD_PATTERN = r'((?:"[^"]*+")++|[^",]*+),'


def write_wide_csv(long_df: DataFrame, output_dir: str) -> None:
    """Write one line per key, pivoting the names into columns sorted by code point.

    Every part file starts with the header. A row with a null name produces no cell.
    """
    *key_cols, name_col, value_col = long_df.columns
    column_positions = materialize(
        with_position(
            long_df.select(name_col).dropna().distinct(), [], [name_col], "position"
        )
    )
    pivot_headers = (
        column_positions.select("position", _encode_csv_field(long_df, name_col))
        .toArrow()
        .sort_by("position")[name_col]
        .to_pylist()
    )

    cell = F.when(
        F.isnotnull("position"),
        F.struct("position", _encode_csv_field(long_df, value_col).alias("text")),
    )
    end_sentinel = F.struct(
        F.lit(len(pivot_headers)).cast("bigint").alias("position"),
        F.lit("").alias("text"),
    )
    sorted_cells = F.array_append(F.sort_array(F.collect_list(cell)), end_sentinel)

    def prepend_delimiters(current_cell: Column, index: Column) -> Column:
        n_commas = current_cell["position"] - F.zeroifnull(
            F.get("filled", index - 1)["position"]
        )
        return F.concat(
            F.repeat(F.lit(","), n_commas.cast("int")), current_cell["text"]
        )

    key_prefix = F.concat_ws(
        ",", *(_encode_csv_field(long_df, column) for column in key_cols)
    )
    line = F.concat(
        key_prefix, F.array_join(F.transform("filled", prepend_delimiters), "")
    )
    header = ",".join([*key_cols, *pivot_headers])
    lines_per_file = _PART_BYTES // (_TYPICAL_LINE_BYTES + len(pivot_headers)) + 1
    is_first_in_file = (
        F.monotonically_increasing_id() % _IDS_PER_TASK % lines_per_file == 0
    )
    grouped_df = (
        skew_safe_join(long_df, column_positions, [name_col])
        .groupBy(key_cols)
        .agg(sorted_cells.alias("filled"))
    )
    lines = grouped_df.select(F.concat_ws("\n", F.when(is_first_in_file, header), line))
    if long_df.isEmpty():
        lines = create_literal_df(long_df.sparkSession, [[header]], "line string")
    lines.write.option("maxRecordsPerFile", lines_per_file).text(output_dir)
    files.rename_text_parts(long_df.sparkSession, output_dir, ".csv")


def read_wide_csv(spark: SparkSession, input_dir: str, schema: StructType) -> DataFrame:
    """Unpivot a wide CSV to one row per non-null cell. A line without any yields one row with a null name."""
    *key_cols, name_col, value_col = schema.names
    record_matches = F.posexplode(
        F.regexp_extract_all("value", F.lit(_RECORD_PATTERN), 0)
    ).alias("record_no", "record")
    fields = F.transform(
        F.regexp_extract_all(F.concat("record", F.lit(",")), F.lit(_FIELD_PATTERN), 1),
        _decode_csv_field,
    )
    records = (
        spark.read.text(input_dir, wholetext=True)
        .select(record_matches)
        .withColumn("fields", fields)
    )
    header = (
        records.where("record_no = 0")
        .limit(1)
        .select(F.posexplode("fields").alias("position", name_col))
    )

    indexed_cells = F.transform(
        "fields",
        lambda text, index: F.struct(index.alias("position"), text.alias(value_col)),
    )
    non_null_cells = F.filter(
        indexed_cells,
        lambda cell: (cell["position"] >= len(key_cols)) & cell[value_col].isNotNull(),
    )
    key_fields = (
        F.get("fields", index).alias(column) for index, column in enumerate(key_cols)
    )
    lines = records.where("record_no > 0").select(
        *key_fields, non_null_cells.alias("filled")
    )
    long_df = skew_safe_join(
        lines.select(*key_cols, F.inline_outer("filled")), header, ["position"]
    )
    return long_df.select(
        *(F.col(column.name).cast(column.dataType) for column in schema)
    )


def _encode_csv_field(df: DataFrame, column: str) -> Column:
    """Encode a column per RFC 4180. Null becomes an empty field, and an empty string a pair of quotes."""
    is_timestamp = dict(df.dtypes)[column] == "timestamp"
    text = (
        F.date_format(column, TIMESTAMP_FORMAT)
        if is_timestamp
        else F.col(column).cast("string")
    )
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(
        F.when(text.rlike(r'[",\r\n]|\A\z'), quoted), text, F.lit("")
    ).alias(column)


def _decode_csv_field(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).when(field != "", field)
