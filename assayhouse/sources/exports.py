"""CSV and JSON Lines exports that round-trip losslessly. Each export is a new directory of part files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Escape quotes by doubling them (RFC 4180), and preserve leading and trailing whitespace.
_CSV_DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": TIMESTAMP_FORMAT,
}
# With an unused null sentinel (a Unicode noncharacter), an empty cell reads as null and "" as an empty string.
_CSV_READ_OPTIONS = _CSV_DIALECT | {"multiLine": True, "nullValue": "\uffff"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV with a header in every part file."""
    df.write.options(**_CSV_DIALECT).csv(path, header=True)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export, matching its columns to ``schema`` by position."""
    return spark.read.options(**_CSV_READ_OPTIONS).csv(path, schema=schema, header=True)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write JSON Lines, keeping null fields and leaving non-ASCII text unescaped."""
    df.write.json(path, ignoreNullFields=False, timestampFormat=TIMESTAMP_FORMAT)


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read well-formed JSON Lines, inferring the schema if none is given. A missing path raises an error."""
    return spark.read.json(path, schema=schema, mode="FAILFAST")
