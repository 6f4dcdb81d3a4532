"""Register stored data in the catalog as external tables, without copying rows."""

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from assayhouse.sources import files
from assayhouse.sources.stored_table import StoredTable


def register_external_table(
    spark: SparkSession, name: str, data_dir: str, schema: StructType, base_dir: str
) -> None:
    """Create the table ``namespace.table`` over a Parquet directory, or update its location if it exists.

    A missing namespace is created under ``base_dir``.
    """
    table = _ensure_table(
        spark, name, schema, base_dir, f"LOCATION {_quote_string_literal(data_dir)}"
    )
    spark.sql(f"ALTER TABLE {table} SET LOCATION {_quote_string_literal(data_dir)}")
    spark.catalog.refreshTable(table)


def register_partitioned_table(stored_table: StoredTable, name: str) -> None:
    """Register an append-only table with one partition per segment, and drop stale partitions."""
    seed_files = [
        path
        for path in stored_table.segments()[:1]
        if files.is_file(stored_table.spark, path)
    ]
    if seed_files:
        # A partition must be a directory, so copy a single-file seed into one, preserving its layout.
        stored_table.adopt_seed()
        raw_table = StoredTable(stored_table.spark, stored_table.path)
        raw_table.replace_segments(seed_files, raw_table.read_segments(seed_files))
    storage_ddl = f"PARTITIONED BY (segment string) LOCATION {_quote_string_literal(files.join(stored_table.path, 'segments'))}"
    table = _ensure_table(
        stored_table.spark,
        name,
        stored_table.read().schema,
        stored_table.path,
        storage_ddl,
    )
    _sync_partitions(stored_table.spark, table, stored_table.segments())


def _ensure_table(
    spark: SparkSession, name: str, schema: StructType, base_dir: str, storage_ddl: str
) -> str:
    """Create the namespace, table and columns if they are missing, and return the quoted table name."""
    *namespace, table_name = (_quote_identifier(part) for part in name.split("."))
    if not namespace:
        raise ValueError(f"expected namespace.table, got {name!r}")
    table = ".".join([*namespace, table_name])
    location = _quote_string_literal(files.join(base_dir, "namespace"))
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {'.'.join(namespace)} LOCATION {location}"
    )
    if not spark.catalog.tableExists(table):
        spark.sql(
            f"CREATE TABLE {table} ({schema.toNullable().toDDL()}) USING parquet {storage_ddl}"
        )
        return table
    existing_columns = spark.table(table).columns
    new_columns = StructType(
        [field for field in schema.toNullable() if field.name not in existing_columns]
    )
    if new_columns.fields:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({new_columns.toDDL()})")
    return table


def _sync_partitions(
    spark: SparkSession, table: str, segment_dirs: Sequence[str]
) -> None:
    expected = {sha256(path.encode()).hexdigest()[:16]: path for path in segment_dirs}
    existing = {
        row[0].removeprefix("segment=")
        for row in spark.sql(f"SHOW PARTITIONS {table}").collect()
    }
    to_add = [
        f"PARTITION (segment = '{key}') LOCATION {_quote_string_literal(expected[key])}"
        for key in expected.keys() - existing
    ]
    to_drop = [
        f"PARTITION (segment = {_quote_string_literal(key)})"
        for key in existing - expected.keys()
    ]
    if to_add:
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(to_add)}")
    if to_drop:
        spark.sql(f"ALTER TABLE {table} DROP {', '.join(to_drop)}")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
