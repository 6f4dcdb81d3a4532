"""Access tables by name under one root directory.

A table is either read-only plain Parquet at ``<root>/<name>.parquet`` or a stored table at ``<root>/<name>``.
The first write to a plain table creates a stored table seeded from it.
"""

import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from assayhouse import schemas
from assayhouse.session import configure_session, new_scratch_path
from assayhouse.sources import files
from assayhouse.sources.stored_table import StoredTable


def table_path(root: str, name: str) -> str:
    """Return the path of a plain table under ``root``, which may be a Parquet file or directory."""
    return files.join(root, f"{name}.parquet")


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Read input tables with their declared schemas. A missing table raises an error."""
    configure_session(spark)
    return [
        (
            Warehouse(spark, root).read(name)
            if files.exists(spark, files.join(root, name, "versions"))
            else spark.read.schema(schemas.INPUT_SCHEMAS[name]).parquet(
                table_path(root, name)
            )
        )
        for name in names
    ]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table."""
    return read_tables(spark, root, name)[0]


def open_table(
    spark: SparkSession, name: str, path: str, seed: str | StoredTable | None = None
) -> StoredTable:
    """Open the stored table at ``path`` with the schema, key and file format configured for ``name``."""
    return StoredTable(
        spark,
        path,
        schema=schemas.get_stored_schema(name),
        key=schemas.TABLE_KEYS.get(name, ()),
        seed=seed,
        file_format="json" if name in schemas.JSON_TABLES else "parquet",
        days_of=schemas.DAY_PARTITION_COLUMNS.get(name),
        sorted_by=schemas.SORT_ORDERS.get(name, ()),
    )


@dataclass(frozen=True)
class Warehouse:
    """The tables that jobs read and write.

    Input tables missing from ``root`` are seeded from those under ``base``, which are neither copied nor
    modified. ``inputs`` overrides tables by name with DataFrames, such as one read from a landing directory.
    Catalog namespaces start with ``namespace_prefix``, so that warehouses can share a catalog.
    If ``use_snapshots`` is false, jobs ignore snapshot pins and use only the dataset registry.
    """

    spark: SparkSession
    root: str
    base: str | None = None
    inherited: Collection[str] = tuple(schemas.INPUT_SCHEMAS)
    inputs: Mapping[str, DataFrame] = field(default_factory=dict)
    namespace_prefix: str = ""
    use_snapshots: bool = True

    def __post_init__(self) -> None:
        if self.base and not files.exists(self.spark, self.base):
            raise FileNotFoundError(self.base)

    @classmethod
    def scratch(cls, spark: SparkSession, base: str, **kwargs) -> "Warehouse":
        """Create a scratch warehouse in the shared directory, where jobs can run without modifying ``base``."""
        prefix = f"scratch_{uuid.uuid4().hex[:12]}_"
        return cls(
            spark, new_scratch_path(spark), base, namespace_prefix=prefix, **kwargs
        )

    def path(self, *parts: str) -> str:
        """Return an absolute path under the root."""
        return files.plain(self.spark, files.join(self.root, *parts))

    def new_folder(self, subdir: str) -> str:
        """Return a unique path under ``subdir``, for output that is visible only once a table references it."""
        return self.path(subdir, uuid.uuid4().hex)

    def table(self, name: str) -> StoredTable:
        """Open the named table, which need not exist yet."""
        return open_table(
            self.spark, name, files.join(self.root, name), self._seed(name)
        )

    def read(self, name: str) -> DataFrame:
        """The current rows of a table. An input table that does not exist yet is empty."""
        return self.inputs[name] if name in self.inputs else self.table(name).read()

    def require(self, name: str) -> DataFrame:
        """Read a table that must exist, since reading it as empty would wrongly fail or score a whole queue."""
        if name not in self.inputs and not self.table(name).exists():
            raise FileNotFoundError(
                f"{self.root} has no table {name}, and no files were given in its place"
            )
        return self.read(name)

    def _seed(self, name: str) -> str | StoredTable | None:
        if files.exists(self.spark, table_path(self.root, name)):
            return table_path(self.root, name)
        return (
            Warehouse(self.spark, self.base).table(name)
            if self.base and name in self.inherited
            else None
        )
