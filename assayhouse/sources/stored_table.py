"""A directory-based table with atomic writes.

Each write goes to a new subdirectory, a *segment*, and is committed only once a small version file lists it::

    silver/segments/00000000-5f0c.../part-*.parquet
    silver/versions/00000002.json

An interrupted write is therefore invisible, and a DataFrame read earlier stays valid while the table changes.
Files are never overwritten or deleted. Concurrency control is optimistic: a write fails if another writer has
changed the table since it was last read.
"""

import re
import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assayhouse.operators.keyed import get_latest_records, skew_safe_join
from assayhouse.session import configure_session
from assayhouse.sources import files

# Compact small writes, such as micro-batches, once this many consecutive segments total at most this size.
MERGED_SEGMENTS, MAX_MERGED_BYTES = 16, 1024**3
# Segment names start with their position in the table, so later changes sort after earlier ones.
_SEGMENT_NAME_PATTERN = r"/segments/([0-9]{8}-[0-9a-f]{32}(?:/day=[^/]+)?)(?:/[^/]+)?$"


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    segments: list[str] = field(default_factory=list)
    schema: dict | None = None
    stream_batches: dict[str, int] = field(default_factory=dict)


class StoredTable:
    """An append-only table or, with a ``key``, a merge-on-read table that returns the latest row per key.

    The table is initialized from ``seed``, another table or a Parquet path, which is read in place and never
    modified. Writes may add columns, which are null in older rows. Every write returns its rows as stored.

    With ``days_of``, writes are partitioned by the date of that timestamp column, one segment per day, so that
    expired days can be dropped whole. Files are sorted by ``sorted_by`` for data skipping on those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        schema: str | None = None,
        key: Sequence[str] = (),
        seed: "str | StoredTable | None" = None,
        file_format: str = "parquet",
        days_of: str | None = None,
        sorted_by: Sequence[str] = (),
    ):
        self.spark = configure_session(spark)
        self.path = files.qualify_path(spark, path)
        self.key = list(key)
        self._declared_schema = schema
        self._seed = seed
        self._format = file_format
        self._days_of = days_of
        self._sorted_by = list(sorted_by)
        self._last_read: int | None = None
        self._last_seen = 0

    def segments(self, since: date = date.min) -> list[str]:
        """Return the current segment paths, oldest first, excluding day partitions before ``since``."""
        return [
            path
            for path in self._version().segments
            if not "" < _parse_segment_date(path) < since.isoformat()
        ]

    def unused_segments(self) -> list[str]:
        """List directories of replaced or interrupted writes, safe to delete once no job is using the table."""
        referenced = {
            directory
            for path in self.segments()
            for directory in (path, path.partition("/day=")[0])
        }
        write_dirs, day_dirs = (
            files.matches(self.spark, f"{self.path}/segments/*{suffix}")
            for suffix in ("", "/day=*")
        )
        return sorted(
            {
                *write_dirs,
                *(
                    path
                    for path in day_dirs
                    if path.partition("/day=")[0] in referenced
                ),
            }
            - referenced
        )

    def exists(self) -> bool:
        """Return whether the table has been seeded or written to."""
        return bool(self.segments())

    def size_in_bytes(self) -> int:
        """Return the total storage size of the current segments."""
        return self._size(self.segments())

    def segments_holding(self, keys: DataFrame) -> list[str]:
        """Return the segments containing a row that matches ``keys`` on all columns of ``keys``."""
        segments = self.segments()
        segment_keys = (
            self.read_segments(segments)
            .select(*keys.columns, _segment_name_column())
            .distinct()
        )
        matched_df = (
            segment_keys.join(keys, keys.columns, "left_semi")
            .select("_segment")
            .distinct()
        )
        segment_names = {row[0] for row in matched_df.collect()}
        return [
            path
            for path in segments
            if "".join(re.findall(_SEGMENT_NAME_PATTERN, path)) in segment_names
        ]

    def read(self) -> DataFrame:
        """The rows as of now. A table that does not exist yet is empty if its schema is declared."""
        version = self._version()
        self._last_read = version.number
        return self._rows(version, version.segments)

    def read_segments(self, segments: Sequence[str]) -> DataFrame:
        """Read the rows stored in the given segments."""
        version = self._version()
        self._last_read = self._last_read or version.number
        return self._rows(version, segments)

    def adopt_seed(self) -> None:
        """Commit the seed as the first version, so that the table can be opened without passing ``seed``."""
        version = self._version()
        if version.number == 0 and version.segments:
            self._commit(
                replace(version, number=1, schema=self._schema(version).jsonValue())
            )

    def append(
        self,
        df: DataFrame,
        stream_batch: tuple[str, int] | None = None,
        day: date | None = None,
    ) -> DataFrame:
        """Append rows, skipping the write if its ``(stream id, batch number)`` is already committed.

        With ``day``, all rows are written to that day's partition. No row may be later than ``day``.
        """
        version = self._merge_small_segments()
        stream_batches = dict([stream_batch] if stream_batch else [])
        if any(
            number <= version.stream_batches.get(stream_id, -1)
            for stream_id, number in stream_batches.items()
        ):
            return self._scan(version, [])
        return self._write(version, version.segments, df, stream_batches, day)

    def missing(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` that match no stored row on ``columns``."""
        if not self.exists():
            return df
        return skew_safe_join(
            df, self.read().select(*columns).distinct(), columns, "left_anti"
        )

    def upsert(self, df: DataFrame) -> DataFrame:
        """Insert or replace whole rows by key. Keys must be unique within ``df``."""
        if not self.key:
            raise ValueError(f"{self.path} has no key")
        return self.append(df)

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Replace all rows. The previous version stays readable until the new one is committed."""
        return self._write(_TableVersion(self._version().number), [], df)

    def replace_segments(
        self, old_segments: Collection[str], df: DataFrame
    ) -> DataFrame:
        """Replace the given segments of an append-only table with ``df``, leaving the others unchanged."""
        version = self._version()
        return self._write(
            version, [path for path in version.segments if path not in old_segments], df
        )

    def compact(self) -> DataFrame:
        """Rewrite the current rows as one segment of evenly sized files."""
        return self._write(self._version(), [], self.read().hint("rebalance"))

    def _merge_small_segments(self) -> _TableVersion:
        version = self._version()
        retained_segments = version.segments[:-MERGED_SEGMENTS]
        candidates = version.segments[-MERGED_SEGMENTS:]
        spans_days = len(set(map(_parse_segment_date, candidates))) > 1
        if (
            len(candidates) < MERGED_SEGMENTS
            or spans_days
            or self._size(candidates) > MAX_MERGED_BYTES
        ):
            return version
        self._write(
            version,
            retained_segments,
            self._rows(version, candidates).hint("rebalance"),
        )
        return self._version()

    def _size(self, segments: Sequence[str]) -> int:
        return sum(files.size_in_bytes(self.spark, path) for path in segments)

    def _version(self) -> _TableVersion:
        # Version numbers are contiguous, so an exponential search finds the latest without listing them all.
        number, step = self._last_seen, 1
        while step:
            version_exists = files.exists(self.spark, self._version_file(number + step))
            number, step = (
                (number + step, 2 * step) if version_exists else (number, step // 2)
            )
        self._last_seen = number
        if number:
            return _TableVersion(
                **files.read_json(self.spark, self._version_file(number))
            )
        if isinstance(self._seed, StoredTable):
            return replace(self._seed._version(), number=0)
        return _TableVersion(
            segments=[files.qualify_path(self.spark, self._seed)] if self._seed else []
        )

    def _version_file(self, number: int) -> str:
        return files.join(self.path, "versions", f"{number:08d}.json")

    def _schema(self, version: _TableVersion) -> StructType:
        if version.schema:
            return StructType.fromJson(version.schema)
        if self._declared_schema:
            return StructType.fromDDL(self._declared_schema)
        return (
            self.spark.read.parquet(*version.segments).schema
            if version.segments
            else StructType()
        )

    def _rows(self, version: _TableVersion, segments: Sequence[str]) -> DataFrame:
        if not self.key or len(segments) < 2:
            return self._scan(version, segments)
        # The oldest segment is usually by far the largest, so use an anti join to avoid shuffling it.
        base_df = self._scan(version, segments[:1])
        updates_df = self._scan(version, segments[1:])
        unchanged_df = base_df.join(updates_df, self.key, "left_anti").select(
            base_df.columns
        )
        if len(segments) > 2:
            updates_df = get_latest_records(
                updates_df, self.key, [_segment_name_column()]
            )
        return unchanged_df.unionByName(updates_df)

    def _scan(self, version: _TableVersion, segments: Sequence[str]) -> DataFrame:
        schema = self._schema(version)
        if not schema.fields:
            raise FileNotFoundError(f"no table at {self.path}")
        return self.spark.read.schema(schema).format(self._format).load(list(segments))

    def _write(
        self,
        version: _TableVersion,
        retained_segments: list[str],
        df: DataFrame,
        stream_batches: dict[str, int] | None = None,
        day: date | None = None,
    ) -> DataFrame:
        number = version.number + 1
        schema = _merge_schemas(self._schema(version), df.schema)
        segment_dir = files.join(
            self.path, "segments", f"{len(retained_segments):08d}-{uuid.uuid4().hex}"
        )
        new_segments = self._save(df, segment_dir, day)
        written_df = (
            self.spark.read.schema(schema).format(self._format).load(new_segments)
        )
        segments = (
            retained_segments
            if retained_segments and written_df.isEmpty()
            else [*retained_segments, *new_segments]
        )
        if segments != version.segments:
            new_version = _TableVersion(
                number,
                segments,
                schema.jsonValue(),
                version.stream_batches | (stream_batches or {}),
            )
            self._commit(new_version)
        return written_df

    def _save(self, df: DataFrame, segment_dir: str, day: date | None) -> list[str]:
        partition_columns = (
            {"day": F.coalesce(F.lit(day), F.to_date(self._days_of))}
            if self._days_of
            else {}
        )
        output_df = df.withColumns(partition_columns)
        if self._sorted_by:
            output_df = output_df.sortWithinPartitions(
                *partition_columns, *self._sorted_by
            )
        output_df.write.save(
            segment_dir,
            self._format,
            partitionBy=list(partition_columns),
            ignoreNullFields=False,
        )
        return (
            partition_columns
            and sorted(files.matches(self.spark, files.join(segment_dir, "day=*")))
        ) or [segment_dir]

    def _commit(self, version: _TableVersion) -> None:
        if self._last_read not in (None, version.number - 1):
            raise FileExistsError(
                f"another job wrote to {self.path} in the meantime; start this one again"
            )
        files.create_json(
            self.spark, self._version_file(version.number), asdict(version)
        )
        self._last_read = None


def _parse_segment_date(segment: str) -> str:
    """Return a segment's ISO partition date, or an empty string if it is not partitioned by day."""
    return "".join(re.findall(r"/day=([0-9-]+)$", segment))


def _segment_name_column() -> Column:
    """Return a column with the name of each row's source segment, empty for a plain Parquet seed."""
    return F.regexp_extract("_metadata.file_path", _SEGMENT_NAME_PATTERN, 1).alias(
        "_segment"
    )


def _merge_schemas(
    stored_schema: StructType, incoming_schema: StructType
) -> StructType:
    """Extend ``stored_schema`` with the new columns of ``incoming_schema``. Type changes raise ``TypeError``."""
    columns = {column.name: column for column in stored_schema}
    for column in incoming_schema.toNullable():
        existing = columns.setdefault(column.name, column)
        if existing.simpleString() != column.simpleString():
            raise TypeError(
                f"cannot write {column.simpleString()} to a column {existing.simpleString()}"
            )
    return StructType(list(columns.values()))


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored table, falling back to plain Parquet. A missing path raises an error."""
    table = StoredTable(spark, path)
    return table.read() if table.exists() else spark.read.parquet(str(path))
