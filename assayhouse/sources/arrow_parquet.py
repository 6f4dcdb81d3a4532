"""Parquet writer that encodes files with Arrow on the executors.

Spark's native Parquet writer encodes arrays one element at a time, which is slow for rows with thousands of
elements. Arrow encodes whole columns.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assayhouse.session import create_literal_df
from assayhouse.sources import files

# Each task buffers one file in memory and rolls over to a new file at this size.
TARGET_FILE_BYTES = 16 * 1024**2
_PARQUET_MAGIC = "PAR1"


def write_expanded(
    df: DataFrame,
    expand_batch: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: StructType,
    output_dir: str,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Apply ``expand_batch`` to each batch of ``df``, write the output to a new directory and read it back.

    Every batch that ``expand_batch`` yields must have the columns of ``schema``, and becomes one row group.
    """
    spark = df.sparkSession
    arrow_schema = to_arrow_schema(schema.toNullable())

    def encode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_groups = chain.from_iterable(map(expand_batch, batches))
        for first in row_groups:
            yield pa.record_batch(
                {
                    "content": [
                        _encode_file(
                            chain([first], row_groups), arrow_schema, file_bytes
                        )
                    ]
                }
            )

    # The first task writes a file even if it has no rows, so give it a valid schema-only Parquet file.
    empty_file_df = create_literal_df(
        spark, [[_encode_file([], arrow_schema, file_bytes)]], "content binary"
    )
    encoded_df = empty_file_df.union(df.mapInArrow(encode_files, "content binary"))
    # Spark's text sink writes bytes unchanged, supports any file system and commits each task atomically.
    # It appends a line separator to every row, which here supplies the trailing Parquet magic bytes.
    writer = encoded_df.select(F.col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(output_dir, compression="none", lineSep=_PARQUET_MAGIC)
    files.rename_text_parts(spark, output_dir, ".parquet")
    return spark.read.schema(schema).parquet(output_dir)


def _encode_file(
    row_groups: Iterable[pa.RecordBatch], schema: pa.Schema, file_bytes: int
) -> bytes:
    """Encode row groups until the file reaches ``file_bytes``, omitting the trailing magic bytes."""
    # Dictionary encoding and statistics would double array write time, and zstd alone compresses arrays well.
    scalar_columns = [
        field.name for field in schema if not pa.types.is_nested(field.type)
    ]
    options = {
        "compression": "zstd",
        "use_dictionary": scalar_columns,
        "write_statistics": scalar_columns,
    }
    buffer = pa.BufferOutputStream()
    with pq.ParquetWriter(buffer, schema, **options) as writer:
        for row_group in row_groups:
            writer.write_batch(row_group.select(schema.names).cast(schema))
            if buffer.tell() >= file_bytes:
                break
    return buffer.getvalue()[: -len(_PARQUET_MAGIC)].to_pybytes()
