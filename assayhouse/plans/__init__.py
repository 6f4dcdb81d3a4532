"""Predefined queries. Each takes a SparkSession and a directory of Parquet tables and returns a DataFrame.

The input directory is never modified. Queries that wrap a job or stream do a dry run: they execute it in a
scratch warehouse seeded with the input tables and return what it wrote there.
"""

from datetime import UTC, datetime

# Default as-of timestamp for time-dependent queries.
AS_OF = datetime(2025, 4, 1, tzinfo=UTC)
