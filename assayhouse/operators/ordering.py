"""Skew-safe row numbering and running aggregates over ordered groups of any size.

A plain window function processes a whole group in one task. Here the rows are first range-partitioned into
evenly sized chunks. Windows run within each chunk, and the contribution of earlier chunks is carried over
from one partial aggregate per group and chunk.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayhouse.operators.keyed import skew_safe_join
from assayhouse.session import checkpoint

# Spark applies a per-group limit before the shuffle up to this size (windowGroupLimitThreshold).
_MAX_PUSHDOWN_LIMIT = 1000


@dataclass(frozen=True)
class OrderedRows:
    """Rows grouped by ``keys`` and sorted by ``order``, which must be unique within a group."""

    chunks: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]
    n_chunks: int

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> "OrderedRows":
        """Range-partition ``df`` into chunks. Boundaries are sampled, so a checkpoint keeps them stable."""
        partitioned = df.repartitionByRange(*keys, *order)
        # ``_whole`` is a constant grouping key, which puts all rows in one group when there are no keys.
        chunks = checkpoint(
            partitioned.withColumns(
                {"_chunk": F.spark_partition_id(), "_whole": F.lit(True)}
            )
        )
        return cls(chunks, keys, order, chunks.rdd.getNumPartitions())

    def with_position(
        self, output_col: str, within: Sequence[str] = ()
    ) -> "OrderedRows":
        """Add a 1-based row number per group. ``within`` lists additional grouping columns."""
        return self._with_earlier(
            output_col,
            F.sum,
            F.lit(1),
            lambda local, carry: _null_safe_add(local, carry) + 1,
            within,
        )

    def with_sum_before(self, output_col: str, value: Column | str) -> "OrderedRows":
        """Add the sum of ``value`` over the group's preceding rows, or 0 for its first row."""
        return self._with_earlier(output_col, F.sum, value, _null_safe_add)

    def with_max_before(self, output_col: str, value: Column | str) -> "OrderedRows":
        """Add the maximum ``value`` over the group's preceding rows.

        Pass a struct that starts with the sort columns to get the previous row, as ``lag`` would.
        """
        return self._with_earlier(output_col, F.max, value, F.greatest)

    def with_min_after(self, output_col: str, value: Column | str) -> "OrderedRows":
        """Add the minimum non-null ``value`` over the group's following rows.

        ``order`` must contain only column names.
        """
        return self._with_earlier(output_col, F.min, value, F.least, backwards=True)

    def where(self, condition: Column) -> "OrderedRows":
        """Filter rows without repartitioning."""
        return replace(self, chunks=self.chunks.where(condition))

    def rows(self) -> DataFrame:
        """Return the DataFrame with all added columns and without the internal helper columns."""
        return self.chunks.drop("_chunk", "_whole")

    def _with_earlier(
        self,
        output_col: str,
        aggregate: Callable[[Column | str], Column],
        value: Column | str,
        combine: Callable[[Column, Column], Column],
        within: Sequence[str] = (),
        backwards: bool = False,
    ) -> "OrderedRows":
        group_keys = [*self.keys, *within, "_whole"]
        chunk_keys = [*group_keys, "_chunk"]
        chunk_order, *order = (
            F.desc(key) if backwards else key for key in ("_chunk", *self.order)
        )
        preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
        local_agg = aggregate(value).over(
            preceding.partitionBy(chunk_keys).orderBy(*order)
        )
        df = self.chunks.withColumn("_near", local_agg)
        carry = F.lit(None)
        if self.n_chunks > 1:
            carry_agg = aggregate("_summary").over(
                preceding.partitionBy(group_keys).orderBy(chunk_order)
            )
            partial_aggs = self.chunks.groupBy(chunk_keys).agg(
                aggregate(value).alias("_summary")
            )
            carry_df = partial_aggs.select(*chunk_keys, carry_agg.alias("_far")).where(
                F.isnotnull("_far")
            )
            # Only a chunk's first group can continue from an earlier chunk, so ``carry_df`` has at most one row
            # per chunk and is safe to broadcast. That bound does not hold when ``within`` subdivides the groups.
            df = skew_safe_join(
                df, carry_df if within else F.broadcast(carry_df), chunk_keys
            )
            carry = F.col("_far")
        result = combine(F.col("_near"), carry).alias(output_col)
        return replace(self, chunks=df.select(*self.chunks.columns, result))


def with_position(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per group, or across all rows if ``keys`` is empty."""
    return OrderedRows.of(df, keys, order).with_position(output_col).rows()


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    position_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1, without shuffling a whole hot key to one task."""
    if limit > _MAX_PUSHDOWN_LIMIT:
        numbered = with_position(df, keys, order, position_col)
    else:
        numbered = df.withColumn(
            position_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    return numbered.where(F.col(position_col) <= limit).withColumn(
        position_col, F.col(position_col).cast("int")
    )


def with_sequential_ids(
    df: DataFrame, id_col: str, existing: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Assign consecutive ids, starting after the maximum ``id_col`` value in ``existing``."""
    max_id = existing.agg(F.max(id_col)).first()[0] or 0
    return with_position(df, [], order, id_col).withColumn(
        id_col, F.col(id_col) + max(max_id, 0)
    )


def with_recent_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value_col: str,
    window_size: int,
    output_col: str,
    block_size: int = 4096,
) -> DataFrame:
    """Add an array of the non-null values in the group's last ``window_size`` rows, including the current row.

    Windows run within blocks of consecutive rows. Each block's trailing rows are replicated into the next
    block so that windows can span the boundary.
    """
    rows_per_block = max(block_size, window_size)
    primary_block = F.expr(f"_position div {rows_per_block}")
    block_ids = F.sequence(
        primary_block, F.expr(f"(_position + {window_size - 1}) div {rows_per_block}")
    )
    rolling_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy("_position")
        .rowsBetween(1 - window_size, 0)
    )
    return (
        with_position(df, keys, order, "_position")
        .withColumn("_block", F.explode(block_ids))
        .withColumn(output_col, F.collect_list(value_col).over(rolling_window))
        .where(F.col("_block") == primary_block)
        .drop("_position", "_block")
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))
