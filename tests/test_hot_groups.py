"""Ordered aggregations and joins match native Spark results while spreading a hot key across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from assayhouse.operators.keyed import fan_out_join, get_latest_records, skew_safe_join
from assayhouse.operators.ordering import (
    OrderedRows,
    top_n_per_key,
    with_sequential_ids,
    with_recent_values,
)
from assayhouse.session import create_literal_df
from tests.support import (
    collect_sorted_dicts,
    get_executed_plan,
    session_settings,
    values,
)

ORDER_COLUMNS = ["time", "id"]


def window_by_key():
    return Window.partitionBy("key").orderBy(ORDER_COLUMNS)


@pytest.fixture
def rows(spark, as_on_a_cluster):
    rng = random.Random(1)
    keys = ["hot"] * 6 + ["a", "b", None]
    times = [None, 5, 5, 5, 1, 9]
    data = [
        (i, rng.choice(keys), rng.choice(times), rng.choice([None, *range(50)]))
        for i in range(600)
    ]
    return create_literal_df(
        spark, data, "id bigint, key string, time int, value bigint"
    )


def test_hot_key_is_split_into_balanced_chunks(rows):
    sizes = values(
        OrderedRows.of(rows, ["key"], ORDER_COLUMNS).chunks.groupBy("_chunk").count(),
        "count",
    )
    assert len(sizes) == 8
    assert max(sizes) < 2 * 600 / 8


def test_running_aggregates_match_native_windows(rows):
    preceding_window = window_by_key().rowsBetween(Window.unboundedPreceding, -1)
    expected = rows.withColumns(
        {
            "position": F.row_number().over(window_by_key()),
            "sum": F.zeroifnull(F.sum("value").over(preceding_window)),
            "max": F.max("value").over(preceding_window),
            "min": F.min("value").over(
                window_by_key().rowsBetween(1, Window.unboundedFollowing)
            ),
        }
    )
    actual = (
        OrderedRows.of(rows, ["key"], ORDER_COLUMNS)
        .with_position("position")
        .with_sum_before("sum", "value")
        .with_max_before("max", "value")
        .with_min_after("min", "value")
    )
    assert collect_sorted_dicts(actual.rows()) == collect_sorted_dicts(expected)


def test_global_and_per_key_positions_match_row_number(rows):
    actual = (
        OrderedRows.of(rows, [], ORDER_COLUMNS)
        .with_position("overall")
        .with_position("own", within=["key"])
    )
    row_numbers = {
        "overall": F.row_number().over(Window.orderBy(ORDER_COLUMNS)),
        "own": F.row_number().over(window_by_key()),
    }
    assert collect_sorted_dicts(actual.rows()) == collect_sorted_dicts(
        rows.withColumns(row_numbers)
    )


@pytest.mark.parametrize("block_size", [1, 7, 4096])
def test_recent_values_span_block_boundaries(rows, block_size):
    expected = rows.withColumn(
        "recent", F.collect_list("value").over(window_by_key().rowsBetween(-4, 0))
    )
    actual = with_recent_values(
        rows, ["key"], ORDER_COLUMNS, "value", 5, "recent", block_size
    )
    assert collect_sorted_dicts(actual) == collect_sorted_dicts(expected)


def test_sequential_ids_start_after_max_existing_id(rows):
    numbered_df = with_sequential_ids(
        rows.select(F.col("id").alias("old")), "id", rows, ["old"]
    )
    assert values(numbered_df, "old", "id") == [
        (old_id, old_id + 600) for old_id in range(600)
    ]


def test_top_n_and_latest_records_reduce_rows_before_shuffle(rows):
    assert "row_number(), 3, Partial" in get_executed_plan(
        top_n_per_key(rows, ["key"], ["id"], 3, "place")
    )
    assert "partial_max_by" in get_executed_plan(
        get_latest_records(rows, ["key"], ["id"])
    )


def test_top_n_per_key_supports_large_n(spark, as_on_a_cluster):
    top_df = top_n_per_key(
        spark.range(5000).withColumn("key", F.col("id") % 2),
        ["key"],
        ["id"],
        1500,
        "place",
    )
    assert values(top_df, "id", "place") == [(i, i // 2 + 1) for i in range(3000)]


@pytest.mark.parametrize("has_many_users", [True, False])
def test_fan_out_join_spreads_hot_key_across_tasks(spark, rows, has_many_users):
    small_df = create_literal_df(
        spark, [("hot", 1), ("a", 2), ("a", 3), ("unused", 4)], "key string, item int"
    )
    join_args = (
        (rows, small_df, ["key"], "id", "item")
        if has_many_users
        else (small_df, rows, ["key"], "item", "id")
    )
    joined = fan_out_join(*join_args)
    expected = rows.join(small_df, "key")
    assert collect_sorted_dicts(
        joined.select(expected.columns)
    ) == collect_sorted_dicts(expected)
    partition_ids = values(
        joined.select("key", F.spark_partition_id().alias("task")).where("key = 'hot'"),
        "task",
    )
    assert len(set(partition_ids)) >= min(2, spark.sparkContext.defaultParallelism // 2)


def test_join_with_aggregate_splits_skewed_partition(spark, as_on_a_cluster):
    facts = spark.range(0, 60_000, numPartitions=8).select(
        F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id")).alias("key"),
        F.xxhash64("id").alias("payload"),
    )
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, low_skew_thresholds):
        joined = skew_safe_join(facts, facts.groupBy("key").count(), ["key"])
        assert "skew=true" in get_executed_plan(joined)
        assert joined.where("count = 40001").count() == 40_001
