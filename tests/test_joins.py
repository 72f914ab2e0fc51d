"""Test that salted joins match native joins and spread skewed keys across partitions."""

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id, when

from idpair.operators.bags import COPIES_COL, expand_bag
from idpair.operators.fan_out import fan_out_join
from idpair.operators.joins import (
    balanced_join,
    detect_skewed_keys,
    lookup_join,
    semi_join,
    prepare_lookup_join,
    anti_join,
)
from idpair.session import settings
from tests.comparison import count_row_occurrences

NUM_ROWS = 90_000
NUM_TASKS = 32


@pytest.fixture
def fixed_tasks(spark, no_broadcasts):
    conf = {
        "spark.sql.shuffle.partitions": str(NUM_TASKS),
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, conf):
        yield


@pytest.fixture
def left(spark):
    keys = [1] * 9 + [2] * 4 + [None] * 4 + [3, 4]
    return spark.createDataFrame(
        [(key, n % 2) for n, key in enumerate(keys)], "key int, a int"
    )


@pytest.fixture
def right(spark):
    keys = [1, 1, None, 5, 2**40] + [2] * 5 + [3] * 6
    return spark.createDataFrame(
        [(key, n % 3) for n, key in enumerate(keys)], "key long, b int"
    )


def make_skewed_df(spark, skewed_key):
    """Return a single-column DataFrame of integers with every third replaced by ``skewed_key``."""
    df = spark.range(0, NUM_ROWS, numPartitions=NUM_TASKS)
    return df.select(when(df.id % 3 == 0, skewed_key).otherwise(df.id).alias("key"))


def assert_partitions_balanced(df, expected_count):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == expected_count
    assert max(partition_sizes) < expected_count / 10


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_native_join(left, right, as_if_huge, how):
    assert detect_skewed_keys(left, ["key"]) is not None
    assert count_row_occurrences(
        lookup_join(left, [right], ["key"], how)
    ) == count_row_occurrences(left.join(right, "key", how))


@pytest.mark.parametrize("extra", ["struct(map('a', a))", "parse_json(string(a))"])
def test_salting_supports_map_and_variant_columns(left, right, as_if_huge, extra):
    joined_df = lookup_join(left.withColumn("extra", expr(extra)), [right], ["key"])
    assert count_row_occurrences(joined_df.drop("extra")) == count_row_occurrences(
        left.join(right, "key", "left")
    )


def test_balanced_join_matches_native_join(left, right, as_if_huge):
    assert count_row_occurrences(
        balanced_join(left, right, ["key"])
    ) == count_row_occurrences(left.join(right, "key"))


def test_anti_join_matches_native_join(left, right, as_if_huge):
    assert count_row_occurrences(
        anti_join(left, right, ["key"])
    ) == count_row_occurrences(left.join(right, "key", "left_anti"))


def test_uniform_keys_are_not_detected_as_skewed(spark):
    assert detect_skewed_keys(spark.range(NUM_ROWS), ["id"]) is None


@pytest.mark.parametrize("key", [0, None])
def test_duplicate_rows_with_skewed_key_are_spread_across_partitions(
    spark, fixed_tasks, key
):
    lookup_df = spark.range(NUM_ROWS).toDF("key")
    assert_partitions_balanced(
        lookup_join(make_skewed_df(spark, key), [lookup_df], ["key"]), NUM_ROWS
    )


def test_skewed_right_key_is_spread_across_partitions(spark, fixed_tasks):
    joined_df = balanced_join(
        spark.range(NUM_ROWS).toDF("key"), make_skewed_df(spark, 0), ["key"]
    )
    assert_partitions_balanced(joined_df, NUM_ROWS)


def test_expand_bag_spreads_copies_across_partitions(spark, fixed_tasks):
    counts = {
        "many": 1_000_003,
        "block": 4096,
        "block and one": 4097,
        "one": 1,
        None: 2,
    }
    expanded_df = expand_bag(
        spark.createDataFrame(counts.items(), f"name string, {COPIES_COL} long")
    )
    assert dict(expanded_df.groupBy("name").count().collect()) == counts
    assert_partitions_balanced(expanded_df, sum(counts.values()))


def test_semi_join_matches_native_join(left, right, as_if_huge):
    assert count_row_occurrences(
        semi_join(left, right, ["key"])
    ) == count_row_occurrences(left.join(right, "key", "left_semi"))


def test_prepared_lookup_join_matches_native_join(left, right, as_if_huge):
    assert count_row_occurrences(
        prepare_lookup_join(left, ["key"])(right)
    ) == count_row_occurrences(left.join(right, "key"))


def test_fan_out_join_matches_chained_left_joins(left, right, as_if_huge):
    left = left.withColumn("key", left.key.cast("long"))
    third_df = right.toDF("key", "c")
    expected_df = left.join(right, "key", "left").join(third_df, "key", "left")
    assert count_row_occurrences(
        fan_out_join(left, [right, third_df], "key")
    ) == count_row_occurrences(expected_df)


def test_null_keys_are_spread_across_partitions_when_no_other_key_is_skewed(
    spark, fixed_tasks
):
    df = spark.range(NUM_ROWS)
    lookup_df = spark.range(NUM_ROWS).toDF("key")
    df = df.withColumn("key", when(df.id % 3 > 0, df.id))
    assert_partitions_balanced(
        fan_out_join(df, [lookup_df], "key", all_light=True, null_rows=NUM_ROWS / 3),
        NUM_ROWS,
    )


def test_skew_detection_does_not_limit_key_count(spark, as_if_huge):
    df = spark.range(6000).select((col("id") % 1500).alias("key"))
    with settings(spark, {"spark.sql.shuffle.partitions": "100"}):
        assert df.filter(detect_skewed_keys(df, ["key"])).count() == 6000
