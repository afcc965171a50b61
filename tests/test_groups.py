"""Tests that repartitioning by key preserves all rows and separates the skewed keys that would overload a task."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.groups import repartition_unskewed_keys
from tests.support import LARGE_DATA_CONF, assert_tables_equal, override_conf


@pytest.mark.parametrize("hot_key", [7, None])
def test_hot_key_is_excluded_from_repartitioning(spark, hot_key):
    df = spark.range(8000).withColumn(
        "key", F.when(F.col("id") % 5 > 0, F.col("id") % 1000).otherwise(hot_key)
    )
    with override_conf(spark, LARGE_DATA_CONF):
        repartitioned_df, skewed_df = repartition_unskewed_keys(df, "key")
        assert_tables_equal(repartitioned_df.unionByName(skewed_df), df)
        assert (
            repartitioned_df.select("key").intersect(skewed_df.select("key")).isEmpty()
        )
        partition_sizes = (
            repartitioned_df.groupBy(F.spark_partition_id()).count().collect()
        )
    assert (
        len(partition_sizes) == 7
        and max(row["count"] for row in partition_sizes) < 1.5 * 8000 / 8
    )


def test_uniform_keys_are_all_repartitioned(spark):
    with override_conf(spark, LARGE_DATA_CONF):
        repartitioned_df, skewed_df = repartition_unskewed_keys(spark.range(8000), "id")
        assert (repartitioned_df.count(), skewed_df.count()) == (8000, 0)


def test_repartitioned_output_is_not_coalesced(spark):
    assert (
        repartition_unskewed_keys(spark.range(8000), "id")[0].rdd.getNumPartitions()
        == 8
    )
