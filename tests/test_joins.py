"""Tests that lookups match a plain join with or without broadcasting, and spread hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from tallyhouse import settings
from tallyhouse.operators.joins import Lookup
from tests.support import LARGE_DATA_CONF, assert_tables_equal, override_conf


@pytest.fixture
def facts(spark):
    join_key = F.when(F.col("id") % 2 == 0, 7).when(
        F.col("id") % 101 > 0, F.col("id") % 1000
    )
    return spark.range(0, 8000, numPartitions=8).withColumn("key", join_key)


@pytest.fixture
def labels(spark):
    return spark.range(600).select(
        F.col("id").cast("int").alias("key"), F.hex("id").alias("label")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(any_scale, facts, labels, how):
    assert_tables_equal(
        Lookup(labels, "key").join(facts, how), facts.join(labels, "key", how)
    )


def test_hot_key_is_spread_across_partitions(spark, facts, labels):
    with override_conf(spark, LARGE_DATA_CONF):
        partition_sizes = (
            Lookup(labels, "key")
            .join(facts)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert max(row["count"] for row in partition_sizes) < 8000 / 4


def test_string_length_counts_towards_broadcast_threshold(spark):
    with override_conf(spark, {settings.MAX_BROADCAST_BYTES_KEY: "1000"}):
        assert Lookup(spark.range(3).withColumn("text", F.lit("x")), "id").is_small
        assert not Lookup(
            spark.range(3).withColumn("text", F.lit("x" * 400)), "id"
        ).is_small
