"""Tests that the skew helpers return correct results and spread hot keys across partitions."""

import random

from pyspark.sql import functions as F

from tailwatch.frames import create_local_df
from tailwatch.skew import (
    repartition_with_salt,
    salted_left_join,
    repeat_rows,
    add_running_totals,
)
from tests.support import assert_same_rows, to_sorted_tuples


def largest_partition_share(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def make_skewed_df(spark):
    key = F.when(F.col("id") % 10 < 8, 0).when(F.col("id") % 10 == 8, F.col("id") % 100)
    return spark.range(4000).withColumn("key", key)


def test_salted_left_join_matches_left_join_and_spreads_hot_key(spark, as_on_a_cluster):
    skewed_df = make_skewed_df(spark)
    lookup_df = create_local_df(
        spark, [(0, "hot"), (8, "cold"), (9, "unasked")], "key long, fact string"
    )
    joined_df = salted_left_join(skewed_df, ["key"], [lookup_df], spread_by=["id"])
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    assert largest_partition_share(joined_df.where("fact = 'hot'")) < 0.2


def test_repartition_with_salt_splits_only_hot_key(spark, as_on_a_cluster):
    repartitioned_df = repartition_with_salt(
        make_skewed_df(spark).dropna(), "key", spread_by="id"
    )
    partition_counts_df = (
        repartitioned_df.select("key", F.spark_partition_id())
        .distinct()
        .groupBy("key")
        .count()
    )
    n_partitions = dict(partition_counts_df.collect())
    assert n_partitions.pop(0) > 4
    assert set(n_partitions.values()) == {1}
    assert repartitioned_df.count() == 3600


def test_repeat_rows_numbers_copies_and_spreads_them_across_partitions(
    spark, as_on_a_cluster
):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    counts_df = create_local_df(
        spark, [("one", 1), ("many", 1_000_001)], "name string, n long"
    )
    repeated_df = repeat_rows(counts_df, "n")
    summary_df = repeated_df.groupBy("name").agg(F.count("*"), F.sum("copy_no"))
    assert to_sorted_tuples(summary_df) == [
        ("many", 1_000_001, sum(range(1_000_001))),
        ("one", 1, 0),
    ]
    assert largest_partition_share(repeated_df) < 0.3


def test_running_totals_accumulate_across_blocks(spark):
    rng = random.Random(2)
    rows = [
        (key, t, t // 7, rng.choice([None, -3, 1, 8]))
        for key in "ab"
        for t in range(40)
    ]
    df = create_local_df(spark, rows, "key string, t int, block int, x int")
    df = df.withColumn("y", F.col("x"))
    result_df = add_running_totals(df, ["key"], "t", "block", sums=["x"], maxima=["y"])

    def values_up_to(key, max_t):
        return [x for k, t, _, x in rows if k == key and t <= max_t and x is not None]

    expected = [
        (
            key,
            t,
            sum(values_up_to(key, t)),
            max(values_up_to(key, t), default=None),
            sum(values_up_to(key, 99)),
        )
        for key, t, *_ in rows
    ]
    assert_same_rows(
        result_df.select("key", "t", "running_x", "running_y", "total_x"), expected
    )
