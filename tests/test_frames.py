"""Test that `semi_join_wide_rows` matches a semi-join and shuffles wide rows only when needed."""

import pytest
from pyspark.sql import functions as F

from tailwatch.frames import semi_join_wide_rows


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    ("n_listed", "moves"), [(0, False), (9, False), (100, True), (195, False)]
)
def test_shuffles_only_when_matched_and_unmatched_sets_are_large(
    spark, monkeypatch, n_listed, moves
):
    monkeypatch.setattr("tailwatch.frames._MAX_BROADCAST_BYTES", 2000)
    path_col = F.when(F.col("id") > 0, F.concat(F.lit("f"), "id")).alias("path")
    wide_df = spark.range(200, numPartitions=1).select("id", path_col)
    keys_df = spark.range(n_listed)
    matched_df = semi_join_wide_rows(
        wide_df, keys_df.union(keys_df).select(path_col), "path"
    )
    rows = matched_df.select("id", F.spark_partition_id().alias("task")).collect()
    assert sorted(row.id for row in rows) == list(range(1, n_listed))
    assert any(row.task for row in rows) == moves
