"""Tests that bucketing preserves values, removes duplicates and bounds partition sizes."""

from __future__ import annotations

from pyspark.sql.functions import spark_partition_id

from canopygrid.lots import deduplicate_and_cluster_pixels
from tests.compare import assert_same_rows
from tests.task_metrics import create_small_batch_session


def test_deduplicates_skewed_pixels_into_bounded_partitions(spark):
    ids_df = create_small_batch_session(spark, 4000).range(
        -50_000, 160_000, numPartitions=3
    )
    pixels_df = ids_df.selectExpr("greatest(id, 0) AS n").selectExpr(
        "1L AS scene_id",
        "n DIV 400 AS pix_row",
        "n % 400 AS pix_col",
        "nullif(n % 7, 0) AS b4",
    )
    deduplicated_df = deduplicate_and_cluster_pixels(pixels_df, ["scene_id"], 160_000)
    actual = deduplicated_df.withColumn("task", spark_partition_id()).toArrow()
    assert_same_rows(actual.drop_columns("task"), pixels_df.distinct())
    assert actual["task"].to_pandas().value_counts().max() < 25_000
