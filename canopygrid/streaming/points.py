"""Streaming jobs that update tables as lidar point files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, unix_seconds

from canopygrid.areas import AreaPartitionedTable
from canopygrid.functions.numeric import finite_or_null, floor_div
from canopygrid.operators.cells import (
    GROUND_CLASS,
    TILE_KEYS,
    TILE_CELL_KEYS,
    VEGETATION_CLASS,
    cell_grid,
    has_position,
    merge_cells,
)
from canopygrid.schemas import TIMESTAMPED_POINTS_SCHEMA
from canopygrid.sources.tables import Source
from canopygrid.store import Output, Store
from canopygrid.streaming.batches import (
    FILES_PER_BATCH,
    apply_batches,
    read_file_stream,
)


def stream_cell_grid(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Incrementally update the one-metre height grid and per-cell point counts in ``cells``."""
    store = Store(spark, output)

    def merge(combined_df: DataFrame) -> DataFrame:
        return merge_cells(combined_df, TILE_KEYS, F.sum("n_points").alias("n_points"))

    def process_batch(points_df: DataFrame) -> None:
        cells_df = cell_grid(points_df, count("*").alias("n_points"))
        AreaPartitionedTable(store, "cells", TILE_CELL_KEYS).upsert(cells_df, merge)

    stream_df = read_file_stream(store, source, "lidar_points", files_per_batch)
    apply_batches(stream_df, store, process_batch, follow)
    return store.read("cells")


def stream_scan_progress(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Count lidar returns per tile and minute of flight, to detect sparse ground returns early.

    Upserts into ``minutes``. Late rows update their event-time window, however late they arrive.
    """
    store = Store(spark, output)
    keys = ("tile_id", "minute_start")
    count_conditions = {
        "n_points": lit(True),
        "n_ground": col("classification") == GROUND_CLASS,
        "n_veg": col("classification") == VEGETATION_CLASS,
        "n_broken": ~has_position() | finite_or_null("z").isNull(),
    }

    def merge(combined_df: DataFrame) -> DataFrame:
        return combined_df.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in count_conditions)
        )

    def process_batch(points_df: DataFrame) -> None:
        minute_start = expr(
            "timestamp_seconds(60 * floor(unix_seconds(scanned_at) / 60))"
        )
        minute_counts_df = (
            points_df.filter("scanned_at IS NOT NULL")
            .withColumn("minute_start", minute_start)
            .groupBy(*keys)
            .agg(
                *(
                    count_if(condition).alias(name)
                    for name, condition in count_conditions.items()
                )
            )
        )
        hour = floor_div(unix_seconds("minute_start"), 3600)
        AreaPartitionedTable(store, "minutes", keys, [hour]).upsert(
            minute_counts_df, merge
        )

    stream_df = read_file_stream(
        store, source, "lidar_points", files_per_batch, TIMESTAMPED_POINTS_SCHEMA
    )
    apply_batches(stream_df, store, process_batch, follow)
    return store.read("minutes")
