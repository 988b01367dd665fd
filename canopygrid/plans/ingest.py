"""Jobs that ingest raw points and LAS deliveries into clean tables and quarantine invalid input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from canopygrid.functions.numeric import finite_or_null
from canopygrid.joins import join_dimension
from canopygrid.layouts import PARTITION_COLUMN, ClusteredTable, PartitionedTable
from canopygrid.operators.cells import (
    TILE_KEYS,
    has_position,
    is_ground_or_vegetation,
    clean_points,
)
from canopygrid.operators.strays import has_finite_position, with_outlier_flag
from canopygrid.schemas import TABLE_SCHEMAS
from canopygrid.scratch import materialise
from canopygrid.session import parts_side_by_side
from canopygrid.sources import las
from canopygrid.sources.listing import get_rejected_files
from canopygrid.sources.tables import Source, read_points, read_table
from canopygrid.store import Output, Store

_POINT_COUNT_COLUMNS = ["n_rows", "n_rejected", "n_stored", "n_no_z", "n_usable"]
_CLEAN_PART, _REJECTED_PART = range(2)


def ingest_points(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Load raw points into a clean table and return per-tile row counts for reconciliation.

    Writes ``lidar_points``, with invalid elevations set to null, and ``quarantine``, containing
    rows without a valid position. Tiles in ``source`` overwrite their existing rows; other stored
    tiles are unchanged.
    """
    points = read_points(spark, source)
    files = read_table(spark, source, "lidar_files")
    has_valid_position = has_position()
    counts = points.groupBy("tile_id").agg(
        count("*").alias("n_rows"),
        count_if(~has_valid_position).alias("n_rejected"),
        count_if(has_valid_position).alias("n_stored"),
        count_if(has_valid_position & finite_or_null("z").isNull()).alias("n_no_z"),
        count_if(has_valid_position & is_ground_or_vegetation()).alias("n_usable"),
    )
    reconciliation = (
        files.select("tile_id", lit(True).alias("listed"))
        .join(counts, "tile_id", "full")
        .fillna({"listed": False, **dict.fromkeys(_POINT_COUNT_COLUMNS, 0)})
    )
    reason = expr(
        "IF(x IS NULL OR y IS NULL, 'position_missing', 'position_not_finite')"
    )
    tables = {
        "lidar_points": clean_points(points),
        "quarantine": points.filter(~has_valid_position).withColumn("reason", reason),
    }

    store, partitions = Store(spark, output), None
    if "lidar_points" in store:
        reconciliation = materialise(reconciliation)
        partitions = store.parts_of("lidar_points", reconciliation)
        for table_name, df in tables.items():
            unchanged_rows = join_dimension(
                store.read(table_name, partitions),
                reconciliation.select("tile_id"),
                TILE_KEYS,
                "left_anti",
            )
            tables[table_name] = df.unionByName(unchanged_rows)
    store.publish(
        account=reconciliation,
        **{
            table_name: ClusteredTable(df, TILE_KEYS, replacing=partitions)
            for table_name, df in tables.items()
        },
    )
    return store.read("account")


def decode_las_files(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Decode the LAS files in ``las_deliveries`` into one row per point.

    Writes ``points``, and ``refused`` with the rejection reason for each invalid delivery. Invalid
    deliveries are skipped entirely, since a truncated file would leave a gap that looks like real
    data.
    """
    deliveries = read_table(spark, source, "las_deliveries")
    validated_deliveries = las.validate_deliveries(deliveries)
    store = Store(spark, output)
    store.publish(
        points=las.decode_deliveries(validated_deliveries),
        refused=get_rejected_files(validated_deliveries, "delivery_id"),
    )
    return store.read("points")


def remove_stray_echoes(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    metres: float = 3.0,
    min_neighbours: int = 3,
) -> DataFrame:
    """Remove isolated returns, such as birds, that would distort a cell's min or max elevation.

    A point is an outlier if fewer than ``min_neighbours`` other distinct positions in its tile lie
    within ``metres``. Writes clean points to ``lidar_points``, so the output can be any job's
    source, and outliers and invalid rows to ``quarantine``. Returns all points with finite
    coordinates, with outliers flagged in ``stray``.
    """
    points = read_points(spark, source)
    flagged_points = with_outlier_flag(points, metres, min_neighbours)
    is_clean = has_finite_position() & ~col("stray")
    points_with_partition = flagged_points.withColumn(
        PARTITION_COLUMN, when(is_clean, _CLEAN_PART).otherwise(_REJECTED_PART)
    )
    store = Store(spark, output)
    # Write both partitions in one pass, then build the quarantine from the small rejected one.
    with parts_side_by_side(spark):
        store.put(
            "lidar_points",
            PartitionedTable(
                points_with_partition.drop("stray"), col(PARTITION_COLUMN)
            ),
        )
    rejected = store.take_out("lidar_points", [_REJECTED_PART])
    reason = when(has_finite_position(), "stray").otherwise("not_finite")
    store.publish(quarantine=rejected.withColumn("reason", reason))
    columns = TABLE_SCHEMAS["lidar_points"].names
    inliers = store.read("lidar_points").select(*columns, lit(False).alias("stray"))
    outliers = (
        store.read("quarantine").filter("reason = 'stray'").select(*columns, lit(True))
    )
    return inliers.union(outliers)
