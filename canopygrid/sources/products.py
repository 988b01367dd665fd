"""Expose the rasters published by an upstream job as input tables for downstream jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from canopygrid.schemas import BANDS, HEIGHT_BANDS, TABLE_SCHEMAS
from canopygrid.sinks.rasters import Rasters, read_rasters
from canopygrid.store import Store

# The header and data tables that rasters with these bands can substitute for.
_TABLES_BY_BANDS = {
    HEIGHT_BANDS: ("height_rasters", "height_pixels"),
    BANDS: ("scenes", "scene_pixels"),
    ("ndvi",): ("ndvi_rasters",),
}


def can_substitute_table(store: Store, table_name: str) -> bool:
    """Return whether the store lacks an input table but has rasters that can substitute for it."""
    bands = tuple(store.notes.get("bands", ()))
    return table_name not in store and table_name in _TABLES_BY_BANDS.get(bands, ())


def read_as_input_table(store: Store, table_name: str) -> DataFrame:
    """Read the store's raster headers or pixels, keyed by the id column of ``table_name``."""
    rasters = with_single_key(read_rasters(store), TABLE_SCHEMAS[table_name].names[0])
    return (
        rasters.headers
        if "affine" in TABLE_SCHEMAS[table_name].names
        else rasters.pixels
    )


def with_single_key(rasters: Rasters, key: str) -> Rasters:
    """Re-key rasters by one ``key`` column: their existing id, or a hash of their composite key.

    Headers without a positive width are dropped. The rest get a ``file_path``, defaulting to the
    export file name, and a ``modified_at``, defaulting to null.
    """
    key_hash = shiftrightunsigned(
        xxhash64(*(col(k).cast("bigint") for k in rasters.keys)), 1
    )
    raster_id = col(rasters.keys[0]) if len(rasters.keys) == 1 else key_hash
    header_cols = rasters.headers.columns
    path_cols = [name for name in ("raster_path", "file_path") if name in header_cols]
    new_cols = {
        key: raster_id,
        "file_path": coalesce(
            *path_cols, concat(concat_ws("_", *rasters.keys), lit(".tif"))
        ),
        "modified_at": expr(
            "modified_at" if "modified_at" in header_cols else "timestamp(NULL)"
        ),
    }
    headers = rasters.headers.filter("width_px > 0").withColumns(new_cols)
    return Rasters(
        [key], rasters.bands, headers, rasters.pixels.withColumn(key, raster_id)
    )
