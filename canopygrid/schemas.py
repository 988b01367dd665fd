"""Required input table schemas and schema validation."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# EPSG code of the projected CRS, in metres, used for all coordinates.
GRID_SRID = 28992

# Band columns in the scene and height raster pixel tables.
BANDS = ("b1", "b2", "b3", "b4")
HEIGHT_BANDS = ("code",)

_LONG = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_TEXT, _TIME = StringType(), TimestampType()


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong data type."""


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, dtype) for name, dtype in column_types.items()]
    )


_POINT_FIELDS = dict(
    tile_id=_LONG, x=_DOUBLE, y=_DOUBLE, z=_DOUBLE, classification=_INT
)
_RASTER_HEADER_FIELDS = dict(
    site_id=_LONG,
    file_path=_TEXT,
    width_px=_INT,
    height_px=_INT,
    srid=_INT,
    affine=_build_schema(**dict.fromkeys("abcdef", _DOUBLE)),
    modified_at=_TIME,
)

TABLE_SCHEMAS = {
    "lidar_points": _build_schema(**_POINT_FIELDS),
    "lidar_files": _build_schema(
        tile_id=_LONG, site_id=_LONG, survey=_INT, file_path=_TEXT, modified_at=_TIME
    ),
    "las_deliveries": _build_schema(
        delivery_id=_LONG, site_id=_LONG, file_path=_TEXT, file_bytes=BinaryType()
    ),
    "height_rasters": _build_schema(raster_id=_LONG, **_RASTER_HEADER_FIELDS),
    "height_pixels": _build_schema(
        raster_id=_LONG, pix_row=_INT, pix_col=_INT, code=_INT
    ),
    "scenes": _build_schema(
        scene_id=_LONG, **_RASTER_HEADER_FIELDS, band_count=_INT, sample_bits=_INT
    ),
    "scene_pixels": _build_schema(
        scene_id=_LONG, pix_row=_INT, pix_col=_INT, **dict.fromkeys(BANDS, _INT)
    ),
    "ndvi_rasters": _build_schema(ndvi_id=_LONG, **_RASTER_HEADER_FIELDS),
    "ndvi_lines": _build_schema(ndvi_id=_LONG, pix_row=_INT, samples=ArrayType(_INT)),
    "crop_shapes": _build_schema(
        shape_id=_LONG, site_id=_LONG, file_path=_TEXT, geojson=_TEXT
    ),
    "crop_list": _build_schema(scene=_TEXT, height_raster=_TEXT, boundary=_TEXT),
    "field_plots": _build_schema(
        plot_id=_LONG, site_id=_LONG, x=_DOUBLE, y=_DOUBLE, cover=_TEXT
    ),
}

# ``scanned_at`` is required only by jobs that use flight timestamps.
TIMESTAMPED_POINTS_SCHEMA = _build_schema(**_POINT_FIELDS, scanned_at=_TIME)


def validate_schema(
    table: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise ``SchemaError`` listing every expected column that is missing or has the wrong type."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in expected_schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        # Timestamps stored without a time zone are read as UTC.
        elif actual_types[field.name].removesuffix("_ntz") != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"table {table}: {'; '.join(errors)}")
