"""File name expressions: glob matching, acquisition time parsing and output naming."""

from __future__ import annotations

import fnmatch

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_substr,
    replace,
    substring,
    substring_index,
    try_make_timestamp,
)

from canopygrid.functions.numeric import ColumnOrName

# Default input globs for the folder jobs: point clouds, finished rasters and scenes.
POINT_FILE_GLOB = "*[!HN1].LAZ"
FINISHED_RASTER_GLOB = "*[!empty].tif"
CROPPED_SCENE_GLOB = "201[8|9]*cropped.tif"

# Maps each product to its (source suffix, output suffix).
OUTPUT_SUFFIXES = {
    "cell_grid": (".LAZ", ".parquet"),
    "height_raster": (".LAZ", ".tif"),
    "enriched_scene": (".tif", "_ndvi_height.tif"),
    "ndvi_raster": (".tif", "_ndvi_only.tif"),
    "ndvi_height_stack": (".tif", "_height.tif"),
}


def file_name(path: ColumnOrName = "file_path") -> Column:
    """Return the basename of a path."""
    return substring_index(path, "/", -1)


def name_matches(pattern: str, path: ColumnOrName = "file_path") -> Column:
    """Check whether the file name matches a glob with ``*``, ``?``, ``[..]`` or ``[!..]``.

    Matching is case-sensitive. Brackets match a single character: ``*[!old].tif`` excludes every
    name whose stem ends in o, l or d, not just those that end in "old".
    """
    # Java's \Z, unlike Python's, would also match before a trailing newline.
    regex = fnmatch.translate(pattern).removesuffix(r"\Z")
    return file_name(path).rlike(rf"\A{regex}\z")


def output_path(product: str, path: ColumnOrName = "file_path") -> Column:
    """Derive a product's output path or name by replacing every occurrence of the source suffix."""
    source_suffix, output_suffix = OUTPUT_SUFFIXES[product]
    return replace(path, lit(source_suffix), lit(output_suffix))


def acquisition_time(path: ColumnOrName = "file_path") -> Column:
    """Parse the file name's ``yyyyMMdd_HHmmss`` prefix as UTC; null if missing or invalid."""
    prefix = regexp_substr(file_name(path), lit(r"\A(?!0000)\d{8}_\d{4}[0-5]\d"))
    spans = [(1, 4), (5, 2), (7, 2), (10, 2), (12, 2), (14, 2)]
    components = [
        substring(prefix, start, length).cast("int") for start, length in spans
    ]
    return try_make_timestamp(*components, lit("UTC"))
