"""Read and write rasters stored as a ``pixels`` table and a ``headers`` table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from canopygrid.layouts import ClusteredTable, Table
from canopygrid.store import Store

PIXEL_KEY = ("pix_row", "pix_col")

_IMPORTED_TABLES = (("scenes", "scene_pixels"), ("height_rasters", "height_pixels"))


@dataclass(frozen=True)
class Rasters:
    """A collection of rasters, identified by the ``keys`` columns in both tables.

    ``bands`` lists the pixel columns that hold samples, in band order. Each header has the raster's
    ``width_px``, ``height_px``, ``srid``, ``affine``, ``band_count``, ``sample_bits`` and
    optionally ``nodata``. Missing pixels are treated as nodata.
    """

    keys: Sequence[str]
    bands: Sequence[str]
    headers: DataFrame
    pixels: DataFrame


def publish_rasters(
    store: Store, rasters: Rasters, *, gathered: bool = False, **tables: Table
) -> DataFrame:
    """Commit rasters together with any additional tables, and return the stored pixel table.

    Pixels are clustered so that each raster can be read individually. See ``ClusteredTable`` for
    ``gathered``.
    """
    pixels = ClusteredTable(
        rasters.pixels, (*rasters.keys, *PIXEL_KEY), gathered=gathered
    )
    store.put_all(pixels=pixels, headers=rasters.headers, **tables)
    store.commit(raster_keys=list(rasters.keys), bands=list(rasters.bands))
    return store.read("pixels")


def read_rasters(store: Store) -> Rasters:
    """Read the rasters published by a job, or the scenes or height rasters from an import."""
    if "bands" in store.notes:
        keys = store.notes["raster_keys"]
        bands = store.notes["bands"]
        return Rasters(keys, bands, store.read("headers"), store.read("pixels"))
    imported = [tables for tables in _IMPORTED_TABLES if tables[0] in store]
    if not imported:
        raise FileNotFoundError(f"no complete rasters in {store.root}")
    if len(imported) > 1:
        raise ValueError(
            f"{store.root} holds both scenes and height rasters; import them apart"
        )
    headers, pixels = map(store.read, imported[0])
    key, *bands = pixels.drop(*PIXEL_KEY).columns
    return Rasters([key], bands, headers, pixels)
