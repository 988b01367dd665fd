"""Writers for rasters (as tables or GeoTIFF files) and vector files."""
