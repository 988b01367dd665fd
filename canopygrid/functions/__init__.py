"""Row-level column expressions for grids, rasters and file names."""
