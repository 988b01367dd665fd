"""Readers for the input tables and for GeoJSON, LAS and GeoTIFF files."""
