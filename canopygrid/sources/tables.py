"""Read input tables using their declared schemas.

A job's ``source`` is one of the following:

- a folder containing ``<table>.parquet`` for each table the job reads;
- the output folder of upstream jobs, where height rasters serve as ``height_rasters`` and
  ``height_pixels``, and rasters with scene bands as ``scenes`` and ``scene_pixels``;
- a list of such folders, where each table is read from the first folder that contains it;
- a mapping from table names to DataFrames or paths. A path may point to a Parquet file, folder or
  glob, ORC or CSV files (detected by extension), an output folder, or a table within one.
"""

from __future__ import annotations

import functools
import os
import posixpath
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from canopygrid.files import Location
from canopygrid.schemas import (
    TABLE_SCHEMAS,
    TIMESTAMPED_POINTS_SCHEMA,
    SchemaError,
    validate_schema,
)
from canopygrid.sources import products
from canopygrid.store import COMMITS_DIR, Store

Folder = str | os.PathLike
Source = Folder | Sequence[Folder] | Mapping[str, Folder | DataFrame]


def resolve_table(spark: SparkSession, source: Source, name: str) -> str | DataFrame:
    """Resolve a table name to its path or DataFrame in ``source``."""
    if isinstance(source, Mapping):
        if name not in source:
            raise KeyError(f"this job also reads the table {name}")
        if isinstance(table_ref := source[name], DataFrame):
            return table_ref
        return (
            posixpath.join(table_ref, name)
            if _is_output_folder(spark, table_ref)
            else os.fspath(table_ref)
        )
    *candidates, fallback = [source] if isinstance(source, Folder) else source
    folder = next(
        (path for path in candidates if _has_table(spark, path, name)), fallback
    )
    return posixpath.join(
        folder, name if _is_output_folder(spark, folder) else f"{name}.parquet"
    )


def find_output_table(
    spark: SparkSession, table_ref: str | DataFrame
) -> tuple[Store, str] | None:
    """Return the store and table name if ``table_ref`` is in an output folder, otherwise None."""
    if isinstance(table_ref, DataFrame) or table_ref.endswith(
        (".parquet", ".orc", ".csv")
    ):
        return None
    root, table = posixpath.split(table_ref.rstrip("/"))
    return (
        (Store(spark, root or "."), table)
        if _is_output_folder(spark, root or ".")
        else None
    )


def read_table(
    spark: SparkSession, source: Source, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table's declared columns; raise ``SchemaError`` if one is missing or mistyped."""
    schema = schema or TABLE_SCHEMAS[name]
    table_ref = resolve_table(spark, source, name)
    if isinstance(table_ref, DataFrame):
        df = table_ref
    elif table_ref.endswith(".csv"):
        df = _read_csv(spark, table_ref, schema)
    elif table_ref.endswith(".orc"):
        df = spark.read.orc(table_ref)
    elif output := find_output_table(spark, table_ref):
        store, table = output
        df = (
            products.read_as_input_table(store, table)
            if products.can_substitute_table(*output)
            else store.read(table)
        )
    else:
        # Spark would read a missing Parquet column as nulls, so validate the stored schema first.
        validate_schema(name, _read_parquet_schema(spark, table_ref), schema)
        return spark.read.schema(schema).parquet(table_ref)
    validate_schema(name, df.schema, schema)
    return df.select(*schema.names)


def read_points(spark: SparkSession, source: Source) -> DataFrame:
    """Read the ``lidar_points`` table, including ``scanned_at`` if present."""
    try:
        return read_table(spark, source, "lidar_points", TIMESTAMPED_POINTS_SCHEMA)
    except SchemaError:
        return read_table(spark, source, "lidar_points")


def read_tables(spark: SparkSession, source: Source, *names: str) -> list[DataFrame]:
    """Read several tables, in the order given."""
    return [read_table(spark, source, name) for name in names]


def get_fingerprints(spark: SparkSession, source: Source, *names: str) -> list[str]:
    """Return a fingerprint of each table's current state, so jobs can detect stale results."""
    return [_fingerprint(spark, resolve_table(spark, source, name)) for name in names]


def _fingerprint(spark: SparkSession, table_ref: str | DataFrame) -> str:
    if isinstance(table_ref, DataFrame):
        return f"DataFrame {table_ref.semanticHash()} of {spark.sparkContext.applicationId}"
    if (
        output := find_output_table(spark, table_ref)
    ) and products.can_substitute_table(*output):
        table_ref = f"{output[0].root}/{COMMITS_DIR}"
    return Location(spark, table_ref).fingerprint()


def _is_output_folder(spark: SparkSession, folder: Folder) -> bool:
    return Location(spark, folder).is_folder(COMMITS_DIR)


def _has_table(spark: SparkSession, folder: Folder, name: str) -> bool:
    if _is_output_folder(spark, folder):
        return name in (store := Store(spark, folder)) or products.can_substitute_table(
            store, name
        )
    return f"{name}.parquet" in Location(spark, folder).names("")


def _read_parquet_schema(spark: SparkSession, path: str) -> StructType:
    location = Location(spark, path)
    if location.is_file():
        return _get_cached_file_schema(spark, path, location.fingerprint())
    return spark.read.parquet(path).schema


@functools.lru_cache(maxsize=64)
def _get_cached_file_schema(
    spark: SparkSession, path: str, fingerprint: str
) -> StructType:
    """Return a single file's schema, cached until the file's ``fingerprint`` changes."""
    return spark.read.parquet(path).schema


def _read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files, matching columns by header name. A value of the wrong type fails the job."""
    csv_schema = spark.read.csv(path, header=True).schema
    read_schema = StructType(
        [schema[f.name] if f.name in schema.names else f for f in csv_schema]
    )
    return spark.read.csv(
        path, read_schema, header=True, enforceSchema=False, mode="FAILFAST"
    )
