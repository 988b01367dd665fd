"""List the files under a directory and assign ids to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    regexp_replace,
    regexp_substr,
    shiftrightunsigned,
    substr,
    substring_index,
    when,
    xxhash64,
)

from canopygrid.files import Location, escape_glob
from canopygrid.functions.numeric import ColumnOrName
from canopygrid.functions.paths import file_name, name_matches


def list_files(
    spark: SparkSession, input_dir: str, pattern: str, key: str, *extra_columns: Column
) -> DataFrame:
    """Recursively list the files whose names match ``pattern``, without reading their contents.

    Returns ``key``, ``site_id``, ``file_path``, ``file_length`` and ``modified_at``. The ``key``
    column holds the file's numeric stem (as in ``123.tif``) if that number is unique, and otherwise
    a hash of its path relative to ``input_dir``. ``site_id`` is the name of the first subdirectory
    in that path if numeric, and otherwise its hash. Files directly in ``input_dir`` have site 0.

    ``extra_columns`` can reference the relative path (``below``) and the file bytes (``content``).
    """
    root = Location(spark, input_dir).uri.rstrip("/")
    files = (
        spark.read.load(escape_glob(root), "binaryFile", recursiveFileLookup=True)
        .filter(name_matches(pattern, "path"))
        .withColumn("below", substr("path", lit(len(root) + 2)))
        .withColumn(
            "number",
            _parse_numeric_id(regexp_replace(file_name("path"), r"\.[^.]*\z", "")),
        )
    )
    unique_ids = files.groupBy("number").agg(
        expr("IF(count(*) = 1, number, NULL) AS own_number")
    )
    site_dir = substring_index("below", "/", 1)
    site_id = coalesce(_parse_numeric_id(site_dir), _hash_to_id(site_dir))
    # Replace null join keys with a path hash to avoid skew from files with non-numeric names.
    keyed_files = files.withColumn("number", coalesce("number", _hash_to_id("below")))
    return keyed_files.join(unique_ids, "number", "left").select(
        coalesce("own_number", _hash_to_id("below")).alias(key),
        when(site_dir != col("below"), site_id).otherwise(0).alias("site_id"),
        col("path").alias("file_path"),
        col("length").alias("file_length"),
        col("modificationTime").alias("modified_at"),
        *extra_columns,
    )


def get_rejected_files(validated: DataFrame, key: str) -> DataFrame:
    """Return the id, ``file_path`` and rejection ``reason`` of each file with a ``defect``."""
    return validated.filter("defect IS NOT NULL").selectExpr(
        key, "file_path", "defect AS reason"
    )


def _parse_numeric_id(name: Column) -> Column:
    return regexp_substr(name, lit(r"\A-?\d+\z")).try_cast("bigint")


def _hash_to_id(name: ColumnOrName) -> Column:
    """Hash a name to an id, kept non-negative because ids are used in exported file names."""
    return shiftrightunsigned(xxhash64(name), 1)
