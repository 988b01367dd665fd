"""Shared scratch space for intermediate tables, below ``spark.checkpoint.dir``."""

from __future__ import annotations

import atexit
import contextlib
import functools
import re
import uuid
from collections.abc import Callable, Iterator
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from canopygrid.files import Location, escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Each process keeps all its scratch tables in its own unique directory.
_PROCESS_FOLDER = f"canopygrid-{uuid.uuid4().hex}"
_current_folder = ContextVar("scratch folder", default=_PROCESS_FOLDER)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path accessible to all executors."""
    return f"{_get_scratch_root(spark)}/{_current_folder.get()}/{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch space and read it back.

    This truncates the lineage in a way that survives executor loss, avoids recomputation across
    branches of a plan, and gives the optimiser accurate size statistics.
    """
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession))


def materialise_and_clean_up(
    spark: SparkSession, work: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of ``work`` and delete its intermediate scratch tables."""
    result_path = new_scratch_path(spark)
    with passing_scratch(spark):
        return _write_and_reload(work(), result_path)


@contextlib.contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that this thread created inside the context."""
    scratch_dir = f"{_PROCESS_FOLDER}/{uuid.uuid4().hex}"
    token = _current_folder.set(scratch_dir)
    try:
        yield
    finally:
        _current_folder.reset(token)
        Location(spark, _get_scratch_root(spark)).remove(scratch_dir)


def release_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch tables, invalidating any DataFrames that depend on them."""
    Location(spark, _get_scratch_root(spark)).remove(_PROCESS_FOLDER)


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the warehouse in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _use_warehouse_as_scratch(spark)


@functools.cache
def _use_warehouse_as_scratch(spark: SparkSession) -> str:
    """Return the warehouse URI and register scratch cleanup at process exit.

    Users do not expect scratch tables to be left in the warehouse.
    """
    warehouse = Location(spark, spark.conf.get("spark.sql.warehouse.dir"))
    atexit.register(warehouse.remove, _PROCESS_FOLDER)
    return warehouse.uri
