"""Spark session configuration and execution helpers."""

from __future__ import annotations

import contextlib
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A pixel can take less than a byte on disk, so default-sized splits would hold too many rows.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "512k",
    # Rows are already grouped by output partition, so skip the extra sort before writing.
    _MAX_WRITERS_CONF: "8",
    # Recording the Python call site of every column costs more than planning most jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the jobs. Results do not depend on these settings."""
    builder = SparkSession.builder.appName("canopygrid")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextlib.contextmanager
def parts_side_by_side(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent file writers to avoid sorting rows by output partition.

    Intended for tables with few partitions. A writer limit already set on the session is preserved.
    """
    with contextlib.ExitStack() as stack:
        if spark.conf.get(_MAX_WRITERS_CONF, None) is None:
            spark.conf.set(_MAX_WRITERS_CONF, DEFAULT_SETTINGS[_MAX_WRITERS_CONF])
            stack.callback(spark.conf.unset, _MAX_WRITERS_CONF)
        yield


def spread(work: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows that are small but expensive to process.

    The partition count is explicit because adaptive query execution would otherwise coalesce the
    rows into a single partition based on their size.
    """
    return work.repartition(
        int(work.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> None:
    """Run independent Spark actions concurrently so that short jobs overlap with long ones."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
