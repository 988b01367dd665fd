"""Collect per-task input, shuffle and memory metrics from Spark's event log."""

from __future__ import annotations

import json
from collections.abc import Callable
from pathlib import Path

import pandas as pd
from pyspark.sql import SparkSession


def create_small_batch_session(spark: SparkSession, batch_rows: int) -> SparkSession:
    """Create a session with a reduced batch size, so small tables are processed like large ones."""
    session = spark.newSession()
    session.conf.set("spark.canopygrid.lotRows", str(batch_rows))
    return session


def collect_task_metrics(
    spark: SparkSession, folder: Path, action: Callable[[], object]
) -> pd.DataFrame:
    """Run ``action`` and return one row of metrics per task.

    ``read``, ``shuffled`` and ``held`` (peak memory) are bytes; ``scanned`` is rows read from files.
    """
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    log_dir = folder / "events"
    log_dir.mkdir()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf = conf.set("spark.eventLog.rolling.enabled", "false")
    log_uri = jvm.java.net.URI(log_dir.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks", jvm.scala.Option.empty(), log_uri, conf, context.hadoopConfiguration()
    )
    listener.start()
    context.listenerBus().waitUntilEmpty(60_000)
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty(60_000)
    finally:
        context.removeSparkListener(listener)
        listener.stop()

    tasks = []
    for event in map(json.loads, (log_dir / "tasks").read_text().splitlines()):
        if metrics := event.get("Task Metrics"):
            bytes_read = metrics["Input Metrics"]["Bytes Read"]
            bytes_read += metrics["Shuffle Read Metrics"]["Local Bytes Read"]
            shuffle_bytes = metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            records_read = metrics["Input Metrics"]["Records Read"]
            tasks.append(
                (
                    bytes_read,
                    shuffle_bytes,
                    metrics["Peak Execution Memory"],
                    records_read,
                )
            )
    return pd.DataFrame(tasks, columns=["read", "shuffled", "held", "scanned"])
