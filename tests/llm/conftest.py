"""Spark session fixture that makes small corpora behave like large ones."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def scattered_spark(spark) -> SparkSession:
    """A session with tiny Arrow batches, and auto-broadcast and partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session
