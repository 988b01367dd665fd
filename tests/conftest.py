"""Shared fixtures for Spark sessions and test data directories."""

from __future__ import annotations

import contextlib
import itertools
import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from canopygrid import Store, build_session
from canopygrid.areas import PARTITION_ROWS_SETTING
from tests.tables import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        PARTITION_ROWS_SETTING: "300",
        "spark.driver.memory": "6g",
        # Tune for many tiny jobs: fast JIT compilation, small pages and a large codegen cache.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn400m"
        ),
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling_spark(spark) -> SparkSession:
    """A session with auto-broadcast disabled to mimic huge tables, and a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    return session


@pytest.fixture(scope="session")
def sample() -> Path:
    """A directory of realistic sample tables."""
    return Path(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Path:
    """A directory of small tables covering edge cases."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Path:
    """A directory of empty tables."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(make_edge_case_tables(0), [])
    )


@pytest.fixture
def stopping(monkeypatch):
    """A context manager that injects and expects a failure just before a job's n-th commit."""

    @contextlib.contextmanager
    def fail_before_commit(commit_number: int) -> Iterator[None]:
        original_commit = Store.commit
        commit_counter = itertools.count(1)

        def commit_or_fail(store: Store, **notes: object) -> None:
            if next(commit_counter) == commit_number:
                raise RuntimeError("stopped by the test")
            original_commit(store, **notes)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Store, "commit", commit_or_fail)
            yield

    return fail_before_commit
