"""Table storage for a job's output directory, with atomic multi-table commits.

Spark writes every table to a new subdirectory. A commit then adds a small JSON manifest listing
the active subdirectories, and readers use the latest manifest::

    <root>/_commits/0000000002.json
    <root>/pixels/<write id>/part=0/*.parquet

An interrupted job therefore leaves the previous state intact, and nothing relies on directory
renames, which aren't atomic on object stores. Only one job may write to a directory at a time.
"""

from __future__ import annotations

import functools
import json
import logging
import os
import posixpath
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from canopygrid.files import Location, escape_glob
from canopygrid.joins import join_dimension
from canopygrid.layouts import (
    PARTITION_COLUMN,
    ClusteredTable,
    PartitionedTable,
    Table,
    bucket_id,
    default_buckets,
    writer_id,
)
from canopygrid.scratch import new_scratch_path
from canopygrid.session import run_concurrently

log = logging.getLogger(__name__)

Output = str | os.PathLike | None

COMMITS_DIR = "_commits"

_MAX_FOLDERS_PER_PART = 8
_FORMAT_OPTIONS = {"parquet": {}, "csv": {"header": "true"}}


class Store:
    """The tables in one output directory, or in a new scratch directory if ``root`` is None.

    Writes are visible immediately through this instance, and to other readers after ``commit``.
    """

    def __init__(self, spark: SparkSession, root: Output = None):
        self.spark = spark
        self._location = Location(
            spark, new_scratch_path(spark) if root is None else root
        )
        self.root = self._location.uri
        commits = [
            name for name in self._location.names(COMMITS_DIR) if name.endswith(".json")
        ]
        manifest = (
            json.loads(self._location.read_text(f"{COMMITS_DIR}/{commits[-1]}"))
            if commits
            else {}
        )
        self.notes: dict = manifest.get("notes", {})
        self._version: int = manifest.get("version", 0)
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self._buckets: int = manifest.get("buckets") or default_buckets(spark)
        self._inputs: list[str] | None = None
        self._made_here: set[str] = set()
        self._last_commit: set[str] = set()

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def names(self) -> list[str]:
        """The names of the stored tables."""
        return sorted(self._tables)

    def resuming(self, fingerprints: Sequence[str], *names: str) -> Store:
        """Set the input fingerprints and invalidate any named table built from different inputs."""
        self._inputs = list(fingerprints)
        for name in names:
            if name in self and self._tables[name]["inputs"] != self._inputs:
                del self._tables[name]
        return self

    def checkpoint(self, fingerprints: Sequence[str]) -> Store:
        """Return a nested store for intermediate tables, used to resume an interrupted job."""
        store = Store(self.spark, f"{self.root}/checkpoint")
        return store.resuming(fingerprints, *store.names)

    def folders(
        self, name: str, partitions: Collection[int] | None = None
    ) -> list[str]:
        """Return a table's data directories, optionally limited to the given partitions."""
        return [
            f"{self.root}/{folder}"
            for folder, partition in self._table(name)["folders"].items()
            if partitions is None or partition in partitions
        ]

    def parts(self, name: str) -> set[int]:
        """Return a table's non-empty partitions."""
        return set(self._table(name)["folders"].values())

    def crowded_parts(self, name: str) -> set[int]:
        """Return the partitions that have been appended to often enough to need compaction."""
        folder_counts = Counter(self._table(name)["folders"].values())
        return {
            partition
            for partition, count in folder_counts.items()
            if count >= _MAX_FOLDERS_PER_PART
        }

    def parts_of(self, name: str, df: DataFrame) -> set[int]:
        """Return the partitions of a clustered table that the ids in ``df`` map to."""
        partitions_df = df.select(
            bucket_id(self._id_of(name), self._buckets)
        ).distinct()
        return {partition for (partition,) in partitions_df.collect()}

    def read(self, name: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given partitions."""
        metadata = self._table(name)
        reader = self.spark.read.schema(StructType.fromJson(metadata["schema"]))
        reader = reader.options(
            recursiveFileLookup=True, **_FORMAT_OPTIONS[metadata["format"]]
        )
        return reader.load(
            [escape_glob(path) for path in self.folders(name, partitions)],
            metadata["format"],
        )

    def read_id(self, name: str, value: int) -> DataFrame:
        """Read the rows for one id from a clustered table, scanning only its partition."""
        key = self._id_of(name)
        lookup_df = self.spark.range(1).select(lit(value).alias(key))
        return self.read(name, self.parts_of(name, lookup_df)).filter(col(key) == value)

    def gather(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Shuffle and sort rows into the clustered layout, ahead of order-preserving steps."""
        return self._arrange(ClusteredTable(df, keys)).drop(PARTITION_COLUMN)

    def put(self, name: str, table: Table, *, file_format: str = "parquet") -> None:
        """Write a table or a subset of its partitions."""
        folder = f"{name}/{uuid.uuid4().hex}"
        writer = self._arrange(table).write.options(**_FORMAT_OPTIONS[file_format])
        if isinstance(table, DataFrame):
            writer.save(f"{self.root}/{folder}", file_format)
            folders, schema = {folder: 0}, table.schema
        else:
            writer.partitionBy(PARTITION_COLUMN).save(
                f"{self.root}/{folder}", file_format
            )
            folders, schema = (
                self._kept(name, table.replacing),
                table.rows.drop(PARTITION_COLUMN).schema,
            )
            for child in self._location.names(folder):
                if child.startswith(f"{PARTITION_COLUMN}="):
                    folders[f"{folder}/{child}"] = int(
                        child.removeprefix(f"{PARTITION_COLUMN}=")
                    )
        self._made_here.update(
            [folder], (path for path in folders if path.startswith(folder))
        )
        metadata = {
            "schema": schema.jsonValue(),
            "format": file_format,
            "folders": folders,
            "inputs": self._inputs,
        }
        if isinstance(table, ClusteredTable):
            metadata["keys"] = list(table.keys)
        self._tables[name] = metadata

    def put_all(self, **tables: Table) -> None:
        """Write several tables concurrently."""
        writes = [
            functools.partial(self.put, name, table) for name, table in tables.items()
        ]
        run_concurrently(self.spark, writes)

    def drop_ids(self, name: str, ids_df: DataFrame) -> None:
        """Delete the given ids from a clustered table, rewriting only the affected partitions."""
        keys = self._table(name)["keys"]
        partitions = self.parts_of(name, ids_df)
        remaining_df = join_dimension(
            self.read(name, partitions), ids_df.select(keys[0]), keys[0], "left_anti"
        )
        self.put(name, ClusteredTable(remaining_df, keys, replacing=partitions))

    def take_out(self, name: str, partitions: Collection[int]) -> DataFrame:
        """Drop partitions and return their rows, which must be read before the next commit."""
        removed_df = self.read(name, partitions)
        self._tables[name]["folders"] = self._kept(name, partitions)
        return removed_df

    def stage(self, name: str, build: Callable[[], Table]) -> DataFrame:
        """Read a table, building and committing it first if no complete version is stored."""
        if name in self:
            log.info("reusing %s in %s", name, self.root)
        else:
            self.put(name, build())
            self.commit()
        return self.read(name)

    def publish(self, **tables: Table) -> None:
        """Write several tables and commit them atomically."""
        self.put_all(**tables)
        self.commit()

    def commit(self, **notes: object) -> None:
        """Commit all pending writes, storing ``notes`` as JSON metadata.

        Files written by this instance are deleted once they are two commits out of date, so loops
        and streams don't accumulate files. Files from earlier runs are never deleted.
        """
        self.notes = self.notes | notes
        self._version += 1
        manifest = {
            "version": self._version,
            "buckets": self._buckets,
            "notes": self.notes,
            "tables": self._tables,
        }
        manifest_path = f"{COMMITS_DIR}/{self._version:010d}.json"
        self._location.create_text(manifest_path, json.dumps(manifest))
        self._made_here.add(manifest_path)
        log.info("commit %d in %s: %s", self._version, self.root, ", ".join(self.names))

        active_paths = {manifest_path}.union(
            *(metadata["folders"] for metadata in self._tables.values())
        )
        active_paths |= {posixpath.dirname(path) for path in active_paths}
        for stale_path in self._made_here - active_paths - self._last_commit:
            self._location.remove(stale_path)
            self._made_here.remove(stale_path)
        self._last_commit = active_paths

    def _table(self, name: str) -> dict:
        if name not in self:
            raise FileNotFoundError(f"no complete table {name!r} in {self.root}")
        return self._tables[name]

    def _id_of(self, name: str) -> str:
        metadata = self._table(name)
        if "keys" not in metadata:
            raise ValueError(f"table {name!r} in {self.root} is not clustered")
        return metadata["keys"][0]

    def _arrange(self, table: Table) -> DataFrame:
        """Assign partitions, and rebalance clustered rows so each task writes few partitions."""
        if isinstance(table, DataFrame):
            return table
        if isinstance(table, PartitionedTable):
            return table.rows.withColumn(PARTITION_COLUMN, table.part)
        bucketed_df = table.rows.withColumn(
            PARTITION_COLUMN, bucket_id(table.keys[0], self._buckets)
        )
        if table.gathered:
            return bucketed_df
        return (
            bucketed_df.withColumn(
                "_writer", writer_id(col(PARTITION_COLUMN), table.keys)
            )
            .hint("rebalance", "_writer")
            .drop("_writer")
            .sortWithinPartitions(PARTITION_COLUMN, *table.keys)
        )

    def _kept(
        self, name: str, replaced_partitions: Collection[int] | None
    ) -> dict[str, int]:
        if replaced_partitions is None or name not in self:
            return {}
        folders = self._tables[name]["folders"]
        return {
            folder: partition
            for folder, partition in folders.items()
            if partition not in replaced_partitions
        }
