"""Storage layouts that split tables into independently readable and replaceable partitions."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, xxhash64

from canopygrid.functions.numeric import floor_div

# The column that tables are partitioned by on write.
PARTITION_COLUMN = "part"

BUCKETS_SETTING = "spark.canopygrid.buckets"
_MIN_BUCKETS = 4

# Each partition has several writer tasks, assigned stripes of this many grid lines round-robin.
_WRITERS_PER_PARTITION = 8
_STRIPE_WIDTH = 32


@dataclass(frozen=True)
class ClusteredTable:
    """A DataFrame to be written clustered by tile, scene or site id.

    The first key is that id. With three or more keys, the last two must be grid coordinates.

    Ids are hashed into a fixed number of buckets, so many small tiles don't create many small
    files. Rows are sorted by the keys, so Parquet statistics let readers skip other ids.

    The write overwrites the whole table, or only the partitions in ``replacing``; an empty list
    appends. ``gathered`` marks rows that come from ``Store.gather`` and are written as is.
    """

    rows: DataFrame
    keys: Sequence[str]
    replacing: Collection[int] | None = None
    gathered: bool = False


@dataclass(frozen=True)
class PartitionedTable:
    """A DataFrame to be written partitioned by an integer expression; see ``ClusteredTable``."""

    rows: DataFrame
    part: Column
    replacing: Collection[int] | None = None


Table = DataFrame | ClusteredTable | PartitionedTable


def default_buckets(spark: SparkSession) -> int:
    """Return the configured bucket count for new clustered tables, or enough to use all cores."""
    buckets_for_cores = spark.sparkContext.defaultParallelism // _WRITERS_PER_PARTITION
    return int(
        spark.conf.get(BUCKETS_SETTING, str(max(_MIN_BUCKETS, buckets_for_cores)))
    )


def bucket_id(key: str, num_buckets: int) -> Column:
    """Return the hash bucket for an id column."""
    return pmod(xxhash64(col(key).cast("bigint")), lit(num_buckets)).cast("int")


def writer_id(partition: Column, keys: Sequence[str]) -> Column:
    """Assign a row to one of its partition's writers, spreading even a single id across all."""
    salt = spark_partition_id()
    if len(keys) >= 3:
        salt = F.hash(*keys[:-2]) + floor_div(keys[-2], _STRIPE_WIDTH)
    return partition * _WRITERS_PER_PARTITION + pmod(salt, lit(_WRITERS_PER_PARTITION))
