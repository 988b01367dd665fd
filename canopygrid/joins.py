"""Broadcast or salted joins of a large table with a smaller one that still grows with the data.

The smaller side is only broadcast after checking its size against
``spark.sql.autoBroadcastJoinThreshold``. If Spark's estimate is inconclusive, the table is
materialised and measured, which is cheap compared with shuffling the large side.

Above the threshold, the join key is salted. This spreads each key over several tasks, which
adaptive query execution splits further. The salt is derived from the row's partition id: it is
stable across task retries, spreads out duplicate rows, and preserves locality for the aggregation
that usually follows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import broadcast, expr, spark_partition_id
from pyspark.sql.types import NumericType

from canopygrid.scratch import materialise

# The smaller table is replicated once per salt. Indexes get fewer salts than dimension tables
# because they are larger and have finer-grained keys.
DIMENSION_SALTS = 16
INDEX_SALTS = 4

# Spark's threshold applies to compressed file sizes, so scale it up for uncompressed rows.
_DECOMPRESSION_FACTOR = 8
_BYTES_PER_FIELD = 8


def join_dimension(
    df: DataFrame, dim_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a tile, scene or site dimension table, handling heavily skewed join keys.

    ``how`` is inner, left, left_semi or left_anti.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    can_broadcast = _estimated_bytes(dim_df) <= _broadcast_threshold(dim_df)
    if not can_broadcast:
        dim_df, can_broadcast = _materialise_and_check_broadcast(dim_df)
    if can_broadcast:
        return df.join(broadcast(dim_df), join_keys, how)
    return _salted_join(df, dim_df, join_keys, how, DIMENSION_SALTS)


def join_spatial_index(
    df: DataFrame, index_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Join to a spatial index whose entries are keyed by small spatial buckets.

    The index is always measured, as Spark's estimate ignores replication across buckets.
    """
    index_df, can_broadcast = _materialise_and_check_broadcast(index_df)
    if can_broadcast:
        return df.join(broadcast(index_df), list(on))
    return _salted_join(df, index_df, on, "inner", INDEX_SALTS)


def _salted_join(
    large_df: DataFrame,
    small_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    num_salts: int,
) -> DataFrame:
    salted_df = large_df.withColumn("_salt", spark_partition_id() % num_salts)
    replicated_df = small_df.withColumn(
        "_salt", expr(f"explode(sequence(0, {num_salts - 1}))")
    )
    return salted_df.join(replicated_df.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _estimated_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _materialise_and_check_broadcast(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialised DataFrame and whether its uncompressed size allows a broadcast."""
    max_bytes = _broadcast_threshold(df) * _DECOMPRESSION_FACTOR
    if max_bytes <= 0:
        return df, False
    size_exprs = [f"count(*) * {_BYTES_PER_FIELD * len(df.columns)}"] + [
        f"coalesce(sum(octet_length(CAST({field.name} AS STRING))), 0)"
        for field in df.schema
        if not isinstance(field.dataType, NumericType)
    ]
    observation = Observation()
    materialised_df = materialise(
        df.observe(observation, expr(" + ".join(size_exprs)).alias("n_bytes"))
    )
    return materialised_df, observation.get["n_bytes"] <= max_bytes
