"""Partition rows into *shards* of bounded size, each processed by one task with Arrow.

The shard count scales with the row count, so the work per task doesn't grow with the input. Rows
are shuffled as compressed Arrow batches because, shuffled individually, pixels and points take
several times their size in the source files.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from canopygrid.functions.numeric import floor_div
from canopygrid.session import register_pickle_by_value

register_pickle_by_value(__name__)

SHARD_COLUMN = "lot"
SHARD_ROWS_SETTING = "spark.canopygrid.lotRows"
BATCH_ROWS = 250_000
# Pixels are sharded in square blocks with this side length.
BLOCK_SIDE = 64
PIXEL_BLOCK_KEYS = ("block_row", "block_col")

_DEFAULT_SHARD_ROWS = 500_000
# Shards shrink by up to this factor to avoid leaving cores idle.
_MAX_SHRINK_FACTOR = 10
_PIXEL_KEYS = ("pix_row", "pix_col")

Combiner = Callable[[pa.Table], pa.Table]


def lot_rows(spark: SparkSession) -> int:
    """Return the target number of rows per shard."""
    return int(spark.conf.get(SHARD_ROWS_SETTING, str(_DEFAULT_SHARD_ROWS)))


def shard_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of shards to use for ``n_rows`` rows."""
    n_full_shards = n_rows / lot_rows(spark)
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_full_shards * _MAX_SHRINK_FACTOR
    )
    return math.ceil(max(2, n_full_shards, parallelism))


def shard_id(keys: Iterable[Column | str], n_shards: int) -> Column:
    """Hash the key columns to a shard id."""
    return pmod(xxhash64(*keys), lit(n_shards))


def map_shards(
    inputs: Sequence[tuple[DataFrame, Combiner | None]],
    n_shards: int,
    func: Callable[..., Iterable[pa.Table]],
    schema: StructType,
) -> DataFrame:
    """Co-partition by ``SHARD_COLUMN`` and call ``func`` on each shard with one table per input.

    Each input may have a combiner that merges its duplicate rows. It runs both before and after
    the shuffle, so duplicates can't skew a shard.
    """
    input_specs = [
        (to_arrow_schema(df.drop(SHARD_COLUMN).schema), combine)
        for df, combine in inputs
    ]

    def process_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks_by_side = [[] for _ in input_specs]
        for batch in batches:
            for side, payload in zip(
                batch["side"].to_pylist(), batch["parcel"].to_pylist()
            ):
                chunks_by_side[side].append(pa.ipc.open_stream(payload).read_all())
        shard_tables = []
        for arrow_schema, combine in input_specs:
            table = pa.concat_tables(
                chunks_by_side.pop(0) or [arrow_schema.empty_table()]
            ).combine_chunks()
            shard_tables.append(combine(table) if combine else table)
        for result in func(*shard_tables):
            yield from result.select(schema.names).to_batches(BATCH_ROWS // 10)

    serialised = [
        _serialise_by_shard(*source).withColumn("side", lit(side))
        for side, source in enumerate(inputs)
    ]
    partitioned = functools.reduce(DataFrame.union, serialised).repartitionById(
        n_shards, col(SHARD_COLUMN)
    )
    return partitioned.mapInArrow(process_shard, schema.toNullable())


def _serialise_by_shard(df: DataFrame, combine: Combiner | None) -> DataFrame:
    def serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for table in _coalesce_batches(batches):
            table = table.sort_by(SHARD_COLUMN).combine_chunks()
            shards, payloads = [], []
            for (shard,), span in runs(table, [SHARD_COLUMN]).items():
                chunk = table[span].drop_columns(SHARD_COLUMN)
                sink = pa.BufferOutputStream()
                chunk = combine(chunk) if combine else chunk
                with pa.ipc.new_stream(sink, chunk.schema, options=options) as stream:
                    stream.write_table(chunk)
                shards.append(shard)
                payloads.append(sink.getvalue().to_pybytes())
            yield pa.record_batch(
                [pa.array(shards, pa.int32()), pa.array(payloads)],
                [SHARD_COLUMN, "parcel"],
            )

    return df.mapInArrow(serialise, f"{SHARD_COLUMN} int, parcel binary")


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= BATCH_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def sort_table(table: pa.Table, keys: Sequence[str]) -> pa.Table:
    """Sort a table by ``keys`` in ascending order."""
    return table.sort_by([(key, "ascending") for key in keys])


def runs(table: pa.Table, keys: Sequence[str]) -> dict[tuple, slice]:
    """Map each key to its row slice, in table order. The table must be sorted by ``keys``."""
    indexed = table.select(keys).append_column("at", pa.array(np.arange(len(table))))
    bounds = indexed.group_by(keys, use_threads=False).aggregate(
        [("at", "min"), ("at", "max")]
    )
    columns = bounds.sort_by("at_min").to_pydict()
    spans = (
        slice(first, last + 1)
        for first, last in zip(columns["at_min"], columns["at_max"])
    )
    return dict(zip(zip(*(columns[key] for key in keys)), spans))


def combine_by_key(keys: Sequence[str], agg_func: str = "max") -> Combiner:
    """Build a combiner that groups by ``keys`` and applies one Arrow aggregate to other columns."""

    def combine(table: pa.Table) -> pa.Table:
        names = table.column_names
        aggs = [(name, agg_func) for name in names if name not in keys]
        merged = table.group_by(list(keys), use_threads=False).aggregate(aggs)
        if len(merged) == len(table):
            return table
        columns = [
            merged[name if name in keys else f"{name}_{agg_func}"] for name in names
        ]
        return pa.Table.from_arrays(columns, schema=table.schema)

    return combine


def pixel_block() -> dict[str, Column]:
    """Return expressions for a pixel's ``block_row`` and ``block_col``."""
    return {
        name: floor(col(axis) / BLOCK_SIDE)
        for name, axis in zip(PIXEL_BLOCK_KEYS, _PIXEL_KEYS)
    }


def deduplicate_and_cluster_pixels(
    pixels: DataFrame,
    raster_keys: Sequence[str],
    n_rows: int,
    block_side: int = BLOCK_SIDE,
    *,
    lookup: DataFrame | None = None,
    on: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate each raster's pixels and cluster them into sorted shards of whole blocks.

    ``raster_keys`` identify a raster and ``n_rows`` is the approximate input row count. The result
    can be written without further repartitioning or sorting.

    An optional ``lookup`` table is left-joined in the same shuffle. ``on`` lists the join keys: id
    columns followed by the row and column of another grid. Blocks are then defined on that grid,
    so duplicate pixels must have the same join keys. That row and column are dropped from the
    result.
    """
    dedup_keys = [*raster_keys, *_PIXEL_KEYS]
    n_shards = shard_count(pixels.sparkSession, n_rows)
    *id_keys, row_key, col_key = on or dedup_keys
    shard = shard_id(
        [*id_keys, floor_div(row_key, block_side), floor_div(col_key, block_side)],
        n_shards,
    )
    inputs, schema = [
        (pixels.withColumn(SHARD_COLUMN, shard), combine_by_key(dedup_keys))
    ], pixels.schema
    if lookup is not None:
        key_casts = {name: col(name).cast(schema[name].dataType) for name in on}
        inputs.append(
            (lookup.withColumns(key_casts).withColumn(SHARD_COLUMN, shard), None)
        )
        schema = StructType(
            [*pixels.drop(row_key, col_key).schema, *lookup.drop(*on).schema]
        )

    def join_and_sort(
        rows: pa.Table, lookup_rows: pa.Table | None = None
    ) -> Iterator[pa.Table]:
        if lookup_rows is not None:
            rows = rows.join(
                lookup_rows, list(on), join_type="left outer", use_threads=False
            )
        yield sort_table(rows.select(schema.names), dedup_keys)

    return map_shards(inputs, n_shards, join_and_sort, schema)
