"""Pack tokenised documents into few training sequences, splitting only oversized documents.

Only a histogram of chunk lengths is collected to the driver. The packing plan built from it assigns
a slot to the n-th chunk of each length, and chunks are joined to their slots by length and rank.
"""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from canopygrid.llm.documents import small_batches, stored, select_texts
from canopygrid.llm.packing_plan import SequenceLayout, plan_layouts
from canopygrid.llm.texts import (
    Batches,
    binary_array,
    sizes_to_bounds,
    concat_ranges,
    slice_batches,
)
from canopygrid.llm.tokens import ENCODING_SLICE_BYTES, DocumentEncoder
from canopygrid.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Salting for the per-length ranking: minimum salt count and approximate maximum rows per salt.
_MIN_SALTS = 256
_ROWS_PER_SALT = 1_000_000

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "times",
    "first_sequence",
    "first_offset",
)


def chunk_documents(
    docs: DataFrame,
    vocabulary_path: str | os.PathLike,
    *,
    end_id: int,
    capacity: int = 1024,
) -> DataFrame:
    """Tokenise documents and split those longer than ``capacity`` into chunks.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start``, ``length`` and ``ids``
    (little-endian 32-bit integers). Only a document's first chunk can be shorter than ``capacity``.
    A null or empty text produces one chunk containing only ``end_id``. Duplicate rows are chunked
    independently; rows with a null id are dropped.
    """
    encoder = DocumentEncoder(docs.sparkSession, vocabulary_path, end_id)

    def encode_and_chunk(batches: Batches) -> Batches:
        for batch in slice_batches(batches, ENCODING_SLICE_BYTES):
            ids, bounds = encoder.encode(batch["text"])
            doc_lengths = np.diff(bounds)
            chunk_counts = -(-doc_lengths // capacity)
            row_idx = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_idx = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
            end = (
                doc_lengths[row_idx]
                - (chunk_counts[row_idx] - 1 - chunk_idx) * capacity
            )
            length = np.minimum(end, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": binary_array(ids, sizes_to_bounds(length)),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_texts(docs).drop("text_hash").mapInArrow(encode_and_chunk, schema)


def pack_chunks(
    chunks: DataFrame, *, capacity: int = 1024, n_groups: int = 128
) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset`` within that sequence.

    Large chunks have their lengths rounded up within ``n_groups`` equal-sized groups, and a linear
    program packs the few resulting sizes. The actual chunks then fill those slots, and the rest are
    placed by best fit. Ties are broken by row hash, so the result doesn't depend on input order or
    partitioning. Other columns are preserved, and empty input produces no sequences.

    Raises ``ValueError`` if any ``length`` is null or not between 1 and ``capacity``.
    """
    chunks = chunks.drop("sequence_id", "offset")
    valid_length = when(col("length").between(1, capacity), col("length").cast("long"))
    with small_batches(chunks.sparkSession):
        chunks = stored(
            chunks.select(valid_length.alias("length"), struct("*").alias("piece"))
        )
    histogram = dict(chunks.groupBy("length").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    layouts = plan_layouts(histogram, capacity, n_groups)
    n_salts = max(_MIN_SALTS, max(histogram.values(), default=0) // _ROWS_PER_SALT)
    # Safe to broadcast: there are only a few layouts per possible length, whatever the chunk count.
    slots = broadcast(_build_slots(chunks.sparkSession, layouts))
    return (
        _rank_chunks_by_length(chunks, n_salts)
        .join(slots, "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) div times AS sequence_id",
            "first_offset + (rank - first_rank) % times * length AS offset",
        )
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _rank_chunks_by_length(chunks: DataFrame, n_salts: int) -> DataFrame:
    """Rank chunks from 0 within each length. Salting avoids skew from the many full chunks."""
    salted = chunks.withColumn("order", xxhash64("piece"))
    salted = salted.withColumn("salt", pmod("order", lit(n_salts)))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    counts = salted.groupBy("length", "salt").count()
    salt_offsets = counts.select(
        "length", "salt", (running_total - col("count")).alias("before")
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("order")
    )
    numbered = salted.withColumn("number", row_number).join(
        salt_offsets, ["length", "salt"]
    )
    return numbered.selectExpr("piece", "length", "before + number - 1 AS rank")


def _build_slots(spark: SparkSession, layouts: list[SequenceLayout]) -> DataFrame:
    """Build a lookup table with one row per layout run and the chunk rank range assigned to it."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for runs, copies in layouts:
        offset = 0
        for length, repeats in runs:
            first_rank, next_rank[length] = (
                next_rank[length],
                next_rank[length] + repeats * copies,
            )
            rows.append(
                (length, first_rank, next_rank[length], repeats, sequence_id, offset)
            )
            offset += length * repeats
        sequence_id += copies
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, columns))))
