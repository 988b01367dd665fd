"""Line-level deduplication of boilerplate such as menus, footers and licence notices.

Line hashes are range-partitioned and sorted by hash, document and position. Including the document
in the range key avoids skew by spreading very common lines across tasks. Each task streams its
rows, counting distinct documents per line. The output is a compressed bitmap for each affected
document; the search itself uses only hashes, never text.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    dense_rank,
    expr,
    flatten,
    getbit,
    lit,
    row_number,
    sequence,
    size,
    split,
    struct,
    transform,
    try_element_at,
)

from canopygrid.llm.documents import (
    let,
    apply_revisions,
    small_batches,
    stored,
    materialise_with_cleanup,
    select_texts,
)
from canopygrid.llm.texts import (
    Batches,
    as_bytes,
    sizes_to_bounds,
    run_bounds,
    slice_batches,
)
from canopygrid.session import register_pickle_by_value

register_pickle_by_value(__name__)

LINES_PER_BITMAP_WORD = 64

# Columns for a line's 128-bit hash and its location, in sort order.
_KEY = ["high", "low"]
_PLACE = ["doc_id", "text_hash", "position"]
_OCCURRENCE_SCHEMA = ", ".join(f"{name} long" for name in _KEY + _PLACE)


def drop_repeated_lines(
    docs: DataFrame,
    *,
    min_documents: int = 10,
    min_length: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """Remove the repeated lines identified by ``build_keep_bitmaps``.

    Returns the rows with the filtered ``text``, the original ``n_lines`` and ``n_dropped``,
    replacing any columns with those names. Null or empty text counts as one empty line and is
    returned as empty. Duplicate rows are preserved and get identical results. Rows with a null id
    are excluded.
    """
    options = {
        "min_documents": min_documents,
        "min_length": min_length,
        "keep_first": keep_first,
    }
    bitmaps = materialise_with_cleanup(
        docs.sparkSession, lambda: build_keep_bitmaps(docs, **options)
    )
    return apply_revisions(docs, bitmaps, _apply_bitmap)


def build_keep_bitmaps(
    docs: DataFrame,
    *,
    min_documents: int = 10,
    min_length: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """Build per-document bitmaps of the lines to keep after deduplication.

    A line's key is its text with ASCII whitespace trimmed and A-Z lowercased. A line is dropped if
    its key has at least ``min_length`` characters and occurs in at least ``min_documents``
    documents. Rows that share a ``doc_id`` count as one document. With ``keep_first``, a key's
    first occurrence in the lowest ``doc_id`` is kept.

    Returns ``doc_id``, ``text_hash`` and ``keep`` for documents with dropped lines. Bit b of
    ``keep[w]`` is set if line 64 * w + b is kept; words with all bits set are omitted.
    """
    hash_lines = functools.partial(_hash_lines, min_length)
    # Materialise first, since range partitioning makes an extra pass to choose its boundaries.
    with small_batches(docs.sparkSession):
        lines = stored(select_texts(docs).mapInArrow(hash_lines, _OCCURRENCE_SCHEMA))
    flag_lines = functools.partial(_flag_repeated_lines, min_documents, keep_first)
    flagged = stored(
        lines.repartitionByRange(*_KEY, *_PLACE)
        .sortWithinPartitions(*_KEY, *_PLACE)
        .mapInArrow(flag_lines, f"{_OCCURRENCE_SCHEMA}, deferred boolean")
    )
    resolved = _resolve_deferred_lines(
        flagged.filter("deferred"), min_documents, keep_first
    )
    return (
        flagged.filter("NOT deferred")
        .select(*_PLACE)
        .union(resolved)
        .groupBy(
            "doc_id",
            "text_hash",
            expr(f"int(position div {LINES_PER_BITMAP_WORD}) AS word"),
        )
        .agg(
            expr(
                f"~bit_or(shiftleft(1L, int(position % {LINES_PER_BITMAP_WORD}))) AS bits"
            )
        )
        .groupBy("doc_id", "text_hash")
        .agg(
            expr(
                "map_from_entries(sort_array(collect_list(struct(word, bits)))) AS keep"
            )
        )
    )


def _hash_lines(min_length: int, batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        lines = pc.split_pattern(batch["text"], "\n")
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
        eligible_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
        digests = b"".join(
            map(xxhash.xxh3_128_digest, as_bytes(keys)[eligible_indices])
        )
        high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        row = lines.value_parent_indices().to_numpy()[eligible_indices]
        position = eligible_indices - lines.offsets.to_numpy()[row]
        columns = [
            high,
            low,
            batch["doc_id"].take(row),
            batch["text_hash"].take(row),
            position,
        ]
        yield pa.record_batch(columns, _KEY + _PLACE)


def _flag_repeated_lines(
    min_documents: int, keep_first: bool, batches: Batches
) -> Batches:
    """Scan sorted line occurrences and yield those to drop or mark as ``deferred``.

    A key at a batch boundary may continue in another batch or partition. Its occurrences in the
    task's first ``min_documents`` documents are deferred; later occurrences are always dropped.
    """
    previous_row, previous_rank = None, 0
    for batch in filter(len, batches):
        rows = np.column_stack(batch.columns)
        differs = np.ones(rows.shape, bool)
        differs[1:] = rows[1:] != rows[:-1]
        if previous_row is not None:
            differs[0] = rows[0] != previous_row
        new_key, new_document, new_line = (
            differs[:, :n].any(axis=1) for n in (2, 3, 5)
        )
        bounds = run_bounds(rows[:, 0], rows[:, 1])
        sizes = np.diff(bounds)
        cumulative_docs = sizes_to_bounds(new_document)
        # A row's rank is the running count of distinct documents containing its key.
        rank = cumulative_docs[1:] - np.repeat(cumulative_docs[bounds[:-1]], sizes)
        rank[: bounds[1]] += 0 if new_key[0] else previous_rank
        previous_row, previous_rank = rows[-1], rank[-1]

        deferred = rank <= min_documents
        deferred[bounds[1] : bounds[-2]] = False
        dropped = np.repeat(rank[bounds[1:] - 1] >= min_documents, sizes) & ~(
            new_key & keep_first
        )
        flagged = batch.append_column("deferred", pa.array(deferred))
        yield flagged.filter((dropped | deferred) & new_line)


def _resolve_deferred_lines(
    deferred: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    """Return the deferred lines to drop. Each task contributes only a few documents per key."""
    window = Window.partitionBy(*_KEY).orderBy(*_PLACE)
    rank = dense_rank().over(Window.partitionBy(*_KEY).orderBy("doc_id"))
    return (
        deferred.withColumns({"rank": rank, "number": row_number().over(window)})
        .withColumn("n_documents", F.max("rank").over(Window.partitionBy(*_KEY)))
        .filter(
            (col("n_documents") >= min_documents) & (col("number") > int(keep_first))
        )
        .select(*_PLACE)
    )


def _apply_bitmap(text: Column, keep: Column) -> Column:
    def filter_chunk(lines: Column, word_index: Column) -> Column:
        chunk = F.slice(
            lines, word_index * LINES_PER_BITMAP_WORD + 1, LINES_PER_BITMAP_WORD
        )
        bits = coalesce(try_element_at(keep, word_index), lit(-1))
        return let(
            bits, lambda bits: F.filter(chunk, lambda _, bit: getbit(bits, bit) == 1)
        )

    def build_result(lines: Column) -> Column:
        word_indices = sequence(
            lit(0), ((size(lines) - 1) / LINES_PER_BITMAP_WORD).cast("int")
        )
        return let(
            flatten(transform(word_indices, lambda i: filter_chunk(lines, i))),
            lambda retained_lines: struct(
                array_join(retained_lines, "\n").alias("text"),
                size(lines).cast("long").alias("n_lines"),
                (size(lines) - size(retained_lines)).cast("long").alias("n_dropped"),
            ),
        )

    return let(split(text, "\n"), build_result)
