"""Read and write a corpus's token ids as Simple-8b files, ordered by document id.

Each file is a sequence of segments of a few megabytes. All integers are little-endian::

    magic, then the counts of documents, offset rows, words and escapes     5 × 8 bytes
    doc_id and token count of each document                                 2 × int64 each
    word and escape offsets of each block, then the end offsets             2 × uint32 each
    words                                                                   uint64 each
    escaped ids                                                             uint32 each

Each task attempt writes its own file. Readers only use files listed in the folder's manifest table
``token_files``, which is committed last, so partial files from lost executors are never read.
"""

from __future__ import annotations

import itertools
import os
import posixpath
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from canopygrid.files import resolve_task_file_system
from canopygrid.llm.documents import select_texts
from canopygrid.llm.simple8b import PackedIds, decode, encode
from canopygrid.llm.texts import Batches, binary_array, sizes_to_bounds, slice_batches
from canopygrid.llm.tokens import ENCODING_SLICE_BYTES, ID_TYPE, DocumentEncoder
from canopygrid.session import register_pickle_by_value, spread
from canopygrid.store import Output, Store

register_pickle_by_value(__name__)

MAGIC = b"TOKS8B01"
FILE_TABLE = "token_files"

_HEADER_FORMAT = "<8s4Q"
_SECTION_TYPES = (
    np.dtype("(2,)<i8"),
    np.dtype("(2,)<u4"),
    np.dtype("<u8"),
    np.dtype("<u4"),
)
_FULL_ID_RANGE = (-(1 << 63), (1 << 63) - 1)


def write_token_files(
    docs: DataFrame,
    vocabulary: str | os.PathLike,
    output: Output = None,
    *,
    end_id: int,
) -> str:
    """Tokenise documents, write them to a folder (scratch space by default) and return its path.

    Null or empty texts encode to just ``end_id``. Rows with duplicate ids are all written, ordered
    by text hash; rows with a null id are dropped. Empty input produces a valid folder with no files.
    """
    store = Store(docs.sparkSession, output)
    root = store.root
    encoder = DocumentEncoder(docs.sparkSession, vocabulary, end_id)

    def write_partition(batches: Batches) -> Batches:
        slices = slice_batches(batches, ENCODING_SLICE_BYTES)
        if (first_batch := next(slices, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        file_name = f"ids/{partition_id:06d}-{uuid.uuid4().hex}.s8b"
        entry = {
            "number": partition_id,
            "name": file_name,
            "n_ids": 0,
            "first_doc": first_batch["doc_id"][0],
        }
        file_system, path = resolve_task_file_system(f"{root}/{file_name}")
        file_system.create_dir(posixpath.dirname(path))
        with file_system.open_output_stream(path) as stream:
            for batch in itertools.chain([first_batch], slices):
                ids, bounds = encoder.encode(batch["text"])
                doc_index = np.column_stack(
                    [batch["doc_id"].to_numpy(), np.diff(bounds)]
                )
                _write_segment(stream, doc_index, encode(ids))
                entry |= {
                    "n_ids": entry["n_ids"] + len(ids),
                    "last_doc": batch["doc_id"][-1],
                }
        yield pa.RecordBatch.from_pylist([entry])

    sort_keys = ("doc_id", "text_hash")
    sorted_texts = (
        select_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    schema = "number long, name string, n_ids long, first_doc long, last_doc long"
    # An unpartitioned window is safe here because there is only one row per file.
    start = F.sum("n_ids").over(Window.orderBy("number")) - col("n_ids")
    store.publish(
        **{
            FILE_TABLE: sorted_texts.mapInArrow(write_partition, schema).withColumn(
                "start", start
            )
        }
    )
    return root


def read_token_files(
    spark: SparkSession,
    folder: str | os.PathLike,
    *,
    doc_ids: tuple[int, int] = _FULL_ID_RANGE,
) -> DataFrame:
    """Read all documents, or only those in the inclusive range ``doc_ids``.

    Returns ``doc_id``, ``start`` (the global token offset across all files), ``n_tokens`` and
    ``ids`` (little-endian 32-bit integers). A truncated file fails the job.
    """
    store = Store(spark, folder)
    root, (min_doc_id, max_doc_id) = store.root, doc_ids

    def read_partition(batches: Batches) -> Batches:
        for entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            start = entry["start"]
            for doc_index, packed in _read_segments(
                f"{root}/{entry['name']}", entry["n_ids"]
            ):
                doc_id, n_tokens = doc_index.T
                first = doc_id.searchsorted(min_doc_id)
                end = doc_id.searchsorted(max_doc_id, "right")
                bounds = sizes_to_bounds(n_tokens)[first : end + 1]
                if first < end:
                    ids = decode(packed, bounds[0], bounds[-1]).astype(
                        ID_TYPE, copy=False
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": doc_id[first:end],
                            "start": start + bounds[:-1],
                            "n_tokens": n_tokens[first:end],
                            "ids": binary_array(ids, bounds - bounds[0]),
                        }
                    )
                start += n_tokens.sum()

    overlaps_range = (col("last_doc") >= min_doc_id) & (col("first_doc") <= max_doc_id)
    files = spread(store.read(FILE_TABLE).filter(overlaps_range))
    return files.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_segment(
    stream: pa.NativeFile, doc_index: np.ndarray, packed: PackedIds
) -> None:
    sections = (doc_index, packed.offsets, packed.words, packed.escapes)
    stream.write(struct.pack(_HEADER_FORMAT, MAGIC, *map(len, sections)))
    for section, dtype in zip(sections, _SECTION_TYPES):
        stream.write(section.astype(dtype.base, copy=False).tobytes())


def _read_segments(uri: str, n_ids: int) -> Iterator[tuple[np.ndarray, PackedIds]]:
    file_system, path = resolve_task_file_system(uri)
    with file_system.open_input_stream(path) as stream:
        while n_ids > 0:
            magic, *counts = struct.unpack(
                _HEADER_FORMAT, stream.read(struct.calcsize(_HEADER_FORMAT))
            )
            if magic != MAGIC:
                raise ValueError(f"{uri} is not a token file")
            doc_index, offsets, words, escapes = (
                np.frombuffer(stream.read(count * dtype.itemsize), dtype, count)
                for count, dtype in zip(counts, _SECTION_TYPES)
            )
            yield doc_index, PackedIds(words, escapes, offsets)
            n_ids -= doc_index[:, 1].sum()
