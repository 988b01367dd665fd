"""Exactly-once ingestion of incoming files into a stored table.

The stored table is the only state, so no watermark is needed and late rows are never dropped.
Spark's checkpoint records which files belong to each micro-batch. The batch id is committed
atomically with the batch's writes, so a batch replayed after a restart is detected and skipped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from canopygrid.files import Location, escape_glob
from canopygrid.schemas import TABLE_SCHEMAS
from canopygrid.scratch import passing_scratch
from canopygrid.sources.tables import (
    Source,
    resolve_table,
    find_output_table,
    read_table,
)
from canopygrid.store import COMMITS_DIR, Store

FILES_PER_BATCH = 10_000


def read_file_stream(
    store: Store,
    source: Source,
    name: str,
    files_per_batch: int,
    schema: StructType | None = None,
) -> DataFrame:
    """Stream a table's Parquet files for ``store``, validating the schema of existing files."""
    spark = store.spark
    path = resolve_table(store.spark, source, name)
    if isinstance(path, DataFrame):
        raise TypeError(f"{name} is read as a stream, so it must be given as a path")
    location = Location(spark, path)
    reader = spark.readStream.schema(schema or TABLE_SCHEMAS[name])
    if not location.is_folder() or any(
        file[0] not in "._" for file in location.names("")
    ):
        read_table(spark, source, name, schema)
    if upstream_table := find_output_table(spark, path):
        path = _get_committed_files_glob(*upstream_table, store)
        reader = reader.option("recursiveFileLookup", True)
    elif location.is_file():
        # The file source only accepts directories and globs.
        path = f"{path[:-1]}[{path[-1]}]"
    # By default, Spark would ignore a file copied in with a modification time over a week old.
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    ).parquet(path)


def _get_committed_files_glob(source: Store, table_name: str, target: Store) -> str:
    """Return a glob of an upstream table's committed files and record its folders in ``target``."""
    if table_name not in source:
        raise ValueError(
            f"the rasters in {source.root} can't be streamed as {table_name}"
        )
    folders = source.folders(table_name)
    if not set(target.notes.get("streamed", ())) <= set(folders):
        raise ValueError(
            f"{table_name} in {source.root} was rewritten since it was streamed, so its rows would "
            "count twice; stream it into a new output folder"
        )
    target.notes["streamed"] = folders
    relative_paths = ",".join(
        escape_glob(folder.removeprefix(f"{source.root}/")) for folder in folders
    )
    return f"{escape_glob(source.root)}/{{{relative_paths or COMMITS_DIR}}}/*.parquet"


def apply_batches(
    stream_df: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame], object],
    follow: bool,
) -> None:
    """Write each new micro-batch to the store with ``process_batch``, then commit it.

    Returns once all available files are processed or, with ``follow``, when the query is stopped.
    """
    checkpoint = Location(store.spark, f"{store.root}/stream")
    if "batch_no" in store.notes and not checkpoint.is_folder():
        raise FileNotFoundError(
            f"without {checkpoint.uri}, the files already applied are unknown"
        )

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.notes.get("batch_no", -1):
            with passing_scratch(store.spark):
                process_batch(batch_df)
            store.commit(batch_no=batch_id)

    writer = stream_df.writeStream.foreachBatch(process_batch_once)
    writer = writer.option("checkpointLocation", checkpoint.uri)
    query = (writer if follow else writer.trigger(availableNow=True)).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not store.names:
        process_batch(store.spark.createDataFrame([], stream_df.schema))
        store.commit()
