"""Range-partitioned tables whose write cost scales with the size of the change, not the table.

Each row belongs to an *area*: a tile, scene or site, or one square block of its grid. Areas are
ordered by id and position, and each partition holds a contiguous range of them. A hash of the keys
samples about one in ``spark.canopygrid.partRows`` rows, and their areas become partition
boundaries. Partitions therefore split as they grow, without row counts, and a write only reads and
rewrites the few partitions it affects.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    col,
    collect_list,
    from_json,
    get,
    lit,
    when,
    xxhash64,
)

from canopygrid.functions.numeric import floor_div
from canopygrid.layouts import PARTITION_COLUMN, PartitionedTable
from canopygrid.scratch import materialise
from canopygrid.store import Store

PARTITION_ROWS_SETTING = "spark.canopygrid.partRows"
DEFAULT_PARTITION_ROWS = 500_000

# Side length of a grid block, in cells or pixels.
AREA_SIDE = 256


class AreaPartitionedTable:
    """A table that is range-partitioned by area. Writes take effect on the store's next commit.

    The first column in ``keys`` is the id. ``area_coords`` are integer expressions that divide an
    id's rows into areas. They default to the block coordinates in the grid of the remaining keys.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        keys: Sequence[str],
        area_coords: Sequence[Column] | None = None,
    ):
        if area_coords is None:
            area_coords = [floor_div(axis, AREA_SIDE) for axis in keys[1:]]
        self._store = store
        self._name = name
        self._keys = keys
        self._note = f"{name}_starts"
        self._area = array(col(keys[0]), *area_coords).cast("array<bigint>")
        if name in store and self._note not in store.notes:
            raise ValueError(f"table {name!r} in {store.root} was not stored by area")

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the partitions that the rows of ``df`` map to. It must have the table's keys."""
        return self._store.read(self._name, self._new_starts_by_part(df))

    def upsert(
        self, updates_df: DataFrame, merge: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Union the updates with the affected partitions, apply ``merge`` and overwrite them.

        The updates are materialised once. If the table doesn't exist, it is created from them.
        """
        df = materialise(updates_df)
        affected = self._new_starts_by_part(df)
        if self._name in self._store:
            df = merge(self._store.read(self._name, affected).unionByName(df))
        self._write(df, affected, replacing=affected)

    def append(self, new_df: DataFrame) -> None:
        """Append rows as new files, rewriting only partitions that split or have too many files."""
        df, to_rewrite = materialise(new_df), set()
        affected = self._new_starts_by_part(df)
        if self._name in self._store:
            to_compact = self._store.crowded_parts(self._name)
            to_rewrite = {
                part
                for part, splits in affected.items()
                if splits or part in to_compact
            }
            df = self._store.read(self._name, to_rewrite).unionByName(df)
        self._write(df, affected, replacing=to_rewrite)

    def _starts(self) -> list[list[int]]:
        """Return the lower bounds of partitions 1, 2, etc. Partition 0 holds all earlier areas."""
        return self._store.notes[self._note] if self._name in self._store else []

    def _part_of(self, area: Column, bounds: list[list[int]]) -> Column:
        """Binary search for the partition with the greatest lower bound at or below ``area``."""
        if not bounds:
            return lit(0)
        sorted_bounds = sorted((bound, part) for part, bound in enumerate(bounds, 1))
        bounds_json = json.dumps(
            [
                {"start": bound, "part": part}
                for bound, part in [([], 0), *sorted_bounds]
            ]
        )
        entries = from_json(
            lit(bounds_json), "array<struct<start: array<bigint>, part: int>>"
        )
        steps = lit([1 << power for power in reversed(range(len(bounds).bit_length()))])

        def advance(idx: Column, step: Column) -> Column:
            return when(
                get(entries, idx + step)["start"] <= area, idx + step
            ).otherwise(idx)

        return aggregate(steps, lit(0), advance, lambda idx: entries[idx]["part"])

    def _new_starts_by_part(self, df: DataFrame) -> dict[int, list[list[int]]]:
        """Map each affected partition to its new split points. Collects one row per partition."""
        target_rows = int(
            df.sparkSession.conf.get(
                PARTITION_ROWS_SETTING, str(DEFAULT_PARTITION_ROWS)
            )
        )
        is_boundary = bool_or(xxhash64(*self._keys) % target_rows == 0).alias(
            "is_start"
        )
        bounds_df = (
            df.groupBy(self._area.alias("area"))
            .agg(is_boundary)
            .groupBy(self._part_of(col("area"), self._starts()).alias(PARTITION_COLUMN))
            .agg(collect_list(when(col("is_start"), col("area"))))
        )
        existing_bounds = set(map(tuple, self._starts()))
        return {
            part: [bound for bound in bounds if tuple(bound) not in existing_bounds]
            for part, bounds in bounds_df.collect()
        }

    def _write(
        self,
        df: DataFrame,
        new_bounds: dict[int, list[list[int]]],
        replacing: Collection[int],
    ) -> None:
        bounds = self._starts() + sorted(
            bound for splits in new_bounds.values() for bound in splits
        )
        partitioned_df = df.withColumn(
            PARTITION_COLUMN, self._part_of(self._area, bounds)
        )
        sorted_df = partitioned_df.hint(
            "rebalance", PARTITION_COLUMN
        ).sortWithinPartitions(PARTITION_COLUMN, *self._keys)
        self._store.put(
            self._name, PartitionedTable(sorted_df, col(PARTITION_COLUMN), replacing)
        )
        self._store.notes[self._note] = bounds
