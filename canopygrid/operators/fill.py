"""Iteratively fill null heights from neighbouring cells until convergence.

The grid is checkpointed after every round, with one partition for the unfilled (*open*) cells and
one for the cells filled in each round. An unfilled cell can only change if a neighbour was filled
in the previous round. Each round therefore reads just those two partitions and overwrites the
unfilled one, so its cost scales with the remaining gaps rather than the grid size.

For large gaps, unfilled cells that the next rounds can't reach are moved to an inactive (*distant*)
partition, so those rounds only process the edges of the gaps.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import any_value, array, coalesce, col, expr, lit, when

from canopygrid.functions.arrays import median, sorted_values
from canopygrid.functions.numeric import pair_key
from canopygrid.joins import join_dimension
from canopygrid.layouts import PARTITION_COLUMN, PartitionedTable
from canopygrid.operators.blocks import BLOCK_KEYS, BLOCK_SIZE, assign_to_blocks
from canopygrid.operators.cells import TILE_CELL_KEYS
from canopygrid.operators.growth import propagate_heights
from canopygrid.operators.neighbours import with_adjacent_heights
from canopygrid.operators.scan_order import NEIGHBOURS, with_scan_neighbours
from canopygrid.store import Store

log = logging.getLogger(__name__)

GRID_TABLE = "filled_grid"
_OPEN_PART, _DISTANT_PART = -1, -2

# Number of commits after which unfilled cells are reclassified as active or inactive.
COMMITS_PER_PARTING = 16

# Enough rounds per commit to fill most gaps; the margin adds about 25% to each block.
MANY_ROUNDS = 16

# Takes the unfilled and most recently filled cells; returns the former, some of them now filled.
Step = Callable[[DataFrame], DataFrame]


def fill_from_adjacent(
    cells: DataFrame,
    keys: Sequence[str],
    store: Store,
    *,
    rounds_per_commit: int = 1,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Fill null heights with the median of the non-null heights of the eight adjacent cells.

    Adds ``fill_round``: 0 for known heights, null for those never filled. If ``store`` holds an
    unfinished fill, it is resumed and ``cells`` isn't evaluated.

    With ``rounds_per_commit`` above 1, that many rounds share one shuffle and one commit. The
    result is the same, but large gaps are filled much faster.
    """
    if rounds_per_commit < 1:
        raise ValueError("rounds_per_commit must be at least 1")

    def run_round(active: DataFrame) -> DataFrame:
        this_round = expr("max(fill_round) + 1 AS this_round")
        with_neighbours = with_adjacent_heights(
            active, keys, this_round, block_size=block_size
        )
        return (
            with_neighbours.filter("height IS NULL")
            .withColumns(updates)
            .select(*active.columns)
        )

    def run_batched_rounds(active: DataFrame) -> DataFrame:
        return propagate_heights(active, keys, rounds_per_commit, block_size)

    updates = {"height": median("around"), "fill_round": col("this_round")}
    step = run_round if rounds_per_commit == 1 else run_batched_rounds
    return _run_to_fixpoint(cells, step, rounds_per_commit, store, adjacent_within=keys)


def fill_from_scan_order(cells: DataFrame, store: Store) -> DataFrame:
    """Fill each tile's null heights with the median of the eight scan-order neighbours.

    Nulls sort last in that median, so a cell needs five non-null neighbours to be filled.
    See ``fill_from_adjacent`` for ``fill_round`` and ``store``.
    """
    height = median("around", slots=len(NEIGHBOURS))

    def run_round(active: DataFrame) -> DataFrame:
        messages = active.filter("height IS NOT NULL").selectExpr(
            "tile_id", "explode(listeners) AS cell", "height AS heard", "fill_round"
        )
        return (
            active.filter("height IS NULL")
            .unionByName(messages, allowMissingColumns=True)
            .groupBy("tile_id", "cell")
            .agg(*aggs)
            .filter("cx IS NOT NULL")
            .withColumn("height", height)
            .withColumn("fill_round", expr("IF(height IS NULL, NULL, this_round)"))
            .select(*active.columns)
        )

    aggs = [
        *(any_value(name, True).alias(name) for name in ("cx", "cy", "listeners")),
        expr(
            "sort_array(concat(any_value(around, true), collect_list(heard))) AS around"
        ),
        expr("coalesce(max(fill_round), 0) + 1 AS this_round"),
    ]
    filled = _run_to_fixpoint(_link_unfilled_cells(cells), run_round, 1, store)
    return filled.select(*TILE_CELL_KEYS, "height", "fill_round")


def _link_unfilled_cells(cells: DataFrame) -> DataFrame:
    """Precompute scan-order dependencies, which don't change during filling.

    Each unfilled cell gets ``around``, its neighbours' known heights, and ``listeners``, the
    unfilled cells (at most eight) that have it as a neighbour.
    """
    cells = cells.select(*TILE_CELL_KEYS, "height")
    keyed = cells.withColumn("open", when(col("height").isNull(), pair_key("cx", "cy")))
    unfilled = with_scan_neighbours(keyed, ["height", "open"]).filter(
        "open IS NOT NULL"
    )

    # Position 0 is the cell's own row; the rest register it as a listener on unfilled neighbours.
    exploded = unfilled.select(
        *keyed.columns,
        sorted_values([f"height_{neighbour}" for neighbour in NEIGHBOURS]).alias(
            "around"
        ),
        array("open", *(f"open_{neighbour}" for neighbour in NEIGHBOURS)).alias(
            "addresses"
        ),
    ).selectExpr("*", "posexplode(addresses) AS (place, cell)")
    cell_aggs = [
        expr(f"any_value(IF(place = 0, {name}, NULL), true) AS {name}")
        for name in ("cx", "cy", "around")
    ]
    listeners = expr("collect_list(IF(place > 0, open, NULL)) AS listeners")
    linked = (
        exploded.filter("cell IS NOT NULL")
        .groupBy("tile_id", "cell")
        .agg(*cell_aggs, listeners)
    )
    return linked.unionByName(
        cells.filter("height IS NOT NULL"), allowMissingColumns=True
    )


def _run_to_fixpoint(
    cells: DataFrame,
    step: Step,
    rounds_per_step: int,
    store: Store,
    adjacent_within: Sequence[str] | None = None,
) -> DataFrame:
    """Apply ``step`` and commit its result until no more cells can be filled.

    Pass the grid keys as ``adjacent_within`` to skip out-of-range cells. This is only valid if
    each round propagates values by at most one cell.
    """
    max_distance = COMMITS_PER_PARTING * rounds_per_step
    if GRID_TABLE not in store:
        initial_grid = cells.withColumn(
            "fill_round", expr("IF(height IS NULL, NULL, 0)")
        )
        store.notes["parted_until"] = max_distance
        _commit_rounds(store, initial_grid, range(1))
    last_round = store.notes["round"]
    while last_round in store.parts(GRID_TABLE) and store.parts(GRID_TABLE) & {
        _OPEN_PART,
        _DISTANT_PART,
    }:
        rounds = range(last_round + 1, last_round + 1 + rounds_per_step)
        if adjacent_within is not None and rounds[-1] > store.notes.get(
            "parted_until", 0
        ):
            _split_off_inactive_cells(store, adjacent_within, last_round, max_distance)
        _commit_rounds(
            store, step(store.read(GRID_TABLE, {_OPEN_PART, last_round})), rounds
        )
        last_round = rounds[-1]
    return store.read(GRID_TABLE)


def _split_off_inactive_cells(
    store: Store, keys: Sequence[str], last_round: int, max_distance: int
) -> None:
    """Mark unfilled cells inactive in blocks beyond ``max_distance`` of the last filled cells."""
    unfilled_partitions = {_OPEN_PART, _DISTANT_PART}
    block_keys = [*keys, *BLOCK_KEYS]
    frontier = store.read(GRID_TABLE, {last_round})
    active_blocks = (
        assign_to_blocks(frontier, max_distance, max_distance)
        .select(*block_keys)
        .distinct()
    )
    cells = assign_to_blocks(
        store.read(GRID_TABLE, unfilled_partitions), 0, max_distance
    )
    cells = join_dimension(
        cells,
        active_blocks.withColumn(PARTITION_COLUMN, lit(_OPEN_PART)),
        block_keys,
        "left",
    )
    partition = coalesce(PARTITION_COLUMN, lit(_DISTANT_PART))
    store.put(
        GRID_TABLE,
        PartitionedTable(
            cells.select(*frontier.columns, PARTITION_COLUMN),
            partition,
            replacing=unfilled_partitions,
        ),
    )
    store.commit(
        parted_until=last_round + max_distance,
        n_distant=store.read(GRID_TABLE, {_DISTANT_PART}).count(),
    )


def _commit_rounds(store: Store, cells: DataFrame, rounds: range) -> None:
    """Commit the rounds, recording the null count after each in the log and ``store.notes``."""
    observation = Observation()
    null_count_aggs = (
        expr(f"count_if(height IS NULL OR fill_round > {n}) AS after_{n}")
        for n in rounds
    )
    partition = expr(f"coalesce(fill_round, {_OPEN_PART})")
    store.put(
        GRID_TABLE,
        PartitionedTable(
            cells.observe(observation, *null_count_aggs),
            partition,
            replacing={_OPEN_PART},
        ),
    )

    n_distant = (
        store.notes["n_distant"] if _DISTANT_PART in store.parts(GRID_TABLE) else 0
    )
    null_counts = [
        n_distant + observation.get[f"after_{round_no}"] for round_no in rounds
    ]
    previous_counts = store.notes.get("null_heights", [])[: rounds.start]
    store.commit(round=rounds[-1], null_heights=previous_counts + null_counts)
    for round_no, n_null in zip(rounds, null_counts):
        log.info("fill round %d: %d null heights", round_no, n_null)
