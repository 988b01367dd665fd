"""Cell neighbours in scan order, which continues across gaps and scan line boundaries.

A tile is scanned twice: by ``cx`` then ``cy`` (the *x scan*), and by ``cy`` then ``cx`` (the
*y scan*). A cell's eight neighbours are the previous and next cells in each scan, and the x-scan
neighbours of its two y-scan neighbours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, expr, inline, lag, lead

from canopygrid.functions.numeric import floor_div, pair_key

NEIGHBOURS = (
    "x_prev",
    "x_next",
    "y_prev",
    "y_next",
    "x_prev_y_prev",
    "x_prev_y_next",
    "x_next_y_prev",
    "x_next_y_next",
)

LINES_PER_STRIP = 16


def with_scan_neighbours(
    cells: DataFrame, value_cols: Sequence[str], lines_per_strip: int = LINES_PER_STRIP
) -> DataFrame:
    """Add ``<column>_<neighbour>`` for each column in ``value_cols`` and all eight neighbours."""
    with_x_neighbours = _with_lag_and_lead(cells, "x", "y", value_cols, lines_per_strip)
    x_neighbour_cols = [
        f"{name}_x_{suffix}" for name in value_cols for suffix in ("prev", "next")
    ]
    return _with_lag_and_lead(
        with_x_neighbours, "y", "x", [*value_cols, *x_neighbour_cols], lines_per_strip
    )


def _with_lag_and_lead(
    cells: DataFrame,
    major_axis: str,
    minor_axis: str,
    value_cols: Sequence[str],
    lines_per_strip: int,
) -> DataFrame:
    """Compute ``lag`` and ``lead`` over a whole tile without sorting it in a single task.

    The scan is partitioned into strips of a few lines. Each strip is padded with halo rows: the
    last cell of the previous non-empty strip and the first cell of the next one. These are looked
    up from an aggregate with one row per strip.
    """
    strips = cells.withColumns(
        {
            "strip": floor_div(f"c{major_axis}", lines_per_strip),
            "turn": pair_key(f"c{major_axis}", f"c{minor_axis}"),
        }
    )

    def boundary_fields_sql(agg_fn: str) -> str:
        return ", ".join(
            f"{agg_fn}({name}, turn) AS {name}" for name in ("turn", *value_cols)
        )

    strip_boundaries = strips.groupBy("tile_id", "strip").agg(
        expr(f"struct({boundary_fields_sql('min_by')}) AS head"),
        expr(f"struct({boundary_fields_sql('max_by')}) AS tail"),
    )
    tile_window = Window.partitionBy("tile_id").orderBy("strip")
    adjacent_cells = array(
        lag("tail").over(tile_window), lead("head").over(tile_window)
    )
    halo_rows = (
        strip_boundaries.withColumn("nearest", adjacent_cells)
        .select("tile_id", "strip", inline("nearest"))
        .filter("turn IS NOT NULL")
    )

    strip_window_sql = "OVER (PARTITION BY tile_id, strip ORDER BY turn)"
    neighbour_exprs = [
        f"{window_fn}({name}) {strip_window_sql} AS {name}_{major_axis}_{suffix}"
        for name in value_cols
        for suffix, window_fn in (("prev", "lag"), ("next", "lead"))
    ]
    return (
        strips.unionByName(halo_rows, allowMissingColumns=True)
        .selectExpr(*cells.columns, *neighbour_exprs)
        .filter("cx IS NOT NULL")
    )
