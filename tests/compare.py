"""Helpers for running DuckDB SQL over a directory of tables and comparing results."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from canopygrid.schemas import TABLE_SCHEMAS


def run_sql(
    sql: str, folder: str | os.PathLike | None = None, **tables: pa.Table
) -> pa.Table:
    """Run SQL over the input tables in ``folder`` and any additional Arrow tables."""
    # Disable spilling so that a runaway query fails instead of filling the disk.
    with duckdb.connect(
        config={"temp_directory": "", "memory_limit": "6GB"}
    ) as connection:
        for name in TABLE_SCHEMAS if folder else ():
            path = Path(folder, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal schemas and rows, ignoring row order and comparing floats to nine decimals."""
    actual = _normalise_table(actual)
    expected = _normalise_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            equal = np.isclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-12, atol=1e-9
            )
        else:
            equal = pc.equal(actual_col, expected_col).fill_null(False).to_numpy()
        mismatches = np.flatnonzero(
            ~(equal | pc.and_(actual_col.is_null(), expected_col.is_null()).to_numpy())
        )
        assert not mismatches.size, (
            f"{name} differs in {mismatches.size} rows, first {actual.take(mismatches[:1]).to_pylist()} "
            f"instead of {expected.take(mismatches[:1]).to_pylist()}"
        )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = [tuple(row) for row in selected_df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _normalise_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_timestamp(column.type):
            column = column.cast(pa.timestamp("us"))
        elif pa.types.is_list(column.type):
            column = pc.binary_join(column.cast(pa.list_(pa.string())), ",")
        columns[name] = column
    sort_keys = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_keys])
