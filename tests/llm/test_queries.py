"""Tests for report queries on sample data, checked against reference SQL."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from canopygrid.llm import queries, queries_sql
from tests.compare import assert_same_rows, run_sql

SQL_BY_REPORT = {
    queries.repeated_passages: queries_sql.TEXTS_WITHOUT_REPEATED_PASSAGES,
    queries.repeated_lines: queries_sql.TEXTS_WITHOUT_REPEATED_LINES,
    queries.benchmark_leaks: queries_sql.BENCHMARK_LEAKS,
}


@pytest.mark.parametrize("report", SQL_BY_REPORT, ids=lambda report: report.__name__)
def test_reports_match_sql(spark, sample, report):
    tables = {
        name: pq.read_table(sample / f"{name}.parquet")
        for name in ("documents", "benchmark")
    }
    assert_same_rows(report(spark, sample), run_sql(SQL_BY_REPORT[report], **tables))
