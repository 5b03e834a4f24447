"""Record-level queries against their DuckDB reference SQL, on clean and odd data."""

from __future__ import annotations

import pytest

from logsift.plans import records as r
from tests.oracle_support import assert_same_rows, duckdb_rows


def test_late_arrivals_small_chunks_agree(spark, data_dir):
    # Chunked running maxima give the same answer whatever the chunk size.
    folder = data_dir("odd")
    assert_same_rows(r.late_arrivals(spark, folder, chunk_rows=7), duckdb_rows(folder, r.LATE_ARRIVALS_SQL))


def test_first_rows_all_records_numbered_in_file_order(spark, data_dir):
    folder = data_dir("odd")
    sql = r.FIRST_ROWS_PER_TYPE_SQL.replace("WHERE pos <= 1000", "")
    assert_same_rows(r.first_rows_per_type(spark, folder, n=0), duckdb_rows(folder, sql))
