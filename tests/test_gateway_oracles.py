"""Gateway queries against their DuckDB reference SQL, on clean and odd data."""

from __future__ import annotations

import pytest

from logsift.plans import gateway as g
from tests.oracle_support import duckdb_rows


def test_approx_traces_close_to_exact(spark, data_dir):
    folder = data_dir("sf0.01")
    exact = duckdb_rows(
        folder, g.GATEWAY_ROWS_SQL + "SELECT env, service, count(DISTINCT trace_id) AS n, count(*) AS lines "
        "FROM gw WHERE trace_id IS NOT NULL GROUP BY env, service"
    )
    want = {(r.env, r.service): (r.n, r.lines) for r in exact.itertuples()}
    got = {(r["env"], r["service"]): (r["approx_traces"], r["lines"]) for r in g.approx_distinct_traces(spark, folder).collect()}
    assert set(got) == set(want)
    for key, (approx, lines) in got.items():
        n, exact_lines = want[key]
        assert lines == exact_lines
        assert abs(approx - n) <= 0.05 * n
