"""Metric and record operators on small rows built by the test."""

from __future__ import annotations

import pytest

from logsift.operators import metrics
from logsift.operators.records import distinct_lines, drop_null_values, filter_log_type

# Rows below are invented for the test.


def test_mining_summary(spark):
    lines = spark.createDataFrame([("envoy", "a"), ("envoy", "b"), ("envoy", "c"), ("service", "x")], "log_type string, line string")
    templates = spark.createDataFrame([("envoy", "a <*>", 2), ("envoy", "c", 1)], "log_type string, template string, count long")
    rows = {r["log_type"]: r for r in metrics.mining_summary(lines, templates).collect()}
    assert (rows["envoy"]["total_lines"], rows["envoy"]["templates"], rows["envoy"]["compression_ratio"]) == (3, 2, 1.5)
    assert (rows["service"]["templates"], rows["service"]["compression_ratio"]) == (0, 0.0)


def test_log_counts_rollup(spark):
    df = spark.createDataFrame([("envoy", "f1"), ("envoy", "f1"), ("envoy", "f2"), ("service", "f1")], "log_type string, source_file string")
    got = {(r["log_type"], r["source_file"]): r["lines"] for r in metrics.log_counts(df).collect()}
    assert got == {("envoy", "f1"): 2, ("envoy", "f2"): 1, ("service", "f1"): 1, ("envoy", None): 3, ("service", None): 1, (None, None): 4}


def test_null_values_and_type_filters(spark):
    df = spark.createDataFrame(
        [("x-envoy_gateway", "v"), ("x-envoy_gateway.1", "v"), ("x-service_application", None)], "log_name string, value string"
    )
    assert drop_null_values(df).count() == 2
    assert filter_log_type(df, "envoy").count() == 1
    assert filter_log_type(df, "envoy", match="substring").count() == 2


def test_distinct_lines_weights_and_first_position(spark):
    df = spark.createDataFrame(
        [("envoy", "a b", 2, "f2", 1), ("envoy", "a b", 2, "f1", 9), ("envoy", "", 0, "f1", 1), ("envoy", "a b", 2, "f1", 9)],
        "log_type string, line string, n_tokens int, source_file string, file_row long",
    )
    rows = distinct_lines(df).collect()
    assert [(r["line"], r["weight"], r["first_file"], r["first_row"]) for r in rows] == [("a b", 3, "f1", 9)]
    assert distinct_lines(df, keep_empty=True).count() == 2
