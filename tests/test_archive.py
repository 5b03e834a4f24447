"""Archived logs come back unchanged, and take less space."""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from logsift.operators.archive import archive_records, restore_records
from logsift.operators.records import RECORD_COLUMNS
from logsift.plans import catalog as cat
from logsift.plans import records

ESC = "\x1b"
# Made up for the test: odd white space, colour codes anywhere, marks of the templates themselves.
VALUES = [
    "user 17 logged in", "  user 17\tlogged\n in \r\n", "user <*> logged in", "user  logged in", "User 17 logged in",
    f"{ESC}[32muser{ESC}[0m 17 logged in{ESC}[0m", f"us{ESC}[1;31mer 17 {ESC}[0m logged i{ESC}[0mn", f"[0m{ESC}[0m user é́ logged in",
    f"{ESC}[0m", "", None, " \t ", 'user "17" logged in', "user ünï logged in", "user 17 logged in [main]", "x" * 50_000,
    "user " + "9" * 50_000 + " logged in", "user 17 logged in" + f" {ESC}[0m" * 2_000,
]
NAMES = ["app-service_application", "edge-envoy_gateway", "other", None]


def as_counts(df):
    return df.groupBy(*RECORD_COLUMNS).count()


def assert_same_records(got, want):
    assert got.columns == list(RECORD_COLUMNS)
    got, want = as_counts(got), as_counts(want)
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0


def test_odd_values_survive(spark, scratch_dir):
    rows = [(str(i), None, "c", name, value, "site1", "f.csv", i) for name in NAMES for i, value in enumerate(VALUES)]
    logs = spark.createDataFrame(rows + rows[:5], "log_id string, timestamp string, cmdb_id string, log_name string, value string, env string, source_file string, file_row long")
    broken = logs.limit(1).withColumn("value", F.lit(b"user \xff logged in").cast("string"))
    logs = logs.union(broken)
    texts = [(1, "service", "user <*> logged in", None), (2, "envoy", " user  <*> logged in", None), (3, "envoy", "<*>", 0.0)]
    catalog = spark.createDataFrame(texts, "template_id long, log_type string, template string, st double")
    archive_records(logs, catalog, f"{scratch_dir}/a")
    assert_same_records(restore_records(spark, f"{scratch_dir}/a"), logs)

    stored = spark.read.parquet(f"{scratch_dir}/a/records")
    known = stored.where("template_id = 1")
    assert known.where("whole is not null or words rlike '(^| )(user|logged|in)( |$)'").count() == 0
    plain = known.where("file_row = 0").first()
    assert (plain.words, plain.spaces, plain.colours) == (" 17  ", None, None)


def test_no_records(spark, data_dir, scratch_dir):
    folder = data_dir("odd")
    archive_records(records.records(spark, folder).limit(0), cat.catalog(spark, folder), f"{scratch_dir}/a")
    assert restore_records(spark, f"{scratch_dir}/a").count() == 0
