"""Streaming jobs: any split into micro-batches, and a stop and restart, give the batch result."""

from __future__ import annotations

import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logsift.functions.text import floor_ts
from logsift.operators.matching import match_lines
from logsift.plans import catalog as cat
from logsift.plans.common import masked_records
from logsift.plans import gateway, mining, records
from logsift.sources.tables import LOG_RECORDS_SCHEMA
from logsift.streaming import jobs
from tests.oracle_support import assert_same_rows, spark_rows


def write_parts(folder: str, scale_dir: str, parts: int, start: int = 0, stop: int | None = None) -> None:
    """Split the record table, in file order, into ``parts`` Parquet files; write parts [start, stop)."""
    table = pq.read_table(os.path.join(scale_dir, "log_records.parquet"))
    order = pc.sort_indices(table, sort_keys=[("source_file", "ascending"), ("file_row", "ascending")])
    table = table.take(order)
    size = -(-table.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    for i in range(start, parts if stop is None else stop):
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"part-{i:04d}.parquet"))


@pytest.fixture(scope="module")
def odd_parts(tmp_path_factory, data_dir):
    folder = str(tmp_path_factory.mktemp("odd-parts"))
    write_parts(folder, data_dir("odd"), 5)
    return folder


def test_pattern_counts_equal_batch_for_any_split(spark, data_dir, odd_parts, tmp_path):
    base = data_dir("odd")
    want = gateway.pattern_counts_by_env(spark, base)
    got = jobs.gateway_pattern_counts_into(spark, odd_parts, str(tmp_path / "one-per-batch"), max_files=1)
    assert_same_rows(got, spark_rows(want))
    got_all = jobs.gateway_pattern_counts_into(spark, odd_parts, str(tmp_path / "all-at-once"))
    assert_same_rows(got_all, spark_rows(want))


def test_pattern_counts_survive_restart(spark, data_dir, tmp_path):
    base = data_dir("odd")
    src = str(tmp_path / "src")
    root = str(tmp_path / "run")
    write_parts(src, base, 6, 0, 3)
    first = spark_rows(jobs.gateway_pattern_counts_into(spark, src, root, max_files=1))
    assert first["lines"].sum() > 0
    write_parts(src, base, 6, 3, 6)
    final = jobs.gateway_pattern_counts_into(spark, src, root, max_files=2)
    assert_same_rows(final, spark_rows(gateway.pattern_counts_by_env(spark, base)))
    # A rerun over nothing new changes nothing.
    again = jobs.gateway_pattern_counts_into(spark, src, root)
    assert_same_rows(again, spark_rows(final))


def test_error_share_equals_batch(spark, data_dir, odd_parts, tmp_path):
    base = data_dir("odd")
    labelled = gateway.labelled_gateway_rows(spark, base).withColumn("_s", F.col("timestamp"))
    from logsift.functions.text import epoch_seconds

    labelled = labelled.withColumn("_s", epoch_seconds("timestamp")).filter(
        (F.col("kind") == "http") & F.col("status").isNotNull() & F.col("_s").isNotNull()
    )
    want = labelled.groupBy("env", floor_ts("_s", 300).alias("window")).agg(
        F.count(F.lit(1)).alias("with_status"), F.count_if(F.col("status").cast("int") >= 400).alias("errors")
    ).withColumn("error_share", F.col("errors") / F.col("with_status"))
    got = jobs.error_share_into(spark, odd_parts, str(tmp_path / "es"), max_files=2)
    assert_same_rows(got, spark_rows(want))


def test_catalog_windows_equal_batch(spark, data_dir, odd_parts, tmp_path):
    base = data_dir("odd")
    rows = match_lines(cat.timed_lines(spark, base, 300), cat.catalog(spark, base))
    want = rows.groupBy("env", "log_type", "template_id", floor_ts("_s", 300).alias("window")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    got = jobs.catalog_matching_into(spark, odd_parts, cat.catalog(spark, base), str(tmp_path / "cm"), max_files=2)
    assert_same_rows(got, spark_rows(want))


def test_new_line_alerts_once_and_counts_equal_batch(spark, data_dir, tmp_path):
    base = data_dir("odd")
    src, root = str(tmp_path / "src"), str(tmp_path / "run")
    write_parts(src, base, 4, 0, 2)
    jobs.new_line_alerts_into(spark, src, cat.catalog(spark, base), root, max_files=1)
    write_parts(src, base, 4, 2, 4)
    got = jobs.new_line_alerts_into(spark, src, cat.catalog(spark, base), root, max_files=1)
    unmatched = match_lines(masked_records(spark, base), cat.catalog(spark, base)).filter((F.col("n_tokens") > 0) & F.col("template_id").isNull())
    want = unmatched.groupBy("log_type", "line").agg(F.min("ts").alias("first_ts"), F.count(F.lit(1)).alias("lines"))
    assert_same_rows(got, spark_rows(want))
    alerts = jobs.read_batches(spark, os.path.join(root, "alerts"), got.select("log_type", "line", "first_ts").schema)
    assert alerts.count() == alerts.select("log_type", "line").distinct().count() == want.count()


def test_ingest_writes_each_position_once(spark, data_dir, tmp_path):
    base = data_dir("odd")
    src, root = str(tmp_path / "src"), str(tmp_path / "run")
    write_parts(src, base, 4, 0, 1)
    jobs.log_ingest_into(spark, src, root, max_files=1)
    write_parts(src, base, 4, 1, 4)
    got = jobs.log_ingest_into(spark, src, root, max_files=1)
    want = records.ingest_log_records(spark, base).dropDuplicates(["source_file", "file_row"])
    assert_same_rows(got, spark_rows(want))
    quarantine = jobs.read_batches(spark, os.path.join(root, "quarantine"), LOG_RECORDS_SCHEMA)
    raw = spark.read.parquet(os.path.join(base, "log_records.parquet")).count()
    assert quarantine.count() + records.ingest_log_records(spark, base).count() == raw


def test_streaming_mining_equals_batch_and_keeps_every_line(spark, data_dir, tmp_path):
    base = data_dir("sf0.001")
    src, root = str(tmp_path / "src"), str(tmp_path / "run")
    write_parts(src, base, 4, 0, 2)
    jobs.template_mining_into(spark, src, root, max_files=1)
    write_parts(src, base, 4, 2, 4)
    stepwise = spark_rows(jobs.template_mining_into(spark, src, root, max_files=1))
    want = spark_rows(mining.template_mining_job(spark, base).drop("rank"))
    assert stepwise.groupby(["log_type", "n_tokens"])["count"].sum().equals(want.groupby(["log_type", "n_tokens"])["count"].sum())
    assert_same_rows(jobs.template_mining_into(spark, src, str(tmp_path / "at-once")), want)


@pytest.mark.parametrize("published", [True, False])
def test_interrupted_last_batch_is_neither_lost_nor_repeated(spark, data_dir, tmp_path, published):
    base = data_dir("odd")
    src, root = str(tmp_path / "src"), tmp_path / "run"
    write_parts(src, base, 3)
    want = spark_rows(jobs.gateway_pattern_counts_into(spark, src, str(root), max_files=1))
    # The same run as a failure leaves it: the last batch is not committed, and its output is whole or in part.
    stopped = tmp_path / "stopped"
    shutil.copytree(root, stopped)
    for name in ("2", ".2.crc"):
        (stopped / "checkpoint" / "commits" / name).unlink()
    if not published:
        done = spark.read.parquet(str(root / "table" / "done")).filter("batch < 2")
        done.write.mode("overwrite").parquet(str(stopped / "table" / "done"))
        next((stopped / "table" / "rows" / "batch=2").rglob("part-*.parquet")).unlink()
    assert_same_rows(jobs.gateway_pattern_counts_into(spark, src, str(stopped), max_files=1), want)


def test_stream_without_matching_rows_gives_no_rows(spark, data_dir, tmp_path):
    table = pq.read_table(os.path.join(data_dir("odd"), "log_records.parquet"))
    (tmp_path / "src").mkdir()
    pq.write_table(table.slice(0, 0), tmp_path / "src" / "part.parquet")
    assert jobs.error_share_into(spark, str(tmp_path / "src"), str(tmp_path / "run")).count() == 0
    assert jobs.gateway_pattern_counts_into(spark, str(tmp_path / "src"), str(tmp_path / "run2")).count() == 0
