"""Readers and writers: CSV logs, plain text, count files, ingest and report outputs."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from logsift.plans import gateway, mining, records
from logsift.sources.tables import read_lines, read_logs
from tests.oracle_support import spark_rows

ESC = "\x1b"


def write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def log_tree(root: str) -> None:
    # Invented log files covering the awkward cases of the CSV format; made up for the test.
    header = "log_id,timestamp,cmdb_id,log_name,value\n"
    write(os.path.join(root, "site1", "a.csv"), header + (
        '1,1700000000,c-0,log_x-envoy_gateway,"""GET / HTTP/1.1"" 200 - ""a, b"""\n'
        "2,1700000001,c-0,log_x-service_application,\n"
        '3,1700000002,c-0,log_x-service_application,"   "\n'
        "4,1700000003,c-0\n"
        f'5,1700000004,c-0,log_x-service_application,{ESC}[32minfo{ESC}[39m: ok,extra\n'
    ))
    write(os.path.join(root, "site2", "deep", "b.CSV"), header + (
        '6,1700000005,c-1,log_y-service_application,"line one\nline two"\n'
        "7,1700000006,c-1,log_y-audit,hello\n"
    ))
    write(os.path.join(root, "site2", "notes.txt"), "not a log\n")


def test_read_logs_csv_cases(spark, scratch_dir):
    log_tree(scratch_dir)
    df = read_logs(spark, scratch_dir, multi_line=True)
    rows = {r["log_id"]: r for r in df.collect()}
    assert set(rows) == {"1", "2", "3", "4", "5", "6", "7"}
    assert rows["1"]["value"] == '"GET / HTTP/1.1" 200 - "a, b"'
    assert rows["2"]["value"] is None
    assert rows["3"]["value"] == "   "
    assert rows["4"]["log_name"] is None and rows["4"]["value"] is None
    assert rows["5"]["value"] == f"{ESC}[32minfo{ESC}[39m: ok"
    assert rows["6"]["value"] == "line one\nline two"
    assert rows["6"]["env"] == "site2" and rows["1"]["env"] == "site1"
    # Without multi-line mode a quoted newline splits the record, as line-splittable readers do.
    single = read_logs(spark, scratch_dir, multi_line=False)
    assert single.filter(F.col("log_id") == "6").first()["value"] != "line one\nline two"


def test_read_lines(spark, scratch_dir):
    write(os.path.join(scratch_dir, "n1.log"), "alpha 1\n\n  padded  \n")
    df = read_lines(spark, os.path.join(scratch_dir, "n1.log"))
    assert [r["value"] for r in df.collect()] == ["alpha 1", "", "  padded  "]


def test_gateway_report_file(spark, data_dir, scratch_dir):
    base = data_dir("odd")
    out = os.path.join(scratch_dir, "report")
    summary = gateway.write_gateway_pattern_report(spark, base, out)
    lines = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(os.path.join(out, "part-*")))).splitlines()
    assert lines[0] == "count\tpattern"
    counts = [int(x.split("\t", 1)[0]) for x in lines[1:]]
    assert counts == sorted(counts, reverse=True)
    assert len(lines) - 1 == summary["patterns"] and sum(counts) == summary["lines"]
    assert gateway.usable_envoy_rows(spark, base).count() == summary["lines"]


def test_quarantine_unparsed(spark, data_dir, scratch_dir):
    base = data_dir("odd")
    n = gateway.quarantine_unparsed_lines(spark, base, os.path.join(scratch_dir, "q"))
    assert n == gateway.gateway_unparsed_lines(spark, base).count()


def test_ingest_job_keeps_bytes_and_reports(spark, data_dir, scratch_dir):
    base = data_dir("odd")
    out = os.path.join(scratch_dir, "ingest")
    report = spark_rows(records.ingest_log_records_job(spark, base, out))
    raw = pq.read_table(os.path.join(base, "log_records.parquet")).to_pandas()
    assert report["read"].sum() == len(raw)
    typed = spark.read.parquet(os.path.join(out, "typed"))
    folders = [d for d in os.listdir(os.path.join(out, "typed")) if os.path.isdir(os.path.join(out, "typed", d))]
    assert folders and all(d.startswith("env=") for d in folders)
    joined = typed.select("source_file", "file_row", "value").join(
        spark.read.parquet(os.path.join(base, "log_records.parquet")).select("source_file", "file_row", F.col("value").alias("raw")),
        ["source_file", "file_row"],
    )
    assert joined.filter(F.col("value") != F.col("raw")).count() == 0
    reasons = {r["reason"] for r in spark.read.parquet(os.path.join(out, "quarantine")).select("reason").distinct().collect()}
    assert reasons <= {"no_value", "unknown_type"} and reasons


def test_template_files_and_sweep_csv(spark, data_dir, scratch_dir):
    base = data_dir("sf0.001")
    out = os.path.join(scratch_dir, "templates")
    mining.write_template_files(mining.template_mining_job(spark, base), out)
    assert {d for d in os.listdir(out) if not d.startswith("_") and not d.startswith(".")} == {"log_type=envoy", "log_type=service"}
    sweep = os.path.join(scratch_dir, "sweep")
    mining.parameter_sweep_to_csv(spark, base, sweep)
    files = glob.glob(os.path.join(sweep, "part-*.csv"))
    assert len(files) == 1
    assert open(files[0], encoding="utf-8").readline().startswith("log_type,depth,st,max_children,auto_st")
