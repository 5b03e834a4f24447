"""Mining jobs on the record table against the kernels run directly in Python."""

from __future__ import annotations

import glob
import os
import random
from collections import Counter

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logsift.operators.fold import TemplateMerger, TemplateMiner
from logsift.operators.mining import merge_templates, mine_templates, mine_templates_in_order, partial_templates
from logsift.operators.records import distinct_lines
from logsift.plans import lines as ln
from logsift.plans import mining
from logsift.sources.tables import read_logs
from tests import models
from tests.oracle_support import assert_same_rows, spark_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def typed(folder):
    return models.typed_lines(folder)


def assert_templates_cover(templates: pd.DataFrame, lines: list[str]) -> None:
    """Counts add up to the lines of each token count, and every line fits a template."""
    by_length = Counter(len(line.split(" ")) for line in lines)
    assert templates.groupby(templates.template.str.split(" ").map(len))["count"].sum().to_dict() == by_length
    patterns = [t.split(" ") for t in templates.template]
    for line in set(lines):
        tokens = line.split(" ")
        assert any(len(p) == len(tokens) and all(a in ("<*>", b) for a, b in zip(p, tokens)) for p in patterns), line


def test_ordered_mining_covers_every_line(spark, folder, typed):
    got = spark_rows(mining.early_lines_template_mining(spark, folder))
    for log_type, rows in typed[typed.n_tokens > 0].groupby("log_type"):
        assert_templates_cover(got[got.log_type == log_type], list(rows.line))


def test_mining_in_order_lets_early_lines_lead(spark):
    # Lines made up for the test: the frequent one comes last.
    rows = [("envoy", "open file one", "f", 0)] + [("envoy", "close the door now", "f", i) for i in (3, 4)]
    rows += [("envoy", "stop all work here", "f", 1)]
    df = spark.createDataFrame(rows, "log_type string, line string, source_file string, file_row long")
    df = df.withColumn("n_tokens", F.size(F.split("line", " ")))
    got = spark_rows(mine_templates_in_order(df, ["source_file", "file_row"], shards=1))
    assert sorted(zip(got.n_tokens, got.template_id, got.template, got["count"])) == [
        (3, 1, "open file one", 1), (4, 1, "stop all work here", 1), (4, 2, "close the door now", 2)
    ]


def test_service_report(spark, folder):
    df = models.records(folder)
    df = df[df.log_name.fillna("").str.endswith("service_application") & df.value.map(models.usable)].copy()
    lines = [" ".join(models.mask(v, "service_detailed").split()) for v in df.value]
    total = sum(line != "" for line in lines)
    whole = spark_rows(mining.service_template_ranking(spark, folder, k=1_000_000)).sort_values("rank")
    assert_templates_cover(whole, [line for line in lines if line])
    assert list(whole["rank"]) == list(range(1, len(whole) + 1)) and whole["count"].is_monotonic_decreasing
    top = spark_rows(mining.service_template_ranking(spark, folder)).sort_values("rank")
    assert list(top.template) == list(whole.template.head(20))
    assert top.coverage_pct.tolist() == pytest.approx([100.0 * whole["count"].head(5).sum() / total] * len(top))


def shard_fold_python(spark, folder, shards=16, **settings):
    """The distributed miner replayed in Python: same shards, same orders."""
    lines = distinct_lines(mining.masked_lines(spark, folder), by=["log_type"]).withColumn(
        "shard", F.pmod(F.xxhash64("line"), F.lit(shards)).cast("int")
    )
    d = spark_rows(lines.select("log_type", "line", "n_tokens", "weight", "shard"))
    parts = []
    for (lt, n, shard), grp in d.sort_values(["weight", "line"], ascending=[False, True]).groupby(["log_type", "n_tokens", "shard"]):
        m = TemplateMiner(int(n), settings.get("depth", 5), settings.get("max_children", 100), settings.get("st", 0.5),
                          settings.get("auto_st", False))
        for line, w in zip(grp.line, grp.weight):
            m.add(line.split(" "), int(w))
        parts += [(lt, int(n), shard, o, t, c, s) for o, _, t, c, s in m.export()]
    p = pd.DataFrame(parts, columns=["log_type", "n_tokens", "shard", "ordinal", "template", "count", "st"])
    level = p
    while True:  # groups of four shards first, then their results
        last = shards <= 4
        ranked = level.assign(group=0 if last else level["shard"] // 4)
        ranked = ranked.sort_values(["count", "template", "st", "shard", "ordinal"], ascending=[False, True, True, True, True])
        rows = []
        for (lt, n, group), grp in ranked.groupby(["log_type", "n_tokens", "group"]):
            mg = TemplateMerger(int(n))
            for t, c, s in zip(grp.template, grp["count"], grp.st):
                mg.add(t.split(), int(c), s)
            rows += [(lt, int(n), group, i - 1, t, c, s) for (i, t, c), s in zip(mg.export(), mg.st)]
        level, shards = pd.DataFrame(rows, columns=p.columns), -(-shards // 4)
        if last:
            return p, level.assign(template_id=level.ordinal + 1)[["log_type", "n_tokens", "template_id", "template", "count"]]


def test_distributed_miner_equals_python_replay(spark, folder, typed):
    parts, merged = shard_fold_python(spark, folder)
    assert_same_rows(mining.partial_template_mining(spark, folder), parts)
    got = mining.template_mining_job(spark, folder)
    assert_same_rows(got.drop("rank"), merged)
    counts = spark_rows(got).groupby("log_type")["count"].sum().to_dict()
    assert counts == typed[typed.n_tokens > 0].groupby("log_type").size().to_dict()


def test_every_line_is_covered_by_a_merged_template(spark, folder):
    got = spark_rows(mining.template_mining_job(spark, folder))
    templates = {}
    for lt, t in zip(got.log_type, got.template):
        toks = t.split(" ")
        templates.setdefault((lt, len(toks)), []).append(toks)
    d = spark_rows(ln.distinct_masked_lines(spark, folder))
    for lt, line in zip(d.log_type, d.line):
        toks = line.split(" ")
        assert any(all(b == "<*>" or a == b for a, b in zip(toks, tpl)) for tpl in templates[(lt, len(toks))]), line


def test_result_ignores_input_order_and_splits(spark, folder, scratch_dir):
    table = pq.read_table(os.path.join(folder, "log_records.parquet"))
    idx = list(range(table.num_rows))
    random.Random(11).shuffle(idx)
    shuffled = table.take(idx)
    other = os.path.join(scratch_dir, "shuffled")
    os.makedirs(other)
    pq.write_table(shuffled, os.path.join(other, "log_records.parquet"), row_group_size=997)
    a = mining.template_mining_job(spark, folder)
    b = mining.template_mining_job(spark, other)
    assert_same_rows(b, spark_rows(a))


def test_adaptive_thresholds_rise(spark, folder):
    parts = spark_rows(mining.adaptive_threshold_mining(spark, folder))
    wild = parts.template.map(lambda t: t.split().count("<*>") / len(t.split()))
    assert (parts.st - (0.5 + 0.5 * wild)).abs().max() < 1e-9
    assert (parts.st > 0.5).any()


def test_sweep_equals_separate_runs(spark, folder):
    sweep = spark_rows(mining.parameter_sweep_job(spark, folder))
    grid = spark_rows(mining.validate_mining_grid(spark, folder))
    assert len(sweep) == len(grid)
    for setting in [(5, 0.5, 100, False), (4, 0.3, 100, False), (5, 0.5, 100, True)]:
        depth, st, mc, auto = setting
        one = spark_rows(mining.template_mining_job(spark, folder, depth=depth, st=st, max_children=mc, auto_st=auto))
        for lt, n in one.groupby("log_type").size().items():
            row = sweep[(sweep.log_type == lt) & (sweep.depth == depth) & (sweep.st == st) & (sweep.max_children == mc)
                        & (sweep.auto_st == auto)]
            if len(row):
                assert int(row.num_templates.iloc[0]) == n


def test_grid_validation(spark, folder):
    g = pd.read_parquet(os.path.join(folder, "mining_grid.parquet"))
    ok = g.st.notna() & (g.st >= 0) & (g.st <= 1) & (g.depth >= 3) & (g.max_children >= 1)
    rows = set()
    for r in g[ok].itertuples():
        for lt in ([r.log_type] if isinstance(r.log_type, str) else ["envoy", "service"]):
            rows.add((lt, r.depth, r.st, r.max_children, bool(r.auto_st)))
    want = pd.DataFrame(sorted(rows), columns=["log_type", "depth", "st", "max_children", "auto_st"])
    assert_same_rows(mining.validate_mining_grid(spark, folder), want)
    assert mining.rejected_grid_rows(spark, folder).count() == int((~ok).sum())


def test_plain_text_mining_covers_every_line(spark, folder):
    t = pd.read_parquet(os.path.join(folder, "text_lines.parquet"))
    lines = [" ".join(models.mask(v, "generic").split()) for v in t.value.dropna()]
    assert_templates_cover(spark_rows(mining.plain_text_mining_job(spark, folder)), [line for line in lines if line])


def test_csv_folder_to_template_files(spark, scratch_dir):
    # Log rows made up for the test: doubled quotes, a line break, a blank and a missing value, another stream.
    text = (
        "log_id,timestamp,cmdb_id,log_name,value\n"
        '1,1,a,a-service_application,"say ""hi, you"" now"\n'
        '2,2,a,a-service_application,"say ""hi, you"" later"\n'
        '3,3,a,a-service_application,"first\nsecond"\n'
        '4,4,a,a-service_application,"  "\n'
        "5,5,a,a-service_application,\n"
        "6,6,a,other,ignored\n"
    )
    os.makedirs(os.path.join(scratch_dir, "in", "deep", "er"))
    with open(os.path.join(scratch_dir, "in", "deep", "er", "a.CSV"), "w") as f:
        f.write(text)
    out = os.path.join(scratch_dir, "out")
    got = spark_rows(mining.mine_csv_folder(spark, os.path.join(scratch_dir, "in"), out)).sort_values("log_type")
    assert got.values.tolist() == [["envoy", 0, 0, 0, 0.0], ["service", 4, 3, 2, 2.0]]
    files = glob.glob(os.path.join(out, "log_type=service", "part-*"))
    assert len(files) == 1
    with open(files[0]) as f:
        assert f.read().splitlines() == ['2\tsay "hi, you" <*>', "1\tfirst second"]
    mined = spark_rows(mine_templates(read_logs(spark, os.path.join(scratch_dir, "in"), multi_line=True)))
    assert sorted(mined["count"]) == [1, 2]


def test_partial_and_merge_operators_on_built_rows(spark):
    # Invented lines with repeats and odd spacing, made up for the test.
    rows = [("envoy", "a b c", 3), ("envoy", "a b d", 1), ("envoy", "x y", 2), ("service", "a b c", 1)]
    df = spark.createDataFrame(rows, "log_type string, line string, weight long").withColumn(
        "n_tokens", F.size(F.split("line", " "))
    )
    parts = partial_templates(df, ["log_type"], shards=1, depth=4)
    merged = spark_rows(merge_templates(parts, ["log_type"]))
    assert sorted(zip(merged.log_type, merged.template, merged["count"])) == [
        ("envoy", "a b <*>", 4), ("envoy", "x y", 2), ("service", "a b c", 1)
    ]


def test_mined_labels_agree_with_template_counts(spark, folder, typed):
    labels = spark_rows(mining.mined_template_labels(spark, folder))
    templates = spark_rows(mining.template_mining_job(spark, folder))
    # One row per record; every record with tokens has a template that covers its line.
    records = typed.drop_duplicates(["source_file", "file_row"])
    assert len(labels) == len(records)
    lines = records.set_index(["source_file", "file_row"]).line
    with_tokens = labels[labels.n_tokens > 0]
    assert with_tokens.template_id.notna().all() and labels[labels.n_tokens == 0].template_id.isna().all()
    for sf, fr, tpl in zip(with_tokens.source_file, with_tokens.file_row, with_tokens.template):
        toks, line = tpl.split(" "), lines[(sf, fr)].split(" ")
        assert len(toks) == len(line) and all(a == "<*>" or a == b for a, b in zip(toks, line))
    # Each template's count is the number of rows (copies included) whose line it took.
    members = typed[typed.n_tokens > 0].merge(
        labels[["source_file", "file_row", "template_id"]].drop_duplicates(), on=["source_file", "file_row"]
    )
    got = members.groupby(["log_type", "n_tokens", "template_id"]).size().to_dict()
    want = {(r.log_type, r.n_tokens, r.template_id): r.count for r in templates.itertuples()}
    assert got == want
