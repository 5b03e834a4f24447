"""Structured records, value profiles, examples, catalogue extension, incidents and outliers against plain Python."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from logsift.functions.text import fill_template, raw_tokens, split_template
from logsift.operators.matching import match_lines
from logsift.plans import catalog as cat
from logsift.plans import incidents, records, values
from logsift.plans.common import labelled_gateway_rows
from logsift.plans.lines import distinct_masked_lines
from tests import models
from tests.oracle_support import assert_same_rows, duckdb_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def typed(folder):
    return models.typed_lines(folder)


@pytest.fixture(scope="module")
def texts(folder):
    return pd.read_parquet(os.path.join(folder, "template_catalog.parquet")).set_index("template_id")


@pytest.fixture(scope="module")
def matches(typed, texts):
    """Distinct lines with a template, as ``template_id``, and its similarity."""
    d = models.distinct_lines(typed)
    found = [models.best_template(line, kind, texts.reset_index()) for kind, line in zip(d.log_type, d.line)]
    return d.assign(template_id=[f[0] for f in found], similarity=[f[1] for f in found])


def test_structured_records(spark, folder, typed, texts, matches):
    template_of = {(m.log_type, m.line): m.template_id for m in matches.itertuples()}
    want = []
    for r in typed.drop_duplicates(["source_file", "file_row"]).itertuples():
        number = template_of.get((r.log_type, r.line))
        row = [r.source_file, r.file_row, r.env, r.log_type, None, None, None]
        if number is not None and not pd.isna(number):
            value = re.sub(models.RULES["service"][0][0], "", r.value) if r.log_type == "service" else r.value
            pairs = list(zip(value.split(), texts.template[number].split(), strict=True))
            varied = [i for i, (a, b) in enumerate(pairs) if a != b]
            row[4:] = int(number), [i + 1 for i in varied], [pairs[i][0] for i in varied]
        want.append(row)
    got = values.structured_log_table(spark, folder)
    assert_same_rows(got, pd.DataFrame(want, columns=got.columns).astype({"template_id": object}))


def test_messages_can_be_rebuilt(spark, folder):
    found = values.structured_log_table(spark, folder).where("template_id is not null")
    tokens = cat.catalog(spark, folder).select("template_id", split_template("template").alias("tokens"))
    kind = F.when(F.col("log_name").endswith("envoy_gateway"), "envoy").otherwise("service")
    raw = records.records(spark, folder).select("source_file", "file_row", raw_tokens("value", kind).alias("raw")).distinct()
    both = found.join(tokens, "template_id").join(raw, ["source_file", "file_row"])
    assert both.count() == found.count() > 0
    assert both.where(fill_template("tokens", "positions", "params") != F.col("raw")).count() == 0


def test_wildcard_values(spark, folder, texts, matches):
    seen, kinds = defaultdict(Counter), {}
    for m in matches.dropna(subset=["template_id"]).itertuples():
        for i, (value, token) in enumerate(zip(m.line.split(" "), texts.template[m.template_id].split(), strict=True)):
            if token == "<*>":
                seen[int(m.template_id), i + 1][value] += m.weight
                kinds[int(m.template_id)] = m.log_type
    want = []
    for (number, position), own in seen.items():
        top, weight = min(own.items(), key=lambda x: (-x[1], x[0]))
        want.append((number, position, kinds[number], own.total(), len(own), top, weight / own.total()))
    got = values.wildcard_value_profile(spark, folder)
    assert_same_rows(got, pd.DataFrame(want, columns=got.columns))


def test_examples(spark, folder, typed, texts, matches):
    value_at = {(r.source_file, r.file_row): r.value for r in typed.itertuples()}
    want = []
    for number, own in matches.dropna(subset=["template_id"]).groupby("template_id"):
        for rank, m in enumerate(sorted(own.itertuples(), key=lambda m: (-m.weight, m.line))[:3], 1):
            at = m.first_file, m.first_row
            want.append((int(number), rank, m.log_type, texts.template[number], m.weight, m.similarity, *at, value_at[at]))
    got = values.template_examples(spark, folder)
    assert_same_rows(got, pd.DataFrame(want, columns=got.columns))


def test_catalogue_grows_by_what_it_lacks(spark, folder):
    old, lines = cat.catalog(spark, folder), distinct_masked_lines(spark, folder)
    extended, matched = cat.extend_catalog(lines, old)
    extended = extended.toPandas()
    before = old.toPandas()
    top = before.template_id.max()
    added = extended[extended.template_id > top]
    pd.testing.assert_frame_equal(
        extended[extended.template_id <= top].sort_values("template_id")[before.columns].reset_index(drop=True),
        before.sort_values("template_id").reset_index(drop=True), check_dtype=False,
    )
    assert added.template_id.is_unique and added.st.isna().all() and len(added)
    known = {(t.log_type, tuple(t.template.split())) for t in before.itertuples()}
    new = [(t.log_type, tuple(t.template.split())) for t in added.itertuples()]
    assert len(set(new)) == len(new) and not known & set(new)
    by_length = defaultdict(list)
    for kind, tokens in known | set(new):
        by_length[kind, len(tokens)].append(tokens)
    missed = matched.where("template_id is null").toPandas()
    for m in missed.itertuples():
        own = m.line.split(" ")
        assert any(all(t in (w, "<*>") for w, t in zip(own, tokens)) for tokens in by_length[m.log_type, len(own)])

    again = match_lines(lines, spark.createDataFrame(extended[["template_id", "log_type", "template"]]).withColumn("st", F.lit(None).cast("double")))
    wild = {key for key, found in by_length.items() for tokens in found if set(tokens) == {"<*>"}}
    assert all((r.log_type, r.n_tokens) in wild for r in again.where("template_id is null").collect())

    report = {r.log_type: r for r in cat.extend_catalog_from_logs(spark, folder).collect()}
    assert set(report) == {"envoy", "service"}
    for kind, r in report.items():
        assert r.new_lines == missed[missed.log_type == kind].weight.sum()
        assert r.lines == r.known_lines + r.new_lines
        assert r.new_templates == sum(k == kind for k, _ in new)


def plain_incidents(rows):
    windows = defaultdict(list)
    for r in rows:
        if r.kind == "http" and r.status and r.service and re.fullmatch("[0-9]+", r.timestamp or ""):
            windows[r.env, r.service, int(r.timestamp) // 600].append((int(r.status) >= 400, r.pattern))
    failing = {k: v for k, v in windows.items() if (n := sum(e for e, _ in v)) >= 2 and 2 * n >= len(v)}
    out = []
    for env, service, at in sorted(failing):
        if (env, service, at - 1) in failing:
            continue
        own, end = [], at
        while (env, service, end) in failing:
            own.append(failing[env, service, end])
            end += 1
        errors = Counter(p for w in own for e, p in w if e)
        top = min(errors, key=lambda p: (-errors[p], p))
        peak = max(sum(e for e, _ in w) / len(w) for w in own)
        out.append((env, service, *(pd.Timestamp(600 * t, unit="s") for t in (at, end)), sum(map(len, own)), errors.total(), peak, top))
    return out


def test_incidents(spark, folder):
    rows = labelled_gateway_rows(spark, folder).select("env", "service", "kind", "status", "timestamp", "pattern").collect()
    got = incidents.gateway_incidents(spark, folder)
    assert_same_rows(got, pd.DataFrame(plain_incidents(rows), columns=got.columns))


def test_instance_mixes(spark, folder):
    labels = cat.label_log_records(spark, folder).collect()
    mixes = defaultdict(Counter)
    for r in labels:
        mixes[r.env, re.sub(r"-[0-9]+\Z", "", r.cmdb_id), r.cmdb_id][r.log_type, r.template_id] += 1
    want = []
    for (env, service, name), own in mixes.items():
        peers = sum((m for (e, s, n), m in mixes.items() if (e, s) == (env, service) and n != name), Counter())
        n, p = own.total(), peers.total()
        distance = sum(abs(own[c] / n - peers[c] / p) for c in own | peers) / 2 if p else None
        want.append((env, name, service, n, p, distance))
    got = incidents.instance_mix_outliers(spark, folder)
    assert_same_rows(got, pd.DataFrame(want, columns=got.columns))


def test_source_files_are_reconciled(spark, folder):
    got = records.reconcile_source_files(spark, folder)
    assert_same_rows(got, duckdb_rows(folder, records.RECONCILE_SOURCE_FILES_SQL))
    assert got.agg(F.sum("rows")).first()[0] == records.records(spark, folder).count()


def test_shifts_of_very_large_counts(spark):
    steady = [("site1", 1, 600 * i, 300_000_000 + i % 2) for i in range(15)] + [("site1", 1, 9000, 900_000_000)]
    counts = spark.createDataFrame(steady, "env string, template_id long, start long, lines long")
    found = cat.shifted_counts(counts, 600, 12, 3.0).collect()
    assert [r.lines for r in found] == [900_000_000]
