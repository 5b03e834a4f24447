"""Latencies, message numbers, anomalous windows, mining accuracy and published tables against plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from logsift.plans import catalog as cat
from logsift.plans import gateway, incidents, mining, records, values
from logsift.plans.common import labelled_gateway_rows
from tests.oracle_support import assert_same_rows, spark_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return data_dir(request.param)


def at_percent(values, percent):
    """The smallest value that at least so many percent don't exceed."""
    return sorted(values)[-(-percent * len(values) // 100) - 1]


def test_latencies(spark, folder):
    calls = defaultdict(list)
    for r in labelled_gateway_rows(spark, folder).where("kind = 'http' and method is not null").select("env", "method", "norm_path", "value").collect():
        after = re.split(r'HTTP/\d(?:\.\d)?"', r.value, maxsplit=1)[1]
        parts = re.fullmatch(r'\s+((?:\S+\s+){4})"[^"]*"((?:\s+\S+){2})\s+(\S+)(\s.*)?', after, re.DOTALL)
        if parts and re.fullmatch("[0-9]{1,15}", parts[3]):
            calls[r.env, r.method, r.norm_path].append(int(parts[3]))
    want = [(*k, len(v), *(at_percent(v, p) for p in (50, 95, 99)), max(v), sum(v)) for k, v in calls.items()]
    got = gateway.gateway_latency_report(spark, folder)
    assert_same_rows(got, pd.DataFrame(want, columns=got.columns))
    assert len(want) > 50


def test_numbers_in_messages(spark, folder):
    series = defaultdict(list)
    for r in values.structured_records(spark, folder).where("template_id is not null and ts is not null").collect():
        for position, param in zip(r.positions, r.params):
            bare = re.sub(r"^(?:[^\w-]|_)+|(?:[^\w-]|_)+\Z", "", param)
            found = re.fullmatch(r"(?:[\w.-]+=)?(-?[0-9]+(?:\.[0-9]+)?)([A-Za-z]{0,3})", bare)
            if found:
                series[r.env, r.template_id, position, found[2], r.ts.replace(minute=0, second=0)].append(float(found[1]))
    want = [(*k, len(v), min(v), at_percent(v, 50), at_percent(v, 95), max(v)) for k, v in series.items()]
    got = values.message_number_metrics(spark, folder)
    assert_same_rows(got, pd.DataFrame(want, columns=got.columns))


def test_windows_unlike_the_usual(spark, folder):
    usual, windows = defaultdict(Counter), defaultdict(Counter)
    for r in cat.label_log_records(spark, folder).where("ts is not null").collect():
        window = pd.Timestamp(r.ts).floor("600s")
        usual[r.env, r.cmdb_id][r.log_type, r.template_id] += 1
        windows[r.env, r.cmdb_id, window][r.log_type, r.template_id] += 1
    found = {(r.env, r.cmdb_id, pd.Timestamp(r.window)): r for r in incidents.anomalous_log_windows(spark, folder).collect()}
    assert set(found) == set(windows)
    for key, seen in windows.items():
        own, n = usual[key[:2]], seen.total()
        apart = {c: k * math.log(k * own.total() / (n * own[c])) for c, k in seen.items()}
        r = found[key]
        assert r.records == n and r.score == pytest.approx(2 * sum(apart.values()), abs=2e-6) and r.score >= 0
        assert apart[r.top_log_type, r.top_template_id] == pytest.approx(max(apart.values()))


def test_mining_accuracy(spark, folder):
    got = spark_rows(cat.mining_accuracy_report(spark, folder))
    matched = spark_rows(cat.match_catalog_templates(spark, folder))
    by = ["log_type", "template_id"]
    sums = [df.fillna({"template_id": -1}).groupby(by)[n].sum().to_dict() for df, n in ((got, "lines"), (matched, "weight"))]
    assert sums[0] == sums[1]
    assert not got.duplicated(["log_type", "mined_template", "template_id"]).any()
    for share, group in (("mined_share", ["log_type", "mined_template"]), ("catalog_share", by)):
        assert got.groupby(group, dropna=False)[share].sum().tolist() == pytest.approx([1.0] * got.groupby(group, dropna=False).ngroups)


def test_pair_accuracy(spark):
    shared = [("envoy", "a", 1, 2), ("envoy", "a", 2, 1), ("envoy", "b", 2, 3), ("envoy", "b", None, 9)]
    records = [(mined, known) for _, mined, known, n in shared for _ in range(n) if known]
    pairs = [(x, y) for i, x in enumerate(records) for y in records[:i]]
    both = sum(x == y for x, y in pairs)
    mined, known = sum(x[0] == y[0] for x, y in pairs), sum(x[1] == y[1] for x, y in pairs)
    (row,) = cat.pair_accuracy(spark.createDataFrame(shared, "log_type string, mined_template string, template_id long, lines long")).collect()
    precision, recall = both / mined, both / known
    assert tuple(row) == pytest.approx(("envoy", precision, recall, 2 * precision * recall / (precision + recall)))
