"""Masks, tokens, distinct lines and catalogue matching against plain Python models."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from logsift.functions.routing import route_key
from logsift.plans import catalog as cat
from logsift.plans import lines as ln
from tests import models
from tests.oracle_support import assert_same_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def typed(folder):
    return models.typed_lines(folder)


@pytest.mark.parametrize(
    "query,log_type,preset",
    [
        (ln.mask_envoy_values, "envoy", "envoy"),
        (ln.mask_service_values, "service", "service"),
        (ln.mask_service_detailed, "service", "service_detailed"),
    ],
)
def test_masks_equal_python(spark, folder, typed, query, log_type, preset):
    rows = typed[typed.log_type == log_type]
    want = pd.DataFrame({"source_file": rows.source_file, "file_row": rows.file_row,
                         "masked": [models.mask(v, preset) for v in rows.value]})
    assert_same_rows(query(spark, folder), want)


def test_generic_mask_equals_python(spark, folder):
    t = pd.read_parquet(os.path.join(folder, "text_lines.parquet"))
    t = t[t.value.map(models.usable)]
    want = pd.DataFrame({"file_name": t.file_name, "line_no": t.line_no, "masked": [models.mask(v, "generic") for v in t.value]})
    assert_same_rows(ln.mask_generic_lines(spark, folder), want)


def test_tokens_equal_python(spark, folder, typed):
    want = typed[["source_file", "file_row", "log_type", "tokens", "n_tokens", "line"]]
    assert_same_rows(ln.tokenize_masked_lines(spark, folder), want)


def test_distinct_lines_equal_python(spark, folder, typed):
    assert_same_rows(ln.distinct_masked_lines(spark, folder), models.distinct_lines(typed))


def test_plain_distinct_lines_equal_python(spark, folder):
    t = pd.read_parquet(os.path.join(folder, "text_lines.parquet")).sort_values(["file_name", "line_no"])
    t["line"] = [" ".join(models.mask(v, "generic").split()) for v in t.value]
    t = t[t.line != ""]
    want = t.groupby("line", sort=False).agg(
        n_tokens=("line", lambda s: len(s.iloc[0].split(" "))), weight=("line", "size"),
        first_file=("file_name", "first"), first_line=("line_no", "first")).reset_index()
    assert_same_rows(ln.plain_distinct_lines(spark, folder), want)


ROUTES = [
    # tokens, levels, keys
    (["get", "user"], 1, ["get"]),
    (["get", "user"], 2, ["get", "user"]),
    (["r2", "c", "d4"], 1, ["<*>"]),  # digits at both ends
    (["r2", "c", "d4"], 2, ["<*>", "c"]),  # then only the last has one
    (["r2", "c", "done"], 2, ["done", "c"]),
    (["start", "c", "d4"], 2, ["start", "c"]),
    (["[a]", "b", "(c)"], 2, ["<*>", "b"]),  # punctuation at both ends, then only at the last
    (["a:", "b", "c"], 2, ["c", "b"]),
    (["a_b", "b", "c:"], 1, ["a_b"]),  # an underscore is no punctuation
    (["<NUM>"], 1, ["<*>"]),
    (["7"], 1, ["<*>"]),
]


def test_routing_keys(spark):
    for tokens, levels, keys in ROUTES:
        row = spark.createDataFrame([(tokens,)], "tokens array<string>").select(route_key("tokens", levels + 3).alias("r")).first()
        assert row.r == keys, tokens


def test_every_line_has_routes(spark, folder, typed):
    got = ln.route_keys(spark, folder).collect()
    lines = models.distinct_lines(typed)
    assert {(r.log_type, r.line, r.depth) for r in got} == {(k, line, d) for k, line in zip(lines.log_type, lines.line) for d in (4, 5)}
    assert all(len(r.route) == min(len(r.line.split(" ")), r.depth - 3) for r in got)


def test_token_length_profile(spark, folder, typed):
    g = typed.groupby(["log_type", "n_tokens"]).agg(rows=("line", "size"), distinct_lines=("line", "nunique")).reset_index()
    g["row_share"] = g.rows / g.groupby("log_type").rows.transform("sum")
    assert_same_rows(ln.token_length_profile(spark, folder), g)


def test_approx_distinct_lines(spark, folder, typed):
    t = typed[typed.n_tokens > 0]
    exact = t.groupby(["env", "log_type"]).agg(n=("line", "nunique"), rows=("line", "size"))
    got = ln.approx_distinct_lines(spark, folder).toPandas().set_index(["env", "log_type"])
    assert set(got.index) == set(exact.index)
    for key, row in got.iterrows():
        assert row["rows"] == exact.loc[key, "rows"]
        assert abs(row["approx_lines"] - exact.loc[key, "n"]) <= 0.05 * exact.loc[key, "n"]


# ------------------------------------------------------------ catalogue


@pytest.fixture(scope="module")
def catalog_pd(folder):
    return pd.read_parquet(os.path.join(folder, "template_catalog.parquet"))


@pytest.fixture(scope="module")
def matches(typed, catalog_pd):
    d = models.distinct_lines(typed)
    found = [models.best_template(line, lt, catalog_pd) for lt, line in zip(d.log_type, d.line)]
    d["template_id"] = [f[0] for f in found]
    d["similarity"] = [f[1] for f in found]
    return d


def test_similarity_scores_equal_python(spark, folder, typed, catalog_pd):
    d = models.distinct_lines(typed)
    rows = []
    for lt, line in zip(d.log_type, d.line):
        toks = line.split(" ")
        for r in catalog_pd.itertuples():
            tt = r.template.split()
            if r.log_type == lt and len(tt) == len(toks):
                rows.append((lt, line, r.template_id, models.similarity(toks, tt), tt.count("<*>")))
    want = pd.DataFrame(rows, columns=["log_type", "line", "template_id", "similarity", "wildcards"])
    assert_same_rows(cat.similarity_scores(spark, folder), want)


def test_match_equals_python(spark, folder, matches):
    want = matches[["log_type", "line", "n_tokens", "weight", "template_id", "similarity"]]
    assert_same_rows(cat.match_catalog_templates(spark, folder), want)


def test_unmatched_ranked(spark, folder, matches):
    u = matches[matches.template_id.isna()].copy()
    u = u.sort_values(["log_type", "weight", "line"], ascending=[True, False, True], key=None)
    u["rank"] = u.groupby("log_type").cumcount() + 1
    # Python sorts strings by code point, as Spark does.
    assert_same_rows(cat.unmatched_masked_lines(spark, folder), u[["log_type", "line", "n_tokens", "weight", "rank"]])


def labelled_records(typed, matches):
    key = matches.set_index(["log_type", "line"]).template_id
    t = typed.copy()
    t["template_id"] = [key.get((lt, line)) if n > 0 else None for lt, line, n in zip(t.log_type, t.line, t.n_tokens)]
    digits = t.timestamp.fillna("").str.fullmatch(r"[0-9]+")
    t["s"] = pd.to_numeric(t.timestamp.where(digits), errors="coerce")
    t["ts"] = pd.to_datetime(t.s, unit="s")
    return t


def test_label_records(spark, folder, typed, matches):
    t = labelled_records(typed, matches).drop_duplicates(["source_file", "file_row"])
    want = t[["source_file", "file_row", "log_id", "env", "cmdb_id", "log_type", "ts", "template_id"]]
    assert_same_rows(cat.label_log_records(spark, folder), want)


def test_trend_and_environments(spark, folder, typed, matches):
    t = labelled_records(typed, matches)
    h = t[t.s.notna()].copy()
    h["bucket"] = pd.to_datetime(h.s - h.s % 3600, unit="s")
    trend = h.groupby(["env", "log_type", "template_id", "bucket"], dropna=False).size().rename("lines").reset_index()
    assert_same_rows(cat.template_trend(spark, folder), trend)
    env = t.groupby(["env", "log_type", "template_id"], dropna=False).size().rename("lines").reset_index()
    env["share"] = env.lines / env.groupby(["env", "log_type"]).lines.transform("sum")
    assert_same_rows(cat.compare_environments(spark, folder), env)


def test_rare_and_first_seen(spark, folder, typed, matches, catalog_pd):
    t = labelled_records(typed, matches)
    t1 = t[t.n_tokens > 0]
    c = t1.groupby(["log_type", "template_id"], dropna=False).size().rename("lines").reset_index()
    c["share"] = c.lines / c.groupby("log_type").lines.transform("sum")
    rare = c[c.template_id.notna() & (c.share < 0.001)].merge(catalog_pd[["template_id", "template"]], on="template_id")
    assert_same_rows(cat.rare_templates(spark, folder), rare[["log_type", "template_id", "template", "lines", "share"]])
    r = t.drop_duplicates(["source_file", "file_row"])
    r = r[r.template_id.notna() & r.ts.notna()].sort_values(["ts", "cmdb_id"])
    g = r.groupby(["env", "template_id"]).agg(first_ts=("ts", "first"), last_ts=("ts", "max"),
                                               first_cmdb=("cmdb_id", "first"), lines=("ts", "size")).reset_index()
    assert_same_rows(cat.template_first_seen(spark, folder), g)


def test_frequency_shifts(spark, folder, typed, matches):
    t = labelled_records(typed, matches)
    t = t[t.s.notna() & t.template_id.notna()].copy()
    t["b"] = t.s - t.s % 600
    counts = t.groupby(["env", "template_id", "b"]).size()
    lo, hi = t.b.min(), t.b.max()
    rows = []
    for env, tid in sorted({(e, i) for e, i, _ in counts.index}):
        series = [int(counts.get((env, tid, b), 0)) for b in range(int(lo), int(hi) + 1, 600)]
        for i in range(12, len(series)):
            prior = pd.Series(series[i - 12:i], dtype=float)
            mean, sd = prior.mean(), prior.std(ddof=1)
            x = series[i]
            if (sd > 0 and abs(x - mean) > 3 * sd) or (sd == 0 and x != mean):
                rows.append((env, tid, pd.Timestamp(int(lo) + 600 * i, unit="s"), x, mean, sd))
    want = pd.DataFrame(rows, columns=["env", "template_id", "bucket", "lines", "mean", "stddev"])
    assert_same_rows(cat.frequency_shifts(spark, folder), want)


def test_generalize_matches(spark, folder, matches, catalog_pd):
    m = matches[matches.template_id.notna()]
    rows = []
    for tid, grp in m.groupby("template_id"):
        toks = [line.split(" ") for line in grp.line]
        refined = " ".join(col[0] if all(x == col[0] for x in col) else "<*>" for col in zip(*toks))
        c = catalog_pd[catalog_pd.template_id == tid].iloc[0]
        rows.append((tid, c.log_type, c.template, refined, grp.weight.sum(), len(grp)))
    want = pd.DataFrame(rows, columns=["template_id", "log_type", "template", "refined", "lines", "distinct_lines"])
    assert_same_rows(cat.generalize_catalog_matches(spark, folder), want)


def test_validate_catalog(spark, folder, catalog_pd):
    rows = []
    c = catalog_pd.copy()
    c["toks"] = c.template.map(lambda s: tuple(s.split()))
    dup = c.groupby(["log_type", "toks"]).template_id.transform("size") > 1
    for r, d in zip(c.itertuples(), dup):
        if d:
            rows.append((r.template_id, r.log_type, "duplicate_text", r.template))
        if r.toks and all(x == "<*>" for x in r.toks):
            rows.append((r.template_id, r.log_type, "all_wildcards", r.template))
        if not r.toks:
            rows.append((r.template_id, r.log_type, "empty", r.template))
        if not pd.isna(r.st) and not (0 <= r.st <= 1):
            rows.append((r.template_id, r.log_type, "bad_st", r.template))
    want = pd.DataFrame(rows, columns=["template_id", "log_type", "issue", "template"])
    assert_same_rows(cat.validate_template_catalog(spark, folder), want)


def test_error_window_templates(spark, folder, typed, matches):
    from logsift.plans import gateway

    # Wider windows and lower floors than the defaults, so the small tables have hot windows.
    width, min_share, min_n = 1800, 0.1, 5
    raw = models.records(folder)
    g = raw[raw.log_name.fillna("").str.endswith("envoy_gateway") & raw.value.map(models.usable)].copy()
    fields = gateway.parse_gateway_fields(spark, folder).toPandas()
    # Copies of a record parse the same, so one parse per position is enough.
    fields = fields.drop_duplicates(["source_file", "file_row"])
    g = g.merge(fields[["source_file", "file_row", "kind", "status"]], on=["source_file", "file_row"])
    digits = g.timestamp.fillna("").str.fullmatch(r"[0-9]+")
    g["s"] = pd.to_numeric(g.timestamp.where(digits), errors="coerce")
    g = g[(g.kind == "http") & g.status.notna() & g.s.notna()]
    g["w"] = g.s - g.s % width
    win = g.groupby(["env", "w"]).agg(n=("status", "size"), e=("status", lambda x: (x.astype(int) >= 400).sum()))
    hot = {k for k, r in win.iterrows() if r.n >= min_n and r.e / r.n >= min_share}

    t = labelled_records(typed, matches)
    t = t[(t.log_type == "service") & t.s.notna()].copy()
    t["hot"] = [(e, s - s % width) in hot for e, s in zip(t.env, t.s)]
    rows = []
    for env, grp in t.groupby("env"):
        hot_total, other_total = grp.hot.sum(), (~grp.hot).sum()
        for tid, tg in grp.groupby("template_id", dropna=False):
            h, o = int(tg.hot.sum()), int((~tg.hot).sum())
            if h == 0:
                continue
            hs = h / hot_total if hot_total else None
            os_ = o / other_total if other_total else None
            lift = hs / os_ if hs is not None and os_ else None
            rows.append((env, None if pd.isna(tid) else tid, h, o, hs, os_, lift))
    want = pd.DataFrame(rows, columns=["env", "template_id", "hot_lines", "other_lines", "hot_share", "other_share", "lift"])
    assert len(want) > 0
    got = cat.error_window_templates(spark, folder, width=width, min_error_share=min_share, min_with_status=min_n)
    assert_same_rows(got, want)


def test_compare_environments_wide_matches_long(spark, folder):
    long = cat.compare_environments(spark, folder).toPandas()
    wide = cat.compare_environments_wide(spark, folder).toPandas()
    envs = sorted(long.env.unique())
    assert [c for c in wide.columns if c not in ("log_type", "template_id")] == envs
    want = long.pivot_table(index=["log_type", "template_id"], columns="env", values="share", dropna=False).fillna(0.0)
    got = wide.set_index(["log_type", "template_id"])[envs]
    for key, row in got.iterrows():
        if key in want.index:
            assert all(abs(row[e] - want.loc[key, e]) < 1e-12 for e in envs)
    assert len(got) == long.groupby(["log_type", "template_id"], dropna=False).ngroups
