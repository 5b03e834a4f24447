"""Masks, tokens, routes, similarity and gateway labels as Spark expressions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logsift.functions.gateway import label_gateway, normalize_path
from logsift.functions.routing import route_key, similarity, wildcards
from logsift.functions.text import (
    classify,
    epoch_to_ts,
    is_usable,
    join_tokens,
    mask,
    strip_value,
    tokenize,
)

ESC = "\x1b"


def one(spark, value, expr):
    return spark.createDataFrame([(value,)], "v string").select(expr.alias("out")).first()["out"]


@pytest.mark.parametrize(
    "preset,value,expected",
    [
        ("envoy", "10.0.0.1:8080 10.0.0.2 v2 15ms 42", "<ADDR> <IP> v2 15ms <NUM>"),
        ("envoy", "id 1B4E28BA-2FA1-11D2-883F-0016D3CCA427 x", "id <TID> x"),
        ("envoy", "é12 12é 12", "é12 12é <NUM>"),
        ("service", f"[40m{ESC}[32minfo{ESC}[39m: ok", "info: ok"),
        ("service", "from 10.0.0.1", "from <NUM>.<NUM>.<NUM>.<NUM>"),
        ("service", "[main] up", "[main] up"),
        ("service", "[m plain", "[m plain"),
        ("service_detailed", f"[40m{ESC}[32minfo{ESC}[39m: ok", "[<TIME>minfo: ok"),
        ("service_detailed", "at 10.0.0.1 id 1b4e28ba-2fa1-11d2-883f-0016d3cca427", "at <IP> id <UUID>"),
        ("generic", "blk_123 core1 10.0.0.1", "blk_<NUM> core<NUM> <IP>"),
        ("generic", "ch_-12 host7", "ch_-<NUM> host<NUM>"),
    ],
)
def test_masks(spark, preset, value, expected):
    assert one(spark, value, mask(F.col("v"), preset)) == expected


def test_unknown_preset_is_rejected():
    with pytest.raises(ValueError):
        mask(F.col("v"), "nope")


def test_tokens_and_line(spark):
    df = spark.createDataFrame([("  a\tb\x1cc  d\n",), ("   ",), ("",)], "v string")
    rows = df.select(tokenize("v").alias("t")).select("t", join_tokens("t").alias("line")).collect()
    assert [r["t"] for r in rows] == [["a", "b", "c", "d"], [], []]
    assert [r["line"] for r in rows] == ["a b c d", "", ""]


def test_usable_and_strip(spark):
    df = spark.createDataFrame([(" x ",), ("\t\n",), (None,), ("",), ("　y ",)], "v string")
    rows = df.select(is_usable("v").alias("u"), strip_value("v").alias("s")).collect()
    assert [r["u"] for r in rows] == [True, False, False, False, True]
    assert rows[0]["s"] == "x" and rows[4]["s"] == "y"


def test_classify_rules(spark):
    names = ["log_a-envoy_gateway", "log_a-service_application", "log_a-ENVOY_GATEWAY", "x-envoy_gateway.1", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    rows = df.select(
        classify("n", "suffix").alias("s"), classify("n", "substring").alias("c"), classify("n", "default").alias("d")
    ).collect()
    assert [r["s"] for r in rows] == ["envoy", "service", None, None, None]
    assert [r["c"] for r in rows] == ["envoy", "service", None, "envoy", None]
    assert [r["d"] for r in rows] == ["envoy", "service", "service", "service", "service"]


def test_epoch_timestamps(spark):
    df = spark.createDataFrame([("1749859204",), ("17x",), ("",), (None,), ("1749859204\n",)], "v string")
    rows = df.select(epoch_to_ts("v").alias("ts")).collect()
    assert str(rows[0]["ts"]) == "2025-06-14 00:00:04"
    assert [r["ts"] for r in rows[1:]] == [None, None, None, None]


@pytest.mark.parametrize(
    "line,depth,expected",
    [
        ("1a x 2b", 4, ["<*>"]),
        ("1a x end", 4, ["end"]),
        ("[go] x 2b", 4, ["[go]"]),
        ("[a] x <NUM>", 4, ["<*>"]),
        ("[a] x end", 4, ["end"]),
        ("a_b x end", 4, ["a_b"]),
        ("a b c", 5, ["a", "b"]),
        ("1a b c", 5, ["c", "b"]),
        ("solo", 5, ["solo"]),
        ("a b", 3, []),
    ],
)
def test_route_keys(spark, line, depth, expected):
    assert one(spark, line, route_key(F.split("v", " "), depth)) == expected


def test_similarity(spark):
    df = spark.createDataFrame(
        [(["a", "b", "c"], ["a", "<*>", "c"]), (["a", "<*>", "c"], ["a", "b", "c"]), (["<*>"], ["<*>"]), (["x"], ["<*>"])],
        "l array<string>, t array<string>",
    )
    rows = df.select(similarity("l", "t").alias("s"), wildcards("t").alias("w")).collect()
    assert [(r["s"], r["w"]) for r in rows] == [(1.0, 1), (pytest.approx(2 / 3), 0), (1.0, 1), (0.0, 1)]


# Gateway lines below are invented to exercise each label rule; made up for the test.
@pytest.mark.parametrize(
    "value,label",
    [
        ('"GET /product/AB12?x=1 HTTP/1.1" 200', "GET product/<*> → 200"),
        ('"GET / HTTP/1.1" 200', "GET / → 200"),
        ('"POST /shop.CartService/GetCart HTTP/2" 503', "POST CartService/GetCart → 503"),
        ('"GET /static/site.css HTTP/1.1" 304', "GET static/css → 304"),
        ('"- - -" 0 "10.0.0.9:4000" outbound|3306', "TCP → port:3306"),
        ('"- - -" 0 "10.0.0.9:4000" inbound|4000', "TCP"),
        ('"-  -\t-" 0', "TCP"),
        ("Warning stream closed", "envoy internal"),
        ("warning\tx", "envoy internal"),
        ("warnings are here", "? "),
        ("garbage", "? "),
        ('"get / HTTP/1.1" 200 x', "?  → 200"),
        (' "GET / HTTP/1.1" 200', "GET / → 200"),
    ],
)
def test_gateway_labels(spark, value, label):
    df = label_gateway(spark.createDataFrame([(value,)], "value string"))
    assert df.first()["pattern"] == label


def test_gateway_fields(spark):
    # An invented access line with every field present; made up for the test.
    value = (
        '"GET /api/v1/x HTTP/1.1" 404 - via_upstream "-" "1b4e28ba-2fa1-11d2-883f-0016d3cca427" '
        '"cart.svc:8080" "10.0.0.1:8080"'
    )
    r = label_gateway(spark.createDataFrame([(value,)], "value string")).first()
    assert (r["kind"], r["method"], r["path"], r["protocol"], r["status"]) == ("http", "GET", "/api/v1/x", "HTTP/1.1", "404")
    assert r["trace_id"] == "1b4e28ba-2fa1-11d2-883f-0016d3cca427"
    assert r["service"] == "cart.svc" and r["tcp_target"] is None


@pytest.mark.parametrize(
    "path,norm",
    [
        ("/", "/"),
        ("//", "//"),
        ("/a//b/", "a/b"),
        ("/p/ABC-12_X?q=1", "p/<*>"),
        ("/grpc.health.v1.Health/Check", "Health/Check"),
        ("/v1./x", "/x"),
        ("/über/straße", "über/straße"),
        ("/search?q=a/b", "search"),
    ],
)
def test_normalize_path(spark, path, norm):
    assert one(spark, path, normalize_path(F.col("v"))) == norm
