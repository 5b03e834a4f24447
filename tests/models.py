"""Plain Python models of the definitions, for checking the Spark jobs on real tables.

Python's regular expressions are Unicode-aware by default, like the ``(?U)``
patterns of the jobs, so the mask rules are written here in Python syntax.
"""

from __future__ import annotations

import os
import re

import pandas as pd

UUID_ANY = r"\b[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\b"
UUID_LOWER = r"\b[a-f0-9]{8}-[a-f0-9]{4}-[a-f0-9]{4}-[a-f0-9]{4}-[a-f0-9]{12}\b"
IPV4 = r"\b\d{1,3}(?:\.\d{1,3}){3}\b"

RULES = {
    "envoy": [(UUID_ANY, "<TID>"), (r"\b\d{1,3}(?:\.\d{1,3}){3}:\d+\b", "<ADDR>"), (IPV4, "<IP>"), (r"\b\d+\b", "<NUM>")],
    "service": [(r"\x1b\[[0-9;]*m|\[[0-9;]*[0-9][0-9;]*m", ""), (UUID_ANY, "<TID>"), (r"\b\d+\b", "<NUM>")],
    "service_detailed": [
        (r"\x1b\[[\d;]*[a-zA-Z]", ""),
        (r"\[\d{2,3}m", "[<TIME>m"),
        (UUID_LOWER, "<UUID>"),
        (IPV4, "<IP>"),
        (r"\b\d+\b", "<NUM>"),
    ],
    "generic": [(IPV4, "<IP>"), (r"\d+", "<NUM>")],
}


def mask(value: str, preset: str) -> str:
    for pattern, repl in RULES[preset]:
        value = re.sub(pattern, repl, value)
    return value


def usable(value) -> bool:
    return isinstance(value, str) and value.strip() != ""


def log_type(name) -> str | None:
    if not isinstance(name, str):
        return None
    if name.endswith("envoy_gateway"):
        return "envoy"
    if name.endswith("service_application"):
        return "service"
    return None


def records(folder: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder, "log_records.parquet"))


def typed_lines(folder: str) -> pd.DataFrame:
    """Usable typed records with masked tokens and canonical line."""
    df = records(folder)
    df = df.assign(log_type=df.log_name.map(log_type))
    df = df[df.log_type.notna() & df.value.map(usable)].copy()
    df["masked"] = [mask(v, t) for v, t in zip(df.value, df.log_type)]
    df["tokens"] = df.masked.map(str.split)
    df["n_tokens"] = df.tokens.map(len)
    df["line"] = df.tokens.map(" ".join)
    return df


def distinct_lines(df: pd.DataFrame) -> pd.DataFrame:
    df = df[df.n_tokens > 0].sort_values(["source_file", "file_row"])
    g = df.groupby(["log_type", "line"], sort=False)
    out = g.agg(n_tokens=("n_tokens", "first"), weight=("line", "size"), first_file=("source_file", "first"),
                first_row=("file_row", "first")).reset_index()
    return out


WILD = "<*>"


def similarity(line: list[str], tpl: list[str]) -> float:
    pairs = [(a, b) for a, b in zip(line, tpl) if b != WILD]
    if not pairs:
        return 1.0 if all(a == WILD for a in line) else 0.0
    return sum(a == b for a, b in pairs) / len(pairs)


def best_template(line: str, lt: str, catalog: pd.DataFrame):
    toks = line.split(" ")
    best = None
    for row in catalog.itertuples():
        ttoks = row.template.split()
        if row.log_type != lt or len(ttoks) != len(toks):
            continue
        s = similarity(toks, ttoks)
        w = ttoks.count(WILD)
        threshold = 0.5 if pd.isna(row.st) else row.st
        if s < threshold or (s == 0 and w == 0):
            continue
        key = (s, w, -row.template_id)
        if best is None or key > best[0]:
            best = (key, row.template_id, s)
    return (None, None) if best is None else (best[1], best[2])

