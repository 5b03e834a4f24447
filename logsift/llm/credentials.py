"""Secrets in texts, with credentials of several parts linked by where they stand.

Three kinds of text are secrets by themselves: assigned passwords and tokens, cloud
access identifiers, and long hexadecimal strings.  Three more are weak: a login, a
random-looking key, an endpoint.  Alone each is harmless, so a weak part is only reported
with its complement near it: a key with an identifier, a login with a secret, and an
endpoint with both.

Parts of one text are matched by an interval join on cells of the text.  It runs once
for each distinct text, so copies cost nothing more.  Everything is DataFrame expressions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.llm.tables import free_names


class Part(NamedTuple):
    """A kind of credential part: ``group`` must have ``least`` characters in a match."""

    kind: str
    role: str
    weak: bool
    pattern: str
    group: int = 0
    least: int = 1


_ASSIGNED = r"""["']?\x20*[:=]\x20*["']?"""
#: In the order in which spans at one place are listed.
PARTS = (
    Part("assign", "secret", False, rf"((?i)password|passwd|secret|token|api_?key){_ASSIGNED}([A-Za-z0-9+/_.=-]+)", 2, 6),
    Part("access", "identifier", False, "AKIA[A-Z0-9]{16,}"),
    Part("hex", "secret", False, "[0-9a-f]{24,}"),
    Part("login", "identifier", True, rf"\b((?i)username|user|login|account|client_?id){_ASSIGNED}([A-Za-z0-9._@-]+)", 2, 3),
    Part("key", "secret", True, r"(?<![A-Za-z0-9+/])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{32,}"),
    Part("endpoint", "endpoint", True, r"\b(?:https?|wss?|ftp|ssh|s3|amqp|redis|mysql|mongodb|postgres(?:ql)?)://[A-Za-z0-9.:/@_-]+"),
)
#: Characters between two parts that still belong together.
REACH = 200

_SPAN = "struct<start:int,rank:int,end:int>"


def _spans(text: Column, part: Part) -> Column:
    """Where a part's pattern matches, from the left and without overlap, in code points.

    The pieces between matches and the matches themselves alternate in the text, so
    running lengths give the positions.
    """
    found = [F.regexp_extract_all(text, F.lit(part.pattern), F.lit(g)) for g in {0, part.group}]
    between = F.slice(F.split(text, part.pattern), 1, F.size(found[0]))
    steps = F.arrays_zip(between.alias("gap"), found[0].alias("match"), found[-1].alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))

    def step(so_far: Column, item: Column) -> Column:
        begin = so_far["at"] + F.length(item["gap"])
        end = begin + F.length(item["match"])
        span = F.struct(begin.alias("start"), F.lit(PARTS.index(part)).alias("rank"), end.alias("end"))
        good = F.length(item["value"]) >= part.least
        return F.struct(end.alias("at"), F.when(good, F.concat(so_far["spans"], F.array(span))).otherwise(so_far["spans"]).alias("spans"))

    return F.when(F.size(found[0]) > 0, F.aggregate(steps, start, step, lambda s: s["spans"])).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _value_of(rank: Column, field: str) -> Column:
    return F.element_at(F.array(*(F.lit(getattr(p, field)) for p in PARTS)), rank + 1)


def linked_parts(docs: DataFrame, key: str, text: str, reach: int = REACH) -> DataFrame:
    """(key, linked): per text the weak parts whose complements stand within ``reach``."""
    parts = docs.select(key, F.concat(*(_spans(F.col(text), p) for p in PARTS)).alias("parts"))
    roles = F.size(F.array_distinct(F.transform("parts", lambda p: _value_of(p["rank"], "role"))))
    some_weak = F.exists("parts", lambda p: _value_of(p["rank"], "weak"))
    parts = parts.withColumn("some", F.when(some_weak & (roles > 1), F.col("parts"))).select(key, F.explode("some").alias("part"))
    parts = parts.distinct().select(key, "part", _value_of(F.col("part.rank"), "role").alias("role"))
    # The cells in which a partner can start or end; a cell holds few parts, as each takes some characters.
    cells = F.sequence(F.floor((F.col("part.start") - reach) / reach), F.floor((F.col("part.end") + reach) / reach))
    weak = parts.where(_value_of(F.col("part.rank"), "weak")).withColumn("cell", F.explode(cells)).alias("a")
    # A long partner before a weak part may only end near it, so both of its ends count.
    ends = F.array_distinct(F.array(F.floor(F.col("part.start") / reach), F.floor(F.col("part.end") / reach)))
    other = parts.select(key, "part", "role", F.explode(ends).alias("cell")).alias("b")
    near = (F.col("b.part.start") <= F.col("a.part.end") + reach) & (F.col("a.part.start") <= F.col("b.part.end") + reach)
    apart = (F.col("b.part.start") >= F.col("a.part.end")) | (F.col("a.part.start") >= F.col("b.part.end"))
    met = weak.join(other, [key, "cell"]).where((F.col("a.role") != F.col("b.role")) & near & apart)
    met = met.groupBy(key, F.col("a.part").alias("part"), F.col("a.role").alias("role")).agg(
        F.max(F.col("b.role") == "identifier").alias("identifier"), F.max(F.col("b.role") == "secret").alias("secret")
    )
    whole = (F.col("role").isin("secret", "endpoint") <= F.col("identifier")) & (
        F.col("role").isin("identifier", "endpoint") <= F.col("secret")
    )
    return met.where(whole).groupBy(key).agg(F.collect_list("part").alias("linked"))


def find_credentials(docs: DataFrame, text: str = "text", reach: int = REACH) -> DataFrame:
    """``docs`` with ``spans``: (start, end, kind) of every secret, by start and then kind.

    Positions count code points; ``end`` is exclusive.  Spans of different kinds may
    overlap.  A null text counts as empty and has none.  Repeated rows are kept, and a
    column of ``docs`` named ``spans`` is replaced.  Parts longer than ``reach`` are linked
    by the characters next to them.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    # Names of their own, as the documents may have any columns.
    own, digest, more = free_names(docs, "_base", "_text", "_linked")
    linked = linked_parts(docs.select(F.sha2(body, 256).alias("_text"), body.alias("text")), "_text", "text", reach).toDF(digest, more)
    base = F.concat(*(_spans(body, p) for p in PARTS if not p.weak))
    found = docs.withColumns({own: base, digest: F.sha2(body, 256)}).join(linked, digest, "left")
    spans = F.sort_array(F.concat(own, F.coalesce(more, F.array().cast(f"array<{_SPAN}>"))))
    named = F.transform(
        spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), _value_of(s["rank"], "kind").alias("kind"))
    )
    return found.withColumn("spans", named).drop(own, digest, more)


def mask_credentials(docs: DataFrame, text: str = "text", mask: str = "[SECRET]", reach: int = REACH) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; overlapping ones become one.

    Texts without secrets stay as they are, null ones too.
    """
    body = F.col(text)
    (own,) = free_names(docs, "_own")
    found = find_credentials(docs.withColumnRenamed("spans", own), text, reach)
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(so_far: Column, span: Column) -> Column:
        gap = F.substring(body, so_far["at"] + 1, span["start"] - so_far["at"])
        done = F.when(span["start"] >= so_far["at"], F.concat(so_far["done"], gap, F.lit(mask))).otherwise(so_far["done"])
        return F.struct(done.alias("done"), F.greatest(so_far["at"], span["end"]).alias("at"))

    rest = F.aggregate("spans", start, step, lambda s: F.concat(s["done"], F.substring(body, s["at"] + 1, F.length(body))))
    out = found.withColumn(text, F.when(F.size("spans") > 0, rest).otherwise(body)).drop("spans")
    return out.withColumnRenamed(own, "spans").select(*docs.columns)
