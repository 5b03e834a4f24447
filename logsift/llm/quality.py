"""Text quality rules: one table of thresholds, compiled into a single projection.

Every measure is a column expression over the text, so the rules run where the scan
runs, without user functions and without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is was that for with be this are "
    "der die das und von den mit ist nicht ein eine zu "
    "le la les de des et un une du que qui dans pour "
    "el los las y en una con por para se no es"
).split()


class Threshold(NamedTuple):
    """A text passes if ``least`` <= its ``measure`` <= ``most``; None leaves an end open."""

    measure: str
    least: float | None
    most: float | None


#: A ratio is per word or per line with a word.  ``stop_word_ratio`` grants every text one stop word,
#: so that it binds only those of 25 words and more.
THRESHOLDS = (
    Threshold("n_words", 10, None),
    Threshold("repeat_ratio", None, 0.2),
    Threshold("mean_word_length", 2, 14),
    Threshold("symbol_ratio", None, 0.5),
    Threshold("mark_ratio", None, 0.5),
    Threshold("stop_word_ratio", 0.04, None),
    Threshold("dup_line_ratio", None, 0.5),
)

_SPACES = "[ \\t-\\r]+"


def _repeated_words(grams: Column, ordered: Column) -> Column:
    """Words in windows of five that occur again, from window hashes in order (h, i)."""
    again = F.filter(
        ordered,
        lambda g, k: F.coalesce(g["h"] == F.get(ordered, k - 1)["h"], F.lit(False))
        | F.coalesce(g["h"] == F.get(ordered, k + 1)["h"], F.lit(False)),
    )
    starts = F.sort_array(F.transform(again, lambda g: g["i"]))
    start = F.struct(F.lit(0).alias("n"), F.lit(-5).alias("last"))
    return F.aggregate(
        starts,
        start,
        lambda a, i: F.struct((a["n"] + F.least(F.lit(5), i - a["last"])).alias("n"), i.alias("last")),
        lambda a: a["n"],
    )


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts and ratios that thresholds may name.

    Words are runs of characters other than ASCII white space.  A null text counts as
    empty: all counts are 0, and so are the ratios.  Very long texts are measured
    whole.  Columns of ``docs`` with the names of the new ones are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))

    def characters(pattern: str) -> Column:
        return (F.length(body) - F.length(F.regexp_replace(body, pattern, ""))).cast("long")

    out = docs.withColumns(
        {
            "_words": F.array_remove(F.split(body, _SPACES), ""),
            "_lines": lines,
            "word_chars": (F.length(F.regexp_replace(body, _SPACES, ""))).cast("long"),
            "n_symbols": characters("[#*$%&|<>]"),
            "_marks": characters("[!?]"),
        }
    )
    out = out.withColumns(
        {
            "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
            "n_words": F.size("_words").cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_stop_words": F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long"),
        }
    ).drop("_words", "_lines")
    hashes = F.col("_hashes")
    out = out.withColumn(
        "_grams",
        F.transform(
            F.slice(hashes, 1, F.greatest(F.size(hashes) - 4, F.lit(0))),
            lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, 5))),
        ),
    ).drop("_hashes")
    grams = F.col("_grams")
    pairs = F.sort_array(F.transform(grams, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # Most texts repeat no window; only the others need their windows sorted.
    out = out.withColumn("_ordered", F.when(F.size(F.array_distinct(grams)) < F.size(grams), pairs))
    out = out.withColumn(
        "n_repeat_words", F.coalesce(_repeated_words(grams, F.col("_ordered")), F.lit(0)).cast("long")
    ).drop("_grams", "_ordered")

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))

    return out.withColumns(
        {
            "repeat_ratio": share("n_repeat_words", "n_words"),
            "mean_word_length": share("word_chars", "n_words"),
            "symbol_ratio": share("n_symbols", "n_words"),
            "mark_ratio": share("_marks", "n_words"),
            "stop_word_ratio": F.coalesce(F.try_divide(F.col("n_stop_words") + 1, F.col("n_words")), F.lit(0.0)),
            "dup_line_ratio": share("n_dup_lines", "n_lines"),
        }
    ).drop("_marks")


def failed_rules(thresholds: Sequence[Threshold] = THRESHOLDS) -> Column:
    """Names of the measures out of bounds, in the table's order."""

    def broken(t: Threshold) -> Column:
        low = F.lit(False) if t.least is None else F.col(t.measure) < t.least
        high = F.lit(False) if t.most is None else F.col(t.measure) > t.most
        return F.when(low | high, t.measure)

    return F.array_compact(F.array(*(broken(t) for t in thresholds)))


def judge_quality(docs: DataFrame, thresholds: Sequence[Threshold] = THRESHOLDS, text: str = "text") -> DataFrame:
    """``docs`` with its measures, ``failed`` (names of broken rules) and ``kept``."""
    return text_measures(docs, text).withColumn("failed", failed_rules(thresholds)).withColumn("kept", F.size("failed") == 0)


def drop_poor_texts(docs: DataFrame, thresholds: Sequence[Threshold] = THRESHOLDS, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that break no rule, with their own columns only."""
    row = F.struct(*(F.col(c) for c in docs.columns)).alias("_row")
    judged = judge_quality(docs.select(F.col(text).alias("_text"), row), thresholds, "_text")
    # A filter on ``kept`` would be pushed to the scan with every measure repeated in it; one on a generated row is not.
    kept = judged.select(F.explode_outer(F.when(F.col("kept"), F.array("_row"))).alias("_row"))
    return kept.where("_row is not null").select("_row.*")
