"""Routing keys and similarity as column expressions.

Mining groups lines first by token count, then by up to ``depth - 3``
routing keys taken from the two ends of the line.  Similarity compares a
line with a template of the same length position by position.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logsift.functions.text import WILDCARD

HAS_DIGIT = r"(?U)\d"
# Punctuation: a character that is neither a word character nor white space.
HAS_PUNCT = r"(?U)[^\w\s]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def route_levels(n_tokens: Column | str, depth: int | Column) -> Column:
    """Number of routing levels: ``min(n_tokens, max(0, depth - 3))``."""
    d = depth if isinstance(depth, Column) else F.lit(depth)
    return F.least(_col(n_tokens), F.greatest(d - F.lit(3), F.lit(0)))


def route_key(tokens: Column | str, depth: int | Column) -> Column:
    """Routing keys of a token array, in level order.

    At each level the first and last remaining tokens are compared: digits
    decide first, punctuation second.  A key of ``<*>`` means both ends are
    variable; the token used as key, or the first one, is removed.
    """
    tokens = _col(tokens)
    levels = route_levels(F.size(tokens), depth)
    start = F.struct(
        F.array().cast("array<string>").alias("keys"),
        F.lit(1).alias("lo"),
        F.size(tokens).alias("hi"),
    )

    def step(acc: Column, _i: Column) -> Column:
        first = F.element_at(tokens, acc["lo"])
        last = F.element_at(tokens, acc["hi"])
        fd, ld = first.rlike(HAS_DIGIT), last.rlike(HAS_DIGIT)
        fp, lp = first.rlike(HAS_PUNCT), last.rlike(HAS_PUNCT)
        wild = F.lit(WILDCARD)
        key = (
            F.when(fd & ld, wild)
            .when(fd, last)
            .when(ld, first)
            .when(fp & lp, wild)
            .when(fp, last)
            .otherwise(first)
        )
        drop_last = (fd & ~ld) | (~fd & ~ld & fp & ~lp)
        return F.struct(
            F.concat(acc["keys"], F.array(key)).alias("keys"),
            F.when(drop_last, acc["lo"]).otherwise(acc["lo"] + 1).alias("lo"),
            F.when(drop_last, acc["hi"] - 1).otherwise(acc["hi"]).alias("hi"),
        )

    folded = F.aggregate(F.sequence(F.lit(1), F.greatest(levels, F.lit(1))), start, step)
    return F.when(levels > 0, folded["keys"]).otherwise(F.array().cast("array<string>"))


def wildcards(tokens: Column | str) -> Column:
    """Number of ``<*>`` positions."""
    return F.size(F.filter(_col(tokens), lambda t: t == F.lit(WILDCARD)))


def similarity(line_tokens: Column | str, template_tokens: Column | str) -> Column:
    """Matching positions divided by the template's non-wildcard positions.

    Asymmetric: a ``<*>`` in the line is a mismatch against a constant.  An
    all-wildcard template scores 1.0 when the line is also all wildcards and
    0.0 otherwise.  Both arrays must have the same length.
    """
    line, tpl = _col(line_tokens), _col(template_tokens)
    n = F.size(tpl)
    constant = n - wildcards(tpl)
    equal = F.size(
        F.filter(F.zip_with(line, tpl, lambda a, b: (a == b) & (b != F.lit(WILDCARD))), lambda x: x)
    )
    all_wild_line = wildcards(line) == F.size(line)
    return F.when(constant == 0, F.when(all_wild_line, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(
        equal.cast("double") / constant.cast("double")
    )


def generalize_tokens(a: Column | str, b: Column | str) -> Column:
    """Per position, the shared token or ``<*>``."""
    return F.zip_with(_col(a), _col(b), lambda x, y: F.when(x == y, x).otherwise(F.lit(WILDCARD)))
