"""Matching lines against a template catalogue.

Most catalogues are small.  They are grouped into one row per
``(log_type, n_tokens)`` holding an array of candidate templates, and that
table is broadcast once its size has been checked.  Each line then meets
its candidates through a 1:1 equi-join and scores them with array
expressions: there is no shuffle of the lines, and no pair rows unless the
caller asks for them (:func:`score_pairs`).

Larger catalogues are joined by their tokens instead, so that a line only meets
templates that share a rare one with it (:func:`match_by_tokens`).  Both ways
give the same matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.routing import similarity, wildcards
from logsift.functions.text import WILDCARD
from logsift.functions.text import join_tokens, split_template
from logsift.sources.storage import cut_lineage

DEFAULT_MATCH_ST = 0.5
MAX_BROADCAST_TEMPLATES = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` (a shuffle join)."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def catalog_templates(catalog: DataFrame) -> DataFrame:
    """Catalogue rows with ``tokens``, ``n_tokens``, ``wildcards`` and canonical ``text``."""
    tokens = split_template("template")
    return catalog.select(
        "template_id", "log_type", "template", "st", tokens.alias("tokens")
    ).select(
        "template_id",
        "log_type",
        "template",
        "st",
        "tokens",
        F.size("tokens").alias("n_tokens"),
        wildcards("tokens").alias("wildcards"),
        join_tokens("tokens").alias("text"),
    )


def _candidates(catalog: DataFrame) -> DataFrame:
    """One row per ``(log_type, n_tokens)`` with the array of its templates."""
    return catalog_templates(catalog).groupBy("log_type", "n_tokens").agg(
        F.collect_list(
            F.struct("template_id", "tokens", "st", "wildcards", (F.col("n_tokens") - F.col("wildcards")).alias("const"))
        ).alias("cands")
    )


def candidate_table(catalog: DataFrame, max_templates: int = MAX_BROADCAST_TEMPLATES) -> DataFrame:
    """The templates of each ``(log_type, n_tokens)``; broadcast when there are few in all."""
    cands = _candidates(catalog)
    return F.broadcast(cands) if catalog.limit(max_templates + 1).count() <= max_templates else cands


def _scored(line_tokens: Column, cands: Column, line_all_wild: Column) -> Column:
    """Candidates with their similarity to the line.

    The line's tokens and whether they are all wildcards are columns computed
    once per line; each template brings its own constant-position count.
    """

    def score(c: Column) -> Column:
        equal = F.size(
            F.filter(F.zip_with(line_tokens, c["tokens"], lambda a, b: (a == b) & (b != F.lit(WILDCARD))), lambda x: x)
        )
        sim = F.when(c["const"] == 0, F.when(line_all_wild, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(
            equal.cast("double") / c["const"].cast("double")
        )
        return F.struct(
            c["template_id"].alias("template_id"),
            sim.alias("similarity"),
            c["wildcards"].alias("wildcards"),
            c["st"].alias("st"),
        )

    return F.transform(F.coalesce(cands, F.array()), score)


def _line_columns(df: DataFrame, tokens: Column) -> DataFrame:
    """Materialise the line's tokens and all-wildcards flag once per row."""
    return df.withColumn("_lt", tokens).withColumn("_lw", wildcards("_lt") == F.size("_lt"))


def with_candidates(lines: DataFrame, cands: DataFrame) -> DataFrame:
    """Attach each line's candidate array (NULL when none) by ``(log_type, n_tokens)``."""
    return lines.join(cands, ["log_type", "n_tokens"], "left")


def best_match(line_tokens: Column, cands: Column, line_all_wild: Column, default_st: float = DEFAULT_MATCH_ST) -> Column:
    """Struct ``(similarity, wildcards, neg_id, template_id)`` of the best qualifying template, or NULL.

    A template qualifies when its similarity reaches its threshold (the
    default when NULL) and it is not a zero-similarity template without
    wildcards.  Best: highest similarity, then most wildcards, then the
    smallest id.
    """
    scored = _scored(line_tokens, cands, line_all_wild)
    ok = F.filter(
        scored,
        lambda s: (s["similarity"] >= F.coalesce(s["st"], F.lit(default_st)))
        & ~((s["similarity"] == 0) & (s["wildcards"] == 0)),
    )
    keyed = F.transform(
        ok,
        lambda s: F.struct(
            s["similarity"].alias("similarity"),
            s["wildcards"].alias("wildcards"),
            (-s["template_id"]).alias("neg_id"),
            s["template_id"].alias("template_id"),
        ),
    )
    return F.array_max(keyed)


def match_by_tokens(lines: DataFrame, catalog: DataFrame, default_st: float = DEFAULT_MATCH_ST) -> DataFrame:
    """:func:`match_lines` for catalogues of any size.

    A template with ``c`` constant tokens of which a line must have ``m`` can't match unless the
    line has one of any ``c - m + 1`` of them.  Each template is therefore filed under those
    that the fewest templates share, by position.  Distinct lines look up their own
    tokens there, and only the templates found are scored.
    """
    size = ["log_type", "n_tokens"]
    templates = catalog_templates(catalog).withColumn("st", F.coalesce("st", F.lit(default_st)))
    templates = templates.where((F.col("n_tokens") > 0) & ~F.isnan("st")).withColumn("const", F.col("n_tokens") - F.col("wildcards"))
    templates = cut_lineage(templates.withColumn("number", F.monotonically_increasing_id()))
    texts = cut_lineage(lines.where(F.col("n_tokens") > 0).select(*size, "line").distinct().withColumn("_line", F.monotonically_increasing_id()))

    # A little less than the threshold, as products are rounded; the score decides.
    needed = F.greatest(F.ceil(F.col("st") * F.col("const") * (1 - 1e-9)), F.lit(1))
    filed = templates.select(*size, "number", (F.col("const") - needed + 1).alias("keep"), F.posexplode("tokens").alias("at", "token"))
    filed = filed.where((F.col("token") != WILDCARD) & (F.col("keep") > 0))
    place = [*size, "at", "token"]
    filed = filed.join(filed.groupBy(*place).agg(F.count("*").alias("sharing")), place)
    nth = F.row_number().over(Window.partitionBy("number").orderBy("sharing", "at"))
    filed = filed.withColumn("nth", nth).where(F.col("nth") <= F.col("keep")).select(*place, "number")
    own = texts.select(*size, "_line", F.posexplode(F.split("line", " ")).alias("at", "token"))
    pairs = own.join(filed, place).select("_line", "number").distinct()

    scored = pairs.join(templates.select("number", "template_id", "tokens", "wildcards", "st"), "number").join(texts.select("_line", "line"), "_line")
    scored = scored.withColumn("similarity", similarity(F.split("line", " "), "tokens")).where(F.col("similarity") >= F.col("st"))

    def ranked(similar: Column) -> Column:
        return F.struct(similar.alias("similarity"), "wildcards", (-F.col("template_id")).alias("neg_id"))

    found = scored.groupBy("_line").agg(F.max(ranked(F.col("similarity"))).alias("_found"))
    # Templates that match without a common token: those of wildcards alone, and those that accept any line.
    others = templates.groupBy(*size).agg(
        F.max(F.when((F.col("const") == 0) & (F.col("st") <= 1), ranked(F.lit(1.0)))).alias("_wild"),
        F.max(F.when((F.col("wildcards") > 0) & (F.col("st") <= 0), ranked(F.lit(0.0)))).alias("_any"),
    )
    wild = F.when(wildcards(F.split("line", " ")) == F.col("n_tokens"), F.col("_wild"))
    matched = texts.join(found, "_line", "left").join(others, size, "left").withColumn("_best", F.array_max(F.array("_found", wild, "_any")))
    matched = matched.where(F.col("_best").isNotNull()).select("log_type", "line", "_best")
    return lines.join(matched, ["log_type", "line"], "left").select(
        *lines.columns, (-F.col("_best.neg_id")).alias("template_id"), F.col("_best.similarity").alias("similarity")
    )


def match_lines(lines: DataFrame, catalog: DataFrame, tokens: Column | None = None,
                default_st: float = DEFAULT_MATCH_ST, max_templates: int = MAX_BROADCAST_TEMPLATES) -> DataFrame:
    """Add ``template_id`` and ``similarity`` of each line's best catalogue template.

    ``lines`` needs ``log_type``, ``n_tokens`` and ``line`` (tokens joined by
    single spaces).  Lines without tokens match nothing.  The result comes out
    of a one-row generator, so later filters on ``template_id`` stay above it
    and the scoring runs once per line.  Catalogues of over ``max_templates``
    are not broadcast but joined by tokens; streams, which allow only one
    aggregation, then shuffle to meet them.
    """
    few = catalog.limit(max_templates + 1).count() <= max_templates
    if not few and not lines.isStreaming:
        return match_by_tokens(lines, catalog, default_st)
    toks = tokens if tokens is not None else F.split(F.col("line"), " ")
    keep = list(lines.columns)
    cands = F.broadcast(_candidates(catalog)) if few else _candidates(catalog)
    joined = with_candidates(_line_columns(lines, toks), cands)
    best = best_match(F.col("_lt"), F.when(F.col("n_tokens") > 0, F.col("cands")), F.col("_lw"), default_st)
    result = F.struct(best["template_id"].alias("template_id"), best["similarity"].alias("similarity"))
    return joined.select(*keep, F.inline(F.array(result)))


def score_pairs(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per (line, same-type same-length template) with similarity and wildcards."""
    cands = candidate_table(catalog)
    joined = _line_columns(lines, F.split(F.col("line"), " ")).join(cands, ["log_type", "n_tokens"], "inner")
    scored = _scored(F.col("_lt"), F.col("cands"), F.col("_lw"))
    return joined.select("log_type", "line", F.inline(scored)).select(
        "log_type", "line", "template_id", "similarity", F.col("wildcards").cast("int")
    )
