"""What stands behind catalogue templates: the values that vary, and messages as examples.

Records and lines keep to the templates of :mod:`logsift.plans.catalog`.  Long messages
are only moved once it is known which of them are needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.text import WILDCARD, epoch_seconds, raw_tokens, split_template
from logsift.operators.matching import broadcast_if_small, match_lines
from logsift.operators.metrics import percentiles
from logsift.operators.ranking import top_k
from logsift.operators.records import usable_records, with_masked_lines
from logsift.plans.catalog import catalog
from logsift.plans.common import cut_lineage, records, written_table
from logsift.plans.lines import distinct_masked_lines


def structured_records(spark: SparkSession, base: str) -> DataFrame:
    """Every record as its catalogue template and the values that differ from it.

    ``positions`` (from 1) and ``params`` name the tokens in which the message differs;
    put into the template they give back the message's tokens, see
    :func:`logsift.functions.text.fill_template`.  Both are null without a template.
    Copies of a record give one row.
    """
    rows = with_masked_lines(usable_records(records(spark, base)))
    rows = match_lines(rows, catalog(spark, base), tokens=F.col("tokens"))
    templates = catalog(spark, base).select("template_id", split_template("template").alias("template"))
    ts = F.timestamp_seconds(epoch_seconds("timestamp")).alias("ts")
    rows = rows.select("source_file", "file_row", "env", "log_type", ts, "template_id", raw_tokens("value", "log_type").alias("raw"))
    both = F.arrays_zip("raw", "template")
    numbered = F.transform(both, lambda t, i: F.struct((i + 1).alias("position"), t["raw"].alias("raw"), t["template"].alias("template")))
    varied = F.filter(numbered, lambda t: t["raw"] != t["template"])
    rows = rows.join(templates, "template_id", "left").withColumn("varied", F.when(F.col("template_id").isNotNull(), varied))
    return rows.select(
        "source_file", "file_row", "env", "log_type", "ts", "template_id",
        F.col("varied.position").alias("positions"), F.col("varied.raw").alias("params"),
    ).distinct()


def structured_log_table(spark: SparkSession, base: str) -> DataFrame:
    """The structured records, written as a table partitioned by environment and log type."""
    return written_table(structured_records(spark, base).drop("ts"), "structured-logs", ["env", "log_type"])


# Characters around a value, and a value that is a number: an optional name, the number, its unit.
_AROUND = r"^[^\p{L}\p{Nd}-]+|[^\p{L}\p{Nd}-]+\z"
_READING = r"^(?:[\p{L}\p{Nd}_.-]+=)?(-?[0-9]+(?:\.[0-9]+)?)([A-Za-z]{0,3})\z"


def message_number_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Hourly figures of the numbers that vary in messages, such as times and amounts.

    Each position of a template and each unit is a series of its own; units are not
    converted.
    """
    rows = structured_records(spark, base).filter(F.col("template_id").isNotNull() & F.col("ts").isNotNull())
    params = rows.select("env", "template_id", F.date_trunc("hour", "ts").alias("hour"), F.explode(F.arrays_zip("positions", "params")).alias("p"))
    bare = F.regexp_replace("p.params", _AROUND, "")
    numbers = params.withColumn("bare", bare).select(
        "env", "template_id", F.col("p.positions").alias("position"), F.regexp_extract("bare", _READING, 2).alias("unit"), "hour",
        F.nullif(F.regexp_extract("bare", _READING, 1), F.lit("")).cast("double").alias("reading"),
    )
    by = ["env", "template_id", "position", "unit", "hour"]
    found = percentiles(numbers.filter(F.col("reading").isNotNull()), by, "reading", {"median": 50, "p95": 95})
    return found.select(*by, F.col("values").alias("readings"), F.col("smallest").alias("min_value"), "median", "p95", F.col("largest").alias("max_value"))


def matched_lines(spark: SparkSession, base: str) -> DataFrame:
    """Distinct lines that a catalogue template covers, with weight, first position and match."""
    lines = match_lines(distinct_masked_lines(spark, base), catalog(spark, base))
    return lines.where(F.col("template_id").isNotNull())


def wildcard_value_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per template wildcard: how many values it hides, and the most frequent one with its share.

    Equal values are added up first, so a position with most of the lines is spread over
    tasks by its values.  Ties go to the smallest value.
    """
    lines = matched_lines(spark, base).select("template_id", "line", "weight")
    texts = catalog(spark, base).select("template_id", "log_type", split_template("template").alias("template"))
    tokens = F.arrays_zip(F.split("line", " ").alias("value"), F.col("template").alias("token"))
    found = lines.join(texts, "template_id").select("template_id", "log_type", "weight", F.posexplode(tokens).alias("at", "t"))
    values = found.where(F.col("t.token") == WILDCARD).groupBy("template_id", "log_type", "at", F.col("t.value").alias("value"))
    values = values.agg(F.sum("weight").alias("weight"))
    out = values.groupBy("template_id", "log_type", "at").agg(
        F.sum("weight").alias("lines"), F.count("*").alias("distinct_values"), F.min(F.struct((-F.col("weight")).alias("less"), "value")).alias("top")
    )
    return out.select(
        "template_id", (F.col("at") + 1).cast("int").alias("position"), "log_type", "lines", "distinct_values",
        F.col("top.value").alias("top_value"), (-F.col("top.less") / F.col("lines")).alias("top_share"),
    )


def template_examples(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Up to ``k`` raw messages per template, from its most frequent lines.

    Lines are ranked by their positions and weights alone.  The few winners, at most ``k``
    per catalogue entry, then fetch their messages from the record table.
    """
    top = top_k(matched_lines(spark, base), k, ["template_id"], [F.col("weight").desc(), F.col("line")])
    top = cut_lineage(top.select("template_id", "rank", "log_type", "weight", "similarity", F.col("first_file").alias("source_file"), F.col("first_row").alias("file_row")))
    messages = records(spark, base).select("source_file", "file_row", F.col("value").alias("example"))
    # Copies of a record have equal messages, so any of them will do.
    found = messages.join(broadcast_if_small(top, 1_000_000), ["source_file", "file_row"]).dropDuplicates(["template_id", "rank"])
    texts = catalog(spark, base).select("template_id", "template")
    return found.join(texts, "template_id").select(
        "template_id", "rank", "log_type", "template", "weight", "similarity", "source_file", "file_row", "example"
    )
