"""Logs in little space: templates stored once, and per record only what its template lacks.

An archive is a folder with two Parquet tables, from which alone the records are restored:

- ``templates``: the text of each catalogue template;
- ``records``: all columns of the records but ``value``, in its place the ``template_id`` and
  what the template doesn't say: ``words`` (the tokens parted by single spaces, each left empty
  where the template has the same one), ``spaces`` (the real white space, null if it is just
  that) and ``colours`` (colour codes with their places).  Records without a template keep
  their value in ``whole``.

Restored values equal the archived ones byte for byte, null and empty ones included, and
repeated records come back as often as they occurred.  Values that are not valid UTF-8 are kept whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.text import COLOUR_PATTERN, SERVICE, join_tokens, split_template, tokenize, token_gaps, without_colours
from logsift.operators.matching import broadcast_if_small, match_lines
from logsift.operators.records import RECORD_COLUMNS, with_log_type, with_masked_lines

MAX_BROADCAST_TEMPLATES = 200_000
_OTHERS = [c for c in RECORD_COLUMNS if c != "value"]


def _colour_codes(value: Column) -> Column:
    """Colour codes of a text, each with the number of bytes before it that belong to no code."""
    codes = F.regexp_extract_all(value, F.lit(COLOUR_PATTERN), 0)
    sizes = F.transform(F.split(value, COLOUR_PATTERN, -1), F.octet_length)
    none = F.array().cast("array<int>")
    places = F.aggregate(sizes, none, lambda seen, n: F.array_append(seen, F.coalesce(F.try_element_at(seen, F.lit(-1)), F.lit(0)) + n))
    return F.zip_with(codes, F.slice(places, 1, F.size(codes)), lambda code, at: F.struct(at.alias("at"), code.alias("code")))


def _with_colour_codes(plain: Column, colours: Column) -> Column:
    """Put colour codes back into a text."""
    data = plain.cast("binary")  # bytes are found by place without reading those before

    def code_and_rest(c: Column, i: Column) -> Column:
        stop = F.coalesce(F.try_element_at(colours, i + 2)["at"], F.octet_length(data))
        return F.concat(c["code"], F.substring(data, c["at"] + 1, stop - c["at"]).cast("string"))

    start = F.substring(data, F.lit(1), colours[0]["at"]).cast("string")
    return F.concat(start, F.array_join(F.transform(colours, code_and_rest), ""))


def archive_records(records: DataFrame, catalog: DataFrame, path: str, level: int = 9) -> None:
    """Write ``records`` to a new archive at ``path``, by the templates of ``catalog``.

    Records are not shuffled: each task writes what it read, ordered by template, as similar
    values next to each other take less space.  Higher compression levels (up to 22) take less
    space and more time.
    """
    packed = {"compression": "zstd", "parquet.compression.codec.zstd.level": level}
    templates = catalog.select("template_id", "template")
    templates.write.options(**packed).parquet(f"{path}/templates")
    rows = with_masked_lines(with_log_type(records.select(*RECORD_COLUMNS)))
    rows = match_lines(rows, catalog, tokens=F.col("tokens"))
    known = F.when(F.is_valid_utf8("value"), F.col("template_id")).alias("template_id")
    rows = rows.select(*RECORD_COLUMNS, "log_type", known)
    small = broadcast_if_small(templates.select("template_id", split_template("template").alias("tokens")), MAX_BROADCAST_TEMPLATES)
    rows = rows.join(small, "template_id", "left").withColumn("plain", F.when(F.col("template_id").isNotNull(), without_colours("value", "log_type")))
    rows = rows.withColumn("raw", tokenize("plain"))
    coloured = (F.col("log_type") == SERVICE) & (F.col("plain") != F.col("value"))
    rows.select(
        *_OTHERS,
        "template_id",
        F.array_join(F.zip_with("raw", "tokens", lambda own, token: F.when(own != token, own)), " ", "").alias("words"),
        F.when(F.col("plain") != join_tokens("raw"), token_gaps("plain")).alias("spaces"),
        F.when(coloured, _colour_codes(F.col("value"))).alias("colours"),
        F.when(F.col("template_id").isNull(), F.col("value")).alias("whole"),
    ).sortWithinPartitions("template_id", "source_file", "file_row").write.options(**packed).parquet(f"{path}/records")


def restore_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive, as they were."""
    templates = spark.read.parquet(f"{path}/templates").select("template_id", split_template("template").alias("tokens"))
    rows = spark.read.parquet(f"{path}/records").join(broadcast_if_small(templates, MAX_BROADCAST_TEMPLATES), "template_id", "left")
    rows = rows.withColumn("raw", F.zip_with(F.split("words", " "), "tokens", lambda own, token: F.when(own != "", own).otherwise(token)))
    spaced = F.zip_with("raw", F.slice("spaces", 2, F.size("raw")), lambda word, gap: F.concat(word, gap))
    plain = F.when(F.col("spaces").isNull(), join_tokens("raw")).otherwise(F.concat(F.col("spaces")[0], F.array_join(spaced, "")))
    rows = rows.withColumn("plain", plain)
    value = F.when(F.col("template_id").isNull(), F.col("whole")).when(F.col("colours").isNull(), F.col("plain"))
    value = value.otherwise(_with_colour_codes(F.col("plain"), F.col("colours")))
    return rows.withColumn("value", value).select(*RECORD_COLUMNS)


def archive_sizes(spark: SparkSession, records: DataFrame, table: str, path: str) -> DataFrame:
    """Bytes of the records as plain text, of the ``table`` they come from, and of their archive at ``path``."""
    text = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + 1 for c in RECORD_COLUMNS), F.lit(0).cast("long"))
    sizes = records.select(F.lit("text").alias("name"), text.alias("bytes"))
    for name, folder in (("table", table), ("archive", path)):  # the files are listed, not read
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
        sizes = sizes.union(files.select(F.lit(name), "length"))
    return sizes.groupBy("name").agg(F.sum("bytes").alias("bytes"))
