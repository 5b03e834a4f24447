"""Shared inputs of the jobs: the record table and its common derivations.

Every job takes a Spark session and the folder that holds the tables
(``log_records.parquet``, ``template_catalog.parquet``, ...).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.gateway import label_gateway
from logsift.functions.text import ENVOY, ENVOY_SUFFIX, is_usable
from logsift.operators.records import usable_records, with_event_time, with_masked_lines
from logsift.sources.sinks import write_table
from logsift.sources.storage import checkpoint_root, cut_lineage, path_exists, run_folder
from logsift.sources.tables import log_records

# Storage helpers are re-exported for the jobs built on this module.
__all__ = [
    "checkpoint_root",
    "cut_lineage",
    "labelled_gateway_rows",
    "masked_records",
    "path_exists",
    "records",
    "run_folder",
    "usable_envoy_rows",
    "written_table",
]


def written_table(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """``df`` written to a new folder of the checkpoint root, and read back from there."""
    path = f"{run_folder(df.sparkSession, name)}/table"
    write_table(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def records(spark: SparkSession, base: str) -> DataFrame:
    """The raw record table of a data folder."""
    return log_records(spark, base)


def usable_envoy_rows(spark: SparkSession, base: str) -> DataFrame:
    """Gateway rows (name ends with ``envoy_gateway``) with a usable value."""
    df = records(spark, base)
    return df.filter(F.col("log_name").endswith(ENVOY_SUFFIX) & is_usable("value")).withColumn(
        "log_type", F.lit(ENVOY)
    )


def labelled_gateway_rows(spark: SparkSession, base: str) -> DataFrame:
    """Usable gateway rows with kind, fields, ``norm_path`` and call ``pattern``."""
    return label_gateway(usable_envoy_rows(spark, base))


def masked_records(spark: SparkSession, base: str) -> DataFrame:
    """Usable typed rows with event time and the masked canonical line."""
    return with_masked_lines(with_event_time(usable_records(records(spark, base))))


# Regular-expression classes for the DuckDB reference SQL of the jobs.  DuckDB's
# classes are ASCII-only, so Unicode white space and digits are spelled out:
# Java's Unicode white space is tab to carriage return, U+0085 and the
# separator categories; tokens are also split on the ASCII separators 0x1C-0x1F.
SQL_SPACE = r"[\t\n\x0b\f\r\x{85}\pZ]"
SQL_NON_SPACE = r"[^\t\n\x0b\f\r\x{85}\pZ]"
SQL_NON_BLANK = r"[^\t\n\x0b\f\r\x{1c}-\x{1f}\x{85}\pZ]"
SQL_DIGIT = r"\p{Nd}"
SQL_WORD = r"[\pL\p{Nl}\p{Mn}\p{Mc}\p{Me}\p{Nd}\p{Pc}]"

SQL_USABLE = f"(value IS NOT NULL AND regexp_matches(value, '{SQL_NON_BLANK}'))"
SQL_LOG_TYPE = (
    "CASE WHEN suffix(log_name, 'envoy_gateway') THEN 'envoy' "
    "WHEN suffix(log_name, 'service_application') THEN 'service' END"
)
SQL_EPOCH = "CASE WHEN regexp_matches(timestamp, '^[0-9]+$') THEN TRY_CAST(timestamp AS BIGINT) END"
SQL_TS = f"make_timestamp(({SQL_EPOCH}) * 1000000)"
