"""Readers for the log tables and raw log files.

``load_table`` reads one Parquet table of a data folder.  ``read_logs``
reads raw log CSV files with a fixed schema (no inference), and
``read_lines`` reads plain text files, one message per line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_CSV_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in ("log_id", "timestamp", "cmdb_id", "log_name", "value")]
)

# Schemas of the tables of a data folder.
LOG_RECORDS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in ("log_id", "timestamp", "cmdb_id", "log_name", "value", "env", "source_file")]
    + [T.StructField("file_row", T.LongType(), True)]
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(table_path(base, name))


def spread(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Spread a scan that arrives in fewer splits than the cluster has cores.

    A Parquet file with one row group is one split; the per-row work that
    follows (regular expressions, tokens) would then run in a single task.
    Rows are hash-partitioned on ``by`` (a well-spread key), which needs no
    sort.  Large inputs have many splits and are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, *by) if df.rdd.getNumPartitions() < cores else df


def log_records(spark: SparkSession, base: str) -> DataFrame:
    """The raw record table, spread over the cluster's cores when it is a single split."""
    return spread(load_table(spark, base, "log_records"), ["source_file", "file_row"])


def read_logs(
    spark: SparkSession,
    paths: str | Sequence[str],
    multi_line: bool = False,
    recursive: bool = True,
    env_pattern: str = r"(site\d+)",
) -> DataFrame:
    """Read log CSV files (header ``log_id,timestamp,cmdb_id,log_name,value``).

    Quotes inside a field are doubled.  Files are found at any depth with a
    ``.csv`` suffix in any letter case; a list of files is also accepted.
    ``multi_line=True`` keeps quoted newlines inside one value (the files are
    then not split).  Adds ``source_file`` (the file's path) and ``env`` (the
    first path part matching ``env_pattern``).  CSV splits carry no row
    position, so no ``file_row`` is added.
    """
    reader = (
        spark.read.schema(LOG_CSV_SCHEMA)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
    )
    if recursive:
        reader = reader.option("recursiveFileLookup", True).option("pathGlobFilter", "*.[cC][sS][vV]")
    df = reader.csv(list(paths) if not isinstance(paths, str) else paths)
    return df.withColumn("source_file", F.col("_metadata.file_path")).withColumn(
        "env", F.nullif(F.regexp_extract("source_file", env_pattern, 1), F.lit(""))
    )


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Plain text files, one message per line, with ``file_name``."""
    df = spark.read.text(list(paths) if not isinstance(paths, str) else paths)
    return df.select(F.col("_metadata.file_path").alias("file_name"), F.col("value"))
